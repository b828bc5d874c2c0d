"""Approximate aggregates stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from lotledger import reports
from lotledger.statements import load_statement
from tests.support import rows_of, run_sql


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, sample_dirs) -> str:
    return sample_dirs.get(request.param, awkward_dir)


def query_non_null_rows(
    data_dir: str, columns: str, statement_name: str = "plans/sales"
) -> list[tuple]:
    """Select columns from a SQL statement, dropping rows where any of them is null."""
    return rows_of(
        run_sql(
            data_dir, f"SELECT {columns} FROM ({load_statement(statement_name)})"
        ).drop_null()
    )


def assert_counts(actual: dict, groups: dict) -> None:
    assert actual.keys() == groups.keys()
    for key, (row_count, distinct_count) in actual.items():
        assert row_count == len(groups[key])
        assert distinct_count == pytest.approx(len(set(groups[key])), rel=0.05, abs=2)


def test_distinct_buyers(spark, data_dir):
    buyers = defaultdict(list)
    for agent, year, buyer in query_non_null_rows(
        data_dir, "agent_id, year(sale_date), buyer_id"
    ):
        for period in (str(year), "all"):
            buyers[agent, period].append(buyer)
    actual = rows_of(reports.approx_distinct_buyers(spark, data_dir))
    assert_counts({row[:2]: row[2:] for row in actual}, buyers)


def test_active_clients(spark, data_dir):
    columns = "year(sale_date) * 12 + month(sale_date), client_id"
    attendances = query_non_null_rows(data_dir, columns, "plans/attendances")
    windows = {
        end_month: [
            client
            for month, client in attendances
            if end_month - 12 < month <= end_month
        ]
        for end_month in range(attendances[0][0], attendances[-1][0] + 1)
    }
    actual = rows_of(reports.approx_active_clients(spark, data_dir))
    assert_counts({row[0].year * 12 + row[0].month: row[1:] for row in actual}, windows)


def test_price_quantiles(spark, data_dir):
    sorted_prices = defaultdict(list)
    for species, breed, price in query_non_null_rows(
        data_dir, "species, breed, unit_price"
    ):
        sorted_prices[species, breed].append(price)
    actual = rows_of(reports.approx_price_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == list(sorted_prices)
    for species, breed, lot_count, *estimates in actual:
        prices = sorted_prices[species, breed]
        assert lot_count == len(prices)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            ranks = (rank for rank, price in enumerate(prices, 1) if price == estimate)
            assert any(
                abs(rank - quantile * lot_count) <= 0.01 * lot_count + 1
                for rank in ranks
            )


def test_heavy_buyers(spark, data_dir):
    purchases = query_non_null_rows(data_dir, "species, buyer_id")
    buyer_counts = Counter(purchases)
    species_counts = Counter(species for species, _ in purchases)
    actual = {
        row[:2]: row[2:]
        for row in rows_of(reports.approx_heavy_buyers(spark, data_dir))
    }
    assert {
        key
        for key in buyer_counts
        if buyer_counts[key] >= 0.002 * species_counts[key[0]]
    } <= actual.keys()
    for key, (total, estimate) in actual.items():
        assert total == species_counts[key[0]]
        assert buyer_counts[key] >= 0.001 * total
        assert abs(estimate - buyer_counts[key]) <= 0.001 * total
