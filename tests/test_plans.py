"""Test query plans for pushdown, column pruning, shuffles, broadcast joins and skew handling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotledger import reports
from lotledger.operators import communities
from lotledger.operators.joins import join_aggregate, broadcast_if_small
from lotledger.operators.ordered import add_running_totals
from lotledger.plans.feeds import merged_lots
from lotledger.plans.sold import build_sold_report
from lotledger.session import configured
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint
from tests.support import plan_of

HOT_KEY_ROWS = 20_000


@pytest.fixture
def as_if_huge(spark, many_partitions):
    """Lower Spark's size thresholds so that small inputs are planned like very large tables."""
    conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        yield


@pytest.fixture
def hot_books(spark, awkward_dir) -> LedgerTables:
    """Return skewed ledger tables in which nearly all lots share one key, seller and buyer."""
    tables = LedgerTables(spark, awkward_dir)
    lots_df = tables["lots"]
    template = (
        lots_df.filter("day_id = 1619 AND buyer_no = 56 AND lot_price > 0")
        .first()
        .asDict()
    )
    columns = {
        name: lit(template[name]).cast(sql_type) for name, sql_type in lots_df.dtypes
    }
    columns["lot_price"] = F.hash("id").cast("decimal(18,2)")
    skewed_df = spark.range(0, HOT_KEY_ROWS, 1, 8).withColumns(columns).drop("id")
    return tables.with_tables(lots=checkpoint(lots_df.union(skewed_df)))


def find_skew_joins(df) -> list[str]:
    """Execute the DataFrame and return the plan lines of joins that split a skewed partition."""
    df.collect()
    return [line for line in plan_of(df).splitlines() if "skew=true" in line]


def count_shuffles_above(plan: str, leaf: str) -> int:
    """Count the shuffles between the first matching leaf node and the root of the plan."""
    depth, shuffles = len(plan), 0
    for line in plan[: plan.index(leaf)].splitlines()[::-1]:
        node = line.lstrip(" :+-")
        if len(line) - len(node) < depth:
            depth = len(line) - len(node)
            shuffles = shuffles + node.startswith("Exchange")
    return shuffles


def test_join_aggregate_enables_skew_join_optimization(spark, as_if_huge):
    df = checkpoint(
        spark.range(0, HOT_KEY_ROWS, 1, 8).selectExpr("if(id % 9 > 0, 0, id) key", "id")
    )
    counts_df = df.groupBy("key").count()
    assert find_skew_joins(join_aggregate(df, counts_df, ["key"]))
    assert not find_skew_joins(df.join(counts_df, "key"))


def test_merge_uses_skew_join_for_hot_lot_key(hot_books, as_if_huge):
    assert any("LeftAnti" in join for join in find_skew_joins(merged_lots(hot_books)))


def test_sold_report_uses_skew_join_for_hot_session_key(hot_books, as_if_huge):
    assert any(
        "session_id" in join
        for join in find_skew_joins(build_sold_report(hot_books, 2020))
    )


def test_running_totals_distribute_identical_rows_across_tasks(spark, as_if_huge):
    df = spark.range(0, HOT_KEY_ROWS, 1, 8).selectExpr(
        "id * 0 AS key", "id * 0 AS step"
    )
    totals_df = add_running_totals(df, ["key"], ["step"], {"total": lit(1)})
    assert len(totals_df.inputFiles()) > 3
    assert totals_df.select("total").distinct().collect() == [(HOT_KEY_ROWS,)]


def test_running_totals_shuffle_input_once(spark, as_if_huge, written):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    add_running_totals(df, ["key"], ["id"], {"total": lit(1)})
    assert [plan_of(written_df).count("Exchange") for written_df in written] == [1]


def test_find_communities_shuffles_edges_once_per_iteration(
    spark, as_if_huge, monkeypatch
):
    shuffle_counts = []
    original_best_moves = communities._best_moves

    def count_shuffles(*args):
        moves_df = original_best_moves(*args)
        shuffle_counts.append(
            count_shuffles_above(plan_of(moves_df), "InMemoryTableScan")
        )
        return moves_df

    monkeypatch.setattr(communities, "_best_moves", count_shuffles)
    monkeypatch.setattr(communities, "_LINKS_PER_TASK", (100, 100))
    cliques = [(a, b, 1) for b in range(40) for a in range(b // 8 * 8, b)]
    connecting_edges = [(start + 7, (start + 8) % 40, 1) for start in range(0, 40, 8)]
    edges_df = spark.createDataFrame(
        cliques + connecting_edges, "source long, target long, weight long"
    )
    result_df = communities.find_communities(edges_df).select("node", "community")
    assert sorted(result_df.collect()) == [(node, node // 8 * 8) for node in range(40)]
    # Expect one shuffle for the edges and one for each node's best move.
    assert set(shuffle_counts) == {2}


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(
    spark, as_if_huge, max_bytes, is_broadcast
):
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(100), max_bytes), "id"
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_sold_report_pushes_down_year_and_species_filters(spark, yard_dir, capsys):
    reports.cattle_sold_report(spark, yard_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(sale_date,2020-01-01)" in plan
    assert "EqualTo(species,cattle)" in plan
    assert "avg_weight" not in plan


def test_seller_total_pushes_down_filter_and_prunes_columns(spark, yard_dir, capsys):
    reports.seller_total(spark, yard_dir, number="40").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(seller_no,40)" in plan
    assert "struct<species:string,seller_no:bigint,lot_price:decimal(18,2)>" in plan
