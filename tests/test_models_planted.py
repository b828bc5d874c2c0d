"""Test that models recover known patterns from small synthetic datasets containing outliers."""

import random
from datetime import date, timedelta

import pytest

from lotledger import models
from tests.support import AS_OF, format_rows, lot, rows_of, write_tables

pytestmark = pytest.mark.concurrent

MONTHS = [date(2018 + month // 12, month % 12 + 1, 1) for month in range(39)]
FIRST_LATER_MONTH = MONTHS.index(date(2020, 7, 1))
BASE_PRICES = {("C", "DUN"): 3.0, ("C", "ROAN"): 4.0, ("S", "DUN"): 100.0}


def expected_price(species_code: str, breed: str, month: int) -> float:
    return BASE_PRICES[species_code, breed] * 1.01**month


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    """Write monthly sales with rising prices; lots with a reserve above fair price are passed in."""
    rng, lots = random.Random(1), []
    for month in range(len(MONTHS)):
        for (species_code, breed), lot_no in zip([*BASE_PRICES] * 9, range(27)):
            fair_price = expected_price(species_code, breed, month)
            reserve = fair_price * rng.uniform(0.8, 1.2)
            outlier_factor = 10 if lot_no < 3 else 1
            entry = {
                "breed": rng.choice([breed, breed.title()]),
                "reserve": f"{reserve:.2f}",
            }
            result = {
                "unit_price": f"{fair_price * outlier_factor:.2f}",
                "passed_in": reserve > fair_price,
            }
            lots.append(lot(f"{species_code}{month}", lot_no, **entry, **result))
    edge_cases = [
        lot("C3", 90, breed="Dun", unit_price="0", reserve="999.99", passed_in=False),
        lot("C99", 91, breed="Undated", unit_price="3.00"),
        lot("C35", 92, breed="Unseen", sex="X", age=-128, unit_price="5.00"),
        lot("C35", 93, unit_price="5.00"),
    ]
    data_dir = tmp_path_factory.mktemp("market")
    return write_tables(
        data_dir, sale_days=[*enumerate(MONTHS), (99, None)], lots=lots + edge_cases
    )


def test_price_model_fits_breed_and_trend_despite_decimal_point_errors(
    spark, market_dir
):
    lots = rows_of(models.price_model(spark, market_dir))
    assert len(lots) == 9 * 27 + 2
    for session_id, lot_no, _, _, predicted in lots:
        month = int(session_id[1:])
        if lot_no < 90:
            assert predicted == pytest.approx(
                expected_price(*[*BASE_PRICES][lot_no % 3], month), rel=0.02
            )
        else:
            assert (
                expected_price("C", "DUN", month)
                < predicted
                < expected_price("C", "ROAN", month)
            )


def test_price_forecast_extrapolates_trend(spark, market_dir):
    forecasts = rows_of(models.price_forecast(spark, market_dir))
    assert [row[2] for row in forecasts] == MONTHS[FIRST_LATER_MONTH:] * len(
        BASE_PRICES
    )
    for species, breed, month, actual, forecast in forecasts:
        assert actual == round(
            expected_price(species[0].upper(), breed, MONTHS.index(month)), 2
        )
        assert forecast == pytest.approx(actual, rel=0.02)


def test_price_model_fits_each_breed_at_high_cardinality(spark, tmp_path):
    rng = random.Random(1)
    breed_prices = [round(2 ** rng.uniform(0, 6), 2) for _ in range(5000)]
    lots = [
        lot(f"C{month}", breed, breed=f"Breed {breed}", unit_price=str(price))
        for breed, price in enumerate(breed_prices)
        for month in range(FIRST_LATER_MONTH - 20, FIRST_LATER_MONTH + 1)
    ]
    data_dir = write_tables(tmp_path, sale_days=enumerate(MONTHS), lots=lots)
    predicted = rows_of(
        models.price_model(spark, data_dir).select("lot_no", "predicted_price")
    )
    assert [price for _, price in predicted] == pytest.approx(breed_prices, rel=0.06)


def test_pass_in_is_predicted_when_reserve_exceeds_fair_price(spark, market_dir):
    lots = rows_of(
        models.pass_in_model(spark, market_dir).select("passed_in", "probability")
    )
    assert len(lots) == 9 * 27
    assert sum(
        passed_in == (probability > 0.5) for passed_in, probability in lots
    ) >= 0.95 * len(lots)


def test_client_return_model_separates_active_and_churned_clients(spark, tmp_path):
    days = [(week, date(2019, 1, 1) + timedelta(weeks=week)) for week in range(115)]
    last_weeks = {f"R{n}": 115 for n in range(15)} | {
        f"G{n}": 20 + 2 * n for n in range(15)
    }
    visits = [
        (week, client_no, client.lower())
        for client_no, (client, last_week) in enumerate(last_weeks.items())
        for week in range(client_no % 5, last_week, 3 + client_no % 7)
    ]
    data_dir = write_tables(
        tmp_path,
        sale_days=[*days, (200, None)],
        yard_clients=[(client, None) for client in [*last_weeks, "LATE", "NEVER"]],
        registrations=[*visits, (114, 98, "LATE"), (200, 1, "NEVER"), (1, 99, None)],
    )
    clients = rows_of(models.client_return_model(spark, data_dir, cutoff=AS_OF.date()))
    assert {client for client, *_ in clients} == set(last_weeks)
    for client, _, returned, probability in clients:
        assert returned == client.startswith("R") == (probability > 0.5)


def test_client_segments_recover_five_known_clusters(spark, tmp_path):
    # Each profile is (days attended, lots sold, lots bought); all lots trade on the first day.
    profiles = [(0, 0, 0), (20, 0, 0), (20, 40, 0), (20, 0, 90), (20, 90, 90)]
    clients = {client_no: profiles[client_no // 3] for client_no in range(15)}
    data_dir = write_tables(
        tmp_path,
        yard_clients=[(f"K{client_no:02d}", None) for client_no in clients],
        registrations=[
            (day, client_no, f"k{client_no:02d} ")
            for client_no, (days, _, _) in clients.items()
            for day in range(days + client_no % 2)
        ],
        lots=[
            lot("C0", 1, lot_price="0", **{party_col: client_no})
            for client_no, (_, sold, bought) in clients.items()
            for party_col in ["seller_no"] * sold + ["buyer_no"] * bought
        ],
    )
    segments = rows_of(
        models.client_segments(spark, data_dir).select("client_id", "segment")
    )
    assert [segment for _, segment in segments] == [
        client_no // 3 for client_no in clients
    ]


def test_recommendations_use_purchase_history_and_fall_back_to_popular_breeds(
    spark, tmp_path
):
    purchases = {
        ("C1", 1): ["Dun"] * 40 + ["Roan"] * 30 + ["Grey"] * 20,
        ("C1", 2): ["Rare"] * 12 + [None] * 30,
        ("C1", 3): ["grey "],
        ("S1", 4): ["Down"],
        ("C2", 3): ["Later"] * 50,
    }
    data_dir = write_tables(
        tmp_path,
        sale_days=[(1, date(2020, 6, 30)), (2, date(2020, 7, 1))],
        registrations=[
            (day, client_no, f"K{client_no}")
            for day in (1, 2)
            for client_no in range(1, 6)
        ],
        lots=[
            lot(session_id, 1, buyer_no=buyer_no, breed=breed, lot_price="1")
            for (session_id, buyer_no), breeds in purchases.items()
            for breed in breeds
        ],
    )
    recommendations = format_rows(
        models.breed_recommendations(spark, data_dir, places=2)
    )
    assert recommendations == [
        "K1 1 DUN",
        "K1 2 ROAN",
        "K2 1 RARE",
        "K2 2 DUN",
        "K3 1 DUN",
        "K3 2 ROAN",
        "K4 1 DOWN",
        "K4 2 DUN",
    ]
