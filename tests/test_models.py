"""Test that models outperform naive baselines on holdout data without data leakage."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lotledger import models, reports
from lotledger.session import configured
from lotledger.statements import load_statement
from tests.catalogue import QUERIES
from tests.support import NOON, rows_of, run_sql, write_tables

client_return_model = QUERIES["models/client_return_model"]

HOLDOUT_FILTER = (
    "day_id IN (SELECT day_id FROM sale_days WHERE sale_date >= '2020-07-01')"
)


@pytest.fixture
def data_dir(sample_dirs) -> str:
    return sample_dirs["medium"]


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def select(data_dir: str, statement_name: str, condition: str) -> pd.DataFrame:
    return run_sql(
        data_dir, f"FROM ({load_statement(statement_name)}) WHERE {condition}"
    ).to_pandas()


def read_training_prices(data_dir: str) -> pd.DataFrame:
    lots = select(
        data_dir, "plans/dated_lots", "unit_price > 0 AND sale_date < '2020-07-01'"
    )
    return lots.astype({"unit_price": float})


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.concurrent
def test_price_model_beats_species_median_baseline(spark, data_dir):
    lots = table(models.price_model(spark, data_dir)).astype({"unit_price": float})
    median_prices = (
        read_training_prices(data_dir).groupby("species").unit_price.median()
    )
    assert len(lots) == len(
        select(data_dir, "plans/dated_lots", f"unit_price > 0 AND {HOLDOUT_FILTER}")
    )
    for species, rows in lots.groupby("species"):
        error = (rows.predicted_price - rows.unit_price).abs().median()
        assert error <= 0.85 * (median_prices[species] - rows.unit_price).abs().median()


@pytest.mark.concurrent
def test_price_forecast_beats_last_month_baseline(spark, sample_dirs):
    data_dir = sample_dirs["large"]
    series_keys = ["species", "breed"]
    history = read_training_prices(data_dir).assign(
        breed=lambda lots: lots.breed_key,
        month=lambda lots: lots.sale_date.astype(str).str[:7],
    )
    baseline = (
        history.groupby([*series_keys, "month"])
        .unit_price.median()
        .groupby(series_keys)
        .last()
    )
    forecasts = table(models.price_forecast(spark, data_dir)).join(
        baseline, on=series_keys
    )
    assert len(forecasts) == 9 * len(baseline)
    errors = (
        forecasts[["forecast_price", "unit_price"]].div(forecasts.actual_price, axis=0)
        - 1
    )
    assert errors.forecast_price.abs().mean() < errors.unit_price.abs().mean()


@pytest.mark.concurrent
def test_pass_in_model_meets_auc_threshold(spark, data_dir):
    lots = table(models.pass_in_model(spark, data_dir))
    assert area_under_curve(lots.passed_in, lots.probability) >= 0.7


@pytest.mark.concurrent
def test_client_return_model_meets_auc_threshold(spark, data_dir):
    clients = table(client_return_model(spark, data_dir)).set_index("client_id")
    visits = select(
        data_dir, "plans/attendances", "on_file AND sale_date <= '2021-03-26'"
    )
    is_history = visits.sale_date <= date(2020, 9, 27)
    assert dict(clients.last_seen) == dict(
        visits[is_history].groupby("client_id").sale_date.max()
    )
    assert (clients.returned == clients.index.isin(visits[~is_history].client_id)).all()
    assert area_under_curve(clients.returned, clients.probability) >= 0.7


@pytest.mark.concurrent
def test_client_segments_explain_most_variance(spark, data_dir):
    clients = table(models.client_segments(spark, data_dir))
    feature_cols = ["registrations", "lots_sold", "lots_bought"]
    features = np.log1p(clients[feature_cols])
    squared_errors = (
        features - features.groupby(clients.segment).transform("mean")
    ) ** 2
    assert (
        squared_errors.to_numpy().sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert clients.groupby(feature_cols).segment.nunique().max() == 1
    assert features.sum(axis=1).groupby(clients.segment).mean().is_monotonic_increasing
    assert clients.lots_bought.sum() == len(
        select(data_dir, "plans/sales", "buyer_on_file")
    )


@pytest.mark.concurrent
def test_recommendations_beat_popularity_baseline(spark, data_dir):
    recommendations = table(models.breed_recommendations(spark, data_dir))
    purchases = select(data_dir, "plans/sales", "true")[
        ["buyer_id", "breed", "sale_date"]
    ].dropna()
    is_train = purchases.sale_date < date(2020, 7, 1)
    train = purchases[is_train]
    holdout = purchases[~is_train & purchases.buyer_id.isin(train.buyer_id)]

    assert dict(recommendations.groupby("client_id").breed.nunique()) == dict.fromkeys(
        train.buyer_id, 3
    )
    hits = holdout.merge(recommendations.rename(columns={"client_id": "buyer_id"}))
    assert len(hits) > holdout.breed.isin(train.breed.value_counts().index[:3]).sum()


def test_communities_have_high_modularity_regardless_of_partitioning(spark, data_dir):
    result_df = reports.trading_communities(spark, data_dir)
    clients = table(result_df).set_index("client_id")
    lots = select(data_dir, "plans/sales", "seller_id <> buyer_id")
    assert dict(clients.lots) == dict(
        pd.concat([lots.seller_id, lots.buyer_id]).value_counts()
    )
    assert all(
        label == rows.index.min() for label, rows in clients.groupby("community_id")
    )

    same_community = lots.seller_id.map(clients.community_id) == lots.buyer_id.map(
        clients.community_id
    )
    degree_shares = clients.groupby("community_id").lots.sum() / clients.lots.sum()
    assert same_community.mean() - (degree_shares**2).sum() >= 0.5

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        assert rows_of(reports.trading_communities(spark, data_dir)) == rows_of(
            result_df
        )


@pytest.mark.concurrent
def test_authorized_but_anomalous_access_scores_highest(spark, tmp_path):
    # The accounts and the late-night access are synthetic test data.
    usual_actions = {
        "clerk": ("UPDATE", "cattle_lots"),
        "admin": ("SELECT", "yard_clients"),
    }
    events = [
        (NOON + timedelta(days=day, hours=hour % 3), account, *action)
        for account, action in usual_actions.items()
        for day in range(20)
        for hour in range(5 + day % 4)
    ]
    events += [
        (NOON + timedelta(days=30, hours=11), "clerk", *usual_actions["admin"])
    ] * 6
    data_dir = write_tables(
        tmp_path,
        access_log=[(event_id, *event) for event_id, event in enumerate(events)],
        access_grants=[(account, "ALL", "*", False) for account in usual_actions],
    )
    top_anomaly, *others = (
        models.access_anomaly_scores(spark, data_dir).sort("score").collect()[::-1]
    )
    assert top_anomaly[:4] == ("clerk", date(2020, 10, 1), 6, 0)
    assert (top_anomaly.strangest_action, top_anomaly.strangest_hour) == (
        "SELECT yard_clients",
        23,
    )
    assert top_anomaly.score > 10 > 1 > max(day.score for day in others)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", models.__all__)
def test_models_return_finite_values_on_edge_cases_and_no_rows_on_empty_input(
    spark, awkward_dir, tmp_path_factory, name
):
    model = QUERIES[f"models/{name}"]
    predictions = table(model(spark, awkward_dir))
    numeric_values = predictions.drop(
        columns="actual_price", errors="ignore"
    ).select_dtypes("number")
    assert len(predictions) and np.isfinite(numeric_values).all(axis=None)
    assert model(spark, write_tables(tmp_path_factory.mktemp("empty"))).isEmpty()


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("model", "estimate", "name", "altered"),
    [
        (
            models.price_model,
            "predicted_price",
            "lots",
            "unit_price * 2 AS unit_price, NULL AS reserve, NULL AS lot_price",
        ),
        (
            models.price_forecast,
            "forecast_price",
            "lots",
            "unit_price * 2 AS unit_price",
        ),
        (
            models.pass_in_model,
            "probability",
            "lots",
            "NOT passed_in AS passed_in, NULL AS unit_price, NULL AS avg_weight",
        ),
        (
            client_return_model,
            "probability",
            "sale_days",
            "if(sale_date > '2020-09-27', NULL, sale_date) AS sale_date",
        ),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, sample_dirs, tmp_path_factory, model, estimate, name, altered
):
    data_dir = sample_dirs["small"]
    tmp_path = tmp_path_factory.mktemp("altered")
    holdout_sql = f"SELECT * REPLACE ({altered}) FROM {name} WHERE {HOLDOUT_FILTER}"
    sql = f"FROM {name} WHERE NOT {HOLDOUT_FILTER} UNION ALL {holdout_sql}"
    for file in Path(data_dir).glob("*.parquet"):
        if file.stem == name:
            pq.write_table(
                run_sql(data_dir, sql).cast(pq.read_schema(file)), tmp_path / file.name
            )
        else:
            (tmp_path / file.name).symlink_to(file)
    before, after = (
        table(model(spark, path))[estimate] for path in (data_dir, str(tmp_path))
    )
    assert sorted(after) == pytest.approx(sorted(before), rel=1e-9)
