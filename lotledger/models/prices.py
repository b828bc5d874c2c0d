"""Livestock price and pass-in models. Each model is trained only on earlier sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, explode, lit, log, tanh

from lotledger.functions.ids import normalise_key_columns
from lotledger.models.chances import fit_predict_probability
from lotledger.models.price_curve import PriceCurve, fit_price_curve, monthly_prices
from lotledger.period import TRAINING_END
from lotledger.plans.parties import get_unit_priced_lots, with_sale_date
from lotledger.schemas import LOT_KEY
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint

CATALOGUE_TRAITS = ("breed", "sex", "age")


def price_model(
    spark: SparkSession, data_dir: str, *, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict lot unit prices from ``training_end`` on, using catalogue features and sale date."""
    lots = get_unit_priced_lots(LedgerTables(spark, data_dir))
    curve = _fit_catalogue_curve(lots, training_end)
    test_df = lots.filter(col("sale_date") >= training_end)
    predictions = curve.with_expected_price(test_df, "sale_date", "predicted_price")
    return predictions.select(*LOT_KEY, "species", "unit_price", "predicted_price")


def pass_in_model(
    spark: SparkSession, data_dir: str, *, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict each held-out lot's pass-in probability from its reserve-to-expected-price ratio."""
    tables = LedgerTables(spark, data_dir)
    offered = tables["lots"].filter((col("reserve") > 0) & col("passed_in").isNotNull())
    lots = with_sale_date(normalise_key_columns(offered, "breed"), tables)
    curve = _fit_catalogue_curve(lots, training_end)

    # tanh limits the influence of mistyped reserves; rounding lets training rows be aggregated.
    margin = F.round(tanh(log(col("reserve") / col("expected_price"))), 3)
    features = curve.with_expected_price(lots, "sale_date", "expected_price").select(
        *LOT_KEY, "reserve", "passed_in", "sale_date", margin.alias("margin")
    )
    is_training = col("sale_date") < training_end
    test_df = features.filter(~is_training)
    train_df = features.filter(is_training)
    return fit_predict_probability(test_df, train_df, ["margin"], "passed_in").drop(
        "sale_date", "margin"
    )


def price_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: date = TRAINING_END,
    months: int = 9
) -> DataFrame:
    """Forecast each breed's monthly median price from its species' seasonality and trend.

    ``actual_price`` is the observed monthly median, where available.
    """
    lots = get_unit_priced_lots(LedgerTables(spark, data_dir)).filter(
        col("breed").isNotNull()
    )
    prices = checkpoint(monthly_prices(lots, ["breed"]))
    first_month = training_end.replace(day=1)
    history = prices.filter(col("sale_month") < first_month)
    curve = fit_price_curve(history, ["breed"], first_month)

    horizon = array(*(add_months(lit(first_month), offset) for offset in range(months)))
    series = history.select("species", "breed").distinct()
    forecast_grid = series.withColumn("sale_month", explode(horizon))
    actuals = forecast_grid.join(prices, forecast_grid.columns, "left").select(
        *forecast_grid.columns, col("median").cast("double").alias("actual_price")
    )
    return curve.with_expected_price(actuals, "sale_month", "forecast_price")


def _fit_catalogue_curve(lots: DataFrame, training_end: date) -> PriceCurve:
    train_df = lots.filter(col("sale_date") < training_end)
    prices = monthly_prices(train_df, CATALOGUE_TRAITS)
    return fit_price_curve(prices, CATALOGUE_TRAITS, training_end)
