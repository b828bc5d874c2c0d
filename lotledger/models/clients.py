"""Client return prediction, segmentation and breed recommendations."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    get,
    inline,
    lit,
    log1p,
    row_number,
    sqrt,
    struct,
    when,
)

from lotledger.functions.ids import normalise_key_columns
from lotledger.models.chances import fit_predict_probability
from lotledger.operators.joins import join_aggregate
from lotledger.period import TRAINING_END, resolve_as_of
from lotledger.plans.balances import aggregate_by_client_no
from lotledger.plans.parties import (
    get_attendances,
    read_clients,
    read_registrations,
    get_sold_lots,
    with_party_and_date,
)
from lotledger.schemas import REGISTRATION_KEY
from lotledger.session import run_concurrently
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint, checkpoint_with_metrics

_LOOKBACK_DAYS = (90, 180, 365)
_ATTENDANCE_FEATURES = ["absence", *(f"visits_in_{days}" for days in _LOOKBACK_DAYS)]

_KMEANS_STARTS = 3

# Weight of the market popularity prior, as a pseudo-count of purchases. The value was tuned on
# the last months of the training period.
_MARKET_PRIOR_PURCHASES = 30


def client_return_model(
    spark: SparkSession, data_dir: str, *, cutoff: date | None = None, days: int = 180
) -> DataFrame:
    """Estimate the probability that each client attends again within ``days`` of the cutoff.

    To avoid leakage, the model is trained with the cutoff moved back by ``days``, so its labels use
    no data after the real cutoff. ``returned`` is the actual outcome. The cutoff defaults to today.
    """
    tables, cutoff = (
        LedgerTables(spark, data_dir),
        cutoff or resolve_as_of(spark, None).date(),
    )
    visits = get_attendances(tables)
    known_clients = read_clients(tables).select("client_id")
    scoring_df, train_df = (
        _build_attendance_features(visits, as_of, days).join(known_clients, "client_id")
        for as_of in (cutoff, cutoff - timedelta(days))
    )
    return fit_predict_probability(
        scoring_df, train_df, _ATTENDANCE_FEATURES, "returned"
    ).drop(*_ATTENDANCE_FEATURES)


def client_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Segment clients by how often they attend, sell and buy, numbered from least to most active.

    Uses the lowest-cost of several k-means runs on the three log-transformed counts.
    """
    tables = LedgerTables(spark, data_dir)
    count_cols = ["registrations", "lots_sold", "lots_bought"]
    client_totals = (
        read_registrations(tables)
        .withColumn("registrations", lit(1))
        .join(aggregate_by_client_no(tables["lots"]), REGISTRATION_KEY, "left")
        .groupBy("client_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    all_clients = (
        read_clients(tables)
        .select("client_id")
        .join(client_totals, "client_id", "left")
        .fillna(0)
    )
    activity, metrics = checkpoint_with_metrics(all_clients, clients=count("*"))
    if not metrics["clients"]:
        return activity.withColumn("segment", lit(0))

    features = array_to_vector(array(*map(log1p, count_cols)))
    train_df = checkpoint(
        activity.groupBy(*count_cols).count().withColumn("features", features)
    )
    estimators = (
        KMeans(k=segments, weightCol="count", seed=seed)
        for seed in range(_KMEANS_STARTS)
    )
    models = run_concurrently(
        spark, *(partial(kmeans.fit, train_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroid_activity = [centroid.sum() for centroid in best_model.clusterCenters()]
    segment_ids = [
        sorted(centroid_activity).index(level) for level in centroid_activity
    ]
    segment = get(lit(segment_ids), col("prediction")).alias("segment")
    return best_model.transform(activity.withColumn("features", features)).select(
        *activity.columns, segment
    )


def breed_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: date = TRAINING_END,
    places: int = 3,
) -> DataFrame:
    """Recommend the top ``places`` breeds that each buyer is most likely to buy next.

    A breed's score is the buyer's purchase count plus a prior based on its popularity within the
    species they buy. Frequent buyers therefore get their favourites and new buyers get best sellers.
    """
    purchases = checkpoint(
        _purchases_by_breed(LedgerTables(spark, data_dir), training_end)
    )
    popularity = checkpoint(
        _compute_lot_shares(purchases, ["species"], "breed", "popularity")
    )
    species_affinity = _compute_lot_shares(
        purchases, ["client_id"], "species", "leaning"
    )

    # Among breeds a buyer has never bought, only each species' best sellers can rank high enough.
    popularity_window = Window.partitionBy("species").orderBy(
        desc("popularity"), "breed"
    )
    best_sellers = (
        popularity.withColumn("place", row_number().over(popularity_window))
        .filter(col("place") <= places)
        .agg(collect_list(struct("species", "breed")))
    )
    popular_candidates = (
        purchases.select("client_id")
        .distinct()
        .withColumn("best", best_sellers.scalar())
    )
    candidates = (
        purchases.union(popular_candidates.select("client_id", inline("best"), lit(0)))
        .groupBy("client_id", "species", "breed")
        .agg(F.sum("lots").alias("lots"))
    )
    with_popularity = join_aggregate(candidates, popularity, ["species", "breed"])
    market_prior = (
        _MARKET_PRIOR_PURCHASES * col("popularity") * coalesce("leaning", lit(0))
    )
    score_window = Window.partitionBy("client_id").orderBy(desc("score"), "breed")
    return (
        join_aggregate(
            with_popularity, species_affinity, ["client_id", "species"], "left"
        )
        .groupBy("client_id", "breed")
        .agg(F.sum(col("lots") + market_prior).alias("score"))
        .select("client_id", row_number().over(score_window).alias("place"), "breed")
        .filter(col("place") <= places)
    )


def _build_attendance_features(
    visits: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build attendance features and the ``returned`` label for each client seen by ``as_of``."""
    days_ago = datediff(lit(as_of), "sale_date")
    frequency_features = (
        log1p(count_if(days_ago.between(0, lookback - 1))).alias(
            f"visits_in_{lookback}"
        )
        for lookback in _LOOKBACK_DAYS
    )
    features = visits.groupBy("client_id").agg(
        F.max(when(days_ago >= 0, col("sale_date"))).alias("last_seen"),
        bool_or(days_ago.between(-horizon_days, -1)).alias("returned"),
        sqrt(F.min(when(days_ago >= 0, days_ago))).alias("absence"),
        *frequency_features,
    )
    return features.filter(col("last_seen").isNotNull())


def _purchases_by_breed(tables: LedgerTables, end_date: date) -> DataFrame:
    sales = normalise_key_columns(get_sold_lots(tables), "breed").filter(
        col("breed").isNotNull()
    )
    counts_by_buyer_no = sales.groupBy("day_id", "buyer_no", "species", "breed").count()
    return (
        with_party_and_date(counts_by_buyer_no, tables, "buyer")
        .filter(col("sale_date") < end_date)
        .groupBy(col("buyer_id").alias("client_id"), "species", "breed")
        .agg(F.sum("count").alias("lots"))
    )


def _compute_lot_shares(
    purchases: DataFrame, keys: list[str], category_col: str, output_col: str
) -> DataFrame:
    """Compute each category's share of the lots within each group of ``keys``."""
    subtotals = purchases.groupBy(*keys, category_col).agg(F.sum("lots").alias("lots"))
    totals = purchases.groupBy(*keys).agg(F.sum("lots").alias("all_lots"))
    share = col("lots") / col("all_lots")
    return join_aggregate(subtotals, totals, keys).select(
        *keys, category_col, share.alias(output_col)
    )
