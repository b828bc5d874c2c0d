"""Merging many changes into a large table shuffles the changed rows, not the whole table."""

from pyspark.sql.functions import col

from lotledger.operators import joins
from lotledger.operators.changes import merge
from lotledger.session import configured, defaulting
from lotledger.sources.tables import PARTITION_BYTES, Partitioning, VersionedTable
from tests.support import plan_of, rows_of


def test_table_with_few_partitions_is_written_without_shuffle(spark, out_dir, written):
    table = VersionedTable(spark, out_dir, Partitioning("id", lambda: 700))
    with configured(spark, {PARTITION_BYTES: "100"}):
        table.replace(spark.range(0, 500, 1, 2))
    assert "Exchange" not in plan_of(written[0])
    assert table.read().count() == 500
    partition_rows = rows_of(table.read(near=spark.range(7, 8)))
    assert (7,) in partition_rows and len(partition_rows) < 100


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10).select(col("id").cast("int"))
    candidates, unmatched = map(
        rows_of, joins.split_by_bloom_filter(spark.range(20_000), [col("id")], keys_df)
    )
    assert set(rows_of(keys_df)) <= set(candidates) and len(candidates) < 2100
    assert sorted(candidates + unmatched) == [(i,) for i in range(20_000)]


def test_large_merge_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SIEVE_ROW_BITS", 1)
    target_df = spark.range(900).selectExpr(
        "nullif(id % 600, 3) AS key", "'old' AS value"
    )
    changes_df = spark.range(0, 700, 3).selectExpr(
        "nullif(id, 3) AS key",
        "'new' AS value",
        "if(id % 2 = 0, 'delete', 'update') AS op",
    )
    expected = rows_of(merge(target_df, changes_df, ["key"]))
    with configured(spark, {joins.BROADCAST_KEYS_CONF: "10"}):
        merged_df = merge(target_df, changes_df, ["key"])
    assert "bit_or" in plan_of(merged_df)
    assert rows_of(merged_df) == expected


def test_config_default_persists_until_last_context_exits_and_respects_explicit_value(
    spark,
):
    conf_key = "spark.lotledger.example"
    first_context = defaulting(spark, conf_key, "1")
    second_context = defaulting(spark, conf_key, "1")
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "1"
    assert spark.conf.get(conf_key, None) is None
    with configured(spark, {conf_key: "2"}), defaulting(spark, conf_key, "1"):
        assert spark.conf.get(conf_key) == "2"
