"""Exact similarity joins that avoid an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    reverse,
    right,
    sequence,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from lotledger.operators.joins import join_aggregate
from lotledger.operators.ordered import add_running_totals
from lotledger.session import get_shuffle_partitions
from lotledger.sources.scratch import checkpoint

# Items sharing a text or signature are joined in tiles of about this size, spread across all tasks.
TILE_SIZE = 500

_CHUNK_LENGTH = 512

# Sets up to this size join on token pairs. Larger sets have too many pairs and use single tokens.
_MAX_PAIRED_SIZE = 64


def pairs_within_one_edit(items: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` whose ``text`` is within one edit, with the ``distance``.

    Texts are deduplicated before comparison, each represented by its minimum ID.
    """
    texts = checkpoint(
        items.groupBy("text").agg(
            F.min("id").alias("text_id"), ceil(count("*") / tile_size).alias("tiles")
        )
    )
    members = join_aggregate(items, texts, ["text"]).select(
        "id", "text_id", pmod(xxhash64("id"), "tiles").alias("tile")
    )
    pair_cols = ["text_id_a", "text_id_b", "tiles_a", "tiles_b", "distance"]
    exact_matches = texts.select("text_id", "text_id", "tiles", "tiles", lit(0)).toDF(
        *pair_cols
    )
    fuzzy_matches = _find_one_edit_pairs(texts).withColumn("distance", lit(1))

    pairs = exact_matches.union(fuzzy_matches.select(*pair_cols))
    for side in "ab":
        join_keys = [f"text_id_{side}", f"tile_{side}"]
        tiles = explode(sequence(lit(0), col(f"tiles_{side}") - 1))
        tiled_pairs = _repartition_for_fanout(
            pairs.withColumn(f"tile_{side}", tiles), *join_keys
        )
        pairs = tiled_pairs.join(_add_column_suffix(members, side), join_keys)
    return pairs.filter((col("distance") == 1) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "distance",
    )


def links_within_one_edit(items: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` edges with the same connectivity as ``pairs_within_one_edit``.

    Items with identical text link only to their minimum ID, so edges grow linearly with duplicates.
    """
    texts = checkpoint(items.groupBy("text").agg(F.min("id").alias("text_id")))
    exact_matches = join_aggregate(items, texts, ["text"]).filter(
        col("id") != col("text_id")
    )
    fuzzy_matches = _find_one_edit_pairs(texts).select("text_id_a", "text_id_b")
    return (
        exact_matches.select("id", "text_id")
        .union(fuzzy_matches)
        .toDF("source", "target")
    )


def _find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    return (
        _one_edit_candidates(texts)
        .join(_add_column_suffix(texts, "a"), "text_id_a")
        .join(_add_column_suffix(texts, "b"), "text_id_b")
        .filter(_differ_only_after(col("before"), col("text_a"), col("text_b")))
    )


def _one_edit_candidates(texts: DataFrame) -> DataFrame:
    """Find text pairs whose prefix and suffix hashes match around a single edit position.

    A position is a character or an adjacent gap. Two different characters there are a substitution,
    and a character against a gap is an insertion. Barring hash collisions, every match is therefore
    a true pair, and the alphabet size bounds the number of texts sharing a hash.
    """
    text, length = col("text"), col("length")
    positions = (
        _repartition_for_fanout(texts, "text_id")
        .withColumns({"length": F.length(text), "reversed": reverse(text)})
        .withColumns(
            {
                "forwards": _split_into_chunks(text),
                "backwards": _split_into_chunks(col("reversed")),
            }
        )
        .withColumn("place", explode(sequence(lit(0), 2 * length)))
    )
    # Even positions are gaps and odd positions are characters.
    prefix_len = shiftright("place", 1)
    suffix_len = shiftright(2 * length - col("place"), 1)
    signature = xxhash64(
        _prefix_hash("forwards", prefix_len), _prefix_hash("backwards", suffix_len)
    )
    # Spark estimates exploded rows at their input size and might try to broadcast them.
    variants = positions.select("text_id", signature, prefix_len).hint("merge")
    join_keys = ["rest", "before"]
    return (
        variants.toDF("text_id_a", *join_keys)
        .join(variants.toDF("text_id_b", *join_keys), join_keys)
        .filter(col("text_id_a") < col("text_id_b"))
        .groupBy("text_id_a", "text_id_b")
        .agg(F.min("before").alias("before"))
    )


def _differ_only_after(before: Column, a: Column, b: Column) -> Column:
    """Check whether two texts differ by at most a single edit at offset ``before``."""
    suffix_len = greatest(F.length(a), F.length(b)) - before - 1
    return (
        (F.abs(F.length(a) - F.length(b)) <= 1)
        & (left(a, before) == left(b, before))
        & (right(a, suffix_len) == right(b, suffix_len))
    )


def _split_into_chunks(text: Column) -> Column:
    """Split a text into chunks, each with a hash of all preceding characters."""

    def build_chunk(start: Column) -> Column:
        characters = substr(text, start + 1, lit(_CHUNK_LENGTH))
        return struct(
            xxhash64(left(text, start)).alias("before"), characters.alias("own")
        )

    return transform(sequence(lit(0), F.length(text), lit(_CHUNK_LENGTH)), build_chunk)


def _prefix_hash(chunks_col: str, length: Column) -> Column:
    """Hash the first ``length`` characters, reading only one chunk regardless of text length."""
    chunk = get(chunks_col, (length / _CHUNK_LENGTH).cast("int"))
    return xxhash64(chunk.before, left(chunk.own, length % _CHUNK_LENGTH))


def similar_sets(
    members: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return set pairs with Jaccard ``similarity`` >= ``threshold`` and their ``shared`` count.

    ``members`` has a row per ``id`` and ``token``. Sets under ``min_size`` are excluded. Overlap is
    counted only for pairs that pass lossless filters, and no full set is collected into one row.
    """
    members = checkpoint(members.select("id", "token").distinct())
    bit = expr("shiftleft(1L, int(pmod(xxhash64(token), 64)))")
    set_stats = members.groupBy("id").agg(
        count("*").alias("size"), bit_xor(bit).alias("parity")
    )
    frequencies = members.groupBy("token").agg(count("*").alias("frequency"))
    with_stats = join_aggregate(
        members, set_stats.filter(col("size") >= min_size), ["id"]
    )
    with_frequency = join_aggregate(with_stats, frequencies, ["token"])
    ranked = add_running_totals(
        with_frequency, ["id"], ["frequency", "token"], {"rank": lit(1)}
    )

    overlaps = (
        _generate_candidate_pairs(checkpoint(ranked), threshold, min_size, tile_size)
        .join(members.toDF("id_a", "token"), "id_a")
        .join(members.toDF("id_b", "token"), ["id_b", "token"])
        .groupBy("id_a", "id_b", "sizes")
        .agg(count("*").alias("shared"))
    )
    return overlaps.filter(
        _meets_threshold(col("shared"), col("sizes"), threshold)
    ).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "shared",
        (col("shared") / (col("sizes") - col("shared"))).alias("similarity"),
    )


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: Fraction, min_size: int, tile_size: int
) -> DataFrame:
    """Return pairs, smaller set first, that share a signature and pass the cheap filters.

    The parity bitmaps prune most false positives: each differing bit implies an unshared token.
    Sets with a hot signature are joined in tiles, which are spread across all tasks.
    """
    signatures = checkpoint(_signatures(ranked, threshold, min_size))
    counts = signatures.groupBy("signature").agg(
        ceil(count_if("as_smaller") / tile_size).alias("tiles"),
        count("*").alias("sets"),
    )
    candidates = join_aggregate(
        signatures, counts.filter("tiles > 0 AND sets > 1"), ["signature"]
    )
    tile_id = pmod(xxhash64("id"), col("tiles"))
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    smaller = _add_column_suffix(
        candidates.filter("as_smaller").withColumn("tile", tile_id), "a"
    )
    larger = _add_column_suffix(candidates.withColumn("tile", all_tiles), "b")

    size_sum = col("size_a") + col("size_b")
    hamming_distance = bit_count(col("parity_a").bitwiseXOR(col("parity_b")))
    max_overlap = least("left_a", "left_b", shiftright(size_sum - hamming_distance, 1))
    return (
        _repartition_for_fanout(smaller, "signature_a", "tile_a")
        .join(
            larger.hint("merge"), expr("signature_a = signature_b AND tile_a = tile_b")
        )
        .filter(struct("size_a", "id_a") < struct("size_b", "id_b"))
        .filter(_meets_threshold(max_overlap, size_sum, threshold))
        .select("id_a", "id_b", size_sum.alias("sizes"))
        .distinct()
    )


def _signatures(ranked: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Generate prefix-filter signatures. Similar sets share at least one (Xiao 2008; Wang 2012).

    With tokens ranked from rare to common, enough must follow the first shared ones to meet the
    threshold; ``left`` is the maximum possible overlap. Common tokens rank last, so they generate
    no candidates, and two rare tokens are far more selective than one. A signature with enough
    remaining tokens to match even a larger set is marked ``as_smaller``.
    """
    size = col("size")
    remaining = col("size") - col("rank") + 1
    min_size_sum = size + greatest(lit(min_size), floor(size * float(threshold)))
    may_match_on_one_token = _meets_threshold(lit(1), min_size_sum, threshold)
    may_match_large_set = size > int(_MAX_PAIRED_SIZE * threshold)
    token_signatures = ranked.filter(
        may_match_on_one_token | may_match_large_set
    ).select(
        "id",
        "size",
        "parity",
        xxhash64("token").alias("signature"),
        remaining.alias("left"),
    )
    in_pair_prefix = _meets_threshold(remaining + 1, min_size_sum, threshold)
    pair_signatures = (
        ranked.filter((size <= _MAX_PAIRED_SIZE) & in_pair_prefix)
        .groupBy("id", "size", "parity")
        .agg(sort_array(collect_list(struct("rank", "token"))).alias("prefix"))
        .select("*", inline("prefix"))
        .withColumn(
            "first", explode(F.slice("prefix.token", 1, col("rank").cast("int") - 1))
        )
        .select("id", "size", "parity", xxhash64("first", "token"), remaining + 1)
    )
    return (
        token_signatures.union(pair_signatures)
        .filter(_meets_threshold(col("left"), min_size_sum, threshold))
        .withColumn("as_smaller", _meets_threshold(col("left"), 2 * size, threshold))
    )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, using more tasks than Spark would choose for the input size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def _add_column_suffix(rows: DataFrame, side: str) -> DataFrame:
    return rows.toDF(*(f"{column}_{side}" for column in rows.columns))
