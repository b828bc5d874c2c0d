"""Test the generic operators against naive reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise, permutations, product
from statistics import median

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, row_number

from lotledger.operators import similarity
from lotledger.operators.communities import find_communities
from lotledger.operators.graphs import (
    connected_components,
    earliest_arrivals,
    page_rank,
    shortest_hops,
)
from lotledger.operators.medians import compute_medians
from lotledger.operators.ordered import add_running_totals, add_lag_and_lead
from lotledger.operators.similarity import (
    links_within_one_edit,
    pairs_within_one_edit,
    similar_sets,
)
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def frame(spark, tmp_path_factory):
    def create_df(rows, *columns):
        path = str(tmp_path_factory.mktemp("rows") / "rows.parquet")
        pd.DataFrame(list(rows), columns=columns).to_parquet(path)
        return spark.read.parquet(path)

    return create_df


@pytest.mark.concurrent
def test_running_totals_handle_keys_and_ties_across_partition_boundaries(spark):
    # Key 0 holds two thirds of the rows, and half of those share the same sort value.
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "if(id % 3 < 2, 0, id % 17) AS key",
        "if(id % 3 = 0, 50, pmod(hash(id), 100)) AS step",
        "id % 11 - 4 AS amount",
    )
    expected = F.sum("amount").over(Window.partitionBy("key").orderBy("step"))
    result_df = add_running_totals(df, ["key"], ["step"], {"total": col("amount")})
    assert rows_of(result_df) == rows_of(df.withColumn("total", expected))


@pytest.mark.concurrent
@pytest.mark.parametrize("size", [1, 9, 2000])
def test_lag_and_lead_cross_partition_boundaries(spark, size):
    df = spark.range(size).selectExpr(
        "if(id % 3 < 2, 0, id % 17) AS key", "id", "nullif(id % 5, 0) AS value"
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = (
        column.over(window) for column in (row_number(), lag("value"), lead("id"))
    )
    result_df = add_lag_and_lead(df, ["key"], ["id"], ["value"])
    assert rows_of(
        result_df.select("id", "position", "previous.value", col("next.id") + 0)
    ) == (rows_of(df.select("id", *expected)))


def test_medians_of_odd_even_and_repeated_values(frame):
    groups = dict(enumerate([[5], [1, 2], [3, 1, 8], [1, 1, 1, 9], [1, 1, 4, 4]]))
    rows = [
        (key, Decimal(value) / 100)
        for key, values in groups.items()
        for value in values
    ]
    result_df = compute_medians(frame(rows, "key", "value"), ["key"], "value")
    assert dict(rows_of(result_df)) == {
        key: Decimal(median(groups[key])) / 100 for key in groups
    }


@pytest.mark.concurrent
def test_shortest_hops_on_long_cycle(frame):
    cycle = [(node, (node + 1) % 10) for node in range(10)]
    result_df = shortest_hops(frame([*cycle, *cycle, (3, 3)], "source", "target"))
    assert rows_of(result_df) == [
        (a, b, (b - a) % 10) for a, b in permutations(range(10), 2)
    ]


@pytest.mark.concurrent
def test_connected_components_of_chain_star_and_pair(frame):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 150)),
        (201, 200),
        (200, 201),
    ]
    result_df = connected_components(frame(edges, "source", "target"))
    assert rows_of(result_df) == [
        (node, node // 100 * 100) for node in [*range(151), 200, 201]
    ]


@pytest.mark.concurrent
def test_earliest_arrivals_reach_more_nodes_via_longer_but_earlier_path(frame):
    edges = [("a", "d", 9), ("a", "b", 1), ("b", "c", 2), ("c", "d", 3), ("d", "e", 4)]
    too_early = [("a", "x", 0), ("e", "y", 4)]
    result_df = earliest_arrivals(
        frame(edges + too_early, "source", "target", "time"),
        frame([("a", 0)], "node", "reached"),
    )
    assert rows_of(result_df) == [("a", 0), ("b", 1), ("c", 2), ("d", 3), ("e", 4)]


@pytest.mark.concurrent
@pytest.mark.parametrize("iterations", [0, 1, 12])
def test_page_rank_matches_reference_power_iteration(frame, iterations):
    weights = {0: {1: 3, 2: 1}, 1: {0: 2, 3: 5}, 2: {}, 3: {}, 4: {0: 1}}
    scores = dict.fromkeys(weights, 1 / 5)
    for _ in range(iterations):
        contributions = defaultdict(float)
        for node, targets in weights.items():
            targets = targets or dict.fromkeys(weights, 1)
            for target, weight in targets.items():
                contributions[target] += scores[node] * weight / sum(targets.values())
        scores = {node: 0.15 / 5 + 0.85 * contributions[node] for node in weights}
    edges = [
        (node, *edge) for node, targets in weights.items() for edge in targets.items()
    ]
    result_df = page_rank(frame(edges, "source", "target", "weight"), iterations)
    assert dict(rows_of(result_df)) == pytest.approx(scores, rel=1e-12)


@pytest.mark.concurrent
def test_find_communities_recovers_ring_of_cliques(frame):
    cliques = [(a, b) for a, b in combinations(range(40), 2) if a // 8 == b // 8]
    connecting_edges = [(start + 7, (start + 8) % 40) for start in range(0, 40, 8)]
    edges_df = frame(
        [(*pair, 1) for pair in cliques + connecting_edges],
        "source",
        "target",
        "weight",
    )
    result_df = find_communities(edges_df).select("node", "community")
    assert rows_of(result_df) == [(node, node // 8 * 8) for node in range(40)]


@pytest.mark.concurrent
def test_find_communities_reaches_near_optimal_modularity_on_ring(frame):
    num_nodes = 900
    ring = [(node, (node + 1) % num_nodes, 1) for node in range(num_nodes)]
    result_df = find_communities(frame(ring, "source", "target", "weight")).select(
        "node", "community"
    )
    community = dict(rows_of(result_df))
    internal_fraction = (
        sum(community[a] == community[b] for a, b, _ in ring) / num_nodes
    )
    expected_fraction = sum(
        (size / num_nodes) ** 2 for size in Counter(community.values()).values()
    )
    # Modularity is maximized by 30 communities of 30 consecutive nodes.
    assert internal_fraction - expected_fraction > 1 - 2 / 30 - 0.015


def _edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = _edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, _edit_distance(a[1:], b) + 1, _edit_distance(a, b[1:]) + 1
    )


@pytest.mark.concurrent
def test_one_edit_pairs_match_brute_force_on_short_and_duplicate_strings(frame):
    texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("aé🐄", repeat=size)
    ]
    items = list(enumerate(texts + ["aé"] * 20 + ["a"] * 7))
    distances = (
        (a, b, _edit_distance(x, y)) for (a, x), (b, y) in combinations(items, 2)
    )
    result_df = pairs_within_one_edit(frame(items, "id", "text"), tile_size=3)
    assert rows_of(result_df) == [pair for pair in distances if pair[2] <= 1]


def test_duplicate_names_produce_one_link_each(frame):
    items = enumerate(["ann"] * 500 + ["anne", "bob"])
    links = rows_of(links_within_one_edit(frame(items, "id", "text")))
    assert sorted(map(sorted, links)) == [[0, other_id] for other_id in range(1, 501)]


@pytest.mark.concurrent
def test_single_edit_is_detected_anywhere_in_long_string(frame):
    text = "".join(random.Random(1).choices("abcdefgh", k=200 * 512))
    variants = [
        text,
        "x" + text,
        text[:1024] + "y" + text[1025:],
        text[:-1],
        "zz" + text[2:],
    ]
    result_df = pairs_within_one_edit(frame(enumerate(variants), "id", "text"))
    assert rows_of(result_df) == [(0, 1, 1), (0, 2, 1), (0, 3, 1)]


@pytest.mark.concurrent
@pytest.mark.parametrize(("threshold", "min_size"), [("1/2", 5), ("3/10", 1), ("1", 2)])
def test_similar_sets_matches_brute_force_jaccard(frame, threshold, min_size):
    rng = random.Random(1)
    sets = [{0, *rng.sample(range(16), rng.randint(0, 12))} for _ in range(150)]
    sets += [set(range(300)), set(range(150)), set(range(100, 400))]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= min_size
        and len(x & y) >= Fraction(threshold) * len(x | y)
    ]
    rows = [(set_id, token) for set_id, tokens in enumerate(sets) for token in tokens]
    members_df = frame(rows, "id", "token")
    assert expected
    assert rows_of(similar_sets(members_df, Fraction(threshold), min_size)) == expected


def test_similar_sets_prunes_candidates_and_finds_known_pairs(frame, monkeypatch):
    rng, num_sets = random.Random(1), 3000
    sets = [set(rng.sample(range(200), 8)) for _ in range(num_sets)]
    expected = [(base_id, num_sets + base_id, 6, 0.6) for base_id in range(40)]
    for base_id, *_ in expected:
        new_tokens = rng.sample(sorted(set(range(200)) - sets[base_id]), 2)
        sets.append({*rng.sample(sorted(sets[base_id]), 6), *new_tokens})
    rows = [(set_id, token) for set_id, tokens in enumerate(sets) for token in tokens]

    signature_dfs = []
    original_signatures = similarity._signatures

    def capture_signatures(*args):
        signature_dfs.append(original_signatures(*args))
        return signature_dfs[-1]

    monkeypatch.setattr(similarity, "_signatures", capture_signatures)
    result_df = similar_sets(
        frame(rows, "id", "token"), Fraction(1, 2), min_size=5, tile_size=4
    )
    assert rows_of(result_df) == expected

    # Candidate pairs must stay rare even though over a quarter of all pairs share a token.
    pair_counts_df = (
        signature_dfs[0].groupBy("signature").agg(count_if("as_smaller") * count("*"))
    )
    assert (
        sum(num_pairs for _, num_pairs in rows_of(pair_counts_df)) < 0.01 * num_sets**2
    )
