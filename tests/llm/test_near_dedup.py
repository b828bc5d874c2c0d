"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm import chosen_path
from lotledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from lotledger.llm.queries import near_copies
from lotledger.llm.shingles import (
    distinct,
    hash_shingles,
    shingle_set,
    minhash_signature,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    nulls_last,
    generate_text,
    read_document_texts,
    words,
)
from tests.support import rows_of


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def reference_near_dedup(rows: list[tuple], width: int, threshold: str) -> Counter:
    rows = sorted(rows, key=lambda row: nulls_last(row[0]))
    sets, roots = [shingles(text, width) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return Counter(
        (doc_id, len(sets[i]), rows[roots[i]][0], roots[i] == i)
        for i, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(original: list[str], seed: int, edits: int) -> str:
    rng, tokens = random.Random(seed), list(original)
    for index in rng.sample(range(len(tokens)), edits):
        tokens[index] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def make_near_duplicate_rows() -> list[tuple]:
    line = words("line", 400)
    page = words("page", 120)
    passage = generate_text("passage", 100)
    texts = [
        # Each sliding window is similar only to its neighbours, so clustering must be transitive.
        *(" ".join(line[start : start + 100]) for start in range(0, 300, 6)),
        # Many variants of one page, some just above and some just below the similarity threshold.
        *(apply_random_edits(page, seed, edits=seed % 6) for seed in range(150)),
        # These share a long passage but are not near duplicates, except for one pair.
        *(f"{passage} {generate_text(seed, 16)}" for seed in range(60)),
        f"{passage} {generate_text(0, 15)} closer",
        *(generate_text(("alone", seed), 50) for seed in range(30)),
        LONG_TEXT.upper() + " and more",
        LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text("another half", 30_000),
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.concurrent
def test_chains_dense_clusters_and_edge_cases_match_reference_with_small_tiles(
    documents,
):
    rows = make_near_duplicate_rows()
    result_df = find_near_duplicates(
        documents(rows), 3, 0.85, small_node=4, tile_members=16
    )
    assert Counter(rows_of(result_df.drop("text_hash"))) == reference_near_dedup(
        rows, 3, "0.85"
    )


@pytest.mark.concurrent
def test_pairs_match_at_threshold_but_not_below(documents):
    first, second = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    texts = map(" ".join, [first, first[:84], second, second[:83]])
    docs = documents(
        [*enumerate(texts), (5, None), (5, None), (6, "Hi"), (6, "hi"), (1, "other")]
    )
    deduped_rows = rows_of(drop_near_duplicates(docs))
    assert [row[0] for row in deduped_rows] == [0, 1, 2, 3, 5, 5, 6]
    assert deduped_rows[1][1] == "other"
    assert set(deduped_rows) <= set(rows_of(docs))


@pytest.mark.concurrent
def test_sample_corpus_matches_reference(spark, sample_dirs):
    data_dir = sample_dirs["small"]
    expected = reference_near_dedup(read_document_texts(data_dir), 3, "0.85")
    assert not all(is_kept for *_, is_kept in expected)
    assert Counter(rows_of(near_copies(spark, data_dir))) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\u00a0\x00", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_hashed_and_raw_shingle_counts_match_reference(texts, width):
    expected = [len(shingles(text, width)) for text in texts]
    assert [
        len(distinct(row)) for row in hash_shingles(pa.array(texts), width)
    ] == expected
    assert [len(shingle_set(text.encode(), width)) for text in texts] == expected


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_chosen_path_trees_reach_target_recall_at_threshold(recall):
    tokens = np.random.default_rng(1).integers(2**64, size=(2000, 200), dtype=np.uint64)
    num_trees = chosen_path.required_tree_count(0.8, recall)
    leaves = []
    for sets in (tokens[:, :180], tokens[:, 20:]):
        paths = chosen_path.compute_tree_paths(
            np.stack([minhash_signature(row) for row in sets]), num_trees
        )
        leaves.append(np.array(paths.to_pylist())[:, :, -1])
    miss_rate = 1 - (leaves[0] == leaves[1]).any(axis=1).mean()
    assert 0 < miss_rate <= 1.3 * (1 - recall)


@pytest.mark.parametrize(
    "options", [{"shingle_words": 0}, {"similarity": 1.1}, {"recall": 1}]
)
def test_rejects_invalid_options(documents, options):
    with pytest.raises(ValueError):
        find_near_duplicates(documents([]), **options)
