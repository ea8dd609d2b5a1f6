"""Tests for near-duplicate grouping, against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    replace_random_words,
    lower,
    random_text,
    run_corpus_sql,
    split_on_whitespace,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from tillwatch.llm import banding, near_dedup
from tillwatch.llm.components import connected_components
from tillwatch.llm.jobs import near_duplicates
from tillwatch.llm.jobs_sql import SIMILARITY_GROUPS
from tillwatch.llm.minhash import SimilarityConfig
from tillwatch.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tillwatch.sources.records import create_small_df


def shingle_set(text: str | None) -> set[tuple]:
    words = split_on_whitespace(lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(SIMILARITY_GROUPS, small_dir)
    assert 50 < expected["kept"].to_pylist().count(False) < 500
    assert_same_rows(near_duplicates(spark, small_dir), expected)


@pytest.mark.parametrize("crowded_blocks", [1, 100])
def test_groups_match_brute_force_for_dense_cluster_near_threshold(
    spark, monkeypatch, crowded_blocks
):
    monkeypatch.setattr(banding, "CROWDED_BLOCKS", crowded_blocks)
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(0)
    passage = random_text("passage", 90)
    cluster_texts = [
        replace_random_words(random_text("crowd", 150), n, rng.randint(1, 5))
        for n in range(250)
    ]
    shared_passage_texts = [
        f"{passage} {random_text(n, rng.randint(3, 40))}" for n in range(150)
    ]
    sliding_window_texts = [
        " ".join(random_text("chain", 1000).split()[start : start + 100])
        for start in range(0, 400, 7)
    ]
    # These lengths straddle 256 and 1,024 shingles, so their bitmaps have different widths.
    prefix_texts = [
        random_text("growing", n) for n in (200, 250, 270, 340, 1000, 1100, 1400)
    ]
    texts = cluster_texts + shared_passage_texts + sliding_window_texts + prefix_texts
    rng.shuffle(texts)
    shingle_sets = list(map(shingle_set, texts))
    pairs = combinations(range(len(texts)), 2)
    component_ids = reference_connected_components(
        [
            (a, b)
            for a, b in pairs
            if 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 85 * len(shingle_sets[a] | shingle_sets[b])
        ]
    )
    result = collect_by_id(
        near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(0.85), block_sets=40
        )
    )
    assert 100 < len(component_ids) < len(texts) - 100
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in result.items()
    } == {
        doc_id: (len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in enumerate(shingle_sets)
    }


def test_large_near_duplicate_group_verifies_few_candidate_pairs_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = near_dedup._ExactSetVerifier.confirmed

    def spy_confirmed(verifier, candidates):
        pair_counts.append(candidates.count())
        return original_confirmed(verifier, candidates)

    monkeypatch.setattr(near_dedup._ExactSetVerifier, "confirmed", spy_confirmed)
    base_text = random_text("base", 200)
    groups_df = near_duplicate_groups(
        documents(spark, [replace_random_words(base_text, n, 1) for n in range(3000)]),
        block_sets=100,
    )
    assert Counter(
        (row.component_id, row.group_size) for row in groups_df.collect()
    ) == {(0, 3000): 3000}
    assert sum(pair_counts) <= 3 * 3000


def test_texts_sharing_only_a_passage_avoid_pairwise_block_comparison(
    spark, monkeypatch
):
    max_bucket_sizes = []
    original_in_tiles = banding._in_tiles

    def spy_in_tiles(df, *args):
        if "bucket" in df.columns:
            max_bucket_sizes.append(
                df.groupBy("bucket").count().agg({"count": "max"}).first()[0] or 0
            )
        return original_in_tiles(df, *args)

    monkeypatch.setattr(banding, "_in_tiles", spy_in_tiles)
    monkeypatch.setattr(banding, "CROWDED_BLOCKS", 1)
    passage = random_text("passage", 100)
    texts = [f"{passage} {random_text(n // 2, 40 + n % 2)}" for n in range(2000)]
    groups = collect_by_id(
        near_duplicate_groups(documents(spark, texts), block_sets=10)
    )
    assert {doc_id: row.component_id for doc_id, row in groups.items()} == {
        doc_id: doc_id - doc_id % 2 for doc_id in range(2000)
    }
    assert max_bucket_sizes[0] <= 2 * 10 + 2


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    long_text = random_text("long", 150_000)
    cases = [
        (0, None, 0, 0),
        (1, "", 0, 1),
        (2, " \n", 0, 2),
        (3, "Just\tthree words", 1, 3),
        (4, "just three  WORDS", 1, 3),
        (5, long_text, 149_996, 5),
        (6, replace_random_words(long_text, 0, 500), 149_996, 5),
        (7, random_text("tie", 24), 20, 7),
        (8, random_text("tie", 20), 16, 7),
        (9, random_text("below", 24), 20, 9),
        (10, random_text("below", 19), 15, 10),
        (11, "a " * 50, 1, 11),
        (11, "a " * 50, 1, 11),
        (11, "just three words", 1, 3),
        (None, "a " * 9, 1, 11),
        (None, "no id at all", 1, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [case[1] for case in cases], [case[0] for case in cases])
    )
    groups = near_duplicate_groups(docs).collect()
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in groups
    ) == Counter(
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, _, n_shingles, component_id in cases
    )
    deduped_rows = drop_near_duplicates(docs).collect()
    assert_clashing_columns_preserved(deduped_rows)
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [0, 1, 2, 3, 5, 7, 9, 10, 11, None]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_half_key_collisions_match_distribution_assumed_by_false_negative_rate():
    config = SimilarityConfig(0.8)
    texts = [
        random_text(seed, n_words).encode()
        for seed in range(1500)
        for n_words in (104, 84)
    ]
    signatures = config._sign(texts)
    half_keys = np.hstack(
        [np.array(signatures.field(name).to_pylist()) for name in ("lefts", "rights")]
    )
    n_collisions = (half_keys[0::2] == half_keys[1::2]).sum(axis=1)
    collision_prob = 0.8**4
    assert n_collisions.mean() == pytest.approx(
        2 * config.n_halves * collision_prob, rel=0.02
    )
    assert n_collisions.var() == pytest.approx(
        2 * config.n_halves * collision_prob * (1 - collision_prob), rel=0.15
    )


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2000, n) for n in range(1000, 1300)]
        + [(7, 7), (5, 4)]
    )
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(220)]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), links_per_task
    )
    assert dict(components_df.collect()) == reference_connected_components(edges)
