"""Tests for the shingle-based Jaccard similarity join against a brute-force reference."""

import random
import re
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import batches, crowds, jaccard_join, minhash
from tallymill.llm.minhash import Similarity
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, rows


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = re.findall(r"[^ \t-\r]+", text or "")
        return {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }

    shingle_sets, degrees, cluster_ids = (
        list(map(build_shingles, texts)),
        [0] * len(texts),
        list(range(len(texts))),
    )
    for a, b in combinations(range(len(texts)), 2):
        if 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (n, c, cluster_ids.count(c), degrees[n], n == c)
        for n, c in enumerate(cluster_ids)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_nodes", [8, jaccard_join.BLOCK_NODES])
def test_degrees_and_clusters_match_brute_force(spark, like_a_cluster, block_nodes):
    rng = random.Random(0)
    source_words = generate_text(1, 500).split()
    near_duplicates = [
        apply_random_edits(generate_text(0, 150), rng.randrange(4), rng)
        for _ in range(150)
    ]
    sliding_windows = [
        " ".join(source_words[start : start + 100]) for start in range(0, 400, 8)
    ]
    at_threshold = [
        generate_text(seed, n_words)
        for seed in range(10, 60)
        for n_words in (54, 44, 35)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(seed, 12)}" for seed in range(100, 160)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *sliding_windows,
        *at_threshold,
        *shared_prefix_texts,
        "a " * 9,
        "a " * 5,
    ]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    clusters_df = jaccard_join.find_similarity_classes(docs, block_nodes=block_nodes)
    assert_rows(clusters_df.drop("key"), brute_force_clusters(texts))


def count_materialized_rows(stored_steps, prefix: str) -> int:
    return sum(
        step.rows.count() for step in stored_steps if step.folder.startswith(prefix)
    )


def test_dense_cluster_degrees_are_computed_without_enumerating_pairs(
    spark, stored_steps
):
    n_docs, text = 1500, generate_text(0, 100)
    docs = documents(spark, [(n, f"{text} {n % 1000}") for n in range(n_docs)])
    clusters_df = jaccard_join.find_similarity_classes(docs)[
        "class_id", "n_links"
    ].distinct()
    assert rows(clusters_df) == [(0, n_docs - 1)]
    assert count_materialized_rows(stored_steps, "clusters") == 0
    assert count_materialized_rows(stored_steps, "links") == 1000


def test_dedup_of_loosely_connected_clusters_matches_brute_force(spark, stored_steps):
    rng = random.Random(3)
    base_text = generate_text(0, 150)
    originals = [
        base_text,
        apply_random_edits(base_text, 6, rng),
        generate_text(1, 150),
    ]
    near_duplicates = [
        apply_random_edits(text, rng.randint(1, 4), rng)
        for text in originals
        for _ in range(100)
    ]
    texts = [*near_duplicates, *originals]
    deduped_df = jaccard_join.drop_near_duplicates(
        documents(spark, enumerate(texts)), block_nodes=16
    )
    assert_rows(
        deduped_df.select("doc_id"),
        [(n,) for n, *_, is_kept in brute_force_clusters(texts) if is_kept],
    )
    assert count_materialized_rows(stored_steps, "core_members") > 100


@pytest.mark.parametrize("seed", range(10))
def test_core_predicates_select_a_clique_or_connected_subgraph(seed):
    rng = random.Random(seed)
    original = generate_text(seed, rng.randint(100, 300))
    texts = [apply_random_edits(original, i % 7, rng) for i in range(60)]
    shingle_sets = minhash.build_shingle_sets(pa.array(texts), Similarity())

    def cluster_core_members(predicate: crowds.CorePredicate) -> list[tuple]:
        core_mask = predicate(
            shingle_sets, shingle_sets[: crowds.CONSENSUS_SAMPLE_SIZE], Similarity()
        )
        return brute_force_clusters(list(compress(texts, core_mask)))

    clique, connected = map(
        cluster_core_members, (crowds.all_linked, crowds.all_connected)
    )
    assert 1 < len(clique) < len(connected)
    assert {degree for *_, degree, _ in clique} == {len(clique) - 1}
    assert {cluster_id for _, cluster_id, *_ in connected} == {0}


def test_keeps_one_row_per_cluster_with_long_texts_nulls_and_duplicate_rows(spark):
    long_text = generate_text(0, 200_000)
    different_suffix_text = f"{generate_text(0, 150_000)} {generate_text(1, 50_000)}"
    expected = [
        (5, long_text),
        (5, different_suffix_text),
        (None, generate_text(2, 9)),
        (1, None),
    ]
    duplicates = [
        (None, f"{long_text} more"),
        (5, long_text),
        (None, generate_text(2, 9)),
        (2, " "),
    ]
    deduped_df = jaccard_join.drop_near_duplicates(
        documents(spark, duplicates + expected)
    )
    assert_rows(deduped_df, rows(documents(spark, expected)))


def test_pruning_threshold_is_where_posterior_crosses_tolerance():
    rates = (np.arange(100_000) + 0.5) / 100_000

    def compute_posterior(n_matches: int, n_compared: int) -> float:
        density = rates**n_matches * (1 - rates) ** (n_compared - n_matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    for n_compared in (32, 96, 160):
        min_matches = Similarity().fewest_matches(n_compared)
        assert (
            compute_posterior(min_matches - 1, n_compared)
            < 1e-6
            <= compute_posterior(min_matches, n_compared)
        )


@pytest.mark.parametrize(("shared", "survivors"), [(80, 2000), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    texts = [
        generate_text(seed, n_shingles + 4)
        for seed in range(2000)
        for n_shingles in (100, shared)
    ]
    signatures = minhash.to_signature_matrix(
        minhash.sketch(pa.array(texts), Similarity())[1]
    )
    left_idx = np.arange(0, len(texts), 2)
    match_rates = (signatures[left_idx] == signatures[left_idx + 1]).mean(axis=1)
    jaccard = shared / 100
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.01)
    assert match_rates.var() == pytest.approx(jaccard * (1 - jaccard) / 160, rel=0.15)
    assert (
        len(Similarity().promising(signatures, left_idx, left_idx + 1)[0]) == survivors
    )


def test_rebatch_never_splits_a_group_across_batches():
    batch_keys = [[1, 1], [1, 2], [], [2], [2], [3, 3], [4, 5]]
    input_batches = (
        pa.record_batch({"group": pa.array(keys, pa.int64())}) for keys in batch_keys
    )
    rebatched = [
        batch["group"].to_pylist()
        for batch in batches.rebatch_by_group(input_batches, "group")
    ]
    assert rebatched == [[1, 1, 1], [2, 2, 2], [3, 3, 4], [5]]
