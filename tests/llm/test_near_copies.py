"""Tests that MinHash fingerprints estimate Jaccard similarity and that both similarity joins match brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartcast.llm import jobs
from cartcast.llm.arrays import shingles
from cartcast.llm.band_join import BlockSizes
from cartcast.llm.components import find_connected_components, find_local_roots
from cartcast.llm.fingerprints import (
    duplicate_classes,
    fingerprint_similarity,
    with_fingerprint,
)
from cartcast.llm.jaccard_join import (
    BayesianPruner,
    JaccardJoin,
    probability_above_threshold,
)
from cartcast.llm.minhash import MinHash
from cartcast.storage.workspace import Scratch
from tests.compare import create_df, to_sorted_rows, settings
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    cluster_by_brute_force,
    documents,
    prose,
    shingle_set,
    jaccard_similarity,
    replace_random_words,
)

TINY_BLOCKS = BlockSizes(signatures=7, texts=5, shingles=600)


def make_near_duplicate_clusters():
    """Build a large near-threshold cluster, a chain, exact duplicates, a shared passage, and a pair at exactly 0.8."""
    rng = random.Random(5)
    base = prose(rng, 120)
    passage = prose(rng, 80)
    chain_words = prose(rng, 400).split()
    texts = [
        replace_random_words(rng, base, prose(rng, rng.randint(1, 3)).split())
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [base] * 90 + [base.upper().replace(" ", ", ")]
    texts += [f"{passage} {prose(rng, 25)}" for _ in range(30)] + [
        prose(rng, 50) for _ in range(20)
    ]
    texts += ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g"]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base)]


def test_signature_contains_minimum_of_each_universal_hash():
    minhash = MinHash(bands=3, band_size=2)
    hashed = shingles(pa.array([prose(random.Random(0), 40), ""]), 5)
    permutations = list(zip(*minhash.permutations[:, :, 0].tolist()))
    expected = [
        [
            min((a * (x >> 32) + b) % 2**64 >> 32 for x in row.tolist()) % 2**16
            for a, b in permutations
        ]
        for row in hashed
    ]
    assert minhash.values(minhash.signatures(hashed)).tolist() == expected


def test_fingerprint_similarity_estimates_full_text_jaccard_similarity(spark):
    rng = random.Random(1)
    long_text = corpora.make_long_text()
    pairs = [
        (text, replace_random_words(rng, text, ["x"] * n_edits))
        for n_edits in range(0, 120, 3)
        for text in [prose(rng, 300)]
    ]
    pairs += [
        (long_text, long_text[: len(long_text) // 2]),
        (None, ""),
        ("?", "!"),
        ("One, two", "one two"),
    ]
    df = with_fingerprint(
        create_df(spark, "text STRING, other STRING", pairs), fingerprint_col="a"
    )
    df = with_fingerprint(df, text_col="other", fingerprint_col="b").withColumn(
        "none", F.expr("binary(NULL)")
    )
    estimates, null_estimates = zip(
        *df.select(
            fingerprint_similarity("a", "b"), fingerprint_similarity("a", "none")
        ).collect()
    )
    errors = np.array(estimates) - [
        jaccard_similarity(shingle_set(a), shingle_set(b)) for a, b in pairs
    ]
    assert np.abs(errors).max() < 0.13 and abs(errors.mean()) < 0.02
    assert estimates[-3:] == (1, 0, 1) and set(null_estimates) == {None}


def test_with_fingerprint_handles_edge_case_rows_and_column_collisions(spark):
    docs = corpora.with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "fingerprint", F.lit(0)
    )
    result = with_fingerprint(docs).toArrow()
    assert len(result["fingerprint"].unique()) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    corpora.assert_clashing_columns_kept(result)
    assert with_fingerprint(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("matches", "compared"), [(0, 32), (20, 32), (32, 32), (120, 160)]
)
def test_posterior_matches_numerical_integration(matches, compared):
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**matches * (1 - grid) ** (compared - matches)
    assert probability_above_threshold(0.8, matches, compared) == pytest.approx(
        density[grid > 0.8].sum() / density.sum(), 1e-4
    )


@pytest.mark.parametrize(
    ("jaccard", "share_kept"), [(0.1, 0), (0.4, 0), (0.85, 1), (1.0, 1)]
)
def test_pruning_drops_dissimilar_pairs_and_keeps_similar_ones(jaccard, share_kept):
    mismatches = np.random.default_rng(0).random((20_001, 160)) >= jaccard
    mismatches[0] = False
    keep_mask = BayesianPruner(0.8, 1e-6, 160, 32)(
        mismatches.astype(np.uint16), np.zeros(20_000, int), np.arange(1, 20_001)
    )
    assert keep_mask.mean() == share_kept


def test_false_negative_rate_at_threshold_is_below_one_in_100_000():
    join = JaccardJoin()
    match_count_probs = np.ones(1)
    for signature_slice, min_matches in BayesianPruner(
        join.threshold, join.tolerance, join.minhash.size, join.values_per_step
    ).steps:
        for _ in range(signature_slice.start, signature_slice.stop):
            match_count_probs = np.convolve(
                match_count_probs, [1 - join.threshold, join.threshold]
            )
        match_count_probs[:min_matches] = 0
    lsh_miss_prob = (1 - join.threshold**join.minhash.band_size) ** join.minhash.bands
    assert 1 - match_count_probs.sum() + lsh_miss_prob < 1e-5


def test_pruned_pair_stays_pruned_despite_later_matches():
    signatures = np.array(
        [[0] * 160, [1] * 32 + [0] * 128, [0] * 128 + [1] * 32], np.uint16
    )
    assert BayesianPruner(0.8, 1e-6, 160, 32)(
        signatures, np.array([0, 0]), np.array([1, 2])
    ).tolist() == [False, True]


@pytest.mark.parametrize(
    "classes",
    [JaccardJoin().classes, JaccardJoin(blocks=TINY_BLOCKS).classes, duplicate_classes],
    ids=["pruned", "pruned in tiny blocks", "unpruned"],
)
def test_clusters_and_link_counts_match_brute_force(spark, classes):
    rows = make_near_duplicate_clusters()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters_df = classes(corpora.with_clashing_columns(documents(spark, rows)))
        assert Counter(to_sorted_rows(clusters_df)) == Counter(
            cluster_by_brute_force(rows)
        )


def test_dedup_keeps_one_row_per_cluster_and_compares_long_texts_in_full(spark):
    long_text = corpora.make_long_text()
    rows = [
        *EDGE_CASE_ROWS,
        (3, long_text),
        (1, f"{long_text} and a little more"),
        (2, long_text[: len(long_text) // 2]),
    ]
    deduplicated = (
        JaccardJoin()
        .drop_near_copies(corpora.with_clashing_columns(documents(spark, rows)))
        .toArrow()
    )
    assert Counter(deduplicated["doc_id"].to_pylist()) == Counter(
        [-2, -3, -4, -5, -5, None, 2**62, 1, 2]
    )
    corpora.assert_clashing_columns_kept(deduplicated)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    """The cluster has 450 million pairs. The single outlier is still compared with every other document."""
    base = prose(random.Random(2), 60)
    cluster_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{base} page ' || id AS text"
    )
    outlier_df = documents(spark, [(-1, f"a b c d e f g h i j {base}")])
    counts_df = (
        JaccardJoin()
        .classes(cluster_df.union(outlier_df))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert to_sorted_rows(counts_df) == [(-1, 30_000, 30_001)]


def test_empty_input_produces_no_clusters(spark):
    clusters_df = JaccardJoin().classes(documents(spark, []))
    assert (clusters_df.columns, clusters_df.collect()) == (
        ["doc_id", "class_id", "n_links"],
        [],
    )


@pytest.mark.parametrize("job", [jobs.near_copy_classes, jobs.fingerprint_classes])
def test_clustering_jobs_match_brute_force_on_sample_documents(spark, small_shop, job):
    rows = to_sorted_rows(
        corpora.run_corpus_sql(small_shop, "SELECT doc_id, text FROM documents")
    )
    assert to_sorted_rows(job(spark, small_shop)) == cluster_by_brute_force(rows)


def test_connected_components_on_long_path_star_and_loops(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(99, leaf) for leaf in range(50, 99)],
        (45, 45),
        (50, 99),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 50) for node in range(51, 100)
    ]
    with Scratch(spark) as scratch:
        assert (
            to_sorted_rows(
                find_connected_components(
                    create_df(spark, "a BIGINT, b BIGINT", edges), scratch
                )
            )
            == expected
        )
    assert [
        edge
        for edge in enumerate(find_local_roots(100, *np.array(edges).T))
        if edge[0] != edge[1]
    ] == expected
