"""Tests that winnowing flags exactly the same words as a brute-force sliding-window search."""

import random
import re

import pytest

from cartcast.llm import decontamination, jobs, jobs_sql
from cartcast.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    with_contamination,
    words,
)
from tests.compare import assert_tables_equal, create_df, to_sorted_rows, settings
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, WORD_PATTERN, documents, prose

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def find_contamination_by_brute_force(text, items, window):
    def split_words(string):
        return tuple(WORD_PATTERN.findall((string or "").encode().lower().decode()))

    item_ids_by_ngram = {}
    for item_id, item in items:
        for start in range(max(len(split_words(item)) - window + 1, 1)):
            item_ids_by_ngram.setdefault(
                split_words(item)[start : start + window], set()
            ).add(item_id)
    doc_words, matched_ids = split_words(text), set()
    mask = ["."] * len(doc_words)
    for length in {len(ngram) for ngram in item_ids_by_ngram} - {0}:
        for start in range(len(doc_words) - length + 1):
            if item_ids := item_ids_by_ngram.get(doc_words[start : start + length]):
                mask[start : start + length], matched_ids = (
                    "x" * length,
                    matched_ids | item_ids,
                )
    spans = [
        {"start": match.start(), "end": match.end()}
        for match in re.finditer("x+", "".join(mask))
    ]
    return {
        "n_words": len(doc_words),
        "spans": spans,
        "n_hit": mask.count("x"),
        "item_ids": sorted(matched_ids - {None}),
    }


def assert_contamination_marked(spark, rows, items, window=10):
    docs, benchmark = (
        corpora.with_clashing_columns(df)
        for df in (documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items))
    )
    result = with_contamination(docs, benchmark, window).toArrow()
    assert result.num_rows == len(rows) and any(result["n_hit"].to_pylist())
    for row in result.to_pylist():
        expected = find_contamination_by_brute_force(row["text"], items, window)
        assert {name: row[name] for name in expected} == expected
    corpora.assert_clashing_columns_kept(result)


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(10, 10**6), (10, 0), (7, 10**6)]
)
def test_finds_all_matching_windows_despite_fingerprint_ties(
    spark, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(window)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "A,", "b"], k=n_words))

    items = [(i, make_text(rng.choice([6, 9, 10, 11, 25]))) for i in range(12)] + [
        (20, "b " * 4),
        (21, "a " * 12),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_contamination_marked(
            spark,
            [(doc_id, make_text(doc_id % 70)) for doc_id in range(280)],
            items,
            window,
        )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = prose(random.Random(1), 30, "bb")
    items = [(1, item), (1, item), (10, item), (2, "ONE"), (None, "without an id")]
    items += [(3, None), (4, "?"), (5, "iß σας")]
    nine_gram, ten_gram = (" ".join(item.split()[5:stop]) for stop in (14, 15))
    rows = [
        *EDGE_CASE_ROWS,
        (1, nine_gram),
        (2, f"x {ten_gram}.\n{ten_gram}"),
        (3, f"{corpora.make_long_text()} {item}"),
    ]
    assert_contamination_marked(spark, rows, items)
    cleaned_df = drop_contaminated(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert to_sorted_rows(cleaned_df.select("doc_id")) == [
        (None,),
        (-5,),
        (-4,),
        (-3,),
        (-2,),
        (-1,),
        (1,),
        (2**62,),
    ]


def test_empty_inputs_produce_no_matches(spark):
    docs = documents(spark, [(1, "two words")])
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, "words")])
    assert [
        tuple(row) for row in with_contamination(docs, benchmark.limit(0)).collect()
    ] == [(1, "two words", 2, [], 0, [])]
    assert with_contamination(docs.limit(0), benchmark).collect() == []


def test_winnowing_selects_about_two_in_seven_kgrams(spark):
    docs = documents(spark, [(1, prose(random.Random(0), 7000))])
    fingerprints_df = Winnowing(10).select(
        docs.select(docs.doc_id.alias("row"), words("text").alias("words")), reach=10
    )
    assert fingerprints_df.count() == pytest.approx(2000, rel=0.05)


def test_benchmark_overlap_job_matches_reference_sql(spark, medium_shop):
    expected = corpora.run_corpus_sql(medium_shop, jobs_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(jobs.benchmark_overlap(spark, medium_shop), expected)
