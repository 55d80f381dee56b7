"""Tests that frequent lines are removed regardless of batching and that line frequency index updates are idempotent."""

import random
from collections import Counter

import pytest

from cartcast.llm import jobs, jobs_sql
from cartcast.llm.line_dedup import clean_batch, drop_frequent_lines
from cartcast.llm.line_runs import LineFrequencyIndex
from tests.compare import (
    assert_tables_equal,
    get_final_plan,
    create_df,
    to_sorted_rows,
    settings,
)
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def dedup_lines_by_brute_force(rows, corpus_rows, min_docs):
    def normalise(line):
        return line.encode().strip().lower()

    doc_freq = Counter(
        line
        for _, text in corpus_rows
        for line in set(map(normalise, (text or "").split("\n")))
    )
    cleaned_rows = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalise(line) or doc_freq[normalise(line)] < min_docs
        ]
        cleaned_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return Counter(cleaned_rows)


def crawl(seed, n_docs):
    """Generate documents whose lines range from very frequent to unique and vary in case and whitespace."""
    rng = random.Random(seed)
    templates = [
        "line {}",
        "LINE {}",
        " Line {}\r",
        "\tline {}\v\f",
        "line {}\N{NO-BREAK SPACE}",
        "é{}",
        "É{}",
        "",
        " ",
    ]
    return [
        (
            seed * 1000 + i,
            "\n".join(
                rng.choice(templates).format(int(rng.expovariate(0.1)))
                for _ in range(i % 9)
            ),
        )
        for i in range(n_docs)
    ]


def create_hashes_df(spark, *lines_per_doc):
    return create_df(
        spark,
        "hashes ARRAY<BINARY>",
        [([line.encode() for line in lines],) for lines in lines_per_doc],
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_removes_frequent_lines_from_all_documents(spark, batches):
    long_text = corpora.make_long_text().replace("a ", "\n") + "\nline 0"
    rows = [
        *crawl(1, 150),
        *EDGE_CASE_ROWS,
        (7, "One"),
        (8, "only here\n" * 50),
        (9, long_text),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = drop_frequent_lines(
            corpora.with_clashing_columns(documents(spark, rows)), 3, batches
        ).toArrow()
    assert Counter(
        to_sorted_rows(result.select(RESULT_COLUMNS))
    ) == dedup_lines_by_brute_force(rows, rows, 3)
    corpora.assert_clashing_columns_kept(result)


def test_empty_input_returns_empty_result(spark):
    result = drop_frequent_lines(documents(spark, []))
    assert (result.columns, result.collect()) == (RESULT_COLUMNS, [])


def test_clean_batch_uses_cumulative_counts_without_double_counting_reruns(
    spark, tmp_path
):
    rows_by_day = {}
    for day in (1, 2, 2, 3, 1):
        rows_by_day[day] = crawl(day, 40)
        index = LineFrequencyIndex(
            spark, f"{tmp_path}/it's an index", min_docs=4, fanout=2, buckets=3
        )
        cleaned_df = clean_batch(
            index, f"day {day}", documents(spark, rows_by_day[day])
        )
        assert Counter(to_sorted_rows(cleaned_df)) == dedup_lines_by_brute_force(
            rows_by_day[day], sum(rows_by_day.values(), []), 4
        )
    with pytest.raises(ValueError, match="at least 4 documents"):
        LineFrequencyIndex(spark, index.path, min_docs=5).frequent_lines()


def test_compacts_full_levels_without_shuffle_and_deletes_merged_runs(spark, tmp_path):
    index = LineFrequencyIndex(spark, str(tmp_path), min_docs=3, fanout=2, buckets=2)
    levels = []
    for batch in range(5):
        index.add(
            str(batch),
            create_hashes_df(
                spark, ["always", "always", f"parity {batch % 2}", f"only {batch}"]
            ),
        )
        levels.append(index.levels)
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert to_sorted_rows(index.frequent_lines()) == [(b"always",), (b"parity 0",)]
    assert "Exchange" not in get_final_plan(index.frequent_lines())
    assert len(list(tmp_path.glob("level*"))) == 2 and spark.catalog.listTables() == []
    latest_run_df = spark.read.parquet(str(next(tmp_path.glob("level0*"))))
    assert to_sorted_rows(latest_run_df) == [(b"only 4", 1), (b"parity 0", 1)]


def test_failed_batch_can_be_retried(spark, tmp_path):
    index = LineFrequencyIndex(spark, str(tmp_path), min_docs=2)
    with pytest.raises(Exception, match="broken"):
        index.add(
            "first",
            spark.range(2).selectExpr(
                "array(binary(IF(id = 0, 'a', raise_error('broken')))) AS hashes"
            ),
        )
    index.add("first", create_hashes_df(spark, ["a", "b"], ["b"]))
    assert to_sorted_rows(index.frequent_lines()) == [(b"b",)]


def test_line_dedup_job_matches_reference_sql(spark, medium_shop):
    expected = corpora.run_corpus_sql(medium_shop, jobs_sql.DEDUPLICATED_LINES)
    assert any(expected["n_dropped"].to_pylist())
    assert_tables_equal(jobs.deduplicated_lines(spark, medium_shop), expected)
