"""Tests that each pipeline stage removes exactly the test data injected for that stage."""

import random

import pytest

import corpus_pipeline
from cartcast.llm.pieces import PieceVocabulary, with_decoded_text
from cartcast.storage.workspace import materialize_parquet
from tests.compare import create_df, to_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, insulting, prose, replace_random_words

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BOILERPLATE_LINE = "All rights reserved."


def write_corpus(spark, data_dir, doc_rows=(), toxic_ids=(), benchmark_items=()):
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [
                (doc_id, text, None, "crawl", text and len(text) or None)
                for doc_id, text in doc_rows
            ],
        ),
        "labels": (
            "doc_id BIGINT, quality INT, toxic INT",
            [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id, _ in doc_rows[:300]],
        ),
        "benchmark": ("item_id BIGINT, text STRING", list(enumerate(benchmark_items))),
    }
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Return the input texts by id, each stage's output read back from Parquet, and the DataFrame it returned."""
    rng = random.Random(0)
    tmp_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = prose(rng, 30)
    texts = {
        i: (prose if i % 8 else insulting)(rng, 150)
        + f"\n{BOILERPLATE_LINE}" * (i % 3 == 0)
        for i in range(400)
    }
    texts |= {
        401: texts[1],
        402: replace_random_words(rng, texts[2], ["changed"]),
        403: f"{prose(rng, 99)} {benchmark_item}",
    }
    data_dir = write_corpus(
        spark,
        tmp_dir,
        [*texts.items(), *EDGE_CASE_ROWS],
        range(0, 400, 8),
        [benchmark_item, None],
    )

    docs = corpora.with_clashing_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    docs = docs.selectExpr(
        "*", "'mine' AS toxicity", "'mine' AS n_lines", "'mine' AS class_id"
    )
    outputs, stage_dfs = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = stage(spark, docs, data_dir)
        input_df = docs
        docs = materialize_parquet(stage_dfs[name], f"{tmp_dir}/{name}")
        assert docs.dtypes[: len(input_df.columns)] == input_df.dtypes
        outputs[name] = docs
    return texts, outputs, stage_dfs


@pytest.fixture
def planted(staged):
    return staged[:2]


def collect_doc_ids(docs):
    return {
        row.doc_id
        for row in docs.select("doc_id").filter("doc_id BETWEEN 0 AND 999").collect()
    }


def test_toxicity_stage_removes_only_toxic_documents(planted):
    texts, outputs = planted
    assert collect_doc_ids(outputs["toxicity"]) == {
        doc_id for doc_id in texts if doc_id % 8
    }
    assert outputs["toxicity"].count() == 353 + len(EDGE_CASE_ROWS)


def test_line_dedup_removes_boilerplate_and_keeps_all_rows(planted):
    texts, outputs = planted
    rows = outputs["line_dedup"].collect()
    assert len(rows) == outputs["toxicity"].count() and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert all(
        row.text == texts[row.doc_id].removesuffix(f"\n{BOILERPLATE_LINE}")
        for row in rows
        if row.doc_id in texts
    )


def test_jaccard_join_keeps_one_row_per_near_duplicate_cluster(planted):
    _, outputs = planted
    assert collect_doc_ids(outputs["line_dedup"]) - collect_doc_ids(
        outputs["ngram_jaccard_join"]
    ) == {401, 402}
    assert outputs["ngram_jaccard_join"].count() == 351 + len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


def test_decontamination_removes_document_containing_benchmark_item(planted):
    _, outputs = planted
    assert collect_doc_ids(outputs["ngram_jaccard_join"]) - collect_doc_ids(
        outputs["decontamination"]
    ) == {403}
    assert (
        outputs["decontamination"].count() == outputs["ngram_jaccard_join"].count() - 1
    )
    assert outputs["decontamination"].columns == outputs["toxicity"].columns


def test_encoding_round_trips_and_preserves_other_columns(spark, planted):
    _, outputs = planted
    result = with_decoded_text(
        outputs["sentencepiece"], PieceVocabulary.load(spark), text_col="decoded"
    ).toArrow()
    assert result.num_rows == outputs["decontamination"].count()
    assert result["decoded"].to_pylist() == result["text"].to_pylist()
    assert {
        value
        for name in ("toxicity", "n_lines", "class_id")
        for value in result[name].to_pylist()
    } == {"mine"}
    corpora.assert_clashing_columns_kept(result)


def test_stages_return_same_rows_after_shuffle_and_cache_loss(spark, staged):
    _, outputs, stage_dfs = staged
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for name, df in stage_dfs.items():
        rows_before = to_sorted_rows(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in list(jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        assert to_sorted_rows(df) == rows_before == to_sorted_rows(outputs[name])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert result.collect() == []
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "piece_ids",
        "n_pieces",
        "lossless",
    ]
