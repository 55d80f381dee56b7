"""Corpus processing jobs. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) for a subset
of the documents, `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.decontamination import with_contamination
from cartcast.llm.fingerprints import duplicate_classes
from cartcast.llm.html_text import with_main_text
from cartcast.llm.jaccard_join import JaccardJoin
from cartcast.llm.language import fit_language_model, with_language
from cartcast.llm.line_dedup import drop_frequent_lines
from cartcast.llm.logistic import LinearModel
from cartcast.llm.pieces import PieceVocabulary, with_pieces
from cartcast.llm.quality import fit_quality_model, with_quality_score
from cartcast.llm.toxicity import fit_toxicity_model, with_toxicity_score
from cartcast.storage.files import join_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def train_toxicity_model(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> LinearModel:
    """Train on `docs`, excluding the 20% holdout set. Negative labels are only used to estimate the class prior."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    n_toxic, n_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    prior = (n_toxic + 1) / (n_labelled + 2)
    return fit_toxicity_model(
        docs.filter(~_is_in_fold(0, of=5)), labels.filter("toxic = 1"), prior
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. `held_out` rows are excluded from training and can be used for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return _apply_threshold(
        with_toxicity_score(
            docs, train_toxicity_model(spark, data_dir, docs), score_col="score"
        ),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. The threshold is low because dropping good text is the costlier error."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    )
    return _apply_threshold(
        with_quality_score(docs, model, score_col="score"), QUALITY_THRESHOLD
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count (word 5-gram Jaccard similarity >= 0.8)."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `near_copy_classes`, but verify all pairs that share a fingerprint band to audit matches lost to pruning."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item IDs."""
    annotated = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return annotated.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document and report whether it decodes losslessly."""
    encoded = with_pieces(
        read_table(spark, data_dir, "documents"),
        PieceVocabulary.load(spark, model_path),
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents and return per-document counts and a digest of the remaining text."""
    cleaned = drop_frequent_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
