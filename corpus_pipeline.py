"""Pipeline that converts the `documents` table into tokenised training data.

Each stage takes the session, the previous stage's output, and the directory with the `labels` and `benchmark` tables.
All stages except the last preserve the input columns. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.decontamination import drop_contaminated
from cartcast.llm.frames import make_temp_column_name
from cartcast.llm.jaccard_join import JaccardJoin
from cartcast.llm.jobs import TOXICITY_THRESHOLD, read_table, train_toxicity_model
from cartcast.llm.line_dedup import drop_frequent_lines
from cartcast.llm.pieces import PieceVocabulary, with_pieces
from cartcast.llm.toxicity import with_toxicity_score
from cartcast.storage.workspace import Scratch, new_folder_path, materialize_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on `docs` and their confirmed toxic examples.

    Null and empty texts are kept, and duplicate rows get the same result. With no confirmed examples, all rows are kept.
    """
    score_col = make_temp_column_name()
    scored_df = with_toxicity_score(
        docs, train_toxicity_model(spark, sf_dir, docs), score_col=score_col
    )
    return scored_df.filter(F.col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines found in ten or more rows and update `n_chars`. All rows are kept; null texts become empty."""
    count_cols = (make_temp_column_name(), make_temp_column_name())
    cleaned_df = drop_frequent_lines(docs, count_cols=count_cols).drop(*count_cols)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Identical rows and empty texts are also deduplicated."""
    return JaccardJoin().drop_near_copies(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with the benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a sampled segmentation as `piece_ids`, with `n_pieces` and `lossless`. Null and empty texts get no ids."""
    return with_pieces(docs, PieceVocabulary.load(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_frequent_lines),
    ("ngram_jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Each output is written to shared storage and read back; only the final output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    previous_df = None
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.write(stage(spark, docs, sf_dir))
            if previous_df is not None:
                scratch.release(previous_df)
            previous_df = docs
        return materialize_parquet(
            final_stage(spark, docs, sf_dir), new_folder_path(spark, "corpus")
        )
