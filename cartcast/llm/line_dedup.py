"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and licences.

Text is split on line feeds. Each line is normalised to a key by trimming ASCII whitespace and lowercasing A-Z.
Lines with an empty key are always retained. Keys are counted and joined by their 128-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.frames import ascii_lower, evaluate_once, row_key, join_results
from cartcast.llm.line_runs import LineFrequencyIndex
from cartcast.storage.workspace import Scratch, checkpoint_reliably

WHITE_SPACE = " \t\n\v\f\r"
COUNT_COLUMNS = ("n_lines", "n_dropped")


def drop_frequent_lines(
    docs: DataFrame,
    min_docs: int = 10,
    n_batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_cols: tuple[str, str] = COUNT_COLUMNS,
) -> DataFrame:
    """Remove all occurrences of lines whose key appears in at least `min_docs` documents.

    `text_col` is replaced by the retained lines, and `count_cols` hold the original and dropped line counts. All rows
    are preserved, even if no text remains. Null or empty text counts as one empty line. Each row counts as one
    document, even if its ID is null or duplicated or it contains the line more than once.

    The corpus is loaded into a temporary index in `n_batches` batches to bound the size of each shuffle. Lines are only
    dropped after the last batch, so the result does not depend on `n_batches`.
    """
    hashed = _hash_lines(docs, id_col, text_col).withColumn(
        "batch", F.pmod(F.hash("row"), n_batches)
    )
    with Scratch(docs.sparkSession) as scratch:
        hashed = scratch.write(hashed, partition_by="batch")
        index = LineFrequencyIndex(docs.sparkSession, scratch.new_path(), min_docs)
        for batch_id in range(n_batches):
            index.add(str(batch_id), hashed.filter(F.col("batch") == batch_id))
        return _with_retained_lines(
            docs, _get_retained_positions(hashed, index), id_col, text_col, count_cols
        )


def clean_batch(
    index: LineFrequencyIndex,
    batch_id: str,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a newly crawled batch to the persistent `index` and return it with the currently frequent lines removed.

    The output schema matches `drop_frequent_lines`. A `batch_id` that is already indexed is not counted again.
    """
    with Scratch(docs.sparkSession) as scratch:
        hashed = scratch.write(_hash_lines(docs, id_col, text_col))
        index.add(batch_id, hashed)
        return _with_retained_lines(
            docs,
            _get_retained_positions(hashed, index),
            id_col,
            text_col,
            COUNT_COLUMNS,
        )


def _lines(text_col: str) -> Column:
    return F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n")


def _hash_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each document's `row` key and the `hashes` of its line keys in order, with null for empty keys."""

    def hash_line(line: Column) -> Column:
        return evaluate_once(
            F.btrim(line, F.lit(WHITE_SPACE)),
            lambda key: F.when(key != "", F.unhex(F.md5(ascii_lower(key)))),
        )

    return docs.select(
        row_key(id_col, text_col).alias("row"),
        F.transform(_lines(text_col), hash_line).alias("hashes"),
    )


def _get_retained_positions(hashed: DataFrame, index: LineFrequencyIndex) -> DataFrame:
    """Return the positions of the retained lines per `row`, omitting rows that have none."""
    # Salt the join key of empty lines to avoid skew. The salted keys are too short to match a real hash.
    lines = hashed.selectExpr(
        "row", "posexplode(hashes) AS (position, line)"
    ).withColumn("line", F.expr("coalesce(line, unhex(hex(hash(row, position))))"))
    # Rebalancing adds a shuffle on the index side, which lets AQE split the skewed partition of a very common line.
    retained = lines.join(
        index.frequent_lines().hint("rebalance").hint("merge"), "line", "anti"
    )
    return checkpoint_reliably(
        retained.groupBy("row").agg(
            F.sort_array(F.collect_set("position")).alias("positions")
        )
    )


def _with_retained_lines(
    docs: DataFrame,
    retained_positions: DataFrame,
    id_col: str,
    text_col: str,
    count_cols: tuple[str, str],
) -> DataFrame:
    def build_columns(result: Column) -> dict[str, Column]:
        positions = F.coalesce(result["positions"], F.array())
        remaining = evaluate_once(
            _lines(text_col),
            lambda lines: F.transform(positions, lambda pos: F.get(lines, pos)),
        )
        n_lines = F.size(_lines(text_col)).cast("long")
        return {text_col: F.array_join(remaining, "\n")} | dict(
            zip(count_cols, (n_lines, n_lines - F.size(positions)))
        )

    return join_results(
        docs, row_key(id_col, text_col), retained_positions, build_columns
    )
