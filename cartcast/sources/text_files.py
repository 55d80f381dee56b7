"""Assigns line numbers to text files read in splits, so that no task has to hold a whole file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.operators.joins import broadcast_if_small
from cartcast.storage.workspace import Scratch

SPLIT_KEYS = ["file_id", "split_start"]
# Counting a line feed for every line overstates the file size by one byte if there is no trailing newline. The reader
# strips any byte-order mark, which reduces the count by three bytes.
BYTE_SURPLUS_WITHOUT_FINAL_NEWLINE = (1, -2)


def read_numbered_lines(
    spark: SparkSession, path: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the lines (file_id, line_no, line_text) and non-empty files (file_id, modified, first_line) under `path`.

    Supports LF and CRLF line endings. Each line is materialized with its position in the task that read it. Per-split
    offsets then convert positions to line numbers, which avoids sorting or shuffling the lines.
    """
    lines = scratch.write(
        spark.read.text(path, lineSep="\n").selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_size",
            "_metadata.file_modification_time AS modified",
            "monotonically_increasing_id() AS place",
            "value",
        )
    )
    file_window = Window.partitionBy("file_id")
    lines_before = F.sum("n_lines").over(file_window.orderBy("split_start")) - F.col(
        "n_lines"
    )
    lacks_final_newline = (
        F.sum("n_bytes").over(file_window) - F.col("file_size")
    ).isin(*BYTE_SURPLUS_WITHOUT_FINAL_NEWLINE)
    splits = (
        lines.groupBy(*SPLIT_KEYS, "file_size")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS n_lines",
                    "min(place) AS first",
                    "sum(octet_length(value) + 1) AS n_bytes",
                ],
            )
        )
        .select(
            *SPLIT_KEYS,
            (lines_before - F.col("first") + 1).alias("shift"),
            F.when(lacks_final_newline, F.sum("n_lines").over(file_window)).alias(
                "open_line"
            ),
        )
    )
    ends_in_crlf = r"endswith(value, '\r') AND line_no IS DISTINCT FROM open_line"
    numbered = (
        lines.join(broadcast_if_small(splits), SPLIT_KEYS)
        .withColumn("line_no", F.expr("place + shift"))
        .withColumn(
            "line_text",
            F.expr(f"IF({ends_in_crlf}, left(value, length(value) - 1), value)"),
        )
    )
    files = numbered.filter("split_start = 0 AND line_no = 1").selectExpr(
        "file_id", "modified", "line_text first_line"
    )
    return numbered.select("file_id", "line_no", "line_text"), files
