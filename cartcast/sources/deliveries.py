"""Ingest delivered CSV files, which may differ in column layout and contain malformed lines.

A delivery is either a table of `file_id`, `feed`, `delivered_at` and `body` (the full file contents), or files of any
size on a file system. Columns are resolved by exact name from the header in line 1. Fields are split on commas, without
quoting or trimming. Each non-empty data line is either accepted or rejected with the first reason that applies:

* `header`: a required column is missing or duplicated;
* `field_count`: the line has more or fewer fields than the header;
* `bad_value`: a required column has a non-empty, invalid value;
* `missing_key`: a key field is empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.concurrency import run_concurrently
from cartcast.functions.parsing import parse_field
from cartcast.operators.dimensions import build_user_dimension
from cartcast.operators.joins import broadcast_if_small
from cartcast.sources.exports import overwrite_parquet
from cartcast.sources.schemas import CSV_COLUMNS
from cartcast.sources.text_files import read_numbered_lines
from cartcast.storage.workspace import Scratch

# Key fields that must not be empty. The action log has none because it includes guest activity.
FEED_KEYS = {
    "actions": (),
    "users": ("user_id",),
    "products": ("sku_id",),
    "reviews": ("dt", "sku_id"),
}
REJECTED_COLUMNS = ("file_id", "line_no", "feed", "reason", "line_text")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINES_PER_CHUNK = 1000
UNRESOLVED_POSITION = -1


@dataclass(frozen=True)
class LoadedFeed:
    """The accepted and rejected tables written by a feed load."""

    accepted: DataFrame
    rejected: DataFrame


def validate_lines(
    files: DataFrame, feed: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Return one row per non-empty data line in the feed's files, with typed values and a `reason` if it is invalid."""
    return _parse_and_validate(
        _extract_record_lines(files, [feed], lines_per_chunk), feed
    )


def _parse_and_validate(lines: DataFrame, feed: str) -> DataFrame:
    column_names = CSV_COLUMNS[feed].names
    parsed = lines.withColumns(_parse_fields(feed))
    validated = parsed.withColumn(
        "reason",
        _first_error_reason(feed, {name: F.col(name) for name in column_names}),
    )
    return validated.select(*REJECTED_COLUMNS, "delivered_at", *column_names)


def find_invalid_lines(files: DataFrame) -> DataFrame:
    """Return the invalid lines of all feeds in a single pass over the files. Files from unknown feeds are ignored."""
    reason_exprs = [
        F.when(F.col("feed") == feed, _first_error_reason(feed, _parse_fields(feed)))
        for feed in CSV_COLUMNS
    ]
    lines = _extract_record_lines(files, list(CSV_COLUMNS), LINES_PER_CHUNK)
    return select_rejected_lines(
        lines.withColumn("reason", _evaluate_once(F.coalesce(*reason_exprs)))
    )


def _extract_record_lines(
    files: DataFrame, feeds: list[str], lines_per_chunk: int
) -> DataFrame:
    """Explode files into data lines, each with its line number, `_fields` and the `_positions` of its feed's columns.

    The header is resolved once per file. Lines are then repartitioned in chunks to avoid skew, so a very large file is
    parsed by many tasks instead of only the one that read it.
    """
    chunks = (
        files.filter(F.col("feed").isin(feeds))
        .withColumn("_lines", F.expr(r"split(replace(body, '\r\n', '\n'), '\n')"))
        .withColumn(
            "_header",
            F.expr(f"split(regexp_replace(_lines[0], '^{BYTE_ORDER_MARK}', ''), ',')"),
        )
        .selectExpr(
            "file_id",
            "feed",
            "delivered_at",
            *_header_layout_exprs(feeds),
            f"posexplode(transform(sequence(1, array_size(_lines), {lines_per_chunk}),"
            f" start -> slice(_lines, start, {lines_per_chunk}))) AS (_chunk_no, _chunk)",
        )
    )
    lines = chunks.hint("rebalance", "file_id", "_chunk_no").selectExpr(
        "* EXCEPT (_chunk)", "posexplode(_chunk) AS (_offset, line_text)"
    )
    return _with_fields(
        lines.withColumn(
            "line_no", F.expr(f"_chunk_no * {lines_per_chunk}L + _offset + 1")
        )
    )


def _header_layout_exprs(feeds: list[str]) -> list[str]:
    """Build SQL expressions for the `_positions` of the required columns in `_header` and its field count, `_width`."""
    required_column_cases = " ".join(
        f"WHEN '{feed}' THEN array{tuple(CSV_COLUMNS[feed].names)}" for feed in feeds
    )
    occurs_once_sql = "size(_header) - size(array_remove(_header, name)) = 1"
    position_sql = f"IF({occurs_once_sql}, int(array_position(_header, name)) - 1, {UNRESOLVED_POSITION})"
    return [
        f"transform(CASE feed {required_column_cases} END, name -> {position_sql}) AS _positions",
        "size(_header) AS _width",
    ]


def _with_fields(lines: DataFrame) -> DataFrame:
    records = lines.filter("line_no > 1 AND line_text <> ''")
    return records.withColumn("_fields", _evaluate_once(F.split("line_text", ",")))


def _evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark evaluates it once instead of inlining it into each dependent filter."""
    return F.explode(F.array(expr))


def _field_text_sql(index: int) -> str:
    return f"get(_fields, _positions[{index}])"


def _parse_fields(feed: str) -> dict[str, Column]:
    return {
        field.name: parse_field(_field_text_sql(i), field.dataType)
        for i, field in enumerate(CSV_COLUMNS[feed])
    }


def _first_error_reason(feed: str, parsed_fields: dict[str, Column]) -> Column:
    reason = F.when(
        F.expr(f"array_contains(_positions, {UNRESOLVED_POSITION})"), "header"
    )
    reason = reason.when(F.expr("size(_fields) <> _width"), "field_count")
    for index, value in enumerate(parsed_fields.values()):
        reason = reason.when(
            F.expr(f"{_field_text_sql(index)} <> ''") & value.isNull(), "bad_value"
        )
    for key in FEED_KEYS[feed]:
        reason = reason.when(
            F.expr(f"{_field_text_sql(list(parsed_fields).index(key))} = ''"),
            "missing_key",
        )
    return reason


def select_accepted_records(validated: DataFrame, feed: str) -> DataFrame:
    """Return the typed records that passed validation, each with its source file and line number."""
    records = validated.filter("reason IS NULL").select(
        "file_id", "line_no", "delivered_at", *CSV_COLUMNS[feed].names
    )
    return build_user_dimension(records) if feed == "users" else records


def select_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated.filter("reason IS NOT NULL").select(*REJECTED_COLUMNS)


def load_feed(files: DataFrame, feed: str, output_dir: str) -> LoadedFeed:
    """Write the feed's valid records to `<output_dir>/<feed>` and its invalid lines to `<output_dir>/<feed>_rejected`.

    The text is parsed once into a scratch table, from which each output reads only the columns it needs.
    """
    with Scratch(files.sparkSession) as scratch:
        return _publish(validate_lines(files, feed), feed, output_dir, scratch)


def load_files(
    spark: SparkSession, path: str, feed: str, output_dir: str
) -> LoadedFeed:
    """Load a feed like `load_feed`, but from UTF-8 files on a file system, with one task per input split.

    `file_id` is a hash of the file's path, and `delivered_at` is its modification time in UTC.
    """

    def select_file_metadata(files: DataFrame) -> DataFrame:
        return files.withColumns(
            {"feed": F.lit(feed), "_header": F.split("first_line", ",")}
        ).selectExpr(
            "file_id",
            "feed",
            "convert_timezone('UTC', modified::TIMESTAMP_NTZ) AS delivered_at",
            *_header_layout_exprs([feed]),
        )

    with Scratch(spark) as scratch:
        lines, files = read_numbered_lines(spark, path, scratch)
        records = _with_fields(
            lines.join(broadcast_if_small(select_file_metadata(files)), "file_id")
        )
        return _publish(_parse_and_validate(records, feed), feed, output_dir, scratch)


def _publish(
    validated: DataFrame, feed: str, output_dir: str, scratch: Scratch
) -> LoadedFeed:
    validated = scratch.write(
        validated.withColumn("line_text", F.expr("IF(reason IS NULL, NULL, line_text)"))
    )
    return LoadedFeed(
        *run_concurrently(
            validated.sparkSession,
            lambda: overwrite_parquet(
                select_accepted_records(validated, feed), output_dir, feed
            ),
            lambda: overwrite_parquet(
                select_rejected_lines(validated), output_dir, f"{feed}_rejected"
            ),
        )
    )
