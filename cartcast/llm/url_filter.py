"""Judges web captures by the block and allow lists as they stood at fetch time. It uses built-in functions only.

A list is kept as dated entries (list_name, pattern, action, listed_on). The action is "block", "allow" or "remove", and
holds from the start of that day until the next entry for the same list and pattern. A pattern is a domain, which covers
its subdomains, and may go on with a path, which covers everything below it: "example.com/forum" covers
"https://m.example.com/forum/1?page=2", but not "example.com/forums".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.frames import join_results
from cartcast.storage.workspace import checkpoint_reliably

# From the weakest to the strongest. Of a list's entries for one pattern and day, the strongest holds.
LIST_ACTIONS = ("remove", "allow", "block")
# The host (group 1) and path (group 2) of an address, without scheme, user, port, query and fragment.
URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(?:\*?\.)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into `(list_name, host, path, action, valid_from, valid_to)`, with an exclusive or null end.

    Entries without a host, a date or a known action are ignored, and repeated ones count once. Entries are reduced to
    one per day first, so however often a pattern is listed, its history is no longer than the calendar.
    """
    host, path = _parse_host_and_path(F.col("pattern"))
    strength = F.array_position(
        F.lit(list(LIST_ACTIONS)), F.lower(F.trim("action"))
    ).cast("int")
    dated = entries.select(
        "list_name",
        host.alias("host"),
        path.alias("path"),
        F.col("listed_on").try_cast("date").alias("valid_from"),
        strength.alias("strength"),
    ).filter("host != '' AND valid_from IS NOT NULL AND strength > 0")
    daily = dated.groupBy("list_name", "host", "path", "valid_from").agg(
        F.element_at(F.lit(list(LIST_ACTIONS)), F.max("strength")).alias("action")
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("list_name", "host", "path").orderBy("valid_from")
    )
    intervals = daily.select(
        "list_name", "host", "path", "action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.filter("action != 'remove'")


def with_blocklist_status(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add whether each capture was `blocked`, with the deciding `list_name`, `pattern`, `action` and `listed_on`.

    Of the entries that covered the address on the day of the fetch, the one with the longest domain decides, then the
    one with the longest path, then "block" before "allow", then the first list by name. Case is ignored. A capture that
    no entry covered, or whose address or time is null or unreadable, is not blocked and has nulls in the other columns.
    Times with a zone are dated in the session's zone.
    """
    # One row per list and pattern, so that a capture meets a pattern once and not once per interval.
    histories = checkpoint_reliably(
        build_validity_intervals(entries)
        .groupBy("list_name", "host", "path")
        .agg(
            F.collect_list(F.struct("action", "valid_from", "valid_to")).alias(
                "intervals"
            )
        )
    )
    depths = histories.selectExpr(
        "collect_set(size(split(host, '[.]')))", "collect_set(size(split(path, '/')))"
    )
    host_depths, path_depths = (sorted(found) or [1] for found in depths.first())

    host, path = _parse_host_and_path(F.col(url_col))
    # What lies beyond the deepest pattern cannot matter, so all captures of a site and day are often judged as one.
    visit = F.struct(
        F.substring_index(host, ".", -host_depths[-1]).alias("host"),
        F.substring_index(path, "/", path_depths[-1]).alias("path"),
        F.col(time_col).try_cast("date").alias("day"),
    )
    covering = (
        captures.select(visit.alias("visit"))
        .distinct()
        .withColumn(
            "labels",
            _explode_depths(
                host_depths, F.expr("array_size(split(visit.host, '[.]'))")
            ),
        )
        .withColumn(
            "segments",
            _explode_depths(path_depths, F.expr("array_size(split(visit.path, '/'))")),
        )
        .withColumn("host", F.expr("substring_index(visit.host, '.', -labels)"))
        .withColumn("path", F.expr("substring_index(visit.path, '/', segments)"))
    )
    as_of = "filter(intervals, i -> i.valid_from <= visit.day AND nvl(visit.day < i.valid_to, true))"
    active = covering.join(histories, ["host", "path"]).selectExpr(
        "* EXCEPT (intervals)", f"inline({as_of})"
    )
    entry = (
        "struct(list_name, host || path AS pattern, action, valid_from AS listed_on)"
    )
    precedence = "struct(-labels, -segments, action != 'block', list_name)"
    verdicts = (
        active.groupBy("visit")
        .agg(F.expr(f"min_by({entry}, {precedence}) AS entry"))
        .select("visit", "entry.*")
    )

    def columns(found: Column) -> dict[str, Column]:
        return {"blocked": found["action"].eqNullSafe("block")} | {
            name: found[name] for name in verdicts.columns[1:]
        }

    return join_results(captures, visit, verdicts, columns)


def _explode_depths(depths: list[int], deepest: Column) -> Column:
    return F.explode(F.filter(F.lit(depths), lambda depth: depth <= deepest))


def _parse_host_and_path(address: Column) -> tuple[Column, Column]:
    """Both in lower case, the host without a final dot and the path without doubled or final slashes."""
    host, path = (
        F.regexp_extract(F.lower(address.cast("string")), URL_PATTERN, group)
        for group in (1, 2)
    )
    return F.btrim(host, F.lit(".")), F.regexp_replace(path, "/(?=/|$)", "")
