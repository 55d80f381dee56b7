"""Captures are matched against the list entries in effect on their fetch date. All lists and URLs are synthetic."""

import random
import re
from datetime import date, datetime, timedelta

from cartcast.llm.url_filter import build_validity_intervals, with_blocklist_status
from tests.compare import (
    LARGE_DATA_CONF,
    get_final_plan,
    create_df,
    to_sorted_rows,
    settings,
)
from tests.llm.corpora import assert_clashing_columns_kept, with_clashing_columns

ENTRIES_SCHEMA = "list_name STRING, pattern STRING, action STRING, listed_on DATE"
CAPTURES_SCHEMA = "url STRING, fetched_at TIMESTAMP_NTZ"


def day(offset_days):
    return date(2024, 1, 1) + timedelta(offset_days)


def midnight_of_day(offset_days):
    return datetime(2024, 1, 1) + timedelta(offset_days)


def replay_entries(entries, url, fetched_at):
    """Replay the entries up to the fetch date and return the highest-precedence match for the URL."""
    latest_entries, (host, _, path) = {}, url.removeprefix("https://").partition("/")
    for entry in sorted(
        entries,
        key=lambda entry: (entry[3], ["remove", "allow", "block"].index(entry[2])),
    ):
        if entry[3] <= fetched_at.date():
            latest_entries[entry[:2]] = entry
    matches = []
    for entry in latest_entries.values():
        domain, _, path_prefix = entry[1].partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            path_prefix and f"{path_prefix}/"
        )
        if is_match and entry[2] != "remove":
            matches.append(
                (-len(domain), -len(path_prefix), entry[2] != "block", entry)
            )
    return min(matches)[-1] if matches else (None,) * 4


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "*.Bad.example.", "block", day(1)),
        ("spam", "bad.example", "block", day(1)),
        ("spam", "bad.example/", "remove", day(5)),
        ("spam", "http://bad.example", " Allow", day(9)),
        ("spam", "bad.example", "remove", day(9)),
        ("spam", "never.example", "remove", day(1)),
        *[
            ("spam", None, "block", day(1)),
            ("spam", "", "block", day(1)),
            ("spam", "bad.example", "block", None),
        ],
        *[
            ("spam", "bad.example", None, day(2)),
            ("spam", "bad.example", "frown", day(2)),
        ],
    ]
    assert to_sorted_rows(
        build_validity_intervals(create_df(spark, ENTRIES_SCHEMA, entries))
    ) == [
        ("spam", "bad.example", "", "allow", day(9), None),
        ("spam", "bad.example", "", "block", day(1), day(5)),
    ]


def test_blocklist_status_matches_sequential_replay(spark):
    rng = random.Random(0)
    hosts = [
        "example",
        "a.example",
        "b.a.example",
        "ba.example",
        "c.b.a.example",
        "other",
    ]
    addresses = [
        host + path for host in hosts for path in ("", "/x", "/xy", "/x/y", "/x/y/z")
    ]
    patterns = [address for address in addresses if not re.search("^c|z$", address)]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(["block", "allow", "remove"]),
            day(rng.randrange(12)),
        )
        for _ in range(90)
    ]
    captures = [
        (f"https://{address}", midnight_of_day(half_days / 2))
        for address in addresses
        for half_days in range(-2, 28)
    ]
    result = with_blocklist_status(
        create_df(spark, CAPTURES_SCHEMA, captures),
        create_df(spark, ENTRIES_SCHEMA, entries),
    ).collect()
    assert len(result) == len(captures) and {row.action for row in result} == {
        "block",
        "allow",
        None,
    }
    for url, fetched_at, blocked, *entry in result:
        assert tuple(entry) == replay_entries(entries, url, fetched_at) and blocked == (
            entry[2] == "block"
        )


def test_handles_edge_case_urls_timestamps_and_columns(spark):
    entries = [
        (None, "bad.example/forum", "block", day(1)),
        (None, "bad.example/forum", "remove", day(2)),
    ]
    entries.append(
        ("long", "b." * 50_000 + "example" + "/deep" * 50_000, "block", day(1))
    )
    cases = [
        (
            "HTTPS://user:x@M.Bad.Example.:8080//Forum/?page=2#top",
            midnight_of_day(1),
            True,
        ),
        *[("bad.example/forum", midnight_of_day(2) - timedelta(microseconds=1), True)]
        * 2,
        (
            "http://" + "a." * 50_000 + "bad.example/forum" + "/deep" * 50_000,
            midnight_of_day(1),
            True,
        ),
        ("bad.example/forum", midnight_of_day(2), False),
        ("bad.example/forum", None, False),
        ("http://bad.example@good.example/forum", midnight_of_day(1), False),
        ("http://good.example/?to=http://bad.example/forum", midnight_of_day(1), False),
        *[
            (url, midnight_of_day(1), False)
            for url in (None, "", "not a url", "http://[::1]:80/forum")
        ],
    ]
    captures = with_clashing_columns(
        create_df(spark, f"{CAPTURES_SCHEMA}, expected BOOLEAN", cases)
    )
    entries = with_clashing_columns(create_df(spark, ENTRIES_SCHEMA, entries))
    result = with_blocklist_status(
        captures.selectExpr("*", "'old' AS blocked"), entries
    ).toArrow()
    assert (
        result.num_rows == len(cases)
        and result["blocked"].to_pylist() == result["expected"].to_pylist()
    )
    assert_clashing_columns_kept(result)
    assert with_blocklist_status(captures, entries.limit(0)).where(
        "NOT blocked"
    ).count() == len(cases)
    assert with_blocklist_status(captures.limit(0), entries).collect() == []


def test_hot_domain_with_long_history_is_split_across_tasks(spark):
    domain_expr = "IF(id % 3 = 0, 'busy', string(id)) || '.example'"
    captures = spark.range(150_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id",
        f"{domain_expr} AS url",
        "TIMESTAMP_NTZ '2024-01-03 12:00:00' AS fetched_at",
    )
    entries = spark.range(30_000).selectExpr(
        "'spam' AS list_name",
        f"{domain_expr} AS pattern",
        "IF(id % 6 = 0, 'block', 'remove') AS action",
        "DATE '2024-01-01' + int(id div 3 % 1000) AS listed_on",
    )
    with settings(spark, LARGE_DATA_CONF):
        result = with_blocklist_status(captures, entries).selectExpr(
            "id", "blocked", "spark_partition_id() AS task"
        )
        assert not re.search(
            "Broadcast|Cartesian|Python|Pandas|Arrow", get_final_plan(result)
        )
        result = result.toPandas()
    assert result.blocked.sum() == 50_000 and result.task.value_counts().max() < 15_000
