"""Helpers for building small synthetic shop datasets in tests."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartcast.sources.schemas import CSV_COLUMNS, TABLES


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, TABLES[table_name]), path)


def write_shop(output_dir, **rows_by_table):
    """Write all six tables to `output_dir`; omitted tables are written empty."""
    for table_name in TABLES:
        write_table(
            Path(output_dir) / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def action(user_id, sku_id, action_time, action_type, loaded=None, module_id=1):
    """Build an action log row. The load date is `loaded`, defaulting to the day after the action."""
    timestamp = action_time and datetime.fromisoformat(action_time)
    load_date = (
        date.fromisoformat(loaded) if loaded else timestamp.date() + timedelta(days=1)
    )
    return (user_id, sku_id, timestamp, module_id, action_type, load_date)


def make_edge_case_rows(seed=7):
    """Generate shop data with many nulls, duplicates, ties, unknown and zero IDs, and midnight and outlier times."""
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    user_ids = [-3, 0, *range(1, 24), 2**40]
    sku_ids = [-1, 0, *range(1, 28), 2**50]
    users = [
        (
            user_id,
            maybe_null(rng.randint(1, 6)),
            maybe_null(rng.randint(-1, 1)),
            datetime(2017, 1, 1),
        )
        + (
            rng.choice([-127, 126]),
            rng.choice([0, 127]),
            rng.choice([-128, 5]),
            rng.choice([1, 32767]),
            None,
        )
        for user_id in user_ids[:-4]
    ]
    products = [
        (
            sku_id,
            *(maybe_null(rng.randint(0, 3), 0.15) for _ in range(3)),
            maybe_null(datetime(2017, 5, 1)),
        )
        for sku_id in rng.sample(sku_ids, len(sku_ids) - 4)
    ]

    def random_timestamp():
        day = datetime(2018, 4, 25) - timedelta(days=int(rng.triangular(0, 90, 10)))
        if rng.random() < 0.01:
            day = rng.choice(
                [datetime(1969, 12, 31), datetime(1970, 1, 1), datetime(2036, 2, 7)]
            )
        return day + timedelta(
            microseconds=rng.choice(
                [0, 1, 86_399_999_999, rng.randrange(86_400_000_000)]
            )
        )

    actions = []
    for _ in range(2500):
        action_time = random_timestamp()
        delay = timedelta(rng.choice([0, 1, 1, 1, 2, 12]))
        action_type = rng.choice([1, 1, 2, 2, 3, 5, 0, 9])
        load_date = (
            min(max(action_time.date(), date(2018, 1, 29)), date(2018, 4, 24)) + delay
        )
        values = (
            rng.choice(user_ids),
            rng.choice(sku_ids),
            action_time,
            rng.randint(1, 9),
            action_type,
        )
        actions.append((*(maybe_null(value, 0.05) for value in values), load_date))
    review_counts = [None, None, 0, 0, 0, 1, -1, 7]
    reviews = [
        (
            random_timestamp().date(),
            rng.choice(sku_ids),
            *rng.choices(review_counts, k=3),
        )
        for _ in range(120)
    ]
    cutoffs = [
        date(2018, 3, 19),
        date(2018, 4, 2),
        date(2018, 4, 5),
        date(2018, 4, 9),
        date(2018, 4, 16),
    ]
    probabilities = [
        "0",
        "0.1",
        "0.2",
        "0.25",
        "0.3",
        "0.499999",
        "0.5",
        "1",
        "-0.1",
        "1.5",
    ]
    scores = [
        (
            rng.choice(user_ids),
            rng.choice(sku_ids),
            rng.randint(0, 4),
            rng.randint(0, 3),
            rng.choice(cutoffs),
        )
        + (maybe_null(Decimal(rng.choice(probabilities))),)
        for _ in range(1200)
    ]
    scores.append((1, 1, 1, 1, date(2018, 3, 26), None))
    feeds = [*CSV_COLUMNS, "coupons"]
    files = [
        (
            file_id,
            feed,
            datetime(2018, 4, rng.randint(20, 22)),
            _make_edge_case_file(rng, feed),
        )
        for file_id, feed in enumerate(rng.choices(feeds, k=120))
    ]
    return {
        "actions": actions + actions[:200],
        "users": users,
        "products": products,
        "reviews": reviews + reviews[:20],
        "sku_scores": scores + scores[:150],
        "export_files": files,
    }


# Synthetic CSV fields, intentionally malformed for the tests.
MALFORMED_FIELDS = [
    *(
        " 7",
        "+7",
        "7.5",
        "7.00",
        "1e3",
        "null",
        "-",
        '"7"',
        "7\r",
        "\N{FULLWIDTH DIGIT ONE}",
    ),
    *("2147483648", "9223372036854775808", "0000-01-01"),
    *(
        "2018-02-30",
        "2018-2-3",
        "2018-03-01.0",
        "2018-03-01 24:00:00",
        "2018-03-01 10:00",
        "2018-03-01T10:00:00",
    ),
]
VALID_FIELDS = {
    "date": ["2018-03-01", "2016-02-29"],
    "timestamp_ntz": ["2018-03-11 02:30:00", "2018-04-01 23:59:59.0"],
    "int": ["1", "-2.0", "007", "-0", "2147483647"],
    "bigint": ["1", "2", "3.0", "40", "41", "-9223372036854775808"],
}


def _make_edge_case_file(rng, feed):
    if rng.random() < 0.06:
        return rng.choice([None, "", "\n", "\N{BYTE ORDER MARK}"])
    columns = [
        (field.name, field.dataType.simpleString())
        for field in TABLES.get(feed, TABLES["users"])
    ]
    # Review counts are summed, so keep them well within their type's range to avoid overflow.
    columns = [
        (name, "int" if name.endswith("comments") else data_type)
        for name, data_type in columns
    ]
    rng.shuffle(columns)
    columns = rng.choice(
        [columns] * 6
        + [columns[1:], columns + columns[:1], [*columns, ("channel", "int")]]
    )

    def random_field(data_type):
        return rng.choices(
            [rng.choice(VALID_FIELDS[data_type]), "", rng.choice(MALFORMED_FIELDS)],
            [20, 2, 1],
        )[0]

    lines = [",".join(name for name, _ in columns)]
    for _ in range(rng.randint(0, 25)):
        line = ",".join(random_field(data_type) for _, data_type in columns)
        lines.append(
            rng.choices([line, "", line + ",", line[:5], lines[0]], [20, 1, 1, 1, 1])[0]
        )
    line_end = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "", "\N{BYTE ORDER MARK}"])
        + line_end.join(lines)
        + rng.choice(["", line_end])
    )
