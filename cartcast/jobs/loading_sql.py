"""DuckDB reference queries for the loading jobs."""

from cartcast.jobs.common_sql import expand_template

_USER_ATTRIBUTES = (
    "age",
    "sex",
    "user_lv_cd",
    "city_level",
    "province",
    "city",
    "county",
)
_FEED_SCHEMAS = {
    "actions": dict(
        user_id="BIGINT",
        sku_id="BIGINT",
        action_time="TIMESTAMP",
        module_id="BIGINT",
        type="INT",
    ),
    "users": {"user_id": "BIGINT", **dict.fromkeys(_USER_ATTRIBUTES, "INT")},
    "products": dict.fromkeys(("sku_id", "brand", "shop_id", "cate"), "BIGINT"),
    "reviews": {
        "dt": "DATE",
        **dict.fromkeys(
            ("sku_id", "comments", "good_comments", "bad_comments"), "BIGINT"
        ),
    },
}
_MISSING_KEY_CONDITIONS = {
    "actions": "false",
    "users": "user_id IS NULL",
    "products": "sku_id IS NULL",
    "reviews": "dt IS NULL OR sku_id IS NULL",
}
_TYPE_PATTERNS = {
    "BIGINT": r"-?\d+(\.0)?",
    "INT": r"-?\d+(\.0)?",
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.0)?",
}


def validated_lines_sql(feed: str) -> str:
    """Build a subquery that parses the feed's non-empty data lines and gives invalid ones a rejection reason."""
    schema = _FEED_SCHEMAS[feed]
    raw_fields = {name: f"fields[list_position(header, '{name}')]" for name in schema}
    cast_exprs = ", ".join(
        f"CASE WHEN regexp_full_match({raw_fields[name]}, '{_TYPE_PATTERNS[data_type]}') AND {raw_fields[name]} NOT LIKE '0000-%'"
        rf" THEN try_cast(regexp_replace({raw_fields[name]}, '\.0$', '') AS {data_type}) END AS {name}"
        for name, data_type in schema.items()
    )
    invalid_header = " OR ".join(
        f"len([h FOR h IN header IF h = '{name}']) <> 1" for name in schema
    )
    invalid_value = " OR ".join(
        f"({raw_fields[name]} <> '' AND {name} IS NULL)" for name in schema
    )
    return rf"""(
    WITH files AS (
        SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM export_files WHERE feed = '{feed}'),
    numbered AS (
        SELECT file_id, feed, delivered_at, string_split(lines[1], ',') AS header,
            unnest(lines) AS line_text, unnest(range(1, len(lines) + 1)) AS line_no
        FROM files),
    typed AS (
        SELECT *, {cast_exprs}
        FROM (SELECT *, string_split(line_text, ',') AS fields FROM numbered WHERE line_no > 1 AND line_text <> ''))
    SELECT *, CASE WHEN {invalid_header} THEN 'header' WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN {invalid_value} THEN 'bad_value' WHEN {_MISSING_KEY_CONDITIONS[feed]} THEN 'missing_key' END AS reason
    FROM typed)"""


def _accepted_rows_sql(feed: str, column_template: str = "{t}") -> str:
    return f"SELECT file_id, line_no, {expand_template(column_template, _FEED_SCHEMAS[feed])} FROM {validated_lines_sql(feed)} WHERE reason IS NULL"


LOAD_ACTION_FILES = _accepted_rows_sql("actions")

LOAD_USER_FILES = _accepted_rows_sql("users", "coalesce({t}, 0) AS {t}")

LOAD_PRODUCT_FILES = _accepted_rows_sql("products")

LOAD_REVIEW_FILES = _accepted_rows_sql("reviews")

REJECTED_FILE_LINES = " UNION ALL ".join(
    f"SELECT file_id, line_no, feed, reason, line_text FROM {validated_lines_sql(feed)} WHERE reason IS NOT NULL"
    for feed in _FEED_SCHEMAS
)

NARROW_NUMERIC = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
        min({name})::BIGINT AS min_value, max({name})::BIGINT AS max_value,
        CASE WHEN min_value IS NULL THEN '{data_type.lower()}'
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int' ELSE 'bigint' END AS narrow_type
    FROM {table}"""
    for table, schema in _FEED_SCHEMAS.items()
    for name, data_type in schema.items()
    if data_type in ("INT", "BIGINT")
)
