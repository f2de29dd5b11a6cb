"""Common table expressions (CTEs) and SQL fragments shared by multiple queries.

Timestamps are timezone-naive UTC, so results do not depend on the connection's time zone.
"""

_MISSING_VALUE_TOKENS = "('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan')"
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"


def json_text(name: str) -> str:
    """Return a SQL expression that extracts a string field from the JSON column ``doc``."""
    return (
        f"""if((doc->'{name}')::VARCHAR = 'NaN', '"NaN"', doc->>'{name}') AS {name}"""
    )


def _json_id(name: str) -> str:
    return f"{_parse_integer(f"(doc->'{name}')::VARCHAR")} AS {name}"


def _parse_integer(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, ' *[+-]?\d+ *'), TRY_CAST({expr} AS BIGINT), NULL)"


def cell_text(name: str) -> str:
    """Return a SQL expression that extracts a CSV field from ``cells`` by its ``header`` name."""
    cell_expr = f"cells[list_position(header, '{name}')]"
    return f"if({cell_expr} IN {_MISSING_VALUE_TOKENS}, NULL, {cell_expr}) AS {name}"


COLUMNS = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, "
    "user_session"
)

VALID_PRICE = "if(isfinite(price) AND price > 0, price, NULL)"
FINITE_PRICE = "if(isfinite(price), price, NULL) AS price"
REVENUE = f"coalesce(sum({VALID_PRICE}) FILTER (event_type = 'purchase'), 0) AS revenue"
VIEWS = "count(*) FILTER (event_type = 'view') AS views"
CARTS = "count(*) FILTER (event_type = 'cart') AS carts"
PURCHASES = "count(*) FILTER (event_type = 'purchase') AS purchases"

HAS_CATEGORY = """coalesce(trim(category_code, ' ') <> '"NaN"', false)"""
HAS_BRAND = """coalesce(trim(brand, ' ') <> '"NaN"', false)"""
IS_COMPLETE = f"({HAS_CATEGORY} AND {HAS_BRAND})"

PARSED_TIME = rf"""make_timestamp(epoch_us(TRY_CAST(CASE
    WHEN regexp_full_match(trim(event_time, ' '), '{_DATETIME_PATTERN}')
        THEN trim(event_time, ' ') || 'Z'
    WHEN regexp_full_match(trim(event_time, ' '), '{_DATETIME_PATTERN} ?(UTC|Z|[+-]\d\d(:?\d\d)?)')
        THEN trim(event_time, ' ')
END AS TIMESTAMPTZ)))"""

BRAND_LABEL = r"""array_to_string(list_transform(
    regexp_extract_all(brand, '[\pL\pN]+|[^\pL\pN]+'), lambda run: upper(run[1]) || lower(run[2:])
), '')"""

STORED_CTE = """
stored AS (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM shop_events)
"""

STREAMED_CTES = rf"""
payloads AS MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(msg_time)) AS msg_time),
        try(decode(msg_value)) AS text
    FROM event_messages
),
documents AS MATERIALIZED (
    SELECT *, if(json_valid(text) AND regexp_matches(text, '^\s*\{{'), text, NULL)::JSON AS doc
    FROM payloads
),
members AS (
    SELECT msg_partition, msg_offset, msg_time, msg_value, doc IS NOT NULL AS is_object,
        {json_text("event_time")}, {json_text("event_type")}, {_json_id("product_id")},
        {json_text("category_id")}, {json_text("category_code")}, {json_text("brand")},
        nullif(nullif(TRY_CAST((doc->'price')::VARCHAR AS DOUBLE), 'inf'), '-inf') AS price,
        {_json_id("user_id")}, {json_text("user_session")}
    FROM documents
),
decoded AS (SELECT * REPLACE ({PARSED_TIME} AS event_time) FROM members),
streamed AS (SELECT * FROM decoded WHERE {IS_COMPLETE})
"""

EXPORTED_CTES = f"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
    FROM event_csv_lines
),
headers AS (SELECT file_name, cells AS header FROM split_lines WHERE line_no = 1),
cell_texts AS (
    SELECT file_name, line_no, len(cells) <> len(header) AS is_ragged,
        {", ".join(map(cell_text, COLUMNS.split(", ")))}
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_no > 1 AND line_text <> ''
),
raw_rows AS (
    SELECT * REPLACE (
        {_parse_integer("product_id")} AS product_id,
        if(isfinite(TRY_CAST(price AS DOUBLE)), TRY_CAST(price AS DOUBLE), NULL) AS price,
        {_parse_integer("user_id")} AS user_id
    )
    FROM cell_texts
),
exported AS (SELECT * REPLACE ({PARSED_TIME} AS event_time) FROM raw_rows WHERE {IS_COMPLETE})
"""

# Each of these defines the ``ev`` CTE, which holds a query's input events.
STORED_EVENTS = f"{STORED_CTE}, ev AS (SELECT * FROM stored)"
STREAMED_EVENTS = f"{STREAMED_CTES}, ev AS (SELECT {COLUMNS} FROM streamed)"
EXPORTED_EVENTS = f"{EXPORTED_CTES}, ev AS (SELECT {COLUMNS} FROM exported)"
STORED_AND_STREAMED_EVENTS = f"""{STORED_CTE}, {STREAMED_CTES},
ev AS (SELECT {COLUMNS} FROM stored UNION ALL SELECT {COLUMNS} FROM streamed)
"""

SUMMARY_CTE = """
summary AS (
    SELECT DISTINCT user_session, user_id,
        min(event_time) OVER own AS session_start,
        max(event_time) OVER own AS session_end,
        (epoch_us(session_end) - epoch_us(session_start)) / 6e7 AS session_duration_minutes,
        count(*) OVER whole AS total_events,
        bool_or(event_type IS NOT DISTINCT FROM 'cart') OVER whole AS has_cart_event,
        bool_or(event_type IS NOT DISTINCT FROM 'purchase') OVER whole AS has_purchase_event
    FROM ev
    WHERE user_session IS NOT NULL
    WINDOW own AS (PARTITION BY user_session, user_id), whole AS (PARTITION BY user_session)
)
"""


def visits(keys: str, condition: str) -> str:
    """Return CTEs that sessionize events matching ``condition`` into ``visits`` per ``keys``."""
    return f"""
pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY {keys} ORDER BY event_time) AS pause
    FROM ev
    WHERE event_time IS NOT NULL AND {condition}
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY {keys} ORDER BY event_time) AS visit_no
    FROM pauses
),
visits AS (
    SELECT {keys}, visit_no, min(event_time) AS visit_start, max(event_time) AS visit_end,
        count(*) AS event_count, {PURCHASES}
    FROM numbered
    GROUP BY ALL
)
"""
