"""DuckDB SQL fragments that restate the batch, dedup, payload and score rules.

The DuckDB statement of each query is composed from these fragments and lives
beside the query's Spark code; tests run it in DuckDB over the same Parquet
tables and compare.  The SQL reads base columns with DuckDB's own JSON
functions, so a parsing bug on one side cannot hide on the other.
"""

from __future__ import annotations


def json_bigint(field: str, doc: str = "j") -> str:
    """An integer JSON field; any other JSON type is null."""
    return (f"(CASE WHEN json_type({doc}, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '$.{field}') AS BIGINT) END)")


def json_double(field: str, doc: str = "j") -> str:
    """A numeric JSON field as double; any other JSON type is null."""
    return (f"(CASE WHEN json_type({doc}, '$.{field}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string({doc}, '$.{field}') AS DOUBLE) END)")


def json_string(field: str, doc: str = "j") -> str:
    """A string JSON field; any other JSON type is null."""
    return f"(CASE WHEN json_type({doc}, '$.{field}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{field}') END)"


def json_boolean(field: str, doc: str = "j") -> str:
    return (f"(CASE WHEN json_type({doc}, '$.{field}') = 'BOOLEAN' "
            f"THEN CAST(json_extract({doc}, '$.{field}') AS BOOLEAN) END)")


# Rows of post batch files with their batch time.
BATCH_ROWS_CTE = r"""batch_rows AS (
  SELECT id, url, image_path, extension, source, text, additional_data, batch_file,
         make_timestamp(TRY_CAST(NULLIF(regexp_extract(regexp_extract(batch_file, '[^/]*$'), '\d+'), '') AS BIGINT) * 1000) AS batch_ts
  FROM landed_posts
  WHERE starts_with(regexp_extract(batch_file, '[^/]*$'), 'memes_')
)"""

# One row per non-null id: earliest batch, then least payload (nulls last).
DEDUP_POSTS_CTE = r"""posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_ts ASC NULLS LAST, additional_data ASC NULLS LAST,
             text ASC NULLS LAST, url ASC NULLS LAST, image_path ASC NULLS LAST, extension ASC NULLS LAST,
             source ASC NULLS LAST) AS rn
    FROM batch_rows WHERE id IS NOT NULL) t
  WHERE rn = 1
)"""


def parsed_cte(name: str, source_cte: str) -> str:
    """Adds ``j``: the payload when it is a valid JSON object, else null."""
    return f"{name} AS (SELECT *, {json_object_or_null('additional_data')} AS j FROM {source_cte})"


def json_object_or_null(text: str) -> str:
    """The text when it is a valid JSON object, else null (never raises on malformed text)."""
    return (f"(CASE WHEN (CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END) "
            f"THEN {text} END)")


POPULARITY_TEXT = json_string("popularity")
POPULARITY_PCT = (f"(CASE WHEN regexp_full_match({POPULARITY_TEXT}, '(\\d+)%\\((\\d+)\\)') "
                  f"THEN TRY_CAST(regexp_extract({POPULARITY_TEXT}, '^(\\d+)%', 1) AS BIGINT) END)")
POPULARITY_VOTES = (f"(CASE WHEN regexp_full_match({POPULARITY_TEXT}, '(\\d+)%\\((\\d+)\\)') "
                    f"THEN TRY_CAST(regexp_extract({POPULARITY_TEXT}, '\\((\\d+)\\)$', 1) AS BIGINT) END)")
POPULARITY_UPVOTES = f"(({POPULARITY_PCT} * {POPULARITY_VOTES}) // 100)"

SCORE_EXPR = (f"(CASE source WHEN 'reddit' THEN {json_bigint('upvotes')} "
              f"WHEN 'twitter' THEN {json_bigint('favorite_count')} "
              f"WHEN 'imgur' THEN {json_bigint('ups')} "
              f"WHEN 'memedroid' THEN {POPULARITY_UPVOTES} END)")

ELIGIBLE_EXPR = (f"coalesce(CASE source WHEN 'reddit' THEN {json_bigint('upvotes')} > 9 "
                 f"WHEN 'twitter' THEN {json_bigint('favorite_count')} > 1 "
                 f"WHEN 'imgur' THEN {json_bigint('points')} > 5 "
                 f"WHEN 'memedroid' THEN {POPULARITY_UPVOTES} > 100 END, false)")

EVENT_TS_EXPR = (
    "(CASE source "
    f"WHEN 'reddit' THEN make_timestamp(CAST(floor({json_double('date')}) AS BIGINT) * 1000000) "
    f"WHEN 'twitter' THEN TRY_STRPTIME({json_string('created_at')}, '%Y-%m-%d %H:%M:%S') "
    f"WHEN 'imgur' THEN make_timestamp({json_bigint('datetime')} * 1000000) "
    f"WHEN 'memedroid' THEN timezone('UTC', timezone('Europe/Warsaw', TRY_STRPTIME({json_string('date')}, '%Y-%m-%d %H:%M:%S'))) "
    "END)"
)

# Deduplicated posts with score, eligibility and event time.
SCORED_POSTS_CTES = ",\n".join([
    BATCH_ROWS_CTE,
    DEDUP_POSTS_CTE,
    parsed_cte("parsed", "posts"),
    f"scored AS (SELECT *, {SCORE_EXPR} AS score, {ELIGIBLE_EXPR} AS eligible, {EVENT_TS_EXPR} AS event_ts FROM parsed)",
])

# Batch rows (repeats kept) with the parsed payload.
PARSED_BATCH_ROWS_CTES = ",\n".join([BATCH_ROWS_CTE, parsed_cte("parsed_rows", "batch_rows")])

# Half-up rounding of r / n to 5 places on integers, identical in both engines.
def rounded_share(r: str, n: str) -> str:
    return f"(((200000 * ({r}) + ({n})) // (2 * ({n}))) / 100000.0)"
