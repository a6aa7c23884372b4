"""Typed payloads of the four sources and the expressions built on them.

A post envelope carries its source's payload as JSON text in
``additional_data``.  The registry below holds what differs by source: the
payload schema, how the comparable score is read, the eligibility threshold
and how the event time is encoded.  Operators read the registry, so another
source is one more entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCES = ("reddit", "twitter", "imgur", "memedroid")

REDDIT_PAYLOAD = T.StructType([
    T.StructField("date", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("upvotes", T.LongType()),
    T.StructField("upvote_ratio", T.DoubleType()),
])

TWITTER_PAYLOAD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    # Hashtags are objects {text, indices}; older batches hold plain texts. Both read as text.
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

IMGUR_PAYLOAD = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("datetime", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("points", T.LongType()),
    T.StructField("nsfw", T.BooleanType()),
    T.StructField("tags", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
])

MEMEDROID_PAYLOAD = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("date", T.StringType()),
    T.StructField("popularity", T.StringType()),
])

PAYLOAD_SCHEMAS = {
    "reddit": REDDIT_PAYLOAD,
    "twitter": TWITTER_PAYLOAD,
    "imgur": IMGUR_PAYLOAD,
    "memedroid": MEMEDROID_PAYLOAD,
}

# Eligibility thresholds: a post is scored only when this payload field
# exceeds the value (imgur is filtered on points but ranked on ups).
THRESHOLDS = {
    "reddit": ("upvotes", 9),
    "twitter": ("favorite_count", 1),
    "imgur": ("points", 5),
    "memedroid": ("upvotes", 100),
}

# Text layouts of the payload time fields.
DATETIME_TEXT = "yyyy-MM-dd HH:mm:ss"
MEMEDROID_ZONE = "Europe/Warsaw"

POPULARITY_PATTERN = r"^(\d+)%\((\d+)\)\z"


# Epoch seconds of the first and last second of years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


TEXT_MAP = T.MapType(T.StringType(), T.StringType())

# Spark also reads single-quoted texts and NaN; JSON knows neither.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_record(text: Column, schema: T.DataType) -> Column:
    """One JSON object read with ``schema``; null for null, malformed text, other values or more than one value.

    A mistyped field is null. The text is read as the only item of an array,
    since Spark ignores what follows a single object.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), STRICT_JSON)
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def is_json_object(text: Column) -> Column:
    """True for one JSON object and nothing after it; false for null."""
    return json_record(text, TEXT_MAP).isNotNull()


def hashtag_texts(hashtags: Column) -> Column:
    """Texts of a hashtag list whose items are ``{"text": ...}`` objects or plain strings."""
    return F.transform(hashtags, lambda h: F.when(h.startswith("{"), F.get_json_object(h, "$.text")).otherwise(h))


def parse_payload(source: str, json_col: str = "additional_data") -> Column:
    """Parse a payload with its source's schema; malformed JSON or a mistyped field gives null."""
    return json_record(F.col(json_col), PAYLOAD_SCHEMAS[source])


def payload_column(source: str) -> str:
    return f"{source}_payload"


def with_payloads(df, sources=SOURCES, json_col: str = "additional_data"):
    """Add one parsed-payload struct column per source; a row's JSON is parsed only for its own source."""
    return df.withColumns({
        payload_column(s): F.when(F.col("source") == F.lit(s), parse_payload(s, json_col)) for s in sources
    })


def popularity_parts(text: Column) -> tuple[Column, Column, Column]:
    """Split memedroid popularity ``P%(V)`` into percentage, votes and ``(P * V) div 100``.

    Text of any other shape gives three nulls.
    """
    pct = F.regexp_extract(text, POPULARITY_PATTERN, 1).try_cast("bigint")
    votes = F.regexp_extract(text, POPULARITY_PATTERN, 2).try_cast("bigint")
    matches = text.rlike(POPULARITY_PATTERN)
    pct = F.when(matches, pct)
    votes = F.when(matches, votes)
    upvotes = F.try_multiply(pct, votes).try_cast("bigint")
    upvotes = F.when(upvotes.isNotNull(), F.floor(upvotes / F.lit(100)).try_cast("bigint"))
    return pct, votes, upvotes


def score_column() -> Column:
    """Comparable score of a post from its parsed payload (needs ``with_payloads``)."""
    _, _, memedroid_votes = popularity_parts(F.col("memedroid_payload.popularity"))
    return (
        F.when(F.col("source") == "reddit", F.col("reddit_payload.upvotes"))
        .when(F.col("source") == "twitter", F.col("twitter_payload.favorite_count"))
        .when(F.col("source") == "imgur", F.col("imgur_payload.ups"))
        .when(F.col("source") == "memedroid", memedroid_votes)
    )


def eligible_column() -> Column:
    """True when the post passes its source's threshold; null payload fields never pass."""
    _, _, memedroid_votes = popularity_parts(F.col("memedroid_payload.popularity"))
    cond = (
        F.when(F.col("source") == "reddit", F.col("reddit_payload.upvotes") > THRESHOLDS["reddit"][1])
        .when(F.col("source") == "twitter", F.col("twitter_payload.favorite_count") > THRESHOLDS["twitter"][1])
        .when(F.col("source") == "imgur", F.col("imgur_payload.points") > THRESHOLDS["imgur"][1])
        .when(F.col("source") == "memedroid", memedroid_votes > THRESHOLDS["memedroid"][1])
    )
    return F.coalesce(cond, F.lit(False))


def utc_text_to_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; unreadable text gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(DATETIME_TEXT + " xxx"))


def zoned_text_to_timestamp(text: Column, zone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a wall clock in ``zone``.

    A repeated autumn hour resolves to summer time, a skipped spring hour
    moves forward, as java.time does.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(DATETIME_TEXT + " VV"))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (integer or fractional) floored to a whole-second timestamp; null outside years 1 to 9999."""
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(F.floor(seconds).try_cast("bigint")))


def event_time_column() -> Column:
    """UTC event time of a post from its source's own time field (needs ``with_payloads``)."""
    return (
        F.when(F.col("source") == "reddit", epoch_seconds_to_timestamp(F.col("reddit_payload.date")))
        .when(F.col("source") == "twitter", utc_text_to_timestamp(F.col("twitter_payload.created_at")))
        .when(F.col("source") == "imgur", epoch_seconds_to_timestamp(F.col("imgur_payload.datetime")))
        .when(F.col("source") == "memedroid",
              zoned_text_to_timestamp(F.col("memedroid_payload.date"), MEMEDROID_ZONE))
    )


def tag_list_column() -> Column:
    """Tags as stored: memedroid tag-map values and twitter hashtag texts; null for other sources."""
    return (
        F.when(F.col("source") == "memedroid", F.map_values(F.col("memedroid_payload.tags")))
        .when(F.col("source") == "twitter", hashtag_texts(F.col("twitter_payload.hashtags")))
    )


def tag_list_with_imgur_column() -> Column:
    """Tags of memedroid, twitter and imgur payloads (imgur tag names included)."""
    return F.coalesce(
        tag_list_column(),
        F.when(F.col("source") == "imgur", F.transform(F.col("imgur_payload.tags"), lambda t: t["name"])),
    )


def normalise_tag(tag: Column) -> Column:
    """Lower-case and drop every character other than ASCII a-z and 0-9."""
    return F.regexp_replace(F.lower(tag), "[^a-z0-9]", "")
