"""Loading posted records into the serving store.

The web tier's API receives three kinds of records: posts (``memes``),
scores (``memes_scores``) and cluster labels (``memes_clusters``).  The
store keeps one row per post id with the first valid record (insert only),
resolves source names to keys (unseen names get new keys), and accepts a
score or label only after its post was stored.  Everything refused is kept
with the first reason that applies.

All steps are joins and grouped ``min``s over (received_at, request_id)
ordered structs, so a post announced a million times costs one partial row
per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.payload import FIRST_SECOND, LAST_SECOND, TEXT_MAP, json_record
from postlens.session import materialise, prepare
from postlens.sources.tables import read_table

POSTS_ENDPOINT = "memes"
SCORES_ENDPOINT = "memes_scores"
CLUSTERS_ENDPOINT = "memes_clusters"

# Refusal reasons, in the order they are tested.
REASONS = ("bad_body", "missing_field", "bad_value", "orphan", "duplicate")

REQUIRED = {
    POSTS_ENDPOINT: ("id", "url", "image_path", "source", "meme_timestamp"),
    SCORES_ENDPOINT: ("id", "upvotes", "upvotes_centile"),
    CLUSTERS_ENDPOINT: ("id", "cluster"),
}

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Add ``fields`` (the body as a text map) and ``bad_body`` (null, malformed or not an object)."""
    parsed = submissions.withColumn("fields", json_record(F.col("body"), TEXT_MAP))
    return parsed.withColumn("bad_body", F.col("fields").isNull())


def _field(name: str) -> Column:
    return F.col("fields").getItem(name)


def _order_key() -> Column:
    return F.struct("received_at", "request_id")


def classify(submissions: DataFrame, endpoint: str) -> DataFrame:
    """Rows of one endpoint with their fields and a ``reason`` for the first failed validity test.

    ``reason`` is null for valid records; orphan and duplicate tests come later.
    """
    rows = parse_submissions(submissions.filter(F.col("endpoint") == endpoint))
    missing = F.lit(False)
    for name in REQUIRED[endpoint]:
        missing = missing | _field(name).isNull()
    if endpoint == POSTS_ENDPOINT:
        seconds = _field("meme_timestamp").try_cast("bigint")
        bad_value = ~_field("meme_timestamp").rlike(INTEGER_TEXT) | ~F.coalesce(
            seconds.between(FIRST_SECOND, LAST_SECOND), F.lit(False))
    elif endpoint == SCORES_ENDPOINT:
        bad_value = (~_field("upvotes").rlike(INTEGER_TEXT) | _field("upvotes").try_cast("bigint").isNull()
                     | ~_field("upvotes_centile").rlike(DECIMAL_TEXT))
    else:
        bad_value = F.lit(False)
    reason = (F.when(F.col("bad_body"), F.lit("bad_body"))
              .when(missing, F.lit("missing_field"))
              .when(bad_value, F.lit("bad_value")))
    return rows.withColumn("reason", reason)


def _first_per_id(valid: DataFrame) -> DataFrame:
    """The first record per id by (received_at, request_id), via a partially aggregated ``min``."""
    return (valid.groupBy("id")
            .agg(F.min(F.struct(F.col("received_at"), F.col("request_id"))).alias("_first"))
            .select("id", F.col("_first.received_at").alias("_first_at"), F.col("_first.request_id").alias("_first_id")))


def first_posts(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the first valid record per post, with its source's name; refused post records)."""
    rows = classify(submissions, POSTS_ENDPOINT).withColumn("id", _field("id"))
    valid = rows.filter(F.col("reason").isNull())
    first = _first_per_id(valid)
    stored_rows = valid.join(first, (valid["id"] == first["id"]) & (valid["request_id"] == first["_first_id"]), "left_semi")
    stored = stored_rows.select(
        F.col("id").alias("meme_id"), _field("url").alias("url"), _field("image_path").alias("image_path"),
        _field("source").alias("source"),
        F.timestamp_seconds(_field("meme_timestamp").try_cast("bigint")).alias("meme_datetime"),
        F.col("received_at").alias("stored_at"), "request_id")
    dup = valid.join(first, "id").filter(F.col("request_id") != F.col("_first_id")) \
        .select("request_id", "endpoint", F.lit("duplicate").alias("reason"))
    rejects = rows.filter(F.col("reason").isNotNull()).select("request_id", "endpoint", "reason").unionByName(dup)
    return stored, rejects


def with_source_keys(posts: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts with the key of their source instead of its name, the sources table with unseen names added)."""
    table = extend_sources(sources, posts.select(F.col("source").alias("name")).distinct())
    return posts.join(table, posts["source"] == table["name"], "left").drop("source", "name"), table


def extend_sources(sources: DataFrame, names: DataFrame) -> DataFrame:
    """Sources table plus unseen names, numbered above the current maximum in name order.

    Both inputs are tiny (one row per source name); the global window runs
    over the unseen names only.
    """
    known = sources.select("source_id", "name")
    unseen = names.filter(F.col("name").isNotNull()).join(known, "name", "left_anti")
    top = known.agg(F.coalesce(F.max("source_id"), F.lit(0))).scalar()
    added = unseen.select((top + F.row_number().over(Window.orderBy("name"))).cast("bigint").alias("source_id"), "name")
    return known.unionByName(added)


def _accept_children(submissions: DataFrame, endpoint: str, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records of a child endpoint, refusals up to the orphan test).

    A record is accepted when its post was stored from a record received at
    or before it.
    """
    rows = classify(submissions, endpoint).withColumn("id", _field("id"))
    valid = rows.filter(F.col("reason").isNull())
    parents = posts.select(F.col("meme_id").alias("id"), "stored_at")
    with_parent = valid.join(parents, "id", "left")
    ok = F.coalesce(F.col("stored_at") <= F.col("received_at"), F.lit(False))
    accepted = with_parent.filter(ok).drop("stored_at")
    orphans = with_parent.filter(~ok).select("request_id", "endpoint", F.lit("orphan").alias("reason"))
    refused = rows.filter(F.col("reason").isNotNull()).select("request_id", "endpoint", "reason").unionByName(orphans)
    return accepted, refused


def accepted_scores(submissions: DataFrame, posts: DataFrame) -> DataFrame:
    """Every valid score record of a stored post: ``request_id``, ``received_at``, ``meme_id`` and the values."""
    accepted, _ = _accept_children(submissions, SCORES_ENDPOINT, posts)
    return accepted.select("request_id", "received_at", F.col("id").alias("meme_id"), *_score_values())


def _score_values() -> list[Column]:
    return [_field("upvotes").try_cast("bigint").alias("upvotes"), _field("upvotes_centile").try_cast("double").alias("upvotes_centile")]


def _first_accepted(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    first = _first_per_id(accepted)
    kept = accepted.join(first, (accepted["id"] == first["id"]) & (accepted["request_id"] == first["_first_id"]),
                         "left_semi")
    dup = accepted.join(first, "id").filter(F.col("request_id") != F.col("_first_id")) \
        .select("request_id", "endpoint", F.lit("duplicate").alias("reason"))
    return kept, dup


def load_scores_from(submissions: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored scores, refused score records)."""
    accepted, refused = _accept_children(submissions, SCORES_ENDPOINT, posts)
    kept, dup = _first_accepted(accepted)
    scores = kept.select(F.col("id").alias("meme_id"), *_score_values())
    return scores, refused.unionByName(dup)


def load_clusters_from(submissions: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored cluster labels, refused label records)."""
    accepted, refused = _accept_children(submissions, CLUSTERS_ENDPOINT, posts)
    kept, dup = _first_accepted(accepted)
    clusters = kept.select(F.col("id").alias("meme_id"), _field("cluster").alias("cluster"))
    return clusters, refused.unionByName(dup)


def upsert_scores_from(submissions: DataFrame, posts: DataFrame) -> DataFrame:
    """Update mode: per post the latest accepted score wins; ``replaced`` when more than one was accepted."""
    accepted, _ = _accept_children(submissions, SCORES_ENDPOINT, posts)
    values = F.struct(*_score_values())
    latest = accepted.groupBy("id").agg(
        F.max_by(values, F.struct("received_at", "request_id")).alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    return latest.select(F.col("id").alias("meme_id"), "_last.upvotes", "_last.upvotes_centile",
                         (F.col("_n") > 1).alias("replaced"))


class ServingStore:
    """The serving tables derived from one submissions table and the sources table."""

    def __init__(self, submissions: DataFrame, sources: DataFrame):
        stored, self.post_rejects = first_posts(submissions)
        posts_full, sources_table = with_source_keys(stored, sources)
        # Stored posts feed the score and label loads and the view; write them
        # once (one row per post) instead of re-deriving them from the log.
        self.posts_full = materialise(posts_full)
        self.sources = materialise(sources_table)
        self.posts = self.posts_full.select("meme_id", "url", "image_path", "source_id", "meme_datetime")
        self.scores, self.score_rejects = load_scores_from(submissions, self.posts_full)
        self.clusters, self.cluster_rejects = load_clusters_from(submissions, self.posts_full)
        self.submissions = submissions

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ServingStore":
        spark = prepare(spark)
        return cls(read_table(spark, folder, "api_submissions"), read_table(spark, folder, "source_names"))

    def rejects(self) -> DataFrame:
        return self.post_rejects.unionByName(self.score_rejects).unionByName(self.cluster_rejects)

    def view(self) -> DataFrame:
        """Stored posts with source name, score and cluster: the feed and dashboard view."""
        return (self.posts.join(self.sources, "source_id")
                .join(self.scores, "meme_id", "left")
                .join(self.clusters, "meme_id", "left")
                .select("meme_id", "url", "image_path", F.col("name").alias("source"), "meme_datetime",
                        "upvotes", "upvotes_centile", "cluster"))


def submission_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every refused post, score or label record with the first reason that applies."""
    return ServingStore.read(spark, folder).rejects()


def upsert_serving_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores table in update mode: the latest accepted score per stored post, published as a new version."""
    from postlens.plans.store import TableStore, default_store_root
    store = ServingStore.read(spark, folder)
    tables = TableStore(spark, default_store_root(spark, folder))
    return tables.read("latest_scores", tables.publish("latest_scores", upsert_scores_from(store.submissions, store.posts_full)))


def serving_view(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-column view behind the feed and the dashboard."""
    return ServingStore.read(spark, folder).view()


# ---------------------------------------------------------------- DuckDB statements

_SQL_FIELDS = r"""
parsed AS (
  SELECT request_id, received_at, endpoint, body,
         NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS bad_body
  FROM api_submissions WHERE endpoint IN ('memes', 'memes_scores', 'memes_clusters')
),
fielded AS (
  SELECT *,
    CASE WHEN NOT bad_body THEN json_extract_string(body, '$.id') END AS f_id,
    CASE WHEN NOT bad_body THEN json_extract_string(body, '$.url') END AS f_url,
    CASE WHEN NOT bad_body THEN json_extract_string(body, '$.image_path') END AS f_image_path,
    CASE WHEN NOT bad_body THEN json_extract_string(body, '$.source') END AS f_source,
    CASE WHEN NOT bad_body THEN json_extract_string(body, '$.meme_timestamp') END AS f_ts,
    CASE WHEN NOT bad_body THEN json_extract_string(body, '$.upvotes') END AS f_upvotes,
    CASE WHEN NOT bad_body THEN json_extract_string(body, '$.upvotes_centile') END AS f_centile,
    CASE WHEN NOT bad_body THEN json_extract_string(body, '$.cluster') END AS f_cluster
  FROM parsed
),
checked AS (
  SELECT *,
    CASE WHEN bad_body THEN 'bad_body'
         WHEN endpoint = 'memes' AND (f_id IS NULL OR f_url IS NULL OR f_image_path IS NULL OR f_source IS NULL OR f_ts IS NULL) THEN 'missing_field'
         WHEN endpoint = 'memes_scores' AND (f_id IS NULL OR f_upvotes IS NULL OR f_centile IS NULL) THEN 'missing_field'
         WHEN endpoint = 'memes_clusters' AND (f_id IS NULL OR f_cluster IS NULL) THEN 'missing_field'
         WHEN endpoint = 'memes' AND NOT (regexp_full_match(f_ts, '-?[0-9]+') AND TRY_CAST(f_ts AS BIGINT) IS NOT NULL) THEN 'bad_value'
         WHEN endpoint = 'memes_scores' AND NOT (regexp_full_match(f_upvotes, '-?[0-9]+') AND TRY_CAST(f_upvotes AS BIGINT) IS NOT NULL
                                                 AND regexp_full_match(f_centile, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) THEN 'bad_value'
    END AS reason
  FROM fielded
),
post_rank AS (
  SELECT *, row_number() OVER (PARTITION BY f_id ORDER BY received_at, request_id) AS rn
  FROM checked WHERE endpoint = 'memes' AND reason IS NULL
),
stored_posts AS (SELECT * FROM post_rank WHERE rn = 1),
new_names AS (
  SELECT name, (SELECT coalesce(max(source_id), 0) FROM source_names) + row_number() OVER (ORDER BY name) AS source_id
  FROM (SELECT DISTINCT f_source AS name FROM stored_posts WHERE f_source NOT IN (SELECT name FROM source_names)) t
),
sources AS (SELECT source_id, name FROM source_names UNION ALL SELECT source_id, name FROM new_names),
children AS (
  SELECT c.*, p.received_at AS parent_at,
         (p.received_at IS NOT NULL AND p.received_at <= c.received_at) AS has_parent
  FROM checked c LEFT JOIN stored_posts p ON p.f_id = c.f_id
  WHERE c.endpoint IN ('memes_scores', 'memes_clusters') AND c.reason IS NULL
),
child_rank AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, f_id ORDER BY received_at, request_id) AS rn
  FROM children WHERE has_parent
)"""

LOAD_SERVING_POSTS_SQL = f"""WITH {_SQL_FIELDS}
SELECT f_id AS meme_id, f_url AS url, f_image_path AS image_path, s.source_id,
       make_timestamp(CAST(f_ts AS BIGINT) * 1000000) AS meme_datetime
FROM stored_posts p LEFT JOIN sources s ON s.name = p.f_source"""

LOAD_SERVING_SCORES_SQL = f"""WITH {_SQL_FIELDS}
SELECT f_id AS meme_id, CAST(f_upvotes AS BIGINT) AS upvotes, CAST(f_centile AS DOUBLE) AS upvotes_centile
FROM child_rank WHERE endpoint = 'memes_scores' AND rn = 1"""

LOAD_SERVING_CLUSTERS_SQL = f"""WITH {_SQL_FIELDS}
SELECT f_id AS meme_id, f_cluster AS cluster FROM child_rank WHERE endpoint = 'memes_clusters' AND rn = 1"""

SUBMISSION_REJECTS_SQL = f"""WITH {_SQL_FIELDS}
SELECT request_id, endpoint, reason FROM checked WHERE reason IS NOT NULL
UNION ALL SELECT request_id, endpoint, 'duplicate' FROM post_rank WHERE rn > 1
UNION ALL SELECT request_id, endpoint, 'orphan' FROM children WHERE NOT has_parent
UNION ALL SELECT request_id, endpoint, 'duplicate' FROM child_rank WHERE rn > 1"""

UPSERT_SERVING_SCORES_SQL = f"""WITH {_SQL_FIELDS},
latest AS (
  SELECT f_id, f_upvotes, f_centile,
         row_number() OVER (PARTITION BY f_id ORDER BY received_at DESC, request_id DESC) AS rn,
         count(*) OVER (PARTITION BY f_id) AS n
  FROM children WHERE endpoint = 'memes_scores' AND has_parent
)
SELECT f_id AS meme_id, CAST(f_upvotes AS BIGINT) AS upvotes, CAST(f_centile AS DOUBLE) AS upvotes_centile, n > 1 AS replaced
FROM latest WHERE rn = 1"""

# The serving view as a CTE, shared by the statements of other modules.
SERVING_VIEW_CTES = f"""{_SQL_FIELDS},
view AS (
  SELECT p.f_id AS meme_id, p.f_url AS url, p.f_image_path AS image_path, s.name AS source,
         make_timestamp(CAST(p.f_ts AS BIGINT) * 1000000) AS meme_datetime,
         CAST(sc.f_upvotes AS BIGINT) AS upvotes, CAST(sc.f_centile AS DOUBLE) AS upvotes_centile, cl.f_cluster AS cluster
  FROM stored_posts p JOIN sources s ON s.name = p.f_source
  LEFT JOIN (SELECT * FROM child_rank WHERE endpoint = 'memes_scores' AND rn = 1) sc ON sc.f_id = p.f_id
  LEFT JOIN (SELECT * FROM child_rank WHERE endpoint = 'memes_clusters' AND rn = 1) cl ON cl.f_id = p.f_id
)"""


def serving_view_ctes(log: str) -> str:
    """The same with posts and scores from another table of API records."""
    return SERVING_VIEW_CTES.replace("FROM api_submissions", f"FROM {log}")


SERVING_VIEW_SQL = f"""WITH {SERVING_VIEW_CTES}
SELECT * FROM view"""
