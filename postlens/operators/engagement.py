"""How often each post was shown in the feed and opened by visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.feed import FEED_PAGES_SQL, pages_of
from postlens.operators.serving import SERVING_VIEW_SQL, ServingStore
from postlens.session import materialise, prepare
from postlens.sources.tables import read_table


def engagement_of(requests: DataFrame, view: DataFrame, pages: DataFrame) -> DataFrame:
    """Per post of ``view``: times shown, sessions that saw it, times opened, and opened after the same session saw it.

    Showings and opens are first combined per session and post. An open counts
    as following a showing if it comes after the session's first one.
    """
    when = F.struct("requested_at", "request_id")
    timed = requests.select("request_id", "session_id", when.alias("at"))
    shown = pages.join(timed, "request_id").groupBy("meme_id", "session_id").agg(
        F.count(F.lit(1)).alias("shown"), F.min("at").alias("first_shown"))
    opens = requests.filter((F.col("view") == "detail") & F.col("meme_id").isNotNull()).select("meme_id", "session_id", when.alias("at"))
    shown = materialise(shown)
    followed = opens.join(shown, ["meme_id", "session_id"], "left").groupBy("meme_id").agg(
        F.count(F.lit(1)).alias("opened"), F.count_if(F.col("at") > F.col("first_shown")).alias("opened_after_shown"))
    seen = shown.groupBy("meme_id").agg(F.sum("shown").alias("shown"), F.count(F.lit(1)).alias("shown_sessions"))
    return (view.select("meme_id", "source", "cluster").join(seen, "meme_id", "left").join(followed, "meme_id", "left")
            .fillna(0, ["shown", "shown_sessions", "opened", "opened_after_shown"])
            .select("meme_id", "source", "cluster", "shown", "shown_sessions", "opened", "opened_after_shown"))


def post_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Showings and opens of every stored post."""
    store = ServingStore.read(prepare(spark), folder)
    view = materialise(store.view())
    requests = read_table(spark, folder, "web_requests")
    return engagement_of(requests, view, pages_of(requests, view, store.sources))


POST_ENGAGEMENT_SQL = f"""WITH posts AS ({SERVING_VIEW_SQL}), pages AS ({FEED_PAGES_SQL}),
shown AS (SELECT p.meme_id, r.session_id, row(r.requested_at, r.request_id) AS moment FROM pages p JOIN web_requests r USING (request_id)),
opens AS (SELECT meme_id, session_id, row(requested_at, request_id) AS moment FROM web_requests WHERE view = 'detail')
SELECT meme_id, source, cluster, (SELECT count(*) FROM shown s WHERE s.meme_id = v.meme_id) AS shown,
       (SELECT count(DISTINCT session_id) FROM shown s WHERE s.meme_id = v.meme_id) AS shown_sessions,
       (SELECT count(*) FROM opens o WHERE o.meme_id = v.meme_id) AS opened,
       (SELECT count(*) FROM opens o JOIN (SELECT meme_id, session_id, min(moment) AS moment FROM shown GROUP BY 1, 2) f
        ON f.meme_id = o.meme_id AND f.session_id = o.session_id AND f.moment < o.moment WHERE o.meme_id = v.meme_id) AS opened_after_shown
FROM posts v"""
