"""Tables behind the ten dashboard figures, computed from the serving view.

Every figure is a grouped count over the view, optionally followed by a
running sum over the (small) grouped table.  Shares divide by a scalar
subquery, so no figure moves post rows to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.serving import SERVING_VIEW_CTES, ServingStore

DENSITY_LIMIT = 800
DENSITY_WIDTH = 20


def _view(spark: SparkSession, folder: str) -> DataFrame:
    return ServingStore.read(spark, folder).view()


def share_by(view: DataFrame, key: str) -> DataFrame:
    """Counts per key with each key's share of the total.

    The total is a window over the grouped counts (one row per key), so the
    view is aggregated once.
    """
    counts = view.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def source_share_of(view: DataFrame) -> DataFrame:
    return share_by(view, "source")


def source_share(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 1: posts per source and each source's share of all posts."""
    return source_share_of(_view(spark, folder))


SOURCE_SHARE_SQL = f"""WITH {SERVING_VIEW_CTES}
SELECT source, count(*) AS n, count(*) / (SELECT count(*) FROM view) AS share FROM view GROUP BY source"""


def cluster_share_of(view: DataFrame) -> DataFrame:
    return share_by(view.filter(F.col("cluster").isNotNull()), "cluster")


def cluster_share(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 2: posts per cluster and each cluster's share of clustered posts."""
    return cluster_share_of(_view(spark, folder))


CLUSTER_SHARE_SQL = f"""WITH {SERVING_VIEW_CTES}
SELECT cluster, count(*) AS n, count(*) / (SELECT count(*) FROM view WHERE cluster IS NOT NULL) AS share
FROM view WHERE cluster IS NOT NULL GROUP BY cluster"""


def daily_source_counts_of(view: DataFrame) -> DataFrame:
    return view.groupBy("source", F.to_date("meme_datetime").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def daily_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures 3 and 7: posts per source and UTC day."""
    return daily_source_counts_of(_view(spark, folder))


DAILY_SOURCE_COUNTS_SQL = f"""WITH {SERVING_VIEW_CTES}
SELECT source, CAST(meme_datetime AS DATE) AS day, count(*) AS n FROM view GROUP BY 1, 2"""


def _hourly_with_days(view: DataFrame) -> DataFrame:
    """(source, hour, n, days): one aggregation of the view by (source, day, hour); the number of
    distinct days over the whole view comes from that small table."""
    by_day = view.groupBy("source", F.to_date("meme_datetime").alias("day"),
                          F.hour("meme_datetime").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    days = by_day.agg(F.count_distinct("day")).scalar()
    return by_day.groupBy("source", "hour").agg(F.sum("n").cast("bigint").alias("n")).withColumn("days", days)


def hourly_source_average_of(view: DataFrame) -> DataFrame:
    return _hourly_with_days(view).select("source", "hour", "n", (F.col("n") / F.col("days")).alias("average"))


def hourly_source_average(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 4: posts per source and UTC hour of day over the number of collection days."""
    return hourly_source_average_of(_view(spark, folder))


HOURLY_SOURCE_AVERAGE_SQL = f"""WITH {SERVING_VIEW_CTES}
SELECT source, CAST(hour(meme_datetime) AS INTEGER) AS hour, count(*) AS n,
       count(*) / (SELECT count(DISTINCT CAST(meme_datetime AS DATE)) FROM view) AS average
FROM view GROUP BY 1, 2"""


def daily_cluster_counts_of(view: DataFrame) -> DataFrame:
    return (view.filter(F.col("cluster").isNotNull())
            .groupBy("cluster", F.to_date("meme_datetime").alias("day")).agg(F.count(F.lit(1)).alias("n")))


def daily_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 5: posts per cluster and UTC day."""
    return daily_cluster_counts_of(_view(spark, folder))


DAILY_CLUSTER_COUNTS_SQL = f"""WITH {SERVING_VIEW_CTES}
SELECT cluster, CAST(meme_datetime AS DATE) AS day, count(*) AS n FROM view WHERE cluster IS NOT NULL GROUP BY 1, 2"""


def cumulative_daily_counts_of(view: DataFrame) -> DataFrame:
    """Running totals by day per source and per cluster; the windows run over (name, day) counts."""
    by_source = daily_source_counts_of(view).select(F.lit("source").alias("kind"), F.col("source").alias("name"),
                                                     "day", "n")
    by_cluster = daily_cluster_counts_of(view).select(F.lit("cluster").alias("kind"), F.col("cluster").alias("name"),
                                                       "day", "n")
    w = Window.partitionBy("kind", "name").orderBy(F.col("day").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return by_source.unionByName(by_cluster).select("kind", "name", "day",
                                                    F.sum("n").over(w).cast("bigint").alias("cumulative"))


def cumulative_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 8: running post totals by day per source, and per cluster."""
    return cumulative_daily_counts_of(_view(spark, folder))


CUMULATIVE_DAILY_COUNTS_SQL = f"""WITH {SERVING_VIEW_CTES},
daily AS (
  SELECT 'source' AS kind, source AS name, CAST(meme_datetime AS DATE) AS day, count(*) AS n FROM view GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'cluster', cluster, CAST(meme_datetime AS DATE), count(*) FROM view WHERE cluster IS NOT NULL GROUP BY 1, 2, 3
)
SELECT kind, name, day,
       CAST(sum(n) OVER (PARTITION BY kind, name ORDER BY day NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM daily"""


def cumulative_hourly_average_of(view: DataFrame) -> DataFrame:
    hourly = _hourly_with_days(view)
    w = Window.partitionBy("source").orderBy(F.col("hour").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = hourly.select("source", "hour", "days", F.sum("n").over(w).cast("bigint").alias("cumulative"))
    return running.select("source", "hour", "cumulative", (F.col("cumulative") / F.col("days")).alias("cumulative_average"))


def cumulative_hourly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 6: running totals of posts and of the daily average over the hours, per source."""
    return cumulative_hourly_average_of(_view(spark, folder))


CUMULATIVE_HOURLY_AVERAGE_SQL = f"""WITH {SERVING_VIEW_CTES},
hourly AS (SELECT source, CAST(hour(meme_datetime) AS INTEGER) AS hour, count(*) AS n FROM view GROUP BY 1, 2)
SELECT source, hour,
       CAST(sum(n) OVER (PARTITION BY source ORDER BY hour NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative,
       sum(n) OVER (PARTITION BY source ORDER BY hour NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / (SELECT count(DISTINCT CAST(meme_datetime AS DATE)) FROM view) AS cumulative_average
FROM hourly"""


def source_cluster_matrix_of(view: DataFrame) -> DataFrame:
    return (view.filter(F.col("cluster").isNotNull())
            .groupBy("source", "cluster").agg(F.count(F.lit(1)).alias("n")))


def source_cluster_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per (source, cluster) pair that has posts."""
    return source_cluster_matrix_of(_view(spark, folder))


SOURCE_CLUSTER_MATRIX_SQL = f"""WITH {SERVING_VIEW_CTES}
SELECT source, cluster, count(*) AS n FROM view WHERE cluster IS NOT NULL GROUP BY 1, 2"""


def flows_of(matrix: DataFrame) -> DataFrame:
    """Figure 9 edges: sources numbered from 0 in name order, then clusters after them.

    Nodes are keyed by (kind, name), so a cluster named like a source is its
    own node.  The numbering windows run over distinct names only.
    """
    sources = matrix.select("source").distinct()
    clusters = matrix.select("cluster").distinct()
    src_nodes = sources.select("source", (F.row_number().over(Window.orderBy("source")) - 1).cast("int")
                               .alias("source_node"))
    n_sources = sources.agg(F.count(F.lit(1))).scalar()
    cl_nodes = clusters.select("cluster", (F.row_number().over(Window.orderBy("cluster")) - 1 + n_sources)
                               .cast("int").alias("cluster_node"))
    return (matrix.join(src_nodes, "source").join(cl_nodes, "cluster")
            .select("source", "cluster", "source_node", "cluster_node", F.col("n").alias("value")))


def source_cluster_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 9: numbered flow edges from source nodes to cluster nodes."""
    return flows_of(source_cluster_matrix_of(_view(spark, folder)))


SOURCE_CLUSTER_FLOWS_SQL = f"""WITH {SERVING_VIEW_CTES},
matrix AS (SELECT source, cluster, count(*) AS n FROM view WHERE cluster IS NOT NULL GROUP BY 1, 2),
src AS (SELECT source, CAST(row_number() OVER (ORDER BY source) - 1 AS INTEGER) AS source_node FROM (SELECT DISTINCT source FROM matrix) t),
cl AS (SELECT cluster, CAST(row_number() OVER (ORDER BY cluster) - 1 + (SELECT count(DISTINCT source) FROM matrix) AS INTEGER) AS cluster_node
       FROM (SELECT DISTINCT cluster FROM matrix) t)
SELECT m.source, m.cluster, src.source_node, cl.cluster_node, m.n AS value
FROM matrix m JOIN src USING (source) JOIN cl USING (cluster)"""


def score_density_of(view: DataFrame, limit: int = DENSITY_LIMIT, width: int = DENSITY_WIDTH) -> DataFrame:
    rows = view.filter(F.col("upvotes") < limit)
    counts = rows.groupBy("source", (F.floor(F.col("upvotes") / width) * width).cast("bigint").alias("bin_start")) \
        .agg(F.count(F.lit(1)).alias("n"))
    totals = rows.groupBy("source").agg(F.count(F.lit(1)).alias("_total"))
    # One row per source name.
    return counts.join(totals, "source").withColumn(
        "density", F.col("n") / (F.col("_total") * F.lit(width))).drop("_total")


def score_density(spark: SparkSession, folder: str) -> DataFrame:
    """Figure 10: density of scores under 800 per source in bins of width 20."""
    return score_density_of(_view(spark, folder))


SCORE_DENSITY_SQL = f"""WITH {SERVING_VIEW_CTES},
rows AS (SELECT source, upvotes FROM view WHERE upvotes < 800),
counts AS (SELECT source, CAST(floor(upvotes / 20) * 20 AS BIGINT) AS bin_start, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT c.source, c.bin_start, c.n, c.n / (t.total * 20.0) AS density
FROM counts c JOIN (SELECT source, count(*) AS total FROM rows GROUP BY source) t USING (source)"""


# The ten dashboard figures in display order; figures 3 and 7 plot the same
# daily counts (the seventh under an "average" title).
FIGURES = (
    ("figure_01_source_share", source_share_of),
    ("figure_02_cluster_share", cluster_share_of),
    ("figure_03_daily_source_counts", daily_source_counts_of),
    ("figure_04_hourly_source_average", hourly_source_average_of),
    ("figure_05_daily_cluster_counts", daily_cluster_counts_of),
    ("figure_06_cumulative_hourly_average", cumulative_hourly_average_of),
    ("figure_07_daily_source_counts", daily_source_counts_of),
    ("figure_08_cumulative_daily_counts", cumulative_daily_counts_of),
    ("figure_09_source_cluster_flows", lambda view: flows_of(source_cluster_matrix_of(view))),
    ("figure_10_score_density", score_density_of),
)


def figure_tables(view: DataFrame) -> dict[str, DataFrame]:
    """All ten figure tables from one serving view."""
    return {name: build(view) for name, build in FIGURES}


def refresh_figures(view: DataFrame, folder: str) -> DataFrame:
    """Recompute the ten figure tables from one materialised view and write them under ``folder``.

    Returns every written row as (figure, row) with the row as JSON text.
    """
    from postlens.session import materialise
    fixed = materialise(view)
    out = None
    for name, table in figure_tables(fixed).items():
        path = f"{folder.rstrip('/')}/{name}"
        table.write.mode("errorifexists").parquet(path)
        written = view.sparkSession.read.parquet(path)
        rows = written.select(F.lit(name).alias("figure"), F.to_json(F.struct(*written.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly recompute of all ten dashboard figure tables from the serving store."""
    from postlens.session import work_folder
    return refresh_figures(_view(spark, folder), work_folder(spark, "dashboard"))
