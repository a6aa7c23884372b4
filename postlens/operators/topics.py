"""Text topics: tokens, stop words, TF-IDF, word vectors, standardisation, k-means, silhouette and PCA.

All fitting is MLlib on DataFrames.  Training input is sorted by a key and
spread over a fixed number of partitions first, so that a fit does not depend
on the cluster's size.  Word vectors still differ somewhat from fit to fit,
even on the same rows; jobs that must agree share one stored model.  Only
fitted parameters (vocabulary vectors, centres, axes) reach the Spark driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import (
    IDF, PCA, HashingTF, SQLTransformer, StandardScaler, StopWordsRemover, Tokenizer, Word2Vec)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.posts import load_posts, load_texts
from postlens.session import materialise

K = 7
SEED = 2137
VECTOR_SIZE = 50
MIN_COUNT = 5
WINDOW = 5
MAX_ITER = 20
TOL = 1e-4
TFIDF_BUCKETS = 20
K_SWEEP = range(5, 11)
# Partitions that fits train on, for each FIT_ROWS rows. Word2Vec merges one model per partition, so their
# number shapes the model; it follows the rows, not the core count, and no partition outgrows a task.
FIT_PARTITIONS = 8
FIT_ROWS = 2_000_000


def fit_partitions(rows: int) -> int:
    return FIT_PARTITIONS * max(1, -(-rows // FIT_ROWS))


def _training_layout(df: DataFrame, key: str) -> DataFrame:
    """A fixed layout for fitting, the same on every cluster: rows sorted by ``key`` in ``fit_partitions``.

    ``df`` should be stored unless it is cheap: it is read to count the rows, to find the ranges and to sort.
    """
    return df.repartitionByRange(fit_partitions(df.count()), key).sortWithinPartitions(key)


def _training_words(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and ``words`` of stored texts, laid out for fitting.

    Texts are shuffled and split into words once; the words are stored, as every stage of a fit reads them again.
    """
    laid_out = _training_layout(texts, key)
    return materialise(stop_words().transform(tokens_of(laid_out)).select(key, "words"))


def with_text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("text_in", F.coalesce(F.col("text"), F.lit("")))


def tokenizer() -> Tokenizer:
    return Tokenizer(inputCol="text_in", outputCol="words_raw")


def stop_words() -> StopWordsRemover:
    return StopWordsRemover(inputCol="words_raw", outputCol="words", locale="en_US")


def _has_frequent_word(tokens: DataFrame) -> bool:
    counts = tokens.select(F.explode("words").alias("word")).groupBy("word").count()
    return not counts.filter(F.col("count") >= MIN_COUNT).isEmpty()


def word_vector_stages(tokens: DataFrame) -> list:
    """Stages that turn ``words`` into their mean vector ``w2v``; zeros where no word occurs ``MIN_COUNT`` times in all texts.

    ``tokens`` is laid out for fitting; two of its partitions train one model.
    """
    # A few texts nearly always show a frequent word; the words of all are counted only if these do not.
    if not (_has_frequent_word(tokens.limit(1000)) or _has_frequent_word(tokens)):
        # Nothing to learn from: a count of no words over as many buckets is a vector of zeros.
        return [SQLTransformer(statement="SELECT *, CAST(array() AS array<string>) AS no_words FROM __THIS__"),
                HashingTF(numFeatures=VECTOR_SIZE, inputCol="no_words", outputCol="w2v")]
    return [Word2Vec(vectorSize=VECTOR_SIZE, seed=SEED, minCount=MIN_COUNT, windowSize=WINDOW, maxIter=1,
                     numPartitions=max(1, tokens.rdd.getNumPartitions() // 2), inputCol="words", outputCol="w2v")]


def scaler() -> StandardScaler:
    return StandardScaler(withMean=True, withStd=True, inputCol="w2v", outputCol="features")


def kmeans(k: int = K) -> KMeans:
    # The default solver for dense vectors fails where there are fewer distinct vectors than clusters.
    return KMeans(k=k, seed=SEED, maxIter=MAX_ITER, tol=TOL, featuresCol="features", predictionCol="prediction", solver="row")


def fit_topic_model(training: DataFrame, k: int = K, key: str = "id") -> PipelineModel:
    """Fit tokens, stop words, mean word vectors, standardisation and k-means on rows with ``text`` (null read as '')."""
    data = _training_words(materialise(training.select(key, "text")), key)
    fitted = Pipeline(stages=[*word_vector_stages(data), scaler(), kmeans(k)]).fit(data)
    return PipelineModel(stages=[tokenizer(), stop_words(), *fitted.stages])


def assign(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Apply a fitted model: every post gets its nearest centre."""
    return model.transform(with_text(posts))


# ---------------------------------------------------------------- per-stage queries

def tokens_of(posts: DataFrame) -> DataFrame:
    return tokenizer().transform(with_text(posts))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased tokens of each post's text, split at every whitespace character."""
    return tokens_of(load_posts(spark, folder)).select("id", F.col("words_raw").alias("words"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's tokens without the standard English stop words."""
    return stop_words().transform(tokens_of(load_posts(spark, folder))).select("id", "words")


def hashed_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF of raw tokens (stop words kept) over 20 hashed buckets."""
    tokens = tokens_of(load_posts(spark, folder))
    tf = HashingTF(numFeatures=TFIDF_BUCKETS, inputCol="words_raw", outputCol="tf").transform(tokens)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0).fit(tf)
    return idf.transform(tf).select("id", vector_to_array("tfidf").alias("features"))


def fit_word_vectors(tokens: DataFrame) -> PipelineModel:
    """Word vectors learned from ``words``, laid out by ``id``."""
    data = materialise(_training_layout(materialise(tokens.select("id", "words")), "id"))
    return Pipeline(stages=word_vector_stages(data)).fit(data)


def word_vectors(tokens: DataFrame) -> DataFrame:
    """``id`` and the mean vector of its ``words``."""
    return fit_word_vectors(tokens).transform(tokens).select("id", vector_to_array("w2v").alias("features"))


class TopicFeatures:
    """Word vectors learned over all posts, the standardiser and k-means fitted on distinct texts."""

    def __init__(self, spark: SparkSession, folder: str, k: int = K):
        # Only ids and texts are shuffled; vectors are made where their words are stored.
        posts = materialise(load_texts(spark, folder))
        self.posts = _training_words(posts, "id")
        self.w2v = Pipeline(stages=word_vector_stages(self.posts)).fit(self.posts)
        texts = materialise(posts.groupBy("text").agg(F.min("id").alias("id")))
        self.training = self.w2v.transform(_training_words(texts, "id"))
        self.scaler = scaler().fit(self.training)
        self.standardised = self.scaler.transform(self.w2v.transform(self.posts)).select("id", "features")
        self.training_std = self.scaler.transform(self.training).select("id", "features")
        self.k = k
        self._kmeans: KMeansModel | None = None

    @property
    def kmeans(self) -> KMeansModel:
        if self._kmeans is None:
            self._kmeans = kmeans(self.k).fit(self.training_std)
        return self._kmeans


def topic_features(spark: SparkSession, folder: str, k: int = K) -> TopicFeatures:
    """Features fitted to what the folder holds now."""
    return TopicFeatures(spark, folder, k)


def word2vec_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean learned word vector (50 dimensions) of each post's non-stop-word tokens."""
    return word_vectors(stop_words().transform(tokens_of(load_posts(spark, folder))))


def standardise_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's word vector centred and divided by the per-dimension sample deviation of the training texts."""
    tf = topic_features(spark, folder)
    return tf.standardised.select("id", vector_to_array("features").alias("features"))


def centres_of(model: KMeansModel, predictions: DataFrame) -> DataFrame:
    """(cluster, centre, size) with sizes counted from the predictions (a distributed count)."""
    spark = predictions.sparkSession
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    sizes = predictions.groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    return centres.join(sizes, "cluster", "left").select("cluster", "centre",
                                                         F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """k-means (k = 7, seed 2137) on the standardised vectors of distinct texts: centres and sizes.

    The fitted model is saved as a new version under the shared checkpoint
    folder and the model pointer moves to it.
    """
    from postlens.plans.store import default_store_root, new_version, point_to
    tf = topic_features(spark, folder)
    base = f"{default_store_root(spark, folder)}/kmeans_model"
    version = new_version()
    tf.kmeans.write().save(f"{base}/versions/{version}")
    point_to(spark, f"{base}/current", version)
    return centres_of(tf.kmeans, tf.kmeans.transform(tf.training_std))


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's nearest cluster centre."""
    tf = topic_features(spark, folder)
    return tf.kmeans.transform(tf.standardised).select("id", F.col("prediction").cast("int"))


def silhouette_of(predictions: DataFrame) -> float:
    return ClusteringEvaluator(featuresCol="features", predictionCol="prediction", metricName="silhouette",
                               distanceMeasure="squaredEuclidean").evaluate(predictions)


def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of all posts' cluster assignment."""
    tf = topic_features(spark, folder)
    value = silhouette_of(tf.kmeans.transform(tf.standardised))
    return spark.createDataFrame([(float(value),)], "silhouette double")


def k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of a refit for each k from 5 to 10, on the same standardised training vectors.

    The fits are independent, so they run as concurrent Spark jobs over one
    cached training set.
    """
    tf = topic_features(spark, folder)
    training = tf.training_std.cache()

    def fit_and_score(k: int) -> tuple[int, float]:
        model = kmeans(k).fit(training)
        return k, float(silhouette_of(model.transform(training)))

    with ThreadPoolExecutor(max_workers=len(K_SWEEP)) as pool:
        rows = list(pool.map(fit_and_score, K_SWEEP))
    training.unpersist()
    return spark.createDataFrame(rows, "k int, silhouette double")


def _pca(tf: TopicFeatures):
    return PCA(k=2, inputCol="features", outputCol="pca").fit(tf.standardised)


def pca_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's standardised vector projected on the first two principal axes (not re-centred)."""
    tf = topic_features(spark, folder)
    pca = _pca(tf)
    projected = pca.transform(tf.kmeans.transform(tf.standardised))
    xy = vector_to_array("pca")
    return projected.select("id", F.col("prediction").cast("int"), xy[0].alias("x"), xy[1].alias("y"))


def pca_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster centres on the same two axes, with the share of variance each axis explains."""
    tf = topic_features(spark, folder)
    pca = _pca(tf)
    explained = [float(v) for v in pca.explainedVariance]
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(tf.kmeans.clusterCenters())],
                                    "cluster int, centre array<double>")
    projected = pca.transform(centres.withColumn("features", array_to_vector("centre")))
    xy = vector_to_array("pca")
    return projected.select("cluster", xy[0].alias("x"), xy[1].alias("y"),
                            F.lit(explained[0]).alias("explained_1"), F.lit(explained[1]).alias("explained_2"))
