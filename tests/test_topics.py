"""Topic model invariants, tokenisation rules and the jobs built on the model."""

import pytest
from pyspark.sql import functions as F

from postlens.operators import topics


def test_tokenize_rules(spark):
    # Made-up captions covering blanks, tabs, punctuation and accents.
    df = spark.createDataFrame([("a", "Hello  World "), ("b", ""), ("c", None), ("d", " Ünïcode,\tMe,")],
                               "id string, text string")
    got = {r["id"]: r["words_raw"] for r in topics.tokens_of(df).collect()}
    assert got == {"a": ["hello", "", "world"], "b": [""], "c": [""], "d": ["", "ünïcode,", "me,"]}


def test_stop_words_are_the_standard_list(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert len(StopWordsRemover.loadDefaultStopWords("english")) == 181
    df = spark.createDataFrame([("a", "The cat and ME, me")], "id string, text string")
    out = topics.stop_words().transform(topics.tokens_of(df)).collect()[0]["words"]
    assert out == ["cat", "me,"]


def test_texts_of_rare_words_get_zeros(spark):
    tokens = spark.createDataFrame([("a", ["rare", "words"]), ("b", [])], "id string, words array<string>")
    assert {r.id: r.features for r in topics.word_vectors(tokens).collect()} == {"a": [0.0] * 50, "b": [0.0] * 50}


@pytest.fixture(scope="module")
def features(spark, sf001):
    return topics.topic_features(spark, sf001)


def test_fits_read_stored_texts_in_parts_that_follow_their_number(features):
    for df in (features.standardised, features.training_std):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" not in plan
    assert [topics.fit_partitions(rows) for rows in (0, 2_000_000, 30_000_000)] == [8, 8, 120]


def test_predictions_and_centres(spark, sf001, features):
    preds = topics.assign_clusters(spark, sf001)
    posts = topics.load_posts(spark, sf001)
    assert preds.count() == posts.count()
    assert preds.filter((F.col("prediction") < 0) | (F.col("prediction") >= topics.K)).count() == 0
    # Equal texts share a cluster.
    joined = preds.join(posts.select("id", "text"), "id")
    assert joined.groupBy("text").agg(F.count_distinct("prediction").alias("c")).filter("c > 1").count() == 0
    centres = topics.kmeans_fit(spark, sf001).collect()
    assert len(centres) == topics.K
    assert sum(r["size"] for r in centres) == features.training_std.count()


def test_reloaded_model_predicts_the_same(spark, sf001, features, tmp_path):
    path = str(tmp_path / "kmeans")
    features.kmeans.write().overwrite().save(path)
    from pyspark.ml.clustering import KMeansModel
    again = KMeansModel.load(path)
    a = features.kmeans.transform(features.standardised).select("id", "prediction")
    b = again.transform(features.standardised).select("id", F.col("prediction").alias("p2"))
    assert a.join(b, "id").filter("prediction != p2").count() == 0


def test_silhouette_and_sweep_ranges(spark, sf001, features):
    value = topics.silhouette(spark, sf001).collect()[0]["silhouette"]
    assert -1.0 <= value <= 1.0
    sweep = topics.k_sweep(spark, sf001).collect()
    assert [r["k"] for r in sorted(sweep)] == list(range(5, 11))
    assert all(-1.0 <= r["silhouette"] <= 1.0 for r in sweep)


def test_pca_laws(spark, sf001, features):
    pts = topics.pca_points(spark, sf001).agg(F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy")).collect()[0]
    assert pts["vx"] >= pts["vy"]
    centres = topics.pca_centres(spark, sf001).collect()
    e1, e2 = centres[0]["explained_1"], centres[0]["explained_2"]
    assert 0 <= e2 <= e1 <= 1 and e1 + e2 <= 1 + 1e-9


def test_vectors_follow_token_lists(spark, sf001):
    tfidf = topics.hashed_tfidf(spark, sf001)
    tokens = topics.tokenize_text(spark, sf001)
    joined = tfidf.join(tokens, "id")
    assert joined.filter(F.exists("features", lambda x: x < 0)).count() == 0
    per_tokens = joined.groupBy(F.to_json("words")).agg(
        F.count_distinct(F.to_json("features")).alias("c"))
    assert per_tokens.filter("c > 1").count() == 0
    w2v = topics.word2vec_features(spark, sf001).join(topics.remove_stop_words(spark, sf001), "id")
    per_words = w2v.groupBy(F.to_json("words")).agg(
        F.count_distinct(F.to_json("features")).alias("c"))
    assert per_words.filter("c > 1").count() == 0
    assert w2v.filter(F.size("features") != 50).count() == 0


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_models_fit_where_no_word_is_frequent(spark):
    # Made-up captions of which no word occurs five times.
    posts = spark.createDataFrame([(f"{i}", f"rare{i} caption{i}" if i % 7 else None) for i in range(20)], "id string, text string")
    model = topics.fit_topic_model(posts)
    found = topics.assign(model, posts)
    assert found.count() == 20 and found.select("prediction").distinct().count() == 1


def test_a_fit_computes_its_training_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(f"p{i}", f"cat dog bird {i % 9}") for i in range(60)], "id string, text string")
    topics.fit_topic_model(rows.mapInArrow(counted, rows.schema), k=2)
    assert computed.value == 60


def test_fits_read_words_that_are_split_once(features):
    for df in (features.posts, features.training.select("words")):
        assert "split" not in (plan := df._jdf.queryExecution().executedPlan().toString()) and "UDF" not in plan


def test_a_frequent_word_is_found_behind_many_rare_ones(spark):
    # Made-up words: only the last texts share one.
    rows = [(f"{i:05}", [f"rare{i}"]) for i in range(3000)] + [(f"9{i:04}", ["cat"]) for i in range(5)]
    tokens = spark.createDataFrame(rows, "id string, words array<string>").coalesce(1)
    assert type(topics.word_vector_stages(tokens)[0]).__name__ == "Word2Vec"
