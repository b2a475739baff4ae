import numpy as np
from pyspark.sql import functions as F

from claimlens.llm.quality_model import N_STATISTICS, learn, score, text_statistics
from claimlens.operators.sums import summed
from tests.llm.made_up import ODD_TEXTS, documents, prose


def labelled(spark, seeds):
    """Made-up prose is good; the same in capitals, or with each word three times, is not."""
    texts, labels = [], []
    for seed in seeds:
        text = prose(60 + seed % 90, seed)
        tripled = " ".join(word for word in text.split() for _ in range(3))
        texts += [text, text.upper(), text, tripled]
        labels += [1, 0, 1, 0]
    docs = documents(spark, texts).select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    return docs.join(spark.createDataFrame([*enumerate(labels)], "doc_id bigint, quality int"), "doc_id")


def test_held_out_texts_are_told_apart(spark):
    model = learn(labelled(spark, range(80)))
    found = labelled(spark, range(500, 560)).select("quality", score(F.col("statistics"), model).alias("score")).collect()
    right = [(row.score >= 0.5) == bool(row.quality) for row in found]
    assert np.mean(right) > 0.97
    assert all(0 <= row.score <= 1 for row in found)


def test_weights_solve_the_normal_equations(spark):
    rows = labelled(spark, range(30))
    model = learn(rows, n_features=8)
    local = rows.toPandas()
    x, y = model.features(np.stack(local["statistics"])), local["quality"].to_numpy(float)
    direct = np.linalg.solve(x.T @ x + 1e-3 * len(x) / 9 * np.eye(9), x.T @ y)
    assert np.allclose(model.weights, direct, atol=1e-8)


def test_odd_texts_have_finite_statistics_and_scores(spark):
    docs = documents(spark, ODD_TEXTS, statistics="clash").select(text_statistics(F.col("text")).alias("s"))
    model = learn(labelled(spark, range(10)), n_features=8)
    rows = docs.select("s", score(F.col("s"), model).alias("score")).collect()
    assert all(len(row.s) == N_STATISTICS and np.isfinite(row.s).all() and 0 <= row.score <= 1 for row in rows)


def test_no_labels_or_one_kind(spark):
    rows = labelled(spark, range(5))
    assert learn(rows.withColumn("quality", F.lit(None).cast("int"))) is None
    assert rows.select(score(F.col("statistics"), None)).first()[0] == 0.5
    model = learn(rows.where("quality = 1"))
    assert rows.select(score(F.col("statistics"), model).alias("s")).agg(F.min("s")).first()[0] == 1.0


def test_sum_over_partitions(spark):
    rows = spark.range(1000).repartition(37)
    assert summed(rows, lambda batch: np.array([batch.column(0).to_numpy().sum(), len(batch)]), 2).tolist() == [499500, 1000]
    assert summed(rows.limit(0), lambda batch: np.ones(2), 2).tolist() == [0, 0]
