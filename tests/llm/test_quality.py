import random

import numpy as np
from pyspark.sql import functions as F

from strewnfield.llm.quality import ACCEPT, accepted_documents, fit_preferences, labelled_statistics, train_quality


def text_of(draw, kind):
    """Made-up prose, or one of three kinds of junk."""
    words = ["".join(draw.choices("aeionrstl", k=draw.randint(2, 8))) for _ in range(draw.randint(30, 200))]
    if kind == 1:
        return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9))
    return draw.choice([" ".join(words[:2] * 60), " ".join(word + draw.choice(["***", "%%%"]) for word in words), " | ".join(words).upper()])


def test_held_out_documents_are_told_apart(spark, odd_documents, no_documents):
    draw = random.Random(7)
    rows = [(i, text_of(draw, kind), kind) for i in range(600) for kind in [int(draw.random() < 0.7)]]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = known.where("doc_id % 3 > 0").select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (1, None), (7000, 0)], "doc_id long, quality int"))
    model = train_quality(known, labels)
    held_out = known.where("doc_id % 3 = 0").select("quality", (model.score(F.col("text")) >= ACCEPT).cast("int").alias("predicted"))
    wrong = held_out.where("quality <> predicted").count()
    assert wrong <= 4
    scores = odd_documents.select(model.score(F.col("text")).alias("s")).collect()
    assert len(scores) == 10 and all(0 <= row.s <= 1 for row in scores)
    assert accepted_documents(odd_documents, model).columns == odd_documents.columns
    assert accepted_documents(no_documents, model).count() == 0


def test_without_labels_all_documents_are_accepted(spark, odd_documents):
    model = train_quality(odd_documents, spark.createDataFrame([(6, 1)], "doc_id long, quality int"))
    assert accepted_documents(odd_documents, model).count() == 10


def test_weights_and_cut_are_those_of_all_pairs(spark):
    draw = np.random.Generator(np.random.PCG64(5))
    quality = (draw.random(700) < 0.6).astype(int)
    x = np.clip(draw.random((700, 10)) + 0.2 * quality[:, None] * (np.arange(10) < 3), 0, 1)
    known = spark.createDataFrame([(int(q), row.tolist()) for q, row in zip(quality, x)], "quality int, x array<double>")
    model = fit_preferences(known)
    weights, good, bad = np.array(model.weights), x[quality == 1], x[quality == 0]
    doubt = 1 / (1 + np.exp((good @ weights)[:, None] - bad @ weights))
    slope = (doubt.sum(1) @ good - doubt.sum(0) @ bad) / doubt.size - 1e-5 * weights
    assert np.abs(slope).max() < 1e-5
    assert (x @ weights < model.cut).sum() == len(bad)


def test_texts_are_summed_up_before_the_join(spark):
    rows = spark.createDataFrame([(1, "one two", 1), (2, None, 0), (None, "three", 1)], "doc_id long, text string, quality int")
    known = labelled_statistics(rows, rows)
    assert sorted((row.quality, len(row.x)) for row in known.collect()) == [(0, 10), (1, 10)]
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("ArrowEvalPython")  # from the last step to the first
