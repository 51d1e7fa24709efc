import math
import random
from collections import Counter

from pyspark.sql import functions as F

from strewnfield.llm import search as operator


def plain_search(texts, query, k):
    """BM25 of every document, one after the other."""
    words = {i: Counter(operator.query_words(text)) for i, text in texts.items()}
    mean = sum(count.total() for count in words.values()) / len(words)
    scores = {}
    for i, count in words.items():
        for word in set(operator.query_words(query)) & set(count):
            n = sum(word in other for other in words.values())
            norm = 1.2 * (0.25 + 0.75 * count.total() / mean)
            scores[i] = scores.get(i, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * count[word] * 2.2 / (count[word] + norm)
    return sorted((-round(score, 6), i) for i, score in scores.items())[:k]


def test_matches_are_those_of_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(operator, "SHARD_DOCUMENTS", 70)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    texts = {i: " ".join(draw.choices(words, weights=[1 / (1 + j) for j in range(200)], k=draw.randint(0, 60))) for i in range(400)}
    texts |= {400 + i: texts[3] for i in range(9)} | {500: None, 501: "", 502: "Only, HERE!"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    queries = documents.where("doc_id % 10 = 0 OR doc_id IN (3, 502)").select(F.col("doc_id").alias("query_id"), "text")
    found = {}
    for row in operator.top_matches(operator.build_index(documents), queries, 5, queries_at_once=20).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((-round(row.score, 6), row.doc_id))
    wanted = {i: plain_search(texts, text, 5) for i, text in texts.items() if i % 10 == 0 or i in (3, 502)}
    assert found == {i: best for i, best in wanted.items() if best}


def test_odd_and_missing_documents(odd_documents, no_documents):
    queries = odd_documents.where("doc_id IN (1, 2, 5, 7)").select(F.col("doc_id").alias("query_id"), "text")
    found = operator.top_matches(operator.build_index(odd_documents), queries, 3).where("rank = 1").collect()
    assert sorted((row.query_id, row.doc_id) for row in found) == [(5, 5), (7, 7)]
    assert operator.top_matches(operator.build_index(no_documents), queries, 3).count() == 0


def test_repeated_queries_and_very_frequent_words(spark):
    texts = {1: "oak " * 70_000 + "elm", 2: "oak " * 65_535 + "elm " * 3, 3: "ash elm", 4: "yew"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    queries = spark.createDataFrame([(9, "oak elm"), (9, "oak elm"), (9, "elm")], "query_id long, text string")
    found = operator.top_matches(operator.build_index(documents), queries, 3).orderBy("rank").collect()
    assert [(-round(row.score, 6), row.doc_id) for row in found] == plain_search(texts, "oak elm", 3)


def test_a_shard_looks_each_word_up_once_for_all_queries(spark):
    draw = random.Random(8)
    texts = {i: " ".join(f"w{n}" for n in draw.sample(range(40), 12)) for i in range(90)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    index = operator.build_index(documents)
    asked = operator._weighted_queries(index, documents.select(F.col("doc_id").alias("query_id"), "text"))
    queries = operator._gathered(asked)
    found = {}
    for columns in operator.Shard(index.shards.first().asDict(), index.mean_length, queries).search(4):
        for query_id, doc_id, score in zip(*(column.tolist() for column in columns)):
            found.setdefault(query_id, []).append((-score, doc_id))
    assert len(queries.words) == 40
    assert found == {i: plain_search(texts, text, 4) for i, text in texts.items()}
