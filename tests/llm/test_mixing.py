import random

from pyspark.sql import functions as F

from strewnfield.llm.mixing import DOMAINS, MOST_COPIES, _rate, domain_shares, fit_rates, mixed_documents


def test_rates_match_the_targets(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(500):
        sure, domain = draw.uniform(0.8, 1), draw.choice([0, 0, 0, 1, 2])
        rows.append((draw.randint(1, 900), [sure if i == domain else (1 - sure) / 2 for i in range(3)]))
    scored = spark.createDataFrame(rows, "tokens long, domains array<double>")
    weights = dict(zip(DOMAINS, (0.8, 0.15, 0.05)))
    rate = _rate(F.col("domains"), fit_rates(scored, weights))
    totals = scored.agg(*(F.sum(F.col("tokens") * rate * F.col("domains")[i]) for i in range(3)), F.min(rate)).first()
    assert all(abs(total / sum(totals[:3]) - wanted) < 0.01 for total, wanted in zip(totals, weights.values()))
    assert totals[3] >= 0


def test_insults_go_and_clean_text_stays(spark, odd_documents, no_documents):
    draw = random.Random(9)
    texts, labels = [], []
    for i in range(400):
        words = ["".join(draw.choices("aeinrst", k=4)) for _ in range(80)]
        toxic = i % 5 == 0
        if toxic:  # words made up for the test
            words[10:12] = draw.choices(["grumbler", "dunderhead", "nitwit"], k=2)
        texts.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    weights = {"clean": 0.99, "toxic": 0.01}
    mixed = mixed_documents(documents, known.where("doc_id % 2 = 0"), weights).collect()
    assert sum(row.copies != (row.doc_id % 5 > 0) for row in mixed) <= 8
    odd = mixed_documents(odd_documents, known.where("false"), weights)
    assert {row.copies for row in odd.collect()} == {1} and odd.count() == 10
    assert mixed_documents(no_documents, known, weights).count() == 0


def test_copies_match_the_targets(spark):
    draw = random.Random(5)
    texts, labels = [], []
    for i in range(3000):
        words = ["".join(draw.choices("aeinrst", k=4)) for _ in range(40)]
        toxic = i % 4 == 0
        if toxic:  # words made up for the test
            words[10:14] = draw.choices(["grumbler", "dunderhead", "nitwit"], k=4)
        texts.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    # Toxic text is plentiful for the first target and scarce for the second.
    for wanted in (0.05, 0.4):
        mixed = mixed_documents(documents, known, {"clean": 1 - wanted, "toxic": wanted}).collect()
        toxic = sum(row.copies * row.tokens for row in mixed if row.doc_id % 4 == 0)
        assert abs(toxic / sum(row.copies * row.tokens for row in mixed) - wanted) < 0.25 * wanted


def test_nearly_empty_domain_is_not_repeated_without_end(spark):
    draw = random.Random(6)
    texts = []
    for i in range(1500):
        words = ["".join(draw.choices("aeinrst", k=4)) for _ in range(40)]
        if i % 300 == 0 or i >= 1200:  # words made up for the test
            words[10:14] = draw.choices(["grumbler", "dunderhead", "nitwit"], k=4)
        texts.append((i, " ".join(words)))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    known = spark.createDataFrame([(i, 1, int(i % 300 == 0 or i >= 1200)) for i in range(1500)], "doc_id long, quality int, toxic int")
    mixed = mixed_documents(documents.where("doc_id < 1200"), known, {"clean": 0.8, "toxic": 0.2}).checkpoint()
    rows = mixed.collect()
    assert max(row.copies for row in rows) <= MOST_COPIES
    assert sum(row.copies != 1 for row in rows if row.doc_id % 300) <= 12
    shares = {row.domain: row.share for row in domain_shares(mixed).collect()}
    assert 0 < shares["toxic"] < 0.05 and abs(sum(shares.values()) - 1) < 1e-9
