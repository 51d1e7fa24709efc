import random
import re
from collections import Counter

from strewnfield.llm import collocations as c


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def expected(documents, min_uses, top):
    """Count every phrase of every text, and score each by the definition."""
    uses, n = Counter(), Counter()
    for lang, text in documents:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text or "")):
            words = tuple(re.findall(r"[^ \t]+", piece))
            n[lang] += len(words)
            uses.update((lang, words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in uses.items() if a >= min_uses}
    inside = {(lang, words[i:j]) for (lang, words), a in frequent.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
              if j - i < len(words) and a >= frequent[lang, words[i:j]]}
    rows = {}
    for (lang, words), a in frequent.items():
        if len(words) > 1 and (lang, words) not in inside:
            cuts = [(frequent[lang, words[:k]], frequent[lang, words[k:]]) for k in range(1, len(words))]
            l, r = min(cuts, key=lambda cut: 1000 * a * n[lang] // (cut[0] * cut[1]))
            rows.setdefault(lang, []).append((" ".join(words), a, l, r, n[lang], 1000 * a * n[lang] // (l * r)))
    best = {lang: sorted(found, key=lambda row: (-row[5], -row[1], row[0].encode()))[:top] for lang, found in rows.items()}
    return {(lang, rank, *row) for lang, found in best.items() for rank, row in enumerate(found, 1)}


def test_same_phrases_as_by_definition(spark, monkeypatch):
    monkeypatch.setattr(c, "_BLOCK_BYTES", 500)
    draw = random.Random(5)
    words = ["new", "York", "é", "city", "of", "the", "a", "x y", "漢字", "Of", "\x1c", "\0", "rare"]
    signs = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!"]
    texts = ["".join(draw.choice(words) + draw.choice(signs) for _ in range(draw.randint(0, 40))) for _ in range(400)]
    texts += ["in the new york city hall of fame today"] * 30 + ["a a a a a a a a"] * 3 + [None, "", " .\n. "]
    documents = [(draw.choice(["en", "fr", None]), text) for text in texts]
    for min_uses, top in ((3, 50), (20, 1000)):
        found = c.collocations(spark.createDataFrame(documents, "lang string, text string"), min_uses, top)
        assert set(map(tuple, found.collect())) == expected(documents, min_uses, top)


def test_awkward_rows(spark, odd_documents, odd_rows, no_documents):
    documents = odd_documents.selectExpr("*", "CAST(NULL AS STRING) AS lang", "1 AS phrase", "2 AS uses")
    found = c.collocations(documents, min_uses=2)
    assert set(map(tuple, found.collect())) == expected([(None, row[1]) for row in odd_rows], 2, 2000)
    assert c.collocations(no_documents.selectExpr("*", "'en' AS lang")).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    # Made-up counts of a very large corpus.
    n, a = 10**15, 10**13
    rows = [("en", "", n, 0), ("en", "big", 3 * a, 1), ("en", "data", 7 * a, 1), ("en", "big data", a, 2)]
    monkeypatch.setattr(c, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, uses long, words int"))
    assert c.collocations(None).collect()[0].score == 1000 * a * n // (21 * a * a)
