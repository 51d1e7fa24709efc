import random
from collections import Counter

from strewnfield.llm.spelling import spelling_variants, words_of


def one_edit_apart(a, b):
    """Whether one inserted, deleted or replaced letter makes a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(uses, min_letters, times=10):
    n = {w: c for w, c in Counter(u for u in uses if u).items() if len(w) >= min_letters and c >= 2}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {w: min((v for v in near[w] if n[v] >= times * n[w]), key=lambda v: (-n[v], v), default=None) for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_all_pairs_one_edit_apart_are_found(spark):
    draw = random.Random(3)
    for letters, longest in (("ab", 7), ("abcdé", 5), ("aaab", 12)):
        words = {"".join(draw.choices(letters, k=draw.randint(2, longest))) for _ in range(250)}
        uses = [word for word in sorted(words) for _ in range(draw.choice((1, 2, 3, 25)))]
        found = spelling_variants(spark.createDataFrame([(u,) for u in uses], "word string"), min_letters=2)
        assert set(map(tuple, found.collect())) == expected(uses, 2)


def test_forms_are_followed_to_the_root(spark):
    uses = ["lettering"] * 250 + ["letterring"] * 22 + ["letterrring"] * 2 + ["unrelated"] * 2 + ["typo"] * 9 + ["onceonly"]
    found = spelling_variants(spark.createDataFrame([(u, 1) for u in uses], "word string, n int"))
    assert set(map(tuple, found.collect())) == expected(uses, 7)
    assert ("letterrring", "letterring", "lettering", 2, 1, 22) in set(map(tuple, found.collect()))


def test_very_long_words(spark):
    # Made-up runs of letters with a different letter, or none, near either end.
    base = "".join(random.Random(4).choices("abc", k=20_000))
    uses = [base, base[:50] + "é" + base[51:], base[:-70] + base[-69:], base[:9] + base[11:]]
    found = spelling_variants(spark.createDataFrame([(u,) for u in uses * 2 + [None, ""]], "word string"))
    assert {(r.word, r.n_near) for r in found.collect()} == {(uses[0], 2), (uses[1], 1), (uses[2], 1), (uses[3], 0)}


def test_words_are_whole_runs_of_letters(spark, odd_documents, no_documents):
    rows = spark.createDataFrame([("ÉTÉ Etetete,abc-Don't xÉÿyzabc_d",), (None,)], "text string")
    assert rows.select(words_of(rows.text, 3)).collect()[0][0] == ["ÉtÉ", "etetete", "abc", "don", "xÉÿyzabc"]
    for documents, n_words in ((odd_documents, 1), (no_documents, 0)):
        words = documents.selectExpr("explode(split(text, ' ')) AS word", "length", "row")
        assert spelling_variants(words, min_letters=5).where("word = 'again'").count() == n_words
