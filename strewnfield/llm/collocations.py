"""Phrases whose words occur together far more often than by chance.

Counts lie in stripes: each prefix keys a counter of what comes next, one word
behind a word, and up to three behind a frequent pair. Tasks fill the stripes of the
texts they read, and Spark merges them entry by entry. An entry is the count of
prefix and next words together, so the stripes of shorter prefixes hold the totals
of longer ones, and the largest entry tells whether a longer phrase says as much.

A phrase is only frequent if its parts are. Tasks therefore skip words, and later
pairs of words, that a bitmap of the frequent ones does not show. The bitmap has a
fixed size and may show too many, never too few; what it lets through is counted exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.session import require_checkpoint_dir

MAX_WORDS = 5
#: Text that a task counts at once, in bytes.
_BLOCK_BYTES = 16 << 20
#: Bits of the bitmap of frequent words or pairs: 32 MB at most.
_BITS = 1 << 28
_BITS_EACH = 8 * 4096  # of one of Spark's bitmaps
_FACTOR, _PRIME = 1_000_003, (1 << 31) - 1
#: Stripes of words with more than this share of all uses are cut into slices.
_HOT_SHARE, _SLICES = 0.001, 64

# Lower-cases A to Z, and makes every sign that ends a piece a point and tabs spaces.
_SIGNS = {c: c + 32 for c in range(65, 91)} | dict.fromkeys(b".,;:!?\n\v\f\r", 46) | {9: 32}
_PLAIN = bytes(_SIGNS.get(c, c) for c in range(256))
_BREAK = 0  # the number of the point, which is no word


class _Words(dict):
    """Numbers words in the order in which they appear, and keeps their checksums."""

    def __init__(self) -> None:
        super().__init__({b".": _BREAK})
        self.checksums = [0]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.checksums)
        self.checksums.append(zlib.crc32(word))
        return number


class _Block:
    """Numbered words of many texts, by language."""

    def __init__(self) -> None:
        self.words, self.texts, self.size = _Words(), {}, 0

    def add(self, lang: str, text: str) -> None:
        plain = text.encode().translate(_PLAIN)
        words = plain.replace(b".", b" . ").split()
        words.append(b".")
        self.texts.setdefault(lang, []).append(np.fromiter(map(self.words.__getitem__, words), "i8", len(words)))
        self.size += len(plain)

    def spellings(self) -> pa.Array:
        return pa.array(list(self.words), pa.binary()).cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    block = _Block()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            block.add(lang, text.as_py())
            if block.size > _BLOCK_BYTES:
                yield block
                block = _Block()
    if block.texts:
        yield block


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word per language; the empty phrase counts all of them."""
    for block in _blocks(batches):
        spellings = block.spellings()
        for lang, texts in block.texts.items():
            uses = np.bincount(np.concatenate(texts), minlength=len(spellings))
            uses[_BREAK] = 0
            found = np.flatnonzero(uses)
            phrases = pa.concat_arrays([pa.array([""]), spellings.take(pa.array(found))])
            counts = pa.array(np.concatenate([[uses.sum()], uses[found]]))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), phrases, counts], ["lang", "phrase", "uses"])


def _place(lang: Column, *words: Column) -> Column:
    """The bit of a word or pair of a language; ``_places`` gives the same in tasks."""
    place = F.crc32(lang)
    for word in words:
        place = (place * _FACTOR + F.crc32(word)) % _PRIME
    return place % _BITS


def _places(lang: str, *checksums: np.ndarray) -> np.ndarray:
    place = np.int64(zlib.crc32(lang.encode()))
    for checksum in checksums:
        place = (place * _FACTOR + checksum) % _PRIME
    return place % _BITS


def _bitmap(frequent: DataFrame, *words: Column) -> np.ndarray:
    """Bitmap of the words or pairs of ``frequent``; its size does not depend on their number."""
    place = frequent.select(_place(F.col("lang"), *words).alias("place"))
    parts = place.groupBy(F.floor(F.col("place") / _BITS_EACH).alias("part")).agg(F.bitmap_construct_agg(F.col("place") % _BITS_EACH).alias("bits"))
    bitmap = np.zeros((_BITS // _BITS_EACH, _BITS_EACH // 8), "u1")
    for row in parts.toLocalIterator():
        bitmap[row.part] = np.frombuffer(row.bits, "u1")
    return bitmap.ravel()


def _shown(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype("u1")) & 1 == 1


def _stripes(spellings: pa.Array, columns: list[np.ndarray], head: int, uses: np.ndarray, slices: np.ndarray, heads: np.ndarray, lang: str) -> pa.RecordBatch:
    """Counted phrases, whose words are in ``columns``, as one row per prefix of ``head`` words and slice.

    The next words of a row are one text with tabs between them, which no word holds.
    """
    order = np.lexsort((slices, heads))
    slices, heads = slices[order], heads[order]
    first = np.flatnonzero(np.r_[True, (heads[1:] != heads[:-1]) | (slices[1:] != slices[:-1])])
    offsets = pa.array(np.r_[first, len(order)].astype("i4"))

    def joined(columns: list[np.ndarray]) -> pa.Array:
        return pc.binary_join_element_wise(*(spellings.take(pa.array(column)) for column in columns), " ")

    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(first), pa.string()),
        "prefix": joined([column[order[first]] for column in columns[:head]]),
        "slice": pa.array(slices[first].astype("i4")),
        "next": pc.binary_join(pa.ListArray.from_arrays(offsets, joined([column[order] for column in columns[head:]])), "\t"),
        "uses": pa.ListArray.from_arrays(offsets, pa.array(uses[order].astype("i4"))),
    })


def _count_stripes(documents: DataFrame, bitmap: np.ndarray, of_pairs: bool, hot: set[bytes], lengths: range) -> DataFrame:
    """Uses of all phrases of ``lengths`` words that can be frequent by the bitmap."""
    shared = documents.sparkSession.sparkContext.broadcast((bitmap, hot))
    head = lengths.start - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, hot = shared.value
        for block in _blocks(batches):
            spellings, checksums = block.spellings(), np.array(block.words.checksums, "i8")
            is_hot = np.array([word in hot for word in block.words])
            for lang, texts in block.texts.items():
                words = np.concatenate(texts)
                if of_pairs:
                    joined = _shown(bitmap, _places(lang, checksums[words[:-1]], checksums[words[1:]]))
                else:
                    frequent = _shown(bitmap, _places(lang, checksums))[words]
                    joined = frequent[:-1] & frequent[1:]
                joined &= (words[:-1] != _BREAK) & (words[1:] != _BREAK)
                at = np.flatnonzero(joined)
                prefix = heads = words[at]
                for length in range(2, lengths.stop):
                    if not len(at):
                        break
                    _, first, number, uses = np.unique(prefix * len(spellings) + words[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
                    if length in lengths:
                        columns = [words[at[first] + i] for i in range(length)]
                        cut = np.logical_and.reduce([is_hot[column] for column in columns[:head]])
                        yield _stripes(spellings, columns, head, uses, np.where(cut, checksums[columns[head]] % _SLICES, 0), heads[first], lang)
                    elif length == head:
                        heads = number
                    # The last word is a point, so no phrase runs past the end.
                    goes_on = joined[np.minimum(at + length - 1, len(joined) - 1)]
                    at, prefix, heads = at[goes_on], number[goes_on], heads[goes_on]

    stripes = documents.mapInArrow(count, "lang string, prefix string, slice int, next string, uses array<int>")
    # Dealt by prefix and slice as they are, then merged entry by entry without another shuffle.
    entries = stripes.repartition("lang", "prefix", "slice").select("lang", "prefix", "slice", F.inline(F.arrays_zip(F.split("next", "\t").alias("next"), "uses")))
    merged = entries.groupBy("lang", "prefix", "slice", "next").agg(F.sum("uses").alias("uses"))
    return merged.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "uses")


def frequent_phrases(documents: DataFrame, min_uses: int) -> DataFrame:
    """``lang, phrase, uses, words`` of all phrases of up to five words with enough uses.

    The empty phrase of a language has as many uses as the language has words.
    """
    require_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    enough: Callable[[DataFrame], DataFrame] = lambda counts: counts.where((F.col("uses") >= min_uses) | (F.col("phrase") == "")).checkpoint()
    phrase = F.col("phrase")

    words = enough(texts.mapInArrow(_count_words, "lang string, phrase string, uses long").groupBy("lang", "phrase").agg(F.sum("uses").alias("uses")))
    total = words.where("phrase = ''").agg(F.sum("uses")).first()[0] or 0
    by_word = words.where("phrase <> ''").groupBy("phrase").agg(F.sum("uses").alias("uses"))
    # At most 1 / _HOT_SHARE words have such a share.
    hot = {row.phrase.encode() for row in by_word.where(F.col("uses") > _HOT_SHARE * total).collect()}

    pairs = enough(_count_stripes(texts, _bitmap(words.where("phrase <> ''"), phrase), False, hot, range(2, 3)))
    first, second = F.substring_index(phrase, " ", 1), F.substring_index(phrase, " ", -1)
    longer = enough(_count_stripes(texts, _bitmap(pairs, first, second), True, hot, range(3, MAX_WORDS + 1)))
    n_words = F.when(phrase == "", 0).otherwise(F.length(phrase) - F.length(F.replace(phrase, F.lit(" "))) + 1)
    return words.union(pairs).union(longer).withColumn("words", n_words)


def collocations(documents: DataFrame, min_uses: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to five words of each language.

    ``documents`` has ``text`` and ``lang`` (null: ``und``); null texts count as
    empty. Texts are lower-cased from A to Z and split at ``.,;:!?`` and line ends;
    phrases do not cross these. A phrase with ``a`` uses is cut into two parts with
    ``l`` and ``r`` uses; its score is the lowest ``1000 * a * n / (l * r)`` of all
    cuts, rounded down, where ``n`` counts the words of the language. Phrases that
    only occur inside one longer phrase are left out. Returns ``lang, rank, phrase,
    a, l, r, n, score``, ties in order of uses and phrase. An empty table gives an
    empty result; further columns do not matter.
    """
    phrases = frequent_phrases(documents, min_uses)
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("uses").alias("part_uses"))
    candidates = phrases.where("words >= 2").select("lang", "phrase", F.col("uses").alias("a"), "words")

    without_ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    inside = phrases.where("words >= 3").select("lang", F.explode(without_ends).alias("phrase"), "uses")
    inside = inside.groupBy("lang", "phrase").agg(F.max("uses").alias("longer"))
    candidates = candidates.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', cut)").alias("left_part"), F.expr("substring_index(phrase, ' ', cut - words)").alias("right_part"))
    for side, uses in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("part_uses").alias(uses)), ["lang", side])
    cuts = cuts.join(parts.where("part = ''").select("lang", F.col("part_uses").alias("n")), "lang")
    # Products of counts may need more than 64 bits.
    score = F.expr("(CAST(1000 * a AS DECIMAL(20)) * CAST(n AS DECIMAL(17))) div (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(18)))")
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
