"""Exact BM25 top-k search with block-max pruning.

Documents are indexed in shards, each small enough for one task. Statistics
(number of documents, mean length, documents with a word) are those of the whole
corpus, so scores from different shards compare and the best of all shards'
best are the exact answer.

In a shard, each word's postings are cut into blocks of neighbouring documents
that know their greatest weight. The sum of these bounds what a block's
documents can score. The blocks with the highest bounds are opened first; of the
others, only those that can reach the k-th best score found there. Words of very
many documents would make the bounds useless, so their part of the scores is
worked out first, in one matrix product.

Queries come in blocks of bounded size, one pass over the index for each. A
shard looks up each word of a block once, and answers many queries together.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.session import require_checkpoint_dir

K1, B = 1.2, 0.75
BLOCK = 8
#: A word is frequent if it is in more than one in so many of a shard's documents.
FREQUENT = 24
#: Scores are rounded to so many decimals, so that equal documents tie in every shard.
DECIMALS = 6
#: So many blocks of each query are opened before the others' bounds are compared with the best scores.
FIRST_BLOCKS = 24
_SUMS_AT_ONCE = 1 << 19
#: A shard ends at so many documents or bytes of text.
SHARD_DOCUMENTS, SHARD_BYTES = 12_000, 64 << 20
_SIGNS_TO_SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SHARD = "doc_ids binary, lengths binary, terms binary, offsets binary, documents binary, counts binary"


def query_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; ASCII signs and white space part them."""
    return (text or "").lower().encode().translate(_SIGNS_TO_SPACES).split()


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), "u8", len(words)).view("i8")


def _index(doc_ids: list[int], texts: list[np.ndarray], vocabulary: dict[bytes, int]) -> dict[str, bytes]:
    """Postings of one shard, ordered by word hash and document."""
    lengths = np.array([len(text) for text in texts], "i4")
    hashes = _hashes(list(vocabulary))
    order = np.argsort(hashes)
    rank = np.empty(len(order), "i8")
    rank[order] = np.arange(len(order))
    words = rank[np.concatenate(texts)] if len(order) else np.empty(0, "i8")
    keys, counts = np.unique(words * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(order) + 1) * len(texts))
    columns = (np.array(doc_ids, "i8"), lengths, hashes[order], offsets.astype("u4"), (keys % len(texts)).astype("u2"), counts.astype("u4"))
    return dict(zip([field.split()[0] for field in _SHARD.split(", ")], (column.tobytes() for column in columns)))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids, texts, vocabulary, size = [], [], {}, 0
    schema = pa.schema([(field.split()[0], pa.binary()) for field in _SHARD.split(", ")])
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = query_words(text.as_py())
            texts.append(np.fromiter((vocabulary.setdefault(word, len(vocabulary)) for word in words), "u4", len(words)))
            doc_ids.append(doc_id)
            size += 6 * len(words)
            if len(texts) == SHARD_DOCUMENTS or size > SHARD_BYTES:
                yield pa.RecordBatch.from_pylist([_index(doc_ids, texts, vocabulary)], schema)
                doc_ids, texts, vocabulary, size = [], [], {}, 0
    if texts:
        yield pa.RecordBatch.from_pylist([_index(doc_ids, texts, vocabulary)], schema)


def _spans(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the half-open ranges, in order."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


class Queries(NamedTuple):
    """Queries as places in one sorted table of all their words, so that each word is looked up once."""

    ids: np.ndarray
    #: Hashes of the words, in order, and what each is worth.
    words: np.ndarray
    worths: np.ndarray
    #: Words of all queries, one query after the other, and where each query begins and the last one ends.
    places: np.ndarray
    begins: np.ndarray


class Shard:
    """An index that is ready to be searched for some queries, given the corpus's mean length."""

    def __init__(self, row: dict[str, bytes], mean_length: float, queries: Queries) -> None:
        self.queries = queries
        self.doc_ids = np.frombuffer(row["doc_ids"], "i8")
        lengths = np.frombuffer(row["lengths"], "i4")
        terms = np.frombuffer(row["terms"], "i8")
        offsets = np.frombuffer(row["offsets"], "u4").astype("i8")
        self.documents = np.frombuffer(row["documents"], "u2").astype("i8")
        counts = np.frombuffer(row["counts"], "u4").astype("f8")
        sizes = np.diff(offsets)

        # Words that the shard lacks stand for one more term, without postings.
        at = np.searchsorted(queries.words, terms)
        asked = np.flatnonzero(np.append(queries.words, 0)[at] == terms)
        asked = asked[at[asked] < len(queries.words)]
        self.term_of = np.full(len(queries.words), len(terms))
        self.term_of[at[asked]] = asked
        worths = np.zeros(len(terms))
        worths[asked] = queries.worths[at[asked]]
        norm = K1 * (1 - B + B * lengths / mean_length)
        self.weights = counts * (K1 + 1) / (counts + norm[self.documents]) * np.repeat(worths, sizes)

        # Blocks of postings: where they begin, their document block, their greatest weight.
        blocks = self.documents // BLOCK
        first = np.ones(len(blocks), bool)
        first[1:] = blocks[1:] != blocks[:-1]
        first[offsets[:-1]] = True
        begins = np.flatnonzero(first)
        self.block_ends = np.append(begins, len(blocks))
        self.block_of = blocks[begins]
        self.block_most = np.maximum.reduceat(self.weights, begins) if len(begins) else self.weights
        self.block_offsets = np.searchsorted(begins, np.append(offsets, offsets[-1]))

        frequent = np.flatnonzero((sizes * FREQUENT > len(lengths)) & (worths > 0))
        self.frequent_row = np.full(len(sizes) + 1, -1)
        self.frequent_row[frequent] = np.arange(len(frequent))
        self.n_blocks = -(-len(lengths) // BLOCK)
        self.frequent = np.zeros((len(frequent), self.n_blocks * BLOCK))
        for row, term in zip(self.frequent, frequent):
            span = slice(offsets[term], offsets[term + 1])
            row[self.documents[span]] = self.weights[span]

    def search(self, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query ids, document ids and scores of the k best documents of each query.

        Only documents that share a word count; equal scores go to the smaller ids.
        """
        at_once = max(1, _SUMS_AT_ONCE // len(self.doc_ids))
        for begin in range(0, len(self.queries.ids), at_once):
            yield self._best(begin, min(begin + at_once, len(self.queries.ids)), k)

    def _best(self, begin: int, end: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best documents of a few queries, which are worked out together."""
        begins, n_queries = self.queries.begins[begin : end + 1], end - begin
        number = np.repeat(np.arange(n_queries), np.diff(begins))
        terms = self.term_of[self.queries.places[begins[0] : begins[-1]]]
        dense = self.frequent_row[terms]
        asked = np.zeros((n_queries, len(self.frequent)))
        asked[number[dense >= 0], dense[dense >= 0]] = 1
        sums = asked @ self.frequent
        most = np.maximum.reduce([sums[:, i::BLOCK] for i in range(BLOCK)]).ravel()
        sums = sums.reshape(-1, BLOCK)

        # Blocks of all queries are numbered through, query by query.
        number, terms = number[dense < 0], terms[dense < 0]
        starts, stops = self.block_offsets[terms], self.block_offsets[terms + 1]
        postings = _spans(starts, stops)
        post_block = np.repeat(number * self.n_blocks, stops - starts) + self.block_of[postings]
        bounds = most + np.bincount(post_block, self.block_most[postings], len(most))
        bounds += 10.0**-DECIMALS * (bounds > 0)

        def scores(is_open: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Numbers of the open blocks, and their documents' scores."""
            opened, inside = np.flatnonzero(is_open), np.flatnonzero(is_open[post_block])
            place = np.cumsum(is_open) - 1
            starts, stops = self.block_ends[postings[inside]], self.block_ends[postings[inside] + 1]
            rows = _spans(starts, stops)
            cells = np.repeat(place[post_block[inside]] * BLOCK, stops - starts) + self.documents[rows] % BLOCK
            return opened, sums[opened] + np.bincount(cells, self.weights[rows], len(opened) * BLOCK).reshape(-1, BLOCK)

        # The blocks with the highest bounds show what score a document needs at least.
        n_first = min(self.n_blocks, FIRST_BLOCKS + k // BLOCK)
        is_first = np.zeros((n_queries, self.n_blocks), bool)
        np.put_along_axis(is_first, np.argpartition(bounds.reshape(n_queries, -1), -n_first)[:, -n_first:], True, axis=1)
        reached = scores(is_first.ravel())[1].reshape(n_queries, -1)
        needed = np.partition(reached, -k)[:, -k] - 10.0**-DECIMALS if reached.shape[1] >= k else np.zeros(n_queries)
        opened, found = scores((bounds > 0) & (bounds >= np.repeat(needed, self.n_blocks)))
        block, place = np.nonzero((found > 0) & (found >= needed[opened // self.n_blocks, None]))
        query, documents = np.divmod(opened[block] * BLOCK + place, self.n_blocks * BLOCK)
        doc_ids, best = self.doc_ids[documents], np.round(found[block, place], DECIMALS)
        order = np.lexsort((doc_ids, -best, query))
        query = query[order]
        chosen = np.arange(len(query)) - np.searchsorted(query, query) < k
        return self.queries.ids[begin + query[chosen]], doc_ids[order[chosen]], best[order[chosen]]


class SearchIndex(NamedTuple):
    """Index shards, and the corpus's figures that scores depend on."""

    shards: DataFrame
    documents: int
    mean_length: float


def build_index(documents: DataFrame) -> SearchIndex:
    """Index ``doc_id, text``. Null ids and texts without words can't be found."""
    require_checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    shards = rows.mapInArrow(_build, _SHARD).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [(len(ids.as_py()) // 8, int(np.frombuffer(n.as_py(), "i4").sum())) for ids, n in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*sizes)] if sizes else [pa.array([], pa.int64())] * 2, ["n", "words"])

    total = shards.select("doc_ids", "lengths").mapInArrow(count, "n long, words long").agg(F.sum("n"), F.sum("words")).first()
    return SearchIndex(shards, total[0] or 0, max(1.0, (total[1] or 0) / max(1, total[0] or 0)))


def _weighted_queries(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """``query_id, terms`` (hash and worth of each distinct word) for ``query_id, text``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [_hashes(sorted(set(query_words(text.as_py())))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.list_(pa.int64()))], ["query_id", "terms"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, offsets in zip(batch.column(0), batch.column(1)):
                found, ends = np.frombuffer(terms.as_py(), "i8"), np.frombuffer(offsets.as_py(), "u4")
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.diff(ends).astype("i8"))], ["term", "n"])

    asked = queries.select("query_id", "text").mapInArrow(words, "query_id long, terms array<long>").select("query_id", F.explode("terms").alias("term"))
    held = index.shards.select("terms", "offsets").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    worth = F.log1p((F.lit(index.documents) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    return asked.join(held, "term").groupBy("query_id").agg(F.sort_array(F.collect_set(F.struct("term", worth.alias("worth")))).alias("terms"))


def _gathered(rows: DataFrame) -> Queries:
    """A block of weighted queries in the driver's memory."""
    ids, terms, worths = rows.select("query_id", "terms.term", "terms.worth").toArrow().combine_chunks().columns
    words, first, places = np.unique(pc.list_flatten(terms).to_numpy(), return_index=True, return_inverse=True)
    begins = np.append(0, np.cumsum(pc.list_value_length(terms).to_numpy()))
    return Queries(ids.to_numpy(), words, pc.list_flatten(worths).to_numpy()[first], places.astype("i4"), begins)


def top_matches(index: SearchIndex, queries: DataFrame, k: int, queries_at_once: int = 8_000) -> DataFrame:
    """The k best documents for each query (``query_id, text``).

    Returns ``query_id, rank`` (from 1), ``doc_id, score``. Each distinct word of
    a query counts once, also if its row is repeated; equal scores are ranked by id. Queries without a known
    word have no rows. Results are kept in the shared checkpoint folder.
    """
    spark = index.shards.sparkSession
    folder = f"{require_checkpoint_dir(spark)}/matches-{uuid.uuid4().hex}"
    asked = _weighted_queries(index, queries).checkpoint()
    blocks = max(1, math.ceil(asked.count() / queries_at_once))
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == number)
        shared = spark.sparkContext.broadcast(_gathered(rows))  # about queries_at_once queries
        _best_of_shards(index, shared, k).write.parquet(f"{folder}/block={number}")
        shared.unpersist()
    return spark.read.parquet(folder).drop("block")


def _best_of_shards(index: SearchIndex, queries, k: int) -> DataFrame:
    mean_length = index.mean_length

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for columns in Shard(row, mean_length, queries.value).search(k):
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "doc_id", "score"])

    found = index.shards.mapInArrow(search, "query_id long, doc_id long, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.select("query_id", F.row_number().over(best_first).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
