"""Best-fit decreasing packing of tokenized documents into fixed-length sequences.

Packing needs only the lengths, and there are no more lengths than a sequence
has tokens. So Spark counts the pieces of each length, the driver packs those
counts (``plan_bins``: its work and memory depend on the sequence length, not
on the corpus), and Spark deals the bins out to the pieces by their rank among
the pieces of their length. The result is that of best-fit decreasing over all
pieces of the corpus at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.llm.token_ids import share_tokenizer, worker_encoder
from strewnfield.session import require_checkpoint_dir

#: Bytes of ids that a task gathers before it hands them to Spark.
_BATCH_BYTES = 1 << 20
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


class Run(NamedTuple):
    """Pieces of one length, by rank, that go to consecutive bins.

    Piece ``first_rank + i`` goes to bin ``first_bin + i // per_bin``, behind
    ``filled`` tokens and ``i % per_bin`` pieces of its own length.
    """

    run_length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    filled: int


class OpenBins:
    """Open bins by remaining capacity, under a segment tree.

    A leaf says whether bins with just that capacity are open, an inner node
    whether any below it are; the tightest bin is found in logarithmic time.
    Bins are kept as ranges of consecutive numbers.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._open = [False] * (2 * self._leaves)
        self._ranges: list[list[tuple[int, int]]] = [[] for _ in range(self._leaves)]

    def _mark(self, remaining: int) -> None:
        node = remaining + self._leaves
        self._open[node] = bool(self._ranges[remaining])
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]

    def add(self, remaining: int, first_bin: int, bins: int) -> None:
        if remaining and bins:
            self._ranges[remaining].append((first_bin, bins))
            self._mark(remaining)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (remaining, first bin, bins) of the tightest bins that hold ``length``."""
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:  # a right child: go on above it
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        first_bin, bins = self._ranges[remaining].pop()
        self._mark(remaining)
        return remaining, first_bin, bins


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack ``counts[length]`` pieces of each length by best-fit decreasing.

    Pieces of one length are placed together: a bin that takes one of them is
    the tightest for the next as long as it has room, so it is filled up first.
    """
    open_bins, runs, next_bin = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {capacity}")
        rank, left = 0, counts[length]
        while left:
            found = open_bins.take_tightest(length)
            if found:
                remaining, first_bin, bins = found
            else:
                remaining, first_bin, bins = capacity, next_bin, -(-left // (capacity // length))
                next_bin += bins
            per_bin = remaining // length
            used = min(bins, -(-left // per_bin))
            placed = min(left, used * per_bin)
            runs.append(Run(length, rank, rank + placed, first_bin, per_bin, capacity - remaining))
            in_last = placed - (used - 1) * per_bin
            open_bins.add(remaining - per_bin * length, first_bin, used - 1)
            open_bins.add(remaining - in_last * length, first_bin + used - 1, 1)
            open_bins.add(remaining, first_bin + used, bins - used)
            rank, left = rank + placed, left - placed
    return runs


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut what exceeds a sequence.

    Returns ``doc_id, piece, start, length, ids``: ids are unsigned 32-bit
    little-endian integers, closed by ``end_id`` per document. A longer document
    gives pieces of ``sequence_length``; only its first may be shorter. A null
    or empty text is the end id alone. Null and repeated ids and further columns
    do not matter; the latter are left out.
    """
    specification = share_tokenizer(documents.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(specification.value), end_id.to_bytes(4, "little")
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py()) + end
                n_ids = len(ids) // 4
                begin, piece = 0, 0
                while begin < n_ids:
                    stop = begin + ((n_ids - begin) % sequence_length or sequence_length)
                    rows.append((doc_id, piece, begin, stop - begin, ids[4 * begin : 4 * stop]))
                    begin, piece = stop, piece + 1
                size += len(ids)
                if size > _BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    return documents.select("doc_id", "text").mapInArrow(cut, _PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    names = ("doc_id", "piece", "start", "length", "ids")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], list(names))


def pack_sequences(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``sequence_length`` tokens.

    ``pieces`` needs a column ``length``; its other columns are kept, except
    that columns named ``sequence_id`` or ``offset`` are replaced. Sequences are
    filled without gaps from offset 0. An empty table gives an empty result; a
    piece that no sequence can hold raises ``ValueError``.
    """
    spark = pieces.sparkSession
    require_checkpoint_dir(spark)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Ranks must not change when a lost task runs again, so the rows are written first.
    rows = pieces.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"),
        F.col("length").cast("long").alias("run_length"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    counts = rows.groupBy("run_length", "part").agg(F.count("*").alias("n")).checkpoint()
    totals = {r["run_length"]: r["n"] for r in counts.groupBy("run_length").agg(F.sum("n").alias("n")).collect()}
    # An Arrow table reaches the executors without starting Python workers there.
    plan = zip(*plan_bins(totals, sequence_length)) if totals else [()] * len(Run._fields)
    runs = spark.createDataFrame(pa.table([pa.array(column, pa.int64()) for column in plan], list(Run._fields)))

    earlier_parts = Window.partitionBy("run_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("run_length", "part", F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("run_length", "part").orderBy("row")) - 1
    ranked = rows.select("row", "run_length", "part", within.alias("within")).join(before, ["run_length", "part"])
    ranked = ranked.select("row", "run_length", (F.col("before") + F.col("within")).alias("rank"))
    # The runs are bounded by the sequence length: a few thousand rows at any corpus size.
    placed = ranked.join(
        F.broadcast(runs.withColumnRenamed("run_length", "of_length")),
        (F.col("run_length") == F.col("of_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")),
    )
    nth = F.col("rank") - F.col("first_rank")
    places = placed.select(
        "row",
        (F.col("first_bin") + F.floor(nth / F.col("per_bin"))).alias("sequence_id"),
        (F.col("filled") + nth % F.col("per_bin") * F.col("run_length")).alias("offset"),
    )
    # Only numbers are sorted by length. Token ids in that order would swell the pages of a
    # Parquet writer, which expects the next rows to be about as long as the last ones.
    # A merge join returns them in their first order.
    return rows.select("row", "kept").join(places.hint("merge"), "row").select("kept.*", "sequence_id", "offset")
