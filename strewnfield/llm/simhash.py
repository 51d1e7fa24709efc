"""SimHash near-duplicates: fingerprints that differ in a few of 64 bits.

Copies share a fingerprint, so the search runs over distinct ones. Two that
differ in at most ``max_bits`` bits agree on some ``BLOCKS - max_bits`` of their
blocks of bits, so each is sent to one group for every such choice, where:

- a table of Hamming distances to reference fingerprints (pivots) is made;
- rows are sorted by the first pivot distance, which ends each row's search
  where it differs by more than ``max_bits``;
- pairs are discarded when any other pivot distance differs by more;
- the survivors' bits are compared.

A group passes on the links of a spanning forest, never all of its pairs. Groups
of more than ``TILE_ROWS`` distinct fingerprints are split into tiles, and every
two tiles meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewnfield.operators.components import connected_components
from strewnfield.session import require_checkpoint_dir

BITS = 64
SEED = 42
PIVOTS = 16
TILE_ROWS = 10_000
_SHINGLES_AT_ONCE = 1 << 18


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text; 0 if it has no words.

    Words are split at ASCII white space and A-Z are lower-cased. A bit is set
    if it is set in over half of the shingles' XXH64 values. A text with fewer
    words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), "i8", len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(BITS, "i8")
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())]
        octets = np.array(hashes, "<u8").view("u1").reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype="i4")
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a long with the same 64 bits; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = (simhash((text.as_py() or "").encode(), shingle_words) for text in texts)
        return pa.array(np.fromiter(found, "u8", len(texts)).view("i8"))

    return of(text)


def _block_masks(max_bits: int) -> list[int]:
    """Masks of the blocks on which two close fingerprints may agree."""
    blocks = max_bits + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(parts, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _pivots() -> np.ndarray:
    """Reference fingerprints with evenly mixed bits, the same everywhere."""
    return np.random.Generator(np.random.PCG64(SEED)).integers(0, 1 << 64, PIVOTS, "u8")


def forest_links(fingerprints: np.ndarray, groups: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect all rows of a group within ``max_bits`` of each other."""
    distances = np.bitwise_count(fingerprints[:, None] ^ _pivots()).astype("i1")
    order = np.lexsort((distances[:, 0], groups))
    prints, groups, distances = fingerprints[order], groups[order], distances[order].T.copy()
    first_pivot = distances[0]
    root = np.arange(len(prints))
    links = []
    rows, lag = np.arange(len(prints) - 1), 1
    while len(rows):
        # Sorted by the first pivot distance: once too far apart, so are all later rows.
        rows = rows[rows + lag < len(prints)]
        rows = rows[(groups[rows] == groups[rows + lag]) & (first_pivot[rows + lag] - first_pivot[rows] <= max_bits)]
        left = rows[root[rows] != root[rows + lag]]
        for pivot in distances[1:]:
            if not len(left):
                break
            left = left[np.abs(pivot[left] - pivot[left + lag]) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + lag]) <= max_bits]
        for row in left.tolist():
            a, b = root[row], root[row + lag]
            if a != b:
                links.append((int(order[row]), int(order[row + lag])))
                root[root == max(a, b)] = min(a, b)
        lag += 1
    return links


def _linked(max_bits: int):
    """A task's part: rows (fingerprint, group key columns) sorted by group, to links ``a, b``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new_group = np.any(rows[1:, 1:] != rows[:-1, 1:], axis=1)
            groups = np.concatenate([[0], np.cumsum(new_group)])
            pairs = np.array(forest_links(rows[:, 0].view("u8"), groups, max_bits), "i8").reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(rows[pairs[:, i], 0]) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([column.to_numpy(zero_copy_only=False).astype("i8") for column in batch.columns])
            # All groups but the last are complete.
            changes = np.flatnonzero(np.any(rows[:, 1:] != rows[-1, 1:], axis=1))
            cut = changes[-1] + 1 if len(changes) else 0
            if cut or (waiting and np.any(waiting[-1][-1, 1:] != rows[0, 1:])):
                yield links(np.concatenate([*waiting, rows[:cut]]))
                waiting = []
            waiting.append(rows[cut:])
        if waiting:
            yield links(np.concatenate(waiting))

    return find


def close_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits."""
    bands = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _block_masks(max_bits))))
    keys = fingerprints.select("fingerprint", bands.alias("band", "bits"))
    crowded = keys.groupBy("band", "bits").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles")).where("tiles > 1")
    placed = keys.join(crowded, ["band", "bits"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda other: F.least(tile, other) * F.col("tiles") + F.greatest(tile, other))
    rows = placed.select("fingerprint", "band", "bits", F.explode(meetings).alias("meeting"))
    group = ["band", "bits", "meeting"]
    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(_linked(max_bits), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group ``doc_id, text`` by chains of close fingerprints.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that can be reached, one row per document. Null texts count as
    empty; all texts without words share fingerprint 0. Null ids are never the
    smallest, except where a group has no other. Repeated rows are kept, further
    columns left out, and an empty table gives an empty result.
    """
    require_checkpoint_dir(documents.sparkSession)
    prints = documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    components = connected_components(close_fingerprints(distinct, max_bits))
    joined = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    joined = joined.withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = joined.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return prints.join(of_print, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    An id that is repeated is one document. Documents without an id cannot be
    told apart by it, so all of them stay. Columns stay as they are.
    """
    firsts = near_duplicates(documents, shingle_words, max_bits).where("doc_id = component_id").select("doc_id")
    named = documents.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(documents.columns).union(documents.where("doc_id is null"))
