"""Document fingerprints from closed syncmers.

A stretch of ``k`` characters is an anchor (a closed syncmer) if, of the ``s``
character strings inside it, the one with the smallest hash lies at its start or
its end. That depends on the stretch alone, so an edit elsewhere never moves an
anchor, and equal passages have equal anchors at equal distances. A fingerprint
keeps the smallest anchor hashes of the whole text; the share that two
fingerprints have in common estimates how many anchors the texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K, S = 12, 4
#: Hashes in a fingerprint, 8 hexadecimal digits each.
SKETCH = 64
_CHARACTERS_AT_ONCE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    return x ^ (x >> np.uint64(29))


def anchors(points: np.ndarray, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 64-bit hashes of the closed syncmers of a text's code points.

    A text shorter than ``k`` is one anchor, an empty text has none.
    """
    if len(points) < k:
        k = s = len(points)
        if not k:
            return np.empty(0, "i8"), np.empty(0, "u8")
    points = points.astype("u8")
    inner = np.zeros(len(points) - s + 1, "u8")
    for i in range(s):
        inner = inner * _MULTIPLIER + points[i : i + len(inner)] + np.uint64(1)
    inner = _mix(inner)
    window = k - s + 1
    # Minimum over each window by doubling: of 1, 2, 4 ... strings, then of two that overlap.
    least, width = inner, 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    n = len(points) - k + 1
    least = np.minimum(least[:n], least[window - width : window - width + n])
    found = np.flatnonzero((inner[:n] == least) | (inner[window - 1 : window - 1 + n] == least))
    whole = np.zeros(len(found), "u8")
    for i in range(0, k - s + 1, s):
        whole = _mix(whole * _MULTIPLIER + inner[found + i])
    return found, _mix(whole * _MULTIPLIER + inner[found + k - s])


def sketch(text: str) -> np.ndarray:
    """The smallest distinct anchor hashes of a whole text, as sorted 32-bit numbers."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    least = np.empty(0, "u4")
    for at in range(0, max(1, len(points)), _CHARACTERS_AT_ONCE):
        if at and len(points) - at < K:
            break
        hashes = anchors(points[at : at + _CHARACTERS_AT_ONCE + K - 1])[1]
        hashes = (hashes >> np.uint64(32)).astype("u4")
        if len(hashes) > 8 * SKETCH:  # sort few: of the distinct hashes, the smallest are among these
            small = hashes[hashes <= np.partition(hashes, 4 * SKETCH)[4 * SKETCH]]
            distinct = np.unique(small)
            hashes = distinct if len(distinct) >= SKETCH else hashes
        least = np.unique(np.concatenate([least, hashes]))[:SKETCH]
    return least


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of anchors that two texts have in common: 1 for equal texts."""
    both = np.unique(np.concatenate([a, b]))[:SKETCH]
    if not len(both):
        return 1.0
    return float(np.count_nonzero(np.isin(both, a, assume_unique=True) & np.isin(both, b, assume_unique=True)) / len(both))


def as_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


_ROW = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """(doc_id, text, next text) of a task's own rows; visitors only end it."""
    before = None
    for batch in batches:
        for doc_id, text, visitor in zip(*(column.to_pylist() for column in batch.columns)):
            if before is not None:
                yield *before, text or ""
            if visitor:
                return
            before = doc_id, text or ""


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    names = [field.split()[0] for field in _ROW.split(", ")]
    rows, known = [], None
    for doc_id, text, following in _neighbours(batches):
        own = known if known is not None else sketch(text)
        edited = edited_text(text, following)
        edited_sketch, known = sketch(edited), sketch(following)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        rows.append((doc_id, len(text), digest, as_text(own), as_text(edited_sketch), likeness(own, edited_sketch), likeness(own, known)))
        if len(rows) == 5000:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])


def compare_with_edits(documents: DataFrame, rows_per_task: int = 4_000) -> DataFrame:
    """Fingerprint ``doc_id, text`` and see how far each fingerprint survives an edit.

    The edit replaces a text's last quarter by the beginning of the document
    that follows in id order; the last is followed by the first. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. Null texts count as empty, null ids come first,
    rows with equal ids follow each other in text order, and a single document
    follows itself. An empty table gives an empty result.

    Texts are shuffled once, by ranges of ids. The first document of each range
    also visits the range before it, so no task needs another's rows.
    """
    ids = documents.select(_known_id())
    n_ranges = ids.count() // rows_per_task + 1
    # One boundary and one first id for each task are all that the driver holds.
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = np.array(sorted(set(ids.approxQuantile("id", shares, 0.1 / n_ranges))) if shares else [], "f8")

    @F.arrow_udf("int")
    def range_of(id_: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, id_.to_numpy(zero_copy_only=False).astype("f8"), side="right").astype("i4"))

    firsts = sorted(ids.groupBy(range_of("id").alias("own")).agg(F.min("id").alias("id")).collect())
    visits = {first.id: firsts[i - 1].own for i, first in enumerate(firsts)}

    @F.arrow_udf("int")
    def visited_by(id_: pa.Array) -> pa.Array:
        return pa.array([visits.get(i) for i in id_.to_pylist()], pa.int32())

    rows = documents.select("doc_id", "text", _known_id())
    own = F.struct(range_of("id").alias("task"), F.lit(False).alias("visitor"))
    visit = F.struct(visited_by("id").alias("task"), F.lit(True).alias("visitor"))
    dealt = rows.select("*", F.explode(F.array(own, visit)).alias("to")).where("to.task IS NOT NULL")
    dealt = dealt.repartitionById(n_ranges, F.col("to.task")).sortWithinPartitions("to.visitor", "id", "text")
    return dealt.select("doc_id", "text", "to.visitor").mapInArrow(_compare, _ROW)


def _known_id() -> Column:
    return F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id")
