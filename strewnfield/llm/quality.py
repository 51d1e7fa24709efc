"""Quality scores learnt from preferences between labelled documents.

Every labelled good document is preferred to every labelled bad one. A
Bradley-Terry model explains such preferences by one score per document: the
chance that A is preferred to B is the logistic function of their difference.
The score is a weighted sum of text statistics, fitted by logistic loss on
differences of statistics. Documents are accepted above a quantile of the
scores: the one below which as many labelled documents lie as are bad.

All pairs of all labelled documents count. Since a chance depends on scores alone,
documents are summed up by score first, and these few sums are then paired.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewnfield.operators.numbering import number_rows
from strewnfield.session import require_checkpoint_dir

#: Score at which a document is accepted.
ACCEPT = 0.3
_ORDINARY_SIGNS = str.maketrans("", "", ".,;:!?'\"()-")
_STATISTICS = 10
#: Ranges of scores whose documents are summed up.
_SCORE_PARTS = 1000


def text_statistics(text: str) -> list[float]:
    """Numbers that tell prose from repetition, symbols, tables and shouting.

    All are shares between 0 and 1, of words or of characters, and cover the
    whole text. Roots spread out the small values that matter.
    """
    words = text.split()
    if not words:
        return [1.0] + [0.0] * (_STATISTICS - 1)
    counts = Counter(words)
    solid = "".join(counts)  # distinct words: signs that repeat with their word count once
    n_letters = sum(map(str.isalpha, solid))
    n_upper = sum(map(str.isupper, solid))
    n_digits = sum(map(str.isdigit, solid))
    n_odd = len(solid.translate(_ORDINARY_SIGNS)) - n_letters - n_digits
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        0.0,
        len(counts) / len(words),
        math.sqrt(max(counts.values()) / len(words)),
        math.sqrt(n_odd / len(solid)) if n_odd > 0 else 0.0,
        math.sqrt(n_upper / len(solid)),
        math.sqrt(n_digits / len(solid)),
        1 - n_letters / len(solid),
        1 - len(set(lines)) / len(lines),
        min(1.0, len(solid) / len(counts) / 20),
        1 / math.sqrt(len(words)),
    ]


@dataclass(frozen=True)
class PreferenceModel:
    """Weights of the statistics, and the score at which a document is accepted."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: Column) -> Column:
        """Score of a text between 0 and 1, ``ACCEPT`` at the cut; null counts as empty."""
        weights, shift = np.array(self.weights), math.log(ACCEPT / (1 - ACCEPT)) - self.cut

        @F.arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            raw = np.array([text_statistics(text.as_py() or "") for text in texts]).reshape(-1, _STATISTICS) @ weights
            return pa.array(1 / (1 + np.exp(-np.clip(raw + shift, -500, 500))))

        return of(text)


def _sums_by_score(known: DataFrame, weights: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Number of rows, sums of statistics and sums of their products for each narrow range of scores.

    One entry for each quality. Statistics lie between 0 and 1, which bounds the scores.
    """
    least, most = np.minimum(weights, 0).sum(), np.maximum(weights, 0).sum()
    upper = np.triu_indices(_STATISTICS)
    names = [f"s{i}" for i in range(1 + _STATISTICS + len(upper[0]))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * _SCORE_PARTS, len(names)))
        for batch in batches:
            x = pc.list_flatten(batch.column("x")).to_numpy().reshape(-1, _STATISTICS)
            part = ((x @ weights - least) * (_SCORE_PARTS / max(most - least, 1e-9))).clip(0, _SCORE_PARTS - 1).astype("i8")
            part += _SCORE_PARTS * batch.column("quality").to_numpy()
            for column, values in enumerate([np.ones(len(x)), *x.T, *(x[:, upper[0]] * x[:, upper[1]]).T]):
                sums[:, column] += np.bincount(part, values, len(sums))
        filled = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(filled), *map(pa.array, sums[filled].T)], ["part", *names])

    partial = known.mapInArrow(add_up, ", ".join(["part long", *(f"{name} double" for name in names)]))
    rows = partial.groupBy("part").agg(*(F.sum(name).alias(name) for name in names)).collect()
    table = np.array(rows, "f8").reshape(-1, 1 + len(names))
    found = {}
    for quality in (0, 1):
        sums = table[table[:, 0] // _SCORE_PARTS == quality, 1:]
        products = np.zeros((len(sums), _STATISTICS, _STATISTICS))
        products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = sums[:, 1 + _STATISTICS :]
        found[quality] = sums[:, 0], sums[:, 1 : 1 + _STATISTICS], products
    return found


def fit_preferences(known: DataFrame, penalty: float = 1e-5) -> PreferenceModel:
    """Fit the weights by Newton's method on all pairs of a good and a bad row.

    ``known`` has ``quality`` (0 or 1) and ``x``, the text statistics, and is read
    once for each step. Without rows of both classes all weights are zero and all
    documents are accepted.
    """
    weights = np.zeros(_STATISTICS)
    for _ in range(25):
        sums = _sums_by_score(known, weights)
        (n_bad, bad, bad_products), (n_good, good, good_products) = sums[0], sums[1]
        if not len(n_good) or not len(n_bad):
            return PreferenceModel((0.0,) * _STATISTICS, 0.0)
        n_pairs = n_good.sum() * n_bad.sum()
        lead = (good @ weights / n_good)[:, None] - bad @ weights / n_bad
        chance = 1 / (1 + np.exp(-np.clip(lead, -500, 500)))
        slope = ((1 - chance) @ n_bad @ good - n_good @ (1 - chance) @ bad) / n_pairs - penalty * weights
        doubt = chance * (1 - chance)
        crossed = good.T @ doubt @ bad
        curve = np.tensordot(doubt @ n_bad, good_products, 1) + np.tensordot(n_good @ doubt, bad_products, 1) - crossed - crossed.T
        step = np.linalg.solve(curve / n_pairs + penalty * np.eye(_STATISTICS), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    n_bad = int(n_bad.sum())
    score = sum((F.lit(float(weight)) * F.col("x")[i] for i, weight in enumerate(weights)), F.lit(0.0))
    ranked = number_rows(known.select(score.alias("score")), [F.col("score")], "rank")
    around = [row.score for row in ranked.where(F.col("rank").isin(n_bad, n_bad + 1)).collect()]
    return PreferenceModel(tuple(map(float, weights)), float(np.mean(around)))


def labelled_statistics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``quality`` and text statistics ``x`` of all documents that have a label.

    Texts are summed up where they are read, so that the join moves ten numbers per
    document however many labels there are.
    """

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(text.as_py() or "") for text in texts], pa.list_(pa.float64()))

    labelled = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    described = documents.where("doc_id IS NOT NULL").select("doc_id", statistics("text").alias("x"))
    return described.join(labelled, "doc_id").select("quality", "x")


def train_quality(documents: DataFrame, labels: DataFrame) -> PreferenceModel:
    """Learn from all ``labels`` (``doc_id, quality`` 0 or 1) of ``documents`` (``doc_id, text``).

    Labels without an id, a quality or a document do not count. The driver receives
    only sums, however many labels there are.
    """
    require_checkpoint_dir(documents.sparkSession)
    return fit_preferences(labelled_statistics(documents, labels).checkpoint())


def accepted_documents(documents: DataFrame, model: PreferenceModel) -> DataFrame:
    """The documents that the model accepts, with their columns as they are."""
    return documents.where(model.score(F.col("text")) >= ACCEPT)
