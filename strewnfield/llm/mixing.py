"""Document rates that bring domains of uncertain membership to target weights.

No document need belong to one domain alone. A classifier trained on a labelled
table gives each document a probability for every domain. Rates (how often a
document is used) then solve a least-squares problem: no rate is negative, and
the tokens that each domain can expect match its target. Rates stay as close to
1 as that allows, in proportion to tokens.

The solver is projected gradient descent. Its state is one number per domain and
step: a document's rate follows from its own probabilities and those numbers, so
a step costs Spark one aggregation and no table is ever updated. In the metric
used, the gradient's Lipschitz constant is 1 and so is the step length.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewnfield.session import require_checkpoint_dir

DOMAINS = ("clean", "low quality", "toxic")
#: Words to learn for each domain, and the labelled documents that must have them, as share and number.
CUES, CUE_SHARE, CUE_DOCUMENTS = 400, 0.005, 4
#: No document is used more often than this, however little text its domain has.
MOST_COPIES = 4.0


def domain_of(quality: Column, toxic: Column) -> Column:
    """Number of the domain in ``DOMAINS`` of a labelled document; null if it can't be told."""
    return F.when(toxic == 1, 2).when(quality == 0, 1).when((quality == 1) & (toxic == 0), 0)


@dataclass(frozen=True)
class DomainModel:
    """Words that are typical of each domain but the first, and a logistic regression."""

    cues: tuple[tuple[str, ...], ...]
    regression: LogisticRegressionModel | None

    def traits(self, text: Column, words: Column, distinct: Column) -> Column:
        """Numbers on a whole text: how often its words repeat, paired signs, and each domain's cues."""
        size = F.size(words).cast("double")
        signs = F.regexp_count(text, F.lit(r"[!-+/:-@\[-`{-~]{2}"))
        found = [F.size(F.array_intersect(distinct, F.array(*map(F.lit, cues)))) if cues else F.lit(0) for cues in self.cues]
        counts = [trait for n in (signs, *found) for trait in (F.log1p(n), F.sqrt(n / size))]
        return F.array(F.size(distinct) / size, F.log1p(size) / 10, *counts)


def _with_words(documents: DataFrame) -> DataFrame:
    rows = documents.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", F.split("_text", " "))
    return rows.withColumn("_distinct", F.array_distinct("_words"))


def _learn_cues(known: DataFrame) -> tuple[tuple[str, ...], ...]:
    """Words found in a far larger share of one domain's labelled documents than of any other's."""
    counted = [F.count_if(F.col("_domain") == i).alias(f"n{i}") for i in range(len(DOMAINS))]
    totals = known.agg(*counted).first()
    tokens = known.select("_domain", F.explode("_distinct").alias("cue")).where("cue <> ''").groupBy("cue").agg(*counted)
    share = [F.col(f"n{i}") / max(1, total) for i, total in enumerate(totals)]
    learnt = []
    for i, own in enumerate(share[1:], 1):
        others = F.greatest(*(other for j, other in enumerate(share) if j != i))
        typical = tokens.where((own > 10 * others + CUE_SHARE) & (F.col(f"n{i}") >= CUE_DOCUMENTS)).orderBy(own.desc(), "cue").limit(CUES)
        learnt.append(tuple(row.cue for row in typical.collect()))
    return tuple(learnt)


def train_domains(documents: DataFrame, labels: DataFrame, max_labelled: int = 6_000) -> DomainModel:
    """Fit domain probabilities to ``labels`` (``doc_id, quality, toxic``) of ``documents``.

    At most ``max_labelled`` labels are used, drawn by a hash of the id. With
    labelled documents of fewer than two domains, all documents count as clean.
    """
    drawn = labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).cast("double").alias("_domain"))
    drawn = drawn.where("doc_id IS NOT NULL AND _domain IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    # The broadcast side is bounded by max_labelled.
    known = _with_words(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").drop("doc_id").checkpoint())
    model = DomainModel(_learn_cues(known), None)
    rows = known.select("_domain", array_to_vector(model.traits(F.col("_text"), F.col("_words"), F.col("_distinct"))).alias("_traits"))
    if rows.select("_domain").distinct().count() < 2:
        return model
    regression = LogisticRegression(featuresCol="_traits", labelCol="_domain", probabilityCol="_probability", family="multinomial", regParam=1e-4, maxIter=50)
    return DomainModel(model.cues, regression.fit(rows.coalesce(4)))


def with_domains(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``tokens`` (space-separated words) and ``domains`` (a probability per domain)."""
    rows = _with_words(documents)
    if model.regression is None:
        domains = F.array(*(F.lit(float(i == 0)) for i in range(len(DOMAINS))))
    else:
        rows = model.regression.transform(rows.withColumn("_traits", array_to_vector(model.traits(F.col("_text"), F.col("_words"), F.col("_distinct")))))
        rows = rows.withColumn("_known", vector_to_array("_probability"))
        # Domains behind the last that had labels have no probability.
        domains = F.array(*(F.coalesce(F.get("_known", F.lit(i)), F.lit(0.0)) for i in range(len(DOMAINS))))
    tokens = F.when(F.col("_text") == "", 0).otherwise(F.size("_words")).cast("long")
    added = {"tokens": tokens, "domains": domains}
    return rows.select(*(F.col(f"`{c}`") for c in documents.columns if c not in added), *(c.alias(n) for n, c in added.items()))


def _rate(domains: Column, steps: Sequence[Sequence[float]], whole: float = 0.0, most: float = MOST_COPIES) -> Column:
    """The rate after the given gradient steps, from 1 and between 0 and ``most``; 1 if within ``whole`` of it."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))

    def take(rate: Column, step: Column) -> Column:
        change = sum(F.get(step, F.lit(i)) * F.get(domains, F.lit(i)) for i in range(len(DOMAINS)))
        return F.greatest(F.lit(0.0), rate - change)

    return F.aggregate(taken, F.lit(1.0), take, lambda rate: F.when(F.abs(rate - 1) <= whole, 1.0).otherwise(F.least(rate, F.lit(float(most)))))


def fit_rates(scored: DataFrame, weights: Mapping[str, float], max_steps: int = 12, tolerance: float = 1e-3) -> list[list[float]]:
    """Gradient steps towards target weights of ``DOMAINS``, for ``tokens, domains`` rows."""
    return _fit(scored, weights, 0.0, max_steps, tolerance)[0]


def _fit(scored: DataFrame, weights: Mapping[str, float], whole: float, max_steps: int = 12, tolerance: float = 1e-3, most: float = MOST_COPIES) -> tuple[list[list[float]], float]:
    """Gradient steps, and by how much of all tokens a domain misses its target after them.

    The target total is the largest at which no leading domain (of at least half
    the greatest weight) needs repetition. A smaller domain that has too few
    tokens for its weight is repeated, ``most`` times at the most; the others then
    keep their proportions. Rates within ``whole`` of 1 count as 1, and the others
    make up for it. Domains without a weight have no target.
    """
    share = [F.col("domains")[i] for i in range(len(DOMAINS))]
    pairs = [(i, j) for i in range(len(share)) for j in range(i, len(share))]
    sums = scored.agg(*(F.sum(F.col("tokens") * share[i]) for i in range(len(share))), *(F.sum(F.col("tokens") * share[i] * share[j]) for i, j in pairs), *(F.max((F.col("tokens") > 0) & (s > 0.5)) for s in share)).first()
    if sums[0] is None or not sum(sums[: len(share)]):
        return [], 0.0
    curve = np.zeros((len(share), len(share)))
    for (i, j), value in zip(pairs, sums[len(share) : -len(share)]):
        curve[i, j] = curve[j, i] = value
    expected = np.array(sums[: len(share)])
    # A domain without any document that rather belongs to it than not can't be filled.
    real = np.array(sums[-len(share) :], dtype=bool) & np.isin(DOMAINS, list(weights))
    curve, wanted = curve * real * real[:, None], real * [weights.get(domain, 0.0) for domain in DOMAINS]
    if not wanted.any():
        return [], 0.0
    wanted = wanted / wanted.sum()
    total = min(e / w for e, w in zip(expected, wanted) if w >= max(wanted) / 2)
    within_reach = np.minimum(total * wanted, most * expected)
    total, wanted = within_reach.sum(), within_reach / within_reach.sum()
    inverse, steps, best = np.linalg.pinv(curve, rcond=1e-9), [], ([], np.inf)
    while True:
        excess = real * (expected - total * wanted)
        missed = float(np.abs(excess).max() / total)
        if missed < best[1]:
            best = list(steps), missed
        if missed <= tolerance or len(steps) == max_steps:
            return best
        steps.append([float(x) for x in inverse @ excess])
        rate = _rate(F.col("domains"), steps, whole, most)
        expected = np.array(scored.select("tokens", "domains", rate.alias("rate")).agg(*(F.sum(F.col("tokens") * F.col("rate") * s) for s in share)).first())
        if whole and (real * expected).any():
            # Documents that count as 1 change the size of the mix; its shares are what matters.
            total = float(expected @ wanted / (wanted @ wanted))


def _settled_rate(scored: DataFrame, weights: Mapping[str, float], whole: float, most: float, tolerance: float = 1e-3) -> Column:
    """The rate with the widest range taken as 1, up to ``whole``, that costs no domain its target."""
    best = None
    for width in (whole, whole / 5, 0.0):
        steps, missed = _fit(scored, weights, width, tolerance=tolerance, most=most)
        if best is None or missed < best[0] - tolerance:
            best = missed, steps, width
        if missed <= tolerance:
            break
    return _rate(F.col("domains"), best[1], best[2], most)


def mixed_documents(documents: DataFrame, labels: DataFrame, weights: Mapping[str, float], whole: float = 0.25, most: float = MOST_COPIES) -> DataFrame:
    """Add ``tokens, domains, rate`` and ``copies`` to documents (``doc_id, text``).

    ``copies`` is how often to use a document: the rate's whole part, and once
    more with a chance of the rest, decided by a hash of id and text. Rates within
    ``whole`` of 1 are taken as 1 where the targets allow it, so that a document of
    nearly certain domain isn't dropped or repeated by chance. No rate exceeds ``most``,
    so a domain with too little text stays below its target; ``domain_shares`` shows by
    how much. Domains that ``weights`` doesn't name have no target. Null texts have no
    tokens. Columns with the names of the added ones are replaced; an empty table
    gives an empty result; without labels of two domains all documents count as
    clean.
    """
    require_checkpoint_dir(documents.sparkSession)
    model = train_domains(documents, labels)
    slim = with_domains(documents.select("text"), model).select("tokens", "domains").checkpoint()
    rated = with_domains(documents, model).withColumn("rate", _settled_rate(slim, weights, whole, most))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def domain_shares(mixed: DataFrame) -> DataFrame:
    """``domain, share``: the part of the tokens that each domain has in the copies of ``mixed_documents``."""
    totals = mixed.agg(*(F.sum(F.col("tokens") * F.col("copies") * F.col("domains")[i]).alias(f"d{i}") for i in range(len(DOMAINS))))
    total = sum(F.col(f"d{i}") for i in range(len(DOMAINS)))
    return totals.select(F.inline(F.array(*(F.struct(F.lit(name).alias("domain"), F.try_divide(f"d{i}", total).alias("share")) for i, name in enumerate(DOMAINS)))))
