"""Quality scores of documents, learnt from trusted good texts and unlabelled ones.

Good examples are easy to trust; a fair sample of bad ones is not to be had. The
classifier therefore takes trusted positives and unlabelled text, and minimises
the non-negative unbiased risk: the unlabelled texts count as negative, less the
part that the class prior says are positive, and that difference is never taken
below zero, or the model would win by overfitting.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.scratch import python_workers, stored

#: Characters by kind: upper case, other letters, digits, white space, common marks, the rest.
KINDS = 6
_MARKS = set(".,;:!?'\"()-")


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    def kind(c: str) -> int:
        category = unicodedata.category(c)
        if category in ("Lu", "Lt"):
            return 0
        return (1 if category[0] in "LM" else 2 if category[0] == "N" else 3 if c.isspace() else 4 if c in _MARKS else 5)

    kinds = np.full(0x110000, 5, np.uint8)
    kinds[:0x10000] = [kind(chr(c)) for c in range(0x10000)]
    return kinds


def features(text: str, kinds: np.ndarray) -> list[float]:
    """Shape of a whole text: its characters by kind, its words, and how they repeat."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    shares = np.bincount(kinds[codes], minlength=KINDS) / max(len(codes), 1)
    words = text.lower().split()
    n = max(len(words), 1)
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    echoes = sum(map(str.__eq__, words, words[1:])) / n
    return [*shares.tolist(), np.log1p(len(words)), np.log1p(len(codes) / n), len(counts) / n ** 0.8,
            max(counts.values(), default=0) / n, echoes, text.count("\n") / n]


@dataclass
class QualityModel:
    """Logistic model over standardised features and their squares."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def inputs(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.hstack([z, z ** 2 / 8, np.ones((len(z), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(x) @ self.weights, -50, 50)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
                            rate: float = 0.03, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk of the logistic loss (by Adam)."""
    both = np.vstack([positive, unlabelled])
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-6, np.zeros(2 * both.shape[1] + 1))
    p, u = model.inputs(positive), model.inputs(unlabelled)
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        at_p, at_u = p @ model.weights, u @ model.weights
        sure_p, sure_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        # Risk of the negative class, estimated from what is not positive in the unlabelled.
        negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        slope = sure_u @ u / len(u) - prior * (sure_p @ p) / len(p)
        grad = prior * ((sure_p - 1) @ p) / len(p) + slope if negative >= 0 else -slope
        grad = grad + decay * model.weights
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        model.weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return model


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_quality_model(documents: DataFrame, labels: DataFrame, sample: int = 10_000) -> QualityModel | None:
    """Fit the model on at most ``sample`` positives and as many unlabelled texts.

    Positives are documents that all their labels call good. The class prior is
    estimated as the share of good ones among the labelled. Documents whose
    crc32(doc_id) leaves 2 when divided by 4 are held out. Texts are chosen by
    hash. Returns None without positives.
    """
    python_workers(documents.sparkSession)
    by_hash = F.xxhash64("doc_id")
    known = labels.where(~_held_out() & F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    prior = known.agg(F.avg("quality")).first()[0]
    good = known.where("quality = 1").orderBy(by_hash).limit(sample).select("doc_id", F.lit(True).alias("good"))
    other = documents.where(~_held_out() & F.col("doc_id").isNotNull()).select("doc_id").orderBy(by_hash).limit(sample)
    chosen = stored(good.union(other.withColumn("good", F.lit(False))), "sample")
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # 2 * sample ids at most

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = character_kinds()
        for batch in batches:
            rows = [features(text or "", kinds) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(rows, pa.list_(pa.float64()))], ["good", "x"])

    rows = texts.mapInArrow(measured, "good boolean, x array<double>").limit(8 * sample).collect()
    positive = np.array([r.x for r in rows if r.good])
    unlabelled = np.array([r.x for r in rows if not r.good])
    if not len(positive) or not len(unlabelled):
        return None
    return fit_positive_unlabelled(positive, unlabelled, prior)


def score_quality(documents: DataFrame, model: QualityModel | None, threshold: float = 0.7) -> DataFrame:
    """Add score, predicted and held_out to every row of ``documents``.

    ``score`` (0 to 1) is from the whole text alone; a null text scores as an
    empty one, and without a model every score is 0.5. ``predicted`` is 1 from
    ``threshold`` on. Columns of these names are replaced; rows without a doc_id
    are not held out.
    """
    python_workers(documents.sparkSession)
    rows = documents.drop("score", "predicted", "held_out")
    shape = rows.schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = character_kinds()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            x = np.array([features(text or "", kinds) for text in texts]).reshape(len(texts), -1)
            scores = np.full(len(texts), 0.5) if model is None or not texts else model.score(x)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return (rows.mapInArrow(scored, type(shape)([*shape.fields]).add("score", "double"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")).withColumn("held_out", _held_out()))
