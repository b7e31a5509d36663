"""Toxicity categories predicted by a chain of linear classifiers.

The categories are ordered. Each one's model sees the text's word features and
the probabilities of the categories before it, so it can use what they found.
For training, those probabilities come from models that did not see the row
(out-of-fold), since a model's own training rows would look too certain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents used for training, chosen by the hash of their id.
TRAINING_ROWS = 20_000
#: Word features per category, the most telling first.
FEATURES = 1_000
FOLDS = 3
#: Log-odds of a category that no labelled document tells anything about.
NEVER = -50.0
#: Lengths of word beginnings used as features beside whole words, since insults come in many forms.
PREFIXES = (4, 5, 6, 7)
#: A beginning has a feature for each of these numbers of different words that share it.
SHARED_BY = (1, 2, 4)
_EDGES = " \t\n\r\x0b\x0c.,;:!?\"'()[]{}<>|"
_SYMBOLS = re.compile(r"[^\w\s.,;:!?\"'()|-]{2,}")


def text_features(text: str | None) -> set[str]:
    """Lower-case words, word beginnings with how many words share them, and runs of symbols."""
    if not text:
        return set()
    words = {word.strip(_EDGES) for word in set(text.lower().split())}
    found = set(words)
    for k in PREFIXES:
        shared = Counter([word[:k] for word in words if len(word) > k])
        for least in SHARED_BY:
            found.update([f"{start}*{least}" for start, n in shared.items() if n >= least])
    found.update(_SYMBOLS.findall(text))
    found.discard("")
    return found


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression over present features and earlier categories' probabilities."""

    intercept: float
    weights: dict[str, float]
    earlier: tuple[float, ...]

    def probability(self, present: set[str], before: list[float]) -> float:
        total = self.intercept + sum(w * p for w, p in zip(self.earlier, before, strict=True))
        total += sum(self.weights[name] for name in self.weights.keys() & present)
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def telling_features(rows: DataFrame, categories: tuple[str, ...]) -> dict[str, list[str]]:
    """For each category, the features whose presence departs most from chance.

    Ranked by the chi-squared statistic of presence against the label; kept where
    it passes 15 (p about 1e-4), up to FEATURES of them.
    """
    totals = rows.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            hits = [Counter() for _ in categories]
            labels = [batch.column(1 + k).to_pylist() for k in range(len(categories))]
            for row, text in enumerate(batch.column(0)):
                present = text_features(text.as_py())
                seen.update(present)
                for k, hit in enumerate(hits):
                    if labels[k][row]:
                        hit.update(present)
            columns = [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())]
            columns += [pa.array([hit[name] for name in seen], pa.int64()) for hit in hits]
            yield pa.RecordBatch.from_arrays(columns, names=["feature", "seen", *labels_of])

    labels_of = [f"hit_{k}" for k in range(len(categories))]
    schema = ", ".join(["feature string", "seen long", *(f"{name} long" for name in labels_of)])
    counted = (
        rows.select("text", *categories)
        .mapInArrow(count, schema)
        .groupBy("feature")
        .agg(F.sum("seen").alias("seen"), *(F.sum(name).alias(name) for name in labels_of))
        .where("seen >= 3")
    )
    chosen, n = {}, max(totals["n"], 1)
    for name, category in zip(labels_of, categories, strict=True):
        positive = (totals[category] or 0) / n
        expected = F.col("seen") * positive
        spread = F.col("seen") * (positive * (1 - positive) or 1.0) * (1 - F.col("seen") / n)
        chi = F.when(spread > 0, (F.col(name) - expected) ** 2 / spread).otherwise(0.0)
        top = counted.select("feature", chi.alias("chi")).where("chi > 15").orderBy(F.desc("chi"), "feature")
        chosen[category] = [row["feature"] for row in top.limit(FEATURES).collect()]
    return chosen


def _fit(rows: DataFrame, label: str, features: list[str], n_earlier: int) -> LinearModel:
    """One regression on the sparse column x; a label with a single value gives its constant.

    Without any rows nothing is known, and the category is given to no text.
    """
    stats = rows.agg(F.count("*").alias("n"), F.sum(label).alias("hits")).first()
    n, hits = stats["n"], stats["hits"] or 0
    if not n:
        return LinearModel(NEVER, {}, (0.0,) * n_earlier)
    if hits in (0, n):
        odds = np.log((hits + 0.5) / (n - hits + 0.5))
        return LinearModel(float(odds), {}, (0.0,) * n_earlier)
    fitted = LogisticRegression(
        featuresCol="x", labelCol=label, regParam=1e-3, elasticNetParam=0.5, maxIter=40, standardization=False
    ).fit(rows)
    weights = fitted.coefficients.toArray()
    named = {name: float(w) for name, w in zip(features, weights[n_earlier:], strict=True) if w}
    return LinearModel(float(fitted.intercept), named, tuple(map(float, weights[:n_earlier])))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: tuple[str, ...],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[LinearModel]:
    """Fits one model per category, in order, on at most about TRAINING_ROWS labelled documents.

    labels holds the id and a 0/1 column per category; a null label is 0. Labels
    without a document are ignored. Without any labelled document, every category's
    probability is practically 0.
    """
    marks = labels.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), *(F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in categories)
    )
    share = TRAINING_ROWS / max(marks.count(), 1)
    if share < 1:
        marks = marks.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(marks), "id").checkpoint()
    features = telling_features(rows, categories)
    known = sorted(set().union(*features.values()))

    @F.udf("array<int>")
    def present_features(text):
        held = text_features(text)
        return [k for k, name in enumerate(known) if name in held]

    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    current = rows.select("id", fold.alias("fold"), *categories, present_features("text").alias("present"))
    current = current.withColumn("earlier", F.array().cast("array<double>")).checkpoint()
    chain = []
    for position, category in enumerate(categories):
        place = {known.index(name): k for k, name in enumerate(features[category])}
        ready = _vectors(current, place, position)
        ready.cache()
        chain.append(_fit(ready, category, features[category], position))
        if position < len(categories) - 1:
            held_out = [_fit(ready.where(F.col("fold") != k), category, features[category], position) for k in range(FOLDS)]
            current = _with_probability(current, held_out, known).checkpoint()
        ready.unpersist()
    return chain


def _vectors(rows: DataFrame, place: dict[int, int], n_earlier: int) -> DataFrame:
    size = n_earlier + len(place)

    @F.udf(VectorUDT())
    def vector(earlier, present):
        cells = dict(enumerate(earlier)) | {n_earlier + place[k]: 1.0 for k in present if k in place}
        return SparseVector(max(size, 1), cells)

    return rows.withColumn("x", vector("earlier", "present"))


def _with_probability(rows: DataFrame, by_fold: list[LinearModel], known: list[str]) -> DataFrame:
    @F.udf("array<double>")
    def extended(fold, earlier, present):
        return [*earlier, by_fold[fold].probability({known[k] for k in present}, earlier)]

    return rows.withColumn("earlier", extended("fold", "earlier", "present"))


def chain_column(chain: list[LinearModel], text: Column) -> Column:
    """The categories' probabilities for a text column, as an array in chain order."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            present, before = text_features(value.as_py()), []
            for model in chain:
                before.append(model.probability(present, before))
            found.append(before)
        return pa.array(found, pa.list_(pa.float64()))

    return score(text)


def predict_chain(
    docs: DataFrame,
    chain: list[LinearModel],
    categories: tuple[str, ...],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Probability of every category for every document, from its whole text.

    Returns doc_id and p_<category> per category. A null or empty text has no
    features and gets the models' base rates. Rows with a null or repeated id are
    scored like any other; other columns are left out.
    """
    scored = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), chain_column(chain, F.col(text_column)).alias("p")
    )
    return scored.select("doc_id", *(F.get("p", F.lit(k)).alias(f"p_{c}") for k, c in enumerate(categories)))
