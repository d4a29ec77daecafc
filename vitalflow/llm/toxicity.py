"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Reviewers confirm toxic documents, but nobody certifies the rest as clean.  The
classifier therefore treats every other document as unlabelled and minimises
the non-negative positive-unlabelled risk: with the class prior p, the loss of
unlabelled text as clean minus p times the loss of toxic text as clean estimates
the clean part of the risk.  An estimate below zero only shows that the model fits
the sample too closely, so it counts as zero and gives no further reward.

Features are the words of a text and their beginnings (``STEMS`` letters), so
inflected and compounded forms of an insult count together.  Several linear
models are trained on different parts of the unlabelled text and averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.tables import beside_text, stored

#: Documents of each kind that the classifiers are fitted on, at most.
SAMPLE_DOCS = 6_000
#: Features that enter the models, at most, and the least score of their association with toxic text.
MAX_FEATURES = 500
MIN_ASSOCIATION = 4.5
#: Lengths of the word beginnings used as features.
STEMS = (4, 6)
MODELS = 3
STEPS = 200
#: Weight decay per step and step length of the optimiser.
DECAY = 1e-3
RATE = 0.05
#: Least and greatest class prior.
PRIORS = (0.001, 0.5)

WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Model:
    """Weights by feature; the score of a text is the logistic function of their sum plus ``bias``."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability that ``text`` is toxic."""
        total = self.bias + sum(map(self.weights.__getitem__, features(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def features(text: str) -> set[str]:
    """Distinct words of ``text`` and their beginnings, marked by a final hyphen."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in STEMS))


def _matrix(rows: list[tuple[frozenset[str], int]], number: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of zeros and ones for distinct sets of features, and the share of documents with each."""
    found = np.zeros((len(rows), len(number)))
    for at, (names, _) in enumerate(rows):
        found[at, [number[name] for name in names]] = 1
    counts = np.array([n for _, n in rows], float)
    return found, counts / counts.sum()


def _fit(toxic: tuple, rest: tuple, prior: float) -> tuple[np.ndarray, float]:
    """Linear weights, none below zero, and bias that minimise the non-negative risk, by Adam."""
    rows, share = np.vstack([toxic[0], rest[0]]), np.concatenate([prior * toxic[1], rest[1]])
    known = np.arange(len(rows)) < len(toxic[1])
    theta = np.zeros(rows.shape[1] + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(rows @ theta[:-1] + theta[-1], -30, 30)))
        as_clean = -share * np.log1p(-np.minimum(p, 1 - 1e-9))
        slope = np.where(known, share * (p - 1), 0.0)
        if as_clean[~known].sum() > as_clean[known].sum():
            slope += np.where(known, -share * p, share * p)
        gradient = np.append(slope @ rows + DECAY * theta[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta[:-1], float(theta[-1])


def fit(toxic: list[tuple[frozenset[str], int]], rest: list[tuple[frozenset[str], int, int]], prior: float) -> Model:
    """The averaged classifier, from sets of features with numbers of documents.

    Unlabelled sets also carry their part; each model leaves one part out.
    Without features, or without one kind of document, every score is the prior.
    """
    prior = float(np.clip(prior, *PRIORS))
    number = {name: k for k, name in enumerate(sorted(set().union(*(names for names, *_ in toxic))))}
    if not number or not rest:
        return Model({}, float(np.log(prior / (1 - prior))))
    positive = _matrix(toxic, number)
    parts = [[(names & number.keys(), n) for names, n, part in rest if part != m] or [(names & number.keys(), n) for names, n, _ in rest]
             for m in range(MODELS)]
    fits = [_fit(positive, _matrix(part, number), prior) for part in parts]
    weights = np.mean([w for w, _ in fits], axis=0)
    return Model({name: float(weights[k]) for name, k in number.items()}, float(np.mean([b for _, b in fits])))


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(features(text)) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["toxic"], batch["part"], pa.array(found, pa.list_(pa.string()))],
                                         names=["toxic", "part", "features"])


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit on at most ``sample_docs`` confirmed toxic documents and twice as many unlabelled ones.

    ``labels`` holds ``doc_id`` and ``toxic``; its other rows only tell the class
    prior.  Missing ids, labels and texts are left out.  Rows are chosen by a hash
    of their id, so the same tables give the same model.  Spark finds the features
    that toxic texts have much more often than others; only the sets of these
    reach the driver.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    texts = docs.where("text is not null and doc_id is not null").select("doc_id", "text")
    chosen = known.where("toxic = 1").select("doc_id", F.lit(1).alias("toxic")).orderBy(order).limit(sample_docs).union(
        texts.select("doc_id", F.lit(0)).orderBy(order).limit(2 * sample_docs))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(MODELS)).cast("int").alias("part")
    sample = stored(texts.join(chosen, "doc_id").select("toxic", part, "text").mapInArrow(
        _with_features, "toxic int, part int, features array<string>"), "toxic_features")

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_rest = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_rest:
        return fit([], [], prior)
    counts = sample.select("toxic", F.explode("features").alias("name")).groupBy("name").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("rest"))
    pooled = (F.col("toxic") + F.col("rest") + 1) / (n_toxic + n_rest + 2)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_rest))
    strength = (F.col("toxic") / n_toxic - F.col("rest") / n_rest) / spread
    best = counts.where((F.col("toxic") > 1) & (strength >= MIN_ASSOCIATION)).orderBy(strength.desc(), "name").limit(MAX_FEATURES)
    names = [r.name for r in best.select("name").collect()]
    kept = F.array_sort(F.array_intersect("features", F.array(*map(F.lit, names)).cast("array<string>")))
    rows = sample.groupBy("toxic", "part", kept.alias("names")).count().collect()
    return fit([(frozenset(r.names), r["count"]) for r in rows if r.toxic],
               [(frozenset(r.names), r["count"], r.part) for r in rows if not r.toxic], prior)


def score(df: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``df`` without its text, with ``score`` from 0 to 1; a missing text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    rest = beside_text(df, text_col, "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = pa.array([known.score(t) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["row"], found], names=["row", "score"])

    kind = rest.schema["row"].dataType.simpleString()
    return rest.mapInArrow(run, f"row {kind}, score double").select("row.*", "score")


def drop_toxic(df: DataFrame, model: Model, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``df``, unchanged, whose text scores below ``threshold``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            yield batch.filter(pa.array([known.score(t or "") < threshold for t in batch[text_col].to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)
