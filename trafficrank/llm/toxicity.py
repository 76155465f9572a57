"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

Features are the distinct words and stems, word pairs and pairs with one word skipped of a whole text,
hashed into a fixed number of weights. Features that occur alike in both classes are left out;
each other weight has a learning rate of its own, and the L1 term sets useless ones to exactly
0, so the model that goes to every worker is small and of bounded size. Only texts and labels are read; language, source and ids are no inputs.

The model learns from a bounded sample of labelled documents. Texts without words get the score
of the bias; if nothing is labelled, every score is 0. Labels that are null count as none; a
document labelled twice is toxic if any label says so. Repeated rows get equal scores. Other
columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.words import WordCodes, joined, slices

WEIGHTS = 1 << 20
#: Labelled documents that the model learns from, at most.
SAMPLE = 8_000
PASSES = 5
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.3, 1.0
#: Standard deviations by which a feature's share of toxic documents must differ from that of all
#: documents for the feature to get a weight.
TELLING = 3.0
#: Bytes of a word's beginning that count as its stem, so that its inflected forms are told together.
STEMS = (4, 6)
#: The weight that every text has.
BIAS = 0

_PLAIN = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def features(text: bytes, known: WordCodes) -> np.ndarray:
    """Places of the weights of ``text``, each once; the bias is among them."""
    words = text.translate(_PLAIN).lower().split()
    codes = known.of(words)
    stems = [~known.of([w[:n] for w in words]) + np.uint64(n) for n in STEMS]
    pairs, skips = joined(codes[:-1], codes[1:]), joined(codes[:-2], ~codes[2:])
    places = np.concatenate([codes, *stems, pairs, skips]) % np.uint64(WEIGHTS - 1)
    return np.unique(np.append(places + np.uint64(1), np.uint64(BIAS))).astype(np.int64)


class Ftrl:
    """Per-coordinate FTRL-proximal for logistic loss."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        rate = (BETA + np.sqrt(self.n[at])) / ALPHA + L2
        free = at == BIAS
        return np.where(free | (np.abs(z) > L1), -(z - np.where(free, 0, np.sign(z) * L1)) / rate, 0.0)

    def learn(self, at: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = sigmoid(weights.sum()) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * weights
        self.n[at] = n + gradient**2


def telling(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which features tell the classes apart."""
    counts = np.zeros((2, WEIGHTS))
    for places, label in zip(rows, labels, strict=True):
        counts[label, places] += 1
    total, share = counts.sum(axis=0), labels.mean()
    found = np.abs(counts[1] - total * share) >= TELLING * np.sqrt(total * share * (1 - share) + 1)
    found[BIAS] = True
    return found


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def held_out() -> Column:
    """Documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the weights that aren't 0."""
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out())
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes()
        for part in slices(batches):
            rows = [features(t or b"", known) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("mixed"), part.column("toxic"), pa.array([r.astype("<i4").tobytes() for r in rows], pa.binary())], names=["mixed", "toxic", "places"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for part in slices(batches):
            rows += [np.frombuffer(p, "<i4") for p in part.column("places").to_pylist()]
            labels += part.column("toxic").to_pylist()
        if not rows:
            return
        use, model = telling(rows, np.array(labels)), Ftrl()
        rows = [r[use[r]] for r in rows]
        for _ in range(PASSES):
            for places, label in zip(rows, labels, strict=True):
                model.learn(places, label)
        at = np.flatnonzero(model.z)
        weights = model.weights(at)
        yield pa.RecordBatch.from_arrays([pa.array(at[weights != 0]), pa.array(weights[weights != 0])], names=["place", "weight"])

    # At most a sample of ids: small enough to send to every worker.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id", "text").alias("mixed"), F.col("toxic").cast("int"), F.col("text").cast("binary").alias("text"))
    prepared = rows.mapInArrow(prepare, "mixed long, toxic int, places binary")
    model = prepared.repartition(1).sortWithinPartitions("mixed", "toxic").mapInArrow(fit, "place long, weight double").toPandas()
    return model["place"].to_numpy(np.int64), model["weight"].to_numpy(float)


def toxicity_score(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Callable[[Column], Column]:
    """Learn from the labelled rows of ``docs``; the result turns a column of texts into scores from 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, weights = WordCodes(), np.zeros(WEIGHTS)
        weights[sent.value[0]] = sent.value[1]
        if not len(sent.value[0]):
            weights[BIAS] = -np.inf
        for part in texts:
            yield pd.Series([float(sigmoid(weights[features(t or b"", known)].sum())) for t in part], dtype=float)

    return lambda text: score(text.cast("binary"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(docs, labels)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
