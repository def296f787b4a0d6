"""Keeps documents of good quality: fixed rules and a trained classifier.

The classifier is a logistic regression over hashed word and character
n-grams, weighted by their share in the text. A word that repeats the one
before it counts as a repetition, whatever the word is. It is trained on a
bounded sample of labelled rows, and its output is fitted to the true rate of
good rows, so that a threshold on it is a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.labelled_rows import labelled_sample
from starmart.llm.text_arrays import WHITE_SPACE, mix, slices, text_bytes, words_of
from starmart.session import ship_package

FEATURES = 1 << 18
#: Labelled rows of each class used for training and calibration, at most.
SAMPLE_ROWS = 2000
#: Documents less likely to be good than this are rejected.
LEAST_PROBABILITY = 0.5
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _totals(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marks within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def text_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    data, offsets = text_bytes(texts)
    words = words_of(data, offsets, WHITE_SPACE, lower=False)
    first_bytes = ((data & 0xC0) != 0x80) & ~WHITE_SPACE[data]
    repeated = np.zeros(len(words.hashes), bool)
    n = len(words.hashes) - 2
    if n > 0:
        rows, h = words.rows(), words.hashes
        full = np.flatnonzero(rows[:n] == rows[2:])
        grams = mix((h[full] * _REPEAT + h[full + 1]) * _REPEAT + h[full + 2] + mix(rows[full].astype(np.uint64)))
        _, at, counts = np.unique(grams, return_inverse=True, return_counts=True)
        twice = full[counts[at] > 1]
        for k in range(3):
            repeated[twice + k] = True
    lines = []
    for text in texts.to_pylist():
        filled = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        lines.append(len(filled) - len(set(filled)))
    return {"n_words": words.counts, "word_chars": _totals(first_bytes, offsets), "n_symbols": _totals(_SYMBOL[data], offsets),
            "n_dup_lines": np.array(lines), "n_repeat_words": _totals(repeated, words.first)}


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and runs of three bytes: hashed features in a row, and
    the offset of each text."""
    data, offsets = text_bytes(texts)
    words = words_of(data, offsets, WHITE_SPACE, lower=False)
    h, rows = words.hashes.copy(), words.rows()
    if len(h):
        same = np.concatenate([[False], (h[1:] == h[:-1]) & (rows[1:] == rows[:-1])])
        h[same] = _REPEAT
    shift = np.uint64(46)
    yield (h >> shift).astype(np.int32), words.first
    pairs = mix(h[:-1] * _REPEAT + h[1:]) >> shift
    inside = rows[1:] == rows[:-1]
    yield pairs[inside].astype(np.int32), np.searchsorted(rows[:-1][inside], np.arange(len(texts) + 1))
    n = max(0, len(data) - 2)
    codes = data[:n].astype(np.uint32) | data[1: n + 1].astype(np.uint32) << np.uint32(8) | data[2: n + 2].astype(np.uint32) << np.uint32(16)
    # Runs over the border of two texts are left out of both.
    ends = np.maximum(offsets[1:] - 2, offsets[:-1])
    keep = np.ones(n, bool)
    for end, border in zip(ends.tolist(), offsets[1:].tolist()):
        keep[end:border] = False
    sizes = ends - offsets[:-1]
    yield ((codes[keep] * np.uint32(2654435761)) >> np.uint32(14)).astype(np.int32), np.concatenate([[0], np.cumsum(sizes)])


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for k, (features, offsets) in enumerate(text_features(texts)):
            sums = np.diff(np.concatenate([[0.0], np.cumsum(self.weights[k][features], dtype=np.float64)])[offsets])
            total += sums / np.maximum(np.diff(offsets), 1)
        return total

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(texts) + self.shift, -60, 60)))


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 12, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Logistic regression by adaptive gradient steps; rows hold features and shares."""
    weights, total = np.zeros(3 * FEATURES, np.float32), np.full(3 * FEATURES, 1e-6, np.float32)
    bias, bias_total, random = 0.0, 1.0, np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            at, share = rows[i]
            error = 1 / (1 + np.exp(-np.clip(weights[at] @ share + bias, -60, 60))) - labels[i]
            gradient = error * share
            total[at] += gradient**2
            weights[at] -= rate * gradient / np.sqrt(total[at])
            bias_total += error**2
            bias -= rate * error / np.sqrt(bias_total)
    return weights, bias


def _calibrate(logits: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn logits into probabilities, by Newton steps."""
    x, theta = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
    # A little doubt about every label keeps the slope finite.
    target = np.where(labels == 1, 0.99, 0.01)

    def loss(t: np.ndarray) -> float:
        z = x @ t
        return float(importance @ (np.logaddexp(0, z) - target * z) + 5e-4 * ((t - [1, 0]) ** 2).sum())

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3
        step = np.linalg.solve(curve, x.T @ (importance * (p - target)) + 1e-3 * (theta - [1, 0]))
        while loss(theta - step) > loss(theta) and np.abs(step).max() > 1e-9:
            step = step / 2
        theta = theta - step
    return float(max(theta[0], 0.05)), float(theta[1])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows_per_class: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model to labelled rows; docs has id and text, labels has id and the label.

    Three quarters of the sample train the weights, the rest sets the
    probabilities. Without rows of both classes, every text is taken as good.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [[] for _ in range(batch.num_rows)]
            for k, (features, offsets) in enumerate(text_features(batch.column("text"))):
                for i in range(batch.num_rows):
                    ids, counts = np.unique(features[offsets[i]: offsets[i + 1]], return_counts=True)
                    found[i].append((ids + k * FEATURES, counts / max(1, counts.sum())))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("label"),
                pa.array([np.concatenate([x for x, _ in f]).astype(np.int32) for f in found], pa.list_(pa.int32())),
                pa.array([np.concatenate([x for _, x in f]).astype(np.float32) for f in found], pa.list_(pa.float32()))],
                names=["id", "label", "features", "shares"])

    ship_package(docs.sparkSession)
    sizes = {r["label"]: r["n"] for r in labels.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(
        F.count("*").alias("n")).collect()}
    table = labelled_sample(docs, labels, label, rows_per_class).withColumn("label", F.col("label").cast("int")).mapInArrow(
        run, "id bigint, label int, features array<int>, shares array<float>").toArrow().sort_by("id")
    known = table.column("label").to_numpy()
    held = np.arange(len(known)) % 4 == 0
    if min((np.bincount(part, minlength=2).min() for part in (known[held], known[~held])), default=0) == 0:
        return QualityModel(np.zeros((3, FEATURES), np.float32), bias=60.0)
    rows = [(np.asarray(a.values), np.asarray(b.values)) for a, b in zip(table.column("features"), table.column("shares"))]
    weights, bias = _fit([r for r, h in zip(rows, held) if not h], known[~held])
    logits = np.array([weights[a] @ b + bias for (a, b), h in zip(rows, held) if h], np.float64)
    share = np.bincount(known[held], minlength=2)
    importance = np.array([sizes[0] / share[0], sizes[1] / share[1]]) / (sizes[0] + sizes[1]) * len(logits)
    slope, shift = _calibrate(logits, known[held], importance[known[held]])
    return QualityModel(weights.reshape(3, FEATURES), bias, slope, shift)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VERDICT = ", ".join(f"{m} bigint" for m in MEASURES) + ", probability double, base_failed boolean, kept boolean"


def _judge(texts: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    """The columns of ``_VERDICT`` for each text."""
    found = {m: x.astype(np.int64) for m, x in text_measures(texts).items()}
    failed = (found["n_words"] < LEAST_WORDS) | (found["n_repeat_words"] * 100 > found["n_words"] * MOST_REPEATED)
    chance = model.probabilities(texts)
    return found | {"probability": chance, "base_failed": failed, "kept": ~failed & (chance >= LEAST_PROBABILITY)}


def judge_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, five measures, base_failed, probability of being good, and kept.

    Words are runs of anything but white space. A document fails the base rules
    with fewer than 50 words, or when over half of its words lie in runs of
    three words that occur twice. It is kept if it passes them and the model
    finds it good with the least probability. NULL and empty texts have no
    words and fail. Ids may be NULL or repeated. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _judge(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.values())], names=["id", *found])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id bigint, {_VERDICT}").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that ``judge_quality`` keeps.

    Each row is judged where it lies, so ids don't matter and nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            yield batch.filter(pa.array(_judge(batch.column(text_col), shared.value)["kept"]))

    return docs.mapInArrow(run, docs.schema)
