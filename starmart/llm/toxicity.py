"""Scores the toxicity of texts with a small convolutional network.

Words become hashed embeddings; filters over one, two and three neighbouring
words are pooled by their maximum over the whole text, so a single insult in
a long text counts in full. All labelled rows train the network: in each round,
every task improves a copy of it on its own rows, and the changes are averaged.
The point from which a text counts as toxic is set
for each language, which is guessed from the text's commonest words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_arrays import NOT_ALPHANUMERIC, slices, text_bytes, words_of
from starmart.llm.tables import saved
from starmart.session import ship_package

BUCKETS = 1 << 17
DEPTH, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Passes over the labelled rows.
ROUNDS = 6
#: Common words that tell the languages apart.
COMMON_WORDS = (
    "the of and to is that with for",
    "le les des et est une dans pour",
    "der die und das ist nicht von mit",
    "el los las que y por con una",
)


def _hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(*text_bytes(texts), NOT_ALPHANUMERIC)
    return words.hashes, words.first


class Languages:
    """Guesses which list of common words a text uses most; 0 also stands for none."""

    def __init__(self) -> None:
        hashes, first = _hash(pa.array(COMMON_WORDS))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.of = np.repeat(np.arange(len(COMMON_WORDS)), np.diff(first))[order]

    def guess(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))[hit]
        counts = np.bincount(rows * len(COMMON_WORDS) + self.of[at[hit]], minlength=(len(first) - 1) * len(COMMON_WORDS))
        return counts.reshape(-1, len(COMMON_WORDS)).argmax(axis=1)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    """Two buckets for each word: words that share one rarely share both."""
    return np.stack([hashes % np.uint64(BUCKETS), BUCKETS + (hashes >> np.uint64(40)) % np.uint64(BUCKETS)], 1).astype(np.int32)


class ToxicityModel:
    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.embeddings = random.normal(0, 0.02, (2 * BUCKETS, DEPTH)).astype(np.float32)
        self.filters = [random.normal(0, 0.2, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = np.float32(-1)
        self.limits = np.zeros(len(COMMON_WORDS))

    def _pooled(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each text, and the vectors of the words."""
        vectors = self.embeddings[words[:, 0]] + self.embeddings[words[:, 1]]
        counts, pooled = np.diff(first), np.zeros((len(first) - 1, len(self.out)), np.float32)
        rows = np.repeat(np.arange(len(counts)), counts)
        for k, w in enumerate(WIDTHS):
            n = len(vectors) - w + 1
            full = np.flatnonzero(counts >= w)
            if not len(full):
                continue
            response = sum(vectors[j: n + j] @ self.filters[k][j] for j in range(w))
            response[rows[:n] != rows[w - 1:]] = -np.inf
            ends = first[full + 1]
            bounds = np.stack([first[full], np.minimum(ends, n)], 1).ravel()
            bounds = bounds[:-1] if bounds[-1] >= n else bounds
            pooled[full, k * FILTERS: (k + 1) * FILTERS] = np.maximum.reduceat(response, bounds)[::2]
        return np.maximum(pooled, 0), vectors

    def logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._pooled(words, first)[0] @ self.out + self.bias

    def start(self, texts_with: np.ndarray, texts: np.ndarray) -> None:
        """Let the first coordinate of each bucket be the evidence of its words
        themselves, from the number of texts of each class with it and in all."""
        shares = (texts_with + 5) / (texts[:, None] + 10)
        self.embeddings[:, 0] = np.log(shares[1]) - np.log(shares[0])
        for f in self.filters:
            f[:, 0, 0] = 0.5 / len(f)

    def weights(self) -> np.ndarray:
        """All weights in rows of ``DEPTH``, those of the buckets first."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.out, [self.bias]])
        return np.concatenate([self.embeddings, np.resize(rest, (-(-len(rest) // DEPTH), DEPTH))]).astype(np.float32)

    def set_weights(self, weights: np.ndarray) -> None:
        self.embeddings, rest = weights[:2 * BUCKETS].copy(), weights[2 * BUCKETS:].ravel()
        for k, f in enumerate(self.filters):
            self.filters[k], rest = rest[:f.size].reshape(f.shape).copy(), rest[f.size:]
        self.out, self.bias = rest[:len(self.out)].copy(), np.float32(rest[len(self.out)])

    def step_sizes(self) -> list[np.ndarray]:
        """Sums of squared gradients, as they are before the first step."""
        return [np.full_like(x, 1e-2) for x in (self.embeddings, *self.filters, self.out, np.zeros(1))]

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, sums: list[np.ndarray], rate: float = 0.05) -> None:
        """Train once on the word buckets of each text by adaptive gradient steps."""
        def move(x: np.ndarray, total: np.ndarray, at, gradient: np.ndarray) -> None:
            total[at] += gradient**2
            x[at] -= rate * gradient / np.sqrt(total[at])

        for i in np.random.default_rng(1).permutation(len(texts)):
            words = texts[i]
            vectors = self.embeddings[words[:, 0]] + self.embeddings[words[:, 1]]
            best, values = [], np.zeros(len(self.out), np.float32)
            for k, w in enumerate(WIDTHS):
                n = len(vectors) - w + 1
                if n < 1:
                    best.append(None)
                    continue
                response = sum(vectors[j: n + j] @ self.filters[k][j] for j in range(w))
                best.append(response.argmax(axis=0))
                values[k * FILTERS: (k + 1) * FILTERS] = np.maximum(response.max(axis=0), 0)
            error = 1 / (1 + np.exp(-(values @ self.out + self.bias))) - labels[i]
            back = error * self.out * (values > 0)
            for k, w in enumerate(WIDTHS):
                if best[k] is None:
                    continue
                g = back[k * FILTERS: (k + 1) * FILTERS]
                for j in range(w):
                    at = best[k] + j
                    to_words = g[:, None] * self.filters[k][j].T
                    move(self.filters[k], sums[k + 1], j, (g[:, None] * vectors[at]).T)
                    for column in (0, 1):
                        move(self.embeddings, sums[0], words[at, column], to_words)
            move(self.out, sums[-2], slice(None), error * values)
            sums[-1] += error**2
            self.bias -= np.float32(rate * error / np.sqrt(sums[-1][0]))

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, languages: np.ndarray, texts: np.ndarray,
                  clean_share: float = 0.9) -> None:
        """Set each language's limit where the fewest texts are misjudged, the
        classes weighted by their usual shares. ``texts`` counts the texts of each entry."""
        def limit(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> float:
            order = np.argsort(x, kind="stable")
            x, toxic, clean = x[order], (y * n)[order], ((1 - y) * n)[order]
            missed = np.concatenate([[0], np.cumsum(toxic)]) / max(1, toxic.sum()) * (1 - clean_share)
            blamed = np.concatenate([[0], np.cumsum(clean)])
            cost = missed + (blamed[-1] - blamed) / max(1, blamed[-1]) * clean_share
            best = np.flatnonzero(cost <= cost.min() + 1e-12)
            edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
            return float(edges[best[len(best) // 2]])

        if not len(labels):
            return
        common = limit(logits, labels, texts)
        for k in range(len(self.limits)):
            own = languages == k
            enough = min((labels * texts)[own].sum(), ((1 - labels) * texts)[own].sum()) >= 20
            self.limits[k] = limit(logits[own], labels[own], texts[own]) if enough else common


def _texts(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Word buckets and label of each text."""
    return [_buckets(np.asarray(x.values).view(np.uint64)) for x in batch.column("words")], batch.column("label").to_numpy()


def _count_evidence(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts of each class with each bucket, and in all."""
    everything = 2 * BUCKETS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, everything + 1), np.int64)
        for batch in batches:
            for words, label in zip(*_texts(batch)):
                counts[label, np.unique(words)] += 1
                counts[label, everything] += 1
        labels, buckets = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array(buckets), pa.array(counts[labels, buckets])], names=["label", "bucket", "n"])

    # The number of buckets is fixed.
    found = rows.mapInArrow(run, "label bigint, bucket bigint, n bigint").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, everything + 1))
    counts[found.column("label").to_numpy(), found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts[:, :everything], counts[:, everything]


def _train_once(rows: DataFrame, model: ToxicityModel, rate: float) -> None:
    """Improve a copy of the model in each task, and add the mean change of each
    row of weights over the tasks that changed it."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    columns = [f"d{k}" for k in range(DEPTH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, before = ToxicityModel(), shared.value.weights()
        own.set_weights(before)
        sums = own.step_sizes()
        for batch in batches:
            own.fit(*_texts(batch), sums, rate)
        change = own.weights() - before
        at = np.flatnonzero(change.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(change[at, k]) for k in range(DEPTH))], names=["at", *columns])

    changes = rows.mapInArrow(run, "at bigint, " + ", ".join(f"{c} float" for c in columns)).groupBy("at").agg(
        *(F.avg(c).alias(c) for c in columns)).toArrow()
    weights = model.weights()
    weights[changes.column("at").to_numpy()] += np.stack([changes.column(c).to_numpy() for c in columns], 1).astype(np.float32)
    model.set_weights(weights)
    shared.unpersist()


def _set_limits(rows: DataFrame, model: ToxicityModel) -> None:
    """Calibrate the model on these rows, counted by language, label and logit to three decimals."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = Languages()
        for batch in batches:
            words = [np.asarray(x.values).view(np.uint64) for x in batch.column("words")]
            if words:
                hashes, first = np.concatenate(words), np.concatenate([[0], np.cumsum([len(w) for w in words])])
                logits = np.round(shared.value.logits(_buckets(hashes), first).astype(np.float64), 3)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(languages.guess(hashes, first)), batch.column("label"), pa.array(logits)], names=["language", "label", "logit"])

    found = rows.mapInArrow(run, "language bigint, label int, logit double").groupBy("language", "label", "logit").count().orderBy(
        "language", "label", "logit").toArrow()
    model.calibrate(*(found.column(c).to_numpy() for c in ("logit", "label", "language", "count")))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit a model to all labelled rows; docs has id and text, labels has id and the label.

    Four fifths of the rows train the network, the rest sets the limits. Ids and
    labels that are NULL are left out; an id that is labelled twice counts with
    its lower label. Without labelled rows, the model calls nothing toxic.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first = _hash(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.ListArray.from_arrays(
                pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))], names=["id", "label", "words"])

    ship_package(docs.sparkSession)
    known = labels.where(F.col("id").isNotNull() & F.col(label).isin(0, 1)).groupBy("id").agg(F.min(label).cast("int").alias("label"))
    rows = saved(docs.join(known, "id").select(F.col("id").cast("bigint").alias("id"), "label", "text").mapInArrow(
        run, "id bigint, label int, words array<bigint>"), "labelled-words")
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model, training = ToxicityModel(), rows.where(~held)
    texts_with, texts = _count_evidence(training)
    if not texts.sum():
        model.limits[:] = np.inf
        return model
    model.start(texts_with, texts)
    for k in range(ROUNDS):
        _train_once(training, model, 0.05 / (1 + k) ** 0.5)
    _set_limits(rows.where(held), model)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and score, from 0 to 1, of every document; 0.5 and more means toxic.

    Texts are read whole. NULL, empty and wordless texts get the score of a
    text without evidence. Ids may be NULL or repeated. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, model = Languages(), shared.value
        for batch in slices(batches, "text"):
            hashes, first = _hash(batch.column("text"))
            logits = model.logits(_buckets(hashes), first) - model.limits[languages.guess(hashes, first)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(logits, -60, 60))), pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, score double").withColumnRenamed("id", id_col)
