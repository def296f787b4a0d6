"""A word-pair language model: Kneser-Ney smoothing over counts made by Spark.

Counts are kept in sorted arrays of hashes, cut into files by hash range. The
scoring tasks map the files into memory and read only the pages they touch,
so the model may be larger than a worker's memory. It grows with the corpus:
no count is left out.

A word's code is a hash of 32 bits, and a pair has 64. Among many millions
of different words a few share a code; their pairs are then counted together.
Plain word counts use 64 bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved
from starmart.llm.text_arrays import WHITE_SPACE, mix, slices, text_bytes, words_of
from starmart.llm.token_files import open_store
from starmart.session import scratch_path, ship_package

#: Stand for the border of a text: before its first word and after its last.
_START, _END = np.uint64(0x9D39247E33776D41), np.uint64(0x2AF7398005AAA5C7)
#: Pairs that a task gathers before it hands on their counts.
_GATHERED = 6_000_000
_HALF = np.uint64(32)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's hash, that of the token before it, and the texts' offsets.
    A text's tokens are its words and one end."""
    words = words_of(*text_bytes(texts), WHITE_SPACE)
    offsets = words.first + np.arange(len(words.first))
    tokens = np.insert(words.hashes, words.first[1:], _END)
    before = np.concatenate([[_START], tokens[:-1]])
    before[offsets[:-1]] = _START
    return tokens, before, offsets


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Evenly spread codes of pairs; ``_unmixed`` gives the two words back."""
    return mix((before >> _HALF) << _HALF | (tokens >> _HALF))


def _unmixed(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 2**64))
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 2**64))
    return x ^ (x >> np.uint64(33))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[heads], np.add.reduceat(counts, heads)


def _counted(docs: DataFrame, pairs: bool, files: int) -> DataFrame:
    """slot, key and n: how often each pair or token occurs, in files' worth of key ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            keys, counts = _summed(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))
            slots = ((keys >> _HALF) * np.uint64(files)) >> _HALF
            return pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
                                              names=["slot", "key", "n"])

        for batch in slices(batches, "text"):
            tokens, before, _ = _tokens(batch.column("text"))
            keys = _pairs(before, tokens) if pairs else tokens
            held.append(_summed(keys, np.ones(len(keys), np.int64)))
            size += len(held[-1][0])
            if size >= _GATHERED:
                yield rows()
                held, size = [], 0
        if held:
            yield rows()

    return docs.select("text").mapInArrow(run, "slot int, key bigint, n bigint").repartition("slot").groupBy(
        "slot", "key").agg(F.sum("n").alias("n"))


class _Gathered:
    """Rows of one slot after the other, as unsigned keys in ascending order."""

    def __init__(self, batches: Iterator[pa.RecordBatch]) -> None:
        self.batches = batches

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        slot, held = None, []
        for batch in self.batches:
            slots = batch.column("slot").to_numpy()
            cuts = [0, *(np.flatnonzero(slots[1:] != slots[:-1]) + 1).tolist(), len(slots)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a:
                    if held and slots[a] != slot:
                        yield self._sorted(slot, held)
                        held = []
                    slot = slots[a]
                    held.append([batch.column(i).to_numpy()[a:b] for i in range(1, batch.num_columns)])
        if held:
            yield self._sorted(slot, held)

    @staticmethod
    def _sorted(slot: int, held: list) -> tuple[int, np.ndarray, list[np.ndarray]]:
        keys, *values = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(keys.view(np.uint64))
        return int(slot), keys.view(np.uint64)[order], [v[order] for v in values]


def _write(folder: str, *arrays: np.ndarray) -> str:
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    for i, x in enumerate(arrays):
        with store.open_output_stream(f"{path}/{name}.{i}") as out:
            out.write(np.ascontiguousarray(x).data)
    return f"{folder}/{name}"


def _map(path: str, *kinds: type) -> list[np.ndarray]:
    folder, _, name = path.rpartition("/")
    store, local = open_store(folder)
    if not isinstance(store, fs.LocalFileSystem):
        raise ValueError("the model's folder must be mounted on every executor")
    return [np.memmap(f"{local}/{name}.{i}", kind, "r") for i, kind in enumerate(kinds)]


def _discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and of 3 and more."""
    if not (ones and twos and threes and fours):
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = ones / (ones + 2 * twos)
    found = [0.0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


@dataclass
class LanguageModel:
    """Where the arrays lie, by slot, and the few numbers that hold for all words."""

    files: int
    pairs: dict[int, str] = field(default_factory=dict)
    words: dict[int, str] = field(default_factory=dict)
    contexts: dict[int, str] = field(default_factory=dict)
    taken: np.ndarray = field(default_factory=lambda: np.zeros(4))
    unknown: float = 1.0
    tokens: int = 0
    distinct: int = 0


def _files_of(rows: DataFrame, folder: str, kinds: tuple[type, ...]) -> dict[int, str]:
    """Write rows of (slot, key, values) as sorted arrays; the path of each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, keys, values in _Gathered(batches):
            path = _write(folder, keys, *(v.astype(k) for v, k in zip(values, kinds)))
            yield pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([path])], names=["slot", "path"])

    return dict(saved(rows.sortWithinPartitions("slot").mapInArrow(run, "slot int, path string"), "model-files").collect())


def train_language_model(docs: DataFrame, text_col: str = "text", files: int | None = None) -> LanguageModel:
    """Count all texts and write the model to the session's shared folder.

    A-Z count as a-z, words are runs of anything but white space, and NULL or
    empty texts have only their end. ``files`` is the number of hash ranges,
    four for each shuffle partition unless given.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(text_col).alias("text"))
    files = files or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_path(spark, "language-model")
    model = LanguageModel(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each slot's pairs; hand on what they add to their words' totals."""
        for slot, keys, (counts,) in _Gathered(batches):
            many = np.flatnonzero(counts >= 255)
            path = _write(folder, keys, np.minimum(counts, 255).astype(np.uint8), many.astype(np.int64), counts[many].astype(np.int64))
            both = _unmixed(keys)
            left, right = both >> _HALF, both & np.uint64(0xFFFFFFFF)
            order = np.argsort(left)
            left, own = left[order], counts[order]
            heads = np.flatnonzero(np.concatenate([[True], left[1:] != left[:-1]]))
            sums = [np.add.reduceat(x.astype(np.int64), heads) for x in (own, own == 1, own == 2, own > 2)]
            words, followed = np.unique(right, return_counts=True)
            none_l, none_r = np.zeros(len(heads), np.int64), np.zeros(len(words), np.int64)
            columns = [np.concatenate([left[heads], words]).astype(np.int64),
                       *(np.concatenate([s, none_r]) for s in sums), np.concatenate([none_l, followed])]
            n = len(columns[0])
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(n, pa.string())], names=names)
            tally = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), *(pa.array([x]) for x in (*tally, 0)),
                                              pa.array([f"{slot} {path}"])], names=names)

    names = ["code", "total", "ones", "twos", "more", "before", "file"]
    parts = _counted(docs, True, files).sortWithinPartitions("slot").mapInArrow(
        run, "code bigint, total bigint, ones bigint, twos bigint, more bigint, before bigint, file string")
    stats = saved(parts.groupBy("code").agg(*(F.sum(c).alias(c) for c in names[1:6]), F.collect_list("file").alias("files")), "word-totals")
    # The row without a code lists the files and how many pairs occur one to four times.
    listed = stats.where("code is null").first()
    if listed is None:
        return model
    model.pairs = {int(slot): path for slot, path in (f.split(" ", 1) for f in listed["files"])}
    model.taken = _discounts(*(listed[c] for c in names[1:5]))
    words = stats.where("code is not null")
    n = words.agg(F.sum("before").alias("all"), F.count_if(F.col("before") > 0).alias("distinct"), *(
        F.count_if(F.col("before") == k).alias(f"n{k}") for k in (1, 2, 3, 4)), F.count_if(F.col("before") > 2).alias("more")).first()
    low = _discounts(n["n1"], n["n2"], n["n3"], n["n4"])
    model.unknown = float(low[1] * n["n1"] + low[2] * n["n2"] + low[3] * n["more"]) / n["all"] / (n["distinct"] + 1)
    own = F.when(F.col("before") == 0, 0.0).otherwise(F.col("before") - F.when(F.col("before") == 1, low[1]).when(
        F.col("before") == 2, low[2]).otherwise(low[3])) / n["all"] + model.unknown
    rest = (F.col("ones") * model.taken[1] + F.col("twos") * model.taken[2] + F.col("more") * model.taken[3]) / F.col("total")
    code = F.shiftleft("code", 32)
    slot = F.expr(f"cast((code * {files}) div 4294967296 as int)")
    model.contexts = _files_of(words.select(
        slot.alias("slot"), code.alias("key"), F.col("total").cast("double").alias("total"),
        F.when(F.col("total") > 0, rest).otherwise(1.0).alias("rest"), own.alias("own")).repartition("slot"), folder, (np.float64, np.float32, np.float32))

    counted = saved(_counted(docs, False, files), "word-counts")
    model.tokens, model.distinct = counted.agg(F.sum("n"), F.count("*")).first()
    model.words = _files_of(counted.repartition("slot"), folder, (np.int64,))
    return model


class _Lookup:
    """Finds keys in a model's sorted arrays."""

    def __init__(self, files: int, paths: dict[int, str], *kinds: type) -> None:
        self.files, self.arrays = files, {slot: _map(path, np.uint64, *kinds) for slot, path in paths.items()}

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each slot: which keys were found, where, and the slot's arrays."""
        order = np.argsort(keys)
        keys = keys[order]
        slots = ((keys >> _HALF) * np.uint64(self.files)) >> _HALF
        bounds = np.searchsorted(slots, np.arange(self.files + 1, dtype=np.uint64))
        for slot in np.flatnonzero(np.diff(bounds)).tolist():
            if slot in self.arrays:
                own, (known, *values) = slice(bounds[slot], bounds[slot + 1]), self.arrays[slot]
                at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                hit = known[at] == keys[own]
                yield order[own][hit], at[hit], values


class Scorer:
    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.pairs = _Lookup(model.files, model.pairs, np.uint8)
        self.many = {}
        self.contexts = _Lookup(model.files, model.contexts, np.float64, np.float32, np.float32)
        self.words = _Lookup(model.files, model.words, np.int64)
        for slot, path in model.pairs.items():
            store, local = open_store(path.rpartition("/")[0])
            name = f"{local}/{path.rpartition('/')[2]}"
            self.many[id(self.pairs.arrays[slot][1])] = (np.fromfile(f"{name}.2", np.int64), np.fromfile(f"{name}.3", np.int64))

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        tokens, before, offsets = _tokens(texts)
        model, n = self.model, len(tokens)
        total, rest, own = np.ones(n), np.ones(n), np.full(n, model.unknown)
        distinct, of = np.unique(np.concatenate([tokens, before]) >> _HALF, return_inverse=True)
        found = np.array([[1.0], [1.0], [model.unknown]]).repeat(len(distinct), 1)
        for rows, at, values in self.contexts.find(distinct << _HALF):
            for k, v in enumerate(values):
                found[k, rows] = v[at]
        own, (total, rest) = found[2, of[:n]], found[:2, of[n:]]
        counts = np.zeros(n)
        for rows, at, (few,) in self.pairs.find(_pairs(before, tokens)):
            counts[rows] = few[at]
            places, exact = self.many[id(few)]
            large = np.flatnonzero(counts[rows] == 255)
            counts[rows[large]] = exact[np.searchsorted(places, at[large])]
        taken = model.taken[np.minimum(counts, 3).astype(np.int64)]
        chance = np.where(counts > 0, (counts - taken) / np.maximum(total, 1), 0) + rest * own
        plain = np.zeros(n)
        for rows, at, (seen,) in self.words.find(tokens):
            plain[rows] = seen[at]
        base = np.log10((plain + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
        return {"n_tokens": np.diff(offsets), "n_known": np.add.reduceat((plain > 0).astype(np.int64), offsets[:-1]),
                "base_score": np.add.reduceat(base, offsets[:-1]), "score": np.add.reduceat(np.log10(chance), offsets[:-1])}


_SCORERS: dict[str, Scorer] = {}


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, n_tokens, n_known, base_score, score and perplexity of every text.

    Tokens are the words and one end. base_score is the log10 probability by
    single words with 0.1 added to each count, score that of the model. NULL
    and empty texts consist of their end. Ids may be NULL or repeated. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, name = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[name] = Scorer(shared.value)
        for batch in slices(batches, "text"):
            found = _SCORERS[name].score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.values())], names=["id", *found])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, n_tokens bigint, n_known bigint, base_score double, score double").withColumnRenamed(
        "id", id_col).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
