"""Reproducible random segmentations of texts into SentencePiece pieces.

All ways to cut a word into pieces form a lattice. A forward pass sums the
weights of the paths to each position; a backward pass then draws one path
with probability in proportion to its weight. The draws depend on the row's
key, the word's place and a seed only, so a rerun gives the same pieces.
Decoding any of these segmentations gives the exact text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_arrays import mix, release_memory, slices
from starmart.session import ship_package

_SPACE = 0x2581
#: A space mark that a text holds itself matches no piece and goes through bytes.
_LITERAL = 0x7FFFFFFF
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Codes from here on stand for a character to be written as bytes.
_BYTES = 1 << 24


#: A worker keeps the lattices of words seen before, up to so many pieces.
_CACHED_EDGES = 5_000_000
#: Bytes of text whose pieces are drawn at once.
_TEXT_AT_ONCE = 1 << 20
#: New words whose lattices are built at once.
_LEARNED = 20_000
#: Longer words are cut into units where no piece crosses.
_LONG_WORD = 64


class _Rows:
    """Columns that grow in place."""

    def __init__(self, **kinds: type) -> None:
        self.size, self.columns = 0, {name: np.empty(1024, kind) for name, kind in kinds.items()}

    def add(self, **values: np.ndarray) -> None:
        for name, new in values.items():
            column, need = self.columns[name], self.size + len(new)
            if need > len(column):
                column = self.columns[name] = np.concatenate([column[:self.size], np.empty(need * 3 // 2 - self.size, column.dtype)])
            column[self.size: need] = new
        self.size = need

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name][:self.size]


def piece_texts(sp) -> list[bytes]:
    """What each piece of a loaded model stands for; control pieces stand for nothing."""
    return [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else
            b"" if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) else sp.id_to_piece(i).replace("▁", " ").encode()
            for i in range(sp.get_piece_size())]


class PieceSampler:
    def __init__(self, model: bytes, sharpness: float = 1.0) -> None:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.byte_ids = np.zeros(256, np.int64)
        hashes, ids, scores, lengths, beginnings = [], [], [], [], []
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                if "▁" in piece[1:]:
                    continue  # runs of spaces are cut one by one
                h = np.uint64(0)
                with np.errstate(over="ignore"):
                    for c in piece:
                        h = h * _BASE + np.uint64(ord(c) + 1)
                        beginnings.append(h)
                hashes.append(h)
                ids.append(i)
                scores.append(sp.get_score(i))
                lengths.append(len(piece))
        if not self.byte_ids.any():
            raise ValueError("the model needs byte pieces, so that every text can be restored")
        self.longest = max(lengths)
        hashes, scores = mix(np.array(hashes, np.uint64)), np.array(scores)
        if (scores == np.round(scores)).all():
            # A BPE model has merge ranks for scores; a piece of rank r weighs 1 / (r + 2).
            scores = -np.log(np.minimum(-scores, size) + 2)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.weights = hashes[order], np.array(ids)[order], sharpness * scores[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True
        self.begun = np.zeros(1 << 20, bool)
        self.begun[mix(np.array(beginnings, np.uint64)) >> np.uint64(44)] = True
        self.rare = float(self.weights.min())
        self._forget()

    def _edges(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, piece and weight of every piece that fits somewhere."""
        at, h = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        found, single = [], np.zeros(len(codes), bool)
        for length in range(1, self.longest + 1):
            live = left[at] >= length
            at = at[live]
            h = h[live] * _BASE + (codes[at + length - 1] + np.uint64(1))
            mixed = mix(h)
            # Go on only where some piece begins like this.
            live = self.begun[mixed >> np.uint64(44)]
            at, h, mixed = at[live], h[live], mixed[live]
            likely = np.flatnonzero(self.maybe[mixed >> np.uint64(44)])
            slot = np.minimum(np.searchsorted(self.hashes, mixed[likely]), len(self.hashes) - 1)
            hit = self.hashes[slot] == mixed[likely]
            start, slot = at[likely[hit]], slot[hit]
            if length == 1:
                single[start] = True
            found.append((start, np.full(len(start), length), self.ids[slot], self.weights[slot]))
        alone = np.flatnonzero(~single)
        # A character without a piece of its own can always be written as bytes.
        found.append((alone, np.ones(len(alone), np.int64), np.full(len(alone), -1), np.full(len(alone), self.rare)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _forget(self) -> None:
        """Start the table of lattices anew."""
        self.number: dict[str, int] = {}
        self.words, self.units = _Rows(unit=np.int32, units=np.int32), _Rows(first=np.int32, last=np.int32)
        self.nodes, self.edges = _Rows(edge=np.int32), _Rows(source=np.int32, piece=np.int32, upto=np.float32)

    def _learn(self, fresh: list[str]) -> None:
        """Add the lattices of new words.

        A word of n characters has n + 1 nodes. Each node lists the pieces that
        end there, with the running share of the weight of all paths so far.
        All paths of a long word meet at the nodes that no piece crosses, so the
        units between them are summed and drawn side by side.
        """
        for w in fresh:
            self.number[w] = len(self.number)
        raw = np.frombuffer("".join("▁" + w for w in fresh).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, fresh), np.int64, len(fresh)) + 1
        begins = np.cumsum(sizes) - sizes
        codes = np.where(raw == _SPACE, _LITERAL, raw)
        codes[begins] = _SPACE
        word = np.repeat(np.arange(len(sizes)), sizes)
        start, length, piece, weight = self._edges(codes.astype(np.uint64), (begins + sizes)[word] - np.arange(len(raw)))
        piece = np.where(piece < 0, _BYTES + raw[start], piece)
        source = start + word[start]
        target = source + length
        size = len(raw) + len(sizes)
        crossed = np.cumsum(np.bincount(source + 1, minlength=size + 1) - np.bincount(target, minlength=size + 1))[:size] > 0
        first = begins + np.arange(len(sizes))
        meets = ~crossed & np.repeat(sizes > _LONG_WORD, sizes + 1)
        meets[first] = True
        meets[first + sizes] = False
        units = np.flatnonzero(meets)
        depth = target - units[np.searchsorted(units, source, "right") - 1]
        # Stable, so that a word's pieces have the same order in every batch.
        order = np.argsort(depth * size + target, kind="stable")
        source, target, piece, weight, depth = source[order], target[order], piece[order], weight[order], depth[order]
        reach, share, edge = np.zeros(size), np.empty(len(source)), np.zeros(size, np.int64)
        bounds = np.flatnonzero(np.concatenate([[True], depth[1:] != depth[:-1], [True]]))
        for a, b in zip(bounds[:-1], bounds[1:]):
            x, node = reach[source[a:b]] + weight[a:b], target[a:b]
            heads = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
            count = np.diff(np.append(heads, b - a))
            top = np.maximum.reduceat(x, heads)
            x = np.exp(x - np.repeat(top, count))
            total = np.add.reduceat(x, heads)
            reach[node[heads]] = np.where(meets[node[heads]], 0, top + np.log(total))
            share[a:b] = x / np.repeat(total, count)
            edge[node[heads]] = a + heads
        heads = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
        running = np.cumsum(share)
        # Rounded, since the sum of other words' shares leaves a trace in the last digits.
        upto = np.round(running - np.repeat((running - share)[heads], np.diff(np.append(heads, len(target)))), 5)
        upto[np.append(heads[1:], len(target)) - 1] = 2.0
        of_word = np.searchsorted(first, units, "right") - 1
        last = np.append(units[1:], size)
        last = np.minimum(last, (first + sizes)[of_word])
        count = np.bincount(of_word, minlength=len(sizes))
        self.words.add(unit=np.cumsum(count) - count + self.units.size, units=count)
        self.units.add(first=units + self.nodes.size, last=last + self.nodes.size)
        edges_before = self.edges.size
        self.edges.add(source=source + self.nodes.size, piece=piece, upto=upto)
        self.nodes.add(edge=edge + edges_before)

    def encode(self, texts: list[str | None], keys: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the offset of each text."""
        split = [t.split(" ") if t else [] for t in texts]
        if self.edges.size > _CACHED_EDGES:
            self._forget()
        fresh = list(set().union(*split).difference(self.number))
        for a in range(0, len(fresh), _LEARNED):
            self._learn(fresh[a: a + _LEARNED])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        of = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        if not len(of):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        units = self.words["units"][of].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(units)])
        of = np.repeat(self.words["unit"][of] - ends[:-1], units) + np.arange(ends[-1])
        counts = np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])
        place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        rows = mix(keys.astype(np.int64).view(np.uint64) + np.uint64(seed * int(_BASE) % 2**64))
        key = mix(np.repeat(rows, counts) + place.astype(np.uint64))
        node, low = self.units["last"][of], self.units["first"][of]
        first_edge, source, piece, upto = self.nodes["edge"], self.edges["source"], self.edges["piece"], self.edges["upto"]
        live, step, drawn = np.arange(len(of)), 0, []
        while len(live):
            random = (mix(key[live] + np.uint64((step + 1) * int(_BASE) % 2**64)) >> np.uint64(11)) * 2.0**-53
            edge = first_edge[node[live]]
            later = np.flatnonzero(upto[edge] <= random)
            while len(later):
                edge[later] += 1
                later = later[upto[edge[later]] <= random[later]]
            drawn.append((live, piece[edge]))
            node[live] = source[edge]
            live = live[node[live] > low[live]]
            step += 1
        taken = np.zeros(len(of), np.int64)
        for x, _ in drawn:
            taken[x] += 1
        ends = np.cumsum(taken)
        out = np.empty(int(ends[-1]), np.int64)
        for k, (x, ids) in enumerate(drawn):
            out[ends[x] - 1 - k] = ids
        offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return self._with_bytes(out, offsets)

    def _with_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each character code by the pieces of its UTF-8 bytes."""
        at = np.flatnonzero(ids >= _BYTES)
        if not len(at):
            return ids, offsets
        chars = {c: self.byte_ids[list(chr(c - _BYTES).encode())] for c in np.unique(ids[at]).tolist()}
        size = np.ones(len(ids), np.int64)
        size[at] = [len(chars[c]) for c in ids[at].tolist()]
        ends = np.cumsum(size)
        out = np.repeat(ids, size)
        codes = ids[at]
        for c, pieces in chars.items():
            own = at[codes == c] if len(chars) < 64 else None
            if own is None:
                break
            for k, p in enumerate(pieces):
                out[ends[own] - len(pieces) + k] = p
        else:
            return out, np.concatenate([[0], ends])[offsets]
        out[np.repeat(ids >= _BYTES, size)] = np.concatenate([chars[c] for c in codes.tolist()])
        return out, np.concatenate([[0], ends])[offsets]


_SAMPLERS: dict[tuple[bytes, float], PieceSampler] = {}


def _sampler(model: bytes, sharpness: float) -> PieceSampler:
    if (model, sharpness) not in _SAMPLERS:
        _SAMPLERS.clear()
        _SAMPLERS[model, sharpness] = PieceSampler(model, sharpness)
    return _SAMPLERS[model, sharpness]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """id_col and piece_ids, one sampled segmentation, of every document.

    ``model_file`` is a SentencePiece model with byte pieces and without text
    normalization, read by the driver. A higher ``sharpness`` favours frequent
    pieces more. NULL and empty texts have no pieces. Ids must be integers; rows
    with the same id and text get the same pieces, NULL ids count as 0. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model.value, sharpness)
        for batch in slices(batches, "text", _TEXT_AT_ONCE):
            keys = batch.column("id").fill_null(0).to_numpy(zero_copy_only=False)
            ids, offsets = sampler.encode(batch.column("text").to_pylist(), keys, seed)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))], names=["id", "piece_ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, piece_ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """id_col, piece_ids and the text they stand for; NULL or no pieces give an empty text."""
    spark = encoded.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        texts_of = piece_texts(SentencePieceProcessor(model_proto=model.value))

        def decode(ids: np.ndarray) -> str:
            """The text; the first piece's leading space isn't part of it."""
            return b"".join(map(texts_of.__getitem__, ids.tolist()))[1:].decode()

        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                texts = [decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else ""
                         for x in part.column("piece_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["id", "piece_ids", "text"])
            release_memory()

    rows = encoded.select(F.col(id_col).cast("bigint").alias("id"), "piece_ids")
    return rows.mapInArrow(run, "id bigint, piece_ids array<int>, text string").withColumnRenamed("id", id_col)
