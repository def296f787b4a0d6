"""Stores the token ids of documents in compact binary files.

A file holds blocks of 1,024 ids. Each block stores its smallest id, the
differences from it packed with as many bits as most of them need, and the
few larger ones in an exception list. After the blocks come the byte offset
of each block, the id and first token of each document, and a trailer, so a
reader can go straight to any document.

File layout, all numbers little-endian:

    block:   smallest u32, exceptions u16, bits u8, then exception positions
             u16, exception differences u32, packed differences
    index:   block offsets u64, document ids i64, document starts u64
    trailer: blocks u64, documents u64, tokens u64, b"TOKENS01"
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import saved
from starmart.llm.text_arrays import slices
from starmart.session import scratch_path, ship_package

BLOCK = 1024
#: Share of a block's ids that fit the packed width.
PACKED_SHARE = 0.9
_HEAD = struct.Struct("<IHB")
_TRAILER = struct.Struct("<QQQ8s")
_MAGIC = b"TOKENS01"
#: Stands for a NULL document id.
_NO_ID = -(2**63)
#: Words whose ids a worker keeps; as many older ones are kept besides.
_RECENT_WORDS = 1 << 19
#: Characters that normalization may join with others, or lower-case to several.
_JOINING = re.compile("[\u0130\u0300-\U0010ffff]")
_AT_ONCE = 256 * BLOCK


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and its path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def pack(ids: np.ndarray) -> list[bytes]:
    """Blocks of whole rows of ``BLOCK`` ids each."""
    rows = ids.astype(np.uint32).reshape(-1, BLOCK)
    low = rows.min(axis=1)
    rest = rows - low[:, None]
    typical = np.partition(rest, int(BLOCK * PACKED_SHARE) - 1, axis=1)[:, int(BLOCK * PACKED_SHARE) - 1]
    bits = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    blocks: list[bytes] = [b""] * len(rows)
    for width in np.unique(bits):
        at = np.flatnonzero(bits == width)
        part = rest[at]
        over = part >> np.uint32(width) != 0 if width < 32 else np.zeros(part.shape, bool)
        planes = np.empty((len(at), BLOCK, int(width)), np.uint8)
        for k in range(int(width)):
            planes[:, :, k] = (part >> np.uint32(k)) & np.uint32(1)
        packed = np.packbits(planes.reshape(len(at), -1), axis=1, bitorder="little")
        for i, row in enumerate(at):
            places = np.flatnonzero(over[i])
            blocks[row] = b"".join((_HEAD.pack(int(low[row]), len(places), int(width)), places.astype("<u2").tobytes(),
                                    part[i, places].astype("<u4").tobytes(), packed[i].tobytes()))
    return blocks


def unpack(block: bytes) -> np.ndarray:
    """The ids of one block."""
    low, n, width = _HEAD.unpack_from(block)
    at = _HEAD.size
    places = np.frombuffer(block, "<u2", n, at)
    values = np.frombuffer(block, "<u4", n, at + 2 * n)
    planes = np.unpackbits(np.frombuffer(block, np.uint8, BLOCK * width // 8, at + 6 * n), bitorder="little")
    planes = planes.reshape(BLOCK, width)
    ids = np.zeros(BLOCK, np.uint32)
    for k in range(width):
        ids |= planes[:, k].astype(np.uint32) << np.uint32(k)
    ids[places] = values
    return ids + np.uint32(low)


class TokenFileWriter:
    """Writes one file; documents are added one after the other."""

    def __init__(self, out) -> None:
        self.out, self.at = out, 0
        self.offsets: list[int] = []
        self.ids: list[int] = []
        self.starts: list[int] = []
        self.tokens, self.waiting, self.held = 0, [], 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        self.ids.append(_NO_ID if doc_id is None else doc_id)
        self.starts.append(self.tokens)
        self.tokens += len(tokens)
        self.waiting.append(tokens)
        self.held += len(tokens)
        if self.held >= _AT_ONCE:
            self._flush(self.held // BLOCK * BLOCK)

    def _flush(self, size: int) -> None:
        ids = np.concatenate(self.waiting)
        for a in range(0, size, _AT_ONCE):
            for block in pack(ids[a: min(size, a + _AT_ONCE)]):
                self.offsets.append(self.at)
                self.out.write(block)
                self.at += len(block)
        self.waiting, self.held = [ids[size:]], len(ids) - size

    def finish(self) -> None:
        if self.held:
            self.waiting.append(np.zeros(-self.held % BLOCK, np.uint32))
            self.held += -self.held % BLOCK
            self._flush(self.held)
        self.out.write(np.array(self.offsets, "<u8").tobytes())
        self.out.write(np.array(self.ids, "<i8").tobytes())
        self.out.write(np.array(self.starts, "<u8").tobytes())
        self.out.write(_TRAILER.pack(len(self.offsets), len(self.ids), self.tokens, _MAGIC))


def read_file(source) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Document id, first token's position in the file and token ids of each document."""
    size = source.size()
    source.seek(size - _TRAILER.size)
    blocks, docs, tokens, magic = _TRAILER.unpack(source.read(_TRAILER.size))
    if magic != _MAGIC:
        raise ValueError("not a token file")
    index = size - _TRAILER.size - 8 * blocks - 16 * docs
    source.seek(index)
    offsets = np.append(np.frombuffer(source.read(8 * blocks), "<u8"), np.uint64(index)).astype(np.int64)
    ids = np.frombuffer(source.read(8 * docs), "<i8")
    starts = np.append(np.frombuffer(source.read(8 * docs), "<u8"), np.uint64(tokens)).astype(np.int64)
    kept, first, upto = np.zeros(0, np.uint32), 0, 0
    source.seek(0)
    for doc, a, b in zip(ids.tolist(), starts[:-1].tolist(), starts[1:].tolist()):
        if b > first + len(kept):
            to = min(blocks, max(-(-b // BLOCK), upto + 64))
            data = source.read(int(offsets[to] - offsets[upto]))
            base = offsets[upto]
            kept = np.concatenate([kept[a - first:], *(
                unpack(data[offsets[i] - base: offsets[i + 1] - base]) for i in range(upto, to))])
            first, upto = a, to
        yield (None if doc == _NO_ID else doc), a, kept[a - first: b - first]


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        settings = json.loads(vocabulary)
        self.lowers = '"Lowercase"' in json.dumps(settings["normalizer"]) and not any(
            t["content"] != t["content"].lower() for t in settings["added_tokens"])
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Make the ids of all these words known."""
        if len(self.recent) > _RECENT_WORDS:
            self.older, self.recent = self.recent, {}
        fresh = words.difference(self.recent)
        for word in fresh.intersection(self.older):
            self.recent[word] = self.older[word]
        fresh.difference_update(self.recent)
        # A comma or full stop after a letter or digit is a token of its own.
        ended = {w for w in fresh if w[-1:] in (",", ".") and w[-2:-1].isalnum()}
        parts = list((fresh - ended).union((w[:-1] for w in ended), (",", ".") if ended else ()).difference(self.recent))
        for word, e in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            self.recent[word] = array("I", e.ids).tobytes()
        for word in ended:
            self.recent[word] = self.recent[word[:-1]] + self.recent[word[-1]]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        # Lower-casing first, where it changes nothing, leaves fewer words to encode.
        cased = (t if not t or _JOINING.search(t) or not self.lowers else t.lower() for t in texts)
        split = [(t or "").replace("\n", " ").split(" ") for t in cased]
        self._learn(set().union(*split))
        for words in split:
            yield np.frombuffer(b"".join(map(self.recent.__getitem__, words)), "<u4")


_ENCODERS: dict[str, WordEncoder] = {}


def write_token_files(docs: DataFrame, vocabulary_file: str, folder: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents, write their ids in ascending id order and list the files.

    Returns path, first_id, documents, tokens and start (tokens in all files
    before) of each file, in a saved table. ``vocabulary_file`` is a file of the
    tokenizers library whose tokens never span white space; ``end_id`` is
    appended to each document. ``folder`` must be reachable from all
    executors. NULL texts count as empty. A document without tokens is kept
    with none. Rows with a NULL id come first, repeated ids stay side by side.
    Other columns are ignored. Files of a task that failed are not listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(vocabulary.value)
        if encoder is None:
            _ENCODERS.clear()
            encoder = _ENCODERS[vocabulary.value] = WordEncoder(vocabulary.value)
        store, path = open_store(folder)
        writer = out = None
        name = f"{uuid.uuid4().hex}.tokens"
        for batch in slices(batches, "text"):
            if writer is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
                writer = TokenFileWriter(out)
            for doc_id, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                writer.add(doc_id, np.concatenate([ids, end]))
        if writer is not None:
            writer.finish()
            out.close()
            first = None if writer.ids[0] == _NO_ID else writer.ids[0]
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_id": first, "documents": len(writer.ids),
                                               "tokens": writer.tokens}], schema=pa.schema(
                [("path", pa.string()), ("first_id", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    files = saved(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        run, "path string, first_id bigint, documents bigint, tokens bigint"), "token-file-list")
    # One row for each file.
    before = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (tokens of all documents before), n_tokens and ids of each
    document; ids are little-endian unsigned 32-bit integers in one value."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for file in batch.to_pylist():
                folder, _, name = file["path"].rpartition("/")
                store, path = open_store(folder)
                rows, held = [], 0
                with store.open_input_file(f"{path}/{name}") as source:
                    for doc, at, ids in read_file(source):
                        rows.append((doc, file["start"] + at, len(ids), ids.astype("<u4").tobytes()))
                        held += len(ids)
                        if held >= 1 << 20 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    n = max(1, files.count())
    return files.select("path", "start").repartition(n).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_folder(docs: DataFrame) -> str:
    """A fresh folder for token files in the session's shared folder."""
    return scratch_path(docs.sparkSession, "token-files")
