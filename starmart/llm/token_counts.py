"""Counts the byte-level BPE tokens of texts without producing them.

Each piece of text starts as one symbol for each byte, in a linked list. A
heap gives the adjacent pair of lowest rank, again and again; each merge takes
one symbol away, so the count is the number of bytes less the merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_arrays import slices
from starmart.session import ship_package

#: How byte-level BPE cuts a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Counts that a worker keeps for words seen before.
CACHE_WORDS = 1 << 20
_CACHED_LENGTH = 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens by a byte-level BPE vocabulary in the tokenizers library's JSON."""

    def __init__(self, vocabulary: str) -> None:
        settings = json.loads(vocabulary)
        model = settings["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(settings["pre_tokenizer"]) or settings["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without normalizer is needed")
        special = [t["content"] for t in settings["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        number = {token: i for i, token in enumerate(model["vocab"])}
        self.bytes = [number[letter] for letter in byte_letters()]
        if len(number) > 1 << 20:
            raise ValueError("the vocabulary has more than 2^20 tokens")
        # A heap entry is the rank of a pair above 32 bits for its position.
        self.entries, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.entries.setdefault(number[left] << 20 | number[right], rank << 32)
            self.merged.append(number[left + right])
        self.first = [[self.entries.get(a << 20 | b, -1) for b in self.bytes] for a in self.bytes]
        self.pieces: dict[str, int] = {}
        self.spaced: dict[str, int] = {}

    def merge(self, piece: str) -> int:
        """Tokens of one piece: its bytes less the merges."""
        data = piece.encode()
        n = len(data)
        entry_of = self.first
        heap = [e | i for i, pair in enumerate(zip(data, data[1:])) if (e := entry_of[pair[0]][pair[1]]) >= 0]
        if not heap:
            return n
        heapq.heapify(heap)
        pop, push, entries, merged = heapq.heappop, heapq.heappush, self.entries.get, self.merged
        symbols = [self.bytes[b] for b in data]
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        count = n
        while heap:
            entry = pop(heap)
            i = entry & 0xFFFFFFFF
            j = following[i]
            # The pair may have changed since it was pushed; a taken symbol is -1.
            if j >= n or symbols[i] < 0 or entries(symbols[i] << 20 | symbols[j]) != entry - i:
                continue
            symbols[i], symbols[j] = symbol, _ = merged[entry >> 32], -1
            count -= 1
            k = following[i] = following[j]
            if k < n:
                before[k] = i
                if (e := entries(symbol << 20 | symbols[k])) is not None:
                    push(heap, e | i)
            h = before[i]
            if h >= 0 and (e := entries(symbols[h] << 20 | symbol)) is not None:
                push(heap, e | h)
        return count

    def _pieces(self, text: str) -> int:
        total = 0
        for piece in PIECES.findall(text):
            count = self.pieces.get(piece)
            if count is None:
                count = self.merge(piece)
                if len(piece) <= _CACHED_LENGTH:
                    if len(self.pieces) >= CACHE_WORDS:
                        self.pieces.clear()
                    self.pieces[piece] = count
            total += count
        return total

    def _plain(self, text: str) -> int:
        first, *words = text.split(" ")
        known, long = self.spaced, []
        for word in set(words).difference(known):
            # No piece spans a single space from its left, so a word counts
            # alone unless more white space adjoins the space.
            if not word or word[0].isspace() or word[-1].isspace() or first[-1:].isspace():
                for w in long:
                    del known[w]
                return self._pieces(text)
            known[word] = self._pieces(" " + word)
            if len(word) > _CACHED_LENGTH:
                long.append(word)
        total = self._pieces(first) + sum(map(known.__getitem__, words))
        for word in long:
            del known[word]
        if len(known) >= CACHE_WORDS:
            known.clear()
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; each special token's string in it counts as one."""
        if not self.special:
            return self._plain(text)
        parts = self.special.split(text)
        return sum(map(self._plain, parts)) + len(parts) - 1


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, n_bytes (UTF-8) and n_tokens of every document.

    ``vocabulary_file`` is a byte-level BPE file of the tokenizers library,
    read by the driver. NULL and empty texts have 0 of both. Ids may be of any
    type, NULL or repeated; there is one row for each input row. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _COUNTERS.get(vocabulary.value)
        if counter is None:
            _COUNTERS.clear()
            counter = _COUNTERS[vocabulary.value] = TokenCounter(vocabulary.value)
        for batch in slices(batches, "text"):
            counts = [counter.count(t) if t else 0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
