"""Encodes texts into byte-level BPE token ids and decodes ids back into text.

Each piece of text starts as one symbol for each byte, in a doubly linked
list. A priority queue holds the merge rank of every adjacent pair that the
vocabulary can join. The lowest rank is merged first, the leftmost one among
equals; entries whose symbols have changed since they were queued are stale
and skipped. Decoding joins the bytes of the ids' vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_arrays import slices
from starmart.llm.token_counts import PIECES, byte_letters
from starmart.session import ship_package

#: Words whose ids a worker keeps; as many older ones are kept besides.
RECENT_WORDS = 1 << 19
_KEPT_LENGTH = 64


class BytePairs:
    """A byte-level BPE vocabulary in the tokenizers library's JSON."""

    def __init__(self, vocabulary: str) -> None:
        settings = json.loads(vocabulary)
        model = settings["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(settings["pre_tokenizer"]) or settings["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without normalizer is needed")
        number = model["vocab"]
        self.alphabet = [number[letter] for letter in byte_letters()]
        # Rank of each pair that can be merged, by its two ids in one number.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(number[left] << 32 | number[right], rank)
            self.merged.append(number[left + right])
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.strings = {i: bytes(map(value.__getitem__, token)) for token, i in number.items() if value.keys() >= set(token)}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        symbols = [self.alphabet[b] for b in piece.encode()]
        n, rank_of, merged = len(symbols), self.ranks.get, self.merged
        # An entry is a rank above 32 bits for the place of the pair's left symbol.
        queue = [rank << 32 | i for i, (left, right) in enumerate(zip(symbols, symbols[1:]))
                 if (rank := rank_of(left << 32 | right)) is not None]
        if not queue:
            return symbols
        heapq.heapify(queue)
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            entry = heapq.heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = following[i]
            # A symbol that was merged into its neighbour is -1.
            if j == n or symbols[i] < 0 or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = joined, _ = merged[rank], -1
            k = following[i] = following[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(joined << 32 | symbols[k])) is not None:
                    heapq.heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 32 | joined)) is not None:
                heapq.heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def _pieces(self, text: str) -> bytes:
        ids = array("I")
        for piece in PIECES.findall(text):
            ids.extend(self.merge(piece))
        return ids.tobytes()

    def _learn(self, words: set[str]) -> list[str]:
        """Make the ids of all these words known; returns those too long to keep."""
        long = []
        if len(self.recent) > RECENT_WORDS:
            self.older, self.recent = self.recent, {}
        for word in words.difference(self.recent):
            self.recent[word] = self.older.get(word) or self._pieces(word)
            if len(word) > _KEPT_LENGTH:
                long.append(word)
        return long

    def _plain(self, text: str) -> bytes:
        first, *words = text.split(" ")
        words = [" " + word for word in words]
        # No piece spans a single space from its left, so words count alone
        # unless more white space adjoins the space.
        distinct = set(words)
        if first[-1:].isspace() or any(w == " " or w[1].isspace() or w[-1].isspace() for w in distinct):
            words = PIECES.findall(text)
            distinct = set(words)
        else:
            words.insert(0, first)
            distinct.add(first)
        long = self._learn(distinct)
        ids = b"".join(map(self.recent.__getitem__, words))
        for word in long:
            del self.recent[word]
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; the string of a
        special token in the text becomes that token."""
        if not self.specials:
            return self._plain(text)
        return b"".join(array("I", [self.special[part]]).tobytes() if i % 2 else self._plain(part)
                        for i, part in enumerate(self.specials.split(text)))

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, array("I", ids))).decode("utf-8", "replace")


_LOADED: dict[str, BytePairs] = {}


def _by_vocabulary(rows: DataFrame, vocabulary_file: str, result: str, convert) -> DataFrame:
    """Convert the column ``value`` of each row with the vocabulary in the file."""
    spark = rows.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _LOADED.get(vocabulary.value)
        if pairs is None:
            _LOADED.clear()
            pairs = _LOADED[vocabulary.value] = BytePairs(vocabulary.value)
        for batch in slices(batches, "value"):
            yield convert(pairs, batch)

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {result}")


def encode_texts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and token_ids (little-endian unsigned 32-bit integers) of every document.

    ``vocabulary_file`` is a byte-level BPE file of the tokenizers library,
    read by the driver. NULL and empty texts have no ids. There is one row for
    each input row, whatever its id: of any type, NULL or repeated. Other
    columns are ignored.
    """

    def convert(pairs: BytePairs, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [pairs.encode(t) if t else b"" for t in batch.column("value").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], names=["id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("value"))
    return _by_vocabulary(rows, vocabulary_file, "token_ids binary", convert).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, vocabulary_file: str, id_col: str = "doc_id") -> DataFrame:
    """id_col, token_ids and the text decoded from them, special tokens included.

    NULL ids give an empty text; an id beyond the vocabulary is an error.
    """

    def convert(pairs: BytePairs, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [pairs.decode(ids) if ids else "" for ids in batch.column("value").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("value"), pa.array(texts, pa.string())],
                                          names=["id", "token_ids", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col("token_ids").alias("value"))
    return _by_vocabulary(rows, vocabulary_file, "token_ids binary, text string", convert).withColumnRenamed("id", id_col)
