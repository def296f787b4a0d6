"""Finds passages in which the same words repeat again and again.

A run is a stretch of consecutive words with a smallest period q (words q
apart are equal) that spans at least two periods and can't be extended.

All substrings that end at a word lie on one path of the text's suffix
automaton, from that word's prefix up the suffix links. Each state remembers
where its strings last ended. Appending a word walks this path and gives all
of it the new end, as in a link-cut tree: the path falls into segments with
the same previous end, held as splay trees. If the distance d from the
previous to the new end is at most the length of the segment's longest
string, two equal blocks of d words adjoin: a square. A run starts with the
square for which the two are equal, and is extended to the right from there.

Only stretches of words within repeated short phrases can hold runs, so the
automaton is built for those alone; the others are ruled out by hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import text_arrays as T
from starmart.session import ship_package

#: Fewest words of a run.
SHORTEST = 12
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of each state, and the state of each prefix."""
    longest, link, moves, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        moves.append({})
        link.append(0)
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at >= 0:
            to = moves[at][word]
            if longest[to] != longest[at] + 1:
                copy = len(longest)
                longest.append(longest[at] + 1)
                moves.append(moves[to].copy())
                link.append(link[to])
                link[to] = copy
                while at >= 0 and moves[at].get(word) == to:
                    moves[at][word] = copy
                    at = link[at]
                to = copy
            link[new] = to
        prefixes.append(new)
        last = new
    return longest, link, prefixes


class LastEnds:
    """The suffix links as a tree of paths; the states of a path have the same last end.

    Each path is a splay tree ordered by depth. ``up`` leads to the parent in
    the splay tree or, from its root, to the state above the path.
    """

    def __init__(self, link: list[int]) -> None:
        self.up = list(link)
        self.left, self.right = [-1] * len(link), [-1] * len(link)
        self.end = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[y] == x:
            left[y] = b = right[x]
            right[x] = y
        else:
            right[y] = b = left[x]
            left[x] = y
        if b >= 0:
            up[b] = y
        up[y], up[x] = x, z
        if z >= 0:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x

    def _splay(self, x: int) -> None:
        """Make x the root of its path's splay tree, which alone knows the path's end."""
        up, left, right = self.up, self.left, self.right
        root = x
        while (y := up[x]) >= 0 and (left[y] == x or right[y] == x):
            root, z = y, up[y]
            if z >= 0 and (left[z] == y or right[z] == y):
                root = z
                self._rotate(y if (left[y] == x) == (left[z] == y) else x)
            self._rotate(x)
        self.end[x] = self.end[root]

    def renew(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Give the path from the root to ``state`` a new end; yields the deepest
        state and the previous end of each of its segments, deepest first."""
        below, x = -1, state
        while x >= 0:
            self._splay(x)
            deeper = self.right[x]
            if deeper >= 0:
                self.end[deeper] = self.end[x]
            if self.end[x] >= 0:
                yield x, self.end[x]
            self.right[x] = below
            if below >= 0:
                self.up[below] = x
            below, x = x, self.up[x]
        self.end[below] = end


def runs_of(words: list[int], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period."""
    longest, link, prefixes = suffix_automaton(words)
    ends = LastEnds(link)
    found = []
    for i, state in enumerate(prefixes):
        for deepest, end in ends.renew(state, i):
            period = i - end
            # Longer common suffixes belong to a run found at an earlier word.
            if period == longest[deepest]:
                stop = i + 1
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                start = i + 1 - 2 * period
                if stop - start >= shortest:
                    found.append((start, stop - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _recurring(words: np.ndarray, phrase: int) -> np.ndarray:
    """Marks the words within phrases of that many words that occur again."""
    n = len(words) - phrase + 1
    if n < 2:
        return np.zeros(len(words), bool)
    value = np.zeros(n, np.uint64)
    for k in range(phrase):
        value = T.mix(value + words[k: k + n])
    order = np.argsort(value)
    same = value[order[1:]] == value[order[:-1]]
    again = np.zeros(n, np.int64)
    again[order[1:][same]] = 1
    again[order[:-1][same]] = 1
    # A word is covered by a phrase that starts at most phrase - 1 words before it.
    started = np.concatenate([[0], np.cumsum(again), np.full(phrase - 1, again.sum())])
    return started[1:] > np.concatenate([np.zeros(phrase, np.int64), started[1: n]])[: len(words)]


def stretches(words: np.ndarray, shortest: int = SHORTEST) -> Iterator[tuple[int, int]]:
    """Parts (start, end) of a text outside of which there are no runs.

    In a run of period q and length l, words repeat q apart over l - q words,
    which are at least half of ``shortest``. So each of its words lies within
    a phrase of that length that occurs again in the run.
    """
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        inside = _recurring(words[start:end], shortest // 2)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]))).reshape(-1, 2) + start
        for a, b in edges.tolist():
            if (a, b) == (start, end):
                yield a, b
            elif b - a >= shortest:
                # Alone, the part may have fewer phrases that occur again.
                waiting.append((a, b))


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` words, by start, then period."""
    found = []
    for a, b in stretches(words, shortest):
        numbers = np.unique(words[a:b], return_inverse=True)[1].tolist()
        found += [(a + start, length, period) for start, length, period in runs_of(numbers, shortest)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """id_col, the runs of every document and its text without the repeats.

    Words are runs of anything but ASCII white space and are compared exactly.
    ``runs`` lists start (word number from 0), length and period in words of
    every run of at least ``shortest`` words, by start, then period.
    ``collapsed`` has the words that no run contains after its first period,
    joined by single spaces. NULL, empty and blank texts have no runs and an
    empty collapsed text. There is one row for each input row, whatever its
    id: of any type, NULL or repeated. Other columns are ignored.
    """
    if shortest < 4:
        raise ValueError("the shortest run must have at least 4 words")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "text"):
            data, offsets = T.text_bytes(batch.column("text"))
            words = T.words_of(data, offsets, T.WHITE_SPACE, lower=False)
            runs, collapsed = [], []
            for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                found = find_runs(words.hashes[a:b], shortest)
                spans = data[offsets[row]: offsets[row + 1]].tobytes().split()
                if found:
                    kept = np.ones(b - a, bool)
                    for start, length, period in found:
                        kept[start + period: start + length] = False
                    spans = [spans[i] for i in np.flatnonzero(kept)]
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(b" ".join(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, runs {RUNS}, collapsed string").withColumnRenamed(
        "id", id_col)


def summarise_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """id_col, the number of runs of every document, its longest run (of equals
    the one that starts first, then the shorter period) with 1000 times its
    exponent, rounded down, and digests of all runs and of the collapsed text."""
    # Runs lie in order of start, then period.
    longest = F.expr("filter(runs, r -> r.length = array_max(runs.length))[0]")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
