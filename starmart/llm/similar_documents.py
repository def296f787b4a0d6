"""Groups of documents whose word shingles overlap, found without comparing all pairs.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold; linked documents form components. The search is exact.

1. Documents with equal sets become one class with one representative.
2. A set is cut into parts by hash range. Linked sets differ in few shingles,
   so they agree in at least one whole part: equal parts bring similar
   documents together, and texts that share only a passage rarely meet.
3. Of the documents that share a part, the best connected one becomes the
   pivot of a group. Every member is compared with its pivot only. A sketch of
   a few bits a shingle rules out most pairs, so the shingles themselves are
   made and moved only for documents that may be linked.
4. A token-group matrix holds the union of the shingles of each group, with
   the number of members that have each. Groups whose members are already
   connected by links to pivots stay closed, and so do members whose sketches
   rule out all links to others that they aren't connected with. The shingles
   that a member shares with anyone in its group bound its similarity to all
   other members. Only members whose bound reaches the threshold open the
   group, and are compared with each other in pairs of blocks.
5. All links lie within components. To count them, every two sets of a
   component are compared; large components are dealt out as pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import text_arrays as T
from starmart.llm.tables import saved
from starmart.operators.graph import connected_components
from starmart.session import ship_package

#: Sets and shingles that a block of a component has at most, on average.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20
#: The matrix is filled for so many shares of the groups in turn, since it takes
#: more room than the texts.
MATRIX_TURNS = 4
#: Cells of the token-set matrix that a task fills at once.
_CELLS = 1 << 22
#: Least bits of a sketch for each shingle of its set.
SKETCH_BITS = 2


class Parts:
    """How many parts a set of each size is cut into.

    Sizes fall into classes so narrow that linked sets lie in the same class
    or in neighbouring ones. Tag j serves pairs from the classes j - 1 and j.
    Such pairs differ in at most ``differ`` shingles, so of ``differ + 1 +
    spare`` parts more than ``spare`` are equal. A part can be empty in both;
    only sets with more than ``spare`` empty parts have to offer those too.
    """

    def __init__(self, percent: int, largest: int) -> None:
        low, lows = 1, [1]
        while low <= largest:
            low = low * 100 // percent + 1
            lows.append(low)
        self.lows = np.array(lows)
        parts, spare = [0], [0]
        for j in range(1, len(lows) + 1):
            top = (lows[j] if j < len(lows) else lows[-1] * 100 // percent + 1) - 1
            # The larger set may lie in the next class, with up to top * 100 / percent shingles.
            differ = top * (100 - percent) // percent
            empty = math.ceil(1.5 * (differ + 1) * math.exp(-lows[max(0, j - 1)] / (differ + 1)))
            # Distinct sets of sizes that allow no difference can't be linked.
            parts.append(differ + 1 + empty if differ else 0)
            spare.append(empty if differ else 0)
        self.parts, self.spare = np.array(parts), np.array(spare)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        """The class of each size, which is also its lower tag less one."""
        return np.searchsorted(self.lows, sizes, "right") - 1


def _part_hashes(values: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, and their offsets by set."""
    sizes = np.diff(offsets)
    plan = Parts(percent, int(sizes.max(initial=1)))
    own = plan.of(np.maximum(sizes, 1))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    found, owner = [], []
    for shift in (0, 1):
        tag = own + shift
        # Pairs within class 0 would have tag 0; sets of one shingle are equal or not linked.
        count = np.where(sizes > 0, plan.parts[tag], 0)
        base = np.cumsum(count) - count
        total = int(count.sum())
        if not total:
            continue
        live = count[rows] > 0
        v, r = values[live], rows[live]
        part = ((v >> np.uint64(32)) * count[r].astype(np.uint64)) >> np.uint64(32)
        slot = base[r] + part.astype(np.int64)
        heads = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        sums = np.zeros(total, np.uint64)
        sums[slot[heads]] = np.add.reduceat(T.mix(v), heads)
        filled = np.zeros(total, bool)
        filled[slot[heads]] = True
        of_row = np.repeat(np.arange(len(sizes)), count)
        empty = count - np.bincount(of_row[filled], minlength=len(sizes))
        offered = filled | (empty > plan.spare[tag])[of_row]
        place = (tag[of_row].astype(np.uint64) << np.uint64(40)) + (np.arange(total) - base[of_row]).astype(np.uint64)
        found.append(T.mix(sums + T.mix(place + np.uint64(1)))[offered])
        owner.append(of_row[offered])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(sizes) + 1, np.int64)
    hashes, of_row = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(of_row, kind="stable")
    return hashes[order], np.searchsorted(of_row[order], np.arange(len(sizes) + 1))


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = T.words_of(*T.text_bytes(batch.column("text")), T.WHITE_SPACE)
    return T.distinct_by_row(*T.shingles_of(words, width), batch.num_rows)


def _sketches(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sketches of the sets as 64-bit words, and their offsets by set.

    Every shingle flips one bit, so two sketches of equal length differ in at
    most as many bits as their sets differ in shingles. A sketch has a power of
    two of words; its halves, combined by XOR, are the sketch of half the length.
    """
    sizes = np.diff(offsets)
    words = np.where(sizes > 0, 1 << np.ceil(np.log2(np.maximum(sizes * SKETCH_BITS / 64, 1))).astype(np.int64), 0)
    at = np.concatenate([[0], np.cumsum(words)])
    bit = values & np.repeat((words * 64 - 1).astype(np.uint64), sizes)
    flips = np.bincount(np.repeat(at[:-1] * 64, sizes) + bit.astype(np.int64), minlength=int(at[-1]) * 64)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").view("<u8"), at


def shingle_digests(docs: DataFrame, width: int) -> DataFrame:
    """id, size of its shingle set, two digests and a sketch of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "text"):
            values, offsets = _sets(batch, width)
            padded = np.concatenate([T.mix(values), np.zeros(1, np.uint64)])
            sizes = np.diff(offsets)
            sums = [np.where(sizes > 0, np.add.reduceat(x, offsets[:-1]), np.uint64(0))
                    for x in (padded, T.mix(padded + np.uint64(1)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in sums), T.lists(*_sketches(values, offsets)[::-1])],
                names=["id", "size", "digest_1", "digest_2", "sketch"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, size bigint, digest_1 bigint, digest_2 bigint, sketch array<bigint>")


def shingle_parts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """id and the hashes of the parts of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "text"):
            hashes, at = _part_hashes(*_sets(batch, width), percent)
            yield pa.RecordBatch.from_arrays([batch.column("id"), T.lists(at, hashes)], names=["id", "parts"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, parts array<bigint>")


def shingle_lists(docs: DataFrame, width: int) -> DataFrame:
    """id and the distinct shingles of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "text"):
            values, offsets = _sets(batch, width)
            yield pa.RecordBatch.from_arrays([batch.column("id"), T.lists(offsets, values)], names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, shingles array<bigint>")


def _similar(common, size_a, size_b, percent: int):
    return common * 100 >= (size_a + size_b - common) * percent


def _possible_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sketches allow a link."""
    of_a, of_b = (sketches.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"of_{x}")) for x in "ab")
    # Linked sets differ too little in size for sketches of more than twice the length.
    half = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (x, y) -> x ^ y)"
    bits = "aggregate(zip_with({}, {}, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)"
    differ = F.expr(f"""CASE WHEN size(of_a) = size(of_b) THEN {bits.format('of_a', 'of_b')}
        WHEN size(of_a) = 2 * size(of_b) THEN {bits.format(half.format('of_a'), 'of_b')}
        WHEN size(of_b) = 2 * size(of_a) THEN {bits.format('of_a', half.format('of_b'))} END""")
    common = (F.col("size_a") + F.col("size_b") - differ) / 2
    return pairs.join(of_a, "a").join(of_b, "b").where(_similar(common, F.col("size_a"), F.col("size_b"), percent)).select(*pairs.columns)


def _differing_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many bits each sketch in ``left`` differs from each in ``right``; all have the same length."""
    same = np.zeros((len(left), len(right)), np.float32)
    step = max(1, _CELLS // (64 * max(1, len(left), len(right))))
    for at in range(0, left.shape[1], step):
        x, y = (1 - 2 * np.unpackbits(np.ascontiguousarray(s[:, at: at + step]).view(np.uint8), axis=1).astype(np.float32) for s in (left, right))
        same += x @ y.T
    return (left.shape[1] * 64 - same) / 2


def _possible_partners(percent: int):
    """Those members of a group whose sketches allow a link to a member of another family."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sizes, family = table["size"].to_numpy(), table["family"].to_numpy()
        words = pc.list_value_length(table["sketch"]).to_numpy()
        possible, sketches = np.zeros(len(sizes), bool), {}
        for n in np.unique(words).tolist():
            at = np.flatnonzero(words == n)
            own = pc.list_flatten(table["sketch"].take(pa.array(at))).to_numpy().reshape(-1, n)
            sketches[n, n] = at, own
            if n > 1:
                sketches[n, n // 2] = at, own[:, : n // 2] ^ own[:, n // 2:]
        for (_, length), (left, x) in sketches.items():
            # Sets are compared with those that have sketches of the same or half the length.
            right, y = sketches.get((length, length), (left[:0], x[:0]))
            differ = _differing_bits(x, y)
            size_a, size_b = sizes[left][:, None], sizes[right][None, :]
            near = _similar((size_a + size_b - differ) / 2, size_a, size_b, percent) & (family[left][:, None] != family[right][None, :])
            possible[left] |= near.any(axis=1)
            possible[right] |= near.any(axis=0)
        return table.select(["pivot", "id", "linked"]).filter(pa.array(possible))

    return run


def _overlaps(pairs: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Compare the pairs (a, b), a saved table: adds whether they are linked."""
    left = lists.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = lists.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")).join(
        pairs.select("b").distinct(), "b", "left_semi")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").select(
        *pairs.columns, _similar(common, F.size("of_a"), F.size("of_b"), percent).alias("linked"))


def _common(values: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each set in ``left`` has in common with each in ``right``.

    ``rows`` has the set of each value; a set holds a value once.
    """
    order = np.argsort(values)
    values, rows = values[order], rows[order]
    column = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    # Values of a single set are in common with nobody.
    shared = np.bincount(column)[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    n = len(left)
    common = np.zeros((int(left.sum()), int(right.sum())))
    step = max(1, _CELLS // n)
    for at in range(0, int(column.max(initial=-1)) + 1, step):
        a, b = np.searchsorted(column, [at, at + step])
        has = np.zeros((n, min(step, int(column[-1]) + 1 - at)), np.float32)
        has[rows[a:b], column[a:b] - at] = 1
        common += has[left] @ has[right].T
    return common


def _links_in_blocks(percent: int):
    """For the sets of one or two blocks: id and the documents linked to it across the blocks."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, low, high, copies = (table[c].to_numpy() for c in ("block", "low", "high", "copies"))
        shingles = table["shingles"]
        sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        left, right = block == low, block == high
        common = _common(pc.list_flatten(shingles).to_numpy(), np.repeat(np.arange(len(sizes)), sizes), left, right)
        linked = _similar(common, sizes[left][:, None], sizes[right][None, :], percent)
        links = np.zeros(len(sizes), np.int64)
        if low[0] == high[0]:
            np.fill_diagonal(linked, False)
        else:
            links[right] = copies[left] @ linked
        links[left] = linked @ copies[right]
        return pa.table({"id": table["id"], "links": links})

    return run


def _connecting_links(percent: int):
    """For the sets of one or two blocks: links (a, b) that connect all sets which links across the blocks connect."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, low, high, ids = (table[c].to_numpy() for c in ("block", "low", "high", "id"))
        shingles = table["shingles"]
        sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        common = _common(pc.list_flatten(shingles).to_numpy(), np.repeat(np.arange(len(sizes)), sizes), block == low, block == high)
        linked = _similar(common, sizes[left][:, None], sizes[right][None, :], percent)
        # Each set takes the smallest label among itself and those linked to it, until none changes.
        label, before = np.arange(len(ids)), None
        while len(left) and len(right) and not np.array_equal(label, before):
            before = label.copy()
            label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], len(ids)).min(axis=0))
            label[left] = np.minimum(label[left], np.where(linked, label[right][None, :], len(ids)).min(axis=1))
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    return run


def _dealt(sets: DataFrame, group: str) -> DataFrame:
    """Deal the sets of each group into blocks, and each block to its pairs with all others.

    ``sets`` has the group, id, size and whether the set is ``linked``; blocks
    of such sets aren't paired with each other.
    """
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES))
    blocks = sets.groupBy(group, "linked").agg(parts.alias("n")).groupBy(group).agg(
        F.coalesce(F.sum(F.when(~F.col("linked"), F.col("n"))), F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.when(F.col("linked"), F.col("n"))), F.lit(0)).alias("closed"))
    at = F.when(F.col("linked"), F.expr("open + pmod(xxhash64(id), closed)")).otherwise(F.expr("pmod(xxhash64(id), open)"))
    dealt = sets.join(blocks, group).withColumn("block", at).withColumn(
        "other", F.explode(F.expr("sequence(0L, open + closed - 1)"))).where("least(block, other) < open")
    return dealt.select(
        *(c for c in sets.columns if c not in ("size", "linked")), "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _count_links(reps: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """rep and links, the documents with other sets that are linked to it.

    ``reps`` has id, size, copies and component of all linked representatives.
    """
    dealt = _dealt(reps.select("component", "id", "size", "copies", F.lit(False).alias("linked")), "component")
    found = dealt.join(lists, "id").groupBy("component", "low", "high").applyInArrow(
        _links_in_blocks(percent), "id bigint, links bigint")
    return found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      percent: int = 80, count_links: bool = True) -> DataFrame:
    """id_col, n_shingles, component_id and n_links of every document.

    A document's set holds its distinct runs of ``width`` words, A-Z taken as
    a-z; with fewer words, the whole sequence is its only shingle. Documents
    are linked when 100 * common >= percent * united shingles. n_links is the
    number of documents linked to this one, exact copies among them; without
    ``count_links`` the column is left out, which saves comparing all sets of
    a component. component_id is the smallest id that can be reached by links. NULL, empty and blank
    texts have no shingles and are linked with nothing. Ids must be integers
    without repeats or NULL; a row with a NULL id comes back as a component
    of its own with a NULL component_id. Other columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sets = saved(shingle_digests(docs, width), "shingle-digests")

    same = ["size", "digest_1", "digest_2"]
    classes = sets.where("size > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("rep"), F.count("*").alias("n"))
    copies = saved(classes.where("n > 1"), "copy-classes")
    # Documents with their representative; most sets are alone in their class.
    placed = sets.join(copies, same, "left").select(
        "id", "size", F.when(F.col("id").isNotNull(), F.coalesce("rep", "id")).alias("rep"),
        F.when(F.col("id").isNotNull() & F.col("n").isNotNull(), F.col("n")).otherwise(1).alias("copies"))
    placed = saved(placed, "classes")

    # Saved for its size: without copies to speak of, leaving them out needs no shuffle of the parts.
    repeats = saved(placed.where("id != rep").select("id"), "copies")
    # The parts take about as much room as the texts, so they aren't saved but made here.
    parts = shingle_parts(docs.where("id is not null"), width, percent).join(repeats, "id", "left_anti").select(
        "id", F.explode("parts").alias("part"))
    # One shuffle serves both the counts and the join; a row is two numbers.
    parts = parts.repartition("part")
    shared = parts.groupBy("part").agg(F.count("*").alias("members"), F.min("id").alias("low"), F.max("id").alias("high"))
    shared = shared.where("low < high").select("part", "members")
    shared = saved(parts.join(shared, "part"), "shared-parts")

    weight = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    pivots = shared.join(weight, "id").groupBy("part").agg(
        F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top")).select("part", (-F.col("top.id")).alias("pivot"))
    members = saved(shared.select("id", "part").join(pivots, "part"), "part-members")

    stars = saved(members.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), "star-pairs")
    sketches = sets.where("size > 0 and id is not null").select("id", "size", "sketch")
    near = saved(_possible_pairs(stars, sketches, percent), "possible-stars")
    alike = saved(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "members")
    lists = saved(shingle_lists(docs.join(alike, "id", "left_semi"), width), "shingle-lists")
    links = saved(_overlaps(near, lists, percent).where("linked").select("a", "b"), "star-links")

    families = saved(connected_components(links), "star-families")
    inside = _open_groups(stars, families, sketches, percent)
    # Few members of open groups have no list yet.
    others = saved(inside.select("id").distinct().join(alike, "id", "left_anti"), "other-members")
    lists = lists.unionByName(saved(shingle_lists(docs.join(others, "id", "left_semi"), width), "other-lists"))
    links = links.unionByName(_links_in_open_groups(inside, lists, percent))
    joined = connected_components(saved(links, "links")).withColumnRenamed("node", "rep")
    n_links = []
    if count_links:
        joined = saved(joined, "components")
        reps = placed.where("id = rep").join(joined, "rep").select("id", "size", "copies", "component")
        joined = joined.join(saved(_count_links(reps, lists, percent), "link-counts"), "rep")
        n_links = [(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")]
    return placed.join(joined, "rep", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component", "rep").alias("component_id"), *n_links)


def _bounded(inside: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Those members of the given groups that may be linked to others, by the token-group matrix."""
    filled = inside.join(lists, "id")
    # Half of each hash will do: shingles taken for equal only raise the bound.
    matrix = filled.select("pivot", "id", F.explode("shingles").alias("shingle")).withColumn(
        "shingle", F.shiftright("shingle", 32).cast("int")).groupBy("pivot", "shingle").agg(
        F.count("*").alias("n"), F.min("id").alias("id"))
    alone = matrix.where("n = 1").groupBy("pivot", "id").agg(F.count("*").alias("alone"))
    bounded = filled.select("pivot", "id", "linked", F.size("shingles").alias("size")).join(
        alone, ["pivot", "id"], "left").withColumn("common", F.col("size") - F.coalesce("alone", F.lit(0)))
    # The best partner has no shingle that this member lacks.
    return bounded.where(_similar(F.col("common"), F.col("size"), F.col("common"), percent)).select("pivot", "id", "size", "linked")


def _open_groups(stars: DataFrame, families: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """pivot, id and whether the member is ``linked`` to the pivot, directly or
    not, of all members that may have links which connect families."""
    inside = stars.select(F.col("b").alias("pivot"), F.col("a").alias("id")).unionByName(
        stars.select(F.col("b").alias("pivot"), F.col("b").alias("id")).distinct())
    inside = saved(inside.join(families.withColumnRenamed("node", "id"), "id", "left").select(
        "pivot", "id", F.coalesce("component", "id").alias("family")), "group-members")
    # A group matters when it has a third member and isn't connected yet.
    groups = inside.groupBy("pivot").agg(
        F.count("*").alias("n"), F.min("family").alias("low"), F.max("family").alias("high"),
        F.max(F.when(F.col("id") == F.col("pivot"), F.col("family"))).alias("home")).where("n > 2 and low < high")
    # The pivot has been compared with all members.
    inside = saved(inside.where("id != pivot").join(groups.select("pivot", "home", "n"), "pivot").select(
        "pivot", "id", "family", (F.col("family") == F.col("home")).alias("linked"), "n"), "unconnected-groups")
    # Comparing all sketches of a group takes the square of its size, so larger groups go to the matrix whole.
    small = inside.where(F.col("n") <= BLOCK_SETS).join(sketches, "id").groupBy("pivot").applyInArrow(
        _possible_partners(percent), "pivot bigint, id bigint, linked boolean")
    return saved(small.unionByName(inside.where(F.col("n") > BLOCK_SETS).select("pivot", "id", "linked")), "open-groups")


def _links_in_open_groups(inside: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect those members of one group that links to pivots
    don't connect and that the token-group matrix can't rule out."""
    bounded = None
    for turn in range(MATRIX_TURNS):
        own = saved(_bounded(inside.where(F.pmod(F.xxhash64("pivot"), F.lit(MATRIX_TURNS)) == turn), lists, percent), "open-members")
        bounded = own if bounded is None else bounded.unionByName(own)
    dealt = _dealt(bounded, "pivot")
    return dealt.join(lists, "id").groupBy("pivot", "low", "high").applyInArrow(_connecting_links(percent), "a bigint, b bigint")
