"""Jaccard join of documents on word n-grams, exact at any size.

Two documents link when their sets of word n-grams overlap by a given share of
their union. The join loses no such pair and never lists all pairs of a group:

1. Documents with equal sets count as one.
2. Linked sets differ in few n-grams. Dealing a set into more parts than that
   number leaves some parts equal in both, so only sets with enough equal parts
   can link. Parts that very many sets share count only where a set has too few
   others. The connected groups of such sets are the candidates.
3. Each group is compared in tiles ordered by set size. A tile skips sizes too
   far apart, bounds the overlap from above by the differing bits of hashed
   bitmaps, and intersects the sorted n-gram arrays of what is left. Sets that
   are already connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refillwise.llm.components import components
from refillwise.llm.storage import stored
from refillwise.llm.words import Texts, distinct_per_text, mix, text_slices

TILE_SHINGLES = 4_000_000
BITMAP_WORDS = 16
RUN_PAIRS = 32
NEEDED_BITS = 12
NO_PART = 2**62


def _size_levels() -> np.ndarray:
    """First set size of each level; sizes within a level differ by at most half."""
    first = [1]
    while first[-1] < 2**40:
        first.append(first[-1] * 3 // 2 + 1)
    return np.array(first, np.int64)


LEVELS = _size_levels()


def _part_keys(owner: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set index, key) such that two sets with at least the given similarity share enough keys.

    The last NEEDED_BITS bits of a key say how many its set shares with each
    similar one; the other bits are equal for equal parts. A set is dealt into parts at the level of its own size and at that of its
    largest possible partner, where both meet. Empty parts are left out when
    enough others remain to make an equal one certain.
    """
    own = np.searchsorted(LEVELS, sizes, side="right") - 1
    top = np.searchsorted(LEVELS, sizes * 100 // percent, side="right") - 1
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(int((top - own).max(initial=0)) + 1):
        level = own + step
        differing = 2 * (LEVELS[level + 1] - 1) * (100 - percent) // (100 + percent)
        # Where no difference is possible, equal sets have already been merged.
        parts = np.where((level <= top) & (differing > 0), differing + 1 + (differing + 5) // 6, 0)
        base = np.concatenate([[0], np.cumsum(parts)])
        use = parts[owner] > 0
        place = base[owner[use]] + (mix(shingles[use] + np.uint64(1)) % parts[owner[use]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(base[-1], np.uint64)
        np.add.at(sums, place, mix(shingles[use] ^ np.uint64(0x5BD1E995)))
        whose = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(base[-1]) - base[whose]
        filled = sums != 0
        more = np.bincount(whose[filled], minlength=len(sizes)) - differing
        keep = filled | (more <= 0)[whose]
        at = (level[whose] * 2**40 + number).astype(np.uint64)
        needed = np.clip(more, 1, 2**NEEDED_BITS - 1).astype(np.uint64)[whose[keep]]
        key = mix(sums[keep] + mix(at[keep])) >> np.uint64(NEEDED_BITS) << np.uint64(NEEDED_BITS)
        found.append((whose[keep], key | needed))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owners and values of the distinct n-grams of each text, their number, and a hash of the whole set."""
    read = Texts(texts)
    owner, values = distinct_per_text(*read.shingles(width))
    sizes = np.bincount(owner, minlength=len(texts))
    whole = np.zeros(len(texts), np.uint64)
    np.add.at(whole, owner, mix(values))
    return owner, values, sizes, mix(whole + sizes.astype(np.uint64))


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order].view(np.int64)))


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_id (hash of the set) and the keys it shares with similar sets."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, values, sizes, whole = _sets(batch.column("text"), width)
            keys = _lists(*_part_keys(owner, values, sizes, percent), batch.num_rows)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(whole.view(np.int64)), keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "keys"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, set_id long, keys array<long>")


def _runs(key: np.ndarray, node: np.ndarray, going_on: int) -> pa.RecordBatch:
    """What runs of equal keys show: all pairs of sets in a short run, the members of a long one.

    A pair (a, b) comes with the number of keys that it needs to share, a member
    of a run of more than RUN_PAIRS sets with its key's part and the number for
    the set itself. The run of the part ``going_on`` is a long one, however few rows are left.
    """
    part, needs = key >> NEEDED_BITS, key & (2**NEEDED_BITS - 1)
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
    size = np.diff(np.append(first, len(part)))
    end, length = np.repeat(first + size, size), np.repeat(size, size)
    common = (length > RUN_PAIRS) | (part == going_on)
    found, left = [], np.flatnonzero(~common)
    for step in range(1, RUN_PAIRS):
        left = left[left + step < end[left]]
        found.append((left, left + step))
    a, b = (np.concatenate(x) for x in zip(*found))
    members, none = np.flatnonzero(common), pa.nulls
    columns = {
        "a": pa.array(np.concatenate([np.maximum(node[a], node[b]), node[members]])),
        "b": pa.concat_arrays([pa.array(np.minimum(node[a], node[b])), none(len(members), pa.int64())]),
        "needed": pa.array(np.concatenate([np.maximum(needs[a], needs[b]), needs[members]])),
        "part": pa.concat_arrays([none(len(a), pa.int64()), pa.array(part[members])]),
    }
    return pa.RecordBatch.from_pydict(columns)


def _runs_of_equal_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs and members from rows sorted by key; a run may go on in the next batch."""
    key, node, going_on = np.zeros(0, np.int64), np.zeros(0, np.int64), NO_PART
    for batch in batches:
        key = np.concatenate([key, batch.column("key").to_numpy()])
        node = np.concatenate([node, batch.column("set_id").to_numpy()])
        if not len(key):
            continue
        part = key >> NEEDED_BITS
        done = int(np.searchsorted(part, part[-1]))
        long = len(key) - done > RUN_PAIRS or part[-1] == going_on
        done = len(key) if long else done
        yield _runs(key[:done], node[:done], going_on)
        going_on = part[-1] if long else NO_PART
        key, node = key[done:], node[done:]
    yield _runs(key, node, going_on)


def _candidates(sets: DataFrame) -> DataFrame:
    """Links a, b between sets that may be similar; similar sets are connected by them.

    Similar sets share at least ``needed`` keys. So each set may drop its
    ``needed - 1`` most common keys: the rarest key that two similar sets share is
    still there in both. This frees most documents of the keys of passages that
    very many share. Keys of short runs all stay, and their pairs need as many
    fewer shared keys as the sets have dropped.
    """
    by_set = sets.groupBy("set_id").agg(F.first("keys").alias("keys"))
    keys = by_set.select("set_id", F.explode("keys").alias("key"))
    runs = keys.repartition(F.shiftright("key", NEEDED_BITS)).sortWithinPartitions("key")
    shared = stored(runs.mapInArrow(_runs_of_equal_keys, "a long, b long, needed long, part long"), "shared-keys")

    members = shared.where("part is not null").select(F.col("a").alias("set_id"), "needed", "part")
    sizes = members.groupBy("part").agg(F.count("*").alias("n_sets"))
    most_common_first = Window.partitionBy("set_id", "needed").orderBy(F.desc("n_sets"), "part")
    ranked = members.join(sizes, "part").withColumn("dropped", F.row_number().over(most_common_first) < F.col("needed"))
    ranked = stored(ranked.select("set_id", "part", "dropped"), "common-keys")
    kept = ranked.where("not dropped")
    centres = kept.groupBy("part").agg(F.min("set_id").alias("b"))
    stars = kept.join(centres, "part").select(F.col("set_id").alias("a"), "b").distinct()

    dropped = ranked.where("dropped").groupBy("set_id").agg(F.count("*").alias("n"))
    pairs = shared.where("part is null").groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("needed").alias("needed"))
    for end in ("a", "b"):
        pairs = pairs.join(dropped.select(F.col("set_id").alias(end), F.col("n").alias(f"dropped_{end}")), end, "left")
    near = pairs.where("shared + greatest(coalesce(dropped_a, 0), coalesce(dropped_b, 0)) >= needed")
    return near.select("a", "b").unionByName(stars)


def _compare(sizes: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets in ascending order of size that join two groups not yet connected.

    Only a set marked ``left`` is compared with one marked ``right``.
    """
    bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for row, values in zip(bits, sets):
        place = values % np.uint64(BITMAP_WORDS * 64)
        np.bitwise_or.at(row, (place // np.uint64(64)).astype(np.int64), np.uint64(1) << (place % np.uint64(64)))
    label = np.arange(len(sets))
    stop = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for i, values in enumerate(sets):
        near = slice(i + 1, stop[i])
        wanted = (right[near] & left[i]) | (left[near] & right[i])
        others = i + 1 + np.flatnonzero(wanted & (label[near] != label[i]))
        if not len(others):
            continue
        both = sizes[i] + sizes[others]
        differing = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        most = (both - differing) // 2
        for j in others[most * (100 + percent) >= percent * both]:
            if label[j] == label[i]:
                continue
            larger = sets[j]
            common = np.count_nonzero(larger[np.minimum(np.searchsorted(larger, values), len(larger) - 1)] == values)
            if 100 * common >= percent * (len(values) + len(larger) - common):
                label[label == label[j]] = label[i]
                yield i, j


def _tile_links(tiles: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each tile (columns tile, left, right, set_id, shingles); returns links a, b."""

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        order = np.argsort(sizes, kind="stable")
        node = table.column("set_id").to_numpy()[order]
        left, right = (table.column(x).to_numpy(zero_copy_only=False)[order] for x in ("left", "right"))
        pairs = np.array(list(_compare(sizes[order], [sets[i] for i in order], left, right, percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": node[pairs[:, 0]], "b": node[pairs[:, 1]]})

    return tiles.groupBy("tile").applyInArrow(compare, "a long, b long")


def _similar_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int, tile_shingles: int) -> DataFrame:
    """Links between different sets, enough of them to connect all sets that similarity connects."""
    groups = stored(components(_candidates(sets)).withColumnRenamed("component", "tile_group"), "candidate-groups")

    one_each = sets.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles")).alias("one")).select("set_id", "one.*")
    members = groups.join(one_each, groups.node == one_each.set_id)
    # A group is cut into blocks of at most about tile_shingles n-grams.
    blocks = members.groupBy("tile_group").agg(F.ceil(F.sum("n_shingles") / tile_shingles).alias("n_blocks"))
    members = members.join(blocks, "tile_group").select("doc_id", "set_id", "tile_group", "n_blocks")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, values, sizes, whole = _sets(batch.column("text"), width)
            ends = np.cumsum(sizes)
            shingles = [values[e - n : e].tobytes() for e, n in zip(ends, sizes)]
            rows = pa.RecordBatch.from_arrays(
                [pa.array(whole.view(np.int64)), batch.column("tile_group"), batch.column("n_blocks"), pa.array(shingles, pa.binary())],
                ["set_id", "tile_group", "n_blocks", "shingles"],
            )
            # A repeated doc_id also brings texts with other sets.
            yield rows.filter(pa.array(whole.view(np.int64) == batch.column("set_id").to_numpy()))

    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    candidates = texts.join(members, texts.text_id.eqNullSafe(members.doc_id)).select("text", "set_id", "tile_group", "n_blocks")
    contents = stored(candidates.mapInArrow(read, "set_id long, tile_group long, n_blocks long, shingles binary"), "candidate-sets")

    # First every block meets the group's first block, which connects most of a
    # large group of copies; then what stayed apart meets the whole group.
    block = F.pmod(F.xxhash64("set_id"), "n_blocks")
    tile = F.when(block == 0, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(F.array(block))
    first = contents.select(
        "set_id", "shingles", "tile_group", (block == 0).alias("left"), F.lit(True).alias("right"), F.explode(tile).alias("number")
    )
    links = stored(_tile_links(first.withColumn("tile", F.struct("tile_group", "number")), percent), "similar-sets")
    large = contents.where("n_blocks > 1")
    if large.isEmpty():
        return links
    joined = components(links)
    large = large.join(joined, large.set_id == joined.node, "left").drop("node")
    large = large.withColumn("component", F.coalesce("component", "set_id"))
    counts = large.groupBy("tile_group", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("tile_group").agg(F.max(F.struct("n", "component")).component.alias("main"))
    large = stored(large.join(main, "tile_group").withColumn("apart", F.expr("component <> main")), "large-groups")
    apart = large.where("apart").groupBy("tile_group").agg(F.ceil(F.sum(F.length("shingles")) / 8 / tile_shingles).alias("n_apart"))
    large = large.join(apart, "tile_group")
    own = F.pmod(F.xxhash64("set_id"), "n_apart")
    as_right = large.select(
        "set_id", "shingles", "tile_group", F.lit(False).alias("left"), F.lit(True).alias("right"),
        F.explode(F.sequence(F.lit(0), F.col("n_apart") - 1)).alias("row"), block.alias("number"),
    )
    as_left = large.where("apart").select(
        "set_id", "shingles", "tile_group", F.lit(True).alias("left"), F.lit(False).alias("right"),
        own.alias("row"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("number"),
    )
    second = as_right.unionByName(as_left).withColumn("tile", F.struct("tile_group", "row", "number"))
    return links.unionByName(stored(_tile_links(second, percent), "similar-sets"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """Per document row: doc_id, n_shingles and component_id, its group of near duplicates.

    Words are compared with A-Z read as a-z. A document's set holds its distinct
    runs of ``width`` words; with fewer words, all of them as one run. Documents
    link when 100 * intersection >= percent * union, and component_id is the
    smallest doc_id that links reach. A text that is null or has no word links
    with nothing and is its own group, with 0 n-grams. Rows that repeat a
    doc_id each get a row; a null doc_id stays null and never names a group
    that has another one. Other columns are ignored.
    """
    sets = stored(shingle_sets(docs, width, percent), "shingle-sets")
    filled = sets.where("n_shingles > 0")
    links = _similar_sets(docs, filled, width, percent, tile_shingles)
    groups = components(links).select(F.col("node").alias("set_id"), "component")
    smallest = filled.groupBy("set_id").agg(F.min("doc_id").alias("low")).join(groups, "set_id", "left")
    smallest = smallest.withColumn("component", F.coalesce("component", "set_id"))
    lowest = smallest.groupBy("component").agg(F.min("low").alias("component_id"))
    named = smallest.join(lowest, "component").select("set_id", "component_id")
    rows = sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    return rows.select("doc_id", "n_shingles", F.expr("if(n_shingles = 0, doc_id, component_id)").alias("component_id"))


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, with all its columns.

    Documents without a doc_id are kept. Rows that repeat a kept doc_id all stay.
    """
    groups = near_duplicates(docs, width, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
