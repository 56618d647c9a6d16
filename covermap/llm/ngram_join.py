"""Join of a document table with itself on the Jaccard similarity of word n-gram sets.

Every pair of documents that is similar enough is found; nothing is estimated.

1. Documents with equal sets form one class, so copies cost nothing further.
2. Classes are put into tiles. A tile is a band of set sizes together with one part of the
   hash range and the content that a set has in that part. In a band, two similar sets differ
   in at most ``d`` shingles; over ``d + 1`` parts they agree on at least one part, and so
   share a tile. Long boilerplate doesn't fill a tile: all else in that part must agree too.
3. Each class is compared with one pivot. What links to a pivot joins its component, and only
   classes of one tile from different components are compared after that, all of them, in
   blocks of bounded size.
4. A comparison within a block first bounds the overlap from above by the bits in which two
   hashed bitmaps differ, then intersects the sorted shingle arrays exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.llm.components import connected_components
from covermap.llm.shared import in_tasks, stored, tasks
from covermap.llm.words import mix, mix_one, shingle_set, text_slices, word_hashes
from covermap.session import ship_package

FLUSH_TILES = 400_000
BLOCK_CLASSES = 1000
BLOCK_SHINGLES = 1_000_000
SLICES = 16

SETS = "doc_id long, n_shingles long, class long"
TILES = "part int, tiles binary, classes binary"
MEMBERS = "class long, pivot long, tiles long"
CONTENT = "class long, n long, text string"
LINKS = "a long, b long"


# ---- size bands and tiles -------------------------------------------------------------

def band_edges(limit: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each band; a band's sizes differ by a factor of 1.5 at most."""
    edges = [1]
    while edges[-1] < limit:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    return np.array(edges, dtype=np.int64)


_EDGES = band_edges()


@cache
def band_plan(band: int, percent: int) -> tuple[int, int]:
    """Number of parts of a band, and how many empty parts a set may leave unlisted.

    The band holds the pairs whose smaller set has a size of the band. ``d`` is the most
    shingles in which such a pair can differ. With ``d + 1 + spare`` parts a pair agrees on
    more than ``spare`` of them, so a set with at most ``spare`` empty parts always shares a
    filled one. An empty part says nothing about a text, and a tile of it would gather
    unrelated sets; so ``spare`` is two standard deviations above the number of empty parts
    that the band's smallest sets are expected to have. Very small sets have no such number
    and list their empty parts. Bands in which only equal sets are similar have no parts.
    """
    smaller = int(_EDGES[band + 1]) - 1
    larger = 100 * smaller // percent
    d = (smaller + larger) * (100 - percent) // (100 + percent)
    if larger == smaller or not d:
        return 0, 0
    spare = 1
    while spare <= d:
        parts = d + 1 + spare
        empty = parts * exp(-int(_EDGES[band]) / parts)
        needed = ceil(empty + 2 * sqrt(empty))
        if needed <= spare:
            return parts, spare
        spare = needed
    return d + 2, 1


def set_tiles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Tiles of one sorted shingle set: those of its own band, and of the band below when a
    similar smaller set can lie there."""
    n = len(shingles)
    least = -(-percent * n // 100)
    lowest, own = np.searchsorted(_EDGES, [max(least, 1), n], side="right") - 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    found = []
    for band in range(int(lowest), int(own) + 1):
        parts, spare = band_plan(band, percent)
        if not parts:
            continue
        width = (1 << 64) // parts + 1
        cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64(width)
        at = np.concatenate(([0], np.searchsorted(shingles, cuts), [n]))
        tiles = mix(sums[at[1:]] - sums[at[:-1]]
                    + mix(np.arange(parts, dtype=np.uint64) + np.uint64(mix_one(band))))
        empty = at[1:] == at[:-1]
        found.append(tiles if empty.sum() > spare else tiles[~empty])
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def set_class(shingles: np.ndarray) -> int:
    """A hash of the whole set; equal sets form one class."""
    total = int(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64))
    return int(np.array([mix_one(total + len(shingles))], dtype=np.uint64).view(np.int64)[0])


# ---- bitmaps and exact overlap --------------------------------------------------------

def bitmap_words(n: int) -> int:
    """64-bit words of the bitmap of a set of ``n``: a power of two, two bits a shingle or more."""
    return 1 << max(0, (2 * n - 1) // 64).bit_length()


def bitmap(shingles: np.ndarray, words: int) -> np.ndarray:
    """Hashed bitmap of a set. Each shingle flips one bit, so two sets differ in at least as
    many shingles as their bitmaps differ in bits."""
    slots = (shingles % np.uint64(words * 64)).astype(np.int64)
    flips = np.bincount(slots, minlength=words * 64).astype(np.uint8) & 1
    return np.packbits(flips, bitorder="little").view(np.uint64)


def overlap_bounds(one: np.ndarray, others: np.ndarray, n_one: int, n_others: np.ndarray) -> np.ndarray:
    """Most shingles that one set can share with each of the others, from their bitmaps."""
    return (n_one + n_others - np.bitwise_count(others ^ one).sum(axis=1, dtype=np.int64)) // 2


def similar(overlap, n_a, n_b, percent: int):
    """Whether sets of these sizes and overlap are similar enough; takes numbers or arrays."""
    return 100 * overlap >= percent * (n_a + n_b - overlap)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted arrays of distinct values share."""
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum()) if len(b) else 0


# ---- steps that run inside tasks ------------------------------------------------------

def _documents(batches: Iterator[pa.RecordBatch], size: int):
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for begin, end in text_slices(texts):
            hashes, at = word_hashes(texts[begin:end])
            for i in range(begin, end):
                yield ids[i], shingle_set(hashes[at[i - begin] : at[i - begin + 1]], size)


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], limit: int = 20_000):
    held = []
    for row in rows:
        held.append(row)
        if len(held) == limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _read_sets(batches, size):
    rows = ((i, len(s), set_class(s) if len(s) else None) for i, s in _documents(batches, size))
    return _in_batches(rows, ["doc_id", "n_shingles", "class"], [pa.int64()] * 3)


def _read_tiles(batches, size, percent, parts):
    """Tiles of the classes of one task, packed by the task that is to match them."""
    seen, tiles, classes, held = set(), [], [], 0

    def packed():
        all_tiles = np.concatenate(tiles)
        all_classes = np.repeat(np.array(classes, dtype=np.int64), [len(t) for t in tiles])
        part = (all_tiles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        at = np.searchsorted(part[order], np.arange(parts + 1))
        all_tiles, all_classes = all_tiles[order], all_classes[order]
        full = [p for p in range(parts) if at[p] < at[p + 1]]
        return pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()),
            pa.array([all_tiles[at[p] : at[p + 1]].tobytes() for p in full], pa.binary()),
            pa.array([all_classes[at[p] : at[p + 1]].tobytes() for p in full], pa.binary()),
        ], ["part", "tiles", "classes"])

    for _, shingles in _documents(batches, size):
        if not len(shingles) or (key := set_class(shingles)) in seen:
            continue
        seen.add(key)
        found = set_tiles(shingles, percent)
        if len(found):
            tiles.append(found)
            classes.append(key)
            held += len(found)
        if held >= FLUSH_TILES:
            yield packed()
            tiles, classes, held = [], [], 0
    if tiles:
        yield packed()


def _match_tiles(batches):
    """Classes that share tiles with a pivot, and how many.

    A tile's pivot is the first class seen in it, and only that is remembered, so a tile of any
    size takes no more memory than a tile of one. New tiles are merged into the remembered ones
    when they have grown to as many; in order of class, so that tiles of one group of copies
    tend to have the same pivot.
    """
    tiles, pivots = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    new_tiles, new_classes, held = [], [], 0

    def merged():
        nonlocal tiles, pivots, new_tiles, new_classes, held
        added = np.concatenate(new_classes)
        by_class = np.argsort(added, kind="stable")
        t = np.concatenate([tiles, np.concatenate(new_tiles)[by_class]])
        c = np.concatenate([pivots, added[by_class]])
        order = np.argsort(t, kind="stable")
        t, c = t[order], c[order]
        first = np.ones(len(t), dtype=bool)
        first[1:] = t[1:] != t[:-1]
        pivot = c[np.maximum.accumulate(np.where(first, np.arange(len(t)), 0))]
        more = ~first & (pivot != c)
        tiles, pivots = t[first], c[first]
        new_tiles, new_classes, held = [], [], 0
        order = np.lexsort((c[more], pivot[more]))
        pivot, c = pivot[more][order], c[more][order]
        starts = np.flatnonzero(np.r_[True, (pivot[1:] != pivot[:-1]) | (c[1:] != c[:-1])][: len(c)])
        return pa.RecordBatch.from_arrays(
            [pa.array(c[starts]), pa.array(pivot[starts]), pa.array(np.diff(np.append(starts, len(c))))],
            ["class", "pivot", "tiles"])

    for batch in batches:
        for t, c in zip(batch.column("tiles"), batch.column("classes")):
            new_tiles.append(np.frombuffer(t.as_py(), dtype=np.uint64))
            new_classes.append(np.frombuffer(c.as_py(), dtype=np.int64))
            held += len(new_tiles[-1])
            if held > max(FLUSH_TILES, len(tiles)):
                yield merged()
    if held:
        yield merged()


def _read_content(batches, size):
    """Class and set size beside each text. Texts travel on instead of shingle arrays, which are
    three times as large."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        sets = (s for _, s in _documents([batch], size))
        rows = ((set_class(s), len(s), text) for s, text in zip(sets, texts) if len(s))
        yield from _in_batches(rows, ["class", "n", "text"], [pa.int64(), pa.int64(), pa.string()], limit=1000)


def _keep_similar(batches, size, percent):
    """Pairs whose sorted shingle arrays overlap enough. Pairs come grouped by ``b``, whose
    array is kept from one pair to the next."""
    last, second = None, None
    for batch in batches:
        keep = []
        for b, text_a, text_b in zip(*(batch.column(k).to_pylist() for k in ("b", "text_a", "text_b"))):
            if b != last:
                last, second = b, shingle_set(word_hashes([text_b])[0], size)
            first = shingle_set(word_hashes([text_a])[0], size)
            keep.append(similar(overlap(first, second), len(first), len(second), percent))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _link_cell(cell: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that connect the similar classes of one or two blocks.

    Each class is held against those before it, all at once by their bitmaps. Where these leave
    room for enough overlap, the shingle arrays decide, closest bitmaps first. Classes that are
    connected already aren't compared again.
    """
    classes, blocks = cell["class"].to_numpy(), cell["block"].to_numpy()
    labels = np.unique(cell["component"].to_numpy(), return_inverse=True)[1]
    sets = [s for _, s in _documents(cell.select(["class", "text"]).to_batches(), size)]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    words = bitmap_words(int(np.median(sizes)))
    bitmaps = np.stack([bitmap(s, words) for s in sets])
    across = cell["x"][0].as_py() != cell["y"][0].as_py()
    links = []
    for i in range(1, len(sets)):
        open_ = labels[:i] != labels[i]
        if across:
            open_ &= blocks[:i] != blocks[i]
        at = np.flatnonzero(open_)
        bounds = overlap_bounds(bitmaps[i], bitmaps[at], sizes[i], sizes[at])
        possible = similar(bounds, sizes[i], sizes[at], percent)
        at, bounds = at[possible], bounds[possible]
        for j in at[np.argsort(-bounds, kind="stable")]:
            if labels[j] != labels[i] and similar(overlap(sets[i], sets[j]), sizes[i], sizes[j], percent):
                links.append((classes[i], classes[j]))
                labels[labels == labels[j]] = labels[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


# ---- the join -------------------------------------------------------------------------

def _links_to_pivots(members: DataFrame, content: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between each class and the pivot with which it shares most tiles."""
    closest = (members.groupBy("class", "pivot").agg(F.sum("tiles").alias("tiles")).groupBy("class")
               .agg(F.max_by("pivot", F.struct("tiles", "pivot")).alias("b"))
               .select(F.col("class").alias("a"), "b"))
    side = lambda k: content.select(F.col("class").alias(k), F.col("text").alias(f"text_{k}"))
    pairs = closest.join(side("a"), "a").join(side("b"), "b")
    return stored(in_tasks(pairs, partial(_keep_similar, size=size, percent=percent), LINKS))


def _links_in_stars(members: DataFrame, components: DataFrame, content: DataFrame,
                    size: int, percent: int) -> DataFrame:
    """Links between classes that share a tile but no component yet.

    All classes of a tile belong to the star of its pivot. The largest component of a star needs
    no comparison within itself; the rest is compared with it and with each other. Large stars
    are cut into blocks, and each pair of blocks, a cell, is a group of its own, so the largest
    group has the same size whatever the size of the star. Only links leave a cell.
    """
    star = (members.select("pivot", "class").union(members.select("pivot", F.col("pivot").alias("class"))).distinct()
            .join(components.withColumnRenamed("vertex", "class"), "class", "left")
            .join(content.select("class", "n"), "class")
            .select("pivot", "class", "n", F.coalesce("component", "class").alias("component")))
    star = stored(star)
    blocks = lambda rows, n: F.ceil(F.greatest(rows / BLOCK_CLASSES, n / BLOCK_SHINGLES)).cast("long")
    open_stars = (star.groupBy("pivot", "component").agg(F.count("*").alias("rows"), F.sum("n").alias("n"))
                  .groupBy("pivot").agg(F.max(F.struct("rows", "n", "component")).alias("main"),
                                        F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.count("*").alias("components"))
                  .filter("components > 1")
                  .withColumn("small", blocks(F.col("rows"), F.col("n")) == 1)
                  .select("pivot", F.col("main.component").alias("main"),
                          F.when(F.col("small"), 1).otherwise(
                              blocks(F.col("rows") - F.col("main.rows"), F.col("n") - F.col("main.n"))).alias("others"),
                          F.when(F.col("small"), 0).otherwise(
                              blocks(F.col("main.rows"), F.col("main.n"))).alias("mains")))
    in_main = (F.col("component") == F.col("main")) & (F.col("mains") > 0)
    spread = lambda blocks: F.pmod(F.xxhash64("class"), F.greatest(blocks, F.lit(1)))
    # A large star is read in slices, so that its rows don't meet in one task.
    slices = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long")))
    cells = (star.withColumn("slice", F.pmod(F.xxhash64("class"), F.lit(SLICES)))
             .join(open_stars.withColumn("slice", slices), ["pivot", "slice"])
             .withColumn("block", F.when(in_main, F.col("others") + spread(F.col("mains")))
                         .otherwise(spread(F.col("others"))))
             .withColumn("with", F.explode(F.sequence(
                 F.lit(0).cast("long"), F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)))
             .select("pivot", F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y"),
                     "block", "class", "component")
             .join(content.select("class", "text"), "class"))
    ship_package(members.sparkSession)
    return stored(cells.groupBy("pivot", "x", "y").applyInArrow(
        lambda cell: _link_cell(cell, size, percent), LINKS))


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents joined by chains of similar pairs.

    Two documents link when their sets of distinct ``shingle_words``-word shingles have a
    Jaccard similarity of ``percent`` per cent or more. ``documents`` needs ``doc_id`` and
    ``text``; further columns are ignored. Returns one row for each input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to, itself
    included. A null or wordless text has no shingles and links with nothing; a text of fewer
    words than a shingle is one shingle. Rows repeated with one doc_id are kept and link like
    any copies. An empty table gives an empty result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(in_tasks(docs, partial(_read_sets, size=shingle_words), SETS))

    parts = tasks(docs)
    tiles = in_tasks(docs, partial(_read_tiles, size=shingle_words, percent=percent, parts=parts), TILES)
    members = stored(in_tasks(tiles.repartitionById(parts, F.col("part")), _match_tiles, MEMBERS))

    involved = members.select("class").union(members.select("pivot")).distinct()
    bearers = (sets.join(involved, "class", "left_semi").groupBy("class")
               .agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    content = stored(in_tasks(docs.join(bearers, "doc_id", "left_semi"),
                              partial(_read_content, size=shingle_words), CONTENT))

    first = _links_to_pivots(members, content, shingle_words, percent)
    second = _links_in_stars(members, connected_components(first), content, shingle_words, percent)
    groups = connected_components(first.union(second))

    grouped = sets.join(groups.withColumnRenamed("vertex", "class"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component"))
    smallest = (grouped.filter("component is not null").groupBy(F.col("component").alias("of"))
                .agg(F.min("doc_id").alias("smallest")))
    return grouped.join(smallest, F.col("component") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents``, with all their columns, less near duplicates: of each group of
    ``similar_documents``, the document with the smallest doc_id stays. Where ids repeat or are
    null, rows are told apart by their place in the table: the first with that id stays, and a row
    without an id only if its whole group has none."""
    ids = documents.agg(F.count(F.lit(1)), F.countDistinct("doc_id")).first()
    distinct = ids[0] == ids[1]
    if distinct:
        rows = documents.withColumn("__row", F.col("doc_id").cast("long"))
    else:
        rows = stored(documents.withColumn("__row", F.monotonically_increasing_id()))
    groups = similar_documents(rows.select(F.col("__row").alias("doc_id"), "text"), shingle_words, percent)
    if distinct:
        dropped = groups.filter("component_id < doc_id").select(F.col("doc_id").alias("__row"))
    else:
        members = stored(groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row"))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__row"))
        kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first.__row").alias("__row"))
        dropped = members.select("__row").join(kept, "__row", "left_anti")
    dropped = stored(dropped)
    return rows.join(dropped, "__row", "left_anti").select(*documents.columns)
