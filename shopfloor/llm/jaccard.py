"""Exact Jaccard similarity join of documents, as a join in a metric space.

A document is the set of its word shingles. The Jaccard distance, one minus
intersection over union, is a metric, so distances to a few pivots tell which
documents can be close to each other. The join goes from coarse to fine:

1. *Rings and classes.* Documents are dealt into rings by set size, their
   distance from the empty set; a document also joins the ring below, where
   smaller partners may lie. In a ring the shingles are split into so many
   classes by fingerprint that two linked sets, which differ in few shingles,
   are equal within at least one class that is not empty. Documents that share
   such a class form the first regions. Unrelated documents, all at distance
   one from any pivot, never meet, and documents that share no more than a
   passage hardly ever do.
2. *Voronoi regions.* A region too large for one task gets pivots. Each
   document goes to its nearest pivot's region and, by the triangle
   inequality, to every region whose pivot is at most twice the link distance
   farther away: no linked pair is separated. Regions split again until they
   are small. A region in which every document links with the pivot is one
   group already and needs no further work.
3. *Exact join.* Within a small region the same steps run in memory, down to
   comparisons of whole sets. Where pivots do not thin a region out, as with
   texts around one common passage, only sets that share a rare shingle are
   compared.

Only links that connect something new are written, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import phrases as ph
from shopfloor.llm.components import connected_components, local_roots
from shopfloor.llm.staging import stage

SHINGLE_WORDS = 5
PERCENT = 80
BLOCKS_PER_PARTITION = 4
# Shingles that one task compares at a time (8 bytes each).
REGION_SHINGLES = 2_000_000
PIVOTS = 8
SHARED = 22
SPOILERS = 1.9
LEAF = 24

LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
DEALT = pa.schema([("parent", pa.int64()), ("doc_id", pa.int64()), ("pivot", pa.int64()), ("linked", pa.bool_()),
                   ("shingles", pa.binary())])
SETS = pa.schema([("region", pa.int64()), ("doc_id", pa.int64()), ("shingles", pa.binary())])


# Shingle sets

def _sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, and where each text's set begins (and ends)."""
    words, bounds = ph.words_by_document([t.lower() for t in texts])
    first, last = bounds[:-1], bounds[1:]
    length = last - first
    n = np.where(length >= size, length - size + 1, np.minimum(length, 1))
    ends = np.cumsum(n)
    place = np.arange(int(n.sum())) - np.repeat(ends - n, n) + np.repeat(first, n)
    found = ph.sequence_hashes(words, place, np.minimum(place + size, np.repeat(last, n)))
    for a, b in zip(ends - n, ends, strict=True):
        found[a:b].sort()
    owner = np.repeat(np.arange(len(texts)), n)
    keep = ph.runs(found, owner)
    return found[keep], np.searchsorted(owner[keep], np.arange(len(texts) + 1))


def _describe(size: int):
    """Task function: texts to the size and the identity of their sets."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in ph.text_blocks(batches, "doc_id"):
            sets, bounds = _sets(texts, size)
            sums = [np.append(np.uint64(0), np.cumsum(ph.mix(sets ^ ph.U64(salt)))) for salt in (1, 2)]
            marks = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids, np.diff(bounds), *marks)], ["doc_id", "n_shingles", "set_a", "set_b"])

    return describe


# Rings and classes

def ring_bounds(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each ring; linked sets lie in one ring or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds + [bounds[-1] * 100 // percent + 1])


def class_plan(percent: int, upper: int) -> tuple[int, int]:
    """Classes per table, and marks in all, for sets whose smaller one has ``upper`` shingles at most.

    Linked sets then differ in ``differ`` shingles at most. A class is spoiled
    if one of those falls into it. There are enough marks for ``SHARED`` of
    them to be equal on average, so a linked pair shares none with a chance
    below 1e-9; sets that merely hold the same passage rarely share any.
    """
    differ = upper * (100 - percent) // percent
    if not differ:
        return 1, 0     # only equal sets are linked
    classes = int(np.ceil(differ / SPOILERS)) + 1
    return classes, int(np.ceil(SHARED / (1 - 1 / classes) ** differ))


def _class_marks(sets: np.ndarray, bounds: np.ndarray, percent: int, below: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, fingerprint) of each document's classes in its own ring, or the ring ``below``."""
    n = np.diff(bounds)
    rings = ring_bounds(percent, int(n.max(initial=1)))
    ring = np.searchsorted(rings, n, side="right") - 1 - below
    plans = np.array([class_plan(percent, int(upper) - 1) for upper in rings[1:]])
    classes, marks = plans[np.maximum(ring, 0)].T
    marks = np.where((ring >= 0) & (n > 0), marks, 0)
    owners, found = [], []
    for table in range(int(np.ceil(marks / classes).max(initial=0))):
        docs = np.flatnonzero(marks > table * classes)
        base = np.cumsum(classes[docs]) - classes[docs]
        own = np.repeat(np.arange(len(docs)), n[docs])
        place = np.arange(len(own)) - np.repeat(np.cumsum(n[docs]) - n[docs], n[docs]) + np.repeat(bounds[docs], n[docs])
        values = ph.mix(sets[place] + ph.U64(table * 0x9E3779B97F4A7C15 % (1 << 64)))
        part = (((values >> ph.U64(32)) * classes[docs][own].astype(ph.U64)) >> ph.U64(32)).astype(np.int64)
        cell, values, size = base[own] + part, ph.mix(values), int(classes[docs].sum())
        halves = [np.bincount(cell, (half & ph.U64(0xFFFFFFFF)).astype(float), size).astype(ph.U64)
                  for half in (values, values >> ph.U64(32))]
        owner = np.repeat(docs, classes[docs])
        used = (halves[0] > 0) & (np.arange(size) - np.repeat(base, classes[docs]) < (marks - table * classes)[owner])
        of_table = ph.mix(ring[owner[used]].astype(ph.U64) * ph.U64(4096) + ph.U64(table + 77))
        owners.append(owner[used])
        found.append(ph.mix(halves[0][used] * ph.U64(ph.BASE) + halves[1][used]) ^ of_table)
    if not owners:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=ph.U64)
    return np.concatenate(owners), np.concatenate(found)


def _stars(marks: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that hold a mark under its smallest id, and distinct links (smallest id, other id)."""
    order = np.lexsort((ids, marks))
    starts = ph.runs(marks[order])
    least = np.repeat(ids[order][starts], np.diff(np.append(starts, len(order))))
    other = ids[order]
    differ = least != other
    links = np.stack([least[differ], other[differ]], axis=1)
    links = np.unique(links, axis=0) if len(links) else links
    return order[starts], links[:, 0], links[:, 1]


PACKED = "block int, ids binary, marks binary"


def _pack(size: int, percent: int, blocks: int):
    """Task function: texts to class marks packed by block; links found here travel along."""

    def row(block, ids, marks):
        return pa.RecordBatch.from_arrays(
            [pa.array(block, pa.int32()), pa.array(ids, pa.binary()), pa.array(marks, pa.binary())],
            ["block", "ids", "marks"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (ids, texts) in enumerate(ph.text_blocks(batches, "doc_id")):
            sets, bounds = _sets(texts, size)
            if not len(sets):
                continue
            found = [_class_marks(sets, bounds, percent, below) for below in (0, 1)]
            owner, marks = (np.concatenate(x) for x in zip(*found, strict=True))
            owner = ids[owner]
            first, a, b = _stars(marks, owner)
            if len(a):
                yield row([(turn * 7919 + int(ids[0])) % blocks], [np.concatenate([a, b]).tobytes()], [None])
            owner, marks = owner[first], marks[first]
            block = (marks % ph.U64(blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            owner, marks, block = owner[order], marks[order], block[order]
            cuts = ph.runs(block)
            spans = list(zip(cuts, np.append(cuts[1:], len(block)), strict=True))
            yield row(block[cuts], [owner[i:j].tobytes() for i, j in spans], [marks[i:j].tobytes() for i, j in spans])

    return pack


def _meet(table: pa.Table) -> pa.Table:
    """Task function: one block of marks to one link for each document that shares some."""
    ids, marks, known = [], [], []
    for own, mark in zip(table.column("ids").to_pylist(), table.column("marks").to_pylist(), strict=True):
        (known if mark is None else ids).append(np.frombuffer(own, dtype=np.int64))
        if mark is not None:
            marks.append(np.frombuffer(mark, dtype=ph.U64))
    a = [x[:len(x) // 2] for x in known]
    b = [x[len(x) // 2:] for x in known]
    if ids:
        _, left, right = _stars(np.concatenate(marks), np.concatenate(ids))
        a.append(left)
        b.append(right)
    own, row = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    root = local_roots(len(own), *np.split(row, 2))
    hangs = root != np.arange(len(own))
    return pa.table([own[root[hangs]], own[hangs]], schema=LINKS)


# Voronoi regions

class _Region:
    """Sets of one region in memory; links found so far as component labels."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.seen = np.zeros(len(self.codes) + 1, dtype=np.int64)
        self.percent, self.reach = percent, 1 - percent / 100
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def measure(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Distance of each member from the pivot; every link found is recorded."""
        own = self.codes[self.starts[pivot]:self.starts[pivot] + self.sizes[pivot]]
        self.seen[own] = 1
        if 8 * len(members) > len(self.sizes):
            shared = np.add.reduceat(self.seen[self.codes], self.starts)[members]
        else:
            shared = np.array([self.seen[self.codes[s:s + n]].sum() for s, n in
                               zip(self.starts[members], self.sizes[members], strict=True)])
        self.seen[own] = 0
        union = self.sizes[members] + self.sizes[pivot] - shared
        for other in members[100 * shared >= self.percent * union]:
            if self.group[other] != self.group[pivot]:
                self.links.append((pivot, other))
                self.group[self.group == self.group[other]] = self.group[pivot]
        return 1 - shared / union

    def join(self, members: np.ndarray) -> None:
        """Find links until members that are linked, directly or not, share a group."""
        if (self.group[members] == self.group[members[0]]).all():
            return
        if len(members) > LEAF:
            chosen = [members[0]]
            far = [self.measure(members[0], members)]
            while len(chosen) < PIVOTS:
                nearest = np.min(far, axis=0)
                if nearest.max() <= self.reach:
                    break
                chosen.append(members[int(nearest.argmax())])
                far.append(self.measure(chosen[-1], members))
            nearest = np.min(far, axis=0)
            cells = [members[d <= nearest + 2 * self.reach + 1e-9] for d in far]
            if max(map(len, cells)) <= 0.8 * len(members):
                for cell in cells:
                    self.join(cell)
                return
        groups, counts = np.unique(self.group[members], return_counts=True)
        largest = members[self.group[members] == groups[counts.argmax()]][0]
        for pivot in members:
            # Of two linked members in different groups, one is never in the largest, so its turn comes.
            if self.group[pivot] != self.group[largest]:
                near = self.partners(pivot)
                near = near[self.group[near] != self.group[pivot]]
                if len(near):
                    self.measure(pivot, near)

    @cached_property
    def rare(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each set's rarest shingles, one more than it may lack in a linked set, and who holds them.

        Linked sets share at least one of them. Returns the shingles by set,
        where each set's begin (and end), and holders by shingle likewise.
        """
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.lexsort((self.codes, np.bincount(self.codes)[self.codes], owner))
        most = self.sizes - -(-self.percent * self.sizes // 100) + 1
        kept = order[np.arange(len(order)) - self.starts[owner] < most[owner]]
        codes, owner = self.codes[kept], owner[kept]
        return (codes, np.append(0, np.cumsum(most)), owner[np.argsort(codes, kind="stable")],
                np.append(0, np.cumsum(np.bincount(codes, minlength=len(self.seen)))))

    def partners(self, pivot: int) -> np.ndarray:
        """Every set that may be linked with the pivot: those that share one of its rarest shingles."""
        codes, starts, holders, begins = self.rare
        own = codes[starts[pivot]:starts[pivot + 1]]
        return np.unique(np.concatenate([holders[begins[c]:begins[c + 1]] for c in own]))


def _join_region(percent: int):
    """Task function: the sets of one region to the links that connect them."""

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        region = _Region([np.frombuffer(s, dtype=ph.U64) for s in table.column("shingles").to_pylist()], percent)
        region.join(np.arange(len(ids)))
        a, b = np.array(region.links, dtype=np.int64).reshape(-1, 2).T
        return pa.table([pa.array(ids[a]), pa.array(ids[b])], schema=LINKS)

    return join


def _deal(percent: int):
    """Task function: some sets of a region and its pivots to links and to Voronoi regions.

    A Voronoi region goes by its pivot's doc_id: tasks may get the pivots in different orders.
    """
    reach = 1 - percent / 100

    def deal(sets: pa.Table, pivots: pa.Table) -> pa.Table:
        ids, data = sets.column("doc_id").to_numpy(), sets.column("shingles").to_pylist()
        if not len(ids):
            return DEALT.empty_table()
        size = np.array([len(d) // 8 for d in data])
        all_sets, starts = np.frombuffer(b"".join(data), dtype=ph.U64), np.cumsum(size) - size
        far, linked = [], []
        for pivot in pivots.column("shingles").to_pylist():
            other = np.frombuffer(pivot, dtype=ph.U64)
            shared = np.add.reduceat(np.isin(all_sets, other).astype(np.int64), starts)
            union = size + len(other) - shared
            far.append(1 - shared / union)
            linked.append(100 * shared >= percent * union)
        near = np.array(far) <= np.min(far, axis=0) + 2 * reach + 1e-9
        place, row = np.nonzero(near | np.array(linked))
        stays = near[place, row]
        return pa.table([
            pa.array(np.repeat(sets.column("region").to_numpy()[:1], len(row))), ids[row],
            pivots.column("doc_id").to_numpy()[place], np.array(linked)[place, row],
            pa.array([data[r] if s else None for r, s in zip(row, stays, strict=True)], pa.binary())], schema=DEALT)

    return deal


def _split(sets: DataFrame, percent: int, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Split regions over ``limit`` shingles; return small regions and the links found on the way."""
    links: list[DataFrame] = []
    small: list[DataFrame] = []
    turn = 0
    while True:
        size = F.sum(F.octet_length("shingles") / 8).alias("size")
        large = sets.groupBy("region").agg(size).where(F.col("size") > limit).checkpoint()
        if large.isEmpty():
            small.append(sets)
            break
        # One row for every ``limit`` shingles at most, so it fits every task.
        small.append(sets.join(F.broadcast(large), "region", "left_anti"))
        sets = sets.join(F.broadcast(large.select("region")), "region")
        drawn = F.xxhash64("doc_id", F.lit(turn))
        parts = large.select("region", F.ceil(4 * F.col("size") / limit).cast("int").alias("parts"))
        pivots = stage(sets.groupBy("region", F.pmod(drawn, F.lit(PIVOTS)).alias("slot")) \
            .agg(F.min_by(F.struct("doc_id", "shingles"), drawn).alias("pivot")).select("region", "pivot.*") \
            .join(F.broadcast(parts), "region") \
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))), "pivots")
        dealt = stage(sets.join(F.broadcast(parts), "region").withColumn("part", F.pmod(drawn, "parts").cast("int"))
                      .groupBy("region", "part").cogroup(pivots.groupBy("region", "part")).applyInArrow(
            _deal(percent), "parent long, doc_id long, pivot long, linked boolean, shingles binary"), "regions")
        links.append(dealt.where("linked and doc_id != pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))
        cells = dealt.where("shingles is not null").groupBy("parent", "pivot") \
            .agg(size, F.every("linked").alias("done")).join(large.select(F.col("region").alias("parent"),
                                                                         F.col("size").alias("whole")), "parent") \
            .where("not done").select("parent", "pivot", (F.col("size") > 0.8 * F.col("whole")).alias("dense"), "size")
        cells = dealt.where("shingles is not null").join(cells, ["parent", "pivot"])
        region = F.xxhash64("parent", "pivot", F.lit(turn)).alias("region")
        small.append(_block_pairs(cells.where("dense"), region, limit))
        sets = cells.where("not dense").select(region, "doc_id", "shingles")
        turn += 1
    out = small[0]
    for more in small[1:]:
        out = out.union(more)
    return out, links


def _block_pairs(cells: DataFrame, region, limit: int) -> DataFrame:
    """Regions that pivots do not thin out: blocks of documents, each paired with each other."""
    blocks = F.ceil(2 * F.col("size") / limit).cast("int")
    own = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks")).cast("int")
    return cells.withColumn("blocks", blocks).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select(F.xxhash64(region, F.least("own", "other"), F.greatest("own", "other")).alias("region"),
                "doc_id", "shingles")


def _set_rows(size: int):
    """Task function: texts of a region's documents to their sets."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions, at = batch.column("region").to_numpy(), 0
            for ids, texts in ph.text_blocks([batch], "doc_id"):
                sets, bounds = _sets(texts, size)
                data = [sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(regions[at:at + len(ids)]), pa.array(ids), pa.array(data, pa.binary())], schema=SETS)
                at += len(ids)

    return rows


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                    region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    A document's set holds its distinct runs of ``shingle_words`` words, with
    A-Z lower-cased; a shorter text is one shingle. Returns (doc_id,
    n_shingles, component_id), where component_id is the smallest doc_id that
    links lead to, the document itself included. NULL texts and texts without
    words have an empty set and link with nothing. Rows without a doc_id are
    not returned; rows that repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stage(texts.mapInArrow(_describe(shingle_words),
                                  "doc_id long, n_shingles long, set_a long, set_b long"), "sets")
    first = F.min("doc_id").alias("first")
    # Stored, as a join with an aggregate by its own keys is never split at a hot set.
    equal = stage(sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(first), "equal-sets")
    copies = sets.join(equal, ["set_a", "set_b"]).where("doc_id != first") \
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    blocks = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = texts.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    shared = distinct.mapInArrow(_pack(shingle_words, percent, blocks), PACKED).groupBy("block").applyInArrow(_meet, "a long, b long")
    regions = connected_components(shared)
    several = regions.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stage(regions.join(several, "component").join(sets.withColumnRenamed("doc_id", "id"), "id").select(
        F.col("component").alias("region"), F.col("id").alias("doc_id"), "n_shingles"), "members")
    large = members.groupBy("region").agg(F.sum("n_shingles").alias("size")).where(F.col("size") > region_shingles)
    large = large.select("region").checkpoint()

    def with_sets(some: DataFrame) -> DataFrame:
        return texts.join(some, "doc_id").select("region", "doc_id", "text") \
            .mapInArrow(_set_rows(shingle_words), "region long, doc_id long, shingles binary")

    # At most one region for every ``region_shingles`` shingles of the corpus is large, so their ids fit every task.
    small, found = [with_sets(members.join(F.broadcast(large), "region", "left_anti"))], []
    if not large.isEmpty():
        parts, found = _split(stage(with_sets(members.join(F.broadcast(large), "region")), "large-regions"),
                              percent, region_shingles)
        small.append(parts)
    links = copies
    for sets_of_regions in small:
        links = links.union(sets_of_regions.groupBy("region").applyInArrow(_join_region(percent), "a long, b long"))
    for more in found:
        links = links.union(more)
    groups = connected_components(links)
    return sets.join(groups, sets.doc_id == groups.id, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def ngram_jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), 4, 85)
