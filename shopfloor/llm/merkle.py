"""A tamper-evident manifest of a corpus: a persistent Merkle tree.

Every document is a leaf. Per source, runs of 16 nodes become their hash until
one is left, the source's subroot; the subroots make the root in the same way.
The tree is persistent: a changed document never alters it, but starts a
version of its own. That version copies only the nodes on the way from the
changed leaf to the root and shares all others with the tree, so it costs a
few hashes, however large the corpus is.

Leaves are worked on in aligned blocks of whole subtrees, so the nodes and the
copies inside a block never leave its task. The tops of the blocks are the
leaves of the next, 256 times smaller tree, and so on. On the way back every
block is told the siblings above it. With these its versions continue up to
their own roots, each in the task of its block: no task holds the upper tree.
"""

from __future__ import annotations

from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage
from shopfloor.operators.keys import with_serial_ids

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN_BITS = 4                # 16 nodes have one parent
BLOCK_LEVELS = 2            # levels that a block closes: 256 leaves
BLOCK_BITS = RUN_BITS * BLOCK_LEVELS
DIGEST = 64                 # characters

NODES = pa.schema([("tree", pa.int64()), ("n", pa.int64()), ("place", pa.int64()), ("digest", pa.string())])
WAYS = pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("way", pa.list_(pa.string())), ("top", pa.string())])
VERSIONS = pa.schema([("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
                      ("proof_sha256", pa.string()), ("folded_root", pa.string()), ("copied", pa.list_(pa.string()))])


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of fields in turn: ``-`` for NULL, else the number of UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in fields.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


class Block:
    """The subtree over an aligned block of leaves; ``n`` is the number of leaves of its whole tree."""

    def __init__(self, leaves: list[str], n: int):
        self.levels: list[str] = []     # digests of a level, one after the other
        nodes = "".join(leaves)
        while len(self.levels) < BLOCK_LEVELS and n > 1:
            self.levels.append(nodes)
            step = DIGEST << RUN_BITS
            nodes = "".join(_digest(nodes[at:at + step]) for at in range(0, len(nodes), step))
            n = -(-n >> RUN_BITS)
        self.top = nodes

    def way(self, leaf: int) -> list[str]:
        """Siblings on the way up: for each level those to the left and those to the right."""
        out = []
        for nodes in self.levels:
            first = (leaf >> RUN_BITS) * (DIGEST << RUN_BITS)
            run = nodes[first:first + (DIGEST << RUN_BITS)]
            at = (leaf - (leaf >> RUN_BITS << RUN_BITS)) * DIGEST
            out += [run[:at], run[at + DIGEST:]]
            leaf >>= RUN_BITS
        return out


def copy_path(leaf: str, way: list[str]) -> list[str]:
    """The leaf and its ancestors up to the root, made from the siblings on its way."""
    copied = [leaf]
    for left, right in zip(way[::2], way[1::2], strict=True):
        copied.append(_digest(left + copied[-1] + right))
    return copied


def _sorted_block(nodes: pa.Table) -> tuple[pa.Table, Block]:
    nodes = nodes.sort_by("place")
    return nodes, Block(nodes.column("digest").to_pylist(), nodes.column("n")[0].as_py())


def _close(nodes: pa.Table) -> pa.Table:
    """Task function: a block to its top, a node of the next tree."""
    nodes, block = _sorted_block(nodes)
    tree, n, place = (nodes.column(c)[0].as_py() for c in ("tree", "n", "place"))
    return pa.table([[tree], [-(-n >> BLOCK_BITS)], [place >> BLOCK_BITS], [block.top]], schema=NODES)


def _descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Task function: a block and the way up from its top to the way up from each of its nodes."""
    nodes, block = _sorted_block(nodes)
    way, top = above.column("way")[0].as_py(), above.column("top")[0].as_py()
    return pa.table([nodes.column("tree"), nodes.column("place"), [block.way(i) + way for i in range(nodes.num_rows)],
                     [top] * nodes.num_rows], schema=WAYS)


def _block() -> Column:
    return F.shiftright("place", BLOCK_BITS).alias("block")


def _schema(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _tops(nodes: DataFrame) -> DataFrame:
    return stage(nodes.groupBy("tree", _block()).applyInArrow(_close, _schema(NODES)), "merkle-tops")


def _ways(nodes: DataFrame) -> DataFrame:
    """For every node of some trees (tree, n, place, digest) the siblings up to its tree's top, and that top.

    Each round works on a table 256 times smaller than the last.
    """
    if nodes.where("n > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("way"), F.col("digest").alias("top"))
    above = _ways(_tops(nodes)).withColumnRenamed("place", "block")
    return stage(nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "block"))
                 .applyInArrow(_descend, _schema(WAYS)), "merkle-ways")


def _versions(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Task function: a block of leaves and the way up from its top to proofs and versions."""
    leaves, block = _sorted_block(leaves)
    upper, subroot, root = (above.column(c)[0].as_py() for c in ("way", "subroot", "root"))
    digests, changed = leaves.column("digest").to_pylist(), leaves.column("changed").to_pylist()
    proofs, folded, copied = [], [], []
    for i, (old, new) in enumerate(zip(digests, changed, strict=True)):
        way = block.way(i) + upper
        path = copy_path(new or old, way)
        proofs.append(_digest("".join(way)))
        folded.append(path[-1])
        copied.append(path if new else None)
    n = leaves.num_rows
    return pa.table([leaves.column("doc_id"), digests, [subroot] * n, [root] * n, proofs, folded, copied], schema=VERSIONS)


def manifest(docs: DataFrame, changed: Column | None = None) -> DataFrame:
    """The tree over all documents, and a version of it for each changed one.

    Documents that ``changed`` gives a text other than NULL are changed ones;
    each has a version in which it alone holds that text. Returns (doc_id,
    leaf, subroot, root, proof_sha256, folded_root, copied), one row for each
    document:

    - ``proof_sha256``: hash of the siblings on the way from leaf to root,
    - ``folded_root``: the root that these siblings give with the document as
      it is, or with its changed text,
    - ``copied``: the nodes that the document's version does not share with
      the tree, from the changed leaf to the version's root; NULL for
      unchanged documents.

    Leaves are ordered by doc_id, NULL first, then by digest, so rows that
    repeat a doc_id are leaves of their own in a defined order; sources by
    UTF-8 bytes, NULL first. An empty table gives no rows.
    """
    values = {name: F.col(name) for name in FIELDS}
    new = F.lit(None).cast("string") if changed is None else changed
    new_leaf = F.when(new.isNotNull(), leaf_digest({**values, "text": new}))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       leaf_digest(values).alias("digest"), new_leaf.alias("changed"))
    in_order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("changed")]
    ranked = stage(with_serial_ids(rows, in_order, "rank"), "merkle-leaves")
    sizes = ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("n"))
    sources = stage(with_serial_ids(sizes, [F.col("source").asc_nulls_first()], "turn"), "merkle-sources")
    leaves = stage(ranked.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", "n", (F.col("rank") - F.col("tree")).alias("place"), "digest", "changed", "doc_id"), "merkle-placed")

    ways = _ways(_tops(leaves.select("tree", "n", "place", "digest")))
    subroots = ways.where("place = 0").select(F.col("tree").alias("of"), F.col("top").alias("digest"))
    n_sources = sources.count()
    to_root = _ways(stage(sources.join(subroots, F.col("tree") == F.col("of")).select(
        F.lit(0).cast("long").alias("tree"), F.lit(n_sources).cast("long").alias("n"), F.col("turn").alias("place"), "digest"),
        "merkle-subroots"))
    to_root = sources.join(to_root.select("place", F.col("way").alias("last"), F.col("top").alias("root")),
                           F.col("turn") == F.col("place")).select(F.col("tree").alias("of"), "last", "root")
    above = ways.join(to_root, F.col("tree") == F.col("of")).select(
        "tree", F.col("place").alias("block"), F.concat("way", "last").alias("way"), F.col("top").alias("subroot"), "root")
    return leaves.groupBy("tree", _block()).cogroup(above.groupBy("tree", "block")).applyInArrow(_versions, _schema(VERSIONS))


def tampered_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all documents, checked against a fifth of them that had their capitals lower-cased."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = manifest(docs, F.when(tampered, F.translate("text", ascii_uppercase, ascii_lowercase)))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"), "copied")
