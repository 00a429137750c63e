"""Tables of embedding vectors, and their near-duplicates by cosine.

Near-duplicates are found with random hyperplanes. The signs of a vector's
projections, cut into several short codes, put it into one bucket per table;
close vectors share at least one bucket almost surely. Inside a bucket every
pair is verified with its exact cosine, once: in the first table in which the
two meet. Pairs are only counted and joined into groups there, never written
out, and equal vectors are folded into one beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import phrases as ph
from shopfloor.llm.components import connected_components, local_roots
from shopfloor.llm.staging import stage

COSINE = 0.98
TABLES = 32
BITS = 16               # signs per table; at a cosine of 0.98 all tables miss a pair with a chance of 1e-6
SEED = 11
BUCKET_ROWS = 2000      # larger buckets are compared in parts
PAIRS_AT_ONCE = 50_000
BLOCKS_PER_PARTITION = 4


def usable_vectors(table: DataFrame, *columns: str) -> DataFrame:
    """Rows with a vec_id and a vector of finite numbers: (vec_id, embedding as doubles, ``columns``).

    Rows that repeat a vec_id count as one, the smallest.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where("vec_id is not null").select("vec_id", *columns, values.alias("embedding"))
    names = [*columns, "embedding"]
    return rows.groupBy("vec_id").agg(F.min(F.struct(*names)).alias("row")).select("vec_id", "row.*") \
        .where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of numbers, all of one length, as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sign(tables: int, bits: int):
    """Task function: add each vector's signs, ``bits`` (at most 16) for each table."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dim").to_numpy()
            for dim in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dim))
                planes = np.random.default_rng(SEED).standard_normal((dim, tables * bits))
                above = (as_matrix(part.column("embedding")) @ planes >= 0).reshape(-1, tables, bits)
                codes = (above * (1 << np.arange(bits))).sum(axis=2).astype(np.uint16)
                yield part.append_column("codes", pa.array([row.tobytes() for row in codes], pa.binary()))

    return task


def _pairs(starts: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within runs that begin at ``starts``, some at a time."""
    ends = np.repeat(np.append(starts[1:], size), np.diff(np.append(starts, size)))
    partners = ends - np.arange(size) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < size:
        to = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, side="right")) - 1)
        left = np.repeat(np.arange(at, to), partners[at:to])
        yield left, left + 1 + np.arange(len(left)) - np.repeat(total[at:to] - total[at], partners[at:to])
        at = to


def _verify(cosine: float):
    """Task function: buckets to each vector's number of close ones and a member of its group."""

    def task(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("vec_id", "ascending")])
        ids, copies, turn = (table.column(c).to_numpy() for c in ("vec_id", "copies", "turn"))
        part, across = (table.column(c).to_numpy(zero_copy_only=False) for c in ("part", "across"))
        vectors = as_matrix(table.column("embedding"))
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), dtype=np.uint16).reshape(len(ids), -1)
        length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        links, left, right = np.zeros(len(ids), dtype=np.int64), [], []
        for a, b in _pairs(ph.runs(table.column("bucket").to_numpy()), len(ids)):
            new = ((codes[a] == codes[b]).argmax(axis=1) == turn[a]) & (~across[a] | (part[a] != part[b]))
            a, b = a[new], b[new]
            close = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (length[a] * length[b]) >= cosine
            a, b = a[close], b[close]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            left.append(a)
            right.append(b)
        found = np.flatnonzero(links)
        root = local_roots(len(ids), np.concatenate(left), np.concatenate(right)) if left else ids
        return pa.table({"vec_id": ids[found], "other": ids[root[found]], "links": links[found]})

    return task


def near_vectors(table: DataFrame, cosine: float = COSINE, tables: int = TABLES, bits: int = BITS) -> DataFrame:
    """Link vectors of equal label whose cosine is ``cosine`` or more.

    Returns (vec_id, n_links, component_id), a row for each vec_id: how many
    others it is linked with, and the smallest vec_id that links lead to,
    itself included. Vectors without a label, and those that are NULL, empty
    or zero or hold a NULL or non-finite number, link with nothing, and
    neither do vectors of different lengths. Rows without a vec_id are left
    out; rows that repeat one count as one vector.
    """
    spark = table.sparkSession
    usable = usable_vectors(table, "label").where("label is not null") \
        .where(F.exists("embedding", lambda x: x != 0)).withColumn("dim", F.size("embedding"))
    of_vector = [F.xxhash64(F.lit(i), "label", "embedding").alias(f"key{i}") for i in (0, 1)]
    vectors = stage(usable.select("*", *of_vector), "vectors")
    equal = vectors.groupBy("key0", "key1").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    single = vectors.join(equal.select(F.col("first").alias("vec_id"), "copies"), "vec_id") \
        .select("vec_id", "copies", "label", "dim", "embedding")
    kind = single.schema["label"].dataType.simpleString()
    signed = stage(single.mapInArrow(
        _sign(tables, bits), f"vec_id long, copies long, label {kind}, dim int, embedding array<double>, codes binary"), "signs")

    turns = signed.select("vec_id", "label", "dim", "codes", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("turn"))
    code = F.substring("codes", F.col("turn") * 2 + 1, F.lit(2))
    buckets = turns.select("vec_id", "turn", F.xxhash64("label", "dim", "turn", code).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(2 * F.col("n") / BUCKET_ROWS).cast("int")
    met = buckets.join(shared, "bucket").withColumn("parts", F.when(F.col("n") > BUCKET_ROWS, parts).otherwise(1)) \
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumn("across", F.col("part") != F.col("with"))
    blocks = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pair = F.xxhash64("bucket", F.least("part", "with"), F.greatest("part", "with"))
    return _grouped(met.withColumn("bucket", pair).withColumn(
        "block", F.when(F.col("parts") > 1, pair).otherwise(F.pmod("bucket", F.lit(blocks)))), signed, vectors, equal, table, cosine)


def _grouped(met: DataFrame, signed: DataFrame, vectors: DataFrame, equal: DataFrame, table: DataFrame,
             cosine: float) -> DataFrame:
    """Verify the vectors that met, then give every vec_id its links and component."""
    found = stage(met.select("vec_id", "turn", "bucket", "part", "across", "block").join(
        signed.select("vec_id", "copies", "dim", "embedding", "codes"), "vec_id")
        .groupBy("block", "dim").applyInArrow(_verify(cosine), "vec_id long, other long, links long"), "vector-links")
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    of_group = equal.join(links, "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    of_vector = vectors.select("vec_id", "key0", "key1").join(of_group, ["key0", "key1"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return table.where("vec_id is not null").select(F.col("vec_id").cast("long")).distinct().join(of_vector, "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.98 or more within a label; the smallest vec_id of each is kept."""
    found = near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
