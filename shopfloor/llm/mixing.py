"""Mixing the sources of a corpus to target weights by systematic sampling.

Every source gets a target, its share of the mix in words. Within a source all
documents expect the same number of copies, target over size. Those
expectations are summed along the documents from small to large, one random
offset is added, and a document is emitted once for each integer that its own
step of the sum crosses. So it appears either just below or just above its
expected number of times, and the words taken miss the target by no more than
about one of the source's largest documents. Of a few random offsets, each
source uses the one that misses its target least.

Everything runs on Spark's built-in functions. Texts are read once, for their
word counts; ranking and sums work on ids and sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage
from shopfloor.operators.keys import ROW_BITS, with_serial_ids

WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
SEED = 20
DRAWS = 16


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Add ``target`` to (source, source_size), both in words.

    Sources take the ``weights`` in turn, by code point with NULL last. They
    divide ``share`` times the whole size by weight; a source stops at
    ``most`` times its own size and the others share what it leaves, by
    weight, until none is above.
    """
    turn = F.pmod(F.col("turn"), F.lit(len(weights))).cast("int") + 1
    weighed = stage(with_serial_ids(sources, [F.col("source").asc_nulls_last()], "turn").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("turn"), "sources")
    limit = most * F.col("source_size")
    budget = share * float(weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, stopped = 0.0, -1
    while True:
        full = limit <= level * F.col("weight")
        now = weighed.agg(F.count(F.when(full, 1)), F.sum(F.when(full, limit)),
                          F.sum(F.when(~full, F.col("weight")))).first()
        if now[0] == stopped:
            break
        stopped = now[0]
        level = (budget - (now[1] or 0)) / now[2] if now[2] else float("inf")
    return weighed.withColumn("target", F.least(limit, level * F.col("weight"))).drop("weight")


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST, seed: int = SEED) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns (doc_id, source, size, n_rows, source_size, target, copies), one
    row for each distinct (doc_id, source, size); ``n_rows`` counts the rows
    that repeat it, each of which is taken ``copies`` times. NULL ids and NULL
    sources are values like others. NULL and empty texts have size 0. Runs
    with the same ``seed`` agree.
    """
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("doc_id")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = docs.select(F.col("doc_id"), F.col("source").cast("string"), word_count("text").alias("size")) \
        .groupBy("source", "size", "doc_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = stage(sizes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()), "mix")
    part = F.shiftright("at", ROW_BITS).alias("part")
    runs = stage(ranked.groupBy("source", part).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("size") * F.col("n_rows")).alias("words")), "mix-runs")
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")) \
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))) \
        .select(F.col("source").alias("of"), F.col("part").alias("of_part"), "before", "source_size", "target",
                F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected"))
    placed = ranked.withColumn("part", part) \
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))) \
        .withColumn("rank", F.col("at") + F.col("before"))

    draws = [(F.pmod(F.xxhash64(F.lit(seed + i), "source"), F.lit(1024)) + 0.5) / 1024 for i in range(DRAWS)]
    misses = [F.abs(F.sum(F.col("size") * F.col("n_rows") * _copies(u)) - F.first("target")) for u in draws]
    offsets = placed.groupBy("source").agg(F.array(*misses).alias("misses")).select(
        F.col("source").alias("of"), F.element_at(
            F.array(*draws), F.array_position("misses", F.array_min("misses")).cast("int")).alias("offset"))
    return placed.drop("of").join(offsets, F.col("source").eqNullSafe(F.col("of"))) \
        .select("doc_id", "source", "size", "n_rows", "source_size", "target", _copies(F.col("offset")).alias("copies"))


def _copies(offset: Column) -> Column:
    """Integers that a document's step of the summed expectations crosses."""
    return F.floor(F.col("expected") * (F.col("rank") + 1) + offset) - F.floor(F.col("expected") * F.col("rank") + offset)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, columns as given."""
    plan = mixing_plan(docs, weights, share, most, seed).where("copies > 0") \
        .select(F.struct("doc_id", "source", "size").alias("of"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("turns"))
    # Whole rows travel as one column, so their names cannot clash with those of the plan.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.struct(F.col("doc_id"), F.col("source").cast("string"), word_count("text")).alias("key"))
    return rows.join(plan, (F.xxhash64("key") == F.xxhash64("of")) & F.col("key").eqNullSafe(F.col("of"))) \
        .select("row", F.explode("turns")).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix weighted 3, 1, 2 by source takes from every document."""
    plan = mixing_plan(spark.read.parquet(f"{tables}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("row")).drop("row")
