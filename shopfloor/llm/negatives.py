"""Mining hard negatives: rows that score close to an anchor's positives but are none.

Vectors are stored by column, in blocks. An anchor reads the columns of a block
in the order in which its own numbers fall, the largest first. After every few
columns the smallest and largest numbers of those still unread bound what each
row can yet gain or lose. Rows that can no longer be among the best of any
score window leave the set of candidates, so later columns are read for ever
fewer rows. What remains at the end has exact scores.

Two such scans follow each other: the first finds each anchor's positives, the
best rows of its own label, and the second the best rows of other labels within
the window that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage
from shopfloor.llm.vectors import as_matrix, usable_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
LOWEST, HIGHEST = 30, 90        # percent of the positive's score
BLOCK_ROWS = 4096
PACK_ROWS = 256
COLUMNS_AT_ONCE = 16
EXACT = 2**53                   # integers up to here are exact as doubles
FOUND = pa.schema([("anchor_id", pa.int64()), ("turn", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def best_in_windows(anchor: np.ndarray, columns: np.ndarray, least: np.ndarray, most: np.ndarray, ids: np.ndarray,
                    rows: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, scores) of the best ``k`` of ``rows`` within each window of scores, both ends included.

    ``columns`` holds a block's numbers by column, ``least`` and ``most`` the
    bounds of each. Ties go to smaller ids.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * least, anchor * most])[:, order]
    gain = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)    # most that the columns from a place on can add
    loss = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
    scores = np.zeros(len(rows), dtype=columns.dtype)
    for at in range(0, len(order), COLUMNS_AT_ONCE):
        read = order[at:at + COLUMNS_AT_ONCE]
        scores = scores + anchor[read] @ (columns[read] if len(rows) == columns.shape[1] else columns[np.ix_(read, rows)])
        unread = min(at + COLUMNS_AT_ONCE, len(order))
        low, high = scores + loss[unread], scores + gain[unread]
        open_ = np.zeros(len(rows), dtype=bool)
        for lower, upper in windows:
            possible = (high >= lower) & (low <= upper)
            sure = low[(low >= lower) & (high <= upper)]
            if len(sure) > k:
                possible &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
            open_ |= possible
        rows, scores = rows[open_], scores[open_]
    found = []
    for lower, upper in windows:
        inside = np.flatnonzero((scores >= lower) & (scores <= upper))
        inside = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
        found.append((rows[inside], scores[inside]))
    return found


def _by_column(table: pa.Table) -> pa.Table:
    """Task function: a block of vectors to one row that holds them by column."""
    numbers = as_matrix(table.column("numbers"))
    return pa.table({"dim": table.column("dim")[:1], "block": table.column("block")[:1],
                     "ids": [table.column("vec_id").to_numpy().tobytes()], "kinds": [table.column("kind").to_numpy().tobytes()],
                     "columns": [np.ascontiguousarray(numbers.T).tobytes()]})


def _scan(k: int, same_kind: bool):
    """Task function: (some anchors, a block) to the best ``k`` rows of the block in each window of each anchor."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.slice(0).to_pylist()):
            ids, kinds = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "kinds"))
            columns = np.frombuffer(row["columns"], dtype=np.int64).reshape(row["dim"], -1)
            anchors = np.array([a["numbers"] for a in row["anchors"]])
            if float(np.abs(columns).max()) * float(np.abs(anchors).max()) * row["dim"] < EXACT:
                columns, anchors = columns.astype(float), anchors.astype(float)
            least, most = columns.min(axis=1), columns.max(axis=1)
            out = []
            for anchor, numbers in zip(row["anchors"], anchors, strict=True):
                rows = np.flatnonzero(((kinds == anchor["kind"]) == same_kind) & (ids != anchor["vec_id"]))
                windows = [(w["lower"], w["upper"]) for w in anchor["windows"]]
                for turn, (best, scores) in enumerate(best_in_windows(numbers, columns, least, most, ids, rows, windows, k)):
                    out.append((np.full(len(best), anchor["vec_id"]), np.full(len(best), turn, dtype=np.int32),
                                ids[best], scores.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], schema=FOUND)

    return task


def _best(blocks: DataFrame, n_blocks: int, anchors: DataFrame, n_anchors: int, k: int, same_kind: bool) -> DataFrame:
    """Each anchor's best ``k`` rows of the same or of other kinds for each of its windows, ranked from 1.

    Anchors go in packs to every block, which is stored once and never copied.
    """
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pack = F.pmod(F.xxhash64("vec_id"), F.lit(-(-n_anchors // PACK_ROWS) or 1)).alias("pack")
    packs = anchors.groupBy("dim", pack).agg(F.collect_list(F.struct("vec_id", "kind", "numbers", "windows")).alias("anchors")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).repartition(parts, "dim", "block")
    found = packs.join(blocks, ["dim", "block"]).select("dim", "anchors", "ids", "kinds", "columns") \
        .mapInArrow(_scan(k, same_kind), "anchor_id long, turn int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "turn").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: float = SCALE) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score within a window.

    Numbers x count as floor(scale * x); scores are inner products with the
    anchor and must fit 64 bits; higher ones come first and ties go to the
    smaller vec_id. Anchors are the rows that ``is_anchor`` picks by vec_id.
    Their positives are the first ``positives`` other rows of the same label.
    The window lies between ``lowest`` and ``highest`` percent of a positive's
    score, both included. Returns (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score) with up to ``negatives`` rows a positive,
    ranked from 1.

    Rows without a vec_id or label, and vectors that are NULL or empty or hold
    a NULL or non-finite number, take no part. Rows that repeat a vec_id count
    as one, and only vectors of equal length are compared.
    """
    numbers = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x).cast("long")).alias("numbers")
    rows = usable_vectors(table.where("label is not null"), "label")
    vectors = stage(rows.select("vec_id", F.xxhash64("label").alias("kind"), F.size("embedding").alias("dim"), numbers), "numbers")
    n, n_anchors = vectors.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    n_blocks = -(-n // BLOCK_ROWS) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block")
    blocks = stage(vectors.select("*", block).groupBy("dim", "block").applyInArrow(
        _by_column, "dim int, block int, ids binary, kinds binary, columns binary"), "columns")

    all_scores = F.array(F.struct(F.lit(float("-inf")).alias("lower"), F.lit(float("inf")).alias("upper")))
    anchors = vectors.where(is_anchor)
    near = stage(_best(blocks, n_blocks, anchors.withColumn("windows", all_scores), n_anchors, positives, True), "positives")
    score = F.col("score").cast("decimal(38,0)")
    window = F.struct(F.ceil(score * lowest / 100).cast("double").alias("lower"),
                      F.floor(score * highest / 100).cast("double").alias("upper"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", window.alias("window")))).alias("ranked")) \
        .select("vec_id", F.transform("ranked", lambda x: x["window"]).alias("windows"))
    far = _best(blocks, n_blocks, anchors.join(windows, "vec_id"), n_anchors, negatives, False)
    positive = near.select("anchor_id", (F.col("rank") - 1).alias("turn"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return far.join(positive, ["anchor_id", "turn"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with a seventh of the labels moved on by one."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
