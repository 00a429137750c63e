"""A quality classifier made of a few readable rules.

Small decision trees are grown on statistics of labelled texts. Every path from
a root to a node becomes a rule, a conjunction of bounds on statistics. A
logistic regression with a lasso penalty then weighs the rules and drops most
of them. The rest is compiled into one Spark column expression, so scoring
needs no model object: each text gets its statistics and Spark adds up the
weights of the rules that hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm import phrases as ph
from shopfloor.llm.staging import stage

TRAINING_ROWS = 30_000
TREES = 12
DEPTH = 4
LASSO = 0.0005
THRESHOLD = 0.7
BLOCK_ROWS = 2000

KINDS = ["lower", "upper", "digit", "space", "line_end", "stop", "symbol", "wide"]
STATISTICS = ["n_words", "word_length", "distinct_words", "repeated_next", "top_word", *[f"{k}_share" for k in KINDS],
              "words_per_line", "shouted_words", "marked_words"]


def _byte_kinds() -> np.ndarray:
    """Index into KINDS for every byte of a UTF-8 text."""
    kind = np.full(256, KINDS.index("symbol"), dtype=np.int64)
    for name, values in {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58),
                         "space": (9, 11, 12, 13, 32), "line_end": (10,), "stop": b".,", "wide": range(128, 256)}.items():
        kind[list(values)] = KINDS.index(name)
    return kind


BYTE_KINDS = _byte_kinds()


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """A row of STATISTICS for every whole text; shares are of bytes or words, 0 for empty texts."""
    n, bounds = len(texts), np.cumsum([0] + [len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    kinds = BYTE_KINDS[data]
    owner = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.bincount(owner * len(KINDS) + kinds, minlength=n * len(KINDS)).reshape(n, -1).astype(float)
    counts[:, KINDS.index("line_end")] -= 1     # the one that ends each text here
    size = np.maximum(np.diff(bounds) - 1, 1)

    words, starts = ph.hash_words(data.tobytes())
    of = owner[starts]
    per_text = np.bincount(of, minlength=n)
    n_words = np.maximum(per_text, 1)
    order = np.lexsort((words, of))
    first = ph.runs(of[order], words[order])
    times = np.diff(np.append(first, len(order)))
    top = np.zeros(n)
    np.maximum.at(top, of[order][first], times)
    again = np.bincount(of[1:], weights=(words[1:] == words[:-1]) & (of[1:] == of[:-1]), minlength=n) if len(of) else 0
    letters = counts[:, KINDS.index("lower")] + counts[:, KINDS.index("upper")] + counts[:, KINDS.index("wide")]

    after = np.minimum(starts + 1, len(data) - 1)
    shouted = (kinds[starts] == KINDS.index("upper")) & (kinds[after] == KINDS.index("upper"))
    ends = np.flatnonzero((kinds[:-1] == KINDS.index("symbol")) & np.isin(kinds[1:], (KINDS.index("space"), KINDS.index("line_end"))))
    columns = [per_text, letters / n_words, np.bincount(of[order][first], minlength=n) / n_words, again / n_words,
               top / n_words, *(counts / size[:, None]).T, per_text / (counts[:, KINDS.index("line_end")] + 1),
               np.bincount(of, weights=shouted, minlength=n) / n_words, np.bincount(owner[ends], minlength=n) / n_words]
    return np.stack(columns, axis=1).astype(float)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, a struct of numbers on the whole ``text``, to every row, in place of a column called so."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, at = [i for i, c in enumerate(batch.schema.names) if c != "_text"], 0
            batch = batch.append_column("_row", pa.array(np.arange(batch.num_rows)))
            for rows, texts in ph.text_blocks([batch], "_row", "_text", rows=BLOCK_ROWS):
                found = pa.StructArray.from_arrays([pa.array(c) for c in text_statistics(texts).T], STATISTICS)
                part = batch.slice(at, len(rows))
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in kept], found],
                                                 [*[batch.schema.names[i] for i in kept], "statistics"])
                at += len(rows)

    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "statistics"])
    found = T.StructField("statistics", T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS]))
    return kept.withColumn("_text", F.col("text").cast("string")).mapInArrow(task, T.StructType([*kept.schema.fields, found]))


@dataclass(frozen=True)
class Rule:
    """Bounds that must all hold: (statistic, whether it is above, bound)."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self, statistics: str = "statistics") -> Column:
        fits = F.lit(True)
        for name, above, bound in self.bounds:
            value = F.col(f"{statistics}.{name}")
            fits = fits & ((value > bound) if above else (value <= bound))
        return fits


def tree_rules(description: str) -> set[Rule]:
    """All paths of a tree ensemble, from its printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-+\dE.]+)\)", line)
        if not found:
            path = path if line.strip().startswith("Predict") else []
            continue
        depth, name = len(found[1]), STATISTICS[int(found[3])]
        path = [p for p in path if p[0] < depth] + [(depth, (name, found[4] == ">", float(found[5])))]
        rules.add(Rule(tuple(sorted({bound for _, bound in path}))))
    return rules


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the chance of good quality is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: str = "statistics") -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def train_quality(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> RuleModel:
    """Learn from (doc_id, statistics, quality), where quality is 0 or 1.

    Trees and weights are fitted on about ``max_rows`` rows, chosen by a hash
    of doc_id. Without examples of both kinds, all texts score alike.
    """
    labelled = labelled.where("quality in (0, 1)")
    n, good = labelled.agg(F.count(F.lit(1)), F.sum("quality")).first()
    if not n or good in (0, n):
        return RuleModel(20.0 if good or not n else -20.0, {})
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / n))
    rows = stage(labelled.where(drawn).select("statistics", F.col("quality").cast("double")), "quality-training")
    numbers = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows.select("quality", "statistics.*"))
    forest = RandomForestClassifier(labelCol="quality", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird",
                                    seed=5).fit(numbers)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda r: r.bounds)
    if not rules:
        return RuleModel(float(np.log(good / (n - good))), {})
    held = rows.select("quality", *[r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False)
    fitted = lasso.fit(held.select("quality", "features"))
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w}
    return RuleModel(float(fitted.intercept), weights)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Documents that score ``threshold`` or more, columns and repeated rows as given.

    The rules are learned from the ``quality`` of those documents that
    ``labels`` covers; rows without a doc_id or a label teach nothing.
    """
    marks = labels.select(F.col("doc_id").alias("of"), "quality")
    known = with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics")
    model = train_quality(stage(known.join(marks, F.col("doc_id") == F.col("of")), "quality-labelled"), max_rows)
    scored = with_statistics(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"))
    return scored.where(model.score() >= threshold).select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    marks = spark.read.parquet(f"{tables}/labels.parquet").select(F.col("doc_id").alias("of"), "quality")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = stage(with_statistics(docs).select("doc_id", "statistics"), "quality")
    model = train_quality(known.where(~held_out).join(marks, F.col("doc_id") == F.col("of")))
    scored = known.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
