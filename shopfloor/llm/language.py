"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
byte n-grams tells the languages whose codeword has a 1 there from the others.
A text's bits are then compared with all codewords, each bit counting by how
far its classifier is from undecided; the nearest codeword names the language.
Single wrong bits are corrected, and a text about as near to two codewords is
flagged as ambiguous.

Training is one grouped sum over all labelled texts: n-gram counts by language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import phrases as ph

GRAMS = 4096            # n-grams are counted by hash
ORDERS = (2, 3)
BLOCK_ROWS = 256
SMOOTHING = 0.5
AMBIGUOUS = 0.2         # smallest lead of the nearest codeword, as a share of all losses
UNDETERMINED = "und"


def _gram_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of hashed n-grams by text; ASCII letters lower-cased, other ASCII bytes taken as blanks."""
    data = np.frombuffer(b"  ".join(texts) + b"  ", dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32) * GRAMS, [len(t) + 2 for t in texts])
    codes = LETTER_CODES[data]
    counts = np.zeros(len(texts) * GRAMS, dtype=np.int64)
    for n in ORDERS:
        gram = codes[:len(codes) - n + 1].copy()
        for i in range(1, n):
            gram *= np.uint32(0x9E3779B1)
            gram += codes[i:len(codes) - n + 1 + i]
        gram *= np.uint32(0x85EBCA6B)
        cell = (gram >> np.uint32(20)).astype(np.int32) + owner[:len(gram)]
        counts += np.bincount(cell, minlength=len(counts))
    return counts.reshape(len(texts), GRAMS)


def _letter_codes() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint32)
    codes[65:91] += 32
    kept = (codes >= 128) | ((codes >= 97) & (codes <= 122))
    return np.where(kept, codes, 32).astype(np.uint32)


LETTER_CODES = _letter_codes()


def codewords(n: int) -> np.ndarray:
    """A row of bits for each of ``n`` classes: all ways to part few classes, else the best of many draws."""
    if n < 2:
        return np.zeros((n, 0), dtype=np.int8)
    if n <= 5:
        ways = np.arange(1, 1 << (n - 1))
        return np.array([(ways >> i) & 1 for i in range(n)], dtype=np.int8)
    draw, best, furthest = np.random.default_rng(1), None, -1
    for _ in range(200):
        code = draw.integers(0, 2, (n, 10 * int(np.ceil(np.log2(n)))), dtype=np.int8)
        code = code[:, (code.min(axis=0) == 0) & (code.max(axis=0) == 1)]
        apart = (code[:, None, :] != code[None, :, :]).sum(axis=2) + np.eye(n, dtype=int) * code.shape[1]
        if apart.min() > furthest:
            best, furthest = code, apart.min()
    return best


class LanguageModel:
    """Binary classifiers for the bits of the codewords of ``languages``."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        shares = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
        weights, offsets = [], []
        for bit in self.code.T:
            one, zero = shares[bit == 1].mean(axis=0), shares[bit == 0].mean(axis=0)
            weight = np.log(one) - np.log(zero)
            means = shares @ weight     # what a typical text of each language scores
            low, high = means[bit == 0].max(), means[bit == 1].min()
            middle, half = (low + high) / 2, max((high - low) / 2, 1e-3)
            weights.append(weight / half)
            offsets.append(middle / half)
        self.weights = np.array(weights).reshape(len(weights), GRAMS).T
        self.offsets = np.array(offsets)

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest codeword, its score from 0 to 1 and whether another is about as near."""
        counts = _gram_counts(texts)
        margins = np.clip(counts @ self.weights / np.maximum(counts.sum(axis=1, keepdims=True), 1) - self.offsets, -3, 3)
        signs = 2 * self.code.astype(float) - 1
        loss = np.maximum(0, 1 - margins[:, None, :] * signs[None, :, :])       # hinge loss by text, language, bit
        weight = np.abs(margins) + 1e-9
        far = (loss * weight[:, None, :]).sum(axis=2) / np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        near = np.exp(-2 * (far - far.min(axis=1, keepdims=True)))
        best = far.argmin(axis=1)
        ranked = np.sort(far, axis=1)
        lead = ranked[:, 1] - ranked[:, 0] if far.shape[1] > 1 else np.ones(len(texts))
        return best, 1 / near.sum(axis=1), lead < AMBIGUOUS


def _count_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: labelled texts to n-gram counts by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        for language in set(languages):
            own = batch.filter(pa.array(languages == language))
            own = own.append_column("row", pa.array(np.zeros(own.num_rows, dtype=np.int64)))
            for _, texts in ph.text_blocks([own], "row", rows=BLOCK_ROWS):
                totals[language] = totals.get(language, 0) + _gram_counts(texts).sum(axis=0)
    for language, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used])],
            ["lang", "gram", "n"])


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, lang) that have both.

    The driver receives at most 4,096 sums per language.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")) \
        .where("lang is not null and text is not null")
    sums = rows.mapInArrow(_count_task, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), GRAMS))
    counts[np.searchsorted(languages, found["lang"]), found["gram"]] = found["n"]
    return LanguageModel(languages, counts)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Name the language of every whole text.

    Returns (doc_id, lang_pred, score, ambiguous), a row for each row of
    ``docs``. Texts that are NULL or have no letter are ``und`` with score 0,
    and so are all texts if the model has learned no language.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, known, at = batch.column("doc_id"), batch.column("known").to_numpy(zero_copy_only=False), 0
            batch = batch.append_column("row", pa.array(np.arange(batch.num_rows)))
            for rows, texts in ph.text_blocks([batch], "row", rows=BLOCK_ROWS):
                best, score, close = np.full(len(rows), len(names) - 1), np.zeros(len(rows)), np.ones(len(rows), dtype=bool)
                if len(names) > 1:
                    best, score, close = model.predict(texts)
                sure = known[rows] & (len(names) > 1)
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(at, len(rows)), pa.array(np.where(sure, names[best], UNDETERMINED), pa.string()),
                     pa.array(np.where(sure, score, 0.0)), pa.array(close | ~sure)],
                    ["doc_id", "lang_pred", "score", "ambiguous"])
                at += len(rows)

    text = F.col("text").cast("string")
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("known"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(task, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def language_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = predict_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
