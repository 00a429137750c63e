"""Removing passages that repeat across documents.

The reference is the whole corpus in the order of document ids, indexed in
blocks by phrase: every run of ``window`` consecutive words, with the first
place where it starts. Every phrase of a document is looked up in the index.
Consecutive phrases that are found at consecutive places of one earlier
document make a factor, a copy of reference text; texts themselves are not
compared. Phrases that straddle the end of a factor are looked up like all
others, so passages stitched together from several documents are found whole.

Phrases are compared by two independent fingerprints of 64 and 24 bits. One of
64 bits alone is not enough: a corpus of some billion phrases may hold two
different ones that share it, and clean words would be cut.

Phrases go to blocks by their seed, the smallest fingerprint of eight words
within them. Neighbouring phrases mostly share it, so they travel, and come
back, as runs. Phrases that repeat within a task's own documents are resolved
there and only their first holder is sent on: a passage that a third of the
corpus shares reaches its block once per task and text block, not once per
document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm import phrases as ph

WINDOW = 50
SEED_WORDS = 8
BLOCKS_PER_PARTITION = 4
CHECK_BYTES = 3
CHECK_SALT = 0x9E3779B97F4A7C15

PACKED = pa.schema([("block", pa.int32())] + [(c, pa.binary()) for c in ("docs", "starts", "lengths", "phrases", "checks")])
FACTORS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("n_words", pa.int32()),
                     ("source_id", pa.int64()), ("source_start", pa.int32())])
FACTOR_TYPE = "doc_id long, start int, n_words int, source_id long, source_start int"


def _seeds(words: np.ndarray, window: int) -> np.ndarray:
    """Smallest fingerprint of SEED_WORDS (or fewer) words within each phrase."""
    size = min(SEED_WORDS, window)
    least, span, wanted = ph.phrase_hashes(words, size), 1, window - size + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _checks(words: np.ndarray, window: int) -> np.ndarray:
    """Second fingerprint of every phrase, as three bytes."""
    found = ph.phrase_hashes(ph.mix(words ^ ph.U64(CHECK_SALT)), window)
    return found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CHECK_BYTES]


def _first_holders(phrases: np.ndarray, checks: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each row, the row that holds the same phrase first, by document and place."""
    check = checks.astype(np.int32) @ np.array([1, 1 << 8, 1 << 16], dtype=np.int32)
    order = np.lexsort((places, docs, check, phrases))
    starts = ph.runs(phrases[order], check[order])
    first = np.empty(len(order), dtype=np.int64)
    first[order] = np.repeat(order[starts], np.diff(np.append(starts, len(order))))
    return first


def _longest(doc: np.ndarray, start: np.ndarray, n: np.ndarray, window: int) -> list[int]:
    """Greedy choice of factors, in order of document and start, that cover the same words as all of them.

    Of the factors that begin before the last one's end, or right at it, the next is the one that reaches farthest.
    """
    # Rows that repeat a document's id begin anew; within one text, later factors also end later.
    anew = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] <= (start + n - window)[:-1]))[:len(doc)]
    text = np.cumsum(anew) << 32
    following = np.searchsorted(text + start, text + start + n, side="right") - 1
    following = np.maximum(following, np.arange(len(doc)) + 1).tolist()
    used, row = [], 0
    while row < len(following):
        used.append(row)
        row = following[row]
    return used


def _factors(docs: np.ndarray, places: np.ndarray, first: np.ndarray, window: int) -> pa.RecordBatch:
    """Greedy factors from phrases, in order of document and place, and their first holders' rows."""
    copied = np.flatnonzero(docs[first] != docs)
    doc, at, src, src_at = docs[copied], places[copied], docs[first[copied]], places[first[copied]]
    step = np.arange(len(copied))
    starts = ph.runs(doc, at - step, src, src_at - step)
    n = np.diff(np.append(starts, len(copied))) + window - 1
    used = _longest(doc[starts], at[starts], n, window)
    starts, n = starts[used], n[used]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t.type) for x, t in zip(
            (doc[starts], at[starts], n, src[starts], src_at[starts]), FACTORS, strict=True)],
        schema=FACTORS)


def _pack(window: int, blocks: int):
    """Task function: texts to phrases packed by block; factors found here travel along."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (ids, texts) in enumerate(ph.text_blocks(batches, "doc_id")):
            by_id = np.argsort(ids, kind="stable")
            ids, texts = ids[by_id], [texts[i] for i in by_id]
            words, bounds = ph.words_by_document(texts)
            if len(words) < window:
                continue
            owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
            whole = np.flatnonzero(owner[:len(words) - window + 1] == owner[window - 1:])
            if not len(whole):
                continue
            phrases, checks = ph.phrase_hashes(words, window)[whole], _checks(words, window)[whole]
            block = (ph.mix(_seeds(words, window)[whole]) % ph.U64(blocks)).astype(np.int32)
            docs, places = ids[owner[whole]], (whole - bounds[owner[whole]]).astype(np.int32)
            first = _first_holders(phrases, checks, docs, places)
            known = _factors(docs, places, first, window)
            if known.num_rows:
                yield _known_rows(known, (turn * 7919 + int(ids[0])) % blocks)
            sent = np.flatnonzero(docs[first] == docs)
            yield from _packed_rows(docs[sent], places[sent], block[sent], phrases[sent], checks[sent])

    return pack


def _known_rows(known: pa.RecordBatch, block: int) -> pa.RecordBatch:
    """Finished factors as one row of the packed form, without phrases."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, FACTORS) as out:
        out.write_batch(known)
    row = [[block], [sink.getvalue().to_pybytes()], [None], [None], [None], [None]]
    return pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(row, PACKED, strict=True)], schema=PACKED)


def _packed_rows(docs, places, block, phrases, checks) -> Iterator[pa.RecordBatch]:
    """One row per block: runs of neighbouring phrases, and the fingerprints of each phrase."""
    order = np.argsort(block, kind="stable")
    docs, places, block, phrases, checks = docs[order], places[order], block[order], phrases[order], checks[order]
    starts = ph.runs(docs, places - np.arange(len(places)), block)
    lengths = np.diff(np.append(starts, len(docs))).astype(np.int32)
    cuts = ph.runs(block)
    run_cuts = np.append(np.searchsorted(starts, cuts), len(starts))
    cuts_end = np.append(cuts, len(docs))
    columns = [block[cuts],
               [docs[starts[a:b]].tobytes() for a, b in zip(run_cuts[:-1], run_cuts[1:], strict=True)],
               [places[starts[a:b]].tobytes() for a, b in zip(run_cuts[:-1], run_cuts[1:], strict=True)],
               [lengths[a:b].tobytes() for a, b in zip(run_cuts[:-1], run_cuts[1:], strict=True)],
               [phrases[a:b].tobytes() for a, b in zip(cuts_end[:-1], cuts_end[1:], strict=True)],
               [checks[a:b].tobytes() for a, b in zip(cuts_end[:-1], cuts_end[1:], strict=True)]]
    yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(columns, PACKED, strict=True)], schema=PACKED)


def _parse_block(window: int):
    """Task function: one reference block's phrases to factors."""

    def parse(table: pa.Table) -> pa.Table:
        found, parts = [], []
        for docs, places, lengths, phrases, checks in zip(*(table.column(c).to_pylist() for c in PACKED.names[1:]), strict=True):
            if phrases is None:
                found += pa.ipc.open_stream(docs).read_all().to_batches()
            else:
                parts.append((docs, places, lengths, phrases, checks))
        if parts:
            kinds = (np.int64, np.int32, np.int32, ph.U64, np.uint8)
            docs, places, lengths, phrases, checks = (
                np.frombuffer(b"".join(column), dtype=kind) for column, kind in zip(zip(*parts, strict=True), kinds, strict=True))
            ends = np.cumsum(lengths)
            places = np.repeat(places, lengths) + np.arange(len(phrases), dtype=np.int64) - np.repeat(ends - lengths, lengths)
            docs = np.repeat(docs, lengths)
            found.append(_factors(docs, places, _first_holders(phrases, checks.reshape(-1, CHECK_BYTES), docs, places), window))
        return pa.Table.from_batches(found, schema=FACTORS)

    return parse


def find_factors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Parse every document against all documents with smaller ids.

    Returns one row per factor: (doc_id, start, n_words, source_id,
    source_start), positions counted in words. Every word of ``doc_id`` that
    lies in a run of ``window`` words which also occurs in a document with a
    smaller id is covered by a factor, and no other word. Factors may overlap
    and one long copy can come back as several. Documents without an id take
    no part; NULL texts have no words. Rows that repeat a doc_id count as one
    document.
    """
    spark = docs.sparkSession
    blocks = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.where(F.col("doc_id").isNotNull()) \
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(_pack(window, blocks), "block int, docs binary, starts binary, lengths binary, phrases binary, checks binary")
    return packed.groupBy("block").applyInArrow(_parse_block(window), FACTOR_TYPE)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: drop the covered words of each text."""
    for batch in batches:
        texts, spans = batch.column("text").cast(pa.large_binary()), batch.column("spans")
        kept, n_words, n_removed = [], [], []
        for text, pairs in zip(texts, spans, strict=True):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            if pairs.is_valid:
                cover = np.zeros(len(words) + 1, dtype=np.int64)
                start, size = (pairs.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(cover, start, 1)
                np.add.at(cover, start + size, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        out = [batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
               pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(out, ["row", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut repeated passages out of every document's text.

    A word goes when it lies in a run of ``window`` consecutive words that
    also occurs in a document with a smaller doc_id; runs are judged on the
    texts as given. Returns (row, n_words, n_removed, kept), where ``row`` is
    a struct of all the document's columns as given and ``kept`` the remaining
    words joined by one space. Every row comes back: NULL and empty texts have
    no words, and a row without a doc_id keeps all of its words.
    """
    spans = find_factors(docs, window).groupBy("doc_id") \
        .agg(F.collect_list(F.struct("start", "n_words")).alias("spans"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").cast("long").alias("doc_id"))
    joined = rows.join(spans, "doc_id", "left").select(
        "row", F.col("row.text").cast("string").alias("text"), "spans")
    found = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
    return joined.mapInArrow(_cut, T.StructType([joined.schema["row"], *found]))


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with their repeated passages cut, in the columns given.

    Texts that lose nothing stay as they are, white space included; ``n_chars``,
    if there is such a column, follows the text. No row is dropped.
    """
    def value(name: str) -> Column:
        column, cut = F.col(f"row.`{name}`"), F.col("n_removed") > 0
        changed = {"text": F.col("kept"), "n_chars": F.length("kept")}.get(name)
        return column if changed is None else F.when(cut, changed).otherwise(column).alias(name)

    return remove_repeats(docs, window).select(*[value(c) for c in docs.columns])


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Digest of every document after its repeated passages of 50 words are cut."""
    out = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return out.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
