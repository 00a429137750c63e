"""Encoding texts to SentencePiece ids, and decoding them, in one pass over each text.

A text is read as a lattice: every boundary between characters gets a pointer
to the piece that ends there in the encoding of the text so far. As in Viterbi
decoding, only the pointers of boundaries that a further piece can still reach
are needed. As soon as the paths behind all of them run through one boundary,
the ids before it are final and leave the window, so a text of any length
needs memory for little more than the longest piece.

Byte-pair vocabularies rank merges instead of scoring paths. There a piece may
follow another exactly if the two would also stand together on their own;
that leaves a single survivor at each boundary, and the ids are those that
merging the whole text would give.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
KEPT_WORDS = 250_000
KEPT_PAIRS = 250_000
LONG_WORD = 64
# Ways to cut a text between pieces, finest first; a vocabulary uses the first that cuts none of its pieces.
PARTS = [f"{SPACE}*[^\\W\\d_²]+|{SPACE}*(?:[^{SPACE}\\n\\w]|[\\d_²])+|{SPACE}+|\\n",
         f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s).+"]
BATCH_ROWS = 500
NORMAL, UNKNOWN, BYTE = 1, 2, 6
TOKEN_IDS = ("token_ids", T.ArrayType(T.IntegerType()))
DECODED = ("decoded", T.StringType())
Task = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class PieceEncoder:
    """A byte-pair SentencePiece vocabulary, with memory for frequent words."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or spec.normalizer_spec.name != "identity" \
                or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only byte-pair vocabularies that leave texts as they are can be used")
        self.prefix = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        kinds = [(i, p.piece, p.score, p.type) for i, p in enumerate(spec.pieces)]
        self.ids = {piece: i for i, piece, _, kind in kinds if kind == NORMAL}
        self.rank = {piece: score for _, piece, score, kind in kinds if kind == NORMAL}
        self.bytes = {int(piece[3:5], 16): i for i, piece, _, kind in kinds if kind == BYTE}
        self.unknown = next(i for i, _, _, kind in kinds if kind == UNKNOWN)
        self.text = [piece.replace(SPACE, " ").encode() if kind == NORMAL else b"" for _, piece, _, kind in kinds]
        self.text[self.unknown] = spec.trainer_spec.unk_surface.encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        self.surface = pa.array(self.text, pa.binary())
        self.longest = max(map(len, self.ids))
        self.parts = next(p for p in map(re.compile, PARTS) if all(len(p.findall(piece)) == 1 for piece in self.ids))
        self.split_at_spaces = self.parts.pattern != PARTS[-1]
        self.known: dict[str, bytes] = {}
        self.known_parts: dict[str, bytes] = {}
        self.before: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}  # by piece: what it may follow
        self.pairs = 0

    def _merge(self, text: str) -> list[str]:
        """Merge the best-ranked neighbours, the leftmost first, until no piece joins two."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                rank = self.rank.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank > best):
                    best, at = rank, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may stand after ``before`` (empty: at the start)."""
        if self.pairs >= KEPT_PAIRS:
            self.pairs = 0
            for known in self.before.values():
                known.clear()
        found = self._merge(before + piece) == ([before, piece] if before else [piece])
        self.before[piece][before] = found
        self.pairs += 1
        return found

    def _lattice(self, text: str) -> Iterator[list[int]]:
        """Ids of a text, yielded as soon as all surviving paths agree on them."""
        known, longest = self.before.get, self.longest
        start = 0                   # text before it is final
        ends, sizes = [""], [0]     # piece that ends at start, start + 1, … ("": none) and its length
        for at in range(1, len(text) + 1):
            here = at - start
            for first in range(at - 1, max(at - longest, start) - 1, -1):
                follows = known(text[first:at])
                if follows is not None:
                    before = ends[first - start]
                    fits = follows.get(before)
                    if fits or fits is None and self._follows(before, text[first:at]):
                        ends.append(text[first:at])
                        sizes.append(at - first)
                        break
            else:
                ends.append("")
                sizes.append(1)
            if here >= 4 * longest:
                final = self._agreed(sizes, longest)
                if final:
                    yield self._path(text[start:start + final], sizes, final)
                    ends, sizes, start = ends[final:], sizes[final:], start + final
        yield self._path(text[start:], sizes, len(sizes) - 1)

    @staticmethod
    def _agreed(sizes: list[int], longest: int) -> int:
        """Last boundary on the paths of all boundaries that a further piece can start from."""
        alive = set(range(len(sizes) - longest, len(sizes)))
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(last - sizes[last])
        return alive.pop()

    def _path(self, text: str, sizes: list[int], at: int) -> list[int]:
        """Ids along the pointers from boundary ``at`` back to the start of ``text``."""
        out: list[int] = []
        while at > 0:
            piece = text[at - sizes[at]:at]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.bytes[b] for b in reversed(piece.encode())] if self.bytes else [self.unknown]
            at -= sizes[at]
        return out[::-1]

    def _part(self, part: str) -> bytes:
        return array("i", chain.from_iterable(self._lattice(part))).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids, as 32-bit integers, of text that no piece joins with what surrounds it."""
        parts = self.parts.findall(word)
        if len(parts) == 1:
            return self._part(word)
        return b"".join([self._remember(self.known_parts, part, self._part) for part in parts])

    @staticmethod
    def _remember(known: dict[str, bytes], text: str, find: Callable[[str], bytes]) -> bytes:
        found = known.get(text)
        if found is None:
            found = find(text)
            if len(text) <= LONG_WORD:
                if len(known) >= KEPT_WORDS:
                    known.clear()
                known[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        if not text:
            return b""
        text = self.prefix + text.replace(" ", SPACE)
        if not self.split_at_spaces or text[0] != SPACE or SPACE * 2 in text or text[-1] == SPACE:
            return self._word(text)
        known, words = self.known, text[1:].split(SPACE)
        return b"".join([known.get(w) or self._remember(known, w, self._spaced_word) for w in words])

    def _spaced_word(self, word: str) -> bytes:
        return self._word(SPACE + word)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids, NULL for NULL; bytes that are no UTF-8 become U+FFFD."""
        pieces = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.surface.cast(pa.large_binary()).take(ids.values))
        texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        if self.prefix:
            texts = pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1)
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())
        return pc.if_else(ids.is_null(), pa.scalar(None, pa.large_string()), texts).cast(pa.string())


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """The worker process's own encoder, kept from task to task."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _read(path: str | None) -> bytes:
    with open(path or default_model(), "rb") as file:
        return file.read()


def _with_column(df: DataFrame, task: Task, *columns: tuple[str, T.DataType], without: tuple[str, ...] = ()) -> DataFrame:
    """Run ``task`` over all columns; it puts ``columns`` last, in place of any called so."""
    names = {name for name, _ in columns} | set(without)
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    return df.mapInArrow(task, T.StructType([*kept, *[T.StructField(*c) for c in columns]]))


def _append(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [i for i, c in enumerate(batch.schema.names) if c.lower() != name]
    return pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], values],
                                      [*[batch.schema.names[i] for i in kept], name])


def _small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS))


def _encode(model: bytes) -> Task:
    """Task function: texts to their ids."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in _small(batches):
            texts = batch.column("text")
            found = [encoder.encode(text) if text is not None else b"" for text in texts.to_pylist()]
            ends = np.cumsum([0] + [len(ids) // 4 for ids in found], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)),
                                           mask=texts.is_null() if texts.null_count else None)
            yield _append(batch, "token_ids", ids)

    return task


def _decode(model: bytes) -> Task:
    """Task function: ids to their texts."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in _small(batches):
            ids = pa.concat_arrays([batch.column("token_ids")])     # with offsets and values of its own
            yield _append(batch, "decoded", encoder.decode(ids))

    return task


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``token_ids``, the SentencePiece ids of the whole ``text``, to every row.

    The driver reads ``model_file`` (by default the one under TOKENIZER_DIR)
    and sends it to the tasks. NULL texts have NULL ids, empty ones none.
    Characters without a piece become byte pieces. A column that is already
    called token_ids is replaced.
    """
    return _with_column(docs.withColumn("text", F.col("text").cast("string")), _encode(_read(model_file)), TOKEN_IDS)


def decode_ids(tokens: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, to every row; NULL ids give NULL.

    A text comes back as it was, except that U+2581, the vocabulary's mark for
    a space, comes back as a space. A column that is already called decoded is
    replaced.
    """
    return _with_column(tokens, _decode(_read(model_file)), DECODED)


def round_trip(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Put ``token_ids`` and ``decoded`` in place of ``text``, batch by batch in one Python process."""
    model = _read(model_file)
    encode, decode = _encode(model), _decode(model)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.drop_columns(["text"]) for batch in decode(encode(batches)))

    return _with_column(docs.withColumn("text", F.col("text").cast("string")), task, TOKEN_IDS, DECODED, without=("text",))


def sentencepiece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document, their number and the text they decode to."""
    tokens = round_trip(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return tokens.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids", "decoded")
