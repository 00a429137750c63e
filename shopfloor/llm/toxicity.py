"""A small convolutional network that scores texts for toxicity.

Words are looked up by hash in a table of learned vectors. Filters of several
widths slide over them, the strongest response of each filter over the whole
text is kept, and a logistic layer weighs these. So a single phrase counts
wherever it stands, however long the text is.

The network is trained in numpy on a bounded sample of labelled texts. Several
networks are trained side by side, each on all but one share of the sample;
the texts that a network has not seen tell which score separates toxic from
other texts best. That threshold is set for each language apart, as far as
there are examples. Languages are told by their most frequent words, so nothing
but the text itself is needed to score it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import phrases as ph
from shopfloor.llm.staging import stage

TRAINING_ROWS = 8000
TRAINING_BYTES = 40_000_000
NETWORKS = 3
BUCKETS = 1 << 20       # words are looked up by hash
COMMON = 0.0005         # share of the training texts that must hold a word for it to have a vector of its own
MOST_WORDS = 30_000     # vectors that are learned at most, for the words in most texts
SIZE = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
BATCH = 32
STEPS = 1500
PASSES = 60             # over small samples
RATE = 0.05
DECAY = 1e-3
SEED = 3
DROPPED = 0.2           # share of words hidden at each step
EXAMPLES = 20           # of each kind that a language needs for a threshold of its own
BLOCK_BYTES = 1 << 20

# Frequent function words of each language.
FREQUENT = {
    "de": "der die und das den von zu mit sich des auf nicht ein eine dem",
    "en": "the of and to in that is for with was as are be this by",
    "es": "el los las del que por para una con no es se lo como su",
    "fr": "le les des et un une du pour dans qui est par sur pas au",
}


def _letters() -> bytes:
    """Translation of bytes: A-Z to lower case, all other ASCII but letters to blanks."""
    return bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


LETTERS = _letters()


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % ph.U64(BUCKETS)).astype(np.int32)


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, and where each text's words begin (and end)."""
    hashes, bounds = ph.words_by_document([t.translate(LETTERS) for t in texts])
    return _buckets(hashes), bounds


def _language_table() -> np.ndarray:
    """For every bucket the language, from 1, whose frequent words it holds; 0 for all other words."""
    table = np.zeros(BUCKETS, dtype=np.int8)
    for i, words in enumerate(FREQUENT.values(), 1):
        table[_buckets(ph.hash_words(words.encode())[0])] = i
    return table


def tell_languages(words: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The language, from 1, most of whose frequent words a text holds; 0 if it holds none."""
    n, kinds = len(bounds) - 1, len(FREQUENT) + 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.bincount(owner * kinds + table[words], minlength=n * kinds).reshape(n, kinds)[:, 1:]
    return np.where(counts.max(axis=1, initial=0) > 0, counts.argmax(axis=1) + 1, 0)


class Network:
    """Word vectors, filters of several widths, the strongest response of each, a logistic layer."""

    def __init__(self, n_words: int, seed: int):
        draw = np.random.default_rng(seed)
        self.vectors = draw.normal(0, 0.1, (n_words, SIZE)).astype(np.float32)
        self.filters = [draw.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.shifts = np.zeros((len(WIDTHS), FILTERS), dtype=np.float32)
        self.weights = draw.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, dtype=np.float32)
        self.vectors[0] = 0     # rare words and the gaps between texts
        self.past = [np.full(p.shape, 1e-3, dtype=np.float32) for p in self.parameters()]

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.shifts, self.weights, self.bias]

    def step(self, texts: list[np.ndarray], toxic: np.ndarray, share: np.ndarray) -> None:
        """One step of gradient descent; ``share`` is the weight of each text."""
        gap = np.zeros(max(WIDTHS), dtype=np.int32)
        words = np.concatenate([part for text in texts for part in (text, gap)])
        ends = np.cumsum([len(text) + len(gap) for text in texts])
        starts = ends - [len(text) + len(gap) for text in texts]
        seen = self.vectors[words]
        each = np.concatenate([f.transpose(0, 2, 1).reshape(-1, SIZE) for f in self.filters]) @ seen.T
        pooled, places, at = [], [], 0
        for width, shift in zip(WIDTHS, self.shifts, strict=True):
            response = each[at:at + FILTERS]
            for j in range(1, width):
                response[:, :-j] += each[at + j * FILTERS:at + (j + 1) * FILTERS, j:]
            at += width * FILTERS
            place = np.stack([response[:, a:b - width + 1].argmax(axis=1) + a for a, b in zip(starts, ends, strict=True)])
            pooled.append(response[np.arange(FILTERS), place] + shift)
            places.append(place)
        strongest = np.maximum(np.concatenate(pooled, axis=1), 0)
        chance = 1 / (1 + np.exp(-np.clip(strongest @ self.weights + self.bias, -30, 30)))
        error = ((chance - toxic) * share).astype(np.float32)
        back = (error[:, None] * self.weights * (strongest > 0)).reshape(len(texts), len(WIDTHS), FILTERS)
        slopes, touched, moves = [], [], []
        for i, (width, filters) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            slope = np.zeros_like(filters)
            for j in range(width):
                slope[j] = np.einsum("tf,tfs->sf", back[:, i], seen[places[i] + j])
                touched.append(words[places[i] + j].ravel())
                moves.append((back[:, i, :, None] * filters[j].T).reshape(-1, SIZE))
            slopes.append(slope)
        slopes += [back.sum(axis=0), strongest.T @ error, error.sum(keepdims=True)]
        for parameter, slope, past in zip(self.parameters()[1:], slopes, self.past[1:], strict=True):
            slope += DECAY * parameter
            past += slope**2
            parameter -= RATE * slope / np.sqrt(past)
        rows, place = np.unique(np.concatenate(touched), return_inverse=True)   # few words ever carry a slope
        slope = np.zeros((len(rows), SIZE), dtype=np.float32)
        np.add.at(slope, place, np.concatenate(moves))
        slope += DECAY * self.vectors[rows]
        self.past[0][rows] += slope**2
        self.vectors[rows] -= RATE * slope / np.sqrt(self.past[0][rows])
        self.vectors[0] = 0

    def tables(self) -> np.ndarray:
        """What each word adds to each filter at each place of it: scoring then only looks up and adds."""
        return np.stack([self.vectors @ filters[j] for filters in self.filters for j in range(len(filters))])


def strongest_scores(words: np.ndarray, bounds: np.ndarray, tables: np.ndarray, shifts: np.ndarray,
                     weights: np.ndarray, bias: float) -> np.ndarray:
    """A network's score, before the logistic function, of every text."""
    n, longest = len(bounds) - 1, max(WIDTHS)
    size = np.diff(bounds)
    spread = np.zeros(len(words) + n * longest, dtype=np.int32)     # texts with gaps behind them
    spread[np.arange(len(words)) + np.repeat(np.arange(n) * longest, size)] = words
    starts = bounds[:-1] + np.arange(n) * longest
    total, at = np.full(n, bias, dtype=float), 0
    for i, width in enumerate(WIDTHS):
        response = tables[at][spread]
        for j in range(1, width):
            response[:-j] += tables[at + j][spread[j:]]
            response[starts + size + longest - j] = -np.inf     # here the filter would reach into the next text
        strongest = np.maximum.reduceat(response, starts, axis=0)
        total += np.maximum(strongest + shifts[i], 0) @ weights[i * FILTERS:(i + 1) * FILTERS]
        at += width
    return total


def best_threshold(scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The score that parts toxic from other texts with the best F1; each text counts by its ``weight``."""
    order = np.argsort(-scores, kind="stable")
    scores = scores[order]
    found, taken = np.cumsum((toxic * weight)[order]), np.cumsum(weight[order])
    f1 = found / (taken + found[-1])
    f1[:-1][scores[:-1] == scores[1:]] = -1     # equal scores stay together
    at = int(f1.argmax())
    return float(scores[at:at + 2].mean())


@dataclass(frozen=True)
class ToxicityModel:
    """Trained networks and the threshold of each language; ``places`` gives each bucket its row in their tables."""

    places: np.ndarray
    networks: list[tuple[np.ndarray, np.ndarray, np.ndarray, float]]
    thresholds: np.ndarray

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Score from 0 to 1, half at the threshold of its language, and language of every whole text."""
        words, bounds = word_buckets(texts)
        language = tell_languages(words, bounds, LANGUAGE_OF)
        total = np.zeros(len(texts))
        for network in self.networks:
            total += strongest_scores(self.places[words], bounds, *network) / len(self.networks)
        return 1 / (1 + np.exp(-np.clip(total - self.thresholds[language], -30, 30))), language


LANGUAGE_OF = _language_table()


def common_words(texts: list[np.ndarray]) -> np.ndarray:
    """Row from 1 for every bucket that enough texts hold, the most common first; 0 for all others."""
    held = np.zeros(BUCKETS, dtype=np.int32)
    for words in texts:
        held[np.unique(words)] += 1
    found = np.flatnonzero(held >= max(2, COMMON * len(texts)))
    found = found[np.argsort(-held[found], kind="stable")[:MOST_WORDS]]
    places = np.zeros(BUCKETS, dtype=np.int32)
    places[found] = np.arange(1, len(found) + 1)
    return places


def train_network(places: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, turn: int) -> Network:
    """A network that has seen all texts but those whose place is ``turn`` modulo NETWORKS."""
    draw = np.random.default_rng(turn)
    own = np.flatnonzero(np.arange(len(texts)) % NETWORKS != turn)
    network = Network(int(places.max()) + 1, turn)
    of_kind = [max(float(weight[own][toxic[own] == kind].mean()) * float((toxic[own] == kind).mean()), 1e-9)
               if (toxic[own] == kind).any() else 1.0 for kind in (0, 1)]
    share = 0.5 * weight / np.where(toxic == 1, of_kind[1], of_kind[0])     # both kinds weigh alike
    for _ in range(min(STEPS, -(-PASSES * len(own) // BATCH))):
        rows = draw.choice(own, min(BATCH, len(own)), replace=False)
        seen = [places[texts[r]] * (draw.random(len(texts[r]), dtype=np.float32) >= DROPPED) for r in rows]
        network.step(seen, toxic[rows], share[rows] / len(rows))
    return network


def _hash_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: labelled texts to their hashed words."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
        words, bounds = word_buckets(texts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("at"), batch.column("toxic"), batch.column("weight"),
             pa.array([words[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
            ["at", "toxic", "weight", "words"])


def _train_task(rows: pa.Table) -> pa.Table:
    """Task function: the sample to one trained network and its scores of the texts that it has not seen."""
    turn = rows.column("turn")[0].as_py()
    rows = rows.sort_by([("at", "ascending"), ("words", "ascending")])
    texts = [np.frombuffer(words, dtype=np.int32) for words in rows.column("words").to_pylist()]
    toxic, weight = rows.column("toxic").to_numpy(), rows.column("weight").to_numpy()
    places = common_words(texts)
    network = train_network(places, texts, toxic, weight, turn)
    unseen = np.flatnonzero(np.arange(len(texts)) % NETWORKS == turn)
    words = np.concatenate([np.zeros(0, dtype=np.int32), *[texts[i] for i in unseen]])
    bounds = np.cumsum([0] + [len(texts[i]) for i in unseen])
    trained = (network.tables(), network.shifts, network.weights, float(network.bias[0]))
    scores = strongest_scores(places[words], bounds, *trained)
    languages = tell_languages(words, bounds, LANGUAGE_OF)
    arrays = [np.flatnonzero(places)[np.argsort(places[places > 0])], *trained[:3], np.float64(trained[3]),
              np.stack([scores, languages, toxic[unseen], weight[unseen]])]
    return pa.table({"turn": pa.array([turn], pa.int32()), **{
        name: [np.asarray(value, dtype=kind).tobytes()] for (name, kind), value in zip(PARTS.items(), arrays, strict=True)}})


PARTS = {"common": np.int32, "tables": np.float32, "shifts": np.float32, "weights": np.float32, "bias": np.float64,
         "unseen": np.float64}


def _drawn(shares: dict[int, float], turn: str = "") -> tuple[Column, Column]:
    """Whether a row is drawn, given the share of each kind to draw, and how many rows it then stands for."""
    share = F.when(F.col("toxic") == 1, min(1.0, shares.get(1, 1.0))).otherwise(min(1.0, shares.get(0, 1.0)))
    return F.pmod(F.xxhash64("at", F.lit(turn)), F.lit(1_000_000)) < share * 1_000_000, 1 / share


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, max_bytes: int = TRAINING_BYTES) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) covers.

    About ``max_rows`` labels are drawn by a hash of doc_id, up to half of them
    toxic ones; only their texts are read further. If the words of these take
    more than ``max_bytes`` at four bytes each, fewer are used. Each network is
    trained in one task. Without examples of both kinds, all texts score alike.
    """
    at = F.xxhash64("doc_id", F.lit(SEED)).alias("at")
    marks = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("of"), F.col("toxic").cast("int"), at)
    drawn, weight = _drawn({r.toxic: max_rows / 2 / r.n for r in marks.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()})
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(marks.where(drawn)), F.col("doc_id") == F.col("of")).select("text", "toxic", "at", weight.alias("weight"))
    hashed = stage(sample.mapInArrow(_hash_task, "at long, toxic int, weight double, words binary"), "toxicity-training")
    sizes = {r.toxic: r.size for r in hashed.groupBy("toxic").agg(F.sum(F.octet_length("words")).alias("size")).collect()}
    none = np.zeros(len(FREQUENT) + 1)
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.int32), [], none + (-20.0 if 1 in sizes else 20.0))
    drawn, weight = _drawn({toxic: max_bytes / 2 / max(size, 1) for toxic, size in sizes.items()}, "again")
    found = hashed.where(drawn).withColumn("weight", F.col("weight") * weight) \
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(NETWORKS - 1)))).groupBy("turn").applyInArrow(
        _train_task, "turn int, " + ", ".join(f"{name} binary" for name in PARTS)).collect()
    parts = [{name: np.frombuffer(row[name], dtype=kind) for name, kind in PARTS.items()}
             for row in sorted(found, key=lambda row: row.turn)]
    places = np.zeros(BUCKETS, dtype=np.int32)
    places[parts[0]["common"]] = np.arange(1, len(parts[0]["common"]) + 1)
    networks = [(p["tables"].reshape(sum(WIDTHS), -1, FILTERS), p["shifts"].reshape(len(WIDTHS), FILTERS), p["weights"],
                 float(p["bias"][0])) for p in parts]
    scores, languages, toxic, weight = np.concatenate([p["unseen"].reshape(4, -1) for p in parts], axis=1)
    thresholds = none + best_threshold(scores, toxic, weight)
    for language in range(len(none)):
        own = languages == language
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= EXAMPLES:
            thresholds[language] = best_threshold(scores[own], toxic[own], weight[own])
    return ToxicityModel(places, networks, thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: (doc_id, score, language), a row for each row of ``docs``.

    A score of 0.5 or more means toxic. NULL texts score as empty ones do, and
    ``language`` is NULL for texts without any frequent word.
    """
    names = pa.array([None, *FREQUENT], pa.string())

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch.column("doc_id"), 0
            batch = batch.append_column("row", pa.array(np.arange(batch.num_rows)))
            for rows, texts in ph.text_blocks([batch], "row", limit=BLOCK_BYTES):
                score, language = model.score(texts)
                yield pa.RecordBatch.from_arrays([keys.slice(at, len(rows)), pa.array(score), names.take(pa.array(language))],
                                                 ["doc_id", "score", "language"])
                at += len(rows)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(task, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, language string")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "language")
