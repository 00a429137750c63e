"""Operators on documents against brute force, exact round trips and held-out rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shopfloor.llm import jaccard, language, mixing, phrases, pieces, quality, substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "si", "do", "ven", "pol", "gat", "hem")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


def texts() -> dict[int, str | None]:
    long, shared = prose(1, 300), prose(2, 60)
    changed = long.split()
    changed[10] = "other"
    found = {1: long, 2: long, 3: " ".join(changed), 4: f"{prose(3, 40)} {shared} {prose(4, 30)}",
             5: f"{prose(5, 20)}\n{shared}", 6: None, 7: "", 8: "two words", 9: "Two Words", 10: prose(6, 4000)}
    return found | {100 + i: long.upper() if i % 2 else long for i in range(30)}


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "xx", f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).withColumn("region", F.lit("clashes")).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("limit", [jaccard.REGION_SHINGLES, 500])
def test_near_duplicates_match_brute_force(spark, docs, limit):
    sets = {}
    for i, text in texts().items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, region_shingles=limit).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard.near_duplicates(empty(spark)).count() == 0


def test_repeats_match_brute_force(spark, docs):
    words = {i: WORD.findall(t or "") for i, t in texts().items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, own in words.items():
        cut = {j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < i for j in range(k, k + 50)}
        want[i] = " ".join(w for j, w in enumerate(own) if j not in cut)
    assert {r.row.doc_id: r.kept for r in substrings.remove_repeats(docs).collect()} == want
    kept = {r.doc_id: r.text for r in substrings.cut_repeats(docs).collect()}
    assert kept[1] == texts()[1] and kept[2] == "" and kept[6] is None
    assert substrings.cut_repeats(docs).columns == docs.columns
    assert substrings.cut_repeats(empty(spark)).count() == 0


@pytest.mark.parametrize("partitions", [1, 2])
def test_different_passages_with_one_fingerprint_stay(spark, partitions):
    # Made-up words, chosen so that both passages have the same 64-bit fingerprint.
    numbers, rest = [2706, 41976, 46363, 82831, 79263, 78891, 29883, 56034], prose(7, 42)
    passages = [" ".join([f"{letter}{n}" for n in numbers] + [rest]) for letter in "ab"]
    marks = [phrases.phrase_hashes(phrases.hash_words(p.encode())[0], 50).tolist() for p in passages]
    assert marks[0] == marks[1] and len(marks[0]) == 1
    table = spark.createDataFrame(list(enumerate([*passages, passages[1]])), "doc_id long, text string")
    kept = {r.row.doc_id: r.kept for r in substrings.remove_repeats(table.repartition(partitions, "doc_id")).collect()}
    assert kept == {0: passages[0], 1: passages[1], 2: ""}


def test_mix_reaches_its_targets(spark):
    rows = [(i, prose(i, 1 + i % 7), None, [None, "a", "b", "c"][i % 4], 0) for i in range(4000)]
    many = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
    plan = mixing.mixing_plan(many).toPandas()
    assert (plan["copies"] <= 2).all() and len(plan) == 4001
    taken = (plan["copies"] * plan["size"]).groupby(plan["source"].fillna("")).sum()
    target = plan.groupby(plan["source"].fillna(""))["target"].first()
    assert ((taken - target).abs() <= 14).all()
    assert target.sum() == pytest.approx(1.5 * plan["size"].sum())
    mixed = mixing.mix_sources(many)
    assert mixed.columns == many.columns and mixed.count() == plan["copies"].sum()
    assert mixing.mixing_plan(empty(spark)).count() == 0


def test_pieces_equal_the_library_and_come_back(spark, docs):
    draw = random.Random(3)
    parts = ["the", "ing", " ", "  ", "é", "日本", "😀", "12", ".", "\n", "\t", "▁", "x" * 30, " of", "²."]
    odd = ["".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(300)] + ["theand" * 5000]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    for row in pieces.decode_ids(pieces.encode_texts(table)).collect():
        if row.text is None:
            assert row.token_ids is None and row.decoded is None
        else:
            assert row.token_ids == model.encode(row.text)
            assert row.decoded == row.text.replace("▁", " ")


def test_language_of_held_out_texts(spark):
    own = {"aa": "kalomi", "bb": "stront", "cc": "euwixy"}
    rows = []
    for i in range(600):
        lang = sorted(own)[i % 3]
        draw = random.Random(i)
        rows.append((i, " ".join("".join(draw.choice(own[lang]) for _ in range(6)) for _ in range(30)), lang, "s", 0))
    table = spark.createDataFrame([*rows, (900, None, "aa", "s", 0), (901, "12 - 3", "aa", "s", 0)], SCHEMA)
    model = language.train_languages(table.where("doc_id < 300"))
    found = {r.doc_id: r for r in language.predict_languages(table, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _, _ in rows[300:])
    assert (found[900].lang_pred, found[901].lang_pred, found[901].score) == ("und", "und", 0.0)
    untaught = language.predict_languages(table, language.train_languages(empty(spark)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


@pytest.mark.parametrize("n", [1, 2, 4, 30])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert len({tuple(row) for row in code}) == n


def test_quality_of_held_out_texts(spark):
    good = [(i, prose(i, 40 + i % 50), "xx", "s", 0) for i in range(400)]
    bad = [(400 + i, " | ".join([prose(i, 2)] * 30), "xx", "s", 0) for i in range(200)]
    table = spark.createDataFrame([*good, *bad, (999, None, "xx", "s", 0)], SCHEMA)
    marks = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 600, 2)] + [(1, None)], "doc_id long, quality int")
    kept = quality.keep_good(table.withColumn("statistics", F.lit(1)), marks)
    assert kept.columns == [*table.columns, "statistics"]
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(1, 400, 2))) >= 198 and len(ids & set(range(401, 600, 2))) <= 1
    assert quality.keep_good(table, marks.where("false")).count() == table.count()


def test_chosen_factors_cover_the_words_of_all():
    rng = np.random.default_rng(3)
    window = 5
    for _ in range(200):
        rows = []
        for doc in range(rng.integers(0, 4)):
            for _ in range(rng.integers(1, 3)):     # a repeated id starts anew
                places = np.flatnonzero(rng.random(60) < rng.choice([0.2, 0.9]))
                cuts = np.flatnonzero(np.append(True, (np.diff(places) > 1) | (rng.random(max(len(places) - 1, 0)) < 0.5)))
                ends = np.append(cuts[1:], len(places))
                rows += [(doc, places[a], b - a + window - 1) for a, b in zip(cuts, ends, strict=True) if b > a]
        table = np.array(rows, dtype=np.int64).reshape(-1, 3)
        used = table[substrings._longest(*table.T, window)]

        def covered(factors):
            return {(doc, at) for doc, start, n in factors.tolist() for at in range(start, start + n)}

        assert covered(used) == covered(table)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_region_links_match_brute_force(percent):
    rng = np.random.default_rng(percent)
    common = rng.integers(0, 1000, 30)
    for n in rng.integers(1, 60, 20):
        sets = [np.unique(np.concatenate([common[rng.random(30) < 0.95], rng.integers(0, 3000, rng.integers(1, 6))]))
                .astype(np.uint64) for _ in range(n)]
        region = jaccard._Region(sets, percent)
        region.join(np.arange(n))
        pairs = [(a, b) for a in range(n) for b in range(a + 1)
                 if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
        found = np.array(region.links, dtype=np.int64).reshape(-1, 2)
        assert (jaccard.local_roots(n, *found.T) == jaccard.local_roots(n, *np.array(pairs).T)).all()


def test_split_regions_keep_links_whatever_the_order_of_pivots(spark, monkeypatch):
    deal_in_order = jaccard._deal

    def deal_in_any_order(percent):
        deal = deal_in_order(percent)

        def shuffled(sets, pivots):
            odd = sets.num_rows and sets.column("doc_id")[0].as_py() % 2
            return deal(sets, pivots.take(list(range(pivots.num_rows))[::-1 if odd else 1]))

        return shuffled

    monkeypatch.setattr(jaccard, "_deal", deal_in_any_order)
    # Six chains of sets; only neighbours in a chain are linked.
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(10_000 * chain + 8 * i) for chain in range(6) for i in range(20)]
    table = spark.createDataFrame([(1, i, bytearray(s.tobytes())) for i, s in enumerate(sets)],
                                  "region long, doc_id long, shingles binary")
    small, links = jaccard._split(table, 80, 3000)
    found = small.groupBy("region").applyInArrow(jaccard._join_region(80), "a long, b long")
    for more in links:
        found = found.union(more)
    pairs = np.array(found.collect(), dtype=np.int64).reshape(-1, 2)
    assert (jaccard.local_roots(len(sets), *pairs.T) == np.repeat(np.arange(0, 120, 20), 20)).all()


def test_any_column_name_passes_all_steps(spark):
    # Names that the steps use themselves, or that hold blanks and hyphens; texts are made up.
    rows = [(i, f"a text of its own {i} " * 9, "en", f"s{i % 2}", 0, i, i, i, i, i) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies int, `_of` int, "
                                       "`page id` int, `lang-code` int, `row` int")
    labels = spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())
    for step in (substrings.cut_repeats, mixing.mix_sources, pieces.encode_texts):
        out = step(docs)
        assert out.columns[:10] == docs.columns and {r["page id"] for r in out.collect()} <= set(range(12))


def test_round_trip_equals_both_steps(spark, docs):
    both = docs.select("doc_id", "text")
    assert sorted(pieces.round_trip(both).collect(), key=repr) == sorted(
        pieces.decode_ids(pieces.encode_texts(both)).drop("text").collect(), key=repr)
