"""The jobs over a folder of tables give what a plain version of each gives on the same rows."""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from hashlib import sha1, sha256

import pytest

from shopfloor.llm import jaccard, mixing, substrings, url_filter, warc
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    return data_dir(request.param)


def documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet").collect()


def test_source_mix(spark, tables):
    sizes, docs = defaultdict(int), documents(spark, tables)
    for r in docs:
        sizes[r.source] += len(WORD.findall(r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, target = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}
    left, share = set(order), 1.5 * sum(sizes.values())
    while left:
        level = (share - sum(target.values())) / sum(weight[s] for s in left)
        above = {s for s in left if level * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in above} if above else {s: level * weight[s] for s in left}
        left = left - above if above else set()
    found = mixing.source_mix(spark, tables).join(
        spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source").distinct(), "doc_id").collect()
    assert len({r.doc_id for r in found}) == len({r.doc_id for r in docs})
    taken, largest = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source]) and r.taken <= 2 * r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in taken)


def test_substring_dedup(spark, tables):
    words = {r.doc_id: WORD.findall(r.text or "") for r in documents(spark, tables)}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 49):
            first.setdefault(sha1(" ".join(words[doc][i:i + 50]).encode()).digest(), doc)
    for r in substrings.substring_dedup(spark, tables).collect():
        text, cut = words[r.doc_id], set()
        for i in range(len(text) - 49):
            if first[sha1(" ".join(text[i:i + 50]).encode()).digest()] < r.doc_id:
                cut.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(text) if i not in cut)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(text), len(cut), sha256(kept.encode()).hexdigest())


def test_ngram_jaccard_join(spark, tables):
    sets = {}
    for r in documents(spark, tables):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(r.text or "")]
        sets[r.doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets}

    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    found = jaccard.ngram_jaccard_join(spark, tables).collect()
    assert {r.doc_id for r in found} == set(sets)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root(r.doc_id)) for r in found)


def test_page_archive(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    last = {}
    for page in sorted(pages):
        last[pages[page]] = page
    for r in warc.page_archive(spark, tables).collect():
        payload = pages[r.page_id]
        response = last[payload]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if response == r.page_id else ("revisit", response))


def test_url_verdicts(spark, tables):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    for r in url_filter.url_verdicts(spark, tables).collect():
        match = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "", re.DOTALL)
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
        fitting = [rule for rule in url_filter.RULES if path.startswith(rule[rule.index("/"):])
                   and f".{host}".endswith("." + rule[:rule.index("/")])]
        rule = max(fitting, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == url_filter.RULES[rule] if rule else r.verdict in ("allow", "block")
