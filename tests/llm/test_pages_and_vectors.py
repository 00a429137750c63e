"""Archives, URL verdicts and vector search against brute force.

All pages, URLs and vectors are made up for these tests; some archives are damaged on purpose.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import top_k, url_filter, vectors, warc

PAGES = "page_id long, url string, html string"


def test_archives_come_back(spark, workdir):
    rows = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\n", "<p>é</p>"), (3, None, None), (4, "x", ""), (5, "y", "WARC/1.1\r\n")]
    warc.write_archives(spark.createDataFrame(rows, PAGES), f"{workdir}/archive")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{workdir}/archive").collect()}
    assert len(found) == 5 and all(r.fault is None for r in found.values())
    assert found["urn:page:1"].refers_to == "urn:page:2" and found["urn:page:1"].payload_bytes == 9
    assert bytes(found["urn:page:2"].payload).decode() == "<p>é</p>"
    assert found["urn:page:3"].record_type == "revisit" and found["urn:page:4"].record_type == "response"


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_passes_over_damage(packed):
    records = [warc.record_bytes(f"urn:{i}", "u", b"payload %d " % i * 50) for i in range(5)]
    parts = [warc.gzip_member(r) if packed else r for r in records]
    middle = len(parts[0]) + len(parts[1]) // 2
    data = bytearray(b"".join(parts))
    data[middle:middle + 3] = b"???"
    data = bytes(data[:-10])
    found = list(warc.salvage(data))
    assert [f["record_id"] for _, _, fault, f in found if fault is None] == ["urn:0", "urn:2", "urn:3"]
    gaps = [(a, b) for a, b, fault, _ in found if fault]
    starts = np.cumsum([0] + [len(p) for p in parts]).tolist()
    assert gaps == [(starts[1], starts[2]), (starts[4], len(data))]
    assert list(warc.salvage(b"")) == []


def test_salvage_reads_every_record_of_a_gzip_member():
    records = [warc.record_bytes(f"urn:{i}", "u", b"payload %d " % i * 50) for i in range(4)]
    records[1] = records[1].replace(b"payload 1", b"damaged 1")     # corrupted on purpose
    data = warc.gzip_member(b"".join(records))
    found = list(warc.salvage(data + warc.gzip_member(b"no record")))
    assert [f.get("record_id") for _, _, _, f in found] == ["urn:0", None, "urn:2", "urn:3", None]
    assert [fault for _, _, fault, _ in found] == [None, "wrong block digest", None, None, "no version line"]
    assert (found[1][3]["inner_start"], found[1][3]["inner_length"]) == (len(records[0]), len(records[1]))
    assert found[4][0] == len(data)


def test_url_rules_and_filter(spark):
    urls = ["http://a.example.net/en/1", "http://EXAMPLE.net/de/?q=/en/", "http://badnet/x", "https://net", "org/fr/",
            "http://w.org/fr/a", "http://w.org/en/a", None, "http://example.com/de/#x"]
    got = url_filter.judge_urls(spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGES)).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["example.net/en/", "net/", None, None, None, "org/fr/", None, None, "example.com/de/"]
    assert (got[1].host, got[1].path, got[4].host, got[7].path) == ("example.net", "/de/", "", "")
    assert [got[i].verdict for i in (0, 1, 5, 8)] == ["allow", "block", "allow", "block"]
    assert {r.verdict for r in got} <= {"allow", "block"}


def test_url_filter_judges_hosts_without_rules_by_their_looks(spark):
    # Made-up hosts: bad ones have long URLs full of digits and parameters. No rule covers hosts 8 and 9 of either kind.
    good = [f"https://shop{h}.example/article/page{i}" for h in range(10) for i in range(30)]
    bad = [f"http://win-{h}.invalid{h}/x/{i * 7919}{h}/83920{i}?a={i}&b=77{i}&c=1&d={i * 31}" for h in range(10) for i in range(30)]
    rules = {f"shop{h}.example/": "allow" for h in range(8)} | {f"invalid{h}/": "block" for h in range(8)}
    rules["half.example/de/"] = "block"
    half = [f"https://half.example/{lang}/page{i}" for lang, step in (("de", 4), ("en", 1)) for i in range(0, 40, step)]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(good + bad + half)], PAGES)
    open_ = url_filter.judge_urls(pages, rules).where("rule is null").collect()
    assert len(open_) == 4 * 30 + 40
    right = sum(r.verdict == ("block" if r.host.startswith("win-") else "allow") for r in open_)
    assert right >= 0.95 * len(open_)


def embeddings(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((60, 16))
    rows = [(i, (base[i % 60] + 0.02 * draw.standard_normal(16) * (i % 3)).tolist(), i % 60 % 2) for i in range(400)]
    rows += [(400 + i, base[7].tolist(), 1) for i in range(150)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [float("nan")] * 16, 1), (904, [], 1),
           (905, base[7].tolist(), None), (906, base[7][:5].tolist(), 1)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), rows, odd


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BUCKET_ROWS", 40)     # so that full buckets are compared in parts
    table, rows, odd = embeddings(spark)
    values, labels = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    length = np.linalg.norm(values, axis=1)
    close = (values @ values.T / np.outer(length, length) >= 0.98) & (labels[:, None] == labels)
    group = np.arange(len(rows))
    for _ in range(20):
        group = np.array([group[c].min() for c in close])
    want = {i: (int(close[i].sum()) - 1, int(group[i])) for i in range(len(rows))} | {r[0]: (0, r[0]) for r in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()} == want
    assert vectors.near_vectors(table.where("false")).count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 7)
    table, rows, _ = embeddings(spark)
    values = np.floor(64 * np.array([r[1] for r in rows] + [rows[7][1]])).astype(int)
    ids = np.array([r[0] for r in rows] + [905])
    table = table.where("vec_id not in (901, 906)")
    want = set()
    for q in range(0, 550, 20):
        score = values @ values[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:20]
        want |= {(q, n + 1, int(ids[i]), int(score[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in top_k.top_k(table, F.col("vec_id") % 20 == 0).collect()} == want
    assert top_k.top_k(table.where("false"), F.lit(True)).count() == 0
