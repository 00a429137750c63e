"""The manifest agrees with a tree built in plain Python, for odd rows too."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from shopfloor.llm.merkle import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, `turn of` string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    texts = [None if v is None else str(v) for v in row[:5]]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for nodes in tree[:-1]:
        first = at // 16 * 16
        out.append((nodes[first:at], nodes[at + 1:first + 16]))
        at //= 16
    return out


def expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof, folded root); texts with an X are changed to 'new'."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append(levels([leaf(r) for r in by_source[source]]))
    top = levels([t[-1][0] for t in trees])
    out = []
    for turn, source in enumerate(order):
        for at, row in enumerate(by_source[source]):
            way = siblings(trees[turn], at) + siblings(top, turn)
            node = leaf((*row[:4], "new")) if row[4] and "X" in row[4] else leaf(row)
            for left, right in way:
                node = digest(*left, node, *right)
            out.append((row[0], leaf(row), trees[turn][-1][0], top[-1][0], digest(*[d for a, b in way for d in a + b]), node))
    return sorted(out, key=repr)


def found(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame([(*r, 1, "extra") for r in rows], SCHEMA)
    changed = F.when(F.col("text").contains("X"), F.lit("new"))
    return sorted([tuple(r)[:6] for r in manifest(docs, changed).collect()], key=repr)


def test_tree_proofs_and_versions(spark):
    # One source spans several blocks, one has a single leaf, one is NULL; ids are missing or repeated.
    rows = [(i * 3, "large", "en", i, f"text {i}" + "X" * (i % 9 == 0)) for i in range(700)]
    rows += [(i, f"s{i % 20}", None, None, None if i % 7 else "ünï X") for i in range(90)]
    rows += [(None, None, "en", 4, "none"), (None, None, "en", 4, "none"), (8, None, "en", 0, ""), (5, "Ä", "de", 1, "X")]
    assert found(spark, rows) == expected(rows)


def test_single_leaf_is_its_own_root(spark):
    rows = [(1, "a", "en", 5, "textX")]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []


def test_versions_copy_only_ancestors(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, f"t{i}") for i in range(300)], "doc_id long, source string, lang string, n_chars long, text string")
    rows = {r.doc_id: r for r in manifest(docs, F.when(F.col("doc_id") == 7, F.lit("other"))).collect()}
    assert len(rows[7].copied) == 4 and rows[7].copied[-1] == rows[7].folded_root != rows[7].root
    assert all(r.copied is None and r.folded_root == r.root for i, r in rows.items() if i != 7)
