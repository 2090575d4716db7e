"""The Merkle manifest against a plain computation."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rollcall.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in row]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """Root of the nodes and, for each, the siblings on its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for k, i in enumerate(at):
            run = runs[i // 16]
            paths[k].append(("".join(run[:i % 16]), "".join(run[i % 16 + 1:])))
        at = [i // 16 for i in at]
        nodes = ["" .join(r) for r in runs]
        nodes = [digest(n) for n in nodes]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sizes = {None: 1, "": 16, "a": 17, "ä": 3, "b": 300, "B": 2} | {f"site{i}": 1 for i in range(15)}
    made = [(rng.randrange(10 ** 9), source, rng.choice(["en", None]), rng.choice([3, None]), rng.choice([None, "", "é 漢", "Some Text"]))
            for source, n in sizes.items() for _ in range(n)]
    return [*made, (None, "b", "en", 1, "no id"), (7, "b", "en", 1, "twice"), (7, "b", "en", 1, "twice")]


def test_proofs_equal_a_plain_tree(spark, rows):
    docs = spark.createDataFrame([(*r, "extra") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, root string")
    got = manifest.proofs(docs).withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    order = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, want = [], []
    for source in order:
        mine = sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == source))
        trees.append((mine, *tree([x[2] for x in mine])))
    root, upper = tree([t[1] for t in trees])
    for (mine, subroot, paths), above in zip(trees, upper, strict=True):
        want += [(i if known else None, node, subroot, root, path + above) for (known, i, node), path in zip(mine, paths, strict=True)]
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in got), key=str) == sorted(want, key=str)
    assert all(r.folded == r.root for r in got)


def test_a_changed_text_leads_to_another_root(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    changed = docs.withColumn("arrived", manifest.leaf_digest(text=F.lower("text")))
    got = manifest.proofs(changed, ("text", "arrived")).withColumn("folded", manifest.folded(F.col("arrived"), F.col("path")))
    assert all((r.folded == r.root) == (r.text is None or r.text == r.text.lower()) for r in got.collect())


def test_one_row_and_no_row(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    only = manifest.proofs(docs).first()
    assert only.leaf == only.subroot == only.root == leaf((1, "a", "en", 1, "x")) and only.path == []
    assert manifest.proofs(docs.limit(0)).collect() == []
