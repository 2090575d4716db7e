"""Near-duplicate classes against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rollcall.llm import near_duplicates as near
from rollcall.llm.textbatch import utf8

SCHEMA = "doc_id long, text string, node string, label int"


def shingles(text):
    words = (text or "").split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute(rows):
    """(doc_id, class, links) of every row by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    linked = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)]
              for i, a in enumerate(sets)]
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(linked):
            least = min([label[i], *(label[j] for j in others)])
            changed |= least != label[i]
            label[i] = least
    names = {k: min((rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0] is not None), default=None)
             for k in set(label)}
    return sorted(((rows[i][0], names[label[i]], len(linked[i])) for i in range(len(rows))), key=str)


def made_up_documents(copies: int):
    """Invented texts: unrelated ones, near copies of one text, exact copies, short and empty ones."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=120)
    texts = [" ".join(rng.choices(words, k=rng.randrange(5, 90))) for _ in range(60)]
    for _ in range(copies):
        near_copy = base.copy()
        near_copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(near_copy))
    texts += [texts[0]] * 4 + ["one two", "one  two\n", "", "  ", None, "é 漢字", "x" * 50_000]
    return list(enumerate(texts)) + [(3, texts[3]), (None, texts[5]), (7, "another text with the same id here")]


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, near.near_duplicates(docs, **options).collect()), key=str)


def test_equals_all_pairs(spark):
    rows = made_up_documents(40)
    assert found(spark, rows) == brute(rows)


def test_groups_larger_than_a_bucket_are_compared_whole(spark):
    rows = made_up_documents(70)
    assert found(spark, rows, bucket_rows=16) == brute(rows)


def test_long_texts_are_compared_in_blocks_of_fewer_sets(spark):
    rows = made_up_documents(40)
    assert found(spark, rows, block_shingles=1000) == brute(rows)


def test_pairs_at_the_threshold_meet_in_buckets_split_to_the_last(spark):
    rng = random.Random(7)
    rows = []
    for pair in range(1500):
        # 94 shingles, 84 of them in both texts: a similarity of 0.81.
        words = [f"p{pair}w{i}" for i in range(98)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:88] + [f"v{rng.random()}" for _ in range(10)]))]
    linked = sum(links for _, _, links in found(spark, rows, bucket_rows=1))
    assert linked >= 0.985 * len(rows)


def test_no_documents(spark):
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_runs_reach_the_target_recall(depth):
    runs = near.runs_needed(depth, 0.8, 0.99)
    assert 1 - (1 - 0.8 ** depth) ** runs >= 0.99 > 1 - (1 - 0.8 ** depth) ** (runs - 1)


def test_sketches_estimate_similarity():
    import pyarrow as pa
    rng = random.Random(1)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(2000)]
    other = base[:1500] + [f"v{i}" for i in range(500)]
    hashes, bounds = near.shingle_sets(*utf8(pa.array([" ".join(base), " ".join(other)])))
    small = near.sketches(hashes, bounds)
    assert abs((small[0] == small[1]).mean() - 0.6) < 0.2
    assert np.diff(bounds).tolist() == [1996, 1996]
