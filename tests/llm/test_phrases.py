"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rollcall.llm import phrases


def plain(rows, least, longest, best):
    total, seen, out = Counter(), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                seen.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    inside = set()
    for (lang, *words), n in seen.items():
        inside |= {(lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)
                   if j - i < len(words) and seen[lang, *words[i:j]] == n}
    for (lang, *words), a in seen.items():
        if len(words) < 2 or a < least or (lang, *words) in inside:
            continue
        n, cuts = total[lang], []
        for k in range(1, len(words)):
            left, right = seen[lang, *words[:k]], seen[lang, *words[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), left, right, n))
    rank, result = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(out):
        rank[lang] += 1
        if rank[lang] <= best:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return result


def test_equal_to_a_plain_count(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "cat", "É", "漢", "a b", "x\x00", "new", "york", "times"]
    rows = []
    for i in range(600):
        parts = []
        for _ in range(rng.randrange(0, 30)):
            parts += rng.choice([["new", "York", "times"], ["of", "the", "cat"], ["a", "a", "a", "a"], [rng.choice(words)], [rng.choice(words)]])
            parts.append(rng.choice(["", "", "", ".", ",", "\n", "\t", "\r\n", "!?"]))
        rows.append((rng.choice(["en", "en", "en", "de", None]), " ".join(parts)))
    rows += [("en", None), ("en", ""), ("fr", "only one text"), ("en", "new york times " * 500)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    for least, best, chunk, common in ((9, 2000, 500, 4), (9, 2000, 500, 0), (30, 7, 1 << 21, 1 << 17)):
        got = phrases.collocations(docs, least, 5, best, chunk, common).collect()
        assert sorted(map(tuple, got)) == sorted(plain(rows, least, 5, best))


def test_pairs_of_crowded_and_sparse_tiles():
    rng = np.random.default_rng(3)
    left, right = (np.minimum(rng.zipf(1.3, 300_000), 9000) - 1 for _ in range(2))
    got = sorted(zip(*(x.tolist() for x in phrases.count_pairs(left, right)), strict=True))
    assert got == sorted((a, b, n) for (a, b), n in Counter(zip(left.tolist(), right.tolist(), strict=True)).items())


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, left, right = 10 ** 13 + 7, 9 * 10 ** 15 + 1, 10 ** 13 + 9, 3 * 10 ** 14 + 1
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(phrases.exact_score(*map(F.col, "anlr"))).first()[0] == 1000 * a * n // (left * right)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
