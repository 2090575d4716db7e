"""Byte-pair encoding of many words at once, from a ``tokenizers`` JSON file.

A word is a row of part ids with the rank of every adjacent pair beside it.
The lowest rank is merged, its boundary is deleted and the ranks of the two
neighbours are looked up again, until no adjacent pair has a rank.  Every live
row loses one boundary per step, so all words of one width stay one dense
array and words of the next smaller width join it after the step.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import pandas as pd
import regex

NO_RANK = np.int32(2**31 - 1)
#: Longer words take the heap, whose cost does not grow with the square of the length.
SHORT_WORD = 64

BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Parts, merges and added tokens of one BPE model."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: s for s, i in (self.ids | self.added).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.size = len(self.names)
        self.characters = byte_characters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([self.ids[a] for a, _ in pairs], np.int64)
        right = np.array([self.ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([self.ids[a + b] for a, b in pairs], np.int32)
        self.pairs = pd.Index(left * self.size + right)
        self.first = np.array([self.ids.get(c, -1) for c in self.characters], np.int32)
        self.last = np.array([self.ids.get(c + self.suffix, -1) for c in self.characters], np.int32)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
                                      or r"(?!)")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of adjacent parts, ``NO_RANK`` where none is known."""
        found = self.pairs.get_indexer(left.astype(np.int64) * self.size + right)
        return np.where(found < 0, NO_RANK, found).astype(np.int32)


@lru_cache(maxsize=4)
def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a JSON text, built once per Python process."""
    return Vocabulary(text)


def encode_words(vocab: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each word, one after another, and the offset of each word in them."""
    raw = [w.encode("utf-8", "surrogatepass") for w in words]
    widths = np.fromiter(map(len, raw), np.int64, len(raw))
    starts = np.concatenate([[0], np.cumsum(widths)])
    parts = np.frombuffer(b"".join(raw), np.uint8)
    ends = starts[1:][widths > 0] - 1
    symbols = vocab.first[parts]
    symbols[ends] = vocab.last[parts[ends]]

    done_rows, done_ids, done_width = [], [], []

    def finish(rows: np.ndarray, ids: np.ndarray) -> None:
        if len(rows):
            done_rows.append(rows)
            done_ids.append(ids.reshape(-1))
            done_width.append(np.full(len(rows), ids.shape[1]))

    for k in np.flatnonzero(widths > SHORT_WORD):
        finish(np.array([k]), merge_long(vocab, symbols[starts[k]:starts[k + 1]])[None, :])
    order = np.argsort(widths, kind="stable")
    bounds = np.searchsorted(widths[order], np.arange(SHORT_WORD + 2))
    rows = np.zeros(0, np.int64)
    ids = ranks = None
    for width in range(SHORT_WORD, 0, -1):
        fresh = order[bounds[width]:bounds[width + 1]]
        if len(fresh):
            more = symbols[starts[fresh][:, None] + np.arange(width)]
            more_ranks = vocab.ranks(more[:, :-1].ravel(), more[:, 1:].ravel()).reshape(len(fresh), -1)
            ids, ranks = (more, more_ranks) if not len(rows) else (np.vstack([ids, more]),
                                                                   np.vstack([ranks, more_ranks]))
            rows = np.concatenate([rows, fresh])
        if not len(rows):
            continue
        if width == 1:
            finish(rows, ids)
            break
        at = ranks.argmin(axis=1)
        lowest = ranks[np.arange(len(rows)), at]
        live = lowest != NO_RANK
        if not live.all():
            finish(rows[~live], ids[~live])
            rows, ids, ranks, at, lowest = rows[live], ids[live], ranks[live], at[live], lowest[live]
            if not len(rows):
                continue
        n = np.arange(len(rows))
        ids[n, at] = vocab.merged[lowest]
        keep = np.ones(ids.shape, bool)
        keep[n, at + 1] = False
        ids = ids[keep].reshape(len(rows), width - 1)
        keep = np.ones(ranks.shape, bool)
        keep[n, at] = False
        ranks = ranks[keep].reshape(len(rows), width - 2)
        k = np.flatnonzero(at > 0)
        ranks[k, at[k] - 1] = vocab.ranks(ids[k, at[k] - 1], ids[k, at[k]])
        k = np.flatnonzero(at < width - 2)
        ranks[k, at[k]] = vocab.ranks(ids[k, at[k]], ids[k, at[k] + 1])

    lengths = np.zeros(len(words), np.int64)
    if not done_rows:
        return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
    all_rows, all_width = np.concatenate(done_rows), np.concatenate(done_width)
    lengths[all_rows] = all_width
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(offsets[-1], np.int32)
    out[ragged(offsets[all_rows], all_width)] = np.concatenate(done_ids)
    return out, offsets


def merge_long(vocab: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """Merge one long word with a heap of ranks over a linked list of parts."""
    ids = symbols.tolist()
    n = len(ids)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    first = vocab.ranks(symbols[:-1], symbols[1:])
    heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first.tolist()) if r != NO_RANK]
    heapq.heapify(heap)
    size, get, known = vocab.size, vocab.pairs.get_loc, {}

    def push(i: int, j: int) -> None:
        key = ids[i] * size + ids[j]
        if key not in known:
            known[key] = get(key) if key in vocab.pairs else None
        if known[key] is not None:
            heapq.heappush(heap, (known[key], i, ids[i], ids[j]))

    while heap:
        rank, i, a, b = heapq.heappop(heap)
        j = after[i]
        if ids[i] != a or j < 0 or ids[j] != b:
            continue
        ids[i], ids[j] = int(vocab.merged[rank]), -1
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
            push(i, after[i])
        if before[i] >= 0:
            push(before[i], i)
    return np.array([x for x in ids if x >= 0], np.int32)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return np.arange(total) + shift
