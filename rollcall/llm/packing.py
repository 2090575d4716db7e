"""Packing of documents into training sequences of a fixed number of tokens.

Documents are cut into pieces no longer than a sequence.  The plan is made
from the histogram of piece lengths alone: best fit, longest first, over runs
of equal sequences instead of single ones.  A run's free space at least halves
each time it takes pieces, so the plan has a few entries per length however
large the corpus is.  Pieces then take the planned slots by their rank among
the pieces of their length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from rollcall.llm.bpe import BYTE_LEVEL_PATTERN, Vocabulary, encode_words, vocabulary
from rollcall.llm.storage import written
from rollcall.llm.textbatch import text_slices, with_text

SEQUENCE_TOKENS = 2048
#: Pieces of one length are ranked in at least so many parts, so that a frequent length is not one task,
RANK_PARTS = 64
#: and in more once the parts of the most frequent length would hold more rows than this.
PART_ROWS = 100_000
#: White space that the fast encoder might not survive: its pattern matcher keeps a step for every character.
LONG_BLANK = regex.compile(r"\s{50000,}")
PRE_TOKEN = regex.compile(BYTE_LEVEL_PATTERN)


def fast_encoding(vocab_text: str) -> tiktoken.Encoding:
    """The byte-level model of a tokenizers JSON text, run by tiktoken."""
    vocab = Vocabulary(vocab_text)
    byte_of = {c: b for b, c in enumerate(vocab.characters)}
    ranks = {bytes(byte_of[c] for c in name): i for name, i in vocab.ids.items()}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                             special_tokens=vocab.added)


def encode_blanks(vocab: Vocabulary, text: str) -> np.ndarray:
    """Token ids of a text with very long white space, by a matcher whose stack does not grow with it."""
    parts, at = [], 0
    for special in [*vocab.specials.finditer(text), None]:
        words = PRE_TOKEN.findall(text, at, special.start() if special else len(text))
        parts.append(encode_words(vocab, words)[0])
        if special:
            parts.append(np.array([vocab.added[special[0]]]))
            at = special.end()
    return np.concatenate(parts)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
                 separator: int = 0) -> DataFrame:
    """Token ids of every document, closed by ``separator`` and cut into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    Only documents longer than ``size`` are cut; all their pieces but the
    first are full.  A null text counts as empty: its document is the
    separator alone.  Repeated rows and null ids give pieces of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for part in text_slices(batches):
            model = model or fast_encoding(shipped.value)
            row, piece, start, ids = [], [], [], []
            for k, text in enumerate(part["text"].to_pylist()):
                long = len(text) >= 50_000 and LONG_BLANK.search(text)
                found = (encode_blanks(vocabulary(shipped.value), text) if long
                         else model.encode_to_numpy(text, allowed_special="all"))
                tokens = np.append(found, separator).astype("<u4")
                cuts = [0, *range((len(tokens) - 1) % size + 1, len(tokens), size), len(tokens)]
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    row.append(k)
                    piece.append(i)
                    start.append(a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.record_batch(
                [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_text(docs, "doc_id").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_slots(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, ...]]:
    """Best fit, longest length first, over counts of pieces.

    Returns runs of slots ``(length, first_rank, sequence, offset, per_sequence)``:
    the pieces of ``length`` from ``first_rank`` on go to ``sequence``,
    ``per_sequence`` of them side by side from ``offset``, then to the next
    sequence, until the next run of that length begins.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs (first sequence, count)
    spaces: list[int] = []  # the keys of free, ascending
    slots, used = [], 0

    def give_back(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in free:
                bisect.insort(spaces, space)
                free[space] = []
            free[space].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
            else:
                each = size // length
                space, first, count = size, used, -(-left // each)
                used += count
            each = space // length
            full = min(count, left // each)
            if full:
                slots.append((length, rank, first, size - space, each))
                give_back(space - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count:
                if left:  # fewer pieces than one sequence would take
                    slots.append((length, rank, first + full, size - space, each))
                    give_back(space - left * length, first + full, 1)
                    rank, left, full = rank + left, 0, full + 1
                give_back(space, first + full, count - full)
    return slots


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, part_rows: int = PART_ROWS) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` holds ``length`` (1 to ``size``) beside any other columns, which
    are kept.  It is read three times, so it should be a stored table.  The
    pieces of a sequence lie side by side from offset 0 without a gap.  Which
    of the pieces of one length takes which slot is settled by a hash of their
    row; equal rows may swap places.  An empty table gives an empty one.
    """
    columns = pieces.columns
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    n_parts = max(RANK_PARTS, -(-max(histogram.values(), default=0) // part_rows))
    key = F.xxhash64(*columns)
    parts = pieces.select("*", key.alias("_key"), F.pmod(key, F.lit(n_parts)).alias("_part"))
    counts = parts.groupBy("length", "_part").count()
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "_part",
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    slots = np.array(sorted(plan_slots(histogram, size)), np.int64).reshape(-1, 5)
    # One sorted key for both parts of a slot's place: length first, then rank.
    shift = max(histogram.values(), default=0) + 1
    starts = slots[:, 0] * shift + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            slot = slots[np.searchsorted(starts, length * shift + rank, side="right") - 1]
            along = rank - slot[:, 1]
            yield pa.record_batch(
                [*(batch[c] for c in columns), pa.array(slot[:, 2] + along // slot[:, 4]),
                 pa.array(slot[:, 3] + along % slot[:, 4] * length)],
                names=[*columns, "sequence_id", "offset"])

    within = Window.partitionBy("length", "_part").orderBy("_key")
    ranked = (parts.withColumn("_row", F.row_number().over(within))
              .join(offsets, ["length", "_part"])
              .select(*columns, (F.col("_before") + F.col("_row") - 1).alias("_rank")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids.

    The ids themselves are not stored: a writer of sequence files encodes a
    piece again from its document, ``start`` and ``length``.
    """
    pieces = token_pieces(docs, tokenizer_file, size).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(written(pieces, "pieces"), size)
