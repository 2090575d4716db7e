"""Phrases whose words occur together more often than by chance.

Texts are turned into sequences of word ids, the most frequent word first.
Adjacent pairs are split into square tiles of ids: a crowded tile is counted
as a dense array addressed by the pair itself, all others as sorted
coordinates.  Pairs that are frequent enough get ids of their own by rank, and
the same counting over pairs that overlap in all but one word gives the next
longer phrases.  Sequences live in chunks; a chunk holds only the ids that
occur in it.  The first ids, which nearly every chunk uses, are known to all
tasks; the many rare ones are joined to the chunks that hold them, so nothing
the size of the vocabulary reaches every task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from rollcall.llm.ordering import numbered
from rollcall.llm.storage import written
from rollcall.llm.textbatch import text_slices, utf8, with_text
from rollcall.operators.common import top_k

NO_LANGUAGE = "und"
#: A chunk is closed once it has so many words; the text that fills it stays whole.
CHUNK_WORDS = 1 << 23
#: Frequent keys are first looked up by hash in a table of at most this many rows.
BUCKETS = 1 << 20
#: So many of the most frequent keys are known to every task, words only up to a length in bytes.
COMMON = 1 << 17
COMMON_BYTES = 64
TILE_BITS = 10
#: Tiles with so many pairs are counted as dense arrays.
CROWDED = 1 << (2 * TILE_BITS - 5)

#: A byte that UTF-8 never uses stands for the end of a piece.
END = b"\xff"
PLAIN = bytes.maketrans(ascii_uppercase.encode() + b".,;:!?\n\v\f\r", ascii_lowercase.encode() + END * 10)


def packed(codes: np.ndarray) -> bytes:
    """32-bit codes byte by byte in order of weight, compressed, after their number."""
    planes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(codes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(blob: pa.Scalar) -> np.ndarray:
    data = blob.as_buffer()
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], decompressed_size=4 * size, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()


class Sequence:
    """Words of one language as codes in the order of their first use; code 0 ends a piece."""

    def __init__(self):
        self.codes = defaultdict(count().__next__)
        self.codes[END]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.translate(PLAIN).replace(END, b" \xff ").split()
        self.parts.append(np.fromiter(map(self.codes.__getitem__, words), np.int32, len(words)))
        self.size += len(words)


def word_chunks(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Chunks of texts of one language: packed ``codes``, and ``words`` and ``counts`` by code from 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[str, Sequence] = defaultdict(Sequence)
        ids = count(TaskContext.get().partitionId() << 32)

        def close() -> Iterator[pa.RecordBatch]:
            for lang, sequence in open_.items():
                codes = np.concatenate(sequence.parts)
                found = np.bincount(codes, minlength=len(sequence.codes))[1:]
                words = pa.array([w.decode("utf-8", "replace") for w in sequence.codes][1:], pa.string())
                yield pa.record_batch(
                    [pa.array([next(ids)]), pa.array([lang]), pa.array([packed(codes)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                     pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(found))],
                    names=["chunk", "lang", "codes", "words", "counts"])
            open_.clear()

        for part in text_slices(batches):
            langs = part["lang"].dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                data, _ = utf8(part["text"].filter(pa.array(langs.indices.to_numpy() == k)))
                open_[lang].add(data.tobytes())
            if sum(s.size for s in open_.values()) >= chunk_words:
                yield from close()
        yield from close()

    # A line end after every text keeps phrases from running on into the next one.
    texts = with_text(docs.withColumn("lang", F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)))
                      .withColumn("text", F.concat(F.coalesce(F.col("text"), F.lit("")), F.lit("\n"))), "lang")
    return texts.mapInArrow(run, "chunk long, lang string, codes binary, words array<string>, counts array<long>")


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of small codes and how often each occurs."""
    side, low = 1 << TILE_BITS, (1 << TILE_BITS) - 1
    across = int(max(left.max(initial=0), right.max(initial=0)) >> TILE_BITS) + 1
    tile = (left >> TILE_BITS) * across + (right >> TILE_BITS)
    tiles, sizes = np.unique(tile, return_counts=True) if across > 4 * side else (None, np.bincount(tile))
    crowded = np.flatnonzero(sizes >= CROWDED)
    if tiles is not None:
        crowded = tiles[crowded]
    found, rest = [], np.ones(len(tile), bool)
    for t in crowded.tolist():
        own = tile == t
        rest &= ~own
        cells = np.bincount((left[own] & low) << TILE_BITS | right[own] & low)
        at = np.flatnonzero(cells)
        found.append((at >> TILE_BITS | t // across << TILE_BITS, at & low | t % across << TILE_BITS, cells[at]))
    pairs, times = np.unique(keyed(left[rest], right[rest]), return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, times))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def adjacent(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of pairs without a gap (-1) and their two codes."""
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    return at, codes[at], codes[at + 1]


def keyed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Both codes of every pair in one number."""
    keys = left.astype(np.int64)
    keys <<= 32
    keys |= right
    return keys


def pair_counts(chunks: DataFrame) -> DataFrame:
    """``chunk``, ``left``, ``right`` and ``n`` of the distinct adjacent pairs of every chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch["ids"][row].values.to_numpy()
                _, *pairs = adjacent(unpacked(batch["codes"][row]))
                left, right, n = count_pairs(*pairs)
                yield pa.record_batch([pa.array(np.full(len(n), batch["chunk"][row].as_py(), np.int64)),
                                       pa.array(ids[left]), pa.array(ids[right]), pa.array(n)],
                                      names=["chunk", "left", "right", "n"])

    return chunks.select("chunk", "codes", "ids").mapInArrow(run, "chunk long, left long, right long, n long")


def common_and_rare(frequent: DataFrame, keys: list[str], common: int) -> tuple[Broadcast, DataFrame | None]:
    """The first ``common`` rows of ``frequent`` for every task, and the other rows if there are any."""
    short = F.col("id") < common
    if "phrase" in keys:
        short &= F.octet_length("phrase") <= COMMON_BYTES
    known = frequent.where(short).select("id", *keys).toArrow().combine_chunks()
    rare = frequent.where(~short)
    return frequent.sparkSession.sparkContext.broadcast(known), None if rare.isEmpty() else rare


def with_entries(chunks: DataFrame, entries: DataFrame) -> DataFrame:
    """``chunks`` with the rows of ``entries`` (``chunk``, ``id`` and others) that belong to each, as a list."""
    others = [c for c in entries.columns if c != "chunk"]
    return chunks.join(entries.groupBy("chunk").agg(F.collect_list(F.struct(*others)).alias("entries")), "chunk", "left")


def by_id(batch: pa.RecordBatch, row: int, **found: np.ndarray) -> list[np.ndarray]:
    """The columns ``found``, with the entries joined to a chunk, by ascending id."""
    if "entries" in batch.schema.names and batch["entries"][row].is_valid:
        entries = batch["entries"][row].values
        found = {c: np.concatenate([v, entries.field(c).to_numpy()]) for c, v in found.items()}
    order = np.argsort(found["id"])
    return [v[order] for v in found.values()]


def spaced(codes: np.ndarray) -> np.ndarray:
    """``codes`` without repeated gaps."""
    keep = codes >= 0
    keep[1:] |= codes[:-1] >= 0
    return codes[keep].astype(np.int32)


def frequent_words(chunks: DataFrame, frequent: DataFrame, common: int) -> DataFrame:
    """Sequences of the frequent words alone, each chunk with its own list of ``ids``."""
    known, rare = common_and_rare(frequent, ["lang", "phrase"], common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = known.value.filter(pc.equal(known.value["lang"], batch["lang"][row]))
                place = pc.index_in(batch["words"][row].values, value_set=own["phrase"].combine_chunks())
                ids, code = by_id(batch, row, id=own["id"].to_numpy()[place.drop_null().to_numpy()],
                                  code=np.flatnonzero(place.is_valid()) + 1)
                # Codes by rank: ids ascend in the list, the most frequent word first.
                rank = np.full(int(code.max(initial=0)) + 2, -1, np.int64)
                rank[code] = np.arange(len(code))
                codes = unpacked(batch["codes"][row])
                yield from chunk_row(batch["chunk"][row], rank[np.minimum(codes, len(rank) - 1)], ids)

    texts = chunks.select("chunk", "lang", "codes", "words")
    if rare:
        spelled = chunks.select("chunk", "lang", F.posexplode("words").alias("code", "phrase"))
        texts = with_entries(texts, matched(spelled, rare, ["lang", "phrase"])
                             .select("chunk", "id", (F.col("code") + 1).cast("long").alias("code")))
    return texts.mapInArrow(run, CHUNK_SCHEMA)


CHUNK_SCHEMA = "chunk long, codes binary, ids array<long>"


def chunk_row(chunk: pa.Scalar, codes: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for a chunk that still holds an id, none for any other."""
    if len(ids):
        yield pa.record_batch([pa.array([chunk.as_py()], pa.int64()), pa.array([packed(spaced(codes))], pa.binary()),
                               pa.array([ids], pa.list_(pa.int64()))], names=["chunk", "codes", "ids"])


def frequent_pairs(chunks: DataFrame, pairs: DataFrame, frequent: DataFrame, common: int) -> DataFrame:
    """Sequences in which every frequent pair of adjacent items is one item with an id of its own."""
    known, rare = common_and_rare(frequent, ["left", "right"], common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {c: known.value[c].to_numpy() for c in ("id", "left", "right")}
        for batch in batches:
            for row in range(batch.num_rows):
                held = batch["ids"][row].values.to_numpy()
                here = np.isin(table["left"], held) & np.isin(table["right"], held)
                ids, left, right = by_id(batch, row, **{c: v[here] for c, v in table.items()})
                if not len(ids):
                    continue
                names = keyed(np.searchsorted(held, left), np.searchsorted(held, right))
                order = np.argsort(names)
                codes = unpacked(batch["codes"][row])
                at, *pair = adjacent(codes)
                keys = keyed(*pair)
                place = order[np.minimum(np.searchsorted(names, keys, sorter=order), len(names) - 1)]
                found = names[place] == keys
                used, rank = np.unique(place[found], return_inverse=True)
                new = np.full(len(codes), -1, np.int64)
                new[at[found]] = rank
                yield from chunk_row(batch["chunk"][row], new, ids[used])

    if rare:
        chunks = with_entries(chunks, matched(pairs, rare, ["left", "right"]).select("chunk", "id", "left", "right"))
    return chunks.mapInArrow(run, CHUNK_SCHEMA)


def matched(rows: DataFrame, frequent: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined to the ``id`` of their keys in ``frequent``.

    Most rows belong to no frequent key and go before the join: their hash is
    not among the hashes of the frequent keys, a table of bounded size.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    marks = frequent.select(bucket.alias("_bucket")).distinct()
    likely = rows.join(F.broadcast(marks), bucket == F.col("_bucket"), "left_semi")
    return likely.join(frequent.select(*keys, "id"), keys)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, chunk_words: int = CHUNK_WORDS,
                     common: int = COMMON) -> tuple[DataFrame, list[DataFrame]]:
    """All words per language (``lang``, ``n``), and one stored table for every phrase length from 1.

    The tables hold ``lang``, ``phrase``, ``n``, ``id`` (from 0 by falling ``n``)
    and, from two words on, the ids ``left`` and ``right`` of the phrases without
    the last and the first word.
    """
    chunks = written(word_chunks(docs, chunk_words), "words")
    words = (chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
             .groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("n")))
    words = written(words, "vocabulary")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    found = [ranked(words.where(F.col("n") >= least), ["lang", "phrase"])]
    sequences = written(frequent_words(chunks, found[0], common), "sequences")
    for length in range(2, longest + 1):
        pairs = pair_counts(sequences)
        frequent = written(pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "pairs")
        shorter = found[-1]
        last = F.substring_index("phrase", " ", -1)
        named = (frequent.join(shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start")), "left")
                 .join(shorter.select(F.col("id").alias("right"), last.alias("last")), "right")
                 .select("lang", F.concat_ws(" ", "start", "last").alias("phrase"), "n", "left", "right"))
        found.append(ranked(named, ["left", "right"]))
        if length < longest:
            sequences = written(frequent_pairs(sequences, pairs, found[-1], common), "sequences")
    return totals, found


def ranked(phrases: DataFrame, tie_breakers: list[str]) -> DataFrame:
    """``phrases`` with an ``id`` from 0, the most frequent first, stored."""
    rows = written(phrases.withColumn("_less", -F.col("n")), "phrases")
    return written(numbered(rows, [], ["_less", *tie_breakers], "id").drop("_less", "size"), "ranked")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000,
                 chunk_words: int = CHUNK_WORDS, common: int = COMMON) -> DataFrame:
    """The ``best`` phrases of every language by how much their words attract each other.

    Letters A to Z are lowered; punctuation and line ends part a text, blanks
    and tabs part words.  A phrase of 2 to ``longest`` words that occurs ``a``
    times (``least`` or more) is cut where ``1000 * a * n / (l * r)`` is lowest,
    ``n`` being all words of the language and ``l`` and ``r`` the occurrences
    of the two parts; ties go to the first cut.  Phrases that occur only inside
    one longer phrase are left out.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.

    A null text is empty, a null language is ``und``; repeated rows count each
    time.  Ties in score go to the more frequent phrase, then by the alphabet.
    An empty table gives no rows; other columns are not read.
    """
    totals, found = frequent_phrases(docs, least, longest, chunk_words, common)
    known = found[0].select("lang", "phrase", "n")
    for table in found[1:]:
        known = known.union(table.select("lang", "phrase", "n"))
    candidates = None
    for k, table in enumerate(found[1:], 2):
        if k < longest:
            longer = found[k]
            inside = longer.select(F.explode(F.array("left", "right")).alias("id"), "n").distinct()
            table = table.join(inside, ["id", "n"], "left_anti")
        table = table.select("lang", "phrase", F.col("n").alias("a"))
        candidates = table if candidates is None else candidates.union(table)
    if candidates is None:
        raise ValueError("a collocation has at least two words")
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "a", words.alias("words"), cut).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(totals, "lang")
              .withColumn("score", exact_score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return (top_k(lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), ["lang"], order, best, "phrase")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def exact_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``1000 * a * n / (left * right)``, rounded down, over products of up to 38 digits."""
    a, n, left, right = (x.cast("decimal(17,0)") for x in (a, n, left, right))
    above, below = F.lit(1000).cast("decimal(4,0)") * a * n, left * right
    return F.call_function("div", above, below)
