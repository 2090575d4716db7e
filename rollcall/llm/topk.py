"""Exact top-k search by inner product over a bit-sliced index.

Every block of vectors is stored as bitmaps: one per attribute and bit of its
quantised value.  A query adds the bitmaps of its attributes, shifted by the
digits of its own values, with carry-save adders; the sums are again bitmaps,
one per bit of the score.  The best rows are then picked from the most
significant bitmap downwards, and rows equal in every bit go by their id.
Nothing is approximated: the result equals the one of a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rollcall.llm.storage import written

BLOCK_ROWS = 16_384
#: About as many queries as take the room of a block's bitmaps: every chunk of queries meets every block.
CHUNK_QUERIES = 2048
SCALE = 256
#: Larger components count as this, so that scores stay within 38 digits.
LARGEST = 2.0 ** 50


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, and every component a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def quantised(vectors: pa.Array) -> np.ndarray:
    """``floor(SCALE * x)`` of all vectors as a matrix; short vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = np.clip(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), -LARGEST, LARGEST)
    flat = np.floor(flat * SCALE).astype(np.int64)
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps ``[attribute, bit, row / 64]`` of a matrix of integers in two's complement."""
    bits = min(max(int(np.abs(values).max(initial=0)).bit_length() + 1, 2), 64)
    rows = -(-len(values) // 64) * 64
    padded = np.zeros((rows, values.shape[1]), np.int64)
    padded[:len(values)] = values
    planes = (padded.T[:, None, :] >> np.arange(bits)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(planes, axis=-1, bitorder="little").view("<u8")


def signed_digits(value: int) -> list[tuple[int, bool]]:
    """The non-adjacent form of ``value``: (power of two, whether it is subtracted)."""
    size, triple = abs(value), 3 * abs(value)
    plus, minus = (triple & ~size) >> 1, (size & ~triple) >> 1
    return [(i, bool(minus >> i & 1) != (value < 0)) for i in range(size.bit_length() + 1)
            if (plus | minus) >> i & 1]


def score_slices(index: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bitmaps of ``score + offset`` for every row, lowest bit first, and the offset."""
    attributes, bits, words = index.shape
    flat = index.reshape(attributes * bits, words)
    planes: dict[int, list[tuple[int, bool]]] = {}
    offset = 0
    for a, value in enumerate(query[:attributes].tolist()):
        for power, minus in signed_digits(value):
            for b in range(bits):
                # The top bit of two's complement counts negatively.  A negative
                # bitmap enters as its complement, less a constant.
                negative = minus != (b == bits - 1)
                planes.setdefault(power + b, []).append((a * bits + b, negative))
                offset += negative << (power + b)
    out, weight, carried = [], 0, np.zeros((0, words), np.uint64)
    while weight <= max(planes, default=-1) or len(carried):
        own = planes.get(weight, [])
        rows = flat[[k for k, _ in own]] if own else carried[:0]
        flip = np.array([n for _, n in own], bool)
        rows[flip] = ~rows[flip]
        level, carries = np.concatenate([rows, carried]), []
        while len(level) > 1:
            third = max(len(level) // 3, 1)
            if len(level) == 2:
                carries.append(level[:1] & level[1:])
                level = level[:1] ^ level[1:]
                continue
            a, b, c = level[:third], level[third:2 * third], level[2 * third:3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            level = np.concatenate([half ^ c, level[3 * third:]])
        out.append(level[0] if len(level) else np.zeros(words, np.uint64))
        carried = np.concatenate(carries) if carries else carried[:0]
        weight += 1
    return out, offset


def best_rows(scores: list[np.ndarray], valid: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores among ``valid``; ties go to the first rows."""
    sure, open_ = np.zeros_like(valid), valid.copy()
    for plane in reversed(scores):
        high = sure | (open_ & plane)
        n = int(np.bitwise_count(high).sum())
        if n > k:
            open_ &= plane
        else:
            sure = high
            open_ &= ~plane
            if n == k:
                open_[:] = 0
                break
    taken, boundary = positions(sure), positions(open_)
    return np.concatenate([taken, boundary[:k - len(taken)]])


def positions(bitmap: np.ndarray) -> np.ndarray:
    words = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[words].astype("<u8").view(np.uint8).reshape(len(words), 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return words[at] * 64 + bit


def top_k(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best rows for every row of ``vectors`` that satisfies ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product of the quantised vectors.  Ties go to the smaller id.  Candidates
    are all rows but the query's own, also others with its id; fewer than ``k``
    give fewer ranks.  Rows with a null id, and vectors that are null or hold a
    component that is null or not finite, take no part; an empty vector scores
    0.  Scores beyond 64 bits are ranked exactly and shown as the nearest
    64-bit value.
    """
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                           queries.alias("query"))
            .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    # Ids may repeat, so rows get a number of their own, which holds once it is stored.
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    count, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks, chunks = max(-(-count // BLOCK_ROWS), 1), max(-(-asked // CHUNK_QUERIES), 1)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            table = pa.Table.from_batches(parts).sort_by("id").combine_chunks()
            bitmaps = slices(quantised(table["vector"].chunk(0)))
            yield pa.record_batch([table["block"].chunk(0)[:1],
                                   pa.array([table["id"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                                   pa.array([table["row"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                                   pa.array([list(bitmaps.shape)], pa.list_(pa.int32())),
                                   pa.array([bitmaps.tobytes()], pa.binary())],
                                  names=["block", "ids", "rows", "shape", "bitmaps"])

    stored = written(rows.repartition(blocks).select("id", "row", "vector", F.spark_partition_id().alias("block"))
                     .mapInArrow(index, "block int, ids binary, rows binary, shape array<int>, bitmaps binary"), "bitmaps")

    # Every chunk of queries meets every block: rows per pair, not pairs of rows.
    chunked = (rows.where("query").withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)))
               .groupBy("chunk").agg(F.collect_list(F.struct("row", "id", "vector")).alias("queries"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shape = batch["shape"][row].as_py()
                ids, rows = (np.frombuffer(batch[c][row].as_buffer(), "<i8") for c in ("ids", "rows"))
                place = dict(zip(rows.tolist(), range(len(rows)), strict=True))
                bitmaps = np.frombuffer(batch["bitmaps"][row].as_buffer(), "<u8").reshape(shape)
                everything = np.zeros(shape[2] * 64, bool)
                everything[:len(ids)] = True
                everything = np.packbits(everything, bitorder="little").view("<u8")
                asked = batch["queries"][row].values
                out = []
                for number, query, vector in zip(asked.field("row").to_pylist(), asked.field("id").to_pylist(),
                                                 quantised(asked.field("vector")), strict=True):
                    valid, own = everything, place.get(number)
                    if own is not None:
                        valid = everything.copy()
                        valid[own // 64] &= ~np.uint64(1 << int(own % 64))
                    scores, offset = score_slices(bitmaps, vector)
                    best = best_rows(scores, valid, k)
                    word, bit = best // 64, (best % 64).astype(np.uint64)
                    wide = np.int64 if len(scores) < 62 else object
                    value = sum(((p[word] >> bit & np.uint64(1)).astype(np.int64).astype(wide) << w for w, p in enumerate(scores)),
                                np.zeros(len(best), wide)) - offset
                    out += [(number, query, int(ids[b]), Decimal(int(v))) for b, v in zip(best, value, strict=True)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("query", "query_id", "vec_id", "score"), r, strict=True)) for r in out],
                    pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.decimal128(38))]))

    found = chunked.join(stored, "block").repartition(blocks * chunks, "block", "chunk").mapInArrow(
        search, "query long, query_id long, vec_id long, score decimal(38,0)")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    score = F.greatest(F.least("score", F.lit(Decimal(2 ** 63 - 1))), F.lit(Decimal(-2 ** 63))).cast("long")
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", score.alias("score")))
