"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``MAX_ORDER`` bytes long with
the counts of the byte that followed.  A byte costs its code length in the
longest context that has seen it, plus the escapes from longer ones; a text
belongs to the language that codes it in the fewest bits.  The counts are
frozen after learning, so the cost of a byte depends on the bytes just before
it alone and is stored per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rollcall.llm.textbatch import text_slices, utf8, with_text

MAX_ORDER = 3
UNKNOWN = "und"
#: Learning reads at most so many texts of a language, and none longer than this.
LEARN_TEXTS = 400
LEARN_BYTES = 65_536


def learning_sample(labelled: DataFrame, texts: int = LEARN_TEXTS, max_bytes: int = LEARN_BYTES) -> DataFrame:
    """At most ``texts`` different texts (``lang``, ``text``) of every language, chosen by their hash.

    Rows without a text, a language or a letter are left out, as are texts
    over ``max_bytes``.  Copies count once, however many there are.
    """
    usable = labelled.select("lang", "text", F.xxhash64("text").alias("_key")).where(
        F.col("lang").isNotNull() & has_letter(F.col("text")) & (F.octet_length("text") <= max_bytes))
    different = usable.select("lang", "_key").distinct()
    share = different.groupBy("lang").agg(F.least(F.lit(1.0), 2.0 * texts / F.count("*")).alias("_share"))
    # A thin hash range first, so that the ranking sees a bounded number of rows.
    spot = F.pmod("_key", F.lit(1 << 20)) / F.lit(float(1 << 20))
    thin = different.withColumn("_spot", spot).join(F.broadcast(share), "lang").where("_spot < _share")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_spot", "_key"))
    chosen = thin.withColumn("_rank", rank).where(F.col("_rank") <= texts).select("lang", "_key")
    return usable.join(F.broadcast(chosen), ["lang", "_key"]).dropDuplicates(["lang", "_key"]).select("lang", "text")


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def grams(data: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` bytes up to and including each byte, as one integer.

    ``starts`` parts the bytes into texts; what lies before a text counts as 0.
    """
    out = np.zeros(len(data), np.int64)
    for back in range(order):
        out[back:] |= data[:len(data) - back].astype(np.int64) << (8 * back)
    for place in range(order - 1):
        at = starts[:-1][np.diff(starts) > place] + place
        out[at] &= (1 << 8 * (place + 1)) - 1
    return out


class ByteModel:
    """Code lengths of bytes in their contexts, for several languages at once."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` holds ``lang``, ``gram`` (``MAX_ORDER + 1`` bytes) and ``n``."""
        self.langs = sorted(counts["lang"].unique())
        column = counts["lang"].map({x: i for i, x in enumerate(self.langs)}).to_numpy()
        full, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
        lower = np.full((1, len(self.langs)), 8.0, np.float32)  # order -1: any byte
        lower_of = None
        self.levels = []
        for order in range(MAX_ORDER + 1):
            mask = (1 << 8 * (order + 1)) - 1
            keys, row = np.unique(full & mask, return_inverse=True)
            seen = np.zeros((len(keys), len(self.langs)))
            np.add.at(seen, (row, column), n)
            contexts, at = np.unique(keys >> 8, return_inverse=True)
            total = np.zeros((len(contexts), len(self.langs)))
            kinds = np.zeros_like(total)
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            weight = np.maximum(total + kinds, 1)
            # An unseen context costs nothing to leave; a seen one its escape probability.
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / weight), 0)
            own = -np.log2(np.maximum(seen, 1) / weight[at])
            below = lower[lower_of(keys & (mask >> 8))] if order else np.full_like(own, 8.0)
            cost = np.where(seen > 0, own, escape[at] + below).astype(np.float32)
            index = pd.Index(keys)
            self.levels.append((index, cost, pd.Index(contexts), escape.astype(np.float32)))
            lower, lower_of = cost, index.get_indexer

    def bits(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Code length of every byte under every language; each text starts from an empty context."""
        out = np.zeros((len(data), len(self.langs)), np.float32)
        left, whole = np.arange(len(data)), grams(data, starts, MAX_ORDER + 1)
        for order in range(MAX_ORDER, -1, -1):
            index, cost, contexts, escape = self.levels[order]
            key = whole[left] & ((1 << 8 * (order + 1)) - 1)
            at = index.get_indexer(key)
            found = at >= 0
            out[left[found]] += cost[at[found]]
            left, key = left[~found], key[~found]
            if not len(left):
                return out
            at = contexts.get_indexer(key >> 8)
            known = at >= 0
            out[left[known]] += escape[at[known]]
        out[left] += 8.0
        return out


def learn(labelled: DataFrame, texts: int = LEARN_TEXTS, max_bytes: int = LEARN_BYTES) -> ByteModel | None:
    """Count byte contexts over a bounded sample of labelled texts.

    The sample is bounded, so one task counts a whole language and the table
    that reaches the driver is no larger than the sample.  Returns None when no
    text can be learned from.
    """
    def count(texts: pa.Table) -> pa.Table:
        found = []
        for part in text_slices(iter(texts.to_batches())):
            data, starts = utf8(part["text"])
            found.append(pd.Series(grams(data, starts, MAX_ORDER + 1)).value_counts())
        total = pd.concat(found).groupby(level=0).sum()
        return pa.table({"lang": pa.repeat(texts["lang"][0], len(total)), "gram": total.index.to_numpy(), "n": total.to_numpy()})

    counted = (learning_sample(labelled, texts, max_bytes).groupBy("lang")
               .applyInArrow(count, "lang string, gram long, n long")).toPandas()
    return ByteModel(counted) if len(counted) else None


def identify(docs: DataFrame, model: ByteModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` and ``bits_per_byte`` of every row of ``docs``.

    ``score`` is the probability of the language when all are equally likely
    beforehand, from 0 to 1.  A null text, one without a letter, or any text
    when nothing was learned gives ``und`` with score 0 and no bits.  Ties go
    to the language first in the alphabet.  A repeated row gives its own row; a
    kept ``text`` comes back empty where it was null or had no letter.  Kept
    columns must not bear the names of the three new ones.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for part in text_slices(batches):
            data, starts = utf8(part["text"])
            names, score, each = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows), np.full(part.num_rows, np.nan)
            rows = np.flatnonzero(np.diff(starts) > 0)
            if model and len(rows):
                total = np.add.reduceat(model.bits(data, starts), starts[rows], axis=0, dtype=np.float64)
                best = total.argmin(axis=1)
                least = total[np.arange(len(rows)), best]
                score[rows] = 1 / np.exp2(np.maximum(least[:, None] - total, -1000)).sum(axis=1)
                each[rows] = least / np.diff(starts)[rows]
                for row, k in zip(rows.tolist(), best.tolist(), strict=True):
                    names[row] = model.langs[k]
            yield pa.record_batch([*(part[c] for c in keep), pa.array(names), pa.array(score),
                                   pa.array(each, from_pandas=True)],
                                  names=[*keep, "lang_pred", "score", "bits_per_byte"])

    others = [c for c in keep if c != "text"]
    lettered = with_text(docs.withColumn("text", F.when(has_letter(F.col("text")), F.col("text"))), *others)
    kinds = ", ".join(f"`{c}` {lettered.schema[c].dataType.simpleString()}" for c in keep)
    return lettered.mapInArrow(run, f"{kinds}, lang_pred string, score double, bits_per_byte double")
