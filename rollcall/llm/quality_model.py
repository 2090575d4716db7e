"""Document quality from the bytes of its text, by a small convolutional network.

A filter of ``WIDTH`` bytes is a table of weights per offset and byte.  The
filters run over the whole text; their highest values are taken per chunk,
chunks overlapping by half, averaged over the chunks of a document, and a
logistic unit turns the averages into one probability.  Learning follows the
gradient through the positions that were highest, in plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rollcall.llm.textbatch import text_slices, utf8, with_text

WIDTH, FILTERS, CHUNK_BYTES = 6, 16, 512
#: Stands for every place after the end of a text.
AFTER = 256
#: Learning reads at most so many texts of each label, and none longer than this.
LEARN_TEXTS, LEARN_BYTES = 1500, 16_384
PASSES, BATCH_TEXTS, RATE = 8, 32, 0.01
#: Filters run over so many places at a time, however long a text is.
PLACES = 1 << 15


class Network(NamedTuple):
    filters: np.ndarray  # offset, byte, filter
    weights: np.ndarray  # filter, and the constant last


def padded(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with ``WIDTH`` places after each, and where each text starts."""
    shift = WIDTH * np.arange(len(starts))
    out = np.full(len(data) + shift[-1], AFTER, np.int16)
    out[np.arange(len(data)) + np.repeat(shift[:-1], np.diff(starts))] = data
    return out, starts + shift


def filter_values(filters: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Value of every filter from every place on; 0 after the end of a text."""
    values = filters[0][codes]
    for offset in range(1, WIDTH):
        values[:-offset] += filters[offset][codes[offset:]]
    values[codes == AFTER] = 0
    return values


class Peaks(NamedTuple):
    values: np.ndarray  # chunk, filter: the highest value, 0 at least
    first: np.ndarray  # first chunk of every text, and the number of chunks
    begin: np.ndarray  # place where each chunk starts


def chunk_peaks(filters: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> Peaks:
    """Highest filter values of all chunks; a chunk starts every half chunk."""
    half = CHUNK_BYTES // 2
    halves = -(-np.diff(starts) // half)
    first = np.concatenate([[0], np.cumsum(halves)])
    begin = np.repeat(starts[:-1] - half * first[:-1], halves) + half * np.arange(first[-1])
    ends = np.append(begin[1:], len(codes))
    peaks = np.empty((len(begin), filters.shape[2]), np.float32)
    at = 0
    while at < len(begin):
        last = max(int(np.searchsorted(ends, begin[at] + PLACES, side="right")), at + 1)
        values = filter_values(filters, codes[begin[at]:ends[last - 1] + WIDTH - 1])[:ends[last - 1] - begin[at]]
        peaks[at:last] = np.maximum.reduceat(values, begin[at:last] - begin[at], axis=0)
        at = last
    followed = np.ones(len(peaks), bool)
    followed[first[1:] - 1] = False
    both = np.flatnonzero(followed)
    joined = np.maximum(peaks, 0)
    joined[both] = np.maximum(joined[both], peaks[both + 1])
    # The last half of a text starts a chunk only when it is the whole text.
    followed[first[:-1][halves == 1]] = True
    return Peaks(joined[followed], np.concatenate([[0], np.cumsum(np.maximum(halves - 1, 1))]), begin[followed])


def combined(network: Network, peaks: Peaks) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the peaks of every text, and its probability of label 1."""
    mean = np.add.reduceat(peaks.values, peaks.first[:-1], axis=0, dtype=np.float64) / np.diff(peaks.first)[:, None]
    # Summed row by row: a matrix product may round a text differently beside others.
    return mean, 1 / (1 + np.exp(-np.clip((mean * network.weights[:-1]).sum(axis=1) + network.weights[-1], -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, passes: int = PASSES, seed: int = 1) -> Network:
    """Fit the network with Adam on small batches; the same texts in the same order give the same network."""
    rng = np.random.default_rng(seed)
    network = Network(rng.normal(0, 0.1, (WIDTH, AFTER + 1, FILTERS)).astype(np.float32),
                      np.append(rng.normal(0, 0.3, FILTERS), 0.0))
    moments = [(np.zeros(p.shape), np.zeros(p.shape)) for p in network]
    # Both labels weigh the same, however often they occur.
    balance = 0.5 / np.maximum(np.bincount(labels, minlength=2) / len(labels), 1e-9)[labels]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for batch in (order[i:i + BATCH_TEXTS] for i in range(0, len(order), BATCH_TEXTS)):
            codes, starts = padded(np.frombuffer(b"".join(texts[i] for i in batch), np.uint8),
                                   np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])]))
            peaks = chunk_peaks(network.filters, codes, starts)
            mean, score = combined(network, peaks)
            error = (score - labels[batch]) * balance[batch] / len(batch)
            chunks = np.diff(peaks.first)
            text = np.repeat(np.arange(len(batch)), chunks)
            # The gradient of a peak belongs to the place where the filter was highest.
            values = filter_values(network.filters, codes)
            ends = np.minimum(peaks.begin + CHUNK_BYTES, starts[text + 1])
            top = np.array([a + values[a:b].argmax(axis=0) for a, b in zip(peaks.begin.tolist(), ends.tolist(), strict=True)])
            back = (error / chunks)[text, None] * network.weights[:-1] * (peaks.values > 0)
            filters = np.zeros(network.filters.shape)
            for offset in range(WIDTH):
                np.add.at(filters[offset], (codes[np.minimum(top + offset, len(codes) - 1)], np.arange(FILTERS)), back)
            step += 1
            for parameter, gradient, (mean_gradient, square) in zip(
                    network, (filters, np.append(error @ mean, error.sum())), moments, strict=True):
                mean_gradient += 0.1 * (gradient - mean_gradient)
                square += 0.001 * (gradient ** 2 - square)
                parameter -= (RATE * mean_gradient / (1 - 0.9 ** step)
                              / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(parameter.dtype)
    return network


def learning_sample(docs: DataFrame, labels: DataFrame, texts: int = LEARN_TEXTS,
                    max_bytes: int = LEARN_BYTES) -> DataFrame:
    """``text`` and ``quality`` of at most ``texts`` labelled documents of each label, chosen by the hash of their id.

    A document with several labels counts as the lowest of them; equal texts
    of one label count once, and null texts or texts over ``max_bytes`` not at all.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    by_label = [known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts) for label in (0, 1)]
    # At most 2 * texts rows, whatever the size of the tables.
    chosen = F.broadcast(by_label[0].union(by_label[1]))
    return (docs.where(F.octet_length("text") <= max_bytes).select("doc_id", "text").join(chosen, "doc_id")
            .select("text", "quality").distinct())


def learn(sample: DataFrame, passes: int = PASSES) -> Network | None:
    """The network fitted to ``text`` and ``quality`` (0 or 1); None when a label is missing.

    One task reads the whole sample, so keep it bounded.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["quality"], r["text"].encode()) for batch in batches for r in batch.to_pylist())
        labels = np.array([label for label, _ in rows], np.int64)
        if len(set(labels.tolist())) == 2:
            network = train([text for _, text in rows], labels, passes)
            yield pa.record_batch([pa.array([p.tobytes()], pa.binary()) for p in network], names=["filters", "weights"])

    fitted = sample.select("text", "quality").coalesce(1).mapInArrow(fit, "filters binary, weights binary").first()
    return fitted and Network(np.frombuffer(fitted.filters, np.float32).reshape(WIDTH, AFTER + 1, FILTERS),
                              np.frombuffer(fitted.weights, np.float64))


def quality_scores(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality from 0 to 1, of every row of ``docs``.

    The score depends on the text alone.  A null text counts as empty, which
    has a score like any other; without a network every score is 0.5.  Repeated
    rows and null ids keep rows of their own; other columns are not read.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            score = np.full(part.num_rows, 0.5)
            if shipped.value:
                codes, starts = padded(*utf8(part["text"]))
                score = combined(shipped.value, chunk_peaks(shipped.value.filters, codes, starts))[1]
            yield pa.record_batch([part["doc_id"], pa.array(score)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_text(docs, "doc_id").mapInArrow(run, f"doc_id {kind}, score double")
