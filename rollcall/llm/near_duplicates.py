"""Near-duplicate documents: a Jaccard join over n-grams of words.

Documents whose sets of five-word shingles have a Jaccard similarity of at
least 0.8 are linked.  Candidates come from chosen paths: a bucket of documents
is split on a sampled shingle that its members share (the smallest one under a
hash of the path so far), and the parts are split again while they are large.
Independent runs are repeated until a pair at the threshold meets with the
target recall.  Small buckets are compared by sketches, and what may be linked
is then compared exactly, once, by its whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rollcall.llm.storage import written
from rollcall.llm.textbatch import text_slices, utf8, with_text
from rollcall.operators.common import linked_components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
#: Splits of a bucket before it is compared as it is, in blocks.
DEPTH = 4
BUCKET_ROWS = 1_500
#: Shingles of the sets in one block when whole sets are compared; a task holds two blocks at a time.
BLOCK_SHINGLES = 1 << 22
SKETCH = 64
#: Hash functions that a path can choose from at each split.  No two splits share one, in any run.
CHOICES = 2
#: Sketches miss the true similarity by about 0.05.  Documents this close by
#: sketch stand for each other within a bucket, and pairs from ``MAYBE`` on
#: are compared exactly.
CLOSE, MAYBE = 0.92, 0.55

MIX = np.random.default_rng(20)
BYTE_VALUES = MIX.integers(1, 2**63, 256, np.uint64)
POSITION_BASE = int(MIX.integers(1, 2**62)) * 2 + 1
ORDER_FACTORS = MIX.integers(1, 2**63, WORDS, np.uint64) | np.uint64(1)
HASH_BITS = np.uint64(44)


def runs_needed(depth: int, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has shared ``depth`` sampled shingles at least once."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, ascending, and the offset of each text in them.

    Words are runs without ASCII white space.  A text of one to four words is
    one shingle; one without words has none.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    inside = ~blank
    first = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], blank[:-1]])))
    last = np.flatnonzero(inside & (edge[1:] | np.concatenate([blank[1:], [True]]))) + 1
    text = np.searchsorted(starts, first, side="right") - 1
    up, down = powers(POSITION_BASE, len(data)), powers(pow(POSITION_BASE, -1, 2**64), len(data))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:-1], dtype=np.uint64)])
    words = mixed((running[last] - running[first]) * down[first])

    n = len(starts) - 1
    per_text = np.bincount(text, minlength=n)
    begin = np.concatenate([[0], np.cumsum(per_text)])
    if len(words) >= WORDS:
        rows = len(words) - WORDS + 1
        grams = sum((words[i:i + rows] * ORDER_FACTORS[i] for i in range(WORDS)), np.zeros(rows, np.uint64))
        whole = text[:rows] == text[WORDS - 1:]
        grams, owner = grams[whole], text[:rows][whole]
    else:
        grams, owner = words[:0], text[:0]
    short = np.flatnonzero((per_text > 0) & (per_text < WORDS))
    few = np.zeros(len(short), np.uint64)
    for i in range(WORDS - 1):
        has = per_text[short] > i
        few[has] += words[begin[short[has]] + i] * ORDER_FACTORS[i]
    grams, owner = np.concatenate([grams, few]), np.concatenate([owner, short])
    keys = np.sort((owner.astype(np.uint64) << HASH_BITS) | (mixed(grams) >> (np.uint64(64) - HASH_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << HASH_BITS)
    return keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1)), bounds


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return running[bounds[1:]] - running[bounds[:-1]]


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of every whole set; equal sets have equal keys."""
    return mixed(segment_sums(mixed(hashes), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def sketches(hashes: np.ndarray, bounds: np.ndarray, functions: int = SKETCH) -> np.ndarray:
    """The smallest hash of every non-empty set under each of so many functions."""
    out, spread = np.empty((len(bounds) - 1, functions), np.uint32), mixed(hashes)
    factors = np.random.default_rng(21).integers(1, 2**63, functions, np.uint64) | np.uint64(1)
    for i, factor in enumerate(factors):
        out[:, i] = np.minimum.reduceat((spread * factor) >> np.uint64(32), bounds[:-1])
    return out


def chosen_paths(sketch: np.ndarray, runs: int, depth: int = DEPTH) -> np.ndarray:
    """``[set, run, level]``: the bucket of every set after each split of each run.

    The path so far chooses the hash function, and the set's smallest shingle
    under it the next part.  Sets in one bucket thus always split on the same
    function, whatever other buckets do.  ``sketch`` has ``CHOICES`` functions
    for every split of every run, so that the runs are independent.
    """
    out = np.empty((len(sketch), runs, depth), np.uint64)
    rows = np.arange(len(sketch))
    for run in range(runs):
        path = np.full(len(sketch), run + 1, np.uint64)
        for level in range(depth):
            choice = (run * depth + level) * CHOICES + (mixed(path) % np.uint64(CHOICES)).astype(np.int64)
            path = mixed(path * ORDER_FACTORS[0] + sketch[rows, choice] + np.uint64(level))
            out[:, run, level] = path
    return out.view(np.int64)


def hashed_documents(docs: DataFrame, runs: int) -> DataFrame:
    """``doc_id``, ``node`` (the key of the shingle set), its ``size``, ``sketch`` and ``paths`` of every row.

    Texts without a word have a null node.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, bounds = shingle_sets(*utf8(part["text"]))
            filled = np.flatnonzero(np.diff(bounds))
            keys = set_keys(hashes, bounds)
            node, sketch, paths = ([None] * part.num_rows for _ in range(3))
            if len(filled):
                small = sketches(hashes, np.append(bounds[filled], bounds[-1]), max(SKETCH, runs * DEPTH * CHOICES))
                ways = chosen_paths(small, runs)
                for i, row in enumerate(filled.tolist()):
                    node[row], sketch[row], paths[row] = int(keys[row]), small[i, :SKETCH].tobytes(), ways[i].ravel()
            yield pa.record_batch([part["doc_id"], pa.array(node, pa.int64()), pa.array(np.diff(bounds), pa.int64()),
                                   pa.array(sketch, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                                  names=["doc_id", "node", "size", "sketch", "paths"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_text(docs, "doc_id").mapInArrow(run, f"doc_id {kind}, node long, size long, sketch binary, paths array<bigint>")


def buckets(sets: DataFrame, rows: int, depth: int = DEPTH) -> DataFrame:
    """``bucket``, ``node`` and the bucket's ``members``, split until they are small or ``depth`` is reached."""
    levels = F.transform(F.sequence(F.lit(0), F.size("paths") - depth, F.lit(depth)),
                         lambda i: F.slice("paths", i + 1, depth))
    open_ = sets.select("node", F.explode(levels).alias("path"))
    closed = []
    for level in range(depth):
        sized = open_.withColumn("bucket", F.col("path")[level])
        large = sized.groupBy("bucket").count().where(F.col("count") > rows).select("bucket")
        if level == depth - 1 or large.isEmpty():
            closed.append(sized.select("bucket", "node"))
            break
        large = written(large, "large-buckets")
        closed.append(sized.join(large, "bucket", "left_anti").select("bucket", "node"))
        open_ = written(sized.join(large, "bucket", "left_semi").select("node", "path"), "split-buckets")
    out = closed[0]
    for more in closed[1:]:
        out = out.union(more)
    return with_count(out, "bucket", "members").where("members > 1")


def linked_by_sketch(groups: DataFrame) -> DataFrame:
    """Compare the members of each group (``bucket``, ``nodes``: array of node and sketch) by sketches.

    In turns the first open member of every group, its pivot, is compared with
    all open ones.  Those that may be similar join its part, and those so close
    that it can stand for them are closed.  Returns one row per member:
    ``bucket``, ``node``, ``label`` (a member of the same part) and ``pivot``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["nodes"]
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten()
            nodes = flat.field("node").to_numpy()
            data = np.frombuffer(b"".join(flat.field("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)
            group = np.repeat(np.arange(len(sizes)), sizes)
            keys = batch["bucket"].to_numpy()
            open_, label = np.arange(len(nodes)), np.arange(len(nodes))
            pivots = np.zeros(len(nodes), bool)
            while len(open_):
                new = np.concatenate([[True], group[open_[1:]] != group[open_[:-1]]])
                pivot = open_[new][np.cumsum(new) - 1]
                same = (data[open_] == data[pivot]).mean(axis=1)
                pivots[pivot] = True
                hit = (same >= MAYBE) | (open_ == pivot)
                merged = np.arange(len(nodes))
                merged[label[open_[hit]]] = label[pivot[hit]]
                label = merged[label]
                open_ = open_[(same < CLOSE) & (open_ != pivot)]
            yield pa.record_batch([pa.array(keys[group]), pa.array(nodes), pa.array(nodes[label]), pa.array(pivots)],
                                  names=["bucket", "node", "label", "pivot"])

    return groups.select("bucket", "nodes").mapInArrow(run, "bucket long, node long, label long, pivot boolean")


def with_count(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the number of rows that share ``key``, counted before the shuffle."""
    return rows.join(rows.groupBy(key).agg(F.count("*").alias(name)), key)


def candidate_links(sets: DataFrame, rows: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets which may be similar."""
    parts = F.ceil(F.col("members") / rows)
    member = F.struct("node", "sketch")
    found = written(buckets(sets, rows), "buckets")
    blocks = (found.join(sets.select("node", "sketch"), "node")
              .groupBy("bucket", F.pmod(F.xxhash64("node"), parts).alias("part"))
              .agg(F.collect_list(member).alias("nodes")))
    links = written(linked_by_sketch(blocks), "links")
    out = links.where("node != label").select(F.col("node").alias("a"), F.col("label").alias("b"))
    # Members that stand for others in the blocks of a large bucket meet in pairs of blocks.
    large = found.where(F.col("members") > rows).select("bucket").distinct()
    rest = with_count(links.where("pivot").join(large, "bucket").select("bucket", "node"), "bucket", "left")
    rest = written(rest.withColumn("parts", F.ceil(2 * F.col("left") / rows)), "pivots")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    paired = (rest.withColumn("own", own).withColumn("other", other)
              .join(sets.select("node", "sketch"), "node")
              .groupBy("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .agg(F.collect_list(member).alias("nodes")))
    more = linked_by_sketch(paired).where("node != label").select(F.col("node").alias("a"), F.col("label").alias("b"))
    return out.union(more).distinct()


def exact_links(groups: DataFrame, similarity: float) -> DataFrame:
    """Compare whole shingle sets within groups.

    ``groups`` holds ``low`` and ``high`` (two blocks of one component; equal
    for a block with itself) and ``sets``: array of node, block, copies and
    shingles.  Returns per node the number of ``links`` to documents of other
    sets and ``label``, the smallest node reached within the group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch["sets"][row].values
                node, block, copies = (part.field(c).to_numpy() for c in ("node", "block", "copies"))
                sets = [np.frombuffer(x, np.uint64) for x in part.field("shingles").to_pylist()]
                near = similar_sets(sets, similarity)
                np.fill_diagonal(near, False)
                if batch["low"][row].as_py() != batch["high"][row].as_py():
                    near &= block[:, None] != block[None, :]
                label = node.copy()
                while True:
                    best = np.minimum(label, np.where(near, label[None, :], label.max()).min(axis=1))
                    if (best == label).all():
                        break
                    label = best
                yield pa.record_batch([pa.array(node), pa.array((near * copies).sum(axis=1)), pa.array(label)],
                                      names=["node", "links", "label"])

    return groups.select("low", "high", "sets").mapInArrow(run, "node long, links long, label long")


def similar_sets(sets: list[np.ndarray], similarity: float, columns: int = 4096) -> np.ndarray:
    """Which pairs of sets have at least the given Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1  # a shingle of one set is in no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [first, first + columns])
        table = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - first)), np.float32)
        table[owner[a:b], column[a:b] - first] = 1
        both += table @ table.T
    union = sizes[:, None] + sizes[None, :] - both
    return both >= similarity * union - 1e-4


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    bucket_rows: int = BUCKET_ROWS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every row of ``docs``.

    ``n_links`` counts the other rows whose shingle sets have at least the
    given Jaccard similarity, copies included.  Rows connected by links, over
    any number of steps, are one class, named by its smallest ``doc_id``.
    Texts without a word (null, empty or blank) are linked to nothing and form
    classes of their own.  Repeated rows count as copies.  A null ``doc_id``
    names a class only if it has no other.  Other columns are not read.

    Sets are compared by 64-bit keys and 44-bit shingle hashes.  Large groups
    are compared in blocks of about ``bucket_rows`` sets, or of fewer that hold
    ``block_shingles`` together, so long texts take no more memory than short ones.
    """
    hashed = written(hashed_documents(docs, runs_needed(DEPTH, similarity, recall)), "hashed")
    sets = written(hashed.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
        F.first("sketch").alias("sketch"), F.first("paths").alias("paths")), "sets")
    components = written(linked_components(candidate_links(sets, bucket_rows)), "components")

    # Texts of candidate sets are read again: one document stands for its copies.
    sized = components.join(sets.select("node", "doc_id", "copies", "size"), "node")
    parts = F.ceil(F.greatest(F.count("*") / bucket_rows, F.sum("size") / block_shingles))
    wanted = sized.join(sized.groupBy("label").agg(parts.alias("parts")), "label").drop("size")
    texts = with_text(docs, "doc_id").withColumnRenamed("doc_id", "_id")
    chosen = texts.join(wanted, F.col("_id").eqNullSafe(F.col("doc_id"))).drop("_id", "doc_id")

    def reshingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, bounds = shingle_sets(*utf8(part["text"]))
            # A repeated doc_id brings other texts along; their keys differ.
            own = np.flatnonzero(set_keys(hashes, bounds) == part["node"].to_numpy())
            rows = part.take(pa.array(own))
            data = [hashes[bounds[i]:bounds[i + 1]].tobytes() for i in own.tolist()]
            yield pa.record_batch([*(rows[c] for c in ("node", "label", "parts", "copies")), pa.array(data, pa.binary())],
                                  names=["node", "label", "parts", "copies", "shingles"])

    block = F.pmod(F.xxhash64("node"), F.col("parts"))
    spread = (chosen.mapInArrow(reshingle, "node long, label long, parts long, copies long, shingles binary")
              .withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .groupBy("label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node")
              .agg(F.first("block").alias("block"), F.first("copies").alias("copies"), F.first("shingles").alias("shingles"))
              .groupBy("label", "low", "high")
              .agg(F.collect_list(F.struct("node", "block", "copies", "shingles")).alias("sets")))
    linked = written(exact_links(spread, similarity), "exact")
    classes = linked_components(linked.select(F.col("node").alias("a"), F.col("label").alias("b")))
    degrees = linked.groupBy("node").agg(F.sum("links").alias("links"))

    by_set = (sets.select("node", "copies", "doc_id").join(classes, "node", "left").join(degrees, "node", "left")
              .withColumn("label", F.coalesce("label", "node")))
    names = by_set.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    result = by_set.join(names, "label").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (hashed.select("doc_id", "node").join(result, "node", "left")
            .select("doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
