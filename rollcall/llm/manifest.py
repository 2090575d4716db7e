"""Merkle manifest of a document table: one digest vouches for every row.

The documents of a source are the leaves of a tree in which up to ``FANOUT``
consecutive nodes share a parent; the roots of the sources are the leaves of
one more tree.  A level is built by a pivot: conditional aggregates spread the
children of a parent over one column each.  All columns together hash to the
parent, and all but a child's own are the siblings that prove it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rollcall.llm.ordering import numbered
from rollcall.llm.storage import written

FANOUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a document's columns, each led by its length in bytes; a null is a single dash.

    ``replaced`` gives other values for some of the columns, such as the text
    in which a document arrived.
    """
    values = [replaced.get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, others: F.sha2(F.concat(others["before"], node, others["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda others: F.concat(others["before"], others["after"])), ""), 256)


def proofs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with ``leaf``, ``subroot``, ``root`` and ``path``.

    ``path`` lists, from the leaf up, the joined digests ``before`` and
    ``after`` a node among the children of its parent.  Documents go by
    ``doc_id`` within their source, nulls first, then by their digest; a null
    source is a source of its own and comes first.  Repeated rows are leaves of
    their own.  An empty table has no root and gives no rows.  Columns outside
    ``LEAF_COLUMNS`` and ``keep`` are not read.
    """
    # A null source sorts before all others, the empty name included.
    tree = F.coalesce(F.concat(F.lit("."), F.col("source")), F.lit(""))
    leaves = written(docs.select(tree.alias("tree"), F.col("doc_id").alias("by"), leaf_digest().alias("digest"),
                                 F.struct(*keep).alias("kept")), "leaves")
    levels, subroots = climb(numbered(leaves, ["tree"], ["by", "digest"]), "kept")
    origins = written(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("origin"), "digest"), "subroots")
    upper, root = climb(numbered(origins, ["tree"], ["origin"]), "origin")
    top = root.select("tree", "position", F.struct(F.col("digest").alias("root")).alias("above"),
                      F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"))
    sources = descend(upper, top).select(
        F.col("node.origin").alias("tree"), F.lit(0).cast("long").alias("position"),
        F.struct(F.col("node.digest").alias("subroot"), "above.root").alias("above"), "path")
    return descend(levels, sources).select("node.kept.*", F.col("node.digest").alias("leaf"), "above.*", "path")


def climb(nodes: DataFrame, *carried: str) -> tuple[list[DataFrame], DataFrame]:
    """Stored levels of all trees, lowest first, and the root of every tree.

    ``nodes`` holds ``tree``, ``position``, ``size`` (nodes of the tree) and
    ``digest``; the columns ``carried`` stay with them on the lowest level.
    """
    nodes = nodes.select("tree", "position", "size", F.struct("digest", *carried).alias("node"))
    levels, most = [], None
    while most is None or most > 1:
        children = [F.first(F.when(F.col("position") % FANOUT == i, F.col("node")), ignorenulls=True).alias(f"child_{i}")
                    for i in range(FANOUT)]
        level = written(nodes.groupBy("tree", "size", F.expr(f"position div {FANOUT}").alias("run")).agg(*children), "level")
        # A tree that has come down to one node stays as it is until the others have, too.
        digest = F.when(F.col("size") > 1, F.sha2(siblings(0, FANOUT), 256)).otherwise(F.col("child_0.digest"))
        nodes = level.select("tree", F.col("run").alias("position"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
                             F.struct(digest.alias("digest")).alias("node"))
        most = nodes.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
        levels.append(level)
    return levels, nodes.select("tree", "position", "node.digest")


def siblings(first: int, end: int) -> Column:
    return F.concat_ws("", *[F.col(f"child_{i}.digest") for i in range(first, end)])


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes of all trees, each with its ``path`` and what lies ``above`` its tree."""
    for level in reversed(levels):
        slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"child_{i}").alias("node"),
                                   F.struct(siblings(0, i).alias("before"), siblings(i + 1, FANOUT).alias("after")).alias("others"))
                          for i in range(FANOUT)])
        path = F.when(F.col("size") > 1, F.concat(F.array("child.others"), "path")).otherwise(F.col("path"))
        tops = (level.withColumnRenamed("run", "position").join(tops, ["tree", "position"])
                .select("tree", "position", "size", "above", "path", F.explode(slots).alias("child"))
                .where("child.node is not null")
                .select("tree", (F.col("position") * FANOUT + F.col("child.slot")).alias("position"), "above",
                        "child.node", path.alias("path")))
    return tops
