"""Building blocks shared by the operators.

Several rules need "the previous scan of this teacher", "the n-th strike of
this teacher" or "ids in a global order".  The obvious window functions
partitioned by teacher alone would send every row of one teacher to one task,
and the shared front-desk account alone holds a tenth of all scans.  The
helpers here split such work into time buckets and stitch the buckets back
together from small per-bucket summaries, so no task ever holds a whole hot
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import reliable_checkpoint

# Largest dimension table (rows) the jobs ship to every task.  Campuses are a
# few dozen sites; the limit keeps a wrongly large input from being
# broadcast, in which case the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000
# Salt buckets for two-stage top-k, so a hot group is ranked in parallel.
TOP_K_SALTS = 64


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension whose row count is checked first.

    Counting runs one small job over the dimension.  Beyond ``max_rows`` the
    DataFrame is returned unhinted and Spark plans a shuffle join (adaptive
    execution may still broadcast it if it proves small at run time).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def first_by_id(df: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Keep the row with the lowest ``id_col`` per key.

    Written as an aggregation (``min`` of a struct led by the id) so Spark
    combines map-side: a key with many rows never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c != id_col]
    return (df.groupBy(*keys)
            .agg(F.min(F.struct(id_col, *rest)).alias("_first"))
            .select(*keys, "_first.*")
            .select(*df.columns))


def with_previous(df: DataFrame, keys: list[str], order_micros: str, tiebreak: str,
                  carry: list[str], bucket_micros: int = 3600 * 1000000) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the previous row's value.

    Rows are ordered by (``order_micros``, ``tiebreak``) within ``keys``;
    ``tiebreak`` must be non-NULL and unique per key.  The window runs per
    (keys, time bucket) and the first row of each bucket takes the last row
    of the latest earlier bucket, found with a window over one summary row
    per bucket.  The bucket-last rows come out of the same window, so the
    summary reuses its shuffle instead of reading the input again.  Each
    task holds at most one bucket of one key.
    """
    d = df.withColumn("_bkt", F.floor(F.col(order_micros) / F.lit(bucket_micros)))
    w = Window.partitionBy(*keys, "_bkt").orderBy(order_micros, tiebreak)
    d = (d.withColumn("_rn", F.row_number().over(w))
         .withColumn("_last_in_bkt", F.lead(tiebreak).over(w).isNull()))
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
    # The summary carries every input column, so column pruning leaves both
    # branches with the same plan below the window and the shuffle is reused.
    last = F.struct(*[F.col(c).alias(f"v_{c}") for c in df.columns])
    ws = Window.partitionBy(*keys).orderBy("_bkt")
    summary = (d.filter(F.col("_last_in_bkt"))
               .select(*keys, "_bkt", F.lag(last).over(ws).alias("_prev_last")))
    d = d.join(summary, [*keys, "_bkt"], "left")
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_prev_last")[f"v_{c}"])
                         .otherwise(F.col(f"prev_{c}")))
    return d.drop("_bkt", "_rn", "_last_in_bkt", "_prev_last")


def running_sum(df: DataFrame, keys: list[str], order_micros: str, tiebreak: str,
                value: str, name: str, bucket_micros: int = 86400 * 1000000) -> DataFrame:
    """Running total of ``value`` within ``keys`` in (order, tiebreak) order.

    Same bucketing as :func:`with_previous`: totals per bucket are summed
    over a small summary and added to the in-bucket running total.
    """
    d = df.withColumn("_bkt", F.floor(F.col(order_micros) / F.lit(bucket_micros)))
    sums = d.groupBy(*keys, "_bkt").agg(F.sum(value).alias("_s"))
    ws = (Window.partitionBy(*keys).orderBy("_bkt")
          .rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(*keys, "_bkt", F.coalesce(F.sum("_s").over(ws), F.lit(0)).alias("_off"))
    w = (Window.partitionBy(*keys, "_bkt").orderBy(order_micros, tiebreak)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.join(sums, [*keys, "_bkt"], "left")
    return d.withColumn(name, F.sum(value).over(w) + F.col("_off")).drop("_bkt", "_off")


def number_rows(df: DataFrame, group_cols: list[str], bucket: Column,
                order_cols: list, name: str, start: Column | int = 0) -> DataFrame:
    """Number rows 1, 2, ... (plus ``start``) within ``group_cols``.

    ``bucket`` must be non-decreasing in the order given by ``order_cols``
    (for example the date of a (date, teacher_id) order).  Rows are numbered
    inside each (group, bucket) and shifted by the count of rows in earlier
    buckets, computed from one summary row per bucket.  No window ever spans
    a whole group, and with no group at all no single-partition window runs
    over the data, only over the bucket summary.  The result does not depend
    on partitioning as long as ``order_cols`` is a total order.
    """
    # A NULL bucket would be lost by the offset join; it sorts first instead.
    d = df.withColumn("_bkt", F.coalesce(bucket.cast("bigint"), F.lit(-(1 << 62))))
    counts = d.groupBy(*group_cols, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    base = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    ws = base.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bkt",
                            F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_off"))
    # One row per bucket: adaptive execution sees its real size at run time
    # and broadcasts it when small, else keeps the shuffle join.
    d = d.join(offsets, [*group_cols, "_bkt"])
    w = Window.partitionBy(*group_cols, "_bkt").orderBy(*order_cols)
    start = F.lit(start) if isinstance(start, int) else start
    return (d.withColumn(name, (F.row_number().over(w) + F.col("_off") + start).cast("bigint"))
            .drop("_bkt", "_off"))


def assign_ids(new_rows: DataFrame, above: Column | int, bucket: Column,
               order_cols: list, name: str = "id") -> DataFrame:
    """Give rows ids above ``above`` without gaps, in ``order_cols`` order."""
    return number_rows(new_rows, [], bucket, order_cols, name, start=above)


def top_k(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
          salt_col: str, rank_name: str = "rank", salts: int = TOP_K_SALTS) -> DataFrame:
    """Rows ranked 1..k per group by ``order_cols`` (a total order).

    First ranks inside (group, salt) sub-groups and keeps k of each, then
    ranks the at most ``k * salts`` survivors per group.  A group holding a
    third of all rows is thus ranked by ``salts`` tasks in parallel.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    pre = (df.withColumn("_salt", salt)
           .withColumn("_r1", F.row_number().over(w1))
           .filter(F.col("_r1") <= k))
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (pre.withColumn(rank_name, F.row_number().over(w2))
            .filter(F.col(rank_name) <= k)
            .drop("_salt", "_r1"))


def linked_components(links: DataFrame) -> DataFrame:
    """Connected components of the graph with links (``a``, ``b``).

    Returns (``node``, ``label``) for every node in a link, the label being the
    component's smallest node.  Each round points the larger neighbours of a
    node, and then its smaller ones, to the smallest: paths shorten by a factor
    each time, so the rounds grow with the logarithm of the longest chain.  The
    loop ends when a round leaves every link as it was; a link from a node to
    itself only lists the node.  Lineage is cut after every round.
    """
    nodes = reliable_checkpoint(links.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = reliable_checkpoint(links)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = (larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
    return (nodes.join(links.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("label")))
