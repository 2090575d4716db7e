"""Spark session settings and the shared output area.

Jobs that write tables (result tables, quarantines, stream sinks and their
checkpoints) put them below the folder named by ``spark.rollcall.results.dir``.
Later runs build on these tables (daily logs keep their ids), so name durable
storage there.  Without that setting they go below ``spark.checkpoint.dir``,
which operators may clear.  On a cluster both are shared storage, so a lost
executor or a restarted driver finds the same files again.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Setting that names the folder of the result tables.
RESULTS_DIR_CONF = "spark.rollcall.results.dir"

# Settings every rollcall job relies on.  Adaptive execution re-plans joins
# at run time (broadcasting a side that turned out small, splitting skewed
# partitions such as the shared front-desk account's scans) and coalesces
# small shuffle partitions.  On a large cluster also set
# spark.sql.shuffle.partitions high (several per core); adaptive execution
# merges the partitions that turn out small down to the advisory size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams remember days of scan ids: keep that state on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "rollcall", master: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    ``SparkContext.getCheckpointDir`` returns a per-application sub-folder of
    the configured directory; its parent is the folder the cluster names.
    When nothing is configured and Spark runs in local mode (a laptop or a
    test), a fresh temporary folder is used; on a cluster an unset folder is
    an error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-checkpoints-"))
        return posixpath.dirname(sc.getCheckpointDir().rstrip("/"))
    raise RuntimeError(
        "spark.checkpoint.dir is not set; rollcall writes its result tables "
        "and checkpoints below that shared folder")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder (set up if needed)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for result table ``name`` of the tables read from ``data_dir``.

    Results of different input folders never mix: the folder carries a short
    digest of the input path.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    root = spark.conf.get(RESULTS_DIR_CONF, None) or checkpoint_root(spark)
    return posixpath.join(root.rstrip("/"), "rollcall", digest, name)
