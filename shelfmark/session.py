"""Session settings and the shared work folder.

Jobs that write (new snapshots, checkpoints, stream state) put their output
under the folder the cluster names in ``spark.checkpoint.dir``.  That setting is
read from the session; only a local session without one gets a private folder,
because a machine-local folder is not visible to the executors of a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed join partitions (one member
# holds about a tenth of all loans; item popularity is heavily skewed).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Read splits and post-shuffle partitions of about 256 MiB: large enough
    # that a 100 TB scan is a few hundred thousand tasks, small enough that a
    # task's sort and aggregation buffers fit in executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Coalesce shuffle partitions to the advisory size rather than to the
    # cluster's core count (the setting Spark recommends for shared clusters).
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream state (seen loan ids, latest change per loan) grows with the
    # tables; RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 << 20, minimum: int = 8) -> int:
    """Initial shuffle partitions for a job reading ``input_bytes``.

    Adaptive execution only coalesces partitions, never splits them (skewed
    join partitions aside), so the initial count must be large enough for the
    biggest shuffle: about one partition per ``partition_bytes`` of input.
    """
    return max(minimum, -(-int(input_bytes) // int(partition_bytes)))


def size_shuffles(spark: SparkSession, root: str) -> int:
    """Set the session's shuffle partitions by the size of the tables under ``root``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    partitions = shuffle_partitions_for(files.getContentSummary(path).getLength())
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions


def build_session(
    master: str | None = None, app_name: str = "shelfmark", root: str | None = None, **conf: str
) -> SparkSession:
    """Create or get a session with the recommended settings (plus ``conf``).

    With ``root``, the folder of the tables that jobs will read, shuffles get
    partitions in proportion to its size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if root:
        size_shuffles(spark, root)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or a directory set on the context).  On a
    local session with neither, a private folder is made and registered;
    on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = current.get()
    if not configured:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "jobs write checkpoints and snapshots there"
            )
        configured = tempfile.mkdtemp(prefix="shelfmark-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the shared folder for one run of a job."""
    return f"{checkpoint_root(spark)}/shelfmark/{purpose}-{uuid.uuid4().hex[:12]}"
