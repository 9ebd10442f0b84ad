"""Session settings and the shared scratch folder.

Jobs that must cut lineage, stage a stream, or keep a checkpoint write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors on a cluster.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts from
# runtime sizes (broadcast only when the built side is measured small, split skewed partitions),
# and timestamps are UTC so dates and hours never depend on the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Stream state kept in RocksDB on local disk instead of the JVM heap: for running counts and
# deduplication over key sets that grow for ever.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MiB = 1024 * 1024


def scale_settings(input_bytes: int, executors: int, cores_per_executor: int,
                   target_partition_bytes: int = 128 * MiB) -> dict:
    """Settings sized for an input of ``input_bytes`` on ``executors`` x ``cores_per_executor``.

    Shuffles start with about one partition per ``target_partition_bytes`` of input (at least
    two per core) so no shuffle partition outgrows executor memory, and adaptive execution
    coalesces small ones and splits skewed ones at run time. Scan splits stay at the target
    size, so a 100 TB input is read in about 800 000 tasks of 128 MiB.
    """
    cores = executors * cores_per_executor
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "feedyard", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, with its scheme as configured.

    Read from ``spark.checkpoint.dir`` (session conf or the context's checkpoint dir). Only a
    local-mode session without it gets a private temporary folder; on a cluster a missing setting
    is an error, since a machine-local folder is not visible to other executors.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = f"file://{tempfile.mkdtemp(prefix='feedyard-')}"
    if context_dir is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and the file system it lies on."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its own file system, local or not."""
    target, system = _hadoop(spark, path)
    return system.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its own file system, local or not."""
    target, system = _hadoop(spark, path)
    return system.exists(target) and system.getFileStatus(target).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` on its own file system unless it exists."""
    target, system = _hadoop(spark, path)
    system.mkdirs(target)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder for one run of a job."""
    path = f"{checkpoint_root(spark)}/feedyard/{name}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return it read back from there.

    For results that several later steps read, or that must not be computed twice: the lineage is
    cut, and a lost executor costs a reread instead of a recomputation. Shuffle files of the write are removed once
    the rows are stored, so a job of many steps holds those of one step at a time.
    """
    spark = df.sparkSession
    folder = f"{work_dir(spark, name)}/rows"
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, None)
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLE_FILES)
        else:
            spark.conf.set(REMOVE_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(folder)
