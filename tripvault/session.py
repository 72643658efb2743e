"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings the pipeline is designed for. AQE coalesces small shuffle
# partitions, splits skewed ones and turns joins with a small runtime side
# into broadcast joins only after measuring that side.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # scan splits and post-shuffle partitions of about 256 MiB: large enough
    # to keep the task count manageable on very large inputs, small enough to
    # stay in executor memory without spilling
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

# Target bytes of input per shuffle partition when sizing from the input.
PARTITION_TARGET_BYTES = 256 << 20


def shuffle_partitions_for(input_bytes: int, minimum: int = 200) -> int:
    """Shuffle partitions for a job reading ``input_bytes`` of Parquet.

    Row-level shuffles (duplicate detection, the rebalance before a
    partitioned write) move about as many bytes as they read; with one
    partition per 256 MiB of input no reducer holds more than it can sort in
    memory, and adaptive execution merges partitions that turn out small
    (aggregates, which shuffle only their partial results).
    """
    if input_bytes < 0:
        raise ValueError("input_bytes must not be negative")
    return max(minimum, -(-input_bytes // PARTITION_TARGET_BYTES))


def apply_recommended_conf(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Set :data:`RECOMMENDED_CONF`; with the job's input size, also size
    ``spark.sql.shuffle.partitions`` from it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))


# Files that a task of a partitioned write keeps open at once.
OPEN_FILES = "100"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str, default: str) -> Iterator[None]:
    before = spark.conf.get(key, default)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def files_kept_open(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, partitioned writes put each row straight into its partition's
    file. Otherwise a task first sorts all its rows by partition, in memory that
    grows with them."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES, "0")


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, the shuffle files of a query go when the query ends. Otherwise
    they fill the disks until the driver happens to collect its garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", "false")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Pipeline outputs that have no explicit location, and lineage cuts, go
    there; it must be storage every executor can reach.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for pipeline outputs"
            )
        # single-machine session (tests, notebooks): a fresh scratch folder
        # stands in for shared storage, set once for the session
        import tempfile

        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    if folder.startswith("file:"):
        # local file system: use the plain path, as file listings report it
        folder = "/" + folder[len("file:"):].lstrip("/")
    return folder.rstrip("/")
