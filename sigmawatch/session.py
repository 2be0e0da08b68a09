"""Spark session settings the detector relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "sigmawatch",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution.

    UTC matters: window starts are aligned to the epoch and calendar days
    are UTC days.  Adaptive execution coalesces small shuffle partitions and
    splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: The part of a stored table, in bytes, that one task of a shuffle should get at most.
TASK_BYTES = 4 << 20
SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: The shuffled bytes up to which small partitions are joined into one task.  Readings are packed tightly
#: there: a task that counts or ranks them needs about 30 times as much memory.
JOINED_BYTES = 8 << 20
JOINED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def shuffle_tasks(spark: SparkSession) -> int:
    """Over how many tasks shuffles are dealt out."""
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(least, int(spark.conf.get(SHUFFLE_TASKS, None) or least))


def deal_by_size(spark: SparkSession, path: str) -> None:
    """Let shuffles have as many tasks as the table in ``path`` needs.

    A fixed number of tasks would each take more memory the larger the table is.  The number
    is never lowered, and adaptive execution joins partitions that turn out small, up to ``JOINED_BYTES``.
    """
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(JOINED)) > JOINED_BYTES:
        spark.conf.set(JOINED, str(JOINED_BYTES))
    table, files = _files(spark, path)
    wanted = -(-files.getContentSummary(table).getLength() // TASK_BYTES)
    if wanted > shuffle_tasks(spark):
        spark.conf.set(SHUFFLE_TASKS, str(wanted))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that materialise intermediate tables, stream checkpoints or result
    tables without an explicit path put them below this folder, which every
    executor can reach.  It is read from the session; only a local-mode
    session without the setting gets a new temporary folder, since there the
    local disk is what every task sees.  On a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # One JVM on one machine: its own disk is shared by every task.
        path = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the shared folder for one run."""
    return f"{shared_dir(spark)}/sigmawatch/{label}-{uuid.uuid4().hex[:12]}"


def _files(spark: SparkSession, path: str):
    """A path and the file system it is on, whichever Spark reads it from."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none when it does not exist."""
    folder, files = _files(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text so that readers see all of it or nothing."""
    final, files = _files(spark, path)
    part, _ = _files(spark, f"{path}.part")
    out = files.create(part, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(part, final):
        raise FileExistsError(path)
