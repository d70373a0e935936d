"""Session helpers: where jobs keep checkpoints and written tables.

Jobs that write (quarantine tables, exported logs, report topics, stream
checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor. A job never invents a machine-local folder on a cluster; only a
``local[...]`` session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a shared folder before running jobs that write")


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in the checkpoint folder, and read it back.

    For a small intermediate result that several branches of one plan read:
    without it each branch would recompute it from the raw input. Reading it
    back as Parquet cuts the lineage, lets each branch read only the columns
    it needs with its filters pushed into the scan, and survives a lost
    executor because the table sits in shared storage.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    if made := _MADE.get():
        made[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


# For each open call of a tidy function, the folders that it wrote so far.
_MADE: ContextVar[tuple[list[str], ...]] = ContextVar("made", default=())


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function that materializes intermediate tables leave only its result.

    The returned DataFrame is computed at once and written as a table; then the
    folders that this call has written are removed. For functions with small results.
    """

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        made: list[str] = []
        token = _MADE.set((*_MADE.get(), made))
        try:
            result = job(*args, **kwargs)
        finally:
            _MADE.reset(token)
        result = materialize(result, job.__name__)
        for path in made:
            remove_folder(result.sparkSession, path)
        return result

    return run


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make sure that a folder exists, for readers that start before the first file is written."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(place)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/logtally/{job}/{uuid.uuid4().hex}"


def new_session(
    master: str | None = None, app_name: str = "logtally", shuffle_partitions: int | None = None
) -> SparkSession:
    """A session configured for the monitor's jobs.

    AQE re-plans joins and coalesces small shuffles at run time and splits
    skewed join partitions; the session zone is UTC because every timestamp in
    the inputs is UTC without a zone. Streaming state (running counts that
    never expire, message ids) lives in RocksDB with changelog checkpoints, so
    it can outgrow memory and each micro-batch uploads only its changes.

    ``shuffle_partitions`` sets the partitions of the first shuffle of a job
    (the message de-duplication, which moves every valid request); size it
    at about the input's bytes / 128 MB. AQE then coalesces the later, much
    smaller shuffles; it can merge partitions but never split them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
