"""Spark runtime utilities: session setup, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

# Intermediate tables are short-lived and may hold long strings: compress and use small row groups.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}

_STEP_TASK_BYTES = 1 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_DEFAULT_PARALLELISM_KEY = "spark.default.parallelism"

# Thread-local property holding the directory of the innermost :func:`temporary_scratch`.
_SCRATCH_DIR_KEY = "taxonrisk.scratch"


def session_builder() -> SparkSession.Builder:
    """Return a session builder with recommended settings. The jobs do not require them."""
    return (
        SparkSession.builder.appName("taxonrisk")
        .config("spark.ui.enabled", False)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", True)
        .config("spark.sql.adaptive.skewJoin.enabled", True)
        .config("spark.shuffle.accurateBlockSkewedFactor", 5)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
    )


class StoragePath:
    """A path on any file system accessible to the session (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def resolved(self) -> tuple[str, str, str]:
        """Return the scheme, authority and absolute path of an existing entry, resolving mounts."""
        uri = self._fs.resolvePath(self._path).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def qualified(self) -> str:
        """Return the fully qualified path, as reported by Spark's file readers."""
        return self._fs.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def rename(self, path: str) -> None:
        """Move a directory created in this run to its final ``path``, which must not exist."""
        target = self._jvm.org.apache.hadoop.fs.Path(path)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete a directory recursively. Use only on directories created in the same run."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def _create_for_this_run(self) -> None:
        """Create a directory that is deleted when the Spark application exits."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


def get_storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop file system settings."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return dict(hadoop_conf.getValByRegex(r"^(fs|dfs)\."))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="taxonrisk-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_DIR_KEY
    ) or _get_checkpoint_dir(spark)
    scratch_dir = f"{parent_dir.rstrip('/')}/taxonrisk-{uuid.uuid4().hex}"
    StoragePath(spark, scratch_dir)._create_for_this_run()
    return scratch_dir


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories and materialized tables created in this context.

    Intended for jobs that write their results elsewhere and may run many times in one session.
    """
    sc = spark.sparkContext
    scratch_dir = create_scratch_dir(spark)
    previous_dir = sc.getLocalProperty(_SCRATCH_DIR_KEY)
    sc.setLocalProperty(_SCRATCH_DIR_KEY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)
        StoragePath(spark, scratch_dir).remove()


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads the result.

    Multi-pass jobs use this instead of caching. The data survives executor loss, every pass sees
    the same floating-point sums, and the planner gets accurate size statistics.
    """
    return _materialize(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


class Scratch:
    """Context manager that stores intermediate tables in a new directory, deleted on exit.

    Within the context, each step's shuffle files are cleaned up as soon as it finishes, so a
    multi-step job only needs disk space for its largest step. Use :func:`materialize` for tables
    that must outlive the context.

    Shuffle cleanup is only configurable per session. Contexts may overlap in any order, including
    across threads, and the last one to exit restores the original setting.
    """

    _open: set["Scratch"] = set()
    _lock = Lock()

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self) -> "Scratch":
        self._folder = create_scratch_dir(self.spark)
        with self._lock:
            current_setting = self.spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            self._cleanup_before = next(
                (other._cleanup_before for other in self._others()), current_setting
            )
            self._open.add(self)
            self.spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
        return self

    def __exit__(self, *_) -> None:
        with self._lock:
            self._open.remove(self)
            if not any(self._others()):
                self.spark.conf.set(_SHUFFLE_CLEANUP_KEY, self._cleanup_before)
        StoragePath(self.spark, self._folder).remove()

    def _others(self) -> Iterator["Scratch"]:
        return (scratch for scratch in self._open if scratch.spark is self.spark)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a table that is only read within this context (see :func:`materialize`).

        Later steps of an iterative job are tiny, even if early ones need many shuffle partitions.
        To avoid small files, the output is coalesced based on input size and available cores.
        """
        partitions_by_size = min(
            estimate_input_bytes(rows) // _STEP_TASK_BYTES, 1 << 30
        )
        num_partitions = max(
            partitions_by_size, self.spark.sparkContext.defaultParallelism
        )
        return _materialize(
            rows.coalesce(num_partitions), f"{self._folder}/{uuid.uuid4().hex}"
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partitioning and order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted values or counts, via Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from file sizes, without triggering a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per stage needed to fully use the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


@contextmanager
def one_reducer_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure MLlib shuffles to use one partition per cluster core.

    By default they inherit the input's partition count, and the number of shuffle blocks grows
    quadratically with it. The setting is application-wide; a user-configured value is preserved.
    """
    sc = spark.sparkContext
    conf = sc._jsc.sc().conf()
    was_configured = conf.contains(_DEFAULT_PARALLELISM_KEY)
    conf.setIfMissing(_DEFAULT_PARALLELISM_KEY, str(sc.defaultParallelism))
    try:
        yield
    finally:
        if not was_configured:
            conf.remove(_DEFAULT_PARALLELISM_KEY)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so stragglers do not leave executors idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
