"""Staging and file system helpers for shared cluster storage, which survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_staged_paths: ContextVar[list[str]] = ContextVar("staged")


def get_shared_folder(spark: SparkSession) -> str:
    """The application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="paytally-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving partitioning and row order."""
    get_shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    _staged_paths.get([]).append(
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed


def stage(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    Unlike a checkpoint, Parquet supports column pruning and row group skipping downstream, and
    gives the optimizer accurate size statistics. ``reader`` is the session used to read it back.
    """
    spark = reader or df.sparkSession
    path = new_temp_path(spark, "stage")
    df.write.parquet(path)
    _staged_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the files written by ``stage`` and ``checkpoint`` in this block once it succeeds.

    Use for work that persists its output, such as one micro-batch of a long-running stream.
    """
    created_paths: list[str] = []
    token = _staged_paths.set(created_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
    for path in created_paths:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, relative to ``folder``."""
    file_system, glob_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    matched_paths = (
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )
    depth = pattern.count("/") + 1
    return ["/".join(path.split("/")[-depth:]) for path in matched_paths]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a directory in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file via a temporary file and rename, so partial writes are never visible."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Fail if it already has contents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if find_paths(spark, path, "*"):
        raise FileExistsError(
            f"{path} is not empty; earlier output is never overwritten"
        )
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()
