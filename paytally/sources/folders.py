"""Read and write folders of uploaded files.

The path identifies a file's employer and month: ``empresa_id=7/ciclo=2026-03/unimed.xlsx``.
Archives add an ``upload=<file_id>@<arrival in microseconds>`` level to avoid file name collisions.

Spark's file source collects the full listing on the driver and starts a task for every few files.
Executors therefore list and read mounted folders directly; only other storage uses that source.
"""

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from paytally.operators.skew import repartition_by_keys, get_shuffle_partitions
from paytally.sources import mounted
from paytally.sources.sheets import Workbooks
from paytally.sources.tables import FILE_COLUMNS
from paytally.sources.workspace import (
    create_folder,
    resolve_hadoop_path,
    escape_glob,
    stage,
)

cloudpickle.register_pickle_by_value(mounted)

# File names that Hadoop or the file system would reject or hide are hex-encoded in archives.
_AWKWARD_NAME = r"[/:\\\x00]|\A\.{0,2}\z|\._COPYING_\z"
_LONGEST_NAME_BYTES = 255
_ESCAPED_IN_PARTITIONS = r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_LINES_PER_WRITE = 10_000
_MAX_NAMED_FILES = 1000
_FOLDERS_PER_TASK = 1000
_HEX_FOLDER = "name=hex"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(
    spark: SparkSession,
    folder: str,
    empresa_id: int | None = None,
    ciclo: str | None = None,
) -> DataFrame:
    """Read all files under a folder into a workbooks DataFrame.

    ``empresa_id`` and ``ciclo`` are defaults for paths that omit them. Outside an archive, the
    file ID is a hash of the path and the arrival time is the modification time. Empty files
    and names that start with a dot or an underscore are ignored.
    """
    return open_folder(spark, folder, empresa_id, ciclo).table


def open_folder(
    spark: SparkSession,
    folder: str,
    empresa_id: int | None = None,
    ciclo: str | None = None,
) -> Workbooks:
    """Return the ``read_folder`` table with a listing that is usable without opening any file."""
    if _mounted_root(spark, folder):
        listing = list_folder(spark, folder, empresa_id, ciclo)
        files = _read_mounted(listing, missing_ok=False)
        return Workbooks(files.select(*FILE_COLUMNS, "found.content"), listing)
    _check_non_ascii_paths(spark, folder)
    files = _to_upload_schema(
        _load_binary_files(spark.read, folder), empresa_id, ciclo, F.col("content")
    )
    return Workbooks(_coalesce_files(files))


def list_folder(
    spark: SparkSession,
    folder: str,
    empresa_id: int | None = None,
    ciclo: str | None = None,
) -> DataFrame:
    """List the files that ``read_folder`` would read.

    ``content`` is replaced by ``path`` and ``version``, a hash of file size and modification time.
    """
    _check_non_ascii_paths(spark, folder)
    if root := _mounted_root(spark, folder):
        files = _list_mounted(spark, root)
        version = _file_version_hash("length", "modificationTime")
    else:
        files = _load_binary_files(spark.read, folder)
        version = _file_version_hash()
    return _coalesce_files(
        _to_upload_schema(files, empresa_id, ciclo, version, F.col("path"))
    )


def read_listed_files(folder: str, listing: DataFrame) -> DataFrame:
    """Add ``content`` to stored ``list_folder`` rows, skipping files changed since the listing.

    Only listed files are opened, unless the folder is not mounted and the listing has more than
    ``_MAX_NAMED_FILES`` rows.
    """
    if _mounted_root(listing.sparkSession, folder):
        length = F.length("found.content").cast("bigint")
        is_unchanged = F.col("version") == _file_version_hash(
            length, F.timestamp_millis("found.modified_ms")
        )
        files = _read_mounted(listing, missing_ok=True).where(is_unchanged)
        return files.select(*listing.columns, "found.content")
    files = _load_binary_files(
        listing.sparkSession.read.option("ignoreMissingFiles", "true"), folder
    )
    versions = [
        row.version for row in listing.select("version").take(_MAX_NAMED_FILES + 1)
    ]
    if len(versions) <= _MAX_NAMED_FILES:
        files = files.where(_file_version_hash().isin(versions))
    contents = _coalesce_files(
        _to_upload_schema(files, None, None, _file_version_hash(), F.col("content"))
    )
    return listing.join(
        contents.select("file_id", "version", "content"), ["file_id", "version"]
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    empresa_id: int | None = None,
    ciclo: str | None = None,
) -> DataFrame:
    """Stream newly discovered files, regardless of age, in the ``read_folder`` schema.

    Spark reads each path once, so use this for archives, whose files are immutable and written
    atomically. For folders that users save files to, use ``paytally.streaming.watch.FolderWatch``.
    """
    _check_non_ascii_paths(spark, folder)
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).option("maxFileAge", "36500d")
    return _to_upload_schema(
        _load_binary_files(reader, folder), empresa_id, ciclo, F.col("content")
    )


def _mounted_root(spark: SparkSession, folder: str) -> str | None:
    """Return the qualified URI if ``folder`` is a directory on a mounted file system, else None."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    root = file_system.makeQualified(hadoop_path).toString()
    return (
        root
        if root.startswith("file:") and file_system.isDirectory(hadoop_path)
        else None
    )


def _list_mounted(spark: SparkSession, root: str) -> DataFrame:
    """List files in passes, redistributing unvisited directories with a growing per-task limit."""
    pending_dirs = spark.range(0, 1, numPartitions=1).select(F.lit(root).alias("path"))
    listings = []
    while True:
        walk = partial(mounted.walk, max_folders=_FOLDERS_PER_TASK * 4 ** len(listings))
        entries = stage(pending_dirs.mapInArrow(walk, mounted.ENTRY_SCHEMA))
        listings.append(entries.where(F.col("length") > 0))
        unvisited_dirs = entries.where(F.col("length").isNull()).select("path")
        if unvisited_dirs.isEmpty():
            files = reduce(DataFrame.union, listings)
            return files.withColumn(
                "modificationTime", F.timestamp_millis("modified_ms")
            )
        pending_dirs = repartition_by_keys(unvisited_dirs, "path")


def _read_mounted(listing: DataFrame, missing_ok: bool) -> DataFrame:
    placeholder = F.lit(None).cast("struct<content: binary, modified_ms: bigint>")
    schema = listing.withColumn("found", placeholder).schema
    return repartition_by_keys(listing, "path").mapInArrow(
        partial(mounted.read, missing_ok=missing_ok), schema
    )


def _coalesce_files(files: DataFrame) -> DataFrame:
    return files.coalesce(get_shuffle_partitions(files))


def _sees_only_ascii(spark: SparkSession, folder: str) -> bool:
    """Return whether the JVM's locale makes it skip local files with non-ASCII names."""
    file_system, _ = resolve_hadoop_path(spark, folder)
    encoding = spark._jvm.System.getProperty("sun.jnu.encoding", "")
    return file_system.getScheme() == "file" and encoding in (
        "ANSI_X3.4-1968",
        "US-ASCII",
    )


def _check_non_ascii_paths(spark: SparkSession, folder: str) -> None:
    if _sees_only_ascii(spark, folder):
        for path in Path(folder.removeprefix("file:")).rglob("*"):
            if not path.name.isascii():
                raise OSError(
                    f"Spark cannot see {ascii(str(path))}; start it in a UTF-8 locale"
                )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    reader = reader.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(escape_glob(folder)).where(F.col("length") > 0)


def _file_version_hash(
    length: Column | str = "_metadata.file_size",
    modified_at: Column | str = "_metadata.file_modification_time",
) -> Column:
    return F.xxhash64(length, modified_at).alias("version")


def _to_upload_schema(
    files: DataFrame, empresa_id: int | None, ciclo: str | None, *extra_columns: Column
) -> DataFrame:
    def extract_from_path(pattern: str, group: int = 1) -> Column:
        return F.try_element_at(
            F.regexp_extract_all("path", F.lit(pattern), group), F.lit(-1)
        )

    upload_pattern = r"/upload=(-?\d+)@(-?\d+)(?=/)"
    hex_name = F.replace(
        extract_from_path(rf"/{_HEX_FOLDER}/([0-9A-F/]*)file\z"), F.lit("/")
    )
    candidates_by_column = {
        "file_id": (
            extract_from_path(upload_pattern).try_cast("bigint"),
            F.xxhash64("path"),
        ),
        "empresa_id": (
            extract_from_path(r"/empresa_id=(-?\d+)(?=/)").try_cast("bigint"),
            F.lit(empresa_id),
        ),
        "ciclo": (
            F.try_url_decode(extract_from_path(r"/ciclo=([^/]*)(?=/)")),
            F.lit(ciclo),
        ),
        "file_name": (
            F.unhex(hex_name).cast("string"),
            F.substring_index("path", "/", -1),
        ),
        "arrived_at": (
            F.timestamp_micros(extract_from_path(upload_pattern, 2).try_cast("bigint")),
            "modificationTime",
        ),
    }
    metadata_columns = (
        F.coalesce(*candidates).alias(name)
        for name, candidates in candidates_by_column.items()
    )
    return files.select(*metadata_columns, *extra_columns).where(
        ~F.col("file_name").rlike(r"\A[._]")
    )


def archive_workbooks(workbooks: DataFrame, folder: str) -> None:
    """Write a workbooks DataFrame as files that round-trip through ``read_folder``."""
    upload_dir = F.format_string("upload=%d@%d", "file_id", F.unix_micros("arrived_at"))
    path = F.concat_ws(
        "/", run_folder(), upload_dir, encode_file_name(workbooks.sparkSession, folder)
    )
    write_files(workbooks.select(path.alias("path"), "content"), folder)


def encode_file_name(spark: SparkSession, folder: str) -> Column:
    """Encode ``file_name`` as a file-system-safe relative path that ``read_folder`` decodes."""
    name = F.col("file_name")
    chunked_hex = F.regexp_replace(F.hex(name), "(.{200})", "$1/")
    needs_encoding = name.rlike(_AWKWARD_NAME) | (
        F.octet_length(name) > _LONGEST_NAME_BYTES
    )
    if _sees_only_ascii(spark, folder):
        needs_encoding |= name.rlike(r"\P{ASCII}")
    return F.when(
        needs_encoding, F.format_string(f"{_HEX_FOLDER}/%sfile", chunked_hex)
    ).otherwise(name)


def run_folder() -> Column:
    """Return the relative directory for a row's employer and month."""
    return F.format_string(
        "empresa_id=%d/ciclo=%s", "empresa_id", F.url_encode("ciclo")
    )


def partition_folder(*partition_columns: str) -> Column:
    """Return a row's relative partition path, matching Spark's ``partitionBy`` on these columns."""

    def escape_character(character: Column) -> Column:
        percent_encoded = F.format_string("%%%02X", F.ascii(character))
        return F.when(
            character.rlike(_ESCAPED_IN_PARTITIONS), percent_encoded
        ).otherwise(character)

    def build_path_segment(column_name: str) -> Column:
        text = F.col(column_name).cast("string")
        escaped_text = F.array_join(
            F.transform(F.split(text, ""), escape_character), ""
        )
        value = F.when(text.rlike(_ESCAPED_IN_PARTITIONS), escaped_text).when(
            text != "", text
        )
        return F.concat(
            F.lit(f"{column_name}="), value.otherwise("__HIVE_DEFAULT_PARTITION__")
        )

    return F.concat_ws("/", *map(build_path_segment, partition_columns))


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its relative ``path`` in a new folder, on the executors.

    Files are renamed into place once complete, so failed or retried tasks expose no partial files.
    """

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Iterable]]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                yield path.as_py(), [content.as_buffer()]

    _write_partitions(files.select("path", "content"), folder, iter_file_chunks)


def write_lines(
    lines: DataFrame, folder: str, sort_columns: Sequence[str], header: str
) -> None:
    """Write one text file per ``path``: the header, then each ``line`` ordered by ``sort_columns``.

    Files are committed as in ``write_files``. Spark's built-in writers commit files sequentially
    on the driver, which is too slow for large numbers of small files.
    """

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Iterable]]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for path, file_rows in groupby(rows, itemgetter(0)):
            chunks = batched(
                chain([header], map(itemgetter(1), file_rows)), _LINES_PER_WRITE
            )
            yield path, ("\n".join([*chunk, ""]).encode() for chunk in chunks)

    sorted_lines = repartition_by_keys(lines, "path").sortWithinPartitions(
        "path", *sort_columns
    )
    _write_partitions(
        sorted_lines.select(*map(F.make_valid_utf8, ("path", "line"))),
        folder,
        iter_file_chunks,
    )


def _write_partitions(df: DataFrame, folder: str, iter_file_chunks: Callable) -> None:
    """Write each partition's files. ``iter_file_chunks`` maps batches to (path, chunks) pairs."""
    root = create_folder(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if root.startswith("file:"):
            file_system = LocalFileSystem()
            base_path = root.removeprefix("file:")
        else:
            file_system, base_path = FileSystem.from_uri(
                re.sub(r"^s3[an]:", "s3:", root)
            )
        for path, chunks in iter_file_chunks(batches):
            target_path = f"{base_path}/{path}"
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid4().hex}"
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(temp_path) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            file_system.move(temp_path, target_path)
        yield from ()

    df.mapInArrow(write_partition, "path string").count()
