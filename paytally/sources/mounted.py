"""List and read files in a mounted directory from within a Spark task.

Path format, modification times and hidden-file filtering match Spark's built-in file source.
"""

import os
import re
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa

# One row per file. A null length marks a directory that has not been listed yet.
ENTRY_SCHEMA = "path string, length bigint, modified_ms bigint"

_SCHEME = "file:"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 24
_HIDDEN = re.compile(rb"\A\.|\A_(?!metadata|common_metadata)[^=]*\Z|\._COPYING_\Z")


def walk(
    batches: Iterator[pa.RecordBatch], max_folders: int
) -> Iterator[pa.RecordBatch]:
    """Recursively list each ``path``. Directories beyond ``max_folders`` are yielded unexpanded."""
    entry_type = pa.struct(
        {"path": pa.string(), "length": pa.int64(), "modified_ms": pa.int64()}
    )
    pending_folders = deque(
        path for batch in batches for path in batch["path"].to_pylist()
    )
    for entries in batched(_entries(pending_folders, max_folders), _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(entries, entry_type))


def read(
    batches: Iterator[pa.RecordBatch], missing_ok: bool
) -> Iterator[pa.RecordBatch]:
    """Append a ``found`` struct with each file's ``content`` and post-read ``modified_ms``."""
    file_type = pa.struct({"content": pa.binary(), "modified_ms": pa.int64()})
    for batch in batches:
        files, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            files.append(_read_file(path, missing_ok))
            buffered_bytes += len(files[-1][0])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(files) : end].append_column(
                    "found", pa.array(files, file_type)
                )
                files, buffered_bytes = [], 0


def _entries(pending_folders: deque[str], max_folders: int) -> Iterator[tuple]:
    listed_count = 0
    while pending_folders and listed_count < max_folders:
        listed_count += 1
        for path, entry in _iter_visible_entries(pending_folders.popleft()):
            if entry.is_file():
                with suppress(FileNotFoundError):
                    file_stat = entry.stat()
                    yield path, file_stat.st_size, file_stat.st_mtime_ns // 1_000_000
            elif entry.is_dir() and listed_count + len(pending_folders) < max_folders:
                pending_folders.append(path)
            elif entry.is_dir():
                yield path, None, None
    for path in pending_folders:
        yield path, None, None


def _iter_visible_entries(folder: str) -> Iterator[tuple[str, os.DirEntry]]:
    with suppress(FileNotFoundError), os.scandir(_to_local_path(folder)) as entries:
        for entry in entries:
            if not _HIDDEN.search(entry.name):
                with suppress(UnicodeDecodeError):
                    yield _SCHEME + entry.path.decode(), entry


def _read_file(path: str, missing_ok: bool) -> tuple[bytes, int | None]:
    try:
        with open(_to_local_path(path), "rb", buffering=0) as file:
            return file.read(), os.fstat(file.fileno()).st_mtime_ns // 1_000_000
    except FileNotFoundError:
        if missing_ok:
            return b"", None
        raise


def _to_local_path(path: str) -> bytes:
    """Return the local path as bytes so it does not depend on the executor's locale."""
    return path.removeprefix(_SCHEME).encode()
