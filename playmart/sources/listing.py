"""List and read raw files on executors, using Arrow file systems.

Spark's built-in readers collect the full file listing on the driver, which does not scale to a
catalog with one file per song. They also skip names that begin with ``_`` or ``.``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from playmart.operators.sizing import repartition_for_compute
from playmart.storage.files import Location
from playmart.workers import ship_library

_ENTRY_DDL = "store string, path string, is_folder boolean, is_hidden boolean"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "store": pa.string(),
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "is_hidden": pa.bool_(),
    }
)
_RECORD_DDL = "file_path string, raw_text binary"
# Repartition after each of this many folder levels; below that, each task recurses on its own.
_FANOUT_LEVELS = 2
_MAX_DRIVER_LISTED_FOLDERS = 64
_FILES_PER_BATCH = 1000
_BLOCK_BYTES = 4 * 2**20

RecordBatches = Iterator[pa.RecordBatch]


def list_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Recursively list every file under a folder or glob, with its ``file_path``.

    ``is_hidden`` flags the files that Spark's readers would skip.
    """
    roots = _resolve_roots(spark, prefix)
    ship_library(spark)
    entries = spark.createDataFrame(pa.table(_to_record_batch(roots)))
    for _ in range(_FANOUT_LEVELS):
        entries = repartition_for_compute(
            entries.mapInArrow(partial(_expand_folders, False), _ENTRY_DDL), "path"
        )
    files = entries.mapInArrow(partial(_expand_folders, True), _ENTRY_DDL)
    return files.selectExpr("store || path AS file_path", "store", "path", "is_hidden")


def may_have_hidden_files(spark: SparkSession, prefix: str) -> bool:
    """Return False if a prefix has few enough folders to list on the driver and no hidden names.

    Each folder is listed in full, so use this only for files that Spark's readers list anyway.
    """
    fs_cache, pending_folders, entries = (
        _FileSystemCache(),
        [],
        _resolve_roots(spark, prefix),
    )
    for _ in range(_MAX_DRIVER_LISTED_FOLDERS):
        if any(is_hidden for *_, is_hidden in entries):
            return True
        pending_folders += [
            (store, path) for store, path, is_folder, _ in entries if is_folder
        ]
        if not pending_folders:
            return False
        entries = _list_children(fs_cache, *pending_folders.pop(), is_hidden=False)
    return True


def _resolve_roots(spark: SparkSession, prefix: str) -> list[tuple]:
    matches = Location(spark, prefix).matches()
    if not matches:
        raise FileNotFoundError(f"[PATH_NOT_FOUND] nothing matches {prefix}")
    return [
        (store, path, is_folder, not is_folder and _is_hidden_name(path, False))
        for store, path, is_folder in matches
    ]


def read_whole_files(files: DataFrame) -> DataFrame:
    """Read each listed file as one record, including empty files."""
    return _decode_raw_text(
        repartition_for_compute(files, "path").mapInArrow(
            _read_content_batches, _RECORD_DDL
        )
    )


def read_file_lines(files: DataFrame) -> DataFrame:
    """Read each line of the listed files as one record, with a 1-based ``line_no``."""
    return _decode_raw_text(
        repartition_for_compute(files, "path").mapInArrow(
            _read_line_batches, f"{_RECORD_DDL}, line_no bigint"
        )
    )


def _decode_raw_text(records: DataFrame) -> DataFrame:
    return records.withColumn("raw_text", records["raw_text"].cast("string"))


class _FileSystemCache(dict):
    """A lazy mapping from a URI's scheme and authority to its file system and root path prefix."""

    def __missing__(self, store: str) -> tuple[FileSystem, str]:
        file_system, root = FileSystem.from_uri(
            f"{store}/".replace("s3a://", "s3://", 1)
        )
        self[store] = file_system, root.rstrip("/")
        return self[store]


def _expand_folders(all_levels: bool, batches: RecordBatches) -> RecordBatches:
    fs_cache = _FileSystemCache()
    for batch in batches:
        pending = list(zip(*batch.to_pydict().values()))
        results = []
        while pending:
            store, path, is_folder, is_hidden = entry = pending.pop()
            if is_folder:
                (pending if all_levels else results).extend(
                    _list_children(fs_cache, store, path, is_hidden)
                )
            else:
                results.append(entry)
            if len(results) >= _FILES_PER_BATCH or not pending:
                yield _to_record_batch(results)
                results = []


def _list_children(
    fs_cache: _FileSystemCache, store: str, folder: str, is_hidden: bool
) -> list[tuple]:
    file_system, root = fs_cache[store]
    file_infos = file_system.get_file_info(FileSelector(root + folder))
    children = (
        (info.path.removeprefix(root), info.type == FileType.Directory)
        for info in file_infos
    )
    return [(store, *child, is_hidden or _is_hidden_name(*child)) for child in children]


def _to_record_batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(entries, pa.struct(_ENTRY_ARROW_SCHEMA))
    )


def _is_hidden_name(path: str, is_folder: bool) -> bool:
    """Return whether Spark treats the last component of a path as hidden."""
    name = path.rpartition("/")[2]
    if is_folder and name.startswith(("_metadata", "_common_metadata")):
        return False
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _open_files(
    batch: pa.RecordBatch, fs_cache: _FileSystemCache
) -> Iterator[tuple[str, pa.NativeFile]]:
    for file in batch.to_pylist():
        file_system, root = fs_cache[file["store"]]
        with file_system.open_input_stream(root + file["path"]) as stream:
            yield file["file_path"], stream


def _read_content_batches(batches: RecordBatches) -> RecordBatches:
    fs_cache = _FileSystemCache()
    for batch in batches:
        for files in pa.table(batch).to_batches(_FILES_PER_BATCH):
            contents = pa.array(
                [file.read() for _, file in _open_files(files, fs_cache)], pa.binary()
            )
            yield pa.record_batch(
                {"file_path": files["file_path"], "raw_text": contents}
            )


def _read_line_batches(batches: RecordBatches) -> RecordBatches:
    fs_cache = _FileSystemCache()
    for path, stream in (
        file for batch in batches for file in _open_files(batch, fs_cache)
    ):
        remainder = stream.read(3).removeprefix(b"\xef\xbb\xbf")
        line_count = 0
        while (block := stream.read(_BLOCK_BYTES)) or remainder:
            buffer = (
                remainder + block if block else remainder.removesuffix(b"\n") + b"\n"
            )
            *lines, remainder = buffer.split(b"\n")
            if lines:
                line_numbers = range(line_count + 1, line_count + len(lines) + 1)
                paths = [path] * len(lines)
                line_count = line_count + len(lines)
                yield pa.record_batch(
                    {"file_path": paths, "raw_text": lines, "line_no": line_numbers}
                )
