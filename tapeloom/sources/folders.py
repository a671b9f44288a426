"""Utilities for listing folders and reading and writing small files on any supported file system."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.session import listing_defaults, using_defaults

# Parses the string representation of a Hadoop FileStatus.
FILE_STATUS_PATTERN = re.compile(
    r"path=(.*); isDirectory=(\w+)(?:; length=(\d+))?.*?; modification_time=(\d+)",
    re.DOTALL,
)
# File names that Spark's readers skip, and the subset that are only success markers or checksums.
HIDDEN_FILE_PATTERN = re.compile(r"[_.].*|.*\._COPYING_", re.DOTALL)
MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc", re.DOTALL)


class FileEntry(NamedTuple):
    """Metadata for a file or folder. `path` is the full URI and `modified` is in epoch milliseconds."""

    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        return bool(HIDDEN_FILE_PATTERN.fullmatch(self.name))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full URIs of the paths that match a Hadoop glob pattern."""
    return [entry.path for entry in glob_entries(spark, pattern)]


def glob_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """Return the files and folders that match a Hadoop glob pattern, sorted by path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    # Fetch all statuses in one Py4J call. One call per status would take a second for a few thousand files.
    status_strings = (
        _to_scala_seq(spark, statuses).mkString("\0").split("\0") if statuses else []
    )
    fields = (FILE_STATUS_PATTERN.search(status).groups(0) for status in status_strings)
    return sorted(
        FileEntry(uri, is_folder == "true", int(size), int(mtime))
        for uri, is_folder, size, mtime in fields
    )


def list_files(
    spark: SparkSession, path: str, recursive: bool = True
) -> list[FileEntry]:
    """List the file at `path` or the files under it, including hidden files but skipping hidden subfolders."""
    entries, files, should_descend = glob_entries(spark, path), [], True
    while entries:
        files += [entry for entry in entries if not entry.is_folder]
        folders, path, should_descend = (
            {entry.path for entry in entries if entry.is_folder and should_descend},
            f"{path}/*",
            recursive,
        )
        children = glob_entries(spark, path) if folders else []
        entries = [
            entry for entry in children if entry.path.rpartition("/")[0] in folders
        ]
        entries = [
            entry for entry in entries if not (entry.is_folder and entry.is_hidden)
        ]
    return files


def read_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Read the files in `folder` as (path, content, version) rows. The version changes when a file is replaced.

    Spark's reader skips empty and hidden files, so those are read separately.
    """
    with using_defaults(spark, listing_defaults(spark)):
        binary_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", recursive)
            .load(folder)
        )
    files_df = binary_df.select(
        "path", "content", F.xxhash64("modificationTime", "length").alias("version")
    )
    data_files = (
        file
        for file in list_files(spark, folder, recursive)
        if not MARKER_FILE_PATTERN.fullmatch(file.name)
    )
    skipped_files = [
        file._asdict() for file in data_files if file.is_hidden or not file.size
    ]
    if not skipped_files:
        return files_df
    skipped_df = spark.createDataFrame(pa.Table.from_pylist(skipped_files))
    if not any(file["size"] for file in skipped_files):
        return files_df.union(
            skipped_df.select("path", F.lit(b""), "modified").coalesce(1)
        )
    return files_df.union(
        skipped_df.mapInArrow(
            _read_file_batches, "path string, content binary, version long"
        )
    )


def read_json(spark: SparkSession, path: str) -> object:
    """Parse a small JSON file. Return None if the file is empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()) or "null")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Atomically write `value` as JSON to a new file at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f"-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}; is another job writing there?")


def percent_decode(text: Column) -> Column:
    """Decode the percent escapes in a URI component, leaving plus signs unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a local or mounted disk rather than a distributed or object store."""
    return resolve_hadoop_path(spark, path)[0].getScheme() == "file"


def read_file(uri: str) -> bytes:
    """Read the contents of a file. No Spark session is needed, so this can run on executors."""
    file_system, path = fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        content = read_file(file["path"]) if file["size"] else b""
        yield pa.record_batch(
            {
                "path": [file["path"]],
                "content": [content],
                "version": [file["modified"]],
            }
        )


def _to_scala_seq(spark: SparkSession, java_array):
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        java_array
    )
