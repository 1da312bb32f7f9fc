"""Utilities for small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

# Force writes to create the _SUCCESS marker that is_complete checks, regardless of cluster defaults.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def join(folder: str, *segments: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve a relative path against the working directory; return an absolute path unchanged."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if hadoop_path.isAbsolute():
        return str(path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names of directory entries that start with the prefix."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    names = [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]
    return [name for name in names if name.startswith(prefix)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_input_files(df: DataFrame) -> int:
    """Count the input files Spark listed for a scan, including empty files."""
    return len(df._jdf.inputFiles())


def get_file_status(spark: SparkSession, uri: str) -> tuple[str, int]:
    """Return the path and modification time, in epoch milliseconds, of the file at a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return status.getPath().toString(), status.getModificationTime()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or ``None``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def touch_in_order(spark: SparkSession, paths: list[str]) -> None:
    """Set increasing modification times so a streaming file source reads the files in order."""
    now_ms = time.time_ns() // 1_000_000
    for age_seconds, path in enumerate(reversed(paths)):
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.setTimes(hadoop_path, now_ms - 1000 * age_seconds, -1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. The path must not exist yet."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    file_system, target = resolve_hadoop_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"Another writer has created {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system. The target must not exist yet."""
    file_system, hadoop_path = resolve_hadoop_path(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"Another writer has created {target}")
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the paths, sizes and modification times of the files without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(zeroifnull(digest))).first()[0]
