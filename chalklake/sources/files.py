"""File system helpers for any Hadoop URI (`file:`, `hdfs:`, `s3a:`), using the session's credentials."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chalklake.errors import ChalklakeError

# Java's names for the encoding of the POSIX locale.
_ASCII_ENCODINGS = ("ANSI_X3.4-1968", "US-ASCII")


def _resolve_hadoop_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _file_name_encoding(spark: SparkSession) -> str:
    return spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")


def require_unicode_names(spark: SparkSession, uri: str) -> None:
    """Raise if non-ASCII directory names are unsupported under `uri`, as Spark would silently corrupt or skip them."""
    if (
        _file_name_encoding(spark) in _ASCII_ENCODINGS
        and _resolve_hadoop_path(spark, uri)[0].getUri().getScheme() == "file"
    ):
        raise ChalklakeError(
            f"start Spark in a UTF-8 locale, such as LC_ALL=C.UTF-8, to use the folders of {uri}"
        )


def exists(spark: SparkSession, uri: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.exists(path)


def is_committed(spark: SparkSession, uri: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{uri}/_SUCCESS")


def list_empty_files(spark: SparkSession, uri: str) -> dict[str, int]:
    """Return modification times (ms) by name for the zero-byte files at or in `uri`, which Spark's readers skip."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    statuses = (
        status
        for match in file_system.globStatus(path)
        for status in file_system.listStatus(match.getPath())
    )
    empty_files = (
        status for status in statuses if status.getLen() == 0 and status.isFile()
    )
    mtimes = {
        status.getPath().getName(): status.getModificationTime()
        for status in empty_files
    }
    return {
        name: mtime for name, mtime in mtimes.items() if not name.startswith((".", "_"))
    }


def publish_files(spark: SparkSession, staged: str, dataset: str) -> None:
    """Move data files from the partitions of `staged` to the matching partitions of `dataset`. Safe to retry."""
    file_system, source = _resolve_hadoop_path(spark, staged)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    for partition_dir in (
        status.getPath()
        for status in file_system.listStatus(source)
        if status.isDirectory()
    ):
        target_dir = hadoop_path(f"{dataset}/{partition_dir.getName()}")
        file_system.mkdirs(target_dir)
        for source_file in (
            status.getPath() for status in file_system.listStatus(partition_dir)
        ):
            target_file = hadoop_path(target_dir, source_file.getName())
            if not file_system.exists(target_file) and not file_system.rename(
                source_file, target_file
            ):
                raise ChalklakeError(f"could not publish {source_file.toString()}")


def read_text(spark: SparkSession, uri: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, uri)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, uri: str) -> dict | None:
    """Read a small JSON file. Return None if it is missing or malformed, such as after a partial write."""
    try:
        return json.loads(read_text(spark, uri)) if exists(spark, uri) else None
    except json.JSONDecodeError:
        return None


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, uri)
    stream = file_system.create(path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging directory under `parent`. Delete it on success; keep it for recovery on failure."""
    uri = f"{parent}/{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, uri)
    file_system.mkdirs(path)
    yield uri
    file_system.delete(path, True)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under `parent`. Only that directory is deleted when the application exits."""
    uri = f"{parent.rstrip('/')}/chalklake-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, uri)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return uri


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under `parent`. Only that directory is deleted when the context exits."""
    uri = make_temporary_folder(spark, parent)
    file_system, path = _resolve_hadoop_path(spark, uri)
    try:
        yield uri
    finally:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
