"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = locate(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file."""
    fs, path = locate(spark, location)
    return fs.isFile(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the file size in bytes."""
    fs, path = locate(spark, location)
    return fs.getFileStatus(path).getLen()


def absolute(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = locate(spark, location)
    return fs.makeQualified(path).toString()


def arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a URI that tasks can open with Arrow."""
    return quote(re.sub("^s3[an]:", "s3:", absolute(spark, location)), safe=":/@")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = locate(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = locate(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> bool:
    """Create a UTF-8 text file with :func:`create_file`."""
    return create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> bool:
    """Create a small file atomically. Return False without overwriting if it already exists."""
    fs, path = locate(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return not fs.exists(path) and fs.rename(temp_path, path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = locate(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, draft: str, location: str) -> bool:
    """Move a staged file or folder to its final location. Return False if the target exists."""
    fs, path = locate(spark, location)
    return not fs.exists(path) and fs.rename(locate(spark, draft)[1], path)
