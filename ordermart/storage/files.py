"""File utilities built on Spark's Hadoop FileSystem client."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def reads_from_path(df: DataFrame, path: str) -> bool:
    """Return whether any of the DataFrame's input files is at or under the path.

    A large table can have millions of files, so their paths are kept and searched in the JVM.
    """
    spark = df.sparkSession
    fs, hadoop_path = resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    scala = spark._jvm.scala
    paths = scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    inputs = spark._jvm.java.util.TreeSet(
        scala.jdk.javaapi.CollectionConverters.asJava(paths)
    )
    authority = uri.getRawAuthority()
    for prefix in [f"//{authority}"] if authority else ["//", ""]:
        target = f"{uri.getScheme()}:{prefix}{uri.getRawPath().rstrip('/')}"
        if inputs.contains(target) or (inputs.ceiling(f"{target}/") or "").startswith(
            f"{target}/"
        ):
            return True
    return False


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the path of an arbitrary entry in an existing directory, or None if it is empty."""
    fs, hadoop_path = resolve(spark, folder)
    entries = fs.listStatus(hadoop_path)
    return entries[0].getPath().toString() if len(entries) else None


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a directory recursively."""
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON metadata file."""
    write_bytes(spark, path, json.dumps(note).encode())


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON file written by ``write_note``; return None if it is missing or truncated."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
