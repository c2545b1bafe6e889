"""Small-file I/O and listing utilities for any Hadoop-compatible file system Spark is configured to use."""

import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Parquet v2 delta-encodes increasing IDs and timestamps in a few bits each. A row group is read by a single task, so
# row groups are kept small enough for these highly compressed files to split evenly.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 8 * 2**20,
}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match the glob ``pattern``, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def get_input_files(df: DataFrame) -> dict[str, list[int]]:
    """Map the fully qualified path of each input file of ``df`` to its size and modification time.

    The metadata comes from Spark's file index for the scan. This avoids a request per file, and ensures that a file
    overwritten since the listing is not mistaken for the version that was read.
    """
    leaf_nodes = _iter_scala_seq(df._jdf.queryExecution().analyzed().collectLeaves())
    file_statuses = (status for node in leaf_nodes for status in _list_scan_files(node))
    return {
        status.getPath().toString(): [status.getLen(), status.getModificationTime()]
        for status in file_statuses
    }


def _list_scan_files(node) -> Iterable:
    """List the files of a DataSource V1 or V2 leaf node. Checkpoints and local relations have none."""
    if node.nodeName() == "LogicalRelation":
        return _iter_scala_seq(node.relation().location().allFiles())
    if node.nodeName() == "DataSourceV2Relation":
        return _iter_scala_seq(node.table().fileIndex().allFiles())
    return ()


def _iter_scala_seq(scala_seq) -> Iterator:
    iterator = scala_seq.iterator()
    return (iterator.next() for _ in range(scala_seq.size()))


def read_parquet(
    spark: SparkSession, paths: Iterable[str], schema: StructType | None = None
) -> DataFrame:
    """Read the given Parquet files, treating glob characters in their paths as literals."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*map(as_pattern, paths))


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``path``."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by renaming a temp file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job in the meantime.")
