"""Readers for the raw tables of the service, in batch and as streams.

Every table is one Parquet dataset named ``<name>.parquet`` in a data folder.
Streams read the same files through the file source, so a job written for
the broker can be replayed from the lake (``maxFilesPerTrigger`` bounds a
micro-batch).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.isDirectory(hpath))


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Batch read of one table.

    With ``spread``, a table stored as fewer splits than half the cluster's
    parallelism (say one large file with one row group) is redistributed
    before the per-row work, so parsing does not run in a single task.  A
    table that already arrives in many splits is left as it is.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() * 2 < target:
            df = df.repartition(target)
    return df


def table_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """Schema borrowed from the stored files, as a stream needs a fixed one."""
    return read_table(spark, data_dir, name).schema


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored table as a stream (replay of landed messages).

    Works both for a table stored as one file and for a folder of files.
    """
    path = table_path(data_dir, name)
    schema = schema or table_schema(spark, data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = os.path.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)
