"""A table in buckets by key, of which a micro-batch rewrites only those that it touches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BucketTable:
    """Rows with a ``bucket`` column, kept as one folder for each batch and bucket.

    Batch b writes its buckets' new contents, then a list of where every bucket
    now is.  Until that list is complete, readers see the table as batch b - 1
    left it, and so does batch b when it is tried again.  Batches are numbered
    from 0 without gaps, as a stream's are.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, buckets: int = 64) -> None:
        self.spark, self.path, self.schema, self.buckets = spark, path, schema, buckets
        self._made: set[tuple[int, int]] = set()

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _places(self, batch_id: int | None = None) -> dict[int, int]:
        """The batch that wrote each bucket, as of a batch or the latest one."""
        lists = f"{self.path}/places"
        if batch_id is None:
            try:
                batch_id = self.spark.read.parquet(lists).agg(F.max("batch")).first()[0]
            except AnalysisException as e:
                if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    raise
        if batch_id is None or batch_id < 0:
            return {}
        return dict(self.spark.read.schema("bucket int, written long").parquet(f"{lists}/batch={batch_id}").collect())

    def read(self, batch_id: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table, or some of its buckets, as a batch or the latest one left it."""
        places = {k: b for k, b in self._places(batch_id).items() if buckets is None or k in buckets}
        if not places:
            return self.spark.createDataFrame([], f"{self.schema}, bucket int")
        folders = [f"{self.path}/rows/batch={b}/bucket={k}" for k, b in places.items()]
        return self.spark.read.schema(f"{self.schema}, batch long, bucket int").option("basePath", f"{self.path}/rows").parquet(*folders).drop("batch")

    def write(self, rows: DataFrame, batch_id: int, touched: list[int]) -> None:
        """Make ``rows`` the whole contents of the touched buckets."""
        before = self._places(batch_id - 1)
        if touched:
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/batch={batch_id}")
        now = before | dict.fromkeys(touched, batch_id)
        self.spark.createDataFrame(list(now.items()), "bucket int, written long").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/places/batch={batch_id}")
        self._remove_replaced(set(now.items()) | set(before.items()))
        self._made |= {(k, batch_id) for k in touched}

    def _remove_replaced(self, used: set[tuple[int, int]]) -> None:
        """Delete bucket folders that this object wrote and that neither the latest list nor the one before names."""
        for k, b in self._made - used:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/rows/batch={b}/bucket={k}")
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._made &= used
