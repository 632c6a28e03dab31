"""Model store and run record.

Every saved model gets a run id (epoch milliseconds) and its storage path in
an append-only runs table, so a scoring job can find the model it should load.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS_SCHEMA = "model_runId string, model_path string, model_name string"


def new_run_id() -> str:
    return str(int(time.time() * 1000))


def record_run(spark: SparkSession, runs_path: str, model_name: str, model_path: str,
               run_id: str | None = None) -> DataFrame:
    """Append one run to the runs table at ``runs_path`` and return that row."""
    row = spark.createDataFrame([(run_id or new_run_id(), model_path, model_name)], RUNS_SCHEMA)
    row.write.mode("append").parquet(runs_path)
    return row


def runs(spark: SparkSession, runs_path: str) -> DataFrame:
    return spark.read.parquet(runs_path)


def latest_model_path(spark: SparkSession, runs_path: str, model_name: str) -> str:
    """Path of the most recent run of ``model_name``; a LookupError if there is none."""
    try:
        r = runs(spark, runs_path).where(F.col("model_name") == model_name)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise LookupError(f"no saved run of {model_name}") from e
    top = r.orderBy(F.col("model_runId").cast("long").desc()).select("model_path").first()
    if top is None:
        raise LookupError(f"no saved run of {model_name}")
    return top[0]


def saved_model(spark: SparkSession, root: str, model_name: str, train: Callable[[], str | None]) -> PipelineModel | None:
    """The latest model of that name saved under ``root``, trained by ``train`` only if there is none.

    ``train`` saves and records a model and returns its path, or None if the data allow none.
    """
    try:
        path = latest_model_path(spark, f"{root}/model_info", model_name)
    except LookupError:
        path = train()
    return PipelineModel.load(path) if path else None
