"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from musterbook.storage.files import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Data written there is kept until the application exits."""
    return f"{_get_app_scratch_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid4().hex}"


@lru_cache(maxsize=16)
def _get_app_scratch_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).subfolder_until_exit("musterbook")


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a scratch folder scoped to a `with` block, for long-running applications."""
    return Folder(spark, get_shared_folder(spark)).temporary_subfolder("musterbook")


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> None:
    """Write Parquet to a new folder. If the folder exists, fail without modifying it."""
    rows.write.options(**options).parquet(
        path, mode="errorifexists", partitionBy=partition_by
    )


def materialize(
    rows: DataFrame,
    prefix: str,
    path: str | None = None,
    partition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Write rows to `path` or to scratch space, and return a DataFrame that reads them back.

    This truncates the lineage and gives the planner the actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, prefix)
    write_parquet(rows, path, partition_by, **options)
    return spark.read.schema(rows.schema).parquet(path)
