"""Shared plumbing for jobs: loading the named tables of a folder and
choosing where a job writes its outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewise.functions.storage import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` as ``name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/tablewise/{job}/{uuid.uuid4().hex}"
