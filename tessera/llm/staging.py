"""Intermediate tables of long jobs, kept where every executor can read them."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tessera.session import shared_work_dir


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the folder that ``spark.checkpoint.dir`` names.

    Only a session that runs in one local process may leave that setting unset; it
    then gets a temporary folder.
    """
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tessera-"))
    return shared_work_dir(spark, purpose)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recompute.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
