"""Reading the workload's tables and materialising job results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bunseki.session import new_output_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the workload, read from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts the lineage of a multi-stage job, so an export and the returned
    table are computed once and a lost executor does not recompute the chain.
    """
    path = new_output_dir(df.sparkSession, job) + "/result"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, job: str) -> str:
    """Export ``df`` as CSV part files with a header under a new folder; returns the folder."""
    from bunseki.sources.files import write_csv

    path = new_output_dir(df.sparkSession, job) + "/export"
    write_csv(df, path)
    return path
