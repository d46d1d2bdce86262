"""Work tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refillwise.session import work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result as Parquet and read it back, so that later steps don't compute it again."""
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
