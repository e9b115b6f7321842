"""Intermediate tables in the shared folder, so that a lost executor costs one task
and not the work of all earlier stages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.sources.store import tables_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back."""
    path = f"{tables_root(df.sparkSession)}/tessera/stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
