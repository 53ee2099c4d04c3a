"""Intermediate tables in the session's shared folder, which all executors can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ohlcflow.sources.storage import shared_dir


def unused(name: str, taken: list[str]) -> str:
    """``name``, lengthened until no column in ``taken`` has it."""
    while name.lower() in map(str.lower, taken):
        name += "_"
    return name


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder of its own and return the reread table.

    Later steps start from the written rows, so losing an executor costs none
    of the work before this point.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/ohlcflow/staged/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
