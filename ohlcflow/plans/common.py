"""Shared building blocks of the jobs: table paths of a data folder and common plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.operators import regression as R
from ohlcflow.operators.indicators import indicators
from ohlcflow.schemas import FEATURE_COLUMNS
from ohlcflow.sources import storage as S
from ohlcflow.sources.bars import load_bars, read_daily_bars
from ohlcflow.sources.model_specs import read_model_specs, resolve_models
from ohlcflow.sources.requests import read_requests, validate_requests


def source(data_dir: str, table: str) -> str:
    """Path of an input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar set every analysis starts from (daily bars and provider frames)."""
    return load_bars(spark, source(data_dir, "daily_bars"), source(data_dir, "provider_frames"))


def raw_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_daily_bars(spark, source(data_dir, "daily_bars"))


def indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators(bars(spark, data_dir))


def dealt_by_symbol(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` dealt out by symbol to as many tasks as wrote ``stored``, so that none holds more as the table grows."""
    return rows.repartition(stored.rdd.getNumPartitions(), "symbol")


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(read_requests(spark, source(data_dir, "analysis_requests")), bars(spark, data_dir))


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_models(read_model_specs(spark, source(data_dir, "model_specs")))


def same_day_models(features: DataFrame, keys: list[str], key_rows: DataFrame) -> DataFrame:
    """Same-day fit on the training rows; keys without a training row get NULL models."""
    train = features.where(F.col("split") == "train")
    fitted = R.fit_linear(train, len(FEATURE_COLUMNS), keys)
    out = key_rows.join(fitted, keys, "left").withColumn("n_train", F.coalesce(F.col("n_train"), F.lit(0).cast("long")))
    return R.with_feature_names(out)


def next_day_models(first_pass: DataFrame, keys: list[str], key_rows: DataFrame) -> DataFrame:
    """Next-day fit over all rows; keys without a row get the zero model."""
    rows = R.next_day_rows(first_pass, keys=keys + ["date"], key=keys)
    fitted = R.fit_linear(rows, len(FEATURE_COLUMNS), keys)
    zeros = F.array_repeat(F.lit(0.0), len(FEATURE_COLUMNS))
    out = key_rows.join(fitted, keys, "left").select(
        *keys,
        F.coalesce(F.col("intercept"), F.lit(0.0)).alias("intercept"),
        F.coalesce(F.col("coefficients"), zeros).alias("coefficients"),
        F.coalesce(F.col("n_train"), F.lit(0).cast("long")).alias("n_train"),
    )
    return R.with_feature_names(out)


def solve_both(first_pass: DataFrame, features: DataFrame, keys: list[str]) -> DataFrame:
    """Same-day and next-day fits of every key from one solve stage.

    The moments of both regressions are unioned under a ``model`` key and
    solved together; the small result (two rows per key) is checkpointed so
    that both consumers read it instead of solving twice.
    """
    k = len(FEATURE_COLUMNS)
    group = keys + ["model"]
    train = features.where(F.col("split") == "train").withColumn("model", F.lit("same_day"))
    nxt = R.next_day_rows(first_pass, keys=keys + ["date"], key=keys).withColumn("model", F.lit("next_day"))
    moments = R.fit_moments(train, k, group).unionByName(R.fit_moments(nxt, k, group))
    S.shared_dir(features.sparkSession)
    return R.solve_moments(moments, k, group).checkpoint(eager=True)


def same_day_from(solved: DataFrame, keys: list[str], key_rows: DataFrame) -> DataFrame:
    fitted = solved.where(F.col("model") == "same_day").drop("model")
    out = key_rows.join(fitted, keys, "left").withColumn("n_train", F.coalesce(F.col("n_train"), F.lit(0).cast("long")))
    return R.with_feature_names(out)


def next_day_from(solved: DataFrame, keys: list[str], key_rows: DataFrame) -> DataFrame:
    fitted = solved.where(F.col("model") == "next_day").drop("model")
    zeros = F.array_repeat(F.lit(0.0), len(FEATURE_COLUMNS))
    out = key_rows.join(fitted, keys, "left").select(
        *keys,
        F.coalesce(F.col("intercept"), F.lit(0.0)).alias("intercept"),
        F.coalesce(F.col("coefficients"), zeros).alias("coefficients"),
        F.coalesce(F.col("n_train"), F.lit(0).cast("long")).alias("n_train"),
    )
    return R.with_feature_names(out)


def model_features(first_pass: DataFrame, keys: list[str]) -> DataFrame:
    """Same-day features, label and split of every indicator row."""
    return R.with_split(R.assemble_features(first_pass, keep=keys + ["date"]))


def same_day_scores(features: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    test = features.where(F.col("split") == "test")
    return R.predict(test, models, keys)
