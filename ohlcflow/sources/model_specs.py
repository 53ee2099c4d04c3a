"""Supplied next-day models: pick the current one per symbol and map its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.schemas import FEATURE_NAMES, MODEL_SPECS_SCHEMA


def read_model_specs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SPECS_SCHEMA).parquet(path)


def known_coefficients(specs: DataFrame) -> DataFrame:
    """``specs`` with nine ``coefficients`` in feature order, and ``n_unknown`` in place of ``feature_names``.

    Feature names match the known features after trimming, ignoring case;
    coefficients of repeated names add up, unknown names drop out and are
    counted.
    """
    pairs = F.arrays_zip(
        F.transform("feature_names", lambda n: F.lower(F.regexp_replace(n, r"^\s+|\s+$", ""))).alias("name"),
        F.col("coefficients").alias("coef"),
    )

    def matching(name: str):
        return lambda p: p["name"] == F.lit(name.lower())

    coefs = []
    for name in FEATURE_NAMES:
        hits = F.filter(F.col("_pairs"), matching(name))
        coefs.append(F.aggregate(hits, F.lit(0.0), lambda acc, p: acc + F.coalesce(p["coef"], F.lit(0.0))))
    known = F.array(*[F.lit(n.lower()) for n in FEATURE_NAMES])
    n_unknown = F.size(F.filter(F.col("_pairs"), lambda p: ~F.array_contains(known, p["name"])))
    return specs.withColumn("_pairs", pairs).withColumns(
        {"coefficients": F.array(*coefs), "n_unknown": n_unknown.cast("int")}).drop("_pairs", "feature_names")


def resolve_models(specs: DataFrame) -> DataFrame:
    """Current model per symbol: the one with the greatest ``trained_at`` (ties: greatest ``model_id``)."""
    latest = specs.groupBy("symbol").agg(
        F.max_by(F.struct("model_id", "intercept", "feature_names", "coefficients"),
                 F.struct("trained_at", "model_id")).alias("m")
    )
    return known_coefficients(latest.select("symbol", "m.*")).select("symbol", "model_id", "intercept", "coefficients", "n_unknown")
