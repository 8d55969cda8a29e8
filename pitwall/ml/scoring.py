"""Feature projection and scoring of readings with the two tree models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.ml.trees import ModelPair, score_udf, single_score_udf

#: Feature defaults: a missing or null speed, temperature or rain takes these.
DEFAULT_SPEED = 300.0
DEFAULT_TEMPERATURE = 25.0
DEFAULT_RAIN = 0.0
#: The rpm every reading is scored with, whatever was measured.
SCORING_RPM = 13000.0


def _feature(df: DataFrame, name: str, default: float) -> Column:
    if name not in df.columns:
        return F.lit(default)
    return F.coalesce(F.col(name).cast("double"), F.lit(default))


def feature_columns(df: DataFrame, measured_rpm: bool = False) -> list[Column]:
    """The four model features in order: speed, rpm, temperature, rain_intensity.

    Absent columns and nulls take the defaults; rpm is fixed at 13000 unless
    ``measured_rpm`` asks for the row's own (then a null rpm takes 13000).
    Non-finite values are kept as they are.
    """
    rpm = _feature(df, "rpm", SCORING_RPM) if measured_rpm else F.lit(SCORING_RPM)
    return [_feature(df, "speed", DEFAULT_SPEED).alias("speed"),
            rpm.alias("rpm"),
            _feature(df, "temperature", DEFAULT_TEMPERATURE).alias("temperature"),
            _feature(df, "rain_intensity", DEFAULT_RAIN).alias("rain_intensity")]


def build_features(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per input row: the key and the four features."""
    return df.select(key, *feature_columns(df))


def with_scores(df: DataFrame, models: ModelPair, measured_rpm: bool = False) -> DataFrame:
    """Replace (or add) ``anomaly_score`` and ``tire_health`` with fresh scores."""
    spark = df.sparkSession
    score = score_udf(spark, models)
    feats = feature_columns(df, measured_rpm)
    scored = df.withColumn("_scores", score(*feats))
    keep = [c for c in df.columns if c not in ("anomaly_score", "tire_health")]
    out = scored.select(*keep, F.col("_scores.anomaly_score").alias("anomaly_score"),
                        F.col("_scores.tire_health").alias("tire_health"))
    return out


def rescore_table(table: DataFrame, models: ModelPair) -> DataFrame:
    """Every processed row with both stored scores replaced; column order kept."""
    cols = table.columns
    return with_scores(table, models).select(*cols)


def anomaly_scores(df: DataFrame, models: ModelPair, key: str = "id") -> DataFrame:
    spark = df.sparkSession
    score = single_score_udf(spark, models.anomaly)
    return df.select(key, score(*feature_columns(df)).alias("anomaly_score"))


def tire_health(df: DataFrame, models: ModelPair, key: str = "id") -> DataFrame:
    spark = df.sparkSession
    score = single_score_udf(spark, models.wear)
    return df.select(key, score(*feature_columns(df)).alias("tire_health"))
