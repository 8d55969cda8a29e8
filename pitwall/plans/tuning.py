"""How well the alerts and models do, and what to change: the alert cut, the training data, the wear model."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.json_rules import finite
from pitwall.ml import model_store
from pitwall.ml.trees import TreeEnsemble, load_models, single_score_udf
from pitwall.operators.ordering import cut_lineage, number_rows, running_mean
from pitwall.plans import training
from pitwall.plans.jobs import enriched_readings, given_models
from pitwall.plans.telemetry_job import enrich_and_score
from pitwall.schemas import FEATURES
from pitwall.session import work_path
from pitwall.sources.tables import read_feed, read_table

#: Speeds that normal readings keep to.
NORMAL_SPEED = (250.0, 340.0)
#: Alert cuts to compare, in hundredths.
CUTS = range(-10, 6)
#: A bin's share of the values counts as at least this much, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def grade_alerts(scored: DataFrame, cuts: range = CUTS) -> DataFrame:
    """For each alert cut: alerts, abnormal speeds among them and in all, precision and recall.

    One pass counts for all cuts. Precision is null without alerts, recall without abnormal readings.
    """
    abnormal = ~F.col("speed").between(*NORMAL_SPEED)
    counts = []
    for cut in cuts:
        alert = F.col("anomaly_score") < cut / 100
        counts.append(F.struct(F.lit(Decimal(cut).scaleb(-2)).cast("decimal(3,2)").alias("cut"), F.count_if(alert).alias("alerts"),
                               F.count_if(alert & abnormal).alias("hits")))
    by_cut = scored.agg(F.count_if(abnormal).alias("abnormal"), F.array(*counts).alias("by_cut")).select("abnormal", F.inline("by_cut"))
    return by_cut.select("cut", "alerts", "hits", "abnormal", F.try_divide("hits", "alerts").alias("precision"),
                         F.try_divide("hits", "abnormal").alias("recall"))


def feature_values(rows: DataFrame) -> DataFrame:
    """The finite values of all model features: ``feature``, ``value`` and ``n``, how often it occurs."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])
    return rows.select(F.inline(pairs)).where(finite(F.col("value"))).groupBy("feature", "value").agg(F.count("*").alias("n"))


def measure_drift(training_rows: DataFrame, live_rows: DataFrame) -> DataFrame:
    """Population stability index of each model feature, and the share of live values outside the training range.

    Bins are the exact tenths of the training values. Their limits come from running totals over distinct values in
    ranges, so a value that most rows share is one row, and no task sorts a whole feature. Both measures are null
    when either side has no values.
    """
    known, live = cut_lineage(feature_values(training_rows)), feature_values(live_rows)
    upto = running_mean(number_rows(known, ["feature", "value"], id_col="place"), ["feature"], "n", "mean", order_col="place", sum_out="upto")
    total = known.groupBy("feature").agg(F.sum("n").alias("total"), F.min("value").alias("least"), F.max("value").alias("greatest"))
    limits = [F.min(F.when(F.col("upto") * 10 >= F.col("total") * k, F.col("value"))) for k in range(1, 10)]
    # One row for each feature.
    limits = upto.join(F.broadcast(total), "feature").groupBy("feature", "least", "greatest").agg(F.array(*limits).alias("limits"))

    none = F.lit(0).cast("long")
    values = known.select("feature", "value", F.col("n").alias("train"), none.alias("live")).unionByName(
        live.select("feature", "value", none.alias("train"), F.col("n").alias("live")))
    own_bin = F.size(F.filter(F.coalesce("limits", F.array().cast("array<double>")), lambda limit: limit < F.col("value")))
    outside = F.when((F.col("value") < F.col("least")) | (F.col("value") > F.col("greatest")), F.col("live")).otherwise(0)
    bins = (values.join(F.broadcast(limits), "feature", "left").groupBy("feature", own_bin.alias("bin"))
            .agg(F.sum("train").alias("train"), F.sum("live").alias("live"), F.sum(outside).alias("outside")))

    every = known.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    every = every.select("feature", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    filled = every.join(bins, ["feature", "bin"], "left").groupBy("feature").agg(
        *[F.coalesce(F.sum(name), none).alias(f"n_{name}") for name in ("train", "live", "outside")],
        F.collect_list(F.struct(F.coalesce("train", none).alias("train"), F.coalesce("live", none).alias("live"))).alias("bins"))

    def share(of_bin, name: str):
        return F.greatest(F.try_divide(of_bin[name], F.col(f"n_{name}")), F.lit(LEAST_SHARE))

    def term(of_bin):
        expected, actual = share(of_bin, "train"), share(of_bin, "live")
        return (actual - expected) * F.log(actual / expected)

    both = (F.col("n_train") > 0) & (F.col("n_live") > 0)
    return filled.select("feature", "n_train", "n_live", F.when(both, F.aggregate("bins", F.lit(0.0), lambda a, x: a + term(x))).alias("psi"),
                         F.when(both, F.try_divide("n_outside", "n_live")).alias("outside_share"))


def wear_error(rows: DataFrame, model: TreeEnsemble) -> float | None:
    """Root mean squared error of a wear model, from each row's own features; null without rows."""
    predicted = single_score_udf(rows.sparkSession, model)(*[F.col(f).cast("double") for f in FEATURES])
    return rows.select((predicted - F.col("tire_wear")).alias("e")).agg(F.sqrt(F.avg(F.col("e") * F.col("e")))).first()[0]


def renew_wear(trees: DataFrame, registry: DataFrame, samples: DataFrame, model_dir: str) -> DataFrame:
    """Train a wear model and put it into service only if it beats the present one on samples that neither was fitted to.

    The present models are the newest version under ``model_dir``, or the given ones, which are then saved there first.
    Every fifth sample id is held out; samples with a missing or non-finite number take no part. A promoted model
    becomes a version of its own beside the earlier ones, together with the present anomaly model.
    """
    spark = samples.sparkSession
    saved = model_store.newest_version(spark, model_dir)
    if saved:
        trees, registry = saved
    pair = load_models(trees, registry)
    if pair is None:
        raise ValueError("renewing the wear model needs both present models")
    version = pair.wear.version
    if not saved:
        model_store.save_version(trees, registry, model_dir, version)
    usable = F.lit(True)
    for name in (*FEATURES, "tire_wear"):
        usable &= finite(F.col(name).cast("double"))
    rows = cut_lineage(samples.where(usable).withColumn("held_out", F.coalesce(F.col("sample_id") % 5 == 0, F.lit(False))))
    fit, test = rows.where("not held_out"), rows.where("held_out")
    n_train, n_test = fit.count(), test.count()
    present, new, promoted = wear_error(test, pair.wear), None, False
    if n_train and n_test:
        nodes, model = training.fit_wear(fit, os.path.join(work_path(spark, "wear-fit"), "mllib_wear"))
        new = wear_error(test, model)
        promoted = new < present
    if promoted:
        version += 1
        entry = model_store.registry_rows(spark, 0, 0, 0.0, model.n_trees, 0.0, version).where(F.col("model") == "wear")
        model_store.save_version(trees.where(F.col("model") != "wear").select(*nodes.columns).unionByName(nodes),
                                 registry.select(*entry.columns).unionByName(entry), model_dir, version)
    return spark.createDataFrame([(n_train, n_test, present, new, promoted, version)],
                                 "n_train long, n_test long, present_rmse double, new_rmse double, promoted boolean, version int")


def alert_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What each alert cut would catch and miss over the stored feeds, to choose one."""
    return grade_alerts(enrich_and_score(read_feed(spark, folder, "telemetry_feed"), read_feed(spark, folder, "weather_feed"),
                                         given_models(spark, folder)))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the readings of the stored feeds are from the training samples, to decide when to train again."""
    return measure_drift(read_table(spark, folder, "wear_samples"), enriched_readings(spark, folder))


def renew_wear_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whether a wear model trained on the stored samples replaces the present one, and both errors."""
    return renew_wear(read_table(spark, folder, "model_trees"), read_table(spark, folder, "model_registry"),
                      read_table(spark, folder, "wear_samples"), out_dir or work_path(spark, "wear-versions"))
