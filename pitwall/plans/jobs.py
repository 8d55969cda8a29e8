"""Runnable jobs over a folder of stored tables.

Each function takes a session and the folder holding the Parquet tables
(``telemetry_feed``, ``weather_feed``, ``pitstop_feed``, ``processed_readings``,
``wear_samples``, ``model_trees``, ``model_registry``) and returns a DataFrame.
Jobs that write (tables, topics, models) take an output folder, or create a
fresh one under the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.ml import model_store
from pitwall.ml.forest import approx_percentile, exact_percentile, raw_scores
from pitwall.ml.scoring import anomaly_scores, build_features as feature_rows, rescore_table as rescore
from pitwall.ml.scoring import tire_health as wear_scores
from pitwall.ml.scoring import with_scores
from pitwall.ml.trees import ModelPair, load_models, single_score_udf
from pitwall.ml.wear import wear_label
from pitwall.operators import enrich, parse, views
from pitwall.plans import dashboard, telemetry_job, training
from pitwall.schemas import FEATURES, PROCESSED, PROCESSED_COLUMNS
from pitwall.session import work_path
from pitwall.sources.store import ProcessedStore, read_lookup_table, write_lookup_table
from pitwall.sources.tables import read_feed, read_table, read_table_if_any, spread
from pitwall.sources.topics import Topic, decode_messages, encode_messages as encode

DRIVERS = views.DEFAULT_DRIVERS


# ---------------------------------------------------------------- inputs

def telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_telemetry(read_feed(spark, folder, "telemetry_feed"))


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_weather(read_feed(spark, folder, "weather_feed"))


def telemetry_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed valid telemetry with redelivered copies still in (dropped while ordering)."""
    return parse.parse_telemetry(read_feed(spark, folder, "telemetry_feed"), distinct=False)


def weather_copies(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_weather(read_feed(spark, folder, "weather_feed"), distinct=False)


def processed_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "processed_readings").select(*PROCESSED_COLUMNS)


def processed_for_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """The processed table spread over all cores, for CPU-bound scoring."""
    return spread(processed_table(spark, folder))


def given_models(spark: SparkSession, folder: str) -> ModelPair:
    pair = load_models(read_table(spark, folder, "model_trees"), read_table(spark, folder, "model_registry"))
    if pair is None:
        raise ValueError(f"both models must be present in {folder}")
    return pair


# ---------------------------------------------------------------- parsing

def parse_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Valid telemetry messages as typed readings."""
    return telemetry(spark, folder).select(*parse.TELEMETRY_COLUMNS)


def validate_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct telemetry message with its validity flag."""
    return parse.validate_telemetry(read_feed(spark, folder, "telemetry_feed"))


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry messages that fail parsing or validation, with their original text."""
    return parse.dead_letters(read_feed(spark, folder, "telemetry_feed"))


def parse_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather readings with a usable timestamp."""
    return weather(spark, folder).select(*parse.WEATHER_COLUMNS)


def parse_pitstops(spark: SparkSession, folder: str) -> DataFrame:
    """Pit-stop messages as typed rows."""
    return parse.parse_pitstops(read_feed(spark, folder, "pitstop_feed")).select(*parse.PITSTOP_COLUMNS)


# ---------------------------------------------------------------- enrichment

def row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings numbered from 1 in processing order."""
    return (enrich.with_row_ids(telemetry_copies(spark, folder), distinct=True)
            .select("feed_partition", "feed_offset", "id"))


def running_avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid reading with its driver's cumulative mean speed."""
    numbered = enrich.with_row_ids(telemetry_copies(spark, folder), distinct=True)
    return enrich.with_running_avg(numbered).select("feed_partition", "feed_offset", "driver_id", "speed",
                                                    "rolling_avg_speed")


def running_avg_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver: reading count, speed total, mean and latest time."""
    return (telemetry(spark, folder).groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("speed_sum"), F.max("ts").alias("last_ts"))
            .select("driver_id", F.col("n").cast("long"), "speed_sum",
                    (F.col("speed_sum") / F.col("n")).alias("mean_speed"), "last_ts"))


def weather_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid reading with the latest weather at or before it, across all tracks."""
    return (enrich.with_weather(telemetry_copies(spark, folder), weather_copies(spark, folder), distinct=True)
            .select("feed_partition", "feed_offset", "ts", "temperature", "rain_intensity"))


def weather_asof_by_track(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid reading with the latest weather of its own track."""
    return (enrich.with_weather(telemetry_copies(spark, folder), weather_copies(spark, folder), by="track",
                                distinct=True)
            .select("feed_partition", "feed_offset", "track", "ts", "temperature", "rain_intensity"))


def weather_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with weather validated by the telemetry rule, as the original job did."""
    passing = parse.weather_by_telemetry_rule(read_feed(spark, folder, "weather_feed"))
    return (enrich.with_weather(telemetry_copies(spark, folder), passing, distinct=True)
            .select("feed_partition", "feed_offset", "temperature", "rain_intensity"))


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings with id, as-of weather and running mean speed."""
    return enrich.enriched_readings(telemetry_copies(spark, folder), weather_copies(spark, folder),
                                    distinct=True).select(*enrich.ENRICHED_COLUMNS)


def recent_enriched(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """The newest n enriched readings; weather and means use the whole feed."""
    return views.newest(enriched_readings(spark, folder), n)


# ---------------------------------------------------------------- scoring

def _scored(spark: SparkSession, folder: str) -> DataFrame:
    full = enrich.enriched_readings(telemetry_copies(spark, folder), weather_copies(spark, folder),
                                    distinct=True)
    return telemetry_job.score_readings(full, given_models(spark, folder))


def score_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Both model scores for every enriched reading."""
    return _scored(spark, folder).select("id", "anomaly_score", "tire_health")


def processed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scored readings shaped as processed-table rows (event_time from the reading)."""
    return telemetry_job.processed_rows(_scored(spark, folder), event_time="event")


def alerts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Readings scored below the alert cut, also written as JSON messages to the alert topic."""
    rows = telemetry_job.alerts(_scored(spark, folder))
    out = out_dir or work_path(spark, "alerts")
    topic = Topic("alerts_topic", os.path.join(out, "alerts_topic"))
    topic.write(telemetry_job.alert_messages(rows))
    return rows


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """The four model features of every processed row."""
    return feature_rows(processed_table(spark, folder))


def anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Isolation-forest score of every processed row."""
    return anomaly_scores(processed_for_scoring(spark, folder), given_models(spark, folder))


def tire_health(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted tire wear of every processed row."""
    return wear_scores(processed_for_scoring(spark, folder), given_models(spark, folder))


def rescore_table(spark: SparkSession, folder: str) -> DataFrame:
    """The processed table with both scores replaced by the given models' scores."""
    return rescore(processed_for_scoring(spark, folder), given_models(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str, drivers=DRIVERS, n: int = 200,
                      interval: float = dashboard.DEFAULT_REFRESH, refreshes: int = 2) -> DataFrame:
    """The dashboard's view after some refreshes, two seconds apart: newest 500, re-scored, chosen drivers, newest n."""
    *_, view = dashboard.refresh_views(lambda: processed_table(spark, folder), given_models(spark, folder), drivers, n, interval, refreshes)
    return view


# ---------------------------------------------------------------- dashboard views

def recent_rows(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    """The newest stored rows across all drivers."""
    return views.recent_rows(processed_table(spark, folder), limit)


def driver_filter(spark: SparkSession, folder: str, drivers=DRIVERS) -> DataFrame:
    """Stored rows of the chosen drivers."""
    return views.driver_filter(processed_table(spark, folder), drivers)


def replay_view(spark: SparkSession, folder: str, drivers=DRIVERS, n: int = 200) -> DataFrame:
    """Newest 500 rows, then the chosen drivers, then the newest n."""
    return views.replay_view(processed_table(spark, folder), drivers, n)


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    return views.latest_rows(replay_view(spark, folder))


def track_positions(spark: SparkSession, folder: str) -> DataFrame:
    return views.track_positions(replay_view(spark, folder))


def pivot_speed(spark: SparkSession, folder: str, drivers=DRIVERS) -> DataFrame:
    return views.pivot_by_driver(replay_view(spark, folder, drivers), "speed", drivers)


def pivot_running_avg(spark: SparkSession, folder: str, drivers=DRIVERS) -> DataFrame:
    return views.pivot_by_driver(replay_view(spark, folder, drivers), "rolling_avg_speed", drivers)


def pivot_anomaly_score(spark: SparkSession, folder: str, drivers=DRIVERS) -> DataFrame:
    return views.pivot_by_driver(replay_view(spark, folder, drivers), "anomaly_score", drivers)


def recent_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return views.recent_anomalies(replay_view(spark, folder))


def anomaly_status(spark: SparkSession, folder: str) -> DataFrame:
    return views.anomaly_status(replay_view(spark, folder))


def latest_tire_wear(spark: SparkSession, folder: str) -> DataFrame:
    return views.latest_tire_wear(replay_view(spark, folder))


def latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    return views.latest_weather(replay_view(spark, folder))


def metric_text(spark: SparkSession, folder: str) -> DataFrame:
    return views.metric_text(replay_view(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return views.preview_rows(processed_table(spark, folder))


def table_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return views.table_anomalies(processed_table(spark, folder))


# ---------------------------------------------------------------- messages and tables

def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Processed rows as JSON messages keyed by driver."""
    return encode(processed_table(spark, folder))


def message_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Processed rows encoded as messages and parsed back with the declared schema."""
    return decode_messages(encode(processed_table(spark, folder)), PROCESSED)


def topic_sink(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Encoded processed rows written to a message sink and read back."""
    topic = Topic("telemetry_processed", os.path.join(out_dir or work_path(spark, "topic"), "messages"))
    topic.write(encode(processed_table(spark, folder), id_col=None))
    return topic.read(spark)


def store_processed_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The processed table written for driver and time lookups, read back."""
    path = os.path.join(out_dir or work_path(spark, "store"), "telemetry_processed")
    write_lookup_table(processed_table(spark, folder), path)
    return read_lookup_table(spark, path)


def table_append(spark: SparkSession, folder: str, out_dir: str | None = None, replay: bool = True) -> DataFrame:
    """The stored table after appending the newly processed rows; a replay adds nothing."""
    store = ProcessedStore(spark, os.path.join(out_dir or work_path(spark, "append"), "telemetry_processed"),
                           base=processed_table(spark, folder))
    rows = processed_rows(spark, folder)
    store.append(rows, batch=0)
    if replay:
        store.append(rows, batch=0)
    return store.read()


def process_telemetry_batch(spark: SparkSession, folder: str, out_dir: str | None = None,
                            echo: bool = True) -> DataFrame:
    """The whole job over the stored feeds; returns the processed rows it stored."""
    return _process_feeds(spark, folder, read_table_if_any(spark, folder, "model_trees"),
                          read_table_if_any(spark, folder, "model_registry"), out_dir or work_path(spark, "job"), echo)


def first_run(spark: SparkSession, folder: str, out_dir: str | None = None, echo: bool = True) -> DataFrame:
    """The whole job without stored models: trains and saves both in ``out_dir``, where a later run finds them."""
    return _process_feeds(spark, folder, None, None, out_dir or work_path(spark, "first-run"), echo)


def _process_feeds(spark: SparkSession, folder: str, trees: DataFrame | None, registry: DataFrame | None, out: str,
                   echo: bool) -> DataFrame:
    samples = read_table(spark, folder, "wear_samples")
    models, _ = training.load_or_train(spark, trees, registry, samples, os.path.join(out, "models"))
    outputs = telemetry_job.JobOutputs(
        store=ProcessedStore(spark, os.path.join(out, "telemetry_processed")),
        dead_letter_topic=Topic("dlq_topic", os.path.join(out, "dlq_topic")),
        alert_topic=Topic("alerts_topic", os.path.join(out, "alerts_topic")),
        echo=echo)
    return telemetry_job.run_batch(spark, read_feed(spark, folder, "telemetry_feed"),
                                   read_feed(spark, folder, "weather_feed"), models, outputs)


# ---------------------------------------------------------------- models

def tire_wear_label(spark: SparkSession, folder: str) -> DataFrame:
    """The noise-free formula wear of every training sample."""
    return wear_label(read_table(spark, folder, "wear_samples")).select("sample_id", "wear_label")


def _sample_raw_scores(spark: SparkSession, folder: str) -> DataFrame:
    samples = read_table(spark, folder, "wear_samples")
    pair = given_models(spark, folder)
    # Calibration uses each sample's own rpm; nulls take the feature defaults.
    feats = [F.coalesce(F.col("speed").cast("double"), F.lit(300.0)),
             F.coalesce(F.col("rpm").cast("double"), F.lit(13000.0)),
             F.coalesce(F.col("temperature").cast("double"), F.lit(25.0)),
             F.coalesce(F.col("rain_intensity").cast("double"), F.lit(0.0))]
    return raw_scores(samples.select("sample_id", "speed", "rpm", "temperature", "rain_intensity"),
                      pair.anomaly, feats).select("sample_id", "_s")


def iforest_offset(spark: SparkSession, folder: str) -> DataFrame:
    """The given forest's calibration: 5th percentile of its raw scores, exactly."""
    value = exact_percentile(_sample_raw_scores(spark, folder), "_s", training.CONTAMINATION)
    return spark.createDataFrame([(value,)], "score_offset double")


def iforest_offset_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same calibration from a mergeable quantile sketch (rank error 0.001)."""
    value = approx_percentile(_sample_raw_scores(spark, folder), "_s", training.CONTAMINATION, 0.001)
    return spark.createDataFrame([(value,)], "score_offset double")


def iforest_fit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit a forest on the training rows, save it, and score those rows."""
    rows = training.training_rows(read_table(spark, folder, "wear_samples"))
    nodes, forest = training.fit_forest(rows)
    out = out_dir or work_path(spark, "forest")
    registry = model_store.registry_rows(spark, forest.n_trees, forest.sample_size, forest.score_offset, 0, 0.0)
    model_store.save_models(nodes, registry.where(F.col("model") == "anomaly"), out)
    own = [F.col(f).cast("double") for f in FEATURES]
    score = single_score_udf(spark, forest)
    return rows.select("sample_id", score(*own).alias("anomaly_score"))


def _wear_split(spark: SparkSession, folder: str):
    rows = training.training_rows(read_table(spark, folder, "wear_samples"))
    labelled = rows.where(F.col("tire_wear").isNotNull())
    fit = labelled.where(F.col("sample_id") % 5 != 0)
    test = labelled.where(F.col("sample_id") % 5 == 0)
    return rows, fit, test


def tire_model_fit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit the wear model on four of five labelled rows, save it, predict every row."""
    rows, fit, _ = _wear_split(spark, folder)
    out = out_dir or work_path(spark, "wear")
    nodes, wear = training.fit_wear(fit, os.path.join(out, "mllib_wear"))
    registry = model_store.registry_rows(spark, 0, 0, 0.0, wear.n_trees, 0.0)
    model_store.save_models(nodes, registry.where(F.col("model") == "wear"), out)
    score = single_score_udf(spark, wear)
    own = [F.col(f).cast("double") for f in FEATURES]
    return rows.select("sample_id", score(*own).alias("tire_health"))


def wear_model_eval(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Held-out RMSE of the wear model (fit on four of five labelled rows)."""
    _, fit, test = _wear_split(spark, folder)
    out = out_dir or work_path(spark, "wear-eval")
    _, wear = training.fit_wear(fit, os.path.join(out, "mllib_wear"))
    score = single_score_udf(spark, wear)
    own = [F.col(f).cast("double") for f in FEATURES]
    errors = test.select((score(*own) - F.col("tire_wear")).alias("e"))
    n_train = fit.count()
    stats = errors.agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))
    return stats.select(F.lit(n_train).cast("long").alias("n_train"), F.col("n_test").cast("long"), "rmse")


def train_models(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit, calibrate and save both models; score the training rows with their own rpm."""
    samples = read_table(spark, folder, "wear_samples")
    trained = training.train_models(spark, samples, out_dir or work_path(spark, "models"))
    return training.score_own_rpm(training.training_rows(samples), trained.pair)


def load_or_train_models(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load both stored models (training both if either is missing) and score the table."""
    models, _ = training.load_or_train(spark, read_table_if_any(spark, folder, "model_trees"),
                                       read_table_if_any(spark, folder, "model_registry"),
                                       read_table(spark, folder, "wear_samples"),
                                       out_dir or work_path(spark, "models"))
    return rescore(processed_for_scoring(spark, folder), models).select("id", "anomaly_score", "tire_health")


def model_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the given models in the job's format, load them back, score the samples."""
    out = out_dir or work_path(spark, "roundtrip")
    model_store.save_models(read_table(spark, folder, "model_trees"),
                            read_table(spark, folder, "model_registry"), out)
    trees, registry = model_store.load_models(spark, out)
    pair = load_models(trees, registry)
    samples = spread(read_table(spark, folder, "wear_samples"))
    return with_scores(samples, pair).select("sample_id", "anomaly_score", "tire_health")


def retrain_and_rescore(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train fresh models on the samples and re-score the whole processed table."""
    trained = training.train_models(spark, read_table(spark, folder, "wear_samples"),
                                    out_dir or work_path(spark, "retrain"))
    return rescore(processed_for_scoring(spark, folder), trained.pair).select("id", "anomaly_score", "tire_health")

