"""Reference SQL for model scoring, written for DuckDB over the named tables.

These statements restate the scoring rules as a recursive walk of the node
table. They serve as independent checks of the vectorised scorer: tests run
them in DuckDB and compare with the Spark results.
"""

#: Walk every tree of both models (highest registry version) for each row of
#: ``scored_rows(id, speed, rpm, temperature, rain_intensity)`` and compute both
#: scores; non-finite rows get 0.0.
MODEL_SCORES_CTE = """
reg AS (
  SELECT * FROM model_registry r
  WHERE version = (SELECT max(version) FROM model_registry r2 WHERE r2.model = r.model)
),
nodes AS (
  SELECT DISTINCT t.* FROM model_trees t JOIN reg ON reg.model = t.model
),
trees AS (
  -- A node splits only with a feature, a threshold and both children present.
  SELECT n.model, n.tree_id, n.node_id, n.depth, n.leaf_size, n.leaf_value, n.threshold,
         n.left_child, n.right_child,
         CASE WHEN n.feature IN ('speed', 'rpm', 'temperature', 'rain_intensity') AND n.threshold IS NOT NULL
                   AND l.node_id IS NOT NULL AND r.node_id IS NOT NULL THEN n.feature END AS feature
  FROM nodes n
  LEFT JOIN nodes l ON l.model = n.model AND l.tree_id = n.tree_id AND l.node_id = n.left_child
  LEFT JOIN nodes r ON r.model = n.model AND r.tree_id = n.tree_id AND r.node_id = n.right_child
),
ok_rows AS (
  SELECT * FROM scored_rows
  WHERE isfinite(speed) AND isfinite(rpm) AND isfinite(temperature) AND isfinite(rain_intensity)
),
walk AS (
  SELECT f.id, t.model, t.tree_id, t.node_id
  FROM ok_rows f CROSS JOIN trees t WHERE t.node_id = 0
  UNION ALL
  SELECT w.id, w.model, w.tree_id,
         CASE WHEN (CASE n.feature WHEN 'speed' THEN f.speed WHEN 'rpm' THEN f.rpm
                                   WHEN 'temperature' THEN f.temperature ELSE f.rain_intensity END)
                   <= n.threshold
              THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN trees n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN ok_rows f ON f.id = w.id
  WHERE n.feature IS NOT NULL
),
leaves AS (
  SELECT w.id, w.model, n.depth, n.leaf_size, n.leaf_value
  FROM walk w JOIN trees n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
),
per_row AS (
  SELECT id,
         avg(CASE WHEN model = 'anomaly' THEN depth +
               CASE WHEN leaf_size > 2 THEN 2 * (ln(leaf_size - 1) + 0.5772156649) - 2.0 * (leaf_size - 1) / leaf_size
                    WHEN leaf_size = 2 THEN 1.0 ELSE 0.0 END END) AS mean_h,
         sum(CASE WHEN model = 'wear' THEN leaf_value END) AS wear_sum
  FROM leaves GROUP BY id
),
scores AS (
  SELECT s.id,
         CASE WHEN p.id IS NULL THEN 0.0 ELSE
           -pow(2.0, -p.mean_h / (SELECT CASE WHEN sample_size > 2 THEN 2 * (ln(sample_size - 1) + 0.5772156649) - 2.0 * (sample_size - 1) / sample_size
                                             WHEN sample_size = 2 THEN 1.0 ELSE 0.0 END
                                  FROM reg WHERE model = 'anomaly'))
           - (SELECT score_offset FROM reg WHERE model = 'anomaly') END AS anomaly_score,
         CASE WHEN p.id IS NULL THEN 0.0 ELSE
           (SELECT base_value FROM reg WHERE model = 'wear') + p.wear_sum END AS tire_health
  FROM scored_rows s LEFT JOIN per_row p ON p.id = s.id
)
"""

_PROCESSED_FEATURES = """
WITH RECURSIVE scored_rows AS (
  SELECT id, coalesce(speed, 300.0) AS speed, 13000.0 AS rpm,
         coalesce(temperature, 25.0) AS temperature, coalesce(rain_intensity, 0.0) AS rain_intensity
  FROM processed_readings
),
"""

#: Anomaly score of every processed row.
ANOMALY_SCORE_SQL = _PROCESSED_FEATURES + MODEL_SCORES_CTE + """
SELECT id, anomaly_score FROM scores
"""

#: Predicted tire wear of every processed row.
TIRE_HEALTH_SQL = _PROCESSED_FEATURES + MODEL_SCORES_CTE + """
SELECT id, tire_health FROM scores
"""

#: Both scores of every processed row (what loading the stored models gives).
MODEL_SCORES_SQL = _PROCESSED_FEATURES + MODEL_SCORES_CTE + """
SELECT id, anomaly_score, tire_health FROM scores
"""

#: The processed table with both stored scores replaced.
RESCORE_TABLE_SQL = _PROCESSED_FEATURES + MODEL_SCORES_CTE + """
SELECT p.id, p.driver_id, p.speed, p.temperature, p.rain_intensity, p.rolling_avg_speed, p.lap,
       p.event_time, s.anomaly_score, s.tire_health, p.lat, p.lon
FROM processed_readings p JOIN scores s ON s.id = p.id
"""

#: Both scores of every training sample, rpm fixed at 13000.
SAMPLE_SCORES_SQL = """
WITH RECURSIVE scored_rows AS (
  SELECT sample_id AS id, coalesce(speed, 300.0) AS speed, 13000.0 AS rpm,
         coalesce(temperature, 25.0) AS temperature, coalesce(rain_intensity, 0.0) AS rain_intensity
  FROM wear_samples
),
""" + MODEL_SCORES_CTE + """
SELECT id AS sample_id, anomaly_score, tire_health FROM scores
"""

#: Features of every processed row as the models see them.
BUILD_FEATURES_SQL = """
SELECT id, coalesce(speed, 300.0) AS speed, 13000.0 AS rpm,
       coalesce(temperature, 25.0) AS temperature, coalesce(rain_intensity, 0.0) AS rain_intensity
FROM processed_readings
"""
