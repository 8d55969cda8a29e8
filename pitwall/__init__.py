"""pitwall: motorsport telemetry analytics on Apache Spark.

The package turns raw telemetry, weather and pit-stop message feeds into scored,
enriched readings, keeps the processed-readings table, and serves the dashboard's
views over it. Every job is a DataFrame-to-DataFrame function, so the same code
runs over stored tables and over Structured Streaming micro-batches.

Subpackages:

* ``sources``   -- feed and table readers and writers, message topics.
* ``functions`` -- column expressions: strict JSON parsing, number formatting.
* ``operators`` -- parsing, as-of weather, running means, row ids, views.
* ``ml``        -- tree-model tables, scoring, isolation forest and wear model fits.
* ``plans``     -- whole jobs composed from the operators (batch job, dashboard, training).
* ``streaming`` -- the continuous versions of the jobs.
"""

__version__ = "0.1.0"
