"""clicktide: a Spark-native clickstream analytics engine.

Raw JSON events land as NDJSON files, are loaded into a bronze event log,
deduplicated, validated and flattened into silver tables, modelled as a star
schema (gold) and summarised into daily metrics.  Every step is a plain
DataFrame-to-DataFrame function built from Spark built-ins, so Catalyst plans
the whole job: filters and column pruning reach the Parquet scans, and
aggregations combine map-side before they shuffle.

Packages:

* ``clicktide.functions`` - column expressions (event time, properties, rules).
* ``clicktide.sources``   - readers and writers of landing files and layer tables.
* ``clicktide.operators`` - table operators (dedup, cleanse, shape, star, metrics,
  behaviour analytics, sketches, graph rank, sampling, propensity).
* ``clicktide.plans``     - runnable jobs that read a table folder and return a result.
* ``clicktide.streaming`` - Structured Streaming versions of the ingest and metrics.
"""

__version__ = "0.1.0"
