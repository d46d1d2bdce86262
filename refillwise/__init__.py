"""refillwise: medication-adherence analytics on Spark.

The library loads patient profiles, their activity log and income bands; turns
each patient's events into four behaviour scores (price sensitivity, awareness,
coverage confusion, refill reminders); blends those with demographics into an
adherence score; trains MLlib regressors that estimate the behaviour scores for
patients with no history; and serves predictions, plain-text explanations,
data-quality side tables, reports and SQL over the stored tables.

Everything is a lazy Spark plan: functions take and return DataFrames (or take a
SparkSession and a table root path), and nothing runs at import.

Subpackages:

- ``functions``: column builders (scaling, rounding, parsing) shared by all jobs.
- ``sources``: table schemas and loaders, CSV ingest, and the table store that
  replaces, appends and merges tables safely across restarts.
- ``operators``: DataFrame-to-DataFrame operators (features, scores, the older
  score model, data quality, reports, skew-safe ranking).
- ``plans``: end-to-end jobs over a table root, one per published query.
- ``models``: category encoding, training, model search, prediction and
  explanation on MLlib.
- ``streaming``: Structured Streaming versions of ingest and scoring.
"""

__version__ = "0.1.0"
