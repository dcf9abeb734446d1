"""quarry: batch analytics over a small retail, publishing and media data lake, on Spark.

The package turns messy CSV, JSON and Parquet inputs into raw, trusted and
star-schema zones and answers reporting questions over them. Every report is a
function from DataFrames to a DataFrame, written with built-in Spark
expressions so Catalyst can push filters into scans, prune columns and plan
partial aggregation.

Layout:

* ``functions``  column expressions (lenient parsing, word matching, hashing)
* ``operators``  DataFrame operators (best row per key, top-k, shares, joins)
* ``sources``    readers and writers for files and lake zones
* ``plans``      the reports and jobs, one module per subject area
* ``streaming``  Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
