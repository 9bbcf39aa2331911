"""loomwork: batch machine-learning data jobs on Spark DataFrames.

The package is organised by layer:

* ``sources``   - read raw delimited / LIBSVM / JSON-like line tables into typed rows, and write sinks.
* ``functions`` - reusable column expressions (splitting, hashing, vector helpers).
* ``operators`` - DataFrame -> DataFrame building blocks (text, features, metrics, splits, joins).
* ``plans``     - end-to-end jobs over named input tables, one function per job.
* ``streaming`` - Structured Streaming versions of the line-feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
