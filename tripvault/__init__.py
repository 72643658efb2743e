"""tripvault: a Spark-native lakehouse pipeline for monthly taxi-trip feeds.

Layers:
  requests -> landing plan -> landing copy -> bronze (typed union with lineage)
  -> silver (validated, typed, partitioned) -> grouped analyses.

Every stage is a plain function from DataFrames to DataFrames, so the same
code runs on a table, a folder or an in-flight frame, and Spark's optimizer
sees one declarative plan per job.
"""

__version__ = "0.1.0"
