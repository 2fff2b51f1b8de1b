"""aerolens: weather and air-quality analytics on Spark.

The package turns raw provider readings per city into typed rows, windowed
summaries, air-quality scores and serving tables, for batch jobs and for
Structured Streaming alike. Everything is expressed with DataFrame operations
so Catalyst can prune, push down and pipeline the work.

Layout:
  functions/  column expressions (JSON access, rounding, time, AQI bands)
  sources/    table and stream readers, catalog CSV reader, provider lookups
  operators/  DataFrame-to-DataFrame steps (parse, summarize, score, ...)
  sinks/      idempotent table writers and progress tracking
  streaming/  Structured Streaming jobs with checkpoints
  plans/      runnable jobs: read the tables, compose operators, return rows
"""

__version__ = "0.1.0"
