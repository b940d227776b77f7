"""civiq: service-ticket analytics on Apache Spark.

The library turns a changing feed of municipal complaint tickets into a clean
current-state table, profiles and audits the feed, builds training rows for a
time-to-resolution model, fits and tunes regressors with Spark ML, keeps fitted
bundles by version and scores tables, streams and logged serving requests.

Layout:

* ``civiq.functions``  -- Column -> Column helpers (NA tokens, instants, labels, keys)
* ``civiq.sources``    -- CSV / JSON / JDBC readers and writers, versioned snapshots
* ``civiq.operators``  -- DataFrame -> DataFrame building blocks (cleaning, merge,
  ordering, profiling, audits, run records, payloads)
* ``civiq.plans``      -- end-to-end jobs (ingest, training rows, features, splits,
  models, tuning, registry, scoring)
* ``civiq.streaming``  -- Structured Streaming ingest and scoring
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
