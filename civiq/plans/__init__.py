"""End-to-end jobs: ingest, training rows, features, splits, models, tuning,
the model registry and scoring.  Each job takes ``(spark, data_dir)``."""
