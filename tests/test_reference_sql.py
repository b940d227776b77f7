"""Queries that reference SQL can state exactly, compared with DuckDB at sf0.01
and on the small copy with nulls, repeats and repeated keys ('odd')."""

from __future__ import annotations

import os

import pytest

from civiq.operators import cleaning, feed, merge, profiling, runs
from civiq.plans import duration, features, ingest, training
from tests.oracle import assert_matches

CASES = [
    (cleaning.drop_incomplete_rows, cleaning.DROP_INCOMPLETE_ROWS_SQL),
    (cleaning.resolved_tickets, cleaning.RESOLVED_TICKETS_SQL),
    (cleaning.ticket_coordinates_job, cleaning.TICKET_COORDINATES_SQL),
    (cleaning.resolution_durations_job, cleaning.RESOLUTION_DURATIONS_SQL),
    (cleaning.ticket_labels_job, cleaning.TICKET_LABELS_SQL),
    (cleaning.first_stored_rows, cleaning.FIRST_ROWS_SQL),
    (cleaning.backlog_by_district_job, cleaning.BACKLOG_BY_DISTRICT_SQL),
    (training.dense_row_index, training.DENSE_ROW_INDEX_SQL),
    (training.training_table_hours, training.TRAINING_TABLE_HOURS_SQL),
    (training.training_table_days, training.TRAINING_TABLE_DAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), data_dir, sql)




FEED_CASES = [
    (feed.latest_row_per_ticket, feed.LATEST_ROW_PER_TICKET_SQL),
    (feed.changed_since_day, feed.CHANGED_SINCE_DAY_SQL),
    (feed.created_since_day, feed.CREATED_SINCE_DAY_SQL),
    (feed.changed_between_days, feed.CHANGED_BETWEEN_DAYS_SQL),
    (feed.capped_delta_batches, feed.CAPPED_DELTA_BATCHES_SQL),
    (feed.delta_size_per_day_job, feed.DELTA_SIZE_PER_DAY_SQL),
    (feed.stale_feed_rows, feed.STALE_FEED_ROWS_SQL),
    (feed.landed_twice_rows, feed.LANDED_TWICE_ROWS_SQL),
    (feed.key_spelling_conflicts_job, feed.KEY_SPELLING_CONFLICTS_SQL),
    (feed.missed_fetch_days_job, feed.MISSED_FETCH_DAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", FEED_CASES, ids=[c[0].__name__ for c in FEED_CASES])
def test_feed_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


INGEST_CASES = [
    (ingest.ingest_daily_feed, merge.INGEST_DAILY_FEED_SQL),
    (ingest.first_full_load, merge.FIRST_FULL_LOAD_SQL),
    (ingest.upsert_feed_raw, merge.UPSERT_FEED_RAW_SQL),
    (ingest.ingest_newest_wins, merge.INGEST_NEWEST_WINS_SQL),
    (ingest.conform_feed_rows, merge.CONFORM_FEED_ROWS_SQL),
    (ingest.advance_checkpoint_job, merge.ADVANCE_CHECKPOINT_SQL),
    (ingest.feed_to_store_changes, merge.FEED_TO_STORE_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", INGEST_CASES, ids=[c[0].__name__ for c in INGEST_CASES])
def test_ingest_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


PROFILE_CASES = [
    (profiling.feed_column_profile_job, profiling.FEED_COLUMN_PROFILE_SQL),
    (profiling.store_column_profile, profiling.STORE_COLUMN_PROFILE_SQL),
    (profiling.describe_wine, profiling.DESCRIBE_WINE_SQL),
    (training.cleaning_stage_counts_job, training.CLEANING_STAGE_COUNTS_SQL),
    (training.label_frequency_job, training.LABEL_FREQUENCY_SQL),
    (training.describe_durations_job, training.DESCRIBE_DURATIONS_SQL),
    (training.district_resolution_summary_job, training.DISTRICT_RESOLUTION_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PROFILE_CASES, ids=[c[0].__name__ for c in PROFILE_CASES])
def test_profiles_match_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


MODEL_INPUT_CASES = [
    (runs.run_metrics_table_job, runs.RUN_METRICS_TABLE_SQL),
    (runs.best_run_per_model_job, runs.BEST_RUN_PER_MODEL_SQL),
    (runs.latest_model_version_job, runs.LATEST_MODEL_VERSION_SQL),
    (runs.double_registered_runs, runs.DOUBLE_REGISTERED_RUNS_SQL),
    (features.category_vocabulary, features.CATEGORY_VOCABULARY_SQL),
    (features.one_hot_tickets, features.ONE_HOT_TICKETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MODEL_INPUT_CASES, ids=[c[0].__name__ for c in MODEL_INPUT_CASES])
def test_model_inputs_match_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


MODEL_SQL_CASES = [
    (duration.baseline_metrics, duration.BASELINE_METRICS_SQL),
    (duration.standardize_and_encode, duration.STANDARDIZE_AND_ENCODE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MODEL_SQL_CASES, ids=[c[0].__name__ for c in MODEL_SQL_CASES])
def test_model_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), data_dir, sql)
