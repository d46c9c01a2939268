"""Tests for batch job outputs, idempotent reruns and incremental processing."""

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_column, prediction
from tests.comparing import assert_same_rows, run_sql
from wearwatch.errors import MissingInputError
from wearwatch.jobs import ingestion, scoring
from wearwatch.plans import reports, uploads_sql
from wearwatch.schema import LABELLED_SCHEMA
from wearwatch.sources.tables import load_table


def test_upload_merge_is_independent_of_order_and_batching(
    spark, awkward_dir, tmp_path
):
    labelled, uploads = (
        load_table(spark, awkward_dir, name)
        for name in ("labelled_readings", "uploaded_files")
    )
    for file_ids in ([9], [8, 10], [7, 9], [8]):
        merged_df = ingestion.merge_uploads(
            spark,
            labelled,
            uploads.filter(F.col("file_id").isin(file_ids)),
            str(tmp_path),
        )
    expected = run_sql(uploads_sql.MERGE_LABELLED_UPLOADS, awkward_dir)
    assert_same_rows(
        merged_df.select(*LABELLED_SCHEMA.names, "outcome", "file_id"), expected
    )


def test_file_scoring_resumes_after_interruption_and_skips_completed_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    uploads, releases = (
        load_table(spark, awkward_dir, name)
        for name in ("uploaded_files", "model_releases")
    )
    scoring.score_uploads(spark, uploads.filter("file_id = 1"), releases, str(tmp_path))

    def interrupt_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scoring, "write_table", interrupt_write)
        scoring.score_uploads(spark, uploads, releases, str(tmp_path))
    for _ in range(2):
        predictions = scoring.score_uploads(spark, uploads, releases, str(tmp_path))
        assert_same_rows(
            predictions, run_sql(uploads_sql.SCORE_UPLOADED_FILES, awkward_dir)
        )
    quarantine_df = spark.read.parquet(f"{tmp_path}/lines/1/route=quarantine")
    assert set(collect_column(quarantine_df, "file_id")) == {2, 6}
    assert {"a quote stays open", "id is not 1 to 18 digits"} < set(
        collect_column(quarantine_df, "reason")
    )


def test_every_reading_is_either_scored_or_quarantined(spark, awkward_dir, tmp_path):
    readings, releases = (
        load_table(spark, awkward_dir, name)
        for name in ("scoring_readings", "model_releases")
    )
    accepted_df, quarantine_df = scoring.score_table(
        spark, readings, releases, str(tmp_path)
    )
    combined_df = accepted_df.select(*readings.columns).union(
        quarantine_df.select(*readings.columns)
    )
    assert_same_rows(combined_df, readings.toArrow())
    assert quarantine_df.filter(
        "reason IS NULL OR probabilidade_falha IS NOT NULL"
    ).isEmpty()


def test_rescoring_overwrites_previous_output(spark, awkward_dir, tmp_path):
    archive, releases = (
        load_table(spark, awkward_dir, name)
        for name in ("past_predictions", "model_releases")
    )
    for available_releases in (releases.filter("model_version = 1"), releases):
        scoring.rescore_archive(archive, available_releases, str(tmp_path))
    rescored_df = spark.read.parquet(f"{tmp_path}/rescored")
    assert collect_column(rescored_df, "id") == collect_column(
        archive.select("id").distinct(), "id"
    )
    assert set(collect_column(rescored_df, "model_version")) == {6}


def test_overview_raises_when_predictions_are_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="past_predictions is missing"):
        reports.dashboard_overview(spark, str(tmp_path))
