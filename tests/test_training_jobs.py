"""End-to-end tests for the training, study and release jobs, using small models."""

import json
import os
from pathlib import Path

import pytest

from tests.builders import (
    collect_column,
    make_dataframe,
    make_training_rows,
    make_reading,
)
from wearwatch.errors import ModelUnavailableError
from wearwatch.jobs import publishing, study
from wearwatch.models.classifiers import CANDIDATES, Boosting, Logistic
from wearwatch.models.trained import TrainedModel, get_latest_version_dir
from wearwatch.schema import PROCESS_TEMPERATURE, TOOL_WEAR


@pytest.fixture(scope="module")
def inputs(spark):
    high_wear = make_reading(2, **{TOOL_WEAR: " 245"})
    high_temp = make_reading(3, **{PROCESS_TEMPERATURE: "315.6"})
    readings = [
        make_reading(1),
        high_wear,
        high_wear,
        high_temp,
        make_reading(4, tipo="X"),
        make_reading(5, tipo=None),
    ]
    return make_dataframe(
        spark, "labelled_readings", make_training_rows(900)
    ), make_dataframe(spark, "scoring_readings", readings)


def test_release_job_trains_only_when_artifacts_are_missing(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.setitem(CANDIDATES, "gradient_boosting", Boosting(rounds=1))
    work_dir = f"{tmp_path}/work"
    publish_dir = f"{tmp_path}/published"

    def run_release_job():
        publication = publishing.publish_if_missing(
            spark, *inputs, work_dir, publish_dir
        )
        assert collect_column(publication.predictions, "id") == [1, 2, 2, 3]
        return publication.trained

    assert run_release_job()
    assert not run_release_job()
    Path(work_dir, "predictions", "_SUCCESS").unlink()
    assert run_release_job()
    Path(get_latest_version_dir(spark, f"{work_dir}/model"), "scaler.json").unlink()
    with pytest.raises(ModelUnavailableError, match="lacks its scaler"):
        publishing.publish(spark, work_dir, publish_dir)
    assert TrainedModel.load(spark, f"{publish_dir}/models").scaler
    assert run_release_job()
