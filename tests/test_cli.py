"""Tests for the CLI subcommands."""

import pytest

from wearwatch.cli import main
from wearwatch.models.classifiers import CANDIDATES, Logistic


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    def run_command(line):
        return main(
            [arg.format(data=sample_dir, out=tmp_path) for arg in line.split()], spark
        )

    return run_command


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("query risk_matrix --data {data}", "risk_matrix/*.parquet"),
        (
            "prepare --labelled {data}/labelled_readings.parquet",
            "training_table/*.parquet",
        ),
        (
            "export --predictions {data}/past_predictions.parquet --types L H --lowest 0.5",
            "export/*.csv",
        ),
        ("analyze --predictions {data}/past_predictions.parquet", "points/*.parquet"),
        (
            "drift --labelled {data}/labelled_readings.parquet --predictions {data}/past_predictions.parquet",
            "drift/*",
        ),
        (
            "ingest --uploads {data}/uploaded_files.parquet --kind scoring",
            "scoring_lines/route=accepted/*.parquet",
        ),
        (
            "serve --requests {data}/api_requests.parquet --releases {data}/model_releases.parquet",
            "*_responses/*.txt",
        ),
        ("stream-calls --data {data} --once", "scores/route=accepted/*.parquet"),
        ("monitor fleet-risk --data {data} --once", "figures/snapshots/0/*.parquet"),
    ],
)
def test_command_writes_output(run, tmp_path, line, written):
    assert run(line + " --output {out}") == 0
    assert list(tmp_path.glob(written))


def test_downstream_commands_use_published_model(run, capsys, monkeypatch):
    monkeypatch.setitem(CANDIDATES, "gradient_boosting", Logistic(max_iterations=2))
    readings_arg = "--readings {data}/scoring_readings.parquet"
    assert (
        run(
            "publish --labelled {data}/labelled_readings.parquet --work {out}/work --output {out} "
            + readings_arg
        )
        == 0
    )
    assert run("score --model {out}/models --output {out}/scored " + readings_arg) == 0
    assert (
        run("report --predictions {out}/scored/predictions --output {out}/report") == 0
    )
    assert "riskiest_type" in capsys.readouterr().out
    assert (
        run(
            "serve --model {out}/models --requests {data}/api_requests.parquet --output {out}/served"
        )
        == 0
    )
    assert (
        run("what-if --model {out}/models --output {out}/estimated " + readings_arg)
        == 0
    )
    assert (
        run("explain --model {out}/models --output {out}/explained " + readings_arg)
        == 1
    )
    assert "Only boosted trees can be explained" in capsys.readouterr().err


def test_missing_model_prints_error_instead_of_traceback(run, capsys):
    assert (
        run(
            "score --model {out} --readings {data}/scoring_readings.parquet --output {out}"
        )
        == 1
    )
    assert "No saved model found" in capsys.readouterr().err


def test_queries_are_listed_with_descriptions(run, capsys):
    assert run("queries") == 0
    assert "The observed failure rate of each machine type." in capsys.readouterr().out
