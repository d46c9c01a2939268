"""Command-line interface with one subcommand per job."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wearwatch.errors import WearwatchError
from wearwatch.jobs import (
    advising,
    ingestion,
    preparation,
    publishing,
    reporting,
    retraining,
    scoring,
    serving,
    study,
    training,
)
from wearwatch.models.classifiers import CANDIDATES, Forest, bounded_candidates
from wearwatch.models.trained import TrainedModel
from wearwatch.operators.costs import Costs
from wearwatch.operators.drift import daily_drift
from wearwatch.plans.catalog import named_queries
from wearwatch.schema import (
    ARCHIVE_SCHEMA,
    LABELLED_SCHEMA,
    READINGS_SCHEMA,
    TABLE_SCHEMAS,
)
from wearwatch.session import build_session
from wearwatch.sources.csv_files import InputSpec, read_source
from wearwatch.sources.tables import load_table, stream_table, table_path, write_table
from wearwatch.sources.uploads import UPLOAD_SCHEMAS, UploadSource
from wearwatch.streaming import monitors
from wearwatch.streaming import scoring as live_scoring
from wearwatch.streaming.runner import DEFAULT_INTERVAL

Options = argparse.Namespace

_PATH_HELP = {
    "labelled": "labelled readings, as Parquet or as CSV with header",
    "readings": "new readings, as Parquet or as CSV with header",
    "predictions": "predictions, as Parquet or as CSV with header",
    "uploads": "a folder of CSV files, or a .parquet table with one file per row",
    "requests": "the service's call log, as Parquet",
    "releases": "the catalogue of model releases, as Parquet",
    "model": "the folder of a saved model",
    "data": "the folder of the standard tables",
    "work": "the folder that keeps the model and predictions between runs",
    "output": "the folder that receives the job's results",
}
_CSV_INPUTS = {"labelled", "readings", "predictions"}
_MONITORS = {
    "fleet-risk": monitors.monitor_fleet_risk,
    "daily-stats": monitors.monitor_daily_service,
    "machine-risk": monitors.monitor_machine_risk,
}


def _resolve_uploads(spark: SparkSession, path: str) -> UploadSource:
    return (
        read_source(spark, path, TABLE_SCHEMAS["uploaded_files"])
        if path.endswith(".parquet")
        else path
    )


def _build_recipe(options: Options) -> training.Recipe:
    return training.Recipe(bounded_candidates(options.max_fit_rows))


def _prepare(spark: SparkSession, options: Options) -> None:
    """Turn labelled readings into the table that models train on."""
    training_df = preparation.prepare_for_training(
        spark, options.labelled, options.output
    )
    write_table(training_df, options.output, "training_table")


def _train(spark: SparkSession, options: Options) -> None:
    """Choose and tune a failure classifier, score new readings and save everything."""
    model, _ = training.train_and_score(
        spark,
        options.labelled,
        options.readings,
        options.output,
        _build_recipe(options),
    )
    print(json.dumps(model.manifest, indent=2))


def _study(spark: SparkSession, options: Options) -> None:
    """Profile the data, compare classifiers, and predict failures with their modes."""
    study.run_study(
        spark,
        options.labelled,
        options.readings,
        options.output,
        _build_recipe(options),
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the model and its predictions, training first only if either is missing."""
    result = publishing.publish_if_missing(
        spark,
        options.labelled,
        options.readings,
        options.work,
        options.output,
        options.family,
        options.max_fit_rows,
    )
    print(
        "Trained and published." if result.trained else "Published the existing model."
    )


def _score(spark: SparkSession, options: Options) -> None:
    """Score readings with a saved model."""
    model = TrainedModel.load(spark, options.model)
    training.write_predictions(
        model.score(read_source(spark, options.readings, READINGS_SCHEMA)),
        options.output,
    )


def _retrain(spark: SparkSession, options: Options) -> None:
    """Train again with uploaded labels, and replace the saved model if the new one is better."""
    uploads = _resolve_uploads(spark, options.uploads)
    comparison_df = retraining.retrain_and_promote(
        spark, options.labelled, uploads, options.model, options.output
    )
    comparison_df.select("incumbent_auc", "challenger_auc", "promoted").limit(1).show()


def _explain(spark: SparkSession, options: Options) -> None:
    """Say how much each feature adds to a saved boosted model's score of each reading."""
    explanations_df = advising.explain_readings(
        spark, options.readings, options.model, options.output
    )
    write_table(explanations_df, options.output, "explanations")


def _what_if(spark: SparkSession, options: Options) -> None:
    """Give a saved model's quick estimate for readings as entered, with operating stress taken as neutral."""
    write_table(
        advising.estimate_what_if(spark, options.readings, options.model),
        options.output,
        "estimates",
    )


def _drift(spark: SparkSession, options: Options) -> None:
    """Compare each day's scored sensor values with those of the training data."""
    labelled_df = read_source(spark, options.labelled, LABELLED_SCHEMA)
    write_table(
        daily_drift(
            labelled_df, read_source(spark, options.predictions, ARCHIVE_SCHEMA)
        ),
        options.output,
        "drift",
    )


def _report(spark: SparkSession, options: Options) -> None:
    """Write the results report and the maintenance work lists."""
    predictions_df = read_source(spark, options.predictions, ARCHIVE_SCHEMA)
    costs = Costs(options.failure_cost, options.prevention_cost, options.efficacy)
    sections = reporting.write_results_report(
        spark, predictions_df, options.output, costs
    )
    reporting.write_work_lists(predictions_df, options.output)
    for name, section_df in sections.items():
        print(name)
        section_df.show(truncate=40)


def _export(spark: SparkSession, options: Options) -> None:
    """Export the predictions of some machine types and a probability range as CSV."""
    predictions_df = read_source(spark, options.predictions, ARCHIVE_SCHEMA)
    reporting.export_predictions(
        predictions_df, options.output, options.types, options.lowest, options.highest
    )


def _analyze(spark: SparkSession, options: Options) -> None:
    """Export a selection of predictions together with its scatter points and box plots."""
    filters = options.types, options.lowest, options.highest
    reporting.analyze_selection(
        spark, options.predictions, options.output, *filters
    ).show()


def _ingest(spark: SparkSession, options: Options) -> None:
    """Load uploaded CSV files into a table, quarantining bad lines."""
    result = ingestion.ingest_uploads(
        spark, _resolve_uploads(spark, options.uploads), options.kind, options.output
    )
    print(
        f"{result.accepted.count()} lines accepted, {result.quarantine.count()} quarantined."
    )


def _merge(spark: SparkSession, options: Options) -> None:
    """Upsert uploaded labelled readings into a stored copy of the training table."""
    ingestion.merge_uploads(
        spark,
        options.labelled,
        _resolve_uploads(spark, options.uploads),
        options.output,
    )


def _score_uploads(spark: SparkSession, options: Options) -> None:
    """Score uploaded CSV files that are not yet scored, with the current release."""
    releases_df = read_source(spark, options.releases, TABLE_SCHEMAS["model_releases"])
    scoring.score_uploads(
        spark, _resolve_uploads(spark, options.uploads), releases_df, options.output
    )


def _serve(spark: SparkSession, options: Options) -> None:
    """Answer the single and batch calls of a call log with a saved model or the current release."""
    requests_df = read_source(spark, options.requests, TABLE_SCHEMAS["api_requests"])
    if options.model:
        serving.serve_requests_with_model(requests_df, options.model, options.output)
        return
    releases_df = read_source(spark, options.releases, TABLE_SCHEMAS["model_releases"])
    serving.serve_single_calls(requests_df, releases_df, options.output)
    serving.serve_batch_calls(requests_df, releases_df, options.output)


def _stream_readings(spark: SparkSession, options: Options) -> None:
    """Score readings as they arrive, always with the model saved last."""
    readings_df = stream_table(spark, options.data, "scoring_readings")
    query = live_scoring.score_readings_with_reload(
        readings_df, options.model, options.output, options.interval
    )
    query.awaitTermination()


def _stream_calls(spark: SparkSession, options: Options) -> None:
    """Score service calls as they arrive."""
    requests_df = stream_table(spark, options.data, "api_requests")
    if options.reload:
        releases_path = table_path(spark, options.data, "model_releases")
        query = live_scoring.score_requests_with_reload(
            requests_df, releases_path, options.output, options.interval
        )
    else:
        releases_df = load_table(spark, options.data, "model_releases")
        query = live_scoring.score_requests(
            requests_df, releases_df, options.output, options.interval
        )
    query.awaitTermination()


def _monitor(spark: SparkSession, options: Options) -> None:
    """Keep live figures over the stream of predictions."""
    predictions_df = stream_table(spark, options.data, "past_predictions")
    _MONITORS[options.figures](
        predictions_df, options.output, options.interval
    ).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query, and show its first rows or store all of them."""
    result_df = named_queries()[options.name](spark, options.data)
    if options.output:
        write_table(result_df, options.output, options.name)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearwatch", description="Predictive maintenance on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}",
                required=True,
                metavar="PATH",
                help=_PATH_HELP[path_arg],
            )
        if _CSV_INPUTS.intersection(path_args):
            subparser.add_argument(
                "--multiline",
                action="store_true",
                help="let quoted CSV cells hold line breaks",
            )
        return subparser

    def add_training_command(
        name: str, handler: Callable[[SparkSession, Options], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name, handler, "labelled", "readings", *path_args, "output"
        )
        subparser.add_argument(
            "--max-fit-rows",
            type=int,
            default=Forest.max_fit_rows,
            help="the most rows that a forest learns from",
        )
        return subparser

    def add_streaming_command(
        name: str, handler: Callable[[SparkSession, Options], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, "data", *path_args, "output")
        subparser.add_argument(
            "--interval",
            default=DEFAULT_INTERVAL,
            help="how often to look for new data",
        )
        subparser.add_argument(
            "--once",
            dest="interval",
            action="store_const",
            const=None,
            help="work off what is there and stop",
        )
        return subparser

    add_command("prepare", _prepare, "labelled", "output")
    add_training_command("train", _train)
    add_training_command("study", _study)
    add_training_command("publish", _publish, "work").add_argument(
        "--family", choices=CANDIDATES, default="gradient_boosting"
    )
    add_command("score", _score, "model", "readings", "output")
    add_command("retrain", _retrain, "labelled", "uploads", "model", "output")
    add_command("explain", _explain, "model", "readings", "output")
    add_command("what-if", _what_if, "model", "readings", "output")
    add_command("drift", _drift, "labelled", "predictions", "output")

    report_parser = add_command("report", _report, "predictions", "output")
    report_parser.add_argument("--failure-cost", type=int, default=Costs.failure)
    report_parser.add_argument("--prevention-cost", type=int, default=Costs.prevention)
    report_parser.add_argument("--efficacy", type=float, default=Costs.efficacy)
    for name, handler in {"export": _export, "analyze": _analyze}.items():
        filter_parser = add_command(name, handler, "predictions", "output")
        filter_parser.add_argument(
            "--types", nargs="+", help="machine types; all by default"
        )
        filter_parser.add_argument("--lowest", type=float, default=0.0)
        filter_parser.add_argument("--highest", type=float, default=1.0)

    add_command("ingest", _ingest, "uploads", "output").add_argument(
        "--kind", choices=UPLOAD_SCHEMAS, required=True
    )
    add_command("merge", _merge, "labelled", "uploads", "output")
    add_command("score-uploads", _score_uploads, "uploads", "releases", "output")
    model_source_group = add_command(
        "serve", _serve, "requests", "output"
    ).add_mutually_exclusive_group(required=True)
    for path_arg in ("model", "releases"):
        model_source_group.add_argument(
            f"--{path_arg}", metavar="PATH", help=_PATH_HELP[path_arg]
        )

    add_streaming_command("stream-readings", _stream_readings, "model")
    calls_parser = add_streaming_command("stream-calls", _stream_calls)
    calls_parser.add_argument(
        "--reload",
        action="store_true",
        help="follow new releases, and judge each call as a whole",
    )
    add_streaming_command("monitor", _monitor).add_argument(
        "figures", choices=_MONITORS
    )

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="NAME",
        help="see the command 'queries'",
    )
    query_parser.add_argument("--output", metavar="PATH", help=_PATH_HELP["output"])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in named_queries().items():
            print(f"{name:34}{query.__doc__}")
        return 0
    for name in _CSV_INPUTS.intersection(vars(options)):
        setattr(
            options,
            name,
            InputSpec(
                getattr(options, name),
                options.multiline,
                f"{options.output}/unreadable/{name}",
            ),
        )
    try:
        options.run(spark or build_session(f"wearwatch {options.command}"), options)
    except WearwatchError as error:
        print(f"wearwatch: {error}", file=sys.stderr)
        return 1
    return 0
