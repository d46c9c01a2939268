"""Batch job that replays the scoring service's request log, scoring each request and writing JSON responses.

Each request stays a single row from body to response, with its items and their ``probabilities`` held as arrays.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wearwatch.functions import risk
from wearwatch.functions.records import make_struct
from wearwatch.models.releases import VERSION, get_current_release, release_probability
from wearwatch.models.trained import TrainedModel
from wearwatch.operators.validation import SERVICE_RULES, ValidationRules
from wearwatch.runtime import stored, run_concurrently
from wearwatch.schema import (
    RECOMMENDATION,
    PREDICTED,
    PROBABILITY,
    REASON,
    RISK_LEVEL,
    SERVED_CLASS,
)
from wearwatch.sources import calls
from wearwatch.sources.calls import REQUEST_ID
from wearwatch.sources.tables import RoutedFrames, write_routed, write_table

_LEVEL_COUNT_COLUMNS = dict(zip(risk.LEVELS, ("n_baixo", "n_medio", "n_alto")))
_OUTCOME_COLUMNS = ("total_failures_predicted", "failure_rate", "average_probability")
_SUMMARY_COLUMNS = ("total_machines", *_OUTCOME_COLUMNS, *_LEVEL_COUNT_COLUMNS.values())


def _judged(requests: DataFrame, rules: ValidationRules = SERVICE_RULES) -> DataFrame:
    return calls.validate_requests(calls.deduplicate_requests(requests), rules)


def _body_if_rejected() -> Column:
    return F.when(F.isnotnull(REASON), F.col("body"))


def validate_calls(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write and return each request's validation result. Invalid bodies go to the ``verdicts`` quarantine."""
    validated_df = (
        _judged(requests).drop("items").withColumn("body", _body_if_rejected())
    )
    valid_df, rejected_df = write_routed(validated_df, output_dir, "verdicts")
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        REQUEST_ID, "verdict", "item_count", "bad_items", "first_bad_item", "bad_fields"
    )


def answer(probability: Column) -> dict[str, Column]:
    """Build the response columns for a probability: predicted class, probability, risk level and recommendation."""
    return {
        SERVED_CLASS: risk.predicted_class(probability),
        PROBABILITY: probability,
        RISK_LEVEL: risk.risk_level(probability),
        RECOMMENDATION: risk.maintenance_advice(probability),
    }


def _timestamp() -> Column:
    return F.replace(F.col("received_at").cast("string"), F.lit(" "), F.lit("T"))


def _with_summary(scored_df: DataFrame) -> DataFrame:
    """Add ``status`` and the summary columns. Empty requests are not errors and count 0; rejected ones get nulls."""
    status = (
        F.when(F.isnull(REASON), "ok")
        .when(F.col(REASON) == "empty", "empty")
        .otherwise("rejected")
    )
    probabilities = F.when(status == "ok", F.col("probabilities")).when(
        status == "empty", F.array()
    )

    def count_where(predicate: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter("probabilities", predicate)).cast("bigint")

    def count_at_level(level: str) -> Column:
        return count_where(lambda probability: risk.risk_level(probability) == level)

    totals = {
        "total_machines": F.array_size("probabilities").cast("bigint"),
        "total_failures_predicted": count_where(
            lambda probability: risk.predicted_class(probability) == 1
        ),
        **{name: count_at_level(level) for level, name in _LEVEL_COUNT_COLUMNS.items()},
    }
    probability_sum = F.aggregate(
        "probabilities", F.lit(0.0), lambda total, probability: total + probability
    )
    means = {
        "failure_rate": F.try_divide("total_failures_predicted", "total_machines"),
        "average_probability": F.try_divide(probability_sum, "total_machines"),
    }
    return (
        scored_df.withColumns({"status": status, "probabilities": probabilities})
        .withColumns(totals)
        .withColumns(means)
    )


def _response_json(model_column: str) -> Column:
    """Build the JSON response for a summarized request, identifying the model by ``model_column``."""

    def build_prediction(probability: Column, machine_id: Column) -> dict[str, Column]:
        return {
            "machine_id": machine_id,
            **answer(probability),
            "timestamp": F.col("timestamp"),
        }

    summary = F.struct(
        *_OUTCOME_COLUMNS,
        F.col("n_alto").alias("high_risk_machines"),
        make_struct(
            **{level: F.col(name) for level, name in _LEVEL_COUNT_COLUMNS.items()}
        ).alias("risk_distribution"),
    )
    predictions = F.transform(
        "probabilities",
        lambda p, i: make_struct(**build_prediction(p, calls.batch_machine_id(i + 1))),
    )
    common_fields = {REQUEST_ID: F.col(REQUEST_ID), model_column: F.col(model_column)}
    single = make_struct(
        **common_fields,
        **build_prediction(F.get("probabilities", 0), F.lit(None).cast("string")),
    )
    batch = make_struct(
        **common_fields,
        total_machines=F.col("total_machines"),
        predictions=predictions,
        summary=summary,
    )
    is_batch = F.col("endpoint") == calls.BATCH_ENDPOINT
    response = F.when(is_batch, F.to_json(batch)).otherwise(
        F.to_json(single, {"ignoreNullFields": "false"})
    )
    return F.when(F.col("status") == "ok", response)


def _write_responses(
    scored_df: DataFrame, model_column: str, output_dir: str, prefix: str
) -> DataFrame:
    """Summarize scored requests, write responses as JSON Lines, and quarantine rejected requests with a reason."""
    summary_df = _with_summary(scored_df).withColumns(
        {"timestamp": _timestamp(), "body": _body_if_rejected()}
    )
    # Responses make up most of the data. A separate column compresses well and can be pruned by other readers.
    result_df = stored(
        summary_df.withColumn("response", _response_json(model_column)), "answered"
    )
    responses_df = result_df.select("response").dropna()
    quarantine_df = result_df.filter("status = 'rejected'").select(
        REQUEST_ID, "received_at", "endpoint", "body", REASON
    )
    run_concurrently(
        lambda: responses_df.write.mode("overwrite").text(
            f"{output_dir}/{prefix}responses"
        ),
        lambda: write_table(quarantine_df, output_dir, f"{prefix}quarantine"),
    )
    return result_df


def _score_with_release(requests: DataFrame, endpoint: str, release: Row) -> DataFrame:
    probabilities = F.transform(
        "items", lambda item: release_probability(release, item.getField)
    )
    scores = {
        VERSION: F.lit(release[VERSION]).cast("bigint"),
        "probabilities": F.when(F.isnull(REASON), probabilities),
    }
    return (
        _judged(requests.filter(F.col("endpoint") == endpoint))
        .withColumns(scores)
        .drop("items")
    )


def serve_single_calls(
    requests: DataFrame, releases: DataFrame, output_dir: str
) -> DataFrame:
    """Respond to each single-machine request with class, probability, risk level and recommendation, or reject it."""
    scored_df = _score_with_release(
        requests, calls.SINGLE_ENDPOINT, get_current_release(releases)
    )
    output_columns = {
        VERSION: F.when(F.isnull(REASON), F.col(VERSION)),
        **answer(F.get("probabilities", 0)),
    }
    return (
        _write_responses(scored_df, VERSION, output_dir, "single_")
        .withColumns(output_columns)
        .select(REQUEST_ID, "status", *output_columns)
    )


def serve_batch_calls(
    requests: DataFrame, releases: DataFrame, output_dir: str
) -> DataFrame:
    """Respond to each batch request with its predictions, in item order, and a summary.

    A single invalid item rejects the whole request. An ``empty`` request is not an error, but gets no response.
    """
    scored_df = _score_with_release(
        requests, calls.BATCH_ENDPOINT, get_current_release(releases)
    )
    return _write_responses(scored_df, VERSION, output_dir, "batch_").select(
        REQUEST_ID, "status", *_SUMMARY_COLUMNS, "response"
    )


def serve_with_model(
    requests: DataFrame, model: TrainedModel, output_dir: str
) -> RoutedFrames:
    """Score every item of the valid requests with a trained model and write the ``answers`` table.

    The model includes its fitted preprocessing, so a reading gets the same score here as in batch
    scoring. Invalid requests and machine types not seen in training are quarantined.
    """
    scored_df = model.score(
        calls.explode_validated_items(_judged(requests), whole_calls=True)
    ).drop(PREDICTED)
    predictions_df = scored_df.withColumns(
        {**answer(F.col(PROBABILITY)), "timestamp": _timestamp()}
    )
    return write_routed(predictions_df, output_dir, "answers")


def serve_requests_with_model(
    requests: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score all requests with a saved model, write ``responses`` and ``quarantine``, and return request summaries.

    Items are scored as in :func:`serve_with_model`, but an unseen machine type rejects the whole request. MLlib
    scores individual rows, so items are exploded and then aggregated back to one row per request.
    """
    model = TrainedModel.load(requests.sparkSession, model_dir)
    rules = replace(
        SERVICE_RULES, types=model.preparation.known_types(SERVICE_RULES.types)
    )
    scored_df = (
        model.score(
            calls.explode_validated_items(_judged(requests, rules), whole_calls=True)
        )
        .groupBy(REQUEST_ID, "received_at", "endpoint")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_no", PROBABILITY)))[
                PROBABILITY
            ].alias("probabilities"),
            F.min(REASON).alias(REASON),
            F.max("body").alias("body"),
        )
        .withColumn("model_id", F.lit(model.manifest["model_id"]))
    )
    return _write_responses(scored_df, "model_id", output_dir, "").select(
        REQUEST_ID, "endpoint", "status", *_SUMMARY_COLUMNS, "response"
    )
