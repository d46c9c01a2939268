"""Validation and scoring for linear model releases, which are published to the scoring service as catalogue rows.

Scoring uses plain column arithmetic on the release's weights, so it needs no shuffle and no model object.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wearwatch.errors import ModelUnavailableError
from wearwatch.functions.numbers import is_finite
from wearwatch.functions.risk import predicted_class
from wearwatch.operators.features import FieldGetter, serving_feature_exprs
from wearwatch.operators.validation import (
    SERVICE_RULES,
    ValidationRules,
    with_raw_struct,
    parse_and_validate,
)
from wearwatch.runtime import broadcast_if_small
from wearwatch.schema import FEATURES, PREDICTED, PROBABILITY, REASON

VERSION = "model_version"
_ARRAY_COLUMNS = ("scaler_mean", "scaler_scale", "coefficients")
_WEIGHT_COLUMNS = (*_ARRAY_COLUMNS, "intercept")


def validate_releases(releases_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each release's first validation error, or null if it is loadable."""
    num_features = len(FEATURES)
    checks = {
        f"{name} is not {num_features} finite numbers": (F.size(name) == num_features)
        & F.forall(name, is_finite)
        for name in _ARRAY_COLUMNS
    }
    checks["scaler_scale is not positive"] = F.forall(
        "scaler_scale", lambda scale: scale > 0
    )
    checks["intercept is not finite"] = is_finite(F.col("intercept"))
    errors = [
        F.when(is_valid, None).otherwise(message)
        for message, is_valid in checks.items()
    ]
    return releases_df.withColumn(REASON, F.coalesce(*errors))


def filter_loadable_releases(releases_df: DataFrame) -> DataFrame:
    """Return the releases that pass validation and can be used for scoring."""
    return validate_releases(releases_df).filter(F.isnull(REASON)).drop(REASON)


def get_current_release(releases_df: DataFrame) -> Row:
    """Return the version and weights of the loadable release with the highest version."""
    release = (
        filter_loadable_releases(releases_df)
        .select(VERSION, *_WEIGHT_COLUMNS)
        .orderBy(F.desc(VERSION))
        .first()
    )
    if release is None:
        raise ModelUnavailableError(
            f"No model release is loadable: one needs a finite intercept and {len(FEATURES)} finite means, "
            "positive scales and coefficients."
        )
    return release


def _probability(get_weight: FieldGetter, values: Mapping[str, Column]) -> Column:
    mean, scale, coefficients = map(get_weight, _ARRAY_COLUMNS)
    terms = [
        coefficients[i] * (values[feature] - mean[i]) / scale[i]
        for i, feature in enumerate(FEATURES)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(get_weight("intercept")))))


def release_probability(
    release: Row, get_field: FieldGetter = F.col, constant_stress: bool = False
) -> Column:
    """Return the release's predicted failure probability for a reading with numeric sensor values."""
    return _probability(
        release.__getitem__, serving_feature_exprs(get_field, constant_stress)
    )


def score_parsed(
    parsed_df: DataFrame, release: Row, constant_stress: bool = False
) -> DataFrame:
    """Add the release version and predicted failure probability to readings with numeric sensor values."""
    version = F.lit(release[VERSION]).cast("bigint")
    return parsed_df.withColumns(
        {
            VERSION: version,
            PROBABILITY: release_probability(release, F.col, constant_stress),
        }
    )


def score_readings(
    readings_df: DataFrame,
    release: Row,
    rules: ValidationRules = SERVICE_RULES,
    constant_stress: bool = False,
) -> DataFrame:
    """Validate and score raw readings, adding the release version to every row.

    Valid readings get a predicted class and probability; invalid readings get a rejection ``reason``.
    """
    scored_df = score_parsed(
        parse_and_validate(with_raw_struct(readings_df), rules),
        release,
        constant_stress,
    )
    probability = F.when(F.isnull(REASON), F.col(PROBABILITY))
    return scored_df.select(
        "raw.*",
        VERSION,
        predicted_class(probability).alias(PREDICTED),
        probability.alias(PROBABILITY),
        REASON,
    )


def score_as_of(
    parsed_df: DataFrame, releases_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Score each reading with the highest loadable version published as of ``timestamp_col``, or null if none exists.

    The catalogue grows with the number of releases, not readings, so its version history is inlined as a CASE
    expression. This turns an as-of join into an equi-join on version.
    """
    loadable_df = filter_loadable_releases(releases_df)
    version = F.lit(None).cast("bigint")
    history = _get_effective_releases(loadable_df)
    if history:
        cases = [
            f"WHEN `{timestamp_col}` >= TIMESTAMP_NTZ '{row.published_at}' THEN {row[VERSION]}L"
            for row in history
        ]
        version = F.expr(f"CASE {' '.join(cases)} END")
    weights_df = broadcast_if_small(loadable_df.select(VERSION, *_WEIGHT_COLUMNS))
    joined_df = parsed_df.withColumn(VERSION, version).join(weights_df, VERSION, "left")
    return joined_df.withColumn(
        PROBABILITY, _probability(F.col, serving_feature_exprs())
    ).drop(*_WEIGHT_COLUMNS)


def _get_effective_releases(loadable_df: DataFrame) -> list[Row]:
    """Return the releases that took effect, latest first, skipping any published at or after a higher version."""
    effective_releases = []
    for release in sorted(
        loadable_df.select(VERSION, "published_at").collect(), reverse=True
    ):
        if (
            not effective_releases
            or release.published_at < effective_releases[-1].published_at
        ):
            effective_releases.append(release)
    return effective_releases
