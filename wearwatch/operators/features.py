"""Feature engineering from a reading's sensor values and machine type."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch import schema
from wearwatch.operators.imputation import SensorSummary
from wearwatch.operators.ordering import with_row_number
from wearwatch.operators.scaling import Scale, Scaler
from wearwatch.schema import (
    AIR_TEMPERATURE,
    PROCESS_TEMPERATURE,
    SPEED,
    TORQUE,
    MACHINE_TYPE,
    TYPE_CODE,
    TOOL_WEAR,
)

# Resolves a reading's field by name, whether it is a top-level column or a struct field.
FieldGetter = Callable[[str], Column]

STRESS_INPUTS = (PROCESS_TEMPERATURE, SPEED, TORQUE, TOOL_WEAR)

# The scoring service's fixed constants: high-wear threshold, full-scale stress inputs and type codes.
SERVICE_WEAR_THRESHOLD = 155.0
SERVICE_FULL_SCALE = {
    PROCESS_TEMPERATURE: 313.8,
    SPEED: 2886.0,
    TORQUE: 76.6,
    TOOL_WEAR: 253.0,
}
SERVICE_TYPE_CODES = {"L": 0, "M": 1, "H": 2}
NEUTRAL_STRESS = 0.5


def fit_stress_scaler(
    summaries: Mapping[str, SensorSummary], method: str = "zscore"
) -> Scaler:
    """Fit a ``zscore`` or ``minmax`` scaler for the stress inputs."""
    inputs = {name: summaries[name] for name in STRESS_INPUTS}
    if method == "zscore":
        return {
            name: Scale.standard(s.mean, s.deviation, s.least, s.greatest)
            for name, s in inputs.items()
        }
    if method == "minmax":
        return {name: Scale.between(s.least, s.greatest) for name, s in inputs.items()}
    raise ValueError(f"Unknown stress method {method!r}; choose zscore or minmax.")


def stress_index(scaler: Scaler, get_field: FieldGetter = F.col) -> Column:
    """Return the mean of the scaled stress inputs, or null if any input is null."""
    return reduce(
        add, [scale.of(get_field(sensor)) for sensor, scale in scaler.items()]
    ) / len(scaler)


def _derived_feature_exprs(
    get_field: FieldGetter, wear_threshold: float | None, stress: Column
) -> dict[str, Column]:
    return {
        schema.TEMPERATURE_DIFF: get_field(PROCESS_TEMPERATURE)
        - get_field(AIR_TEMPERATURE),
        schema.POWER: get_field(TORQUE) * get_field(SPEED),
        schema.THERMAL_RATIO: F.try_divide(
            get_field(PROCESS_TEMPERATURE), get_field(AIR_TEMPERATURE)
        ),
        schema.HIGH_WEAR: F.when(
            get_field(TOOL_WEAR) > F.lit(wear_threshold), 1
        ).otherwise(0),
        schema.STRESS: stress,
    }


def derive_features(
    imputed_df: DataFrame, wear_threshold: float | None, stress: Column
) -> DataFrame:
    """Add temperature difference, power, thermal ratio, high-wear flag and stress to numeric readings."""
    return imputed_df.withColumns(_derived_feature_exprs(F.col, wear_threshold, stress))


def serving_feature_exprs(
    get_field: FieldGetter = F.col, constant_stress: bool = False
) -> dict[str, Column]:
    """Return the twelve serving feature expressions by name. They depend only on a single parsed reading.

    With ``constant_stress``, stress is fixed at 0.5, as in a quick what-if estimate.
    """
    scaler = {
        sensor: Scale(0.0, max_value)
        for sensor, max_value in SERVICE_FULL_SCALE.items()
    }
    stress = (
        F.lit(NEUTRAL_STRESS) if constant_stress else stress_index(scaler, get_field)
    )
    type_code_map = F.map_from_arrays(
        F.lit(list(SERVICE_TYPE_CODES)), F.lit(list(SERVICE_TYPE_CODES.values()))
    )
    return {
        **{sensor: get_field(sensor) for sensor in schema.SENSORS},
        **_derived_feature_exprs(get_field, SERVICE_WEAR_THRESHOLD, stress),
        TYPE_CODE: F.try_element_at(type_code_map, get_field(MACHINE_TYPE)),
    }


def serving_features(parsed_df: DataFrame, constant_stress: bool = False) -> DataFrame:
    """Add the :func:`serving_feature_exprs` columns to a batch or streaming DataFrame of parsed readings."""
    return parsed_df.withColumns(serving_feature_exprs(F.col, constant_stress))


def with_type_codes(types: DataFrame) -> DataFrame:
    """Assign zero-based ordinal codes to distinct machine types in code-point order."""
    numbered_df = with_row_number(types, [], [MACHINE_TYPE], TYPE_CODE)
    return numbered_df.withColumn(TYPE_CODE, (F.col(TYPE_CODE) - 1).cast("int"))


def fit_type_codes(readings: DataFrame) -> DataFrame:
    """Build a lookup table mapping each distinct non-null machine type to its code."""
    return with_type_codes(
        readings.select(MACHINE_TYPE).filter(F.isnotnull(MACHINE_TYPE)).distinct()
    )


def type_status() -> Column:
    """Classify a reading's type as ``known``, ``unseen`` or ``missing`` after joining to the type codes."""
    return (
        F.when(F.isnull(MACHINE_TYPE), "missing")
        .when(F.isnull(TYPE_CODE), "unseen")
        .otherwise("known")
    )


def type_rejection_reason() -> Column:
    """Return the rejection reason for a reading joined to the type codes, or null if its type is known."""
    return F.when(F.isnull(TYPE_CODE), F.concat(type_status(), F.lit(" machine type")))
