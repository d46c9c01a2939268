"""Validation rules for readings submitted to the scoring service."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.cleaning import parse_sensors
from wearwatch.runtime import filter_without_pushdown
from wearwatch.schema import (
    AIR_TEMPERATURE,
    HUMIDITY,
    PROCESS_TEMPERATURE,
    REASON,
    SPEED,
    TORQUE,
    MACHINE_TYPE,
    TOOL_WEAR,
)


@dataclass(frozen=True)
class ValidationRules:
    """Allowed machine types and an inclusive range for each sensor. Null values fail validation."""

    types: tuple[str, ...]
    limits: Mapping[str, tuple[float, float]]

    def broken_fields(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Return the comma-separated names of a parsed reading's invalid fields, or null if all are valid."""
        checks = {MACHINE_TYPE: get_column(MACHINE_TYPE).isin(*self.types)}
        checks |= {
            sensor: get_column(sensor).between(low, high)
            for sensor, (low, high) in self.limits.items()
        }
        invalid_fields = [
            F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
        ]
        return F.nullif(F.concat_ws(",", *invalid_fields), F.lit(""))


# The service's request schema. Temperatures in K, humidity in %, speed in rpm, torque in Nm, wear in minutes.
SERVICE_RULES = ValidationRules(
    types=("L", "M", "H"),
    limits={
        AIR_TEMPERATURE: (250, 320),
        PROCESS_TEMPERATURE: (250, 320),
        HUMIDITY: (0, 100),
        SPEED: (0, 5000),
        TORQUE: (0, 100),
        TOOL_WEAR: (0, 500),
    },
)
# The what-if form uses narrower ranges for four of the sensors.
WHAT_IF_RULES = ValidationRules(
    types=SERVICE_RULES.types,
    limits={
        **SERVICE_RULES.limits,
        HUMIDITY: (80, 100),
        SPEED: (1000, 3000),
        TORQUE: (3, 80),
        TOOL_WEAR: (0, 300),
    },
)


def with_raw_struct(readings: DataFrame) -> DataFrame:
    """Copy all columns into a ``raw`` struct, so ``raw.*`` restores the original values after in-place cleaning."""
    return readings.withColumn("raw", F.struct(*readings.columns))


def parse_and_validate(
    readings: DataFrame, rules: ValidationRules = SERVICE_RULES
) -> DataFrame:
    """Parse the sensor columns and list any invalid fields in ``reason``."""
    return parse_sensors(readings).withColumn(REASON, rules.broken_fields())


def validate_readings(
    readings: DataFrame, rules: ValidationRules = SERVICE_RULES
) -> DataFrame:
    """Return all readings with their original values, listing any invalid fields in ``reason``."""
    return parse_and_validate(with_raw_struct(readings), rules).select("raw.*", REASON)


def filter_valid_readings(
    readings: DataFrame, rules: ValidationRules = SERVICE_RULES
) -> DataFrame:
    """Return the readings that pass validation, with parsed sensor columns."""
    return filter_without_pushdown(
        parse_and_validate(readings, rules), F.isnull(REASON)
    ).drop(REASON)
