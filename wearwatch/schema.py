"""Column names and table schemas shared by every job."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = "id"
MACHINE_ID = "id_produto"
MACHINE_TYPE = "tipo"

AIR_TEMPERATURE = "temperatura_ar"
PROCESS_TEMPERATURE = "temperatura_processo"
HUMIDITY = "umidade_relativa"
SPEED = "velocidade_rotacional"
TORQUE = "torque"
TOOL_WEAR = "desgaste_da_ferramenta"
SENSORS = (AIR_TEMPERATURE, PROCESS_TEMPERATURE, HUMIDITY, SPEED, TORQUE, TOOL_WEAR)
READING_COLUMNS = (ID, MACHINE_ID, MACHINE_TYPE, *SENSORS)

TEMPERATURE_DIFF = "temp_diff"
POWER = "potencia_estimada"
THERMAL_RATIO = "eficiencia_termica"
HIGH_WEAR = "desgaste_alto"
STRESS = "stress_operacional"
TYPE_CODE = "tipo_encoded"
DERIVED_FEATURES = (TEMPERATURE_DIFF, POWER, THERMAL_RATIO, HIGH_WEAR, STRESS)
FEATURES = (*SENSORS, *DERIVED_FEATURES, TYPE_CODE)

FAILURE = "falha_maquina"
# Failure modes and their display names: tool wear, heat dissipation, power, overstrain, random.
MODE_NAMES = {
    "fdf": "Falha Desgaste Ferramenta",
    "fdc": "Falha Dissipacao Calor",
    "fp": "Falha Potencia",
    "fte": "Falha Tensao Excessiva",
    "fa": "Falha Aleatoria",
}
MODES = tuple(MODE_NAMES)
LABELS = (FAILURE, *MODES)

PREDICTED = "falha_predita"
PROBABILITY = "probabilidade_falha"
MODE_FLAGS = {mode: f"{mode}_predito" for mode in MODES}
SCORED_AT = "scored_at"

# Scoring service field names for the predicted class, risk level and recommendation.
SERVED_CLASS = "falha_prevista"
RISK_LEVEL = "nivel_risco"
RECOMMENDATION = "recomendacao"

# Added by every validation step: null for a valid row, otherwise the rejection reason.
REASON = "reason"


def csv_header(column: str) -> str:
    """Return the column's header in plant CSV files, e.g. ``FP (Falha Potencia)`` for ``fp``."""
    mode = column.removesuffix("_predito")
    if mode not in MODE_NAMES:
        return column
    return f"{mode.upper()} ({MODE_NAMES[mode]}){column.removeprefix(mode)}"


def _build_schema(*field_groups: tuple[DataType, tuple[str, ...]]) -> StructType:
    return StructType(
        [StructField(name, dtype) for dtype, names in field_groups for name in names]
    )


_READING_FIELDS = (
    (LongType(), (ID,)),
    (StringType(), (MACHINE_ID, MACHINE_TYPE, *SENSORS)),
)
_PREDICTION_FIELDS = (
    (IntegerType(), (PREDICTED,)),
    (DoubleType(), (PROBABILITY,)),
    (IntegerType(), tuple(MODE_FLAGS.values())),
)

READINGS_SCHEMA = _build_schema(*_READING_FIELDS)
LABELLED_SCHEMA = _build_schema(*_READING_FIELDS, (StringType(), LABELS))
PREDICTIONS_SCHEMA = _build_schema(*_READING_FIELDS, *_PREDICTION_FIELDS)
ARCHIVE_SCHEMA = _build_schema(
    *_READING_FIELDS, *_PREDICTION_FIELDS, (TimestampNTZType(), (SCORED_AT,))
)

TABLE_SCHEMAS = {
    "labelled_readings": LABELLED_SCHEMA,
    "scoring_readings": READINGS_SCHEMA,
    "past_predictions": ARCHIVE_SCHEMA,
    "holdout_scores": _build_schema(
        (LongType(), (ID,)),
        (StringType(), ("model_name", MACHINE_TYPE)),
        (IntegerType(), LABELS),
        *_PREDICTION_FIELDS,
    ),
    "api_requests": _build_schema(
        (LongType(), ("request_id",)),
        (TimestampNTZType(), ("received_at",)),
        (StringType(), ("endpoint", "body")),
    ),
    "uploaded_files": _build_schema(
        (LongType(), ("file_id",)),
        (TimestampNTZType(), ("uploaded_at",)),
        (StringType(), ("file_name", "file_kind", "csv_text")),
    ),
    "model_releases": _build_schema(
        (LongType(), ("model_version",)),
        (TimestampNTZType(), ("published_at",)),
        (ArrayType(DoubleType()), ("scaler_mean", "scaler_scale", "coefficients")),
        (DoubleType(), ("intercept",)),
    ),
}
