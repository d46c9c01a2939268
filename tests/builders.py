"""Test data builders. All readings, API requests and uploaded files are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wearwatch.schema import (
    AIR_TEMPERATURE,
    HUMIDITY,
    LABELS,
    MODE_FLAGS,
    PROCESS_TEMPERATURE,
    SPEED,
    TABLE_SCHEMAS,
    TORQUE,
    TOOL_WEAR,
)

BASE_TIMESTAMP = datetime(2026, 3, 1, 12)
DEFAULT_SENSOR_VALUES = {
    AIR_TEMPERATURE: 299.0,
    PROCESS_TEMPERATURE: 309.5,
    HUMIDITY: 88.0,
    SPEED: 1500.0,
    TORQUE: 40.0,
    TOOL_WEAR: 100.0,
}


def make_reading(reading_id, **overrides):
    sensors = {sensor: str(value) for sensor, value in DEFAULT_SENSOR_VALUES.items()}
    return {"id": reading_id, "id_produto": "L1", "tipo": "L", **sensors, **overrides}


def labelled(reading_id, **overrides):
    return make_reading(reading_id, **{**dict.fromkeys(LABELS, "0"), **overrides})


def prediction(reading_id, probability, day=0, **overrides):
    scores = {
        "falha_predita": int(probability is not None and probability > 0.5),
        "probabilidade_falha": probability,
        **dict.fromkeys(MODE_FLAGS.values(), 0),
        "scored_at": BASE_TIMESTAMP + timedelta(days=day),
    }
    return make_reading(reading_id, **{**scores, **overrides})


def item(**overrides):
    return {"tipo": "L", **DEFAULT_SENSOR_VALUES, **overrides}


def call(request_id, body, endpoint="/predict", day=0):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "request_id": request_id,
        "received_at": BASE_TIMESTAMP + timedelta(days=day),
        "endpoint": endpoint,
        "body": text,
    }


def make_batch_request(request_id, items, day=0):
    return call(request_id, {"machines": items}, "/predict/batch", day)


def make_upload(file_id, kind, text, day=0):
    uploaded_at = BASE_TIMESTAMP + timedelta(days=day)
    return {
        "file_id": file_id,
        "uploaded_at": uploaded_at,
        "file_name": "a.csv",
        "file_kind": kind,
        "csv_text": text,
    }


def make_release(version, day=-30, **overrides):
    """Build a valid model release. Failure probability rises only with tool wear (0.5 at 200 minutes in version 1)."""
    model_params = {
        "scaler_mean": [0.0] * 5 + [200.0] + [0.0] * 6,
        "scaler_scale": [50.0] * 12,
        "coefficients": [0.0] * 5 + [1.0] + [0.0] * 6,
        "intercept": (version - 1) / 10,
    }
    return {
        "model_version": version,
        "published_at": BASE_TIMESTAMP + timedelta(days=day),
        **model_params,
        **overrides,
    }


def make_training_rows(count, seed=7):
    """Generate labelled readings with tool wear and overheating failures, plus slight noise in the overall label."""
    rng = random.Random(seed)
    rows = []
    for reading_id in range(count):
        values = {
            sensor: round(value * rng.uniform(0.98, 1.02), 1)
            for sensor, value in DEFAULT_SENSOR_VALUES.items()
        }
        values[TOOL_WEAR] = float(rng.randrange(250))
        is_worn = values[TOOL_WEAR] > 220
        is_overheated = values[PROCESS_TEMPERATURE] > 315
        labels = {
            "falha_maquina": is_worn or is_overheated or rng.random() < 0.02,
            "fdf": is_worn,
            "fdc": is_overheated,
        }
        cells = {name: str(value) for name, value in (values | labels).items()}
        rows.append(labelled(reading_id, tipo=rng.choice("LLMH"), **cells))
    return rows


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from rows using the schema of a standard table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_parquet_file(data_dir, table_name, rows):
    """Append rows to a standard table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet")


def write_tables(data_dir, **tables):
    for table_name, rows in tables.items():
        append_parquet_file(data_dir, table_name, rows)
    return str(data_dir)


def collect_column(df, column, order_by="id"):
    """Collect one DataFrame column as a list, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]
