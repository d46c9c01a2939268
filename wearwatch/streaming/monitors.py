"""Live metrics over the predictions stream.

Each monitor is a streaming aggregation, so hot machine and date keys are partially aggregated before the shuffle.
Only the rows updated by a micro-batch are upserted into the ``figures`` table in the output directory. No
watermark is set, because late data must be counted however late it arrives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearwatch.functions.numbers import is_finite
from wearwatch.functions.records import make_struct
from wearwatch.functions.risk import HIGH_RISK, risk_band
from wearwatch.operators.reports import (
    high_risk_count,
    score_date,
    nullify_non_finite_probability,
)
from wearwatch.schema import ID, MACHINE_ID, PROBABILITY, SCORED_AT, MACHINE_TYPE
from wearwatch.sources.keyed_table import KeyedTable
from wearwatch.streaming.runner import DEFAULT_INTERVAL, deduplicate_stream, start

FLEET_KEYS = ("scope",)
DAILY_KEYS = ("score_date",)
MACHINE_KEYS = (MACHINE_ID,)


def get_metrics_table(
    spark: SparkSession, output_dir: str, keys: Sequence[str]
) -> KeyedTable:
    """Return the metrics table that a monitor upserts into."""
    return KeyedTable(spark, f"{output_dir}/figures", keys)


def _start_upsert_stream(
    metrics_df: DataFrame, keys: Sequence[str], output_dir: str, interval: str | None
) -> StreamingQuery:
    table = get_metrics_table(metrics_df.sparkSession, output_dir, keys)
    writer = metrics_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(metrics_df.sparkSession, writer, output_dir, interval)


def monitor_fleet_risk(
    predictions: DataFrame, output_dir: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Publish the running row count, active alerts and mean risk."""
    metrics_df = nullify_non_finite_probability(predictions).agg(
        F.lit("fleet").alias("scope"),
        F.count("*").alias("total_rows"),
        high_risk_count().alias("active_alerts"),
        F.avg(PROBABILITY).alias("mean_risk"),
    )
    return _start_upsert_stream(metrics_df, FLEET_KEYS, output_dir, interval)


def monitor_daily_service(
    predictions: DataFrame, output_dir: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain exact daily counts of distinct predictions, machines and alerts.

    Each row is exploded into two events: one for the prediction and one for the machine seen on that date.
    This allows a single deduplication to produce both distinct counts.
    """
    null_col = F.lit(None)
    prediction_event = make_struct(
        id=F.col(ID),
        scored_at=F.col(SCORED_AT),
        machine=null_col,
        is_alert=F.col(PROBABILITY) > HIGH_RISK,
    )
    machine_event = make_struct(
        id=null_col, scored_at=null_col, machine=F.col(MACHINE_ID), is_alert=null_col
    )
    events_df = nullify_non_finite_probability(predictions).select(
        score_date(), F.inline(F.array(prediction_event, machine_event))
    )
    metrics_df = (
        deduplicate_stream(events_df, ["score_date", ID, SCORED_AT, "machine"])
        .groupBy("score_date")
        .agg(
            F.count(ID).alias("predictions"),
            F.count("machine").alias("machines"),
            F.count_if("is_alert").alias("alerts"),
        )
    )
    return _start_upsert_stream(metrics_df, DAILY_KEYS, output_dir, interval)


def monitor_machine_risk(
    predictions: DataFrame, output_dir: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain the latest prediction and its risk band for each machine."""
    latest_df = (
        predictions.filter(F.isnotnull(MACHINE_ID) & is_finite(F.col(PROBABILITY)))
        .groupBy(MACHINE_ID)
        .agg(F.max(F.struct(SCORED_AT, ID, MACHINE_TYPE, PROBABILITY)).alias("latest"))
        .select(
            MACHINE_ID,
            *[
                f"latest.{column}"
                for column in (ID, MACHINE_TYPE, SCORED_AT, PROBABILITY)
            ],
        )
    )
    return _start_upsert_stream(
        latest_df.withColumn("risk_band", risk_band(F.col(PROBABILITY))),
        MACHINE_KEYS,
        output_dir,
        interval,
    )
