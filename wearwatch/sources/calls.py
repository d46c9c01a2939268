"""Parse JSON bodies from the scoring service's request log into typed items and validate each request.

Validation is stateless and per row, so the same code works for batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.numbers import parse_number
from wearwatch.functions.records import make_struct
from wearwatch.operators.validation import SERVICE_RULES, ValidationRules
from wearwatch.schema import REASON, SENSORS, MACHINE_TYPE
from wearwatch.sources import strict_json

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
REQUEST_ID = "request_id"
_ITEM_METADATA_COLUMNS = (REQUEST_ID, "item_no", "machine_id", "received_at")
# Read sensor values as strings to accept both JSON numbers and strings. The machine type must be a JSON string.
_SENSOR_FIELDS = ", ".join(f"{sensor}: string" for sensor in SENSORS)
_ITEM_FIELDS = f"struct<{MACHINE_TYPE}: variant, {_SENSOR_FIELDS}>"


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by request ID. Partial aggregation collapses any number of duplicates before the shuffle."""
    return requests_df.dropDuplicates([REQUEST_ID])


def _body_starts_with_object() -> Column:
    return F.col("body").rlike(r"\A\s*\{")


def _with_parsed_body(requests_df: DataFrame) -> DataFrame:
    """Parse the body into the variant column ``document``; null unless Spark reads exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in an array
    with its checksum appended. The checksum is the second element only if there is no trailing content.
    """
    checksum = F.crc32(F.col("body").cast("binary"))
    wrapped_body = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get("document", "$[1]", "bigint") == checksum
    document = F.when(
        _body_starts_with_object() & is_single_value,
        F.try_variant_get("document", "$[0]", "variant"),
    )
    return requests_df.withColumn("document", wrapped_body).withColumn(
        "document", document
    )


def _build_typed_item(machine_type: Column, item: Column) -> Column:
    return make_struct(
        **{MACHINE_TYPE: machine_type},
        **{sensor: parse_number(item[sensor]) for sensor in SENSORS},
    )


def _parse_variant_item(item: Column) -> Column:
    return _build_typed_item(
        F.when(
            F.schema_of_variant(item[MACHINE_TYPE]) == "STRING",
            item[MACHINE_TYPE].cast("string"),
        ),
        item,
    )


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Add ``items``, an array of the request's typed readings; null if the request cannot be parsed.

    Bodies of any size or nesting depth are supported, and duplicate keys resolve to the last value. Only bodies
    rejected by Spark's native parser are passed to the Python UDF fallback.
    """
    endpoint = F.col("endpoint")
    single_item = F.array(F.try_variant_get("document", "$", _ITEM_FIELDS))
    batch_items = F.try_variant_get("document", "$.machines", f"array<{_ITEM_FIELDS}>")
    raw_items = F.when(endpoint == SINGLE_ENDPOINT, single_item).when(
        endpoint == BATCH_ENDPOINT, batch_items
    )
    unparsed_body = F.when(
        F.isnull("document")
        & endpoint.isin(SINGLE_ENDPOINT, BATCH_ENDPOINT)
        & _body_starts_with_object(),
        F.col("body"),
    )
    fallback_udf = F.arrow_udf(
        strict_json.read_items,
        f"array<struct<{MACHINE_TYPE}: string, {_SENSOR_FIELDS}>>",
    )
    items = F.when(
        F.isnotnull("document"), F.transform(raw_items, _parse_variant_item)
    ).otherwise(
        F.transform("reread", lambda item: _build_typed_item(item[MACHINE_TYPE], item))
    )
    parsed_df = _with_parsed_body(requests_df).withColumn(
        "reread", fallback_udf(unparsed_body, endpoint == BATCH_ENDPOINT)
    )
    return parsed_df.withColumn("items", items).drop("document", "reread")


def validate_requests(
    requests_df: DataFrame, rules: ValidationRules = SERVICE_RULES
) -> DataFrame:
    """Parse and validate requests, adding a ``reason`` to each item and request. One invalid item fails its request.

    ``verdict`` is ``unknown_endpoint``, ``malformed``, ``empty``, ``invalid`` or ``valid``.
    """
    validated_items = F.transform(
        "items", lambda item: item.withField(REASON, rules.broken_fields(item.getField))
    )
    item_reasons = F.col(f"items.{REASON}")
    first_invalid_position = F.nullif(
        F.array_position(F.transform(item_reasons, F.isnotnull), True), F.lit(0)
    ).cast("int")
    status = (
        F.when(
            ~F.col("endpoint").isin(SINGLE_ENDPOINT, BATCH_ENDPOINT), "unknown_endpoint"
        )
        .when(F.isnull("items"), "malformed")
        .when(F.col("item_count") == 0, "empty")
        .when(F.col("bad_items") > 0, "invalid")
        .otherwise("valid")
    )
    reason = F.when(
        F.col("verdict") == "invalid",
        F.format_string("invalid item %d: %s", "first_bad_item", "bad_fields"),
    ).when(F.col("verdict") != "valid", F.col("verdict"))
    return (
        parse_requests(requests_df)
        .withColumn("items", validated_items)
        .withColumns(
            {
                "item_count": F.coalesce(F.array_size("items"), F.lit(0)).cast(
                    "bigint"
                ),
                "bad_items": F.coalesce(
                    F.array_size(F.array_compact(item_reasons)), F.lit(0)
                ).cast("bigint"),
                "first_bad_item": first_invalid_position,
            }
        )
        .withColumns(
            {
                "verdict": status,
                "bad_fields": F.try_element_at(item_reasons, "first_bad_item"),
            }
        )
        .withColumn(REASON, reason)
    )


def batch_machine_id(item_no: Column) -> Column:
    """Build the ``machine_<item_no>`` ID for a batch item."""
    return F.concat(F.lit("machine_"), item_no.cast("string"))


def _explode_items_outer(
    parsed_df: DataFrame, items: Column, *passthrough_columns: Column
) -> DataFrame:
    """Return one row per item, or a single row with a null ``item_no`` for a request without items.

    An inner explode would push a non-empty filter down to the scan, parsing every body a second time.
    """
    requests_df = parsed_df.select(
        REQUEST_ID,
        "received_at",
        "endpoint",
        *passthrough_columns,
        items.alias("items"),
    )
    item_no = F.col("position") + 1
    machine_id = F.when(F.col("endpoint") == BATCH_ENDPOINT, batch_machine_id(item_no))
    return (
        requests_df.select("*", F.posexplode_outer("items").alias("position", "item"))
        .withColumns({"item_no": item_no, "machine_id": machine_id})
        .drop("items", "position")
    )


def explode_items(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed requests into one row per item. Batch item IDs start at ``machine_1``."""
    return (
        _explode_items_outer(parsed_df, F.col("items"))
        .filter(F.isnotnull("item_no"))
        .select(*_ITEM_METADATA_COLUMNS, "item.*")
    )


def explode_validated_items(validated_df: DataFrame, whole_calls: bool) -> DataFrame:
    """Return one row per item with its ``reason``, plus one with ``body`` and ``reason`` per request without items.

    If ``whole_calls`` is true, a request with any invalid item is rejected as a whole and yields no item rows.
    """
    should_explode = F.isnull(REASON) if whole_calls else F.col("item_count") > 0
    rejection_columns = [
        F.when(~should_explode, F.col(column)).alias(column)
        for column in ("body", REASON)
    ]
    return _explode_items_outer(
        validated_df, F.when(should_explode, F.col("items")), *rejection_columns
    ).select(
        *_ITEM_METADATA_COLUMNS,
        "endpoint",
        *[f"item.{field}" for field in (MACHINE_TYPE, *SENSORS)],
        "body",
        F.coalesce(REASON, f"item.{REASON}").alias(REASON),
    )
