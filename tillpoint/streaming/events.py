"""Order-event records: decoding, parsing with the fixed event schema, and
encoding back into keyed broker records.

A value is parsed once into a variant, and each field is taken only when its
JSON kind matches the schema: a quoted number in a numeric field, or a number
in a text field, is NULL rather than silently converted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tillpoint.functions import iso_instant
from tillpoint.operators import first_per_key

c = F.col

# The ten event fields and their types.
EVENT_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("order_id", IntegerType()),
        StructField("customer_id", IntegerType()),
        StructField("city", StringType()),
        StructField("product_id", IntegerType()),
        StructField("quantity", IntegerType()),
        StructField("order_amount", DoubleType()),
        StructField("payment_method", StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
# The event types the producer emits.
EVENT_TYPES = ("order_placed", "payment_received", "order_shipped", "order_cancelled")
PAYMENT = "payment_received"
# A record as the broker delivers it.
RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# Record layout of the JSON value: how each field is spelled in JSON.
_JSON_TEXT = ("event_id", "event_type", "event_ts", "city", "payment_method")
_JSON_INTEGER = ("order_id", "customer_id", "product_id", "quantity")
_JSON_NUMBER = ("order_amount",)


def decode_records(records: DataFrame) -> DataFrame:
    """Broker records with key and value decoded from UTF-8 bytes to text."""
    return records.select(
        c("key").cast("string").alias("key"),
        c("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


# How values are read: text fields as variants so their JSON kind can be
# checked, numeric fields straight into their types (a quoted or fractional
# number in an integer field, or text in a number field, already reads NULL).
_READ_SCHEMA = StructType(
    [StructField(f.name, VariantType() if f.name in _JSON_TEXT else f.dataType) for f in EVENT_SCHEMA.fields]
)
# Every field as a variant, for diagnosing values.
_DIAGNOSE_SCHEMA = StructType([StructField(f.name, VariantType()) for f in EVENT_SCHEMA.fields])


def _read_whole(value: Column, schema: StructType) -> Column:
    """The value read as the elements of an array: text after the object, which the
    reader would otherwise ignore, makes the array invalid or longer than one."""
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), ArrayType(schema), {"allowNonNumericNumbers": "false"})


def _only_element(values: Column) -> Column:
    return F.when(F.size(values) == 1, F.get(values, 0))


def parsed_value(value: Column) -> Column:
    """The value parsed once into the event fields (text fields as variants), as an
    array that has one element if the value is one JSON object."""
    return _read_whole(value, _READ_SCHEMA)


def kind_matches(kind: Column, field: str) -> Column:
    """Whether a field's JSON kind is the one the schema expects."""
    if field in _JSON_TEXT:
        return kind == F.lit("STRING")
    if field in _JSON_INTEGER:
        return kind == F.lit("BIGINT")
    return (kind == F.lit("BIGINT")) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _text(field: Column) -> Column:
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.variant_get(field, "$", "string"))


def event_fields(parsed: Column) -> list[Column]:
    """The ten typed event fields from a parsed value."""
    parsed = _only_element(parsed)
    out = []
    for f in EVENT_SCHEMA.fields:
        x = parsed.getField(f.name)
        if f.name == "event_ts":
            out.append(iso_instant(_text(x)).alias(f.name))
        elif f.name in _JSON_TEXT:
            out.append(_text(x).alias(f.name))
        else:
            out.append(x.alias(f.name))
    return out


def parse_events(records: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each record's text value into the ten event fields; broker columns
    are dropped unless named in ``keep``. Unknown JSON fields are ignored; a
    value that is not a JSON object gives ten NULLs. No de-duplication.

    The value is parsed once per row by a streaming JSON reader; a field of the
    wrong JSON kind (a quoted number, a number for text) is NULL."""
    parsed = records.select(*[c(k) for k in keep], parsed_value(c(value)).alias("_value"))
    return parsed.select(*[c(k) for k in keep], *event_fields(c("_value")))


def silver_events(records: DataFrame) -> DataFrame:
    """Batch form of the silver layer over broker records taken as one arrival:
    parsed events, one row per event id (all NULL ids count as one id), the
    first to arrive in broker order (receive time, partition, offset), as a
    stream keeps the first arrival. Each task trims repeated ids to one row
    before the shuffle."""
    arrival = ("timestamp", "partition", "offset")
    parsed = parse_events(decode_records(records), keep=arrival)
    return first_per_key(parsed, ["event_id"], arrival).select(*EVENT_COLUMNS)


def newest_event(records: DataFrame) -> DataFrame:
    """One row with the newest ``event_ts`` of `silver_events`, without de-duplicating: the
    copies of an event have one time. Of events without an id silver keeps only the first
    to arrive, so only that one counts."""
    arrival = ("timestamp", "partition", "offset")
    parsed = parse_events(decode_records(records), keep=arrival)
    named, unnamed = c("event_id").isNotNull(), c("event_id").isNull()
    first = F.min(F.when(unnamed, F.struct(*arrival, "event_ts")))
    return parsed.agg(F.greatest(F.max(F.when(named, c("event_ts"))), first["event_ts"]).alias("event_ts"))


def encode_events(events: DataFrame, key: str = "order_id") -> DataFrame:
    """Keyed broker records: (key, value) with the order id as key text and a
    JSON value holding all ten fields (nulls written, not omitted) and
    millisecond UTC event times."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
        "timeZone": "UTC",
    }
    return events.select(
        c(key).cast("string").alias("key"),
        F.to_json(F.struct(*[c(x) for x in EVENT_COLUMNS]), options).alias("value"),
    )


def write_keyed(records: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write keyed records so that all records of one key land in one
    partition (file), as a broker's key partitioner would place them. Without
    ``partitions``, Spark's shuffle settings decide how many there are."""
    dealt = records.repartition(partitions, "key") if partitions else records.repartition("key")
    dealt.write.mode("overwrite").parquet(path)


def write_keyed_to_kafka(records: DataFrame, options: dict[str, str]) -> None:
    """Publish keyed records to Kafka (needs the Kafka connector); the broker
    partitions by key, so an order's events share a partition."""
    records.write.format("kafka").options(**options).save()


def diagnosed_value(value: Column) -> Column:
    """The value parsed once with every field as a variant, as an array that has one
    element if the value is one JSON object."""
    return _read_whole(value, _DIAGNOSE_SCHEMA)


def malformed_reason(diagnosed: Column) -> Column:
    """The first problem that keeps a value from becoming a complete,
    well-typed event, or NULL: invalid_json, missing_event_id, bad_event_ts,
    wrong_type, unknown_event_type."""
    diagnosed = _only_element(diagnosed)

    def kind(f: str) -> Column:
        return F.schema_of_variant(diagnosed.getField(f))

    id_kind = kind("event_id")
    wrong = F.lit(False)
    for f in EVENT_COLUMNS:
        k = kind(f)
        wrong = wrong | (k.isNotNull() & (k != F.lit("VOID")) & ~kind_matches(k, f))
    event_type = _text(diagnosed.getField("event_type"))
    return (
        F.when(diagnosed.isNull(), F.lit("invalid_json"))
        .when(id_kind.isNull() | (id_kind == F.lit("VOID")), F.lit("missing_event_id"))
        .when(iso_instant(_text(diagnosed.getField("event_ts"))).isNull(), F.lit("bad_event_ts"))
        .when(wrong, F.lit("wrong_type"))
        .when(~F.coalesce(event_type.isin(list(EVENT_TYPES)), F.lit(False)), F.lit("unknown_event_type"))
    )
