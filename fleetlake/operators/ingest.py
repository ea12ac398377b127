"""Wire messages to raw rows: decode, validate, flatten, dedupe within a batch, count.

Every check is a built-in expression over one parse of the payload into a
VARIANT, so validation stays in generated JVM code; there is no per-row Python.
The same transforms serve a batch job and each micro-batch of the stream.

Validation follows a closed event schema; a message gets the first reason that
applies, in the order of :data:`fleetlake.schemas.REJECT_REASONS`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import utc_date_text, utc_hour_text
from fleetlake.functions.sizing import spread_for_cpu
from fleetlake.schemas import (
    ALLOWED_FIELDS,
    EVENT_TYPES,
    REQUIRED_FIELDS,
    SEVERITIES,
    STRING_FIELDS,
)

# Standard base64 alphabet with at most two trailing pad characters.
BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"
# ISO-8601 date, or date and time with optional seconds, fraction and zone.
ISO_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\z"
# Decimal number text accepted as a metric value.
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
# Variant types that hold a JSON number.
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# Epoch values above this magnitude are milliseconds, below it seconds.
EPOCH_MILLIS_ABOVE = 2e10
# Supported event times: years 0001 to 9999, in epoch milliseconds.
MIN_MILLIS = -62_135_596_800_000
MAX_MILLIS = 253_402_300_799_999


def _schema(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _is_null_value(v: Column) -> Column:
    """Absent (SQL NULL) or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``payload`` (UTF-8 text of the base64 ``data``) and ``reject_reason``.

    Missing data, characters outside the alphabet, missing padding (length not
    a multiple of 4) and bytes that are not UTF-8 are ``bad_envelope``; the
    payload keeps its bytes exactly otherwise.
    """
    data = F.col("data")
    well_formed = data.isNotNull() & (F.length(data) % 4 == 0) & data.rlike(BASE64_TEXT)
    text = F.when(well_formed, F.unbase64(data).cast("string"))
    payload = F.when(F.is_valid_utf8(text), text)
    return envelopes.withColumn("payload", payload).withColumn(
        "reject_reason", F.when(F.col("payload").isNull(), F.lit("bad_envelope"))
    )


def _event_time(t: Column) -> Column:
    """The sent time as a UTC timestamp truncated to the millisecond, or NULL if invalid.

    ISO text without a zone is UTC (jobs run with a UTC session). Numbers are
    epoch seconds, or milliseconds above 2e10 in magnitude.
    """
    kind = _schema(t)
    text = _text(t)
    from_text = F.when(
        (kind == "STRING") & text.rlike(ISO_TIME_TEXT), F.regexp_replace(text, " ", "T").try_cast("timestamp")
    )
    number = F.try_variant_get(t, "$", "decimal(38,9)")
    millis = F.when(F.abs(number) > F.lit(EPOCH_MILLIS_ABOVE), number).otherwise(number * 1000)
    whole_millis = F.floor(millis)
    from_number = F.when(
        kind.rlike(NUMERIC_VARIANT) & whole_millis.between(MIN_MILLIS, MAX_MILLIS),
        F.timestamp_millis(whole_millis.cast("long")),
    )
    return F.date_trunc("millisecond", F.coalesce(from_text, from_number))


def _metric_value(x: Column) -> Column:
    """A metric value as a double: numbers, booleans (1.0/0.0) and number text.

    NULL for anything else, and for numbers too large for a double.
    """
    kind = _schema(x)
    number = (
        F.when(kind.rlike(NUMERIC_VARIANT) | (kind == "BOOLEAN"), F.try_variant_get(x, "$", "double"))
        .when((kind == "STRING") & _text(x).rlike(NUMBER_TEXT), F.trim(_text(x)).try_cast("double"))
    )
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def numeric_value(x: Column) -> Column:
    """A JSON number as a double; NULL for anything else, and for numbers too large for a double."""
    number = F.try_variant_get(x, "$", "double")
    return F.when(_schema(x).rlike(NUMERIC_VARIANT) & (F.abs(number) < float("inf")), number)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.transform(F.array(value), use)[0]


def single_json_object(text: Column) -> Column:
    """The keys and values of a text that is exactly one JSON object; else NULL.

    The text is parsed as the first element of an array whose second is the
    text's hash. Anything after the object, a closing bracket included, leaves
    the hash out of its place. The strict parser rejects single quotes, NaN and
    repeated keys.
    """
    def fields(mark: Column) -> Column:
        wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
        # Only an object can be read as a map.
        return _once(wrapped, lambda w: F.when(F.try_variant_get(w, "$[1]", "string") == mark,
                                               F.try_variant_get(w, "$[0]", "map<string,variant>")))

    return _once(F.md5(text.cast("binary")), fields)


def parse_events(decoded: DataFrame) -> DataFrame:
    """Parse each decoded payload once; adds ``_fields``, the object's keys mapped to values.

    ``_fields`` is NULL unless the payload is exactly one JSON object.
    """
    fields = single_json_object(F.col("payload"))
    # The parsed map is produced by a one-element generator, so every later
    # check refers to the parse result instead of inlining the parse: filters on
    # the reject reason stop at the generator rather than repeating the parse
    # in each of the ~30 places the map is read.
    return decoded.select("*", F.explode(F.array(fields)).alias("_fields"))


def validate_events(decoded: DataFrame, open_schema: bool = False) -> DataFrame:
    """Check each decoded message against the closed event schema (an open one ignores other keys).

    Adds ``event_id`` (when the payload is an object with a string id),
    ``reject_reason`` (first failing rule, NULL when valid) and the typed
    fields later flattened: ``_fields`` (map of the object), ``_event_time``
    and ``_metrics`` (map of doubles).
    """
    df = parse_events(decoded)
    f = F.col("_fields")

    def field(name: str) -> Column:
        return F.try_element_at(f, F.lit(name))

    allowed = F.array(*[F.lit(k) for k in ALLOWED_FIELDS])
    unknown = F.lit(False) if open_schema else F.size(F.array_except(F.map_keys(f), allowed)) > 0
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | _is_null_value(field(name))
    wrong_type = F.lit(False)
    for name in STRING_FIELDS:
        wrong_type = wrong_type | (~_is_null_value(field(name)) & (_schema(field(name)) != "STRING"))
    bad_enum = ~_text(field("event_type")).isin(*EVENT_TYPES) | ~_text(field("severity")).isin(*SEVERITIES)

    df = df.withColumn("_event_time", _event_time(field("timestamp")))
    metrics = field("metrics")
    metric_map = F.try_variant_get(metrics, "$", "map<string,variant>")
    metric_values = F.transform_values(metric_map, lambda _k, x: _metric_value(x))
    df = df.withColumn("_metrics", F.when(~_is_null_value(metrics), metric_values))
    bad_metrics = ~_is_null_value(metrics) & (
        F.col("_metrics").isNull() | F.exists(F.map_values(F.col("_metrics")), lambda x: x.isNull())
    )

    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(f.isNull(), F.lit("bad_json"))
        .when(unknown, F.lit("unknown_field"))
        .when(missing, F.lit("missing_field"))
        .when(wrong_type, F.lit("bad_type"))
        .when(bad_enum, F.lit("bad_enum"))
        .when(F.col("_event_time").isNull(), F.lit("bad_timestamp"))
        .when(bad_metrics, F.lit("bad_metrics"))
    )
    event_id = F.when(_schema(field("event_id")) == "STRING", _text(field("event_id")))
    return df.withColumn("reject_reason", reason).withColumn("event_id", event_id)


def check_envelopes(envelopes: DataFrame, open_schema: bool = False) -> DataFrame:
    """Decode and validate: every envelope with ``payload``, ``event_id`` and ``reject_reason``.

    Parsing dominates the cost, so an input that arrives in fewer splits than
    there are cores is spread over all of them first.
    """
    return validate_events(decode_envelopes(spread_for_cpu(envelopes)), open_schema)


def flatten_events(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted messages as raw-zone rows (keeps ``seq`` and the ``keep`` columns).

    Time is UTC truncated to the millisecond; ``metrics`` becomes JSON text
    with every value a double, NULL when absent or null. ``dt``/``hour`` are
    the UTC date and hour of the event time.
    """
    f = F.col("_fields")

    def text_field(name: str) -> Column:
        return _text(F.try_element_at(f, F.lit(name)))

    ts = F.col("_event_time")
    return valid.select(
        *keep,
        "seq",
        *[text_field(n).alias(n) if n != "timestamp" else ts.alias("timestamp") for n in REQUIRED_FIELDS],
        text_field("error_code").alias("error_code"),
        text_field("message").alias("message"),
        F.when(F.col("_metrics").isNotNull(), F.to_json(F.col("_metrics"))).alias("metrics_json"),
        utc_date_text(ts).alias("dt"),
        utc_hour_text(ts).alias("hour"),
    )


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_reason").isNull())


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reject_reason").isNotNull())


def batch_minute(col: str = "arrival_ts") -> Column:
    """Batch of an envelope when batches are cut by UTC minute of arrival."""
    return F.date_trunc("minute", F.col(col))


def dedupe_last_wins(flat: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Keep the accepted row with the greatest ``seq`` per batch and ``event_id``.

    An aggregation of the maximum ``(seq, row)`` struct: it reduces map-side,
    so a hot event id or batch never lands whole in one task.
    """
    value_cols = [c for c in flat.columns if c not in batch_cols and c != "event_id" and c != "seq"]
    best = F.max(F.struct("seq", *value_cols)).alias("_best")
    return flat.groupBy(*batch_cols, "event_id").agg(best).select(
        *batch_cols, "event_id", "_best.seq", *[F.col(f"_best.{c}").alias(c) for c in value_cols]
    )


def ingest_stats(checked: DataFrame, kept: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Per batch: envelopes, processed (kept), rejected, duplicates (accepted not kept), groups.

    ``groups`` counts distinct ``(dt, hour)`` of the kept rows; the identity
    ``envelopes = processed + rejected + duplicates`` holds per batch.
    """
    totals = checked.groupBy(*batch_cols).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("_accepted"),
    )
    written = kept.groupBy(*batch_cols).agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_distinct("dt", "hour").alias("groups"),
    )
    return (
        totals.join(written, batch_cols, "left")
        .select(
            *batch_cols,
            "envelopes",
            F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
            "rejected",
            (F.col("_accepted") - F.coalesce("processed", F.lit(0))).cast("long").alias("duplicates"),
            F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
        )
    )


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rejected envelopes unchanged, with reason and ``batch_start``, their UTC minute of arrival."""
    return rejected(checked).select(
        "data", "partition_key", "seq", "arrival_ts", "reject_reason",
        batch_minute().alias("batch_start"),
    )


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """Rejected envelopes counted by UTC hour of arrival and reason."""
    return (
        rejected(checked)
        .groupBy(F.date_trunc("hour", "arrival_ts").alias("arrival_hour"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
        .orderBy("arrival_hour", "reject_reason")
    )


def encode_envelopes(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows back into keyed wire messages for replay.

    ``data`` is padded base64 of one JSON object with the eleven event fields
    (``metrics`` parsed from ``metrics_json``; NULLs written as JSON null) and
    the time as ISO-8601 UTC with milliseconds. The key is the device id, or
    ``unknown`` when there is none.
    """
    ts_text = F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    metrics = F.try_parse_json(F.col("metrics_json"))
    obj = F.struct(
        *[F.col(c) for c in ("event_id", "device_id")],
        ts_text.alias("timestamp"),
        *[F.col(c) for c in ("event_type", "severity", "device_type", "facility_id", "firmware_version",
                             "error_code", "message")],
        metrics.alias("metrics"),
    )
    body = F.to_json(obj, {"ignoreNullFields": "false"})
    return raw.select(
        *keep,
        # Some Spark versions wrap long base64 text into lines; the wire form is one line.
        F.regexp_replace(F.base64(F.encode(body, "UTF-8")), "[\\r\\n]", "").alias("data"),
        F.coalesce(F.col("device_id"), F.lit("unknown")).alias("partition_key"),
    )


# Share of messages counted as late: arriving more than this after their event time.
LATE_AFTER_SECONDS = 30 * 60
# Accuracy of the approximate lag percentiles (rank error at most 1 / accuracy).
LAG_PERCENTILE_ACCURACY = 10_000


def arrival_lag(checked: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: accepted messages and how long after their event time they arrived.

    Lag percentiles are approximate (a mergeable quantile sketch per hour, rank
    error at most 1/10,000); counts, maximum and the late share are exact.
    """
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("_event_time")) / F.lit(1_000_000.0)
    rows = accepted(checked).select(F.date_trunc("hour", "arrival_ts").alias("arrival_hour"), lag.alias("lag"))
    quantiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], LAG_PERCENTILE_ACCURACY)
    return (
        rows.groupBy("arrival_hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            quantiles.alias("_q"),
            F.max("lag").alias("max_lag_seconds"),
            F.avg((F.col("lag") > LATE_AFTER_SECONDS).cast("double")).alias("late_share"),
        )
        .select(
            "arrival_hour",
            "messages",
            F.col("_q")[0].alias("p50_lag_seconds"),
            F.col("_q")[1].alias("p95_lag_seconds"),
            F.col("_q")[2].alias("p99_lag_seconds"),
            "max_lag_seconds",
            "late_share",
        )
        .orderBy("arrival_hour")
    )
