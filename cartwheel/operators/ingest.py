"""Ingestion of transport records: decode, validate, enrich, publish.

A transport record carries ``data``: base64 of a UTF-8 JSON object describing
one click event.  Everything here is a column expression, so the same
functions run in a batch job, in a Structured Streaming query and in a
backfill over the archive, and a bad record never stops the others: it only
gets a ``reject_reason``.

Decoding is strict where Spark's own functions are lenient: the base64 text
must use the standard alphabet with ``=`` padding and a length that is a
multiple of four, and bytes must be valid UTF-8.  JSON is parsed once into a
VARIANT; field types are checked on the variant, so a number is never taken
for a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_TYPES = ("page_view", "add_to_cart", "purchase", "search")
EVENT_FIELDS = ("event_id", "event_type", "product_id", "user_id", "session_id", "client_timestamp")
PROCESSED_COLUMNS = list(EVENT_FIELDS) + ["processing_id", "server_timestamp"]

# Standard base64: groups of four from A-Z a-z 0-9 + /, optionally ending in one '=' or two '=' padded group.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
# ISO-8601 date and time: 'T' or space, seconds required, optional fraction, zone Z, +hh:mm, -hh:mm or none.
ISO_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# Unix seconds accepted for numeric timestamps: years 0001 to 9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

UNDECODABLE_REASONS = ("not_base64", "not_utf8", "not_json_object")


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Let JSON objects with a repeated key parse, the last value winning."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """Type name of a field: 'STRING', 'BIGINT', 'VOID' for JSON null, SQL null when absent."""
    return F.schema_of_variant(_field(v, name))


def decode_columns(data: Column) -> dict[str, Column]:
    """Expressions for the decoded text and its parsed JSON value."""
    is_base64 = data.rlike(STRICT_BASE64)
    raw = F.when(is_base64, F.try_to_binary(data, F.lit("base64")))
    payload = F.try_validate_utf8(raw.cast("string"))
    return {"_is_base64": is_base64, "payload": payload}


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that later steps read many times, evaluated exactly once per row.

    The columns come out of a one-element ``inline`` generator.  A generator's
    output cannot be inlined into later expressions or pushed below, so a
    filter on a verdict never re-runs the JSON parse or the checks behind it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(k) for k, c in columns.items()]))))


def decode_records(df: DataFrame, col: str = "data") -> DataFrame:
    """Add ``payload`` (UTF-8 text or null) and ``is_json_object``; keep every row."""
    allow_repeated_json_keys(df.sparkSession)
    cols = decode_columns(F.col(col))
    decoded = computed_once(df, {"_is_base64": cols["_is_base64"], "payload": cols["payload"]})
    # The parser stops after the first value.  Inside an array, and followed by a mark that no payload can hold,
    # the payload must be one complete value to come first with the mark right behind it.
    mark = F.md5(F.col("payload").cast("binary"))
    wrapped = computed_once(decoded, {"_w": F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(',"'), mark, F.lit('"]')))})
    single = F.try_variant_get(F.col("_w"), "$[1]", "string") == mark
    parsed = computed_once(wrapped, {"_v": F.when(single, F.try_variant_get(F.col("_w"), "$[0]", "variant"))}).drop("_w")
    is_object = F.coalesce(F.try_variant_get(F.col("_v"), "$", "map<string,variant>").isNotNull(), F.lit(False))
    return parsed.withColumn("is_json_object", is_object)


def _offset_ok(zone: Column) -> Column:
    hours = F.substring(zone, 2, 2).cast("int")
    minutes = F.substring(zone, 5, 2).cast("int")
    return (zone.isin("", "Z")) | ((minutes < 60) & (hours * 60 + minutes <= 18 * 60))


def parse_client_timestamp(v: Column) -> tuple[Column, Column]:
    """(is_valid, instant) for the ``client_timestamp`` field of a parsed event.

    Text must be a full ISO-8601 date and time; a missing zone means UTC and an
    impossible date fails.  A JSON number is Unix seconds.
    """
    kind = _json_type(v, "client_timestamp")
    text = F.try_variant_get(v, "$.client_timestamp", "string")
    parts = [F.regexp_extract(text, ISO_TIMESTAMP, i) for i in range(1, 9)]
    year, month, day, hour, minute, second, fraction, zone = parts
    matched = (kind == "STRING") & text.rlike(ISO_TIMESTAMP)
    offset_ok = _offset_ok(zone)
    seconds = F.concat(second, F.substring(F.concat(fraction, F.lit("")), 1, 7)).cast("decimal(8,6)")
    tz = F.when(zone.isin("", "Z") | ~offset_ok, F.lit("UTC")).otherwise(zone)
    from_text = F.when(matched & offset_ok & (second.cast("int") < 60) & (year.cast("int") >= 1),
                       F.try_make_timestamp(year.cast("int"), month.cast("int"), day.cast("int"),
                                            hour.cast("int"), minute.cast("int"), seconds, tz))
    is_number = kind.isin(*NUMERIC_TYPES) | kind.startswith("DECIMAL")
    number = F.try_variant_get(v, "$.client_timestamp", "decimal(38,6)")
    in_range = number.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    from_number = F.when(is_number & in_range,
                         F.timestamp_micros((number * 1_000_000).cast("bigint")))
    instant = F.coalesce(from_text, from_number)
    return instant.isNotNull(), instant


def _optional_string_ok(v: Column, name: str) -> Column:
    """An optional field is fine when absent, JSON null or a string."""
    return F.coalesce(_json_type(v, name).isin("STRING", "VOID"), F.lit(True))


def validate_events(decoded: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``reject_reason`` and the six typed event fields.

    Expects the columns of :func:`decode_records`.  A record is valid when it is
    one JSON object with string ``event_id`` and ``session_id`` (empty allowed),
    an ``event_type`` among the four names exactly, ``product_id`` and
    ``user_id`` absent, null or strings, and a parseable ``client_timestamp``.
    Extra fields are ignored.
    """
    v = F.col("_v")
    decoded = computed_once(decoded, {"_instant": parse_client_timestamp(v)[1]})
    event_type = F.try_variant_get(v, "$.event_type", "string")
    reason = (F.when(~F.col("_is_base64"), F.lit("not_base64"))
              .when(F.col("payload").isNull(), F.lit("not_utf8"))
              .when(~F.col("is_json_object"), F.lit("not_json_object"))
              .when(F.coalesce(_json_type(v, "event_id") != "STRING", F.lit(True)), F.lit("bad_event_id"))
              .when(F.coalesce(_json_type(v, "session_id") != "STRING", F.lit(True)), F.lit("bad_session_id"))
              .when(F.coalesce((_json_type(v, "event_type") != "STRING") | ~event_type.isin(*EVENT_TYPES),
                               F.lit(True)), F.lit("bad_event_type"))
              .when(~_optional_string_ok(v, "product_id"), F.lit("bad_product_id"))
              .when(~_optional_string_ok(v, "user_id"), F.lit("bad_user_id"))
              .when(F.col("_instant").isNull(), F.lit("bad_client_timestamp")))
    typed = {name: F.try_variant_get(v, f"$.{name}", "string")
             for name in ("event_id", "event_type", "product_id", "user_id", "session_id")}
    typed["client_timestamp"] = F.col("_instant")
    checked = computed_once(decoded, {"reject_reason": reason})
    valid = F.col("reject_reason").isNull()
    return computed_once(checked, {"is_valid": valid, **{k: F.when(valid, c) for k, c in typed.items()}}).drop("_instant")


def reject_class(reason: Column) -> Column:
    """'undecodable' for base64, UTF-8 and JSON failures, else 'invalid'; null for valid rows."""
    return F.when(reason.isin(*UNDECODABLE_REASONS), F.lit("undecodable")).when(reason.isNotNull(), F.lit("invalid"))


def check_records(raw: DataFrame, col: str = "data") -> DataFrame:
    """Decode and validate: every input row with its verdict and parsed fields."""
    return validate_events(decode_records(raw, col))


def enrich_events(valid: DataFrame, clock=None) -> DataFrame:
    """Keep the six event fields and add ``processing_id`` and ``server_timestamp``.

    ``processing_id`` is a random UUID per row.  ``server_timestamp`` is the
    query's clock, or ``clock`` when given for a reproducible replay.
    """
    now = F.current_timestamp() if clock is None else F.lit(clock)
    return valid.select(*EVENT_FIELDS, F.expr("uuid()").alias("processing_id"), now.alias("server_timestamp"))


def replay_id(*keys: Column) -> Column:
    """A UUID-shaped id derived from the record (md5 of the keys), for reproducible replays."""
    digest = F.md5(F.concat_ws("\u0000", *[k.cast("string") for k in keys]))
    return F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def processed_events(checked: DataFrame, clock=None, replay_key: str | None = None) -> DataFrame:
    """The valid rows of :func:`check_records`, enriched.

    By default ``processing_id`` is a random UUID and ``server_timestamp`` the
    query clock.  For a reproducible replay pass a fixed ``clock`` and a
    ``replay_key`` column (such as ``sequence_number``): the id is then derived
    from that key and the event id, so replaying the same records gives the
    same ids (a redelivered copy shares its original's id).
    """
    now = F.current_timestamp() if clock is None else F.lit(clock)
    pid = F.expr("uuid()") if replay_key is None else replay_id(F.col(replay_key), F.col("event_id"))
    return checked.withColumns({"processing_id": pid, "server_timestamp": now}) \
        .filter(F.col("is_valid")).select(*PROCESSED_COLUMNS)


def ingest(raw: DataFrame, col: str = "data", clock=None) -> tuple[DataFrame, DataFrame]:
    """Split transport records into processed events and rejects.

    Rejects keep ``sequence_number``, ``arrival_timestamp``, ``data`` and ``reject_reason``.
    """
    checked = check_records(raw, col)
    processed = processed_events(checked, clock)
    rejects = (checked.filter(~F.col("is_valid"))
               .select("sequence_number", "arrival_timestamp", F.col(col).alias("data"), "reject_reason",
                       reject_class(F.col("reject_reason")).alias("reject_class")))
    return processed, rejects


def ingestion_summary(checked: DataFrame) -> DataFrame:
    """One row: records, valid, undecodable and invalid counts."""
    cls = reject_class(F.col("reject_reason"))
    return checked.agg(F.count(F.lit(1)).alias("records"),
                       F.count_if(F.col("is_valid")).alias("valid"),
                       F.count_if(cls == "undecodable").alias("undecodable"),
                       F.count_if(cls == "invalid").alias("invalid"))


MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def to_messages(processed: DataFrame) -> DataFrame:
    """Processed events as stream messages: ``key`` session id, ``value`` JSON of the eight fields."""
    value = F.to_json(F.struct(*PROCESSED_COLUMNS), MESSAGE_JSON_OPTIONS)
    return processed.select(F.col("session_id").alias("key"), value.alias("value"))


MESSAGE_SCHEMA = ("event_id string, event_type string, product_id string, user_id string, "
                  "session_id string, client_timestamp timestamp, processing_id string, "
                  "server_timestamp timestamp")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Published messages to the four fields the session job needs."""
    parsed = F.from_json(F.col("value").cast("string"), MESSAGE_SCHEMA, {"timeZone": "UTC"})
    return messages.select(parsed.alias("m")).select(
        "m.event_type", "m.product_id", "m.session_id", F.col("m.client_timestamp").alias("event_timestamp"))


def archive_columns(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC ``year``, ``month``, ``day``, ``hour`` folder values of an instant."""
    from cartwheel.functions.time import utc_hour

    micros = F.unix_micros(utc_hour(ts))
    days = F.floor(micros / 86_400_000_000).cast("int")
    date = F.date_from_unix_date(days)
    hh = F.floor((micros - days.cast("bigint") * 86_400_000_000) / 3_600_000_000).cast("int")
    return {"year": F.lpad(F.year(date).cast("string"), 4, "0"),
            "month": F.lpad(F.month(date).cast("string"), 2, "0"),
            "day": F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
            "hour": F.lpad(hh.cast("string"), 2, "0")}
