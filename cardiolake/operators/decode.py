"""Decoding and validation of topic messages.

Payloads are parsed into Spark's VARIANT type, which keeps JSON types: a quoted
``"80"`` stays a string, ``80.5`` a decimal and ``null`` a JSON null, distinct from a
missing key. Text must be valid UTF-8 and a single JSON object (standard JSON, double
quotes only, nothing after the closing brace).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.timeparse import parse_iso_instant, to_millis

# Reject reasons in the order the checks are applied.
REJECT_REASONS = ("bad_payload", "missing_key", "bad_bed", "bad_time", "bad_rate")

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# A reading as the producers spell it, in plain ASCII without escapes: bed, time and rate. Anything it matches is valid
# JSON, so no parser is needed; all other spellings are left to the parser.
AS_PRODUCED = (r'^\{"bed_number": *+"([ !#-\[\]-~]{0,99}+)", *+"timestamp": *+"([0-9T:.Z+-]{0,99}+)", *+'
               r'"heart_rate": *+(0|[1-9][0-9]{0,8}+)\}\z')

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _parsed(value: Column) -> Column:
    """VARIANT of ``[payload, hash of the payload]`` for text shaped like an object, else NULL.

    The parser stops after the first complete value. Only when the payload is one value and
    nothing else does its own hash stand second in the array.
    """
    text = value.cast("string")
    shaped = F.is_valid_utf8(text) & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
    return F.when(shaped, F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))))


def with_parsed_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_v``, the VARIANT of a UTF-8 JSON object payload, NULL for anything else.

    The parse runs once per row, inside a one-element ``inline`` generator. Filters on columns
    derived from it cannot move below a generator's output, so Catalyst never inlines (and so
    repeats) the JSON parse inside a pushed-down predicate.
    """
    parsed = df.select("*", F.inline(F.array(F.struct(_parsed(F.col(value_col)).alias("_p")))))
    alone = F.try_variant_get(F.col("_p"), "$[1]", "bigint") == F.xxhash64(F.col(value_col).cast("string"))
    return parsed.withColumn("_v", F.when(alone, F.try_variant_get(F.col("_p"), "$[0]", "variant"))).drop("_p")


def _number_text(value: Column, name: str) -> Column:
    """The text of a numeric top-level field as the payload spells it, which the JSON functions normalise.

    All strings but the quoted name are taken out, then all nested values from the innermost on, so
    that only the top-level field is left to match.
    """
    text = value.cast("string")
    bare = F.regexp_replace(text, rf'("{name}"\s*:)|"(?:[^"\\]|\\.)*+"', "$1")
    bare = F.regexp_replace(bare, r"^\s*\{|\}\s*$", "")
    depth = F.regexp_count(bare, F.lit(r"[\[{]"))
    flat = F.aggregate(F.sequence(F.lit(0), depth), bare, lambda rest, _: F.regexp_replace(rest, r"[\[{][^\[\]{}]*[\]}]", ""))
    spelled = F.regexp_extract(flat, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.coalesce(F.nullif(spelled, F.lit("")), F.get_json_object(text, f"$.{name}"))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def decode_readings(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``bed_number``, ``ts``, ``heart_rate`` and ``reject_reason`` to topic rows.

    Valid rows have a NULL ``reject_reason`` and all three fields; rejected rows have
    the first failing check and NULL fields. Extra payload keys are ignored. The results leave
    through a one-element ``inline`` generator: a filter on them stays above it, so no check runs
    again for each of the filter's conditions. Parsing costs many times more than a pattern match, so
    only payloads that are not spelled as the producers do are parsed.
    """
    produced = [F.regexp_extract(F.col(value_col).cast("string"), AS_PRODUCED, i) for i in (1, 2, 3)]
    matched = df.withColumn("_time_text", produced[1]).withColumn("_known_ts", parse_iso_instant(F.col("_time_text"), require_offset=True))
    known = F.col("_known_ts").isNotNull()
    parsed = with_parsed_payload(matched.withColumn("_rest", F.when(~known, F.col(value_col))), "_rest")
    parsed = parsed.withColumn("_bed", _field(F.col("_v"), "bed_number")).withColumn(
        "_time", _field(F.col("_v"), "timestamp")).withColumn("_rate", _field(F.col("_v"), "heart_rate"))
    bed_kind, time_kind, rate_kind = _kind(F.col("_bed")), _kind(F.col("_time")), _kind(F.col("_rate"))
    # A string bed is kept exactly; a numeric bed keeps its number text (612.50 stays "612.50").
    bed_text = F.when(known, produced[0]).when(bed_kind == "STRING", F.try_variant_get(F.col("_bed"), "$", "string")).otherwise(
        _number_text(F.col("_rest"), "bed_number"))
    time_text = F.try_variant_get(F.col("_time"), "$", "string")
    rate_num = F.when(known, produced[2].try_cast("bigint")).otherwise(F.try_variant_get(F.col("_rate"), "$", "bigint"))
    instant = F.coalesce(F.col("_known_ts"), parse_iso_instant(time_text))
    staged = parsed.select(
        *[F.col(c) for c in df.columns], "_known_ts", "_v", "_bed", "_time", "_rate",
        bed_kind.alias("_bk"), time_kind.alias("_tk"), rate_kind.alias("_rk"),
        bed_text.alias("_bt"), instant.alias("_ts"), rate_num.alias("_rn"),
    )
    reason = (
        F.when(known, F.lit(None))
        .when(F.col("_v").isNull(), "bad_payload")
        .when(F.col("_bed").isNull() | F.col("_time").isNull() | F.col("_rate").isNull(), "missing_key")
        .when(~((F.col("_bk") == "STRING") | _is_number(F.col("_bk"))), "bad_bed")
        .when((F.col("_tk") != "STRING") | F.col("_ts").isNull(), "bad_time")
        .when((F.col("_rk") != "BIGINT") | ~F.col("_rn").between(INT32_MIN, INT32_MAX), "bad_rate")
    )
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    result = F.struct(
        F.when(ok, F.col("_bt")).alias("bed_number"),
        F.when(ok, to_millis(F.col("_ts"))).alias("ts"),
        F.when(ok, F.col("_rn").cast("int")).alias("heart_rate"),
        "reject_reason",
    )
    return staged.select(*[F.col(c) for c in df.columns], F.inline(F.array(result)))


def valid_readings(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Only the valid messages of ``decode_readings``."""
    return decode_readings(df, value_col).where(F.col("reject_reason").isNull()).drop("reject_reason")


def decode_heartbeat_payloads(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``consumer_id`` (a JSON string, else NULL) and ``payload_ts`` to heartbeat rows."""
    parsed = with_parsed_payload(df, value_col)
    cid = _field(F.col("_v"), "consumer_id")
    tsv = _field(F.col("_v"), "timestamp")
    consumer = F.when(_kind(cid) == "STRING", F.try_variant_get(cid, "$", "string"))
    payload_ts = F.when(_kind(tsv) == "STRING", parse_iso_instant(F.try_variant_get(tsv, "$", "string"), require_offset=True))
    return parsed.select(*[F.col(c) for c in df.columns], consumer.alias("consumer_id"), payload_ts.alias("payload_ts"))


def decode_heartbeats(messages: DataFrame, roster: DataFrame) -> DataFrame:
    """Heartbeats from consumers rostered in their group; bad payloads are skipped.

    ``arrival`` is the broker time, by which heartbeat age is always judged. The roster
    filter is a semi join, so repeated roster rows never multiply beats.
    """
    beats = decode_heartbeat_payloads(messages).where(F.col("consumer_id").isNotNull())
    members = roster.select("group_id", "consumer_id")
    kept = beats.join(members, on=["group_id", "consumer_id"], how="left_semi")
    return kept.select("offset", "group_id", "consumer_id", F.col("broker_ts").alias("arrival"), "payload_ts")
