"""Explicit schemas of the datasets; streams and CSV reads never infer types."""

from pyspark.sql import types as T

READING_TOPIC = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

HEARTBEAT_TOPIC = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

STORED_POINTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("bed_number", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("heart_rate", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])

ROSTER = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("consumer_id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
])

ROLE_CHANGES = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("holder", T.StringType()),
])

ZONES = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("lo", T.IntegerType()),
    T.StructField("hi", T.IntegerType()),
])

# The two-column CSV of extracted readings, read back with bed as text.
EXTRACTED_CSV = T.StructType([
    T.StructField("Bed Number", T.StringType()),
    T.StructField("Heart Rate", T.IntegerType()),
])

POINT_ARRAY = T.ArrayType(T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.IntegerType()),
]))
