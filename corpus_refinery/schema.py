"""Declared column sets and constants of the lake tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen columns of a landed document, in their stored order, with declared types.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("dump", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("language_score", T.DoubleType()),
        T.StructField("token_count", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("int_score", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
SILVER_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("cleaned_text", T.StringType())])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
DEAD_LETTER_SCHEMA = T.StructType(
    [
        *SILVER_SCHEMA.fields,
        T.StructField("rejection_reason", T.StringType()),
        T.StructField("failed_rules", T.ArrayType(T.StringType())),
        T.StructField("rejected_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)
DEAD_LETTER_COLUMNS = [f.name for f in DEAD_LETTER_SCHEMA.fields][:-1]

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("execution_timestamp", T.StringType()),
        T.StructField("env_mode", T.StringType()),
        T.StructField("records_processed_clean", T.LongType()),
        T.StructField("records_rejected_dlq", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

# Gate thresholds: cleaned text must be longer than 200 code points and the integer score in 0..5.
MIN_LENGTH = 200
SCORE_MIN = 0
SCORE_MAX = 5

# The one reason text written on every dead-letter row.
REJECTION_REASON = "Failed Invariant Verification (Null values, short text, or out-of-bounds score)"

# Drift minimums for the corpus means of int_score and cleaned length.
MIN_AVG_QUALITY = 2.5
MIN_AVG_CHAR_LENGTH = 500.0

# Compaction target file size: 128 MiB.
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Names of the gate's rules, in the order failed rules are listed.
RULE_NAMES = ("id_not_null", "text_not_null", "min_length", "score_range")
