"""Declared schemas of the refinery's inputs, for reading JSON lines without
inference (inference reads the data twice and guesses types from a sample)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

META = StructType(
    [
        StructField("title", StringType()),
        StructField("license", StringType()),
        StructField("charset", StringType()),
    ]
)


def crawl_schema() -> StructType:
    return StructType(
        [
            StructField("doc_id", LongType()),
            StructField("shard", IntegerType()),
            StructField("source", StringType()),
            StructField("url", StringType()),
            StructField("lang_hint", StringType()),
            StructField("text", StringType()),
            StructField("crawl_ts", TimestampType()),
            StructField("meta", META),
        ]
    )


def web_schema() -> StructType:
    return StructType(
        [
            StructField("rec_id", StringType()),
            StructField("warc_date", TimestampType()),
            StructField("target_uri", StringType()),
            StructField("content", StringType()),
            StructField("lang_hint", StringType()),
            StructField("warnings", ArrayType(StringType())),
        ]
    )


def book_schema() -> StructType:
    return StructType(
        [
            StructField("book_id", StringType()),
            StructField("title", StringType()),
            StructField("lang", StringType()),
            StructField("text", StringType()),
        ]
    )


CRAWL_SCHEMA = crawl_schema()
WEB_SCHEMA = web_schema()
BOOK_SCHEMA = book_schema()

# Microsecond timestamps survive a JSON round trip only with an explicit format.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
