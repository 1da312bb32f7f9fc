"""Parsing and validation of delivered telemetry files, each with its own CSV header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)

from fleetwatt.functions.parsing import csv_fields, split_csv_lines, parse_as
from fleetwatt.operators import quality
from fleetwatt.schemas import KEY, MEASURES, OBSERVATIONS
from fleetwatt.session import get_shuffle_parallelism
from fleetwatt.sources.csv_files import header_name

RECORD_COLUMNS = [*KEY, *MEASURES]
REQUIRED_HEADER = [header_name(column) for column in RECORD_COLUMNS]

_BLOCK_LINES = 500


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each record into a typed row with ``file_id`` and ``record_no``, without validation.

    Files are repartitioned in blocks of lines, so even a single large file is parsed in parallel.
    """
    files = deliveries.select(
        "file_id",
        _parse_header().alias("header"),
        split_csv_lines("csv_text").alias("lines"),
    )
    block_starts = sequence(lit(2), greatest(size("lines"), lit(2)), lit(_BLOCK_LINES))
    blocks = transform(
        block_starts, lambda start: F.slice("lines", start, _BLOCK_LINES)
    )
    column_indices = array(
        *[array_position("header", name) - 1 for name in REQUIRED_HEADER]
    )
    lines = (
        files.withColumn("at", column_indices.cast("array<int>"))
        .select("file_id", "at", posexplode(blocks).alias("block_no", "block"))
        .repartition(
            get_shuffle_parallelism(deliveries.sparkSession), "file_id", "block_no"
        )
        .select(
            "file_id", "at", "block_no", posexplode("block").alias("line_no", "line")
        )
    )
    record_no = col("block_no").cast("long") * _BLOCK_LINES + col("line_no") + 1
    raw_records = lines.select(
        "file_id",
        record_no.alias("record_no"),
        "at",
        csv_fields("line").alias("fields"),
    )
    string_cols = {
        name: nullif(get("fields", col("at")[index]), lit(""))
        for index, name in enumerate(RECORD_COLUMNS)
    }
    typed_cols = [
        parse_as(name, OBSERVATIONS.columns[name]).alias(name)
        for name in RECORD_COLUMNS
    ]
    return raw_records.withColumns(string_cols).select(
        "file_id", "record_no", *typed_cols
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one validation result per file. Quality metrics are null for incomplete headers."""
    counts = quality.quality_counts(parse_deliveries(deliveries), ["file_id"])
    has_required_columns = size("missing_columns") == 0
    metric_cols = ["bad_rows", "duplicate_rows", "null_cells"]
    return (
        _find_missing_columns(deliveries)
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "missing_columns",
            zeroifnull("row_count").alias("row_count"),
            *[
                when(has_required_columns, zeroifnull(name)).alias(name)
                for name in metric_cols
            ],
            (has_required_columns & (zeroifnull("bad_rows") == 0)).alias("accepted"),
        )
    )


def get_rejected_deliveries(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Return each rejected file with the reason. ``records`` holds the parsed deliveries."""
    header_checks = _find_missing_columns(deliveries)
    validation_results = header_checks.join(
        quality.broken_rules(records, "file_id"), "file_id", "left"
    )
    header_error = concat(lit("header lacks "), array_join("missing_columns", ", "))
    record_error = concat(lit("records break "), array_join("broken_rules", ", "))
    reason = when(size("missing_columns") > 0, header_error).otherwise(record_error)
    return validation_results.select(
        "file_id", "file_name", reason.alias("reason")
    ).dropna(subset="reason")


def _parse_header() -> Column:
    """Parse column names from the first non-empty line, skipping any byte order mark."""
    text = coalesce("csv_text", lit(""))
    return csv_fields(regexp_extract(text, r"\A\uFEFF?[\r\n]*+([^\r\n]*+)", 1))


def _find_missing_columns(deliveries: DataFrame) -> DataFrame:
    missing = array_except(lit(sorted(REQUIRED_HEADER)), _parse_header())
    return deliveries.select("file_id", "file_name", missing.alias("missing_columns"))
