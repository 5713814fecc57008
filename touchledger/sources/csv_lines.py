"""Strict line-by-line parsing of incoming CSV files.

Spark's CSV reader is permissive: it repairs quotes, trims numbers and accepts NaN. Raw ingestion must reject
such lines instead, and a malformed line must never consume the next one, so lines are validated with built-in
string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructField, StructType

from touchledger.functions.columns import (
    column_map,
    aliased_columns,
    string_literals_sql,
)
from touchledger.operators.groups import GroupedRows, position
from touchledger.operators.skew import lookup_join
from touchledger.sources.schemas import LANDING_LINES

LINE_COLUMNS = tuple(LANDING_LINES.names)

# Spark reports paths as URIs, where a plus sign is literal and must not be decoded as a space.
_FILE_METADATA_EXPRS = {
    "file_name": "url_decode(replace(_metadata.file_name, '+', '%2B'))",
    "target": "element_at(split(_metadata.file_path, '/'), -2)",
}
_FILE_BUCKET_SQL = "pmod(xxhash64(_metadata.file_path), 4096)"
_MODIFIED_AT_SQL = "unix_micros(_metadata.file_modification_time)"

# A quoted field with its inner quotes doubled, an unquoted field, or an empty one. Possessive quantifiers keep
# matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
_VALID_QUOTING_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Accepted text format for each data type.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "boolean": r"(?i)true|false",
    "int": r"-?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN} \d\d:\d\d:\d\d",
}


def _fields_sql() -> str:
    """Build SQL to split a line into unquoted fields; null on invalid quoting. Quote-free lines skip the regex."""
    raw_fields = f"regexp_extract_all(line_text || ',', {string_literals_sql(f'({_FIELD_PATTERN}),')}, 1)"
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return (
        """CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',', -1)"""
        f" WHEN line_text RLIKE {string_literals_sql(_VALID_QUOTING_PATTERN)} THEN transform({raw_fields}, field -> {unquoted}) END"
    )


def _value_sql(text_sql: str, field: StructField) -> str:
    """Build SQL to cast text to the field's type; null if the text is empty or invalid."""
    type_name = field.dataType.simpleString()
    if type_name == "string":
        return f"if({text_sql} = '', NULL, {text_sql})"
    pattern = string_literals_sql(rf"^(?:{_TYPE_PATTERNS[type_name]})\z")
    cast_sql = f"try_cast({text_sql} AS {type_name})"
    is_finite = (
        f"abs({cast_sql}) < double('infinity')" if type_name == "double" else "true"
    )
    return f"if({text_sql} RLIKE {pattern} AND {is_finite}, {cast_sql}, NULL)"


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into the schema's columns and add a rejection ``reason``, which is null for valid lines."""
    field_exprs = {
        field.name: f"get(fields, {index})" for index, field in enumerate(schema)
    }
    parse_error_cases = " ".join(
        f"WHEN {name} IS NULL AND {text_sql} <> '' THEN 'unreadable_{name}'"
        for name, text_sql in field_exprs.items()
    )
    reason_sql = (
        "CASE WHEN fields IS NULL THEN 'broken_quoting'"
        f" WHEN size(fields) <> {len(schema)} THEN 'wrong_field_count' {parse_error_cases} END"
    )
    return (
        # A generator is evaluated once per line, whereas a plain column would be inlined into every downstream filter.
        lines.withColumn("fields", expr(f"explode(array({_fields_sql()}))"))
        .withColumns(
            column_map(
                **{
                    field.name: _value_sql(field_exprs[field.name], field)
                    for field in schema
                }
            )
        )
        .withColumn("reason", expr(reason_sql))
        .drop("fields")
    )


def read_csv_folder(
    spark: SparkSession, folder: str, known_files: DataFrame | None = None
) -> DataFrame:
    """Read the lines of ``<folder>/<target>/*.csv`` (optionally compressed) with the ``landing_lines`` schema.

    Large files are read in splits, and their lines are numbered across splits. Files whose ``file_name`` and
    ``target`` are in ``known_files`` are excluded. They are pruned without being opened, unless they are at least as
    recent as the oldest new file and share one of a fixed number of hash buckets with a new file.
    """
    path_glob = f"{folder}/*/*.csv*"
    file_key = list(_FILE_METADATA_EXPRS)
    order_cols = aliased_columns(
        split_start="_metadata.file_block_start",
        place_in_split="monotonically_increasing_id()",
    )
    raw_lines = spark.read.text(path_glob)
    if known_files is not None:
        listing = spark.read.load(path_glob, "binaryFile").select(
            *aliased_columns(
                bucket=_FILE_BUCKET_SQL,
                changed=_MODIFIED_AT_SQL,
                **_FILE_METADATA_EXPRS,
            )
        )
        new_files = listing.join(known_files, file_key, "left_anti")
        buckets, min_modified_at = new_files.agg(
            collect_set("bucket"), F.min("changed")
        ).first()
        raw_lines = raw_lines.where(
            expr(_FILE_BUCKET_SQL).isin(buckets)
            & (expr(_MODIFIED_AT_SQL) >= min_modified_at)
        )
    lines = raw_lines.select(
        *aliased_columns(**_FILE_METADATA_EXPRS, line_text="value"), *order_cols
    )
    if known_files is not None:
        lines = lookup_join(lines, known_files.select(*file_key), file_key, "left_anti")
    numbered_lines = GroupedRows.of(lines, *file_key).windowed(
        ("split_start", "place_in_split"), line_no=position()
    )
    return numbered_lines.rows().select(*LINE_COLUMNS)
