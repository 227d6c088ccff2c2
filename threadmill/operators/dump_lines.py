"""Parse, validate and profile dump files, given as rows with site, file_name and line_text."""

import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    length,
    lit,
    ltrim,
    map_entries,
    map_filter,
    to_json,
    when,
)

from threadmill.functions.records import parse_record
from threadmill.functions.values import (
    with_pushdown_barrier,
    to_double,
    to_integer,
    parse_as_type,
    to_time,
)
from threadmill.schemas import FILE_KEY, LAYOUTS, REQUIRED_FILES, DumpLayout, Field

# Attributes that joins and metrics depend on. They must be integers when present.
VALIDATED_NUMERIC_ATTRIBUTES = (
    "OwnerUserId",
    "CommentCount",
    "PostId",
    "UserId",
    "Reputation",
)
MAX_INFERRED_COLUMNS = 500

# Bit flags for the value types observed in an attribute.
_INTEGER, _DECIMAL, _TIME, _TEXT = 1, 2, 4, 8
# Maximum length, in characters, of a decimal number that fits in a double without losing precision.
_DOUBLE_DIGITS = 16


def _with_parsed_record(
    lines: DataFrame, attributes: Sequence[str] | None, parser: Callable = parse_record
) -> DataFrame:
    return lines.select(
        "*", with_pushdown_barrier(parser(col("line_text"), attributes)).alias("record")
    )


def _has_record_prefix() -> Column:
    return ltrim("line_text", lit(" \t")).startswith("<row")


def _is_record() -> Column:
    return col("record").isNotNull()


def _get_attribute(name: str) -> Column:
    return col("record")[name]


def parse_records(
    lines: DataFrame, layout: DumpLayout, parser: Callable = parse_record
) -> DataFrame:
    """Replace line_text with the layout's typed columns. Invalid values become null.

    Malformed lines with a record prefix are flagged ``is_broken`` and have null values. Other non-record lines
    are dropped.
    """
    parsed_columns = [
        parse_as_type(_get_attribute(field.attribute), field.kind).alias(field.column)
        for field in layout.fields
    ]
    if layout.verbatim:
        excluded_attributes = (
            layout.attributes if layout.verbatim == "other_attributes" else []
        )
        raw_attributes = map_filter(
            "record", lambda name, _: ~name.isin(excluded_attributes)
        )
        parsed_columns.append(to_json(raw_attributes).alias(layout.verbatim))
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    parsed = _with_parsed_record(
        lines, None if layout.verbatim else layout.attributes, parser
    )
    return parsed.filter(_is_record() | _has_record_prefix()).select(
        *passthrough_columns, *parsed_columns, (~_is_record()).alias("is_broken")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of known dump files that have a record prefix, with a failure ``reason`` (null if valid)."""

    def is_unparseable(name: str, parser) -> Column:
        return _get_attribute(name).isNotNull() & parser(_get_attribute(name)).isNull()

    reason = (
        when(~_is_record(), "malformed")
        .when(to_integer(_get_attribute("Id")).isNull(), "bad_id")
        .when(is_unparseable("CreationDate", to_time), "bad_time")
        .when(
            reduce(
                or_,
                (
                    is_unparseable(name, to_integer)
                    for name in VALIDATED_NUMERIC_ATTRIBUTES
                ),
            ),
            "bad_number",
        )
    )
    record_lines = lines.filter(col("file_name").isin(*LAYOUTS) & _has_record_prefix())
    return (
        _with_parsed_record(
            record_lines, ["Id", "CreationDate", *VALIDATED_NUMERIC_ATTRIBUTES]
        )
        .withColumn("reason", reason)
        .drop("record")
    )


def audit_files(
    lines: DataFrame, required_files: Sequence[str] = REQUIRED_FILES
) -> DataFrame:
    """Return counts and a status (missing, cut_short, empty or ok) for each site and required file."""
    expected_files = (
        lines.select("site")
        .distinct()
        .withColumn("file_name", explode(lit(list(required_files))))
    )
    file_stats = (
        _with_parsed_record(
            lines.filter(col("file_name").isin(*required_files)), ["Id"]
        )
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("n_lines"),
            count_if(_is_record()).alias("n_records"),
            count_distinct(when(_is_record(), _get_attribute("Id"))).alias("n_ids"),
            bool_or(ltrim("line_text", lit(" \t")).startswith("</")).alias("closed"),
        )
    )
    status = (
        when(col("n_lines") == 0, "missing")
        .when(~col("closed"), "cut_short")
        .when(col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    return (
        expected_files.join(file_stats, FILE_KEY, "left")
        .fillna(0)
        .withColumn("status", status)
        .drop("closed")
    )


def _classify_attributes(lines: DataFrame) -> DataFrame:
    """Explode records into one row per attribute with its ``kind`` type flag, plus one null-named row per record."""
    value = col("entry.value")
    type_flag = (
        when(value == "", 0)
        .when(value.contains("T") & to_time(value).isNotNull(), _TIME)
        .when(~value.contains(".") & to_integer(value).isNotNull(), _INTEGER)
        .when(to_double(value).isNotNull(), _DECIMAL)
        .otherwise(_TEXT)
    )
    entries = array_append(
        map_entries("record"), lit(None).cast("struct<key string, value string>")
    )
    return (
        _with_parsed_record(lines, None)
        .filter(_is_record())
        .select(*FILE_KEY, explode(entries).alias("entry"))
        .select(
            *FILE_KEY,
            col("entry.key").alias("attribute_name"),
            value,
            type_flag.alias("kind")
        )
    )


def _infer_type() -> Column:
    type_mask = bit_or("kind")
    return (
        when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_DECIMAL, _DECIMAL | _INTEGER), "double")
        .when(type_mask == _TIME, "timestamp")
        .otherwise("string")
    )


def profile_attributes(lines: DataFrame) -> DataFrame:
    """Infer the type of each file's attributes from all their values, and flag type mismatches across sites.

    The windows run over the aggregate, which has one row per site, file and attribute.
    """
    name = col("attribute_name")
    inferred_type = col("inferred_type")
    file_window = Window.partitionBy(*FILE_KEY)
    cross_site_window = Window.partitionBy("file_name", name)
    return (
        _classify_attributes(lines)
        .groupBy(*FILE_KEY, name)
        .agg(_infer_type().alias("inferred_type"), count("*").alias("n_present"))
        .withColumn("n_records", F.max("n_present").over(file_window))
        .filter(name.isNotNull())
        .withColumn(
            "type_differs",
            F.min(inferred_type).over(cross_site_window)
            != F.max(inferred_type).over(cross_site_window),
        )
    )


def extend_layout(layout: DumpLayout, lines: DataFrame) -> DumpLayout:
    """Extend ``layout`` with the other attributes found in ``lines``, using inferred types and snake_case names.

    An attribute stays a string if a numeric cast would be lossy for any value, such as '00123'. If there are more
    than ``MAX_INFERRED_COLUMNS``, the most frequent get columns and the rest go to ``other_attributes``.
    """
    name = col("attribute_name")
    value = col("value")
    type_flag = col("kind")
    exceeds_precision = (type_flag == _DECIMAL) & (length(value) > _DOUBLE_DIGITS)
    is_lossy_cast = exceeds_precision | type_flag.isin(
        _INTEGER, _DECIMAL
    ) & value.rlike(r"^-?0\d")
    new_attributes = (
        _classify_attributes(lines)
        .filter(name.isNotNull() & ~name.isin(layout.attributes))
        .groupBy(name)
        .agg(
            when(bool_or(is_lossy_cast), "string").otherwise(_infer_type()),
            count("*").alias("n_present"),
        )
        .orderBy(desc("n_present"), name)
        .take(MAX_INFERRED_COLUMNS + 1)
    )
    fields = list(layout.fields)
    used_names = {*FILE_KEY, "is_broken", "other_attributes", *layout.columns}
    for attribute, inferred_type, _ in sorted(new_attributes[:MAX_INFERRED_COLUMNS]):
        column = re.sub(r"\W|(?<=[a-z0-9])(?=[A-Z])", "_", attribute).lower()
        while column in used_names:
            column += "_"
        used_names.add(column)
        fields.append(Field(attribute, column, inferred_type))
    overflow_column = (
        "other_attributes" if len(new_attributes) > MAX_INFERRED_COLUMNS else None
    )
    return replace(
        layout, fields=tuple(fields), verbatim=layout.verbatim or overflow_column
    )
