"""Strict parsers from strings to typed values. Invalid input yields null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    explode,
    floor,
    format_string,
    lit,
    position,
    regexp_extract,
    substring_index,
    transform,
    try_add,
    try_multiply,
    when,
)

from threadmill.schemas import FieldType

_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_SIZE_UNITS = "BKMGT"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters on it are not pushed below its projection.

    The optimizer inlines a projected expression into every filter that references it. It does not inline
    through a generator, so an expensive parse wrapped in one runs once per row.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced for every element of an array."""
    return transform(array(value), lambda bound: func(bound))[0]


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts a trailing '.0', as written by tools that store IDs as floats."""
    return when(
        text.rlike(r"^-?[0-9]+(\.0)?\z"),
        substring_index(text, ".", 1).try_cast("bigint"),
    )


def to_double(text: Column) -> Column:
    """Parse a decimal number. Scientific notation is not accepted."""
    return when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def to_time(text: Column) -> Column:
    """Parse a timestamp such as 2011-05-24T18:52:10, with up to six fractional digits."""
    pattern = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_as_type(text: Column, field_type: FieldType) -> Column:
    parsers = {"bigint": to_integer, "double": to_double, "timestamp": to_time}
    return text if field_type == "string" else parsers[field_type](text)


def parse_listing_time(text: Column) -> Column:
    """Parse a directory listing timestamp such as 04-Jun-2024 11:23."""
    month = array_position(lit(_MONTHS), text.substr(4, 3))
    iso = format_string(
        "%s-%02d-%sT%s:00",
        text.substr(8, 4),
        month,
        text.substr(1, 2),
        text.substr(13, 5),
    )
    return when(text.rlike(r"^\d\d-\w{3}-\d{4} \d\d:\d\d\z"), to_time(iso))


def parse_listing_size(text: Column) -> Column:
    """Parse a directory listing size such as 39.3M into bytes, rounding down. Units are powers of 1024."""
    pattern = rf"^([0-9]+)(\.[0-9]+)?([{_SIZE_UNITS}])\z"
    integer_part, fraction, suffix = (
        regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    unit = F.pow(lit(1024), position(suffix, lit(_SIZE_UNITS)) - 1).cast(
        "decimal(13, 0)"
    )
    fraction_bytes = floor(
        concat(lit("0"), fraction).try_cast("decimal(24, 23)") * unit
    ).cast("bigint")
    return try_add(
        try_multiply(integer_part.try_cast("bigint"), unit.cast("bigint")),
        fraction_bytes,
    )
