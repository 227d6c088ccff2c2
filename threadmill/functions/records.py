"""Dump record parsing. A record is a line consisting of one well-formed <row> element, ignoring surrounding whitespace.

Start tags of any length are parsed with a linear-time regular expression. Spark's XML parser would silently skip
records with a long attribute and would match attribute names case-insensitively.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    conv,
    format_string,
    from_xml,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from threadmill.functions.values import bind_once

# From the XML 1.0 grammar: whitespace, names, predefined entities and forbidden characters.
_WHITESPACE_CHARS = " \t\r\n"
_SPACE_PATTERN = f"[{_WHITESPACE_CHARS}]"
_NAME_PATTERN = r"[A-Za-z_:\p{L}][A-Za-z0-9_:.\-·\p{L}\p{M}\p{Nd}]*+"
_ENTITIES = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}
_FORBIDDEN_CHARS = "".join(
    rf"\x{code:02X}" for code in range(32) if chr(code) not in _WHITESPACE_CHARS
)
_NON_CHARACTERS = (chr(0xFFFE), chr(0xFFFF))
# Valid code points in a character reference: 9, 10, 13, and 32 to 0x10FFFF, excluding surrogates, 0xFFFE and 0xFFFF.
_HEX_CODE_PATTERN = r"(?i:[9AD]|[2-9A-F]\p{XDigit}|(?!D[89A-F]..;|FFF[EF];)\p{XDigit}{3,5}|10\p{XDigit}{4})"
_DECIMAL_CODE_PATTERN = (
    r"(?:9|10|13|3[2-9]|[4-9]\d|(?!(?:5529[6-9]|55[3-9]\d\d|56\d{3}|57[0-2]\d\d|573[0-3]\d|5734[0-3]|6553[45]);)"
    r"\d{3,6}|10\d{5}|110\d{4}|111[0-3]\d{3}|11140\d\d|111410\d|111411[01])"
)
_REFERENCE_PATTERN = (
    f"&(?:{'|'.join(_ENTITIES)}|#x0*+{_HEX_CODE_PATTERN}|#0*+{_DECIMAL_CODE_PATTERN});"
)
_VALUE_PATTERN = "|".join(
    f"{quote}(?:[^{quote}<&{_FORBIDDEN_CHARS}]++|{_REFERENCE_PATTERN})*+{quote}"
    for quote in "\"'"
)
# Matches are contiguous: one per attribute, then one from the end of the tag to the end of the text.
_NEXT_TOKEN_PATTERN = rf"(?s)\G(?:\A{_SPACE_PATTERN}*+<row|(?!\A)){_SPACE_PATTERN}*+((?<={_SPACE_PATTERN}){_NAME_PATTERN}{_SPACE_PATTERN}*+={_SPACE_PATTERN}*+(?:{_VALUE_PATTERN})|/?>.*)"
_END_TAG_PATTERN = rf"</row{_SPACE_PATTERN}*>{_SPACE_PATTERN}*\z"
_END_SENTINEL = "threadmill_end_of_line"


def parse_record(line: Column, attributes: Iterable[str] | None = None) -> Column:
    """Parse a line into a map of all attributes, or only the requested ones. Return null if it is not a valid record.

    Names are matched exactly. Values are decoded once and never trimmed.
    """
    return _parse_row_tag(
        line,
        attributes,
        lambda tail: tail.rlike(rf"\A/>{_SPACE_PATTERN}*\z")
        | _is_well_formed_element_tail(tail),
    )


def parse_start_tag(text: Column, attributes: Iterable[str] | None = None) -> Column:
    """Parse a leading well-formed row tag like ``parse_record``, ignoring any text after it."""
    return _parse_row_tag(
        text, attributes, lambda tail: tail.startswith("/>") | tail.startswith(">")
    )


def _parse_row_tag(
    text: Column,
    attributes: Iterable[str] | None,
    is_valid_tail: Callable[[Column], Column],
) -> Column:
    def parse_token(raw_token: Column) -> Column:
        name = btrim(substring_index(raw_token, "=", 1), lit(_WHITESPACE_CHARS))
        return struct(name.alias("name"), raw_token.alias("written"))

    def build_attribute_map(tokens: Column) -> Column:
        has_unique_names = size(array_distinct(tokens["name"])) == size(tokens)
        attribute_tokens = F.slice(tokens, 1, size(tokens) - 1)
        if attributes is not None:
            attribute_tokens = F.filter(
                attribute_tokens, lambda token: token["name"].isin(list(attributes))
            )
        attribute_map = map_from_entries(
            transform(
                attribute_tokens,
                lambda token: struct(
                    token["name"], _decode_attribute_value(token["written"])
                ),
            )
        )
        return when(
            is_valid_tail(try_element_at(tokens, lit(-1))["written"])
            & has_unique_names,
            attribute_map,
        )

    # Map noncharacters to a forbidden control character: the regex runs twice as fast if it only excludes ASCII.
    for non_character in _NON_CHARACTERS:
        text = replace(text, lit(non_character), lit("\x01"))
    return bind_once(
        transform(regexp_extract_all(text, lit(_NEXT_TOKEN_PATTERN), 1), parse_token),
        build_attribute_map,
    )


def _is_well_formed_element_tail(tail: Column) -> Column:
    """Check that a start tag's attributes are followed by '>', well-formed content and the matching end tag.

    Spark's XML parser stops after the first element and ignores trailing text, so it only reaches a sentinel
    inserted before the last end tag if that element spans the whole line.
    """
    tail_with_sentinel = regexp_replace(
        tail, _END_TAG_PATTERN, f"<{_END_SENTINEL}>1</{_END_SENTINEL}></row>"
    )
    element = from_xml(
        concat(lit("<row"), tail_with_sentinel),
        f"{_END_SENTINEL} string",
        {"mode": "PERMISSIVE"},
    )
    return (
        tail.startswith(">")
        & tail.rlike(_END_TAG_PATTERN)
        & element[_END_SENTINEL].isNotNull()
    )


def _decode_attribute_value(raw_attribute: Column) -> Column:
    """Return the decoded value of a well-formed name="value" attribute."""
    quote = when(raw_attribute.endswith('"'), '"').otherwise("'")
    text = raw_attribute
    for count in (-2, 1):
        text = call_function("substring_index", text, quote, lit(count))
    for whitespace in ("\r\n", "\r", "\n", "\t"):
        text = replace(text, lit(whitespace), lit(" "))

    def decode_token(token: Column, index: Column) -> Column:
        reference = substring_index(token, ";", 1)
        number = substr(reference, lit(2))
        code_point = when(
            number.startswith("x"), conv(substr(number, lit(2)), 16, 10)
        ).otherwise(number)
        entity_map = map_from_arrays(
            lit(list(_ENTITIES)), lit(list(_ENTITIES.values()))
        )
        character = coalesce(
            entity_map[reference], format_string("%c", code_point.cast("int"))
        )
        return when(index == 0, token).otherwise(
            concat(character, substr(token, length(reference) + 2))
        )

    # Most references are the angle brackets of HTML tags. Decoding them first cannot create or corrupt other references.
    with_brackets = replace(replace(text, lit("&lt;"), lit("<")), lit("&gt;"), lit(">"))
    decoded = array_join(transform(split(with_brackets, "&"), decode_token), "")
    return when(raw_attribute.contains("&"), decoded).otherwise(text)
