"""Column expressions for parsing and cleaning HTML in post bodies and mirror listings."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    conv,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
)

# Matches a tag, or an unclosed '<' and the rest of its line, captured so the replacement can restore them.
# Consuming the rest of the line in one step keeps matching linear for lines with many '<' characters. The '<' is
# captured in a lookbehind so the pattern starts with a literal, which is much faster to search for.
TAG_OR_UNCLOSED_PATTERN = r"<(?:[^>\n]*>|(?<=(<))([^\n]*))"

# Inside a tag, a quoted attribute value may contain '>'.
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+>"""
_CELL_START_PATTERN = rf"(?is)<td(?=[\s/>]){_TAG_TAIL_PATTERN}"
# A cell's end tag is optional in HTML; the next cell, the next row or the end of the table closes it implicitly.
_CELL_PATTERN = rf"{_CELL_START_PATTERN}((?:[^<]+|<(?!/?(?:td|th|tr|table)[\s/>]))*+)"
_COMMENT_PATTERN = r"(?s)<!--.*?-->"
_HTML_ENTITIES_JSON = json.dumps(
    {f"&{name}": text for name, text in html5.items() if name.endswith(";")}
)


def strip_tags(text: Column) -> Column:
    """Remove each span from '<' to the next '>' unless it contains a line feed. Preserve entities and other text."""
    return regexp_replace(text, TAG_OR_UNCLOSED_PATTERN, "$1$2")


def decode_html_entities(text: Column) -> Column:
    """Decode decimal, hexadecimal and named entities ('&#233;', '&#xE9;', '&eacute;') in a single pass."""

    def decode_token(token: Column) -> Column:
        code_point = coalesce(
            regexp_extract(token, r"^&#([0-9]+);", 1).try_cast("int"),
            conv(
                regexp_extract(token, r"^&#[xX]0*(\p{XDigit}{1,7});", 1), 16, 10
            ).try_cast("int"),
        )
        is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
            0xD800, 0xDFFF
        )
        entity_map = from_json(lit(_HTML_ENTITIES_JSON), "map<string, string>")
        decoded = when(is_valid_code_point, format_string("%c", code_point)).otherwise(
            try_element_at(entity_map, token)
        )
        return coalesce(when(token.startswith("&"), decoded), token)

    tokens = split(text, "(?=&)|(?<=;)")
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def has_table_cell(html: Column) -> Column:
    return regexp_replace(html, _COMMENT_PATTERN, "").rlike(_CELL_START_PATTERN)


def extract_table_cells(html: Column) -> Column:
    """Return the untrimmed text of every td cell in document order, with tags stripped and entities decoded."""
    cells = regexp_extract_all(
        regexp_replace(html, _COMMENT_PATTERN, ""), lit(_CELL_PATTERN), 1
    )
    tag_pattern = f"</?[A-Za-z]{_TAG_TAIL_PATTERN}"
    return transform(
        cells, lambda cell: decode_html_entities(regexp_replace(cell, tag_pattern, ""))
    )


def extract_hrefs(html: Column) -> Column:
    """Return the raw value of every href="..." attribute in document order."""
    return regexp_extract_all(html, lit('href="([^"]*)"'), 1)


def parse_tag_list(tag_list: Column) -> Column:
    """Return the distinct tags from a list formatted as '<a><b>' or '|a|b|'."""
    return array_distinct(regexp_extract_all(tag_list, lit("[^<>|]+"), 0))
