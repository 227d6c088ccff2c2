"""Naming conventions for archives and their members."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, left, length, lit, substring_index, when

# A site's archive is named <site>.7z. Members are staged if the start of their name matches the regex below.
# The unescaped dots match any character except a line feed, and any suffix is allowed.
ARCHIVE_SUFFIX = ".7z"
DEFAULT_MEMBER_PATTERN = "Comments.xml|Posts.xml|Users.xml"

# Subfolder of the staging root that contains the site folders.
DATA_FOLDER = "data"


def extract_last_path_segment(url: Column) -> Column:
    return substring_index(url, "/", -1)


def is_archive(url: Column) -> Column:
    return url.endswith(ARCHIVE_SUFFIX)


def extract_archive_site(url: Column) -> Column:
    """Return the site name from an archive URL, or null for any other URL."""
    file_name = extract_last_path_segment(url)
    return when(
        is_archive(url), left(file_name, length(file_name) - len(ARCHIVE_SUFFIX))
    )


def matches_member_pattern(
    name: Column, member_pattern: str = DEFAULT_MEMBER_PATTERN
) -> Column:
    return name.rlike(f"(?d)^(?:{member_pattern})")


def build_exact_match_pattern(names: Iterable[str]) -> str:
    """Build a pattern for ``matches_member_pattern`` that matches only the given names."""
    return rf"(?:{'|'.join(map(re.escape, names))})\z"


def target_path(site: Column, file_name: Column) -> Column:
    """Return a file's staging path, relative to the staging root."""
    return concat_ws("/", lit(DATA_FOLDER), site, file_name)
