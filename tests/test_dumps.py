"""Tests for staging, reading and validating dump files. The malformed XML is synthetic test data."""

import json
from dataclasses import replace

import pytest

from tests.helpers import (
    at,
    row_multiset,
    dump_lines,
    collect_row_counts,
    read_staged_bytes,
    simulate_crash,
)
from threadmill.operators.dump_lines import (
    audit_files,
    validate_lines,
    profile_attributes,
)


def read_staged_text(file):
    return read_staged_bytes(file).decode()


def write_uncompressed_dump(tmp_path, site, file_name, lines):
    (tmp_path / "data" / site).mkdir(parents=True, exist_ok=True)
    (tmp_path / "data" / site / file_name).write_bytes("\r\n".join(lines).encode())


def test_invalid_lines_report_first_failed_validation(spark):
    expected_reasons = {
        '<row Id="1" />': None,
        '\t<row Id="1.0" Score="n/a" />': None,
        '<row Id="1" Text="a & b" />': "malformed",
        "<rows>": "malformed",
        '<row CreationDate="x" />': "bad_id",
        '<row Id="1" CreationDate="2023-02-30T00:00:00" UserId="x" />': "bad_time",
        '<row Id="1" OwnerUserId="" />': "bad_number",
    }
    lines_df = dump_lines(
        spark,
        {
            ("a", "Posts.xml"): [*expected_reasons, "<posts>"],
            ("a", "Tags.xml"): ["<row"],
        },
    )
    assert collect_row_counts(
        validate_lines(lines_df), "line_text", "reason"
    ) == row_multiset(*expected_reasons.items())


def test_audit_reports_counts_and_status_per_file(spark):
    files = {
        ("a", "Posts.xml"): [
            '<row Id="1"/>',
            '<row Id="&#49;"/>',
            "<row/>",
            '<row Id="2"/> x',
            " </posts>",
        ],
        ("a", "Users.xml"): ['<row Id="1"/>'],
        ("a", "Comments.xml"): ["</comments>"],
        ("b", "Tags.xml"): ["x"],
    }
    assert collect_row_counts(audit_files(dump_lines(spark, files))) == row_multiset(
        ("a", "Posts.xml", 5, 3, 1, "ok"),
        ("a", "Users.xml", 1, 1, 1, "cut_short"),
        ("a", "Comments.xml", 1, 0, 0, "empty"),
        *(
            ("b", name, 0, 0, 0, "missing")
            for name in ("Posts.xml", "Users.xml", "Comments.xml")
        ),
    )


def test_types_are_inferred_from_all_values(spark):
    files = {
        ("a", "f"): [
            """<row n="1" d="1" big="9223372036854775808" t='2024-01-01T00:00:00' s="1" e="" q='x="1"' />""",
            '<row n="&#50;" N = "x" d="2.0" t="" s="2024-01-01T00:00:00" />',
            '<row n="broken',
            "<row/>",
        ],
        ("b", "f"): ['<row n=" 1" d="-0.5" />'],
    }
    assert collect_row_counts(
        profile_attributes(dump_lines(spark, files)).drop("file_name")
    ) == row_multiset(
        ("a", "n", "bigint", 2, 3, True),
        ("a", "N", "string", 1, 3, False),
        ("a", "d", "double", 2, 3, False),
        ("a", "big", "double", 1, 3, False),
        ("a", "t", "timestamp", 2, 3, False),
        ("a", "s", "string", 2, 3, False),
        ("a", "e", "string", 1, 3, False),
        ("a", "q", "string", 1, 3, False),
        ("b", "n", "string", 1, 1, True),
        ("b", "d", "double", 1, 1, False),
    )
