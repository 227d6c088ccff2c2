"""End-to-end tests for the CLI commands on a single small site."""

from datetime import date
from pathlib import Path

import pytest

from tests.helpers import at, change, comment, dump_lines, post, table, user
from threadmill.cli import COMMANDS, main
from threadmill.sources.tables import get_table_path
from threadmill.streaming.posts import PostSessionizer

SITE_FILES = {
    "Users.xml": b'<users>\n<row Id="1" DisplayName="Ann" />\n<row Id="2" />\n</users>',
    "Posts.xml": b'<row Id="7" OwnerUserId="1" CreationDate="2024-05-20T10:00:00" CommentCount="1" />',
}
RULE_OPTIONS = ["--as-of", "2024-06-01T12:00", "--days", "30"]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def staged(tmp_path):
    (tmp_path / "data/a").mkdir(parents=True)
    for name, content in SITE_FILES.items():
        (tmp_path / "data/a" / name).write_bytes(content)
    return ["--data-folder", tmp_path / "data"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write a dump with a post by user 1, and change feeds that delete it, insert a post by user 2 and add user 3."""
    rows_by_table = {
        "site_users": [user(1, last_access_at="2024-05-30"), user(2)],
        "site_posts": [post(7, 1, "2024-05-20 10:00", 1)],
        "site_comments": [comment(1, 7, 2, "2024-05-20 11:00")],
        "post_feed": [
            change(1, "delete", "2024-06-02", post(7, None)),
            change(2, "insert", "2024-06-03", post(8, 2, "2024-06-03")),
        ],
        "user_feed": [change(1, "insert", "2024-06-02", user(3))],
    }
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in rows_by_table.items():
        table(spark, name, rows).coalesce(1).write.parquet(
            get_table_path(tables_dir, name)
        )
    return ["--tables", tables_dir]


@pytest.fixture
def to_database(database, table_name):
    return ["--jdbc-url", database.url, "--table", table_name, "--connections", 2]


@pytest.fixture
def unpacked(spark, tmp_path):
    files = {
        ("a", name): content.decode().split("\n")
        for name, content in SITE_FILES.items()
    }
    dump_lines(spark, files | {("a", "Votes.xml"): ["<votes>"]}).write.parquet(
        str(tmp_path / "lines")
    )
    return ["--unpacked", tmp_path / "lines", "--staging-root", tmp_path]


def test_every_command_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []
