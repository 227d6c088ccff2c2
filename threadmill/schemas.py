"""Schemas for the XML dump files and the typed tables."""

from dataclasses import dataclass
from typing import Literal, NamedTuple

# IDs are only unique within a site, so every key starts with the site.
USER_KEY = ["site", "user_id"]
OWNER_KEY = ["site", "owner_id"]
POST_KEY = ["site", "post_id"]
FILE_KEY = ["site", "file_name"]

# The post columns required to compute metrics.
POST_FACT_COLUMNS = [*POST_KEY, "owner_id", "created_at", "comment_count"]

# Column holding a post's position in its source XML file. For other sources, the post ID gives the file order.
FILE_POSITION = "file_position"

FieldType = Literal["bigint", "double", "timestamp", "string"]


class Field(NamedTuple):
    """Maps an XML attribute to a column name and data type."""

    attribute: str
    column: str
    kind: FieldType = "string"


@dataclass(frozen=True)
class DumpLayout:
    """The file name and record schema of a dump file.

    ``verbatim`` names an extra column that stores raw attribute values as a JSON object: ``other_attributes``
    for unmapped attributes only, or ``attributes`` for all of them.
    """

    file_name: str
    fields: tuple[Field, ...] = ()
    verbatim: Literal["other_attributes", "attributes"] | None = None

    @property
    def attributes(self) -> list[str]:
        return [field.attribute for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.columns[self.attributes.index("Id")]

    def attribute_names(self, prefix: str = "") -> dict[str, str]:
        """Map each column to its prefixed attribute name, skipping names that would collide with ``site``."""
        names = {field.column: prefix + field.attribute for field in self.fields}
        return {
            column: name for column, name in names.items() if name.lower() != "site"
        }


POSTS_XML = DumpLayout(
    "Posts.xml",
    (
        Field("Id", "post_id", "bigint"),
        Field("PostTypeId", "post_type", "bigint"),
        Field("ParentId", "parent_id", "bigint"),
        Field("AcceptedAnswerId", "accepted_answer_id", "bigint"),
        Field("OwnerUserId", "owner_id", "bigint"),
        Field("CreationDate", "created_at", "timestamp"),
        Field("Score", "score", "bigint"),
        Field("ViewCount", "view_count", "bigint"),
        Field("CommentCount", "comment_count", "bigint"),
        Field("Title", "title"),
        Field("Tags", "tag_list"),
        Field("Body", "body"),
    ),
)

USERS_XML = DumpLayout(
    "Users.xml",
    (
        Field("Id", "user_id", "bigint"),
        Field("AccountId", "account_id", "bigint"),
        Field("DisplayName", "display_name"),
        Field("Reputation", "reputation", "bigint"),
        Field("CreationDate", "created_at", "timestamp"),
        Field("LastAccessDate", "last_access_at", "timestamp"),
        Field("Location", "user_location"),
        Field("AboutMe", "about_me"),
        Field("WebsiteUrl", "website_url"),
    ),
)

COMMENTS_XML = DumpLayout(
    "Comments.xml",
    (
        Field("Id", "comment_id", "bigint"),
        Field("PostId", "post_id", "bigint"),
        Field("UserId", "user_id", "bigint"),
        Field("CreationDate", "created_at", "timestamp"),
        Field("Score", "score", "bigint"),
        Field("Text", "comment_text"),
    ),
)

VOTES_XML = DumpLayout(
    "Votes.xml",
    (
        Field("Id", "vote_id", "bigint"),
        Field("PostId", "post_id", "bigint"),
        Field("VoteTypeId", "vote_type", "bigint"),
        Field("UserId", "user_id", "bigint"),
        Field("CreationDate", "created_at", "timestamp"),
        Field("BountyAmount", "bounty_amount", "bigint"),
    ),
)

LAYOUTS = {
    layout.file_name: layout
    for layout in (POSTS_XML, USERS_XML, COMMENTS_XML, VOTES_XML)
}

# The source dump layout for each typed table.
TABLE_LAYOUTS = {
    "site_posts": POSTS_XML,
    "site_users": USERS_XML,
    "site_comments": COMMENTS_XML,
    "site_votes": VOTES_XML,
}

# The files that every site is expected to have.
REQUIRED_FILES = ("Comments.xml", "Posts.xml", "Users.xml")

# Codes used in the post_type and vote_type columns.
QUESTION, ANSWER = 1, 2
UP_VOTE, DOWN_VOTE = 2, 3

_POST_SCHEMA = (
    "post_id bigint, site string, post_type int, parent_id bigint, accepted_answer_id bigint, "
    "owner_id bigint, created_at timestamp_ntz, score bigint, view_count bigint, comment_count bigint, "
    "title string, tag_list string, body string"
)
_USER_SCHEMA = (
    "user_id bigint, site string, account_id bigint, display_name string, reputation bigint, "
    "created_at timestamp_ntz, last_access_at timestamp_ntz, user_location string, about_me string"
)
_LINE_SCHEMA = "site string, file_name string, line_no bigint, line_text string"
_CHANGE_SCHEMA = (
    "change_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "site_posts": _POST_SCHEMA,
    "site_users": _USER_SCHEMA,
    "site_comments": (
        "comment_id bigint, site string, post_id bigint, user_id bigint, created_at timestamp_ntz, "
        "score bigint, comment_text string"
    ),
    "site_votes": (
        "vote_id bigint, site string, post_id bigint, vote_type int, user_id bigint, "
        "created_at timestamp_ntz, bounty_amount bigint"
    ),
    "post_feed": f"{_CHANGE_SCHEMA}, {_POST_SCHEMA}",
    "user_feed": f"{_CHANGE_SCHEMA}, {_USER_SCHEMA}",
    "dump_lines": _LINE_SCHEMA,
    "next_dump_lines": _LINE_SCHEMA,
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "archive_members": "archive_url string, member_name string, size_bytes bigint, modified_at timestamp_ntz",
    "topic_messages": (
        "msg_offset bigint, msg_partition int, sent_at timestamp_ntz, msg_key string, msg_value string"
    ),
    "pages": "page_id bigint, url string, html string",
}
