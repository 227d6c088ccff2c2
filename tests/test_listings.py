"""Tests for mirror listings and the jobs that take archive URLs as input."""

from tests.helpers import (
    at,
    row_multiset,
    dump_lines,
    build_listing_html,
    page,
    collect_row_counts,
    table,
)
from threadmill.operators import listings


def unpacked(spark, **user_ids_by_site):
    """Build dump lines for each site, containing the given users and one post owned by user 1."""
    user_files = {
        (site, "Users.xml"): [f'<row Id="{n}" UpVotes="0{n}" />' for n in ids]
        for site, ids in user_ids_by_site.items()
    }
    return dump_lines(
        spark,
        user_files
        | {
            (site, "Posts.xml"): ['<row OwnerUserId="1" />']
            for site in user_ids_by_site
        },
    )


def test_selects_latest_usable_archive_per_site(spark):
    may, june, july = (f"01-{month}-2024 00:00" for month in ("May", "Jun", "Jul"))
    pages = [
        page(
            1,
            1,
            build_listing_html(("a.7z", may, "1K"), ("b.7z", "unknown", "-")),
            "http://1/",
        ),
        page(
            2,
            1,
            build_listing_html(("a.7z", june, "2K"), ("c.7z", june, "1K")),
            "http://2/",
        ),
        page(3, 2, None, "http://2/"),
        page(4, 1, build_listing_html(("a.7z", july, "3K")), "http://3/"),
    ]
    members = [
        {"archive_url": f"http://{name}", "member_name": "Posts.xml"}
        for name in ("3/a.7z", "2/c.7z")
    ]
    latest_df = listings.select_latest_archives(
        table(spark, "listing_pages", pages), table(spark, "archive_members", members)
    )
    assert collect_row_counts(
        latest_df, "site", "archive_url", "n_mirrors", "oldest_at"
    ) == row_multiset(
        ("a", "http://2/a.7z", 2, at("2024-05-01")), ("b", "http://1/b.7z", 1, None)
    )


def test_detects_listing_changes_across_many_fetches_of_one_folder(
    spark, like_large_data
):
    pages = [
        page(n, 1, build_listing_html(("a.7z", f"d{n // 7}", "1K")))
        for n in range(1200)
    ]
    changes_df = listings.diff_archive_listings(table(spark, "listing_pages", pages))
    assert collect_row_counts(changes_df, "page_id", "change_kind") == row_multiset(
        (0, "new"), *((n, "changed") for n in range(7, 1200, 7))
    )
