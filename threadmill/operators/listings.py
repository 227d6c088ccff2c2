"""Use mirror listings and archive member lists to find available archives, detect changes and plan staging.

A listing is an HTML table with three cells per row: name, date and size. Its first row links to the parent
directory. A page with no cells is treated as a failed fetch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    get,
    ifnull,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from threadmill.functions import urls
from threadmill.functions.markup import (
    has_table_cell,
    extract_hrefs,
    extract_table_cells,
)
from threadmill.functions.values import (
    with_pushdown_barrier,
    parse_listing_size,
    parse_listing_time,
)
from threadmill.operators.keys import latest
from threadmill.operators.ordered import running_min, with_running_aggregates
from threadmill.operators.skew import HotKeys
from threadmill.schemas import REQUIRED_FILES, POSTS_XML, USERS_XML

CELLS_PER_ROW = 3

_FETCH_ORDER = ["fetched_at", "page_id"]


def _filter_successful_fetches(pages: DataFrame) -> DataFrame:
    return pages.filter(has_table_cell(col("html")))


def _extract_listed_files(pages: DataFrame) -> DataFrame:
    """Explode each page's html into one row per listed file: entry_no, file_name, date_text and size_text."""
    cells = col("cells")

    def build_entry(row_offset: Column) -> Column:
        return struct(
            (row_offset / CELLS_PER_ROW).cast("int").alias("entry_no"),
            substring_index(get(cells, row_offset), " ", 1).alias("file_name"),
            ifnull(get(cells, row_offset + 1), lit("")).alias("date_text"),
            ifnull(get(cells, row_offset + 2), lit("")).alias("size_text"),
        )

    row_offsets = sequence(lit(CELLS_PER_ROW), size(cells) - 1, lit(CELLS_PER_ROW))
    entries = when(size(cells) > CELLS_PER_ROW, transform(row_offsets, build_entry))
    parsed = pages.withColumn(
        "cells", with_pushdown_barrier(extract_table_cells(col("html")))
    )
    return parsed.select("*", inline(entries)).drop("html", "cells")


def parse_listing_entries(pages: DataFrame) -> DataFrame:
    """Parse each page into one typed row per listed file. ``site`` is set for archives only."""
    file_url = concat("url", "file_name")
    return _extract_listed_files(pages).select(
        "page_id",
        "entry_no",
        "file_name",
        file_url.alias("file_url"),
        urls.extract_archive_site(file_url).alias("site"),
        parse_listing_time(col("date_text")).alias("modified_at"),
        parse_listing_size(col("size_text")).alias("size_bytes"),
    )


def current_archives(pages: DataFrame) -> DataFrame:
    """Return the archives in each directory's latest successful fetch: archive_url, site, modified_at and size_bytes."""
    return (
        parse_listing_entries(
            latest(_filter_successful_fetches(pages), ["url"], _FETCH_ORDER)
        )
        .dropna(subset=["site"])
        .groupBy(col("file_url").alias("archive_url"), "site")
        .agg(
            min_by(
                struct("modified_at", "size_bytes"), struct("page_id", "entry_no")
            ).alias("first")
        )
        .select("archive_url", "site", "first.*")
    )


def select_latest_archives(
    pages: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Select the latest archive per site, with ``n_mirrors`` and ``oldest_at`` computed over the site's candidates.

    If ``members`` lists the archives' contents, archives known to lack posts or users are excluded.
    """
    candidates = current_archives(pages)
    if members is not None:
        incomplete_archives = find_incomplete_archives(
            members, [POSTS_XML.file_name, USERS_XML.file_name]
        )
        candidates = candidates.join(incomplete_archives, "archive_url", "left_anti")
    mirror_aggs = count("*").alias("n_mirrors"), F.min("modified_at").alias("oldest_at")
    return latest(candidates, ["site"], ["modified_at", "archive_url"], *mirror_aggs)


def build_staging_manifest(
    archives: DataFrame,
    members: DataFrame,
    member_pattern: str = urls.DEFAULT_MEMBER_PATTERN,
) -> DataFrame:
    """Return the distinct members of ``archives`` that match ``member_pattern``, with their site and staging path."""
    site = urls.extract_archive_site(col("archive_url"))
    name = col("member_name")
    return (
        members.filter(urls.matches_member_pattern(name, member_pattern))
        .select("archive_url", "member_name")
        .distinct()
        .join(archives, "archive_url", "left_semi")
        .withColumns({"site": site, "target_path": urls.target_path(site, name)})
    )


def diff_archive_listings(pages: DataFrame) -> DataFrame:
    """Return the archives that are new, changed or removed on each page since the directory's previous fetch.

    Each page is parsed once. Its archives are emitted as the current state of that fetch and the previous state
    of the next, so a single aggregation compares the two without a self-join.
    """
    fetch_key = struct(*_FETCH_ORDER)
    with_next_fetch = with_running_aggregates(
        _filter_successful_fetches(pages),
        HotKeys.of(pages, ["url"]),
        [desc(name) for name in _FETCH_ORDER],
        {"next_fetch": running_min(fetch_key)},
        include_current=False,
    )

    def get_first_entry(side: int) -> Column:
        return min_by(
            struct("date_text", "size_text"), when(col("side") == side, col("entry_no"))
        )

    current, previous = col("now"), col("before")
    change_kind = (
        when(previous.isNull(), "new")
        .when(current.isNull(), "removed")
        .when(current != previous, "changed")
    )
    return (
        _extract_listed_files(with_next_fetch)
        .filter(urls.is_archive(col("file_name")))
        .select(
            "*",
            posexplode(array_compact(array(fetch_key, "next_fetch"))).alias(
                "side", "fetch"
            ),
        )
        .groupBy("fetch.page_id", "file_name", "url", "fetch.fetched_at")
        .agg(get_first_entry(0).alias("now"), get_first_entry(1).alias("before"))
        .select(
            "page_id",
            "file_name",
            "url",
            "fetched_at",
            change_kind.alias("change_kind"),
        )
        .dropna(subset=["change_kind"])
    )


def find_incomplete_archives(
    members: DataFrame, required_files: Sequence[str] = REQUIRED_FILES
) -> DataFrame:
    """Return the archives in which a required file is missing or listed as empty."""
    url = col("archive_url")
    name = col("member_name")
    has_content = ifnull(col("size_bytes") > 0, lit(True))
    missing = [
        when(~bool_or((name == member) & has_content), member)
        for member in required_files
    ]
    return (
        members.filter(urls.is_archive(url))
        .groupBy(url)
        .agg(
            concat_ws(",", *missing).alias("missing_members"),
            count_distinct(name).alias("n_members"),
        )
        .filter(col("missing_members") != "")
        .select(
            url,
            urls.extract_archive_site(url).alias("site"),
            "missing_members",
            "n_members",
        )
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract every link from any kind of page, with its file name and whether it points to an archive."""
    links = pages.select(
        "page_id", posexplode(extract_hrefs(col("html"))).alias("link_no", "href")
    )
    href = col("href")
    return links.withColumns(
        {
            "file_name": urls.extract_last_path_segment(href),
            "is_archive": urls.is_archive(href),
        }
    )
