"""Plans for mirror listings, archive contents and the staging area."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.jobs import staging
from threadmill.operators import listings
from threadmill.plans.shared import create_scratch_table
from threadmill.sources.site_folders import SiteFolders
from threadmill.sources.tables import read_table, read_tables
from threadmill.storage import new_scratch_path

# Decodes only '&amp;', the one character entity needed for file names.
LISTED_FILES_SQL = r"""fetches AS (
    SELECT page_id, url, fetched_at,
           [regexp_replace(cell, '<[^>]*>', '', 'g').replace('&amp;', '&')
            FOR cell IN regexp_extract_all(html, '(?is)<td(?:\s[^>]*)?>(.*?)</td>', 1)] AS cells
    FROM listing_pages WHERE len(cells) > 0
), listed_files AS (
    SELECT page_id, url, (cell_no // 3)::INT AS entry_no, split_part(cells[cell_no + 1], ' ', 1) AS file_name,
           coalesce(cells[cell_no + 2], '') AS date_text, coalesce(cells[cell_no + 3], '') AS size_text,
           url || file_name AS file_url,
           CASE WHEN file_url LIKE '%.7z' THEN regexp_extract(file_url, '([^/]*)\.7z$', 1) END AS site,
           try_strptime(date_text, '%d-%b-%Y %H:%M') AS modified_at,
           CASE WHEN regexp_full_match(size_text, '[0-9]+(\.[0-9]+)?[BKMGT]')
                THEN floor(size_text[:-2]::DECIMAL(19, 6) * (1024 ** (instr('BKMGT', size_text[-1]) - 1))::BIGINT)
           END::BIGINT AS size_bytes
    FROM (SELECT *, unnest(range(3, len(cells), 3)) AS cell_no FROM fetches)
)"""

CURRENT_ARCHIVES_SQL = f"""{LISTED_FILES_SQL}, current_archives AS (
    SELECT file_url AS archive_url, site, modified_at, size_bytes FROM listed_files
    WHERE site IS NOT NULL AND page_id IN (SELECT last(page_id ORDER BY fetched_at, page_id) FROM fetches GROUP BY url)
    QUALIFY row_number() OVER (PARTITION BY file_url ORDER BY page_id, entry_no) = 1
)"""


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched listing into one row per file, with its URL, site, modification time and size."""
    return listings.parse_listing_entries(read_table(spark, data_dir, "listing_pages"))


LISTING_ENTRIES_SQL = f"""
WITH {LISTED_FILES_SQL}
SELECT page_id, entry_no, file_name, file_url, site, modified_at, size_bytes FROM listed_files
"""


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from stored web pages to find downloads on pages that are not listings."""
    return listings.extract_page_links(read_table(spark, data_dir, "pages"))


PAGE_LINKS_SQL = """
SELECT page_id, link_no::INT AS link_no, hrefs[link_no + 1] AS href, split_part(href, '/', -1) AS file_name,
       file_name LIKE '%.7z' AS is_archive
FROM (SELECT *, unnest(range(len(hrefs))) AS link_no
      FROM (SELECT page_id, regexp_extract_all(html, 'href="([^"]*)"', 1) AS hrefs FROM pages))
"""


def incomplete_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives that are missing a required file, so their download can be skipped."""
    return listings.find_incomplete_archives(
        read_table(spark, data_dir, "archive_members")
    )


INCOMPLETE_ARCHIVES_SQL = r"""
SELECT archive_url, regexp_extract(archive_url, '([^/]*)\.7z$', 1) AS site,
       array_to_string([name FOR name IN ['Comments.xml', 'Posts.xml', 'Users.xml']
                        IF NOT list_contains(usable, name)], ',') AS missing_members,
       n_members
FROM (
    SELECT archive_url, count(DISTINCT member_name) AS n_members,
           coalesce(list(member_name) FILTER (size_bytes IS NULL OR size_bytes > 0), []) AS usable
    FROM archive_members WHERE archive_url LIKE '%.7z' GROUP BY archive_url
) WHERE missing_members <> ''
"""


def plan_archive_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staging manifest: the members to extract from each listed archive and their target paths."""
    manifest_table = create_scratch_table(spark)
    staging.plan_staging(
        *read_tables(spark, data_dir, "listing_pages", "archive_members"),
        manifest_table,
    )
    return manifest_table.read()


PLAN_ARCHIVE_STAGING_SQL = f"""
WITH {CURRENT_ARCHIVES_SQL}
SELECT DISTINCT archive_url, member_name, site, 'data/' || site || '/' || member_name AS target_path
FROM current_archives JOIN archive_members USING (archive_url)
WHERE regexp_matches(member_name, '^(Comments|Posts|Users).xml')
"""


def choose_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's latest usable archive across mirrors, with the oldest copy's timestamp to show mirror lag."""
    latest_df = listings.select_latest_archives(
        *read_tables(spark, data_dir, "listing_pages", "archive_members")
    )
    return latest_df.select(
        "site", "archive_url", "modified_at", "size_bytes", "n_mirrors", "oldest_at"
    )


CHOOSE_MIRRORS_SQL = f"""
WITH {CURRENT_ARCHIVES_SQL}, unusable AS (
    SELECT archive_url FROM archive_members GROUP BY archive_url
    HAVING count(DISTINCT member_name) FILTER (
        member_name IN ('Posts.xml', 'Users.xml') AND coalesce(size_bytes, 1) > 0) < 2
)
SELECT site, archive_url, modified_at, size_bytes, count(*) OVER (PARTITION BY site) AS n_mirrors,
       min(modified_at) OVER (PARTITION BY site) AS oldest_at
FROM current_archives ANTI JOIN unusable USING (archive_url)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY modified_at DESC NULLS LAST, archive_url DESC) = 1
"""


def detect_archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff successive listings, record the pending work, and return all new, changed and removed archives."""
    changes_table = create_scratch_table(spark)
    staging.record_archive_changes(
        read_table(spark, data_dir, "listing_pages"),
        changes_table,
        create_scratch_table(spark),
    )
    return changes_table.read()


DETECT_ARCHIVE_CHANGES_SQL = f"""
WITH {LISTED_FILES_SQL}, archives AS (
    SELECT page_id, file_name, first([date_text, size_text] ORDER BY entry_no) AS shown
    FROM listed_files WHERE file_name LIKE '%.7z' GROUP BY ALL
), steps AS (
    SELECT page_id, url, fetched_at, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS earlier
    FROM fetches
), expected AS (SELECT s.page_id, file_name, shown AS was FROM steps s JOIN archives a ON a.page_id = s.earlier)
SELECT page_id, file_name, url, fetched_at,
       CASE WHEN was IS NULL THEN 'new' WHEN shown IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM (FROM archives FULL JOIN expected USING (page_id, file_name)) JOIN steps USING (page_id)
WHERE shown IS DISTINCT FROM was
"""


def stage_site_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the selected files in each site's folder and return their line and byte counts."""
    folders = SiteFolders.under(spark, new_scratch_path(spark))
    staging.stage_lines(read_table(spark, data_dir, "dump_lines"), folders)
    return folders.measure(folders.files())


STAGE_SITE_FOLDERS_SQL = """
SELECT site, file_name, 'data/' || site || '/' || file_name AS target_path,
       sum(len(string_split(line_text, chr(10))))::BIGINT AS n_lines, sum(strlen(line_text) + 1)::BIGINT AS n_bytes
FROM dump_lines WHERE regexp_matches(file_name, '^(Comments|Posts|Users).xml')
GROUP BY ALL
"""
