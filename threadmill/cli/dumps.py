"""Commands that stage, validate, load and enrich the XML dumps."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Iterable
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from threadmill.cli import options
from threadmill.functions.urls import DEFAULT_MEMBER_PATTERN, build_exact_match_pattern
from threadmill.jobs import delivery, enrichment, loading, staging
from threadmill.operators.dump_lines import audit_files, profile_attributes
from threadmill.schemas import LAYOUTS, TABLE_SCHEMAS, DumpLayout, Field, FieldType
from threadmill.sources.site_folders import SiteFolders

log = logging.getLogger(__name__)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Write the unpacked lines of the selected archive members to per-site staging folders."""
    member_pattern = (
        build_exact_match_pattern(args.member)
        if args.member
        else DEFAULT_MEMBER_PATTERN
    )
    staging.stage_lines(
        _read_unpacked_lines(spark, args),
        SiteFolders.under(spark, args.staging_root),
        member_pattern,
    )


def launch(spark: SparkSession, args: Namespace) -> int:
    """Enrich the users of the sites identified by the archive URLs and append them to a SQL table."""
    missing_sites_df = enrichment.archives_to_database(
        staging.url_table(spark, args.urls),
        SiteFolders.under(spark, args.staging_root),
        options.database_from_args(spark, args),
        options.rules_from_args(args),
        args.table,
        unpacked=_read_unpacked_lines(spark, args) if args.unpacked else None,
        any_layout=args.any_layout,
        attribute_prefix=args.attribute_prefix,
    )
    return _report_errors(
        f"{row.site} has no staged files" for row in missing_sites_df.toLocalIterator()
    )


def reload(spark: SparkSession, args: Namespace) -> None:
    """Load the sites whose archives have changed according to the fetched mirror listings."""
    folders = SiteFolders.under(spark, args.staging_root)
    loader = enrichment.SiteLoader(
        folders, args.output, options.rules_from_args(args), args.any_layout
    )
    pages_df = spark.read.schema(TABLE_SCHEMAS["listing_pages"]).parquet(args.listings)
    loader.reload_changed(pages_df, _read_unpacked_lines(spark, args))


def audit(spark: SparkSession, args: Namespace) -> int:
    """Check that all three dump files of every staged site are present, complete and non-empty."""
    invalid_files = (
        audit_files(_read_staged_lines(spark, args))
        .filter("status <> 'ok'")
        .toLocalIterator()
    )
    return _report_errors(
        f"{file.site}/{file.file_name} is {file.status.replace('_', ' ')}"
        for file in invalid_files
    )


def schema(spark: SparkSession, args: Namespace) -> None:
    """Report each staged file's attributes and inferred types, and schema differences across sites."""
    options.write_or_show_report(
        profile_attributes(_read_staged_lines(spark, args)), args
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Classify staged record lines as accepted or quarantined, with the source position and reason for each."""
    loading.quarantine_lines(
        _read_staged_lines(spark, args, with_position=True), args.output
    )


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich the users of all staged sites and append them to a SQL table."""
    folders = SiteFolders(spark, args.data_folder)
    database = options.database_from_args(spark, args)
    read_options = {
        "any_layout": args.any_layout,
        "attribute_prefix": args.attribute_prefix,
    }
    skipped_counts_df = enrichment.xml_to_database(
        folders, database, options.rules_from_args(args), args.table, **read_options
    )
    for file in skipped_counts_df.toLocalIterator():
        log.warning(
            "skipped %d rows of %s/%s", file.n_skipped, file.site, file.file_name
        )


def verify(spark: SparkSession, args: Namespace) -> int:
    """Check that a SQL table contains every staged user exactly once, with the expected metrics."""
    folders = SiteFolders(spark, args.data_folder)
    database = options.database_from_args(spark, args)
    reconciliation_df = enrichment.check_database(
        folders, database, options.rules_from_args(args), args.table, args.any_layout
    )
    mismatches = reconciliation_df.filter(
        "n_missing > 0 OR n_surplus > 0"
    ).toLocalIterator()
    return _report_errors(
        f"{row.site} lacks {row.n_missing} rows and has {row.n_surplus} too many"
        for row in mismatches
    )


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Enrich the users of all staged sites and append them to a catalog table."""
    rules = options.rules_from_args(args)
    enriched_df = enrichment.enrich_from_xml(
        SiteFolders(spark, args.data_folder), rules, any_layout=args.any_layout
    )
    delivery.append_run(
        enriched_df, options.catalog_table_from_args(spark, args), rules
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Enrich the users of all staged sites and publish them to a topic."""
    rules = options.rules_from_args(args)
    enriched_df = enrichment.enrich_from_xml(
        SiteFolders(spark, args.data_folder), rules, any_layout=args.any_layout
    )
    delivery.publish_users(enriched_df, options.topic_from_args(spark, args), rules)


def load_sites(spark: SparkSession, args: Namespace) -> None:
    """Enrich the staged sites into a Parquet table, skipping sites completed by a previous run."""
    folders = SiteFolders(spark, args.data_folder)
    enrichment.SiteLoader(
        folders, args.output, options.rules_from_args(args), args.any_layout
    ).load_pending()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the given dump file from every site into a Parquet table."""
    layout = _layout_from_args(args)
    loading.load_dump(
        SiteFolders(spark, args.data_folder),
        layout,
        args.output,
        all_attributes=not layout.fields,
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Append the given dump file from every site to a SQL table."""
    folders = SiteFolders(spark, args.data_folder)
    database = options.database_from_args(spark, args)
    layout = _layout_from_args(args)
    loading.append_dump(
        folders, layout, database, args.table, all_attributes=not layout.fields
    )


def tables(spark: SparkSession, args: Namespace) -> None:
    """Write the posts, users, comments and votes of all staged sites as the typed tables that plans read."""
    loading.write_typed_tables(SiteFolders(spark, args.data_folder), args.output)


def _read_staged_lines(
    spark: SparkSession, args: Namespace, with_position: bool = False
) -> DataFrame:
    folders = SiteFolders(spark, args.data_folder)
    return folders.read_lines(folders.files(), with_position)


def _report_errors(errors: Iterable[str]) -> int:
    """Log each error and return exit code 1 if there were any, otherwise 0."""
    exit_code = 0
    for error in errors:
        log.error(error)
        exit_code = 1
    return exit_code


def _add_staging_args(command: ArgumentParser, needs_lines: bool = True) -> None:
    command.add_argument(
        "--staging-root",
        required=True,
        help="files are staged in data/<site>/ below it",
    )
    command.add_argument(
        "--unpacked",
        required=needs_lines,
        help="Parquet rows of site, file_name, line_no, line_text",
    )


def _read_unpacked_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["dump_lines"]).parquet(args.unpacked)


def _add_archive_args(command: ArgumentParser) -> None:
    command.add_argument("urls", nargs="+", metavar="URL")
    _add_staging_args(command, needs_lines=False)


def _add_listing_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--listings",
        required=True,
        help="Parquet rows of page_id, url, fetched_at, html",
    )


def _add_enrichment_args(command: ArgumentParser) -> None:
    options.rules(command)
    command.add_argument(
        "--any-layout",
        action="store_true",
        help="also read rows that span or share lines",
    )


def _add_member_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--member",
        action="append",
        metavar="NAME",
        help="default: Posts, Users and Comments",
    )


def _add_column_naming_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--attribute-prefix",
        help="name columns by this and their attribute: '_' gives _Id, '' Id",
    )


def _parse_field(text: str) -> Field:
    attribute, column, field_type = text.split(":")
    if field_type not in get_args(FieldType):
        raise ValueError(field_type)
    return Field(attribute, column, field_type)


def _add_layout_args(command: ArgumentParser) -> None:
    command.add_argument(
        "file_name", help="the columns of a file that is not known are inferred"
    )
    command.add_argument(
        "--field",
        action="append",
        default=[],
        type=_parse_field,
        metavar="ATTRIBUTE:COLUMN:KIND",
    )


def _layout_from_args(args: Namespace) -> DumpLayout:
    if args.field or args.file_name not in LAYOUTS:
        return DumpLayout(args.file_name, tuple(args.field))
    return LAYOUTS[args.file_name]


COMMANDS = {
    "stage": (stage, _add_staging_args, _add_member_args),
    "launch": (
        launch,
        _add_archive_args,
        options.database,
        _add_enrichment_args,
        _add_column_naming_args,
    ),
    "reload": (
        reload,
        _add_staging_args,
        _add_listing_args,
        options.output,
        _add_enrichment_args,
    ),
    "audit": (audit, options.data_folder),
    "schema": (schema, options.data_folder, options.report),
    "quarantine": (quarantine, options.data_folder, options.output),
    "enrich": (
        enrich,
        options.data_folder,
        options.database,
        _add_enrichment_args,
        _add_column_naming_args,
    ),
    "verify": (verify, options.data_folder, options.database, _add_enrichment_args),
    "catalog": (
        catalog,
        options.data_folder,
        options.catalog_table,
        _add_enrichment_args,
    ),
    "publish": (publish, options.data_folder, options.topic, _add_enrichment_args),
    "load-sites": (
        load_sites,
        options.data_folder,
        options.output,
        _add_enrichment_args,
    ),
    "load": (load, _add_layout_args, options.data_folder, options.output),
    "append": (append, _add_layout_args, options.data_folder, options.database),
    "tables": (tables, options.data_folder, options.output),
}
