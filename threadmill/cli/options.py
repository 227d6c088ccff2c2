"""Shared CLI option groups and helpers that build job arguments from them."""

import os
from argparse import ArgumentParser, Namespace
from dataclasses import fields
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from threadmill.rules import LastPostRule, MetricRules, MissingCountRule, WindowStart
from threadmill.sinks.catalog import CatalogTable
from threadmill.sinks.database import PASSWORD_VARIABLE, Database
from threadmill.sinks.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def data_folder(command: ArgumentParser) -> None:
    command.add_argument(
        "--data-folder", required=True, help="holds one folder of XML files per site"
    )


def tables(command: ArgumentParser) -> None:
    command.add_argument(
        "--tables", required=True, help="holds the typed tables as <name>.parquet"
    )


def output(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="folder for the job's tables")


def report(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it the first rows are shown",
    )


def write_or_show_report(report_df: DataFrame, args: Namespace) -> None:
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show()


def window(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the recent window looks back from this time",
    )
    command.add_argument(
        "--days",
        type=int,
        help=f"length of the recent window; default: {MetricRules.days}",
    )


def rules(command: ArgumentParser) -> None:
    window(command)
    command.add_argument(
        "--window-start",
        choices=get_args(WindowStart),
        help="when on its first day it opens",
    )
    command.add_argument(
        "--last-post",
        choices=get_args(LastPostRule),
        help="what makes a commented post the last",
    )
    command.add_argument(
        "--missing",
        choices=get_args(MissingCountRule),
        help="how a count of nothing is shown",
    )


def get_rule_overrides(args: Namespace) -> dict:
    """Return the ``MetricRules`` fields that were set on the command line."""
    arg_values = {
        field.name: getattr(args, field.name, None) for field in fields(MetricRules)
    }
    return {name: value for name, value in arg_values.items() if value is not None}


def rules_from_args(args: Namespace) -> MetricRules:
    return MetricRules(**get_rule_overrides(args))


def database(command: ArgumentParser) -> None:
    command.add_argument("--jdbc-url", required=True)
    command.add_argument(
        "--user", help=f"the password is taken from {PASSWORD_VARIABLE}"
    )
    command.add_argument("--table", required=True)
    command.add_argument("--connections", type=int, default=Database.max_connections)
    command.add_argument(
        "--chunk-rows",
        type=int,
        default=Database.chunk_rows,
        help="rows appended per transaction",
    )
    command.add_argument(
        "--jdbc-option",
        action="append",
        default=[],
        type=name_and_value,
        metavar="NAME=VALUE",
    )


def database_from_args(spark: SparkSession, args: Namespace) -> Database:
    password = os.environ.get(PASSWORD_VARIABLE)
    jdbc_options = dict(args.jdbc_option)
    return Database(
        spark,
        args.jdbc_url,
        args.user,
        password,
        args.connections,
        jdbc_options,
        args.chunk_rows,
    )


def catalog_table(command: ArgumentParser) -> None:
    command.add_argument("--database", required=True)
    command.add_argument("--table", required=True)
    command.add_argument(
        "--location", help="where to create the database if it is missing"
    )


def catalog_table_from_args(spark: SparkSession, args: Namespace) -> CatalogTable:
    return CatalogTable(spark, args.database, args.table, args.location)


def topic(command: ArgumentParser) -> None:
    backend_group = command.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--brokers", metavar="HOST:PORT,...")
    backend_group.add_argument("--topic-folder", help="stands in for a broker")
    command.add_argument("--topic", default=DEFAULT_TOPIC)
    command.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        type=name_and_value,
        metavar="NAME=VALUE",
    )


def topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(spark, args.brokers, args.topic, dict(args.kafka_option))
    return FolderTopic(spark, args.topic_folder, args.topic)
