"""The command line: one subcommand per job. Tables are Parquet files or folders."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lotledger.named_queries import named_queries
from lotledger.operators.cleaning import (
    MissingColumnsError,
    require_columns,
    sanitize_headers,
)
from lotledger.operators.reshape import MAX_WIDTH, TooManyColumnsError
from lotledger.plans.catalogue.category_model import (
    suggest_categories,
    train_category_model,
)
from lotledger.plans.catalogue.daily import run_daily_catalogue
from lotledger.plans.catalogue.ingest import (
    ingest_files,
    merge_backlog,
    run_catalogue_ingest,
)
from lotledger.plans.catalogue.inputs import STORED_TABLES
from lotledger.plans.catalogue.ledger import write_ledger
from lotledger.plans.catalogue.merge import union_feeds
from lotledger.plans.catalogue.store import CatalogueStore, MixedModesError
from lotledger.plans.errors.triage import run_error_triage
from lotledger.plans.lineage.gap_report import run_lineage_gap_report
from lotledger.plans.registry.outlook_model import (
    score_absent_products,
    train_outlook_model,
)
from lotledger.plans.registry.reconcile import EmptySnapshotError, run_reconciliation
from lotledger.plans.suppliers.export import run_request_export, run_workbook_export
from lotledger.plans.uploads import reports
from lotledger.plans.uploads.large_logs import run_log_reports
from lotledger.rules.catalogue import FEEDS
from lotledger.rules.uploads import LINEAGE, TRIAGE
from lotledger.session import build_session
from lotledger.sinks.files import UnreachableFolderError
from lotledger.sinks.versions import generate_label
from lotledger.sources.csv import MalformedFileError, read_log_csv
from lotledger.sources.landing import read_landing_folder
from lotledger.sources.registry import read_page_files
from lotledger.sources.tables import read_jdbc_table
from lotledger.sources.uploads import read_upload_folder
from lotledger.streaming.feeds import load_and_archive, merge_landing_folder

# Input and configuration errors, reported as a one-line message instead of a traceback.
_INPUT_ERRORS = (
    EmptySnapshotError,
    MalformedFileError,
    MissingColumnsError,
    MixedModesError,
    TooManyColumnsError,
    UnreachableFolderError,
)

_ARGUMENTS = {
    "log": {"help": "the log table, or ';'-separated files with --csv"},
    "uploads": {"help": "a folder of uploaded error logs"},
    "landing": {"help": "the folder in which supplier and product files arrive"},
    "supplier": {"help": "the supplier feed: a table, or a folder of files with --csv"},
    "product": {"help": "the product feed: a table, or a folder of files with --csv"},
    "pages": {
        "help": "registry pages: a table, or snapshot_date=<date>/ folders with --json"
    },
    "templates": {"help": "the table of template headers"},
    "store": {"help": "the root folder of the catalogue's tables"},
    "output": {"help": "the folder in which a new version of the output is published"},
    "checkpoint": {"help": "the folder in which the stream keeps its progress"},
    "label": {
        "help": "a new name for this backlog, or that of an unfinished one to resume it"
    },
    "model": {"help": "the folder in which the model is stored"},
    "role": {"choices": list(STORED_TABLES)},
    "table": {"help": "the table to copy into the store"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "the folder that holds the input tables as <table>.parquet"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "yyyy-mm-dd; by default today in UTC",
    },
    "--kind": {
        "choices": [TRIAGE, LINEAGE],
        "default": TRIAGE,
        "help": "the report to make",
    },
    "--csv": {"action": "store_true", "help": "the input is ';'-separated files"},
    "--single-line": {
        "action": "store_true",
        "help": "no cell holds a line end, so many tasks can share each file",
    },
    "--per-upload": {
        "action": "store_true",
        "help": "write one set of files per upload, under the client's headers",
    },
    "--max-relationships": {
        "type": int,
        "default": MAX_WIDTH,
        "help": "fail if the report would get more relationship columns (default %(default)s)",
    },
    "--json": {"action": "store_true", "help": "the pages are JSON files"},
    "--workbooks": {"action": "store_true", "help": "write spreadsheets"},
    "--jdbc": {"metavar": "URL", "help": "read the table from this database"},
    "--cuts": {
        "nargs": "+",
        "default": [],
        "help": "keys at which to split the database read",
    },
    "--backup": {
        "help": "only load the base tables, and move loaded files to this folder"
    },
    "--train": {"action": "store_true", "help": "train and store a new model first"},
    "--save": {
        "help": "write the result to this new Parquet folder rather than show its start"
    },
}


def _resolve_run_date(args: Namespace) -> date:
    return args.run_date or datetime.now(timezone.utc).date()


def _read_log(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv:
        return read_log_csv(spark, args.log, multi_line=not args.single_line)
    return spark.read.parquet(args.log)


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_page_files(spark, args.pages)
        if args.json
        else spark.read.parquet(args.pages)
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show()


def triage(spark: SparkSession, args: Namespace) -> None:
    """Write the triage report and the KPIs of a manufacturing error log."""
    log_df = _read_log(spark, args)
    run_date = _resolve_run_date(args)
    if args.per_upload:
        print(run_log_reports(log_df, TRIAGE, args.output, run_date).folder)
    else:
        print(
            run_error_triage(
                log_df, args.output, run_date, args.max_relationships
            ).folder
        )


def lineage(spark: SparkSession, args: Namespace) -> None:
    """Write the lineage-gap report of a brewery error log."""
    log_df = _read_log(spark, args)
    if args.per_upload:
        print(
            run_log_reports(
                log_df, LINEAGE, args.output, _resolve_run_date(args)
            ).folder
        )
    else:
        print(
            run_lineage_gap_report(log_df, args.output, args.max_relationships).folder
        )


def uploads(spark: SparkSession, args: Namespace) -> None:
    """Write named report files for every uploaded log in a folder, and workbooks too if asked."""
    files_df = read_upload_folder(spark, args.uploads, args.kind)
    if args.kind == TRIAGE:
        report = reports.run_upload_triage(
            files_df, args.output, _resolve_run_date(args), args.workbooks
        )
    else:
        report = reports.run_upload_lineage(files_df, args.output, args.workbooks)
    print(report.folder)


def seed(spark: SparkSession, args: Namespace) -> None:
    """Copy an existing master, supplier report or history into a store."""
    table = getattr(CatalogueStore(spark, args.store), args.role)
    schema = table.empty().schema
    if args.jdbc:
        source_df = read_jdbc_table(
            spark, args.jdbc, args.table, schema.names[0], args.cuts
        )
    else:
        source_df = spark.read.parquet(args.table)
    sanitized_df = sanitize_headers(source_df)
    require_columns(sanitized_df, schema.names, args.table)
    table.commit(sanitized_df.to(schema), generate_label("seed"))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the day's supplier and product files and merge them into the master."""
    files_df = read_landing_folder(spark, args.landing)
    run_catalogue_ingest(
        files_df, CatalogueStore(spark, args.store), _resolve_run_date(args)
    )


def backlog(spark: SparkSession, args: Namespace) -> None:
    """Catch the master up with many deliveries of both feeds at once."""
    paths = {feed: getattr(args, feed.name) for feed in FEEDS}
    store = CatalogueStore(spark, args.store)
    if args.csv:
        files_by_feed = {
            feed: read_landing_folder(spark, path) for feed, path in paths.items()
        }
        ingest_files(
            store,
            union_feeds(files_by_feed, "*").withColumnRenamed("feed", "kind"),
            args.label,
        )
    else:
        feed_dfs = {feed: spark.read.parquet(path) for feed, path in paths.items()}
        merge_backlog(store, feed_dfs, args.label)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load and merge every file that has arrived since the last call, whatever its date."""
    store = CatalogueStore(spark, args.store)
    if args.backup:
        load_and_archive(args.landing, args.backup, store, args.checkpoint)
    else:
        merge_landing_folder(args.landing, store, args.checkpoint)
        write_ledger(store)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Mark each product's registry status, and refresh the supplier report and the history."""
    run_reconciliation(
        _read_pages(spark, args),
        CatalogueStore(spark, args.store),
        _resolve_run_date(args),
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write each supplier's requests for its absent products."""
    export_fn = run_workbook_export if args.workbooks else run_request_export
    master_df = CatalogueStore(spark, args.store).master.read()
    print(export_fn(master_df, spark.read.parquet(args.templates), args.output).folder)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest, reconcile and export. After a failure, run it again to resume."""
    summary_df = run_daily_catalogue(
        read_landing_folder(spark, args.landing),
        _read_pages(spark, args),
        spark.read.parquet(args.templates),
        CatalogueStore(spark, args.store),
        _resolve_run_date(args),
    )
    _save_or_show(summary_df, args)


def categorize(spark: SparkSession, args: Namespace) -> None:
    """Suggest a category for every product, with the stored model."""
    master_df = CatalogueStore(spark, args.store).master.read()
    suggest_fn = train_category_model if args.train else suggest_categories
    _save_or_show(suggest_fn(master_df, args.model), args)


def outlook(spark: SparkSession, args: Namespace) -> None:
    """Score each absent product's chance of being registered, with the stored model."""
    master_df = CatalogueStore(spark, args.store).master.read()
    pages_df = _read_pages(spark, args)
    if args.train:
        train_outlook_model(master_df, pages_df, args.model)
    _save_or_show(score_absent_products(master_df, pages_df, args.model), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries on a folder of tables."""
    _save_or_show(named_queries()[args.name](spark, args.data_dir), args)


_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    triage: "log output --csv --single-line --per-upload --max-relationships --run-date",
    lineage: "log output --csv --single-line --per-upload --max-relationships --run-date",
    uploads: "uploads output --kind --workbooks --run-date",
    seed: "store role table --jdbc --cuts",
    ingest: "landing store --run-date",
    backlog: "supplier product store label --csv",
    watch: "landing store checkpoint --backup",
    reconcile: "pages store --json --run-date",
    export: "store templates output --workbooks",
    daily: "landing pages templates store --json --run-date --save",
    categorize: "store model --train --save",
    outlook: "store pages model --json --train --save",
    query: "name data_dir --save",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="lotledger", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subcommands.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("lotledger").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except _INPUT_ERRORS as error:
        parser.exit(1, f"lotledger: {error}\n")
