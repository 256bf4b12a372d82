"""Command line for the batch jobs, one subcommand each, for a scheduler to submit.

    spark-submit --py-files shoplake.zip shoplake/jobs.py ingest-events --source s3a://feeds/events --output s3a://lake/events

A job is told everything by its arguments and replaces what it writes, so it
can be repeated. It fails when its input is missing, which gives the process a
non-zero exit code and keeps a scheduler from starting the jobs after it.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoplake import schemas
from shoplake.plans import lake_jobs
from shoplake.sources import finely_split, read_csv_feed

INGESTS = {
    "ingest-categories": (lake_jobs.ingest_categories_job, schemas.RAW_CATEGORIES, lake_jobs.CATEGORY_FILES),
    "ingest-events": (lake_jobs.ingest_events_job, schemas.RAW_EVENTS, lake_jobs.EVENT_FILES),
    "ingest-properties": (lake_jobs.ingest_properties_job, schemas.RAW_PROPERTIES, lake_jobs.PROPERTY_FILES),
}


def _files(text: str) -> int | None:
    return None if text == "auto" else int(text)


def _pair(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, (_, _, files) in INGESTS.items():
        job = jobs.add_parser(name, help="read a folder of headered CSV files into a lake table")
        job.add_argument("--source", required=True, help="folder or glob of the feed's CSV files")
        job.add_argument("--output", required=True, help="path of the lake table")
        job.add_argument("--files", type=_files, default=files, help="number of files, or auto to size them")
    job = jobs.add_parser("item-facts", help="build the item fact table from the lake tables")
    job.add_argument("--lake", required=True, help="folder that holds cats, events, props and items")
    job.add_argument("--files", type=_files, default=lake_jobs.ITEM_FILES, help="number of files, or auto to size them")
    job = jobs.add_parser("publish", help="copy the four lake tables into warehouse tables")
    job.add_argument("--lake", required=True, help="folder that holds cats, events, props and items")
    job.add_argument("--database", default=lake_jobs.DEFAULT_DATABASE)
    job.add_argument("--table", type=_pair, action="append", default=[], metavar="LAKE=NAME", help="rename a table")
    job.add_argument("--warehouse", help="folder of the catalog tables")
    job.add_argument("--connector", help="send the tables through this Spark data source instead of the catalog")
    job.add_argument("--option", type=_pair, action="append", default=[], metavar="KEY=VALUE", help="connector option")
    job.add_argument("--table-option", default="table", help="connector option that names the table")
    job = jobs.add_parser("erase-visitors", help="remove all events of listed visitors from lake and warehouse")
    job.add_argument("--lake", required=True, help="folder that holds cats, events, props and items")
    job.add_argument("--visitors", required=True, help="headered CSV file or folder whose first column is the visitor id")
    job.add_argument("--database", default=lake_jobs.DEFAULT_DATABASE)
    job.add_argument("--table", type=_pair, action="append", default=[], metavar="LAKE=NAME", help="rename a table")
    job.add_argument("--warehouse", help="folder of the catalog tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"shoplake {args.job}").getOrCreate()
    if args.job in INGESTS:
        ingest, schema, _ = INGESTS[args.job]
        with finely_split(spark, args.files):
            ingest(read_csv_feed(spark, args.source, schema), args.output, args.files)
        return
    lake = lake_jobs.LakePaths(args.lake)
    if args.job == "item-facts":
        lake_jobs.item_facts_job(spark, lake, args.files)
    elif args.job == "erase-visitors":
        visitors = read_csv_feed(spark, args.visitors, schemas.VISITOR_LIST)
        lake_jobs.erase_visitors_job(spark, lake, visitors, args.database, dict(args.table), args.warehouse)
    elif args.connector:
        lake_jobs.publish_external_job(
            spark, lake, args.connector, dict(args.option), args.table_option, f"{args.database}.{{table}}", dict(args.table)
        )
    else:
        lake_jobs.publish_tables_job(spark, lake, args.database, dict(args.table), args.warehouse)


if __name__ == "__main__":
    main()
