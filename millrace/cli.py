"""The command line: one command for each kind of load, for schedulers and `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from millrace.flows.deployment import Deployment
from millrace.flows.layers import FlowRunner
from millrace.flows.onboarding import SpecTables
from millrace.flows.specs import SPEC_TYPES
from millrace.matching.documents import read_csv_documents
from millrace.matching.hosted import HostedModels
from millrace.matching.resolution import CANDIDATES_PER_RECORD, resolve
from millrace.operators.cell_index import approximate_nearest
from millrace.operators.downloads import download_files
from millrace.operators.exact_search import nearest
from millrace.operators.fetch import enrich_with_responses
from millrace.plans import jobs
from millrace.session import build_session
from millrace.sources.transport import HttpTransport, RetryPolicy
from millrace.storage.location import Location
from millrace.storage.scratch import scratch_scope
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse
from millrace.streaming.change_feed import LAYERS, ChangeFeed
from millrace.streaming.sinks import await_queries


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _build_http_config(args: Namespace) -> tuple[HttpTransport, RetryPolicy]:
    return HttpTransport(args.calls_at_once), RetryPolicy(
        args.tries, args.timeout, strict=args.strict
    )


def feed(spark: SparkSession, args: Namespace) -> None:
    """Load change messages into bronze, silver and state, as the millrace.feed.* settings describe."""
    changes = ChangeFeed.configured(
        _create_warehouse(spark, args), spark.conf.getAll, args.name
    )
    if args.full_refresh:
        changes.reset()
    if args.every:
        await_queries(*changes.start(args.layers, args.every))
    else:
        changes.catch_up(args.layers)


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Call the url of every request and store the requests with their responses."""
    answered = enrich_with_responses(
        spark.read.parquet(args.requests), ["request_id"], *_build_http_config(args)
    )
    Table(_create_warehouse(spark, args), args.table).replace(answered)


def download(spark: SparkSession, args: Namespace) -> None:
    """Download the requests that have a file_name into a landing folder and store the manifest."""
    manifest = download_files(
        spark.read.parquet(args.requests),
        Location(spark, args.into),
        *_build_http_config(args),
    )
    Table(_create_warehouse(spark, args), args.table).replace(manifest)


def onboard(spark: SparkSession, args: Namespace) -> None:
    """Turn an onboarding file into the tables bronze_specs and silver_specs."""
    specs = SpecTables(_create_warehouse(spark, args))
    specs.onboard(
        args.root,
        args.file,
        args.env,
        args.version,
        args.author,
        overwrite=not args.keep_others,
    )


def run_layer(spark: SparkSession, args: Namespace) -> None:
    """Run the bronze or silver layer of onboarded flows on what has arrived since their last run."""
    runner = FlowRunner(
        _create_warehouse(spark, args),
        args.root,
        lineage=args.lineage,
        quarantine=args.quarantine,
    )
    spec_table = args.spec_table or f"{args.layer}_specs"
    runner.run(
        args.layer, spec_table, args.group, args.flows, args.run_id, args.full_refresh
    )


def deploy(spark: SparkSession, args: Namespace) -> None:
    """Merge in a changed onboarding file, and create or rebuild exactly the tables that it affects."""
    warehouse = _create_warehouse(spark, args)
    specs = SpecTables(warehouse)
    runner = FlowRunner(
        warehouse, args.root, lineage=args.lineage, quarantine=args.quarantine
    )
    deployment = Deployment(
        specs, specs.build(args.root, args.file, args.env, args.version, args.author)
    )
    for change in deployment.changes:
        print(change.action, change.spec.target)
    if not args.dry_run:
        deployment.apply(runner)


def match(spark: SparkSession, args: Namespace) -> None:
    """Match the records in CSV files to the entities in other CSV files and store the matches."""
    options = {
        "k": args.candidates,
        "search": approximate_nearest if args.approximate else nearest,
    }
    if args.hosted:
        models = HostedModels.configured(spark.conf.getAll)
        options.update(embedder=models.embed, verifier=models.verify)
    sides = (args.records, args.id_column), (
        args.entities,
        args.entity_id_column or args.id_column,
    )
    records, entities = (
        read_csv_documents(spark, *side, line_breaks=not args.single_line)
        for side in sides
    )
    Table(_create_warehouse(spark, args), args.table).replace(
        resolve(records, entities, **options)
    )


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job over a folder of recorded feeds, and show or save its result."""
    result = jobs()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace")
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, in_warehouse: bool = True, **options) -> Callable:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=_docstring_summary(run), **options
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        sub.add_argument(
            "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
        )
        if in_warehouse:
            sub.add_argument(
                "--warehouse",
                required=True,
                help="the folder below which the tables lie",
            )
            sub.add_argument("--database", default="default")
        return sub.add_argument

    add = command(feed)
    add("--name", default="changes", help="what the names of the tables begin with")
    add("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    add(
        "--every",
        help="keep running, with a batch at this interval, such as '30 seconds'",
    )
    add(
        "--full-refresh",
        action="store_true",
        help="rebuild the tables from what the source still has",
    )

    for run, table in ((fetch, "responses"), (download, "download_manifest")):
        add = command(run)
        add("requests", help="Parquet files with request_id and url")
        if run is download:
            add("--into", required=True, help="the landing folder")
        add("--table", default=table)
        add("--tries", type=int, default=RetryPolicy.tries)
        add(
            "--timeout",
            type=float,
            default=RetryPolicy.timeout_seconds,
            help="seconds per try",
        )
        add("--calls-at-once", type=int, default=8, help="per task")
        add("--strict", action="store_true", help="fail the job if a call fails")

    def onboarding_command(run: Callable) -> Callable:
        add = command(run)
        add("file", help="the onboarding file")
        add("--root", required=True, help="the folder that relative paths start from")
        for name in ("--env", "--version", "--author"):
            add(name, required=True)
        return add

    def add_runner_options(add: Callable) -> None:
        add(
            "--lineage",
            action="store_true",
            help="record each row's file, line and run",
        )
        add("--quarantine", action="store_true", help="keep the rows that rules drop")

    add = onboarding_command(onboard)
    add(
        "--keep-others",
        action="store_true",
        help="keep the stored specs of flows that the file does not have",
    )

    add = onboarding_command(deploy)
    add_runner_options(add)
    add(
        "--dry-run",
        action="store_true",
        help="only list what would be created, rebuilt and kept",
    )

    add = command(run_layer)
    add("layer", choices=SPEC_TYPES)
    add(
        "--root", required=True, help="the folder that relative source paths start from"
    )
    add("--spec-table")
    add("--group")
    add("--flows", nargs="+", metavar="ID")
    add("--run-id", default="")
    add_runner_options(add)
    add(
        "--full-refresh",
        action="store_true",
        help="rebuild the tables from their sources",
    )

    add = command(match)
    add("records")
    add("entities")
    add(
        "--id-column",
        help="the column with each row's id; without it rows are numbered",
    )
    add("--entity-id-column", help="that of the entities, if it has another name")
    add(
        "--single-line",
        action="store_true",
        help="no value holds a line break, which saves a shuffle",
    )
    add("--table", default="matches")
    add(
        "--candidates",
        type=int,
        default=CANDIDATES_PER_RECORD,
        help="how many to verify for each record",
    )
    add(
        "--approximate",
        action="store_true",
        help="search through an index instead of comparing all pairs",
    )
    add(
        "--hosted",
        action="store_true",
        help="use the models in the millrace.models.* settings",
    )

    listing = "\n".join(
        f"{name}\n    {_docstring_summary(function)}"
        for name, function in jobs().items()
    )
    add = command(
        job,
        in_warehouse=False,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add("name", choices=jobs(), metavar="name")
    add("data_dir")
    add("--output", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    with scratch_scope(spark):
        args.run(spark, args)
