"""The command line: ``python -m playmart <command> <warehouse> ...``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from playmart.operators.merging import union_by_name
from playmart.plans import backfills, cycles, daily_plays, layouts, merges
from playmart.plans.catalog_ledger import load_new_files
from playmart.plans.folder_loads import load_valid_folders
from playmart.plans.load_reports import build_growth_report, build_staging_report
from playmart.plans.loading import Delivery, Load
from playmart.plans.salvage import reprocess_quarantine
from playmart.quality.raw_records import detect_key_drift, find_rejected_records
from playmart.registry import discover_queries
from playmart.schemas import ALL_TABLES, STAGING_TABLES, STAGING_EVENTS, STAGING_SONGS
from playmart.session import start_session
from playmart.sources import raw_files
from playmart.sources.records import CATALOG_FORMAT, build_event_format
from playmart.sources.snapshot import Snapshot
from playmart.storage.table import MissingTableError
from playmart.storage.warehouse import Warehouse
from playmart.streaming import dashboards, journeys, loads
from playmart.streaming.events import parse_log_events, stream_events
from playmart.streaming.hidden_files import stage_hidden_files
from playmart.streaming.runner import StreamRunner, await_termination

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, Namespace], DataFrame | None]

_EVENT_STREAMS = {
    "songplays": loads.start_songplays,
    "current-users": loads.start_current_users,
    "hourly-activity": dashboards.start_hourly_activity,
    "trending-songs": dashboards.start_trending_songs,
    "untimely-events": dashboards.start_untimely_events,
    "listening-spells": journeys.start_listening_spells,
    "advert-conversions": journeys.start_advert_conversions,
}


def reset(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Drop the seven tables and create them again, empty."""
    warehouse.reset()
    _warn_unused_folders(warehouse)
    return warehouse.describe()


def create(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Create the tables that do not exist yet."""
    warehouse.create_tables()
    return warehouse.describe()


def rebuild(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Reset the tables, stage a raw delivery and build the star from it."""
    inserts = _create_load(warehouse, args).rebuild(_delivery(warehouse, args))
    _warn_unused_folders(warehouse)
    return build_growth_report(inserts)


def load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stage a raw delivery, then insert from all of staging into the star."""
    return build_growth_report(
        _create_load(warehouse, args).deliver(_delivery(warehouse, args))
    )


def stage(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Append a raw delivery to the two staging tables."""
    return build_staging_report(
        _create_load(warehouse, args).stage(_delivery(warehouse, args))
    )


def stage_by_folder(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stage only those folders of the log that have no bad record."""
    lines = raw_files.read_numbered_lines(warehouse.spark, args.log)
    return load_valid_folders(warehouse[STAGING_EVENTS], lines, _paths(warehouse, args))


def load_star(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Insert from staging into the fact and its four dimensions."""
    return build_growth_report(_create_load(warehouse, args).star())


def salvage(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stage the quarantined records that can be loaded once glued objects are cut apart."""
    formats = {
        STAGING_EVENTS: build_event_format(_paths(warehouse, args)),
        STAGING_SONGS: CATALOG_FORMAT,
    }
    return union_by_name(
        reprocess_quarantine(warehouse[spec], record_format).selectExpr(
            f"'{spec.name}' AS table_name", "count(*) AS rows_added"
        )
        for spec, record_format in formats.items()
    )


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge staging into the star, so that a second run changes nothing."""
    cycles.merge_staging(warehouse, upsert=not args.first_load_wins)
    if args.clear_staging:
        cycles.clear_staging(warehouse)


def deliver(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stage a raw delivery, merge it into the star and empty staging."""
    _create_load(warehouse, args).stage(_delivery(warehouse, args))
    added = cycles.merge_staging(warehouse, upsert=not args.first_load_wins)
    cycles.clear_staging(warehouse)
    return added.selectExpr("count(*) AS songplays_added")


def stage_new_songs(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stage the catalog files that no earlier run of this command took."""
    return load_new_files(warehouse, args.catalog).groupBy("run_no", "status").count()


def expire(warehouse: Warehouse, args: Namespace) -> None:
    """Drop the staged events of all but the last days."""
    cycles.expire_old_days(warehouse[STAGING_EVENTS], args.today, args.keep_days)
    _warn_unused_folders(warehouse)


def unused(warehouse: Warehouse, _: Namespace) -> None:
    """Print the folders of dropped, expired and replaced rows, which can be deleted."""
    for folder in warehouse.unused_folders():
        print(folder)


def fill_times(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Add the fact's times that the time table lacks."""
    return merges.fill_times(warehouse).selectExpr("count(*) AS rows_added")


def repair(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Remove the copies that repeated loads left in the fact and the time table."""
    repaired = merges.deduplicate_songplays_and_time(warehouse)
    return repaired.selectExpr(
        "count(*) AS songplays", "sum(copies_removed) AS copies_removed"
    )


def backfill(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Fill the fact, users and time of a new warehouse from another's daily deliveries."""
    source = Snapshot(warehouse.spark, args.source)
    events = source.delivered_events
    catalog = source.read(STAGING_SONGS)
    return backfills.backfill_deliveries(
        warehouse, events, catalog, args.first, args.last, reload=args.reload
    )


def hold_unmatched(warehouse: Warehouse, _: Namespace) -> None:
    """Keep the staged plays that miss the catalog, for a later catalog to recover."""
    backfills.save_unmatched_plays(warehouse, *map(warehouse.read, STAGING_TABLES))


def recover(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Move the held plays that the staged catalog now matches into the fact."""
    return backfills.recover_pending_plays(warehouse, warehouse.read(STAGING_SONGS))


def refresh_summary(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Bring the daily summary of plays up to date with one staged delivery."""
    return daily_plays.apply_warehouse_delivery(warehouse, args.log_date)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the seven tables as even files, and print the folders that can then be deleted."""
    for spec in ALL_TABLES:
        warehouse[spec].compact()
    unused(warehouse, args)


def distribute(warehouse: Warehouse, args: Namespace) -> None:
    """Bucket the fact and the songs on the song, so that their joins need no shuffle."""
    layouts.bucket_star_by_song(warehouse, args.buckets)
    _warn_unused_folders(warehouse)


def rejects(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the records of a raw delivery that cannot be loaded, without loading any."""
    lines = raw_files.read_numbered_lines(warehouse.spark, args.log)
    documents = raw_files.read_documents(warehouse.spark, args.catalog)
    return find_rejected_records(lines, _paths(warehouse, args), documents)


def drift(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the JSON keys and types of a raw delivery, and whether a load reads each."""
    lines = raw_files.read_lines(warehouse.spark, args.log)
    documents = raw_files.read_documents(warehouse.spark, args.catalog)
    return detect_key_drift(lines, _paths(warehouse, args), documents)


def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Answer a SQL query over the seven tables."""
    return warehouse.sql(args.question)


def query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a named query on a warehouse or an export, which it does not change."""
    function = discover_queries()[args.name]
    if not args.publish_to:
        return function(warehouse.spark, args.warehouse)
    if "target" in inspect.signature(function).parameters:
        return function(warehouse.spark, args.warehouse, target=args.publish_to)
    rows = function(warehouse.spark, args.warehouse)
    return Warehouse(warehouse.spark, args.publish_to).publish(args.name, rows)


def show(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Read any table by its name, or the rows that it has quarantined."""
    table = warehouse.named(args.table)
    return table.quarantined() if args.quarantine else table.read()


def stream_log(warehouse: Warehouse, args: Namespace) -> None:
    """Stage log files as they land, each exactly once, and feed any further jobs from them."""
    lines = raw_files.stream_lines(warehouse.spark, args.log, args.files_per_batch)
    runner = StreamRunner(warehouse, args.every)
    paths = _paths(warehouse, args)
    if args.with_hidden:
        log.info(
            "%d hidden files staged", stage_hidden_files(warehouse, args.log, paths)
        )
    elif waiting := raw_files.list_hidden_files(warehouse.spark, args.log).count():
        log.warning(
            "%d files wait while their names begin with _ or .; see --with-hidden",
            waiting,
        )
    followers = [
        start(runner, parse_log_events(lines, paths)) for start in _select_streams(args)
    ]
    await_termination(loads.start_log_load(runner, lines, paths), *followers)


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep tables current from Parquet files of events as they land."""
    events = stream_events(warehouse.spark, args.events, args.files_per_batch)
    runner = StreamRunner(warehouse, args.every)
    await_termination(*[start(runner, events) for start in _select_streams(args)])


def _select_streams(args: Namespace) -> list[Callable]:
    """The chosen streams. A windowed one always runs with the side output for what it leaves."""
    side_output = (
        ["untimely-events"] if set(args.jobs) - {"songplays", "current-users"} else []
    )
    return [_EVENT_STREAMS[job] for job in dict.fromkeys([*args.jobs, *side_output])]


def _warn_unused_folders(warehouse: Warehouse) -> None:
    if folders := warehouse.unused_folders():
        log.warning(
            "%d folders of earlier runs hold dropped rows; see 'unused'", len(folders)
        )


def _create_load(warehouse: Warehouse, args: Namespace) -> Load:
    return Load(warehouse, args.load_id, strict=args.strict)


def _paths(warehouse: Warehouse, args: Namespace) -> list[str]:
    return raw_files.read_jsonpaths(warehouse.spark, args.paths)


def _delivery(warehouse: Warehouse, args: Namespace) -> Delivery:
    return Delivery(args.log, _paths(warehouse, args), args.catalog)


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    names = ("common", "log", "paths", "catalog", "loading", "streaming")
    common, log, paths, catalog, loading, streaming = parsers = [
        ArgumentParser(add_help=False) for _ in names
    ]
    common.add_argument("warehouse", help="the warehouse's folder or URI")
    common.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    common.add_argument(
        "--rows", type=int, default=60, help="rows to print without --output"
    )
    log.add_argument("--log", required=True, help="prefix of the log files")
    paths.add_argument(
        "--paths", required=True, help="JSON file with the log's 18 paths"
    )
    catalog.add_argument("--catalog", required=True, help="prefix of the catalog files")
    loading.add_argument(
        "--load-id", help="name the load, so that running it again resumes it"
    )
    loading.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="the most files in a micro-batch"
    )
    return dict(zip(names, parsers))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="playmart",
        description="Load and query the music warehouse.",
        epilog="@FILE stands for the arguments in FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _build_parent_parsers()

    def add(command: Command, *options: str) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            parents=[shared[name] for name in ("common", *options)],
            help=inspect.getdoc(command),
            description=inspect.getdoc(command),
            formatter_class=RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=command)
        return sub

    for command in (reset, create):
        add(command)
    for command in (rebuild, load, stage):
        add(command, "log", "paths", "catalog", "loading")
    add(stage_by_folder, "log", "paths")
    add(salvage, "paths")
    add(load_star, "loading")
    merging = add(merge)
    delivering = add(deliver, "log", "paths", "catalog", "loading")
    merging.add_argument(
        "--clear-staging", action="store_true", help="empty staging afterwards"
    )
    for sub in (merging, delivering):
        sub.add_argument(
            "--first-load-wins", action="store_true", help="update no dimension row"
        )
    add(stage_new_songs, "catalog")
    expiring = add(expire)
    expiring.add_argument("--keep-days", type=int, required=True)
    expiring.add_argument("--today", type=date.fromisoformat, default=date.today())
    for command in (repair, fill_times, hold_unmatched, recover, compact, unused):
        add(command)
    add(distribute).add_argument(
        "--buckets", type=int, help="by default, the shuffle partitions"
    )
    add(refresh_summary).add_argument("log_date", type=date.fromisoformat)

    backfilling = add(backfill)
    backfilling.add_argument(
        "--source", required=True, help="warehouse or export to read"
    )
    backfilling.add_argument("--first", type=date.fromisoformat, default=date.min)
    backfilling.add_argument("--last", type=date.fromisoformat, default=date.max)
    backfilling.add_argument(
        "--reload", action="store_true", help="load finished dates again"
    )

    jobs = {"nargs": "+", "choices": list(_EVENT_STREAMS)}
    tailing = add(stream_log, "log", "paths", "streaming")
    tailing.add_argument("--jobs", default=[], **jobs)
    tailing.add_argument(
        "--with-hidden",
        action="store_true",
        help="first stage new files named with a _ or .",
    )
    following = add(stream, "streaming")
    following.add_argument(
        "--events", required=True, help="prefix of Parquet files of events"
    )
    following.add_argument("--jobs", required=True, **jobs)

    for command in (rejects, drift):
        add(command, "log", "paths", "catalog")
    add(sql).add_argument("question")
    showing = add(show)
    showing.add_argument("table")
    showing.add_argument("--quarantine", action="store_true")

    querying, queries = add(query), discover_queries()
    querying.add_argument(
        "name", choices=list(queries), metavar="name", help="one of those below"
    )
    querying.add_argument(
        "--publish-to", help="keep the query's tables in this warehouse"
    )
    querying.epilog = "\n".join(
        f"  {name:<28}{inspect.getdoc(queries[name])}" for name in queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        result = args.command(Warehouse(start_session(), args.warehouse), args)
    except MissingTableError as error:
        raise SystemExit(
            f"{error}; the commands create and reset make the seven tables"
        ) from error
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
