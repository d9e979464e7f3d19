"""Build and refresh screening report tables, and run related batch and streaming jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from screenline.catalog import PROFILES
from screenline.jobs import discover_batch_jobs
from screenline.plans.refresh import (
    MODES,
    enqueue,
    queue_drifted,
    rebuild_all,
    refresh,
    repair_drift,
    sync_profiles,
)
from screenline.plans.upgrade import upgrade_report
from screenline.plans.warehouse import Warehouse
from screenline.session import open_session
from screenline.sources import Sources
from screenline.sources.dump import load_dump
from screenline.sources.schemas import TABLES
from screenline.streaming import STREAM_JOBS, read_feed


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("screenline").setLevel(logging.INFO)
    args.command(args)


def _run_rebuild(args: argparse.Namespace) -> None:
    """Build a profile's report table for all patients and log its watermark."""
    spark = open_session()
    warehouse = Warehouse.at(spark, args.warehouse)
    rebuild_all(
        Sources(spark, args.input), warehouse, PROFILES[args.profile], args.run_date
    )


def _run_refresh(args: argparse.Namespace) -> None:
    """Rebuild rows for queued patients (build) or changed patients (sync), and print the counts."""
    result = refresh(
        open_session(),
        args.mode,
        args.profile,
        args.input,
        args.warehouse,
        args.run_date,
        size=args.size,
        cycle_size=args.cycle_size,
    )
    print(json.dumps(asdict(result), default=str))


def _run_sync_all(args: argparse.Namespace) -> None:
    """Sync the report tables of multiple profiles concurrently and print the counts."""
    spark = open_session()
    results = sync_profiles(
        spark, args.profiles, args.input, args.warehouse, args.run_date
    )
    print(
        json.dumps(
            {name: asdict(result) for name, result in results.items()}, default=str
        )
    )


def _run_enqueue(args: argparse.Namespace) -> None:
    """Add the person_id values from a Parquet table to a profile's build queue."""
    spark = open_session()
    persons_df = spark.read.parquet(args.persons)
    enqueue(Warehouse.at(spark, args.warehouse), PROFILES[args.profile], persons_df)


def _run_audit(args: argparse.Namespace) -> None:
    """Count rows that drifted under incremental syncs and queue their patients for a rebuild."""
    spark = open_session()
    sources = Sources(spark, args.input)
    warehouse = Warehouse.at(spark, args.warehouse)
    audit = repair_drift if args.repair else queue_drifted
    drift_df = audit(sources, warehouse, PROFILES[args.profile], args.run_date)
    print(json.dumps(dict(drift_df.groupBy("drift").count().collect())))


def _run_upgrade(args: argparse.Namespace) -> None:
    """Rebuild a table that uses an earlier profile's schema, and print the changes per field."""
    spark = open_session()
    old_profile = PROFILES[args.earlier]
    profile = PROFILES[args.profile]
    sources = Sources(spark, args.input)
    warehouse = Warehouse.at(spark, args.warehouse)
    for row in upgrade_report(
        sources, warehouse, old_profile, profile, args.run_date
    ).collect():
        print(json.dumps(row.asDict()))


def _run_serve(args: argparse.Namespace) -> None:
    """Register a report table in the session catalog as a view that reflects every refresh."""
    Warehouse.at(open_session(), args.warehouse).report(
        PROFILES[args.profile]
    ).serve_as(args.view)


def _run_export(args: argparse.Namespace) -> None:
    """Export a report table as plain Parquet, partitioned by year, for downstream tools."""
    Warehouse.at(open_session(), args.warehouse).export(
        PROFILES[args.profile], args.output
    )


def _run_compact(args: argparse.Namespace) -> None:
    """Compact a report table into one set of files and print the unreferenced directories."""
    table = Warehouse.at(open_session(), args.warehouse).report(PROFILES[args.profile])
    table.rewrite()
    print(*table.unused_folders(), sep="\n")


def _load(args: argparse.Namespace) -> None:
    """Load a source table's text dump into a directory that can be used as job input."""
    result = load_dump(open_session(), args.dump, args.table, args.output)
    counts = {
        "loaded": result.table.read().count(),
        "quarantined": result.quarantine.read().count(),
    }
    print(json.dumps(counts))


def _run(args: argparse.Namespace) -> None:
    """Run a batch job and write its result as Parquet to a new directory."""
    job = discover_batch_jobs()[args.job]
    profile = PROFILES[args.profile]
    options = {"as_of": args.run_date, "output_dir": args.warehouse, "profile": profile}
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    job(open_session(), args.input, **kwargs).write.parquet(args.output)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive under FEEDS/<table>."""
    spark = open_session()
    job_class = STREAM_JOBS[args.job]
    feeds = {
        table: read_feed(spark, f"{args.feeds}/{table}", table)
        for table in job_class.feeds
    }
    sources = Sources(spark, args.input).replace(**feeds)
    job = job_class(sources, Warehouse.at(spark, args.warehouse), args.run_date)
    job.start(args.every).awaitTermination()


def _list_jobs(args: argparse.Namespace) -> None:
    """List the batch and streaming jobs."""
    for command, jobs in (("run", discover_batch_jobs()), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    common_options = {
        "--input": {"required": True, "help": "folder of the source tables"},
        "--warehouse": {
            "required": True,
            "help": "folder of the tables that jobs maintain",
        },
        "--output": {"required": True, "help": "folder to write to"},
        "--profile": {"choices": PROFILES, "default": "current"},
        "--run-date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "default: today",
        },
    }
    parser = argparse.ArgumentParser(prog="screenline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **common_options[option])
        return subparser

    add_command(
        "rebuild", _run_rebuild, "--input", "--warehouse", "--profile", "--run-date"
    )

    refresh_parser = add_command(
        "refresh", _run_refresh, "--input", "--warehouse", "--profile", "--run-date"
    )
    refresh_parser.add_argument("mode", choices=MODES)
    refresh_parser.add_argument(
        "--size", type=int, help="persons a build takes; default: all"
    )
    refresh_parser.add_argument(
        "--cycle-size", type=int, help="persons a build stages at a time"
    )

    add_command("enqueue", _run_enqueue, "--warehouse", "--profile").add_argument(
        "persons"
    )
    sync_parser = add_command(
        "sync-all", _run_sync_all, "--input", "--warehouse", "--run-date"
    )
    sync_parser.add_argument("profiles", nargs="+", choices=PROFILES)

    audit_parser = add_command(
        "audit", _run_audit, "--input", "--warehouse", "--profile", "--run-date"
    )
    audit_parser.add_argument(
        "--repair", action="store_true", help="build them now, and check again"
    )

    upgrade_parser = add_command(
        "upgrade", _run_upgrade, "--input", "--warehouse", "--profile", "--run-date"
    )
    upgrade_parser.add_argument("earlier", choices=PROFILES)

    add_command("serve", _run_serve, "--warehouse", "--profile").add_argument("view")
    add_command("export", _run_export, "--warehouse", "--profile", "--output")
    add_command("compact", _run_compact, "--warehouse", "--profile")

    load_parser = add_command("load", _load, "--output")
    load_parser.add_argument("table", choices=TABLES)
    load_parser.add_argument("dump", help="dump file or folder")

    run_parser = add_command(
        "run", _run, "--input", "--output", "--profile", "--run-date"
    )
    run_parser.add_argument("job", choices=discover_batch_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--warehouse", help="where the job keeps tables; default: scratch space"
    )

    stream_parser = add_command(
        "stream", _run_stream, "--input", "--warehouse", "--run-date"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--feeds", required=True, help="folder with a subfolder per table"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; default: catch up and stop"
    )

    add_command("jobs", _list_jobs)
    return parser
