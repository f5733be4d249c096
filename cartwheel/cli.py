"""Command-line entry points for the jobs.

    python -m cartwheel.cli ingest  --csv PATH --log PATH [--max-events N] [--rejects PATH]
                                    [--no-multiline]
    python -m cartwheel.cli process --log PATH --store PATH --archive PATH --work PATH [--run-date D]
    python -m cartwheel.cli query   NAME --tables DIR [--show N]

Each command builds (or reuses) a Spark session; on a cluster, submit with
``spark-submit -m cartwheel.cli`` or run the module under the cluster's
Python. Timestamps default to the current time.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from cartwheel.session import use_utc

    spark = SparkSession.builder.appName("cartwheel").getOrCreate()
    use_utc(spark)
    return spark


def _queries() -> dict:
    from cartwheel.plans import approx, health, ingest, learning, process, processing, reports, shop

    modules = [ingest, processing, process, reports, shop, approx, health, learning]
    found = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel")
    sub = parser.add_subparsers(dest="command", required=True)

    p_ingest = sub.add_parser("ingest", help="raw event CSV -> message log")
    p_ingest.add_argument("--csv", required=True)
    p_ingest.add_argument("--log", required=True)
    p_ingest.add_argument("--max-events", type=int, default=0)
    p_ingest.add_argument("--rejects")
    p_ingest.add_argument("--multiline", action=argparse.BooleanOptionalAction, default=True,
                          help="keep line breaks inside quotes; without them, large files can be split")

    p_process = sub.add_parser("process", help="message log -> archive, profile store, reports")
    p_process.add_argument("--log", required=True)
    p_process.add_argument("--store", required=True)
    p_process.add_argument("--archive", required=True)
    p_process.add_argument("--work", required=True)
    p_process.add_argument("--run-date")

    p_query = sub.add_parser("query", help="run a named query over a tables folder")
    p_query.add_argument("name")
    p_query.add_argument("--tables", required=True)
    p_query.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "ingest":
        from cartwheel.plans.ingest import run_ingest
        from cartwheel.sources.event_log import EventLog

        result = run_ingest(spark, args.csv, EventLog(args.log), max_events=args.max_events,
                            rejects_path=args.rejects, multiline=args.multiline)
        print(json.dumps({**result.__dict__, "events_per_second": result.events_per_second}, default=str))
    elif args.command == "process":
        from datetime import datetime, timezone

        from cartwheel.plans.process import run_processing
        from cartwheel.sinks.profile_store import ProfileStore
        from cartwheel.sources.event_log import EventLog

        result = run_processing(spark, EventLog(args.log).read(spark), ProfileStore(args.store), args.archive,
                                args.work, run_date=args.run_date, as_of=datetime.now(timezone.utc))
        print(json.dumps(result.__dict__, default=str))
    else:
        queries = _queries()
        if args.name not in queries:
            print(f"unknown query {args.name}; known: {', '.join(sorted(queries))}", file=sys.stderr)
            return 2
        queries[args.name](spark, args.tables).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
