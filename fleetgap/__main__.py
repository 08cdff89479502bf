"""Run one job over a folder of stored tables.

    python -m fleetgap JOB TABLES [--database] [--days DAY ...] [--show N] [--out PATH] [--format parquet|csv]

JOB is the name of a function in ``fleetgap.plans.unseen``, ``.feed``, ``.evidence``,
``.catalog_rules``, ``.ingest`` or ``.steps`` that takes (spark, folder). TABLES is the
folder with the tables or, with --database, the database that names them. --days
limits the feed to these days. The result is shown, or written to --out.
"""

from __future__ import annotations

import argparse

from fleetgap.plans import catalog_rules, evidence, feed, ingest, steps, unseen
from fleetgap.session import cluster_session
from fleetgap.sources.csv import write_report_csv
from fleetgap.sources.tables import Source

MODULES = [unseen, feed, evidence, catalog_rules, ingest, steps]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetgap", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("--database", action="store_true", help="TABLES names a database of the catalog")
    parser.add_argument("--days", nargs="+", help="feed days to read, as YYYY-MM-DD")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--input-bytes", type=int, help="input size, to size shuffle partitions")
    args = parser.parse_args(argv)

    spark = cluster_session(f"fleetgap-{args.job}", args.input_bytes)
    days = tuple(args.days) if args.days else None
    source = Source(database=args.tables, days=days) if args.database else Source(args.tables, days=days)
    result = find_job(args.job)(spark, source)
    if args.out and args.format == "csv":
        write_report_csv(result, args.out)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
