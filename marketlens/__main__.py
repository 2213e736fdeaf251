"""Command line: `python -m marketlens build <raw_root> <out_root> [--namespace NAME] [--csv]`
runs the full star refresh, with `--path <table>=<file>` for inputs under other names;
`python -m marketlens report <name> <raw_root>` prints a report, with `--stored` over a star
that was built before.
"""

from __future__ import annotations

import argparse

from marketlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="raw tables to the stored, registered star schema")
    b.add_argument("raw_root")
    b.add_argument("out_root")
    b.add_argument("--namespace", default=None)
    b.add_argument("--csv", action="store_true", help="raw inputs are header CSV files")
    b.add_argument("--path", action="append", default=[], metavar="TABLE=FILE", help="place of one raw table")
    r = sub.add_parser("report", help="print one report over a folder of raw tables")
    r.add_argument("name")
    r.add_argument("root")
    r.add_argument("--stored", action="store_true", help="root holds a stored star, not raw tables")
    r.add_argument("--rows", type=int, default=50)
    a = sub.add_parser("analyses", help="raw tables to a registered star and stored answers to all analyses")
    a.add_argument("raw_root")
    a.add_argument("out_root")
    a.add_argument("namespace")
    a.add_argument("--csv", action="store_true", help="raw inputs are header CSV files")
    a.add_argument("--path", action="append", default=[], metavar="TABLE=FILE", help="place of one raw table")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "build":
        from marketlens.plans.build import star_schema_build

        star_schema_build(spark, args.raw_root, args.out_root, args.namespace,
                          fmt="csv" if args.csv else "parquet",
                          paths=dict(p.split("=", 1) for p in args.path)).show(truncate=False)
    elif args.command == "analyses":
        from marketlens.plans.stored_reports import stored_star_reports

        stored_star_reports(spark, args.raw_root, args.out_root, args.namespace, fmt="csv" if args.csv else "parquet",
                            paths=dict(p.split("=", 1) for p in args.path)).show(1000, truncate=False)
    else:
        from marketlens.plans import reports
        from marketlens.plans.model import StoredStar

        root = StoredStar(spark, args.root) if args.stored else args.root
        getattr(reports, args.name)(spark, root).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
