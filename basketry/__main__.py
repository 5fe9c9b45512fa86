"""Command line: run one report over a folder of Parquet tables.

    python -m basketry top_countries --tables /data/shop --out /data/reports/top_countries
    python -m basketry top_products --tables /data/shop --n 5
    python -m basketry --list
    python -m basketry publish --logs /logs/shop --networks /data/networks.csv --out /data/reports

``publish`` reads a tree of raw log files and appends the category, product and country
reports to the tables of the folder ``--out``.  A malformed line appends nothing.

Without ``--out`` the report is printed (first ``--show`` rows).
"""

from __future__ import annotations

import argparse
import sys

from basketry.plans import buyers, counts, geography, ingest, products, publishing, sharing, sketches, timeline
from basketry.sources.logs import read_network_lines

MODULES = (buyers, counts, geography, ingest, products, sharing, sketches, timeline)


def reports() -> dict:
    """Every report that needs only the tables folder, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                fn = getattr(module, name)
                if fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2:
                    found[name[4:]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name (see --list), or publish")
    parser.add_argument("--tables", help="folder holding purchases.parquet, networks.parquet, ...")
    parser.add_argument("--logs", help="publish: folder tree of raw purchase logs")
    parser.add_argument("--networks", help="publish: text file of network,iso,name lines")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate tables (default: spark.checkpoint.dir)")
    parser.add_argument("--out", help="write the report here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--n", type=int, default=None, help="N for top-N reports (default 10)")
    parser.add_argument("--master", default=None, help="Spark master (default: the launcher's)")
    parser.add_argument("--list", action="store_true", help="list the report names")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return 0
    if args.n is not None and args.n < 1:
        parser.error("--n must be at least 1")
    publish = args.report == "publish"
    if publish and not (args.logs and args.networks and args.out):
        parser.error("publish needs --logs, --networks and --out")
    if not publish and (args.report not in available or not args.tables):
        parser.error("need a known report name and --tables")
    from pyspark.sql import SparkSession

    from basketry.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"basketry-{args.report}")
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if publish:
        networks = read_network_lines(spark, args.networks)
        publishing.publish_reports(spark, args.logs, networks, args.out, args.n or publishing.DEFAULT_N)
        spark.stop()
        return 0
    run = available[args.report]
    if args.n is not None:
        if "n" not in run.__code__.co_varnames[: run.__code__.co_argcount]:
            parser.error(f"{args.report} takes no N")
        df = run(spark, args.tables, n=args.n)
    else:
        df = run(spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
