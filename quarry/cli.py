"""Command line for the whole jobs, suitable for ``spark-submit``.

    python -m quarry.cli busiest-routes --tables /data/tables --output /data/out/routes
    python -m quarry.cli page-classifier --algorithm LR --tables /data/tables --output /data/out/pred
    python -m quarry.cli run <job> --tables /data/tables --output /data/out/any

``run`` executes any job of ``quarry.plans`` by name and writes its result as
parquet.  Jobs that write their own outputs receive ``--output`` directly.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quarry.plans import (airports, flight_files, flights, hr, logs, makers, movies, orders, pages,
                          recommendations, sales, text)
from quarry.session import build_session
from quarry.sources.tables import read_table

MODULES = (airports, flight_files, flights, hr, logs, makers, movies, orders, pages, recommendations, sales, text)


def jobs() -> dict:
    """Every job function ``(spark, tables_folder, ...) -> DataFrame`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("busiest-routes", "word-count", "sites-per-region", "log-merge", "sales-regression",
                 "page-classifier", "run"):
        p = sub.add_parser(name)
        if name == "run":
            p.add_argument("job")
        if name == "page-classifier":
            p.add_argument("--algorithm", default=pages.DEFAULT_ALGORITHM, choices=pages.ALGORITHMS)
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
        p.add_argument("--output", required=True, help="output folder")
        p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"quarry-{args.command}")

    if args.command == "busiest-routes":
        flights.busiest_routes(spark, args.tables, output=args.output).show(truncate=False)
    elif args.command == "word-count":
        text.word_count_sorted(spark, args.tables, output=args.output).show(truncate=False)
    elif args.command == "sites-per-region":
        makers.sites_per_region(spark, args.tables, output=args.output).show(truncate=False)
    elif args.command == "log-merge":
        logs.log_merge_clean(spark, args.tables, output=args.output)
    elif args.command == "sales-regression":
        run = sales.run_sales_model(read_table(spark, args.tables, "outlet_sales"))
        run.missing_before.show()
        run.missing_after.show()
        run.sales_by_type.show()
        run.training_metrics.show()
        run.predictions.write.mode("overwrite").parquet(args.output)
    elif args.command == "page-classifier":
        run = pages.classify(pages.read_pages(spark, f"{args.tables.rstrip('/')}/page_features.parquet"),
                             args.algorithm)
        run.unknown_category.show()
        run.train_accuracy.show()
        run.test_accuracy.show()
        pages.write_csv(run.predictions, args.output, header=True, single_file=True)
    else:
        registry = jobs()
        if args.job not in registry:
            parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(registry))}")
        registry[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
