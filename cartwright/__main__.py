"""Command line: run a named batch job, or start the streaming sales ingest.

    python -m cartwright list
    python -m cartwright run <job> --data DIR --out PATH [--format parquet]
    python -m cartwright ingest --transport kafka --location HOST:PORT \\
        --table ProductSale --checkpoint DIR --quarantine DIR [--start latest]

``run`` reads the tables from ``--data`` (one ``<table>.parquet`` each) and
writes the job's result to ``--out``.  ``ingest`` runs until stopped, one
micro-batch per trigger interval.  On a cluster, pass this file to
``spark-submit`` with the package on the Python path.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cartwright.plans import baskets, cart_reports, carts, checkout, fulfilment, models, sales_reports, shipping

MODULES = [carts, sales_reports, checkout, shipping, fulfilment, cart_reports, baskets, models]


def batch_jobs() -> dict:
    """Every public ``fn(spark, data_dir)`` job in the plans modules."""
    jobs = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwright", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    ing = sub.add_parser("ingest", help="stream the cart topic into the sales table")
    ing.add_argument("--transport", choices=["kafka", "files"], required=True)
    ing.add_argument("--location", required=True, help="broker list, or folder of topic folders")
    ing.add_argument("--topic", default="cart-topic")
    ing.add_argument("--table", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--quarantine", required=True)
    ing.add_argument("--start", default="latest", help="earliest, latest, or an ISO time with zone")
    ing.add_argument("--trigger", default="15 seconds")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(batch_jobs()):
            print(name)
        return 0

    spark = SparkSession.builder.appName(f"cartwright-{args.command}").getOrCreate()
    if args.command == "run":
        jobs = batch_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        jobs[args.job](spark, args.data).write.mode("errorifexists").format(args.format).save(args.out)
        return 0

    from cartwright.sources.topics import read_topic_stream
    from cartwright.streaming.ingest import start_sales_ingest

    at_time = args.start not in ("earliest", "latest")
    # Kafka seeks to a time itself; a files topic is read from the start and cut per partition.
    position = args.start if not at_time or args.transport == "kafka" else "earliest"
    start_time = args.start if at_time else None
    messages = read_topic_stream(spark, args.transport, args.location, [args.topic], position, args.checkpoint)
    query = start_sales_ingest(
        messages, args.table, args.checkpoint, args.quarantine, trigger=args.trigger, start_time=start_time
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
