"""Command line: run one job over a folder of exported tables, or the three tasks over raw JSON lines.

    python -m ratingscope list
    python -m ratingscope run category_leader_trends --tables /data/export \\
        --out /data/out/trends --checkpoint-dir /shared/checkpoints [--format parquet|csv|json] [--show 20]
    python -m ratingscope tasks --business business.json --reviews reviews.json --users users.json \\
        --out /data/out/tasks --checkpoint-dir /shared/checkpoints

Under ``spark-submit``, pass the same arguments to ``ratingscope/__main__.py``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratingscope.plans import batch, jobs, streams
from ratingscope.session import CLUSTER_CONF, DEFAULT_CONF, build_session


def available() -> dict:
    """Job name -> function of (spark, tables folder)."""
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratingscope", description="Review analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding business/review/users/feed_lines .parquet")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    lines = sub.add_parser("tasks", help="run the three ranking tasks on JSON-lines files")
    for kind in ("business", "reviews", "users"):
        lines.add_argument(f"--{kind}", required=True, help=f"JSON-lines file or folder of {kind}")
    lines.add_argument("--out", required=True, help="new folder for the reports of all tasks")
    for command in (run, lines):
        command.add_argument("--checkpoint-dir", help="shared folder for checkpoints and published outputs")
        command.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
        command.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    names = available()
    if args.command == "list":
        for name in sorted(names):
            doc = (names[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if args.command == "run" and args.job not in names:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    conf = dict(CLUSTER_CONF if args.cluster else DEFAULT_CONF)
    if args.checkpoint_dir:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    spark = build_session(f"ratingscope-{args.job if args.command == 'run' else 'tasks'}", conf=conf)
    if args.command == "tasks":
        inputs = [spark.read.text(path).withColumnRenamed("value", "line") for path in (args.business, args.reviews, args.users)]
        result = batch.tasks_from_json_lines(spark, *inputs, args.out)
    else:
        result = names[args.job](spark, args.tables)
        if args.out:
            writer = result.write.mode("errorifexists")
            if args.format == "csv":
                writer.option("header", True).option("escape", '"').csv(args.out)
            else:
                getattr(writer, args.format)(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
