"""Command line: run a workflow document, or one named job over a folder of tables.

    python -m kerbside workflow DOC.json [--stream] [--available-now]
    python -m kerbside job NAME TABLE_FOLDER OUTPUT_FOLDER [--partition-by COL ...] [--land-time COL]
    python -m kerbside jobs
    python -m kerbside recipe NAME          # print a ready-made workflow document to edit

A workflow runs once as a batch job writing to its target, or with
``--stream`` as a streaming query (``--available-now`` processes what has
arrived and stops; a later run resumes from the checkpoint).  A job writes its
result as Parquet, or with ``--land-time`` as a reporting table indexed by
that time column and partitioned by day.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from kerbside.plans import counts, feeds, journeys, recipes, reports, traffic, workflow
from kerbside.session import build_session
from kerbside.sources.files import land_batch
from kerbside.streaming import jobs as stream_jobs


# Ready-made workflow documents, by name
RECIPES = {
    "vehicle_traffic": recipes.vehicle_traffic,
    "sliding_class_speed": recipes.sliding_class_speed,
    "counter_counts": recipes.counter_counts,
    "device_counts": recipes.device_counts,
    "located_counts": recipes.located_counts,
    "journey_times": recipes.journey_times,
    "key_value": recipes.key_value,
}


def named_jobs() -> dict:
    """Every job taking ``(spark, folder)``, by name."""
    out = {}
    for module in (traffic, counts, journeys, feeds, reports, stream_jobs):
        for name in dir(module):
            job = getattr(module, name)
            if name.startswith("_") or not callable(job) or getattr(job, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(job).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "folder"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                out[name] = job
    return out


def main(argv: list[str] | None = None) -> int:
    """Run the command line; returns the exit status."""
    parser = argparse.ArgumentParser(prog="kerbside")
    sub = parser.add_subparsers(dest="command", required=True)
    wf = sub.add_parser("workflow", help="run a workflow document")
    wf.add_argument("document")
    wf.add_argument("--stream", action="store_true")
    wf.add_argument("--available-now", action="store_true")
    job = sub.add_parser("job", help="run one named job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("folder")
    job.add_argument("output")
    job.add_argument("--partition-by", nargs="*", default=[])
    job.add_argument("--land-time", default=None, help="land as a day-partitioned reporting table on this column")
    job.add_argument("--overwrite", action="store_true", help="with --land-time, replace the days the result holds")
    sub.add_parser("jobs", help="list the named jobs")
    rec = sub.add_parser("recipe", help="print a ready-made workflow document as JSON")
    rec.add_argument("name", choices=sorted(RECIPES))
    args = parser.parse_args(argv)

    if args.command == "recipe":
        print(json.dumps(RECIPES[args.name](), indent=2))
        return 0
    if args.command == "jobs":
        for name, fn in sorted(named_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(app_name="kerbside")
    if args.command == "workflow":
        if args.stream:
            query = workflow.start(spark, args.document, available_now=args.available_now)
            query.awaitTermination()
        else:
            workflow.run_batch(spark, args.document)
        return 0
    jobs = named_jobs()
    if args.name not in jobs:
        parser.error(f"unknown job {args.name!r}; see 'python -m kerbside jobs'")
    result = jobs[args.name](spark, args.folder)
    if args.land_time:
        land_batch(result, args.land_time, args.output, mode="overwrite" if args.overwrite else "append")
        return 0
    writer = result.write.mode("errorifexists")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
