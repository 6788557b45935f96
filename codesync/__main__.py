"""Run one job from the command line.

    python -m codesync JOB TABLES_FOLDER [--date DAY] [--interface ID --start DAY --end DAY] [--out RUN_FOLDER]
                       [--publish FOLDER] [--visits FOLDER] [--result PATH]

JOB is any function of ``codesync.jobs`` or ``codesync.streaming.jobs`` (for example
``load_all_interfaces`` or ``encounter_activity_stream``).  Jobs that write snapshots put them
under ``--out`` (default: a new folder under ``spark.checkpoint.dir``).  With ``--publish`` a load or
apply continues from what earlier jobs published in that folder, and publishes its tables there for
the next one; any job reads them when given that folder as TABLES_FOLDER.  ``--result`` also saves
the returned rows as Parquet, otherwise their count is printed.  ``--date`` is the day the job
runs for, today by default; ``--interface`` with its window picks the run of a single-interface load.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from codesync import config, jobs
from codesync.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "root"] and rest_default:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs_by_name = available()
    parser = argparse.ArgumentParser(prog="codesync", description="Run one reconciliation job.")
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("tables", help="folder holding the tables")
    parser.add_argument("--out", help="run folder for written snapshots (reuse it to resume a stopped job)")
    parser.add_argument("--publish", help="shared folder through which loads and applies hand their tables on")
    parser.add_argument("--visits", help="run folder of visit_summary, which a load then reads instead of all encounters")
    parser.add_argument("--result", help="also save the returned rows as Parquet here")
    day = dt.date.fromisoformat
    parser.add_argument("--date", type=day, default=dt.date.today(), help="day the job runs for, YYYY-MM-DD (default: today)")
    parser.add_argument("--interface", type=int, help="interface id of a single-interface load")
    parser.add_argument("--start", type=day, help="first day of that load's encounter window")
    parser.add_argument("--end", type=day, help="last day of that load's encounter window")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"codesync-{args.job}").getOrCreate()
    fn = jobs_by_name[args.job]
    takes = inspect.signature(fn).parameters
    if args.publish and "publish" not in takes:
        parser.error(f"{args.job} takes no --publish")
    if args.visits and "visits" not in takes:
        parser.error(f"{args.job} takes no --visits")
    given = {"out": args.out, "publish": args.publish, "visits": args.visits, "clock": config.Clock.for_day(args.date), "as_of": args.date, "utc": config.Clock.for_day(args.date).utc}
    if args.interface is not None:
        if "run" not in takes:
            parser.error(f"{args.job} takes no --interface")
        given["run"] = config.Run(args.interface, start_date=args.start, end_date=args.end)
    kwargs = {k: v for k, v in given.items() if k in takes and v is not None}
    df = fn(spark, args.tables, **kwargs)
    if args.result:
        df.write.parquet(args.result)
        print(f"{args.job}: rows saved to {args.result}")
    else:
        print(f"{args.job}: {df.count()} rows")


if __name__ == "__main__":
    main()
