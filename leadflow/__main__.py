"""Run one job from the command line.

    python -m leadflow dashboard_kpis /data/crm/tables --show
    python -m leadflow upsert_leads /data/crm/tables --checkpoint-dir hdfs:///shared/ck --as-of "2025-06-27 12:00:00"
    python -m leadflow blast_history /data/crm/tables --out /data/crm/reports/blast_history

A job's name is its function name in ``leadflow.plans``. With ``--out`` the
result is written as Parquet; with ``--show`` its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from leadflow.plans import campaign_jobs, insights, intake, lists, optout_jobs, outreach, people, reports, streams
from leadflow.session import build_session

MODULES = [reports, lists, campaign_jobs, optout_jobs, people, insights, intake, streams, outreach]


def jobs() -> dict:
    """Every public job taking (spark, tables_dir) plus optional parameters, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty
                        and p.kind is not inspect.Parameter.VAR_KEYWORD]
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and required == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m leadflow", description="Run one leadflow job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for every CRM table")
    parser.add_argument("--as-of", help="reporting instant (UTC), for jobs that take one")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and written tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, nargs="?", const=20, help="print the first N rows")
    args = parser.parse_args(argv)

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(app_name=f"leadflow-{args.job}", conf=conf)
    fn = available[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
