"""Run one job over a folder of tables and write or show its result.

    python -m ledgerflow list
    python -m ledgerflow run group_lag_summary /data/tables --show 20
    python -m ledgerflow run drain_backlog /data/tables --out /shared/reports/drain --format parquet
    python -m ledgerflow ingest /data/tables --state /shared/state --out /shared/records

``ingest`` runs the ingestion service until no group has work. Started again on
the same folders, it goes on from where it stopped.
Spark settings come from the usual places (spark-submit, spark-defaults);
``--master`` and ``--conf key=value`` add to them. Jobs that keep state write
under ``spark.checkpoint.dir``, which must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from ledgerflow.jobs import catalogue
from ledgerflow.operators.ledger import DEFAULT_LIMIT
from ledgerflow.plans.ingest_jobs import serve
from ledgerflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="ledgerflow")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run a job")
    r.add_argument("job")
    r.add_argument("base_dir", help="folder holding the tables as <name>.parquet")
    r.add_argument("--out", help="write the result here")
    r.add_argument("--format", default="parquet")
    r.add_argument("--show", type=int, default=0, help="print this many rows")
    i = sub.add_parser("ingest", help="ingest all unread records into a lasting output table")
    i.add_argument("base_dir", help="folder holding the tables as <name>.parquet")
    i.add_argument("--state", required=True, help="folder of the offsets and ledger that the service keeps")
    i.add_argument("--out", required=True, help="folder of the output table")
    i.add_argument("--checkpoint", help="shared folder for intermediate results (spark.checkpoint.dir)")
    i.add_argument("--group", action="append", help="ingest for this group only; may be repeated")
    i.add_argument("--limit", type=int, default=DEFAULT_LIMIT, help="ranges of a group in one batch")
    for c in (r, i):
        c.add_argument("--master")
        c.add_argument("--conf", action="append", default=[], help="key=value")
    a = p.parse_args(argv)
    jobs = catalogue()
    if a.cmd == "list":
        for name, f in sorted(jobs.items()):
            doc = (f.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if a.cmd == "ingest":
        conf = dict(kv.split("=", 1) for kv in a.conf)
        if a.checkpoint:
            conf["spark.checkpoint.dir"] = a.checkpoint
        done = serve(build_session(a.master, conf=conf), a.base_dir, a.state, a.out, groups=a.group, limit=a.limit)
        done.orderBy("group_id", "topic", "partition").show(1000, truncate=False)
        return 0
    if a.job not in jobs:
        print(f"unknown job {a.job!r}; see `python -m ledgerflow list`", file=sys.stderr)
        return 2
    conf = dict(kv.split("=", 1) for kv in a.conf)
    spark = build_session(a.master, conf=conf)
    df = jobs[a.job](spark, a.base_dir)
    if a.out:
        df.write.mode("errorifexists").format(a.format).save(a.out)
    if a.show:
        df.show(a.show, truncate=False)
    if not a.out and not a.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
