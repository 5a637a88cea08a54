"""Command line: run the curation jobs or a named query.

    python -m corpus_refinery medallion --source /landing/shards --lake /shared/lake --env PROD --gold-table gold_domain_profile
    python -m corpus_refinery refine --bronze /shared/lake/bronze --lake /shared/lake --env PROD --run-id run-42
    python -m corpus_refinery query gold_domain_profile --tables /data/tables --out /shared/out/gold
    python -m corpus_refinery compaction-plan --lake /shared/lake --out /shared/out/plan
    python -m corpus_refinery list

A failed drift gate exits with status 2, any other failure with 1.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys

from corpus_refinery.operators.drift import DriftGateError


def _named_queries():
    from corpus_refinery.plans import lake_queries

    return {
        name: fn
        for name, fn in inspect.getmembers(lake_queries, inspect.isfunction)
        if fn.__module__ == lake_queries.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="corpus_refinery", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; omit to use the submitting environment's")
    sub = parser.add_subparsers(dest="command", required=True)

    med = sub.add_parser("medallion", help="land, refine, compact, check drift and publish gold")
    med.add_argument("--source", required=True, help="Parquet shards to land")
    med.add_argument("--lake", required=True, help="lake root folder, shared by all executors")
    med.add_argument("--env", default="DEV")
    med.add_argument("--gold-table", default=None)

    ref = sub.add_parser("refine", help="refine bronze to silver and dead letters")
    ref.add_argument("--bronze", required=True)
    ref.add_argument("--lake", required=True)
    ref.add_argument("--env", default="DEV")
    ref.add_argument("--run-id", default=None)
    ref.add_argument("--cap", type=int, default=None)

    q = sub.add_parser("query", help="run a named query and write its result as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding the input tables")
    q.add_argument("--out", required=True)

    cp = sub.add_parser("compaction-plan", help="write the partitions whose file count compaction would cut")
    cp.add_argument("--lake", required=True)
    cp.add_argument("--out", required=True)

    sub.add_parser("list", help="list the named queries")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if args.command == "list":
        for name, fn in sorted(_named_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    from corpus_refinery.plans import jobs
    from corpus_refinery.session import build_session
    from corpus_refinery.sources.lake import Lake, read_table

    spark = build_session(args.master)
    try:
        if args.command == "medallion":
            lake = Lake(spark, args.lake)
            result = jobs.medallion(lake, read_table(spark, args.source), env_mode=args.env, gold_table=args.gold_table)
            print(json.dumps({"accepted": result.refine.accepted, "rejected": result.refine.rejected, "gold": lake.location("gold")}))
        elif args.command == "refine":
            lake = Lake(spark, args.lake)
            result = jobs.refine(lake, read_table(spark, args.bronze), env_mode=args.env, run_id=args.run_id, cap=args.cap)
            print(json.dumps({"accepted": result.accepted, "rejected": result.rejected, "unknown": result.unknown, "silver": result.silver_path}))
        elif args.command == "compaction-plan":
            from corpus_refinery.operators.maintenance import compaction_plan, lake_file_listing

            compaction_plan(lake_file_listing(spark, args.lake)).write.mode("errorifexists").parquet(args.out)
            print(json.dumps({"plan": args.out}))
        else:
            queries = _named_queries()
            if args.name not in queries:
                print(f"unknown query {args.name!r}; see 'list'", file=sys.stderr)
                return 1
            queries[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
            print(json.dumps({"query": args.name, "out": args.out}))
    except DriftGateError as exc:
        logging.getLogger("corpus_refinery").error("%s", exc)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
