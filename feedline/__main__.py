"""Command line: run one job.

    spark-submit --py-files feedline.zip feedline/__main__.py <job> [options]
    python -m feedline <job> [options]

Jobs read input tables from ``--tables`` (a folder with one ``<table>.parquet``
per input) or the paths named below, and write under ``--out``.
"""

from __future__ import annotations

import argparse
import json

from feedline.session import build_session


def _jobs():
    from feedline.plans import articles, artifacts, builds, catalog, changes, entities, feeds, history, lineage, sync, upkeep
    from feedline.sources.tables import read_parquet, table_path
    from feedline.streaming import change_apply, raw_load, run_listener, task_runs

    def ingest_feeds(spark, a):
        fetches = a.input or table_path(a.tables, "feed_fetches")
        feeds.ingest_feeds(spark, fetches, a.out, a.mode)

    def build_articles(spark, a):
        build = articles.build_articles(spark, a.input or table_path(a.tables, "feed_items"), a.out, a.target,
                                        raw_partitioned=a.partitioned)
        print(json.dumps({"passed": build.passed, "staging_schema": build.staging_schema, "core_schema": build.core_schema}))
        if not build.passed:
            raise SystemExit(1)

    def refresh_articles(spark, a):
        fetches, items = a.input or table_path(a.tables, "feed_fetches"), a.items or table_path(a.tables, "feed_items")
        build = articles.refresh_articles(spark, fetches, items, a.out, a.target)
        print(json.dumps({"passed": build.passed, "core_schema": build.core_schema}))
        if not build.passed:
            raise SystemExit(1)

    def ingest_connections(spark, a):
        run = sync.ingest_connection_lineage(spark, a.tables, a.out)
        print(json.dumps(run.report.first().asDict()))

    def merge_exports(spark, a):
        exports = read_parquet(spark, a.input or table_path(a.tables, "sync_exports"), "sync_exports")
        merged = sync.merge_sync_exports(spark, a.out, exports, a.rejects or f"{a.out}_rejected")
        print(json.dumps({row["change"]: row["count"] for row in merged.groupBy("change").count().collect()}))

    def load_documents(spark, a):
        tables = artifacts.load_artifacts(spark, a.out, a.manifest, a.catalog, a.results, a.target)
        print(json.dumps({row["kind"]: row["count"] for row in tables.documents.read(spark).groupBy("kind").count().collect()}))

    return {
        "refresh-articles": refresh_articles,
        "roll-back": lambda spark, a: upkeep.roll_back(spark, a.tables, a.out, a.emitter, a.since),
        "reconcile-catalog": lambda spark, a: upkeep.reconcile_catalog(spark, a.tables, a.out),
        "build-docs": lambda spark, a: builds.build_model_docs(spark, a.tables, a.out),
        "load-artifacts": load_documents,
        "snapshot-articles": lambda spark, a: history.snapshot_articles(spark, a.tables, a.out),
        "retain-changes": lambda spark, a: history.retain_change_log(spark, a.tables, a.out, a.versions),
        "build-index": lambda spark, a: entities.build_entity_index(spark, a.tables, a.out),
        "merge-exports": merge_exports,
        "follow-task-runs": lambda spark, a: task_runs.follow_task_runs(spark, a.tables, a.checkpoint, a.out),
        "ingest-feeds": ingest_feeds,
        "build-articles": build_articles,
        "ingest-connections": ingest_connections,
        "crawl-warehouse": lambda spark, a: catalog.crawl_warehouse(spark, a.tables, a.out),
        "ingest-models": lambda spark, a: catalog.ingest_model_metadata(spark, a.tables, a.out),
        "build-lineage": lambda spark, a: lineage.build_lineage_graph(spark, a.tables, a.out),
        "emit-specs": lambda spark, a: changes.emit_declared_specs(spark, a.tables, a.out),
        "load-raw-stream": lambda spark, a: raw_load.load_raw_stream(spark, a.tables, a.checkpoint, a.out),
        "apply-changes": lambda spark, a: change_apply.apply_change_stream(spark, a.tables, a.checkpoint, a.out),
        "listen-runs": lambda spark, a: run_listener.listen_runs(spark, a.tables, a.checkpoint, a.out),
    }


def parser() -> argparse.ArgumentParser:
    """Command-line options."""
    p = argparse.ArgumentParser(prog="feedline", description="Run one feedline job.")
    p.add_argument("job", choices=sorted(_jobs()))
    p.add_argument("--tables", help="folder holding the input tables")
    p.add_argument("--input", help="input path overriding the table in --tables (feeds: fetched documents; articles: raw items; "
                                   "merge-exports: new exports)")
    p.add_argument("--out", required=True, help="output folder")
    for kind in ("manifest", "catalog", "results"):
        p.add_argument(f"--{kind}", nargs="*", default=[], help=f"locations of {kind} documents (load-artifacts)")
    p.add_argument("--versions", type=int, default=20, help="versions to keep of each entity aspect (retain-changes)")
    p.add_argument("--items", help="stored items, if not in --tables (refresh-articles)")
    p.add_argument("--emitter", help="whose records to undo (roll-back)")
    p.add_argument("--since", help="time in UTC from which on to undo them (roll-back)")
    p.add_argument("--rejects", help="folder for input that can't be read (merge-exports; default: beside --out)")
    p.add_argument("--checkpoint", help="stream checkpoint folder (stream jobs)")
    p.add_argument("--mode", default="overwrite", choices=["overwrite", "append"], help="raw load mode")
    p.add_argument("--target", default="prod", help="build target")
    p.add_argument("--partitioned", action="store_true", help="raw items are partitioned by raw_table")
    return p


STREAM_JOBS = {"load-raw-stream", "apply-changes", "listen-runs", "follow-task-runs"}
INPUT_JOBS = {"ingest-feeds", "build-articles", "merge-exports", "refresh-articles"}


def main(argv=None) -> None:
    """Run the job named on the command line."""
    p = parser()
    args = p.parse_args(argv)
    if args.job in STREAM_JOBS and not args.checkpoint:
        p.error(f"{args.job} needs --checkpoint (a folder that survives restarts)")
    if args.job == "roll-back" and not (args.emitter and args.since):
        p.error("roll-back needs --emitter and --since")
    if args.job == "refresh-articles" and args.tables is None and not (args.input and args.items):
        p.error("refresh-articles needs --tables, or both --input and --items")
    if args.job == "load-artifacts":
        if not args.manifest + args.catalog + args.results:
            p.error("load-artifacts needs --manifest, --catalog or --results")
    elif args.tables is None and not (args.input and args.job in INPUT_JOBS):
        p.error(f"{args.job} needs --tables")
    spark = build_session(f"feedline-{args.job}")
    _jobs()[args.job](spark, args)


if __name__ == "__main__":
    main()
