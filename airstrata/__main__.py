"""The command line: show the result of one job, or make one live run.

    python -m airstrata <module>.<job> <tables_dir> [--rows N]
    python -m airstrata live <store> --endpoint URL --targets PARQUET

``<module>`` is one of the modules of ``airstrata.jobs`` (analysis, quality,
feed, landing, layers, streaming), e.g. ``analysis.region_particulates``.

A live run requests every active region of the targets (``sido_name``, ``rows_per_page``,
``max_pages``, ``active``), lands the replies under ``<store>/landing``, loads all layers under
``<store>/tables`` and shows the regional mart. The API key is read from the environment
variable ``AIRSTRATA_SERVICE_KEY``, so it stays out of process lists. Each run goes on from
what earlier runs left in the store.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import os
import sys

from airstrata.plans.runs import live_refresh
from airstrata.plans.store import LayerStore
from airstrata.session import local_session
from airstrata.sources import api


def live(argv: list[str], request=api.fetch) -> None:
    parser = argparse.ArgumentParser(prog="python -m airstrata live")
    parser.add_argument("store", help="folder of the landing area and the layer tables, shared by all executors")
    parser.add_argument("--endpoint", required=True, help="URL of the readings API")
    parser.add_argument("--targets", required=True, help="Parquet file of the regions to request")
    parser.add_argument("--name", default="live", help="name of the run in the run log")
    args = parser.parse_args(argv)
    spark = local_session()
    root = args.store.rstrip("/")
    key = os.environ.get("AIRSTRATA_SERVICE_KEY", "")
    replies = api.read_feed(spark, spark.read.parquet(args.targets), args.endpoint, key, request=request)
    store = LayerStore(spark, f"{root}/tables").create()
    mart = live_refresh(store, replies, f"{root}/landing", args.name, lambda: dt.datetime.now().replace(microsecond=0))
    mart.orderBy("sido_name").show(truncate=False)
    store.read_run_log().orderBy("id", ascending=False).select("status", "message").show(1, truncate=False)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return live(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m airstrata")
    parser.add_argument("job", help="module.function inside airstrata.jobs")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    module = importlib.import_module(f"airstrata.jobs.{module_name}")
    job = getattr(module, func_name)
    spark = local_session()
    job(spark, args.tables_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
