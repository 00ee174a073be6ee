"""Run one job from the command line.

    python -m tidemark JOB DATA_DIR [--out PATH] [--format parquet|csv] [--show N]

``DATA_DIR`` holds the tables as ``<table>.parquet``. With ``--out`` the
job's result is written there as a new table; otherwise its first rows are
printed. ``python -m tidemark --list`` names every job.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import evaluation, features, models, news, pipeline, prices, reports, samples, sentiment
from tidemark.streaming import article_ingest, daily_sentiment, forecast_metrics, price_bars

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (features, news, sentiment, prices, evaluation, reports, samples, models, pipeline)
_STREAMS = {
    "stream_article_ingest": article_ingest.stream_article_ingest,
    "stream_price_bars": price_bars.stream_price_bars,
    "stream_daily_sentiment": daily_sentiment.stream_daily_sentiment,
    "stream_forecast_metrics": forecast_metrics.stream_forecast_metrics,
}


def jobs() -> dict[str, Job]:
    """Every public job taking ``(spark, data_dir)``, by function name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(fn.__code__.co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "data_dir"] and getattr(fn, "__annotations__", {}).get("return") == "DataFrame":
                found[name.removesuffix("_job")] = fn
    found.update(_STREAMS)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder; jobs: {', '.join(available)}")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        from tidemark.sources.tables import write_table

        write_table(result, args.out, fmt=args.format)
    else:
        result.show(args.show, truncate=False)
