"""Command line: run one job over an input folder and store or show its result.

    python -m calltopics daily_volume /data/calls --out /data/reports/daily_volume
    python -m calltopics publish_taxonomy catalog:calls --model https://host/chat
    python -m calltopics --list

The input is a folder of Parquet files or ``catalog:<database>``. The jobs that
ask a model take its address, with a token in MODEL_TOKEN, or the name of a client
class as ``module:class``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import sys

from calltopics.operators.http_client import http_client_factory
from calltopics.plans import calls, publication, replies, streaming_jobs, taxonomy, topics, upkeep

MODULES = (calls, replies, topics, streaming_jobs, upkeep)


def jobs() -> dict:
    """Every job of the form job(spark, source_dir) in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def model_jobs() -> dict:
    """Jobs that also take a client for grouping and one for labelling."""
    return {
        "publish_taxonomy": publication.publish_taxonomy,
        "tag_calls_with_taxonomy": publication.tag_calls_with_taxonomy,
        "build_taxonomy": taxonomy.build_taxonomy,
    }


def client_factory(model: str):
    """A factory of clients for an endpoint's address, or the class named ``module:class``."""
    if "://" not in model:
        module, name = model.split(":")
        return getattr(importlib.import_module(module), name)
    token = os.environ.get("MODEL_TOKEN")
    return http_client_factory(model, lambda: {"Authorization": f"Bearer {token}"} if token else {})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="calltopics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="store the result here as Parquet instead of showing it")
    parser.add_argument("--model", help="endpoint or client class for jobs that ask a model")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    asking = model_jobs()
    available = jobs() | asking
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder")
    if args.job in asking and not args.model:
        parser.error(f"{args.job} asks a model; name it with --model")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"calltopics-{args.job}").getOrCreate()
    clients = [client_factory(args.model)] * 2 if args.job in asking else []
    result = available[args.job](spark, args.source_dir, *clients)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
