"""Command-line interface: ``python -m wardflow list | run | refresh | stream``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from wardflow.config import STANDARD_DICTIONARIES, STANDARD_RULES, Period, Rules
from wardflow.jobs.catalog import BATCH_JOBS, STREAM_JOBS
from wardflow.jobs.inputs import SilverBackedDataDir
from wardflow.operators.labels import LabelMappings, load_dictionaries
from wardflow.plans.refresh import LAYERS, write_layers
from wardflow.session import build_session
from wardflow.sources.extract import (
    SOURCE_FORMATS,
    hash_file_listing,
    read_encounters,
    read_stream,
)

_LINE_SEPARATORS = {"lf": "\n", "crlf": "\r\n"}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except ValueError as error:
        parser.exit(2, f"wardflow: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--rules",
        type=Path,
        metavar="FILE",
        help="JSON object of the rules that differ from standard",
    )
    rules.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        help="reporting period; END is excluded",
    )
    mappings = argparse.ArgumentParser(add_help=False)
    mappings.add_argument(
        "--mappings",
        metavar="PARQUET",
        help="label mapping table (default: the built-in spellings)",
    )

    parser = argparse.ArgumentParser(
        prog="wardflow", description="Clean hospital encounters and report on them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser(
        "run", parents=[rules], help="run one batch job on a folder of input tables"
    )
    run.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder that holds <table>.parquet")
    run.add_argument(
        "--silver",
        metavar="TABLE",
        help="stored silver table for reports to start from, not the extract",
    )
    run.add_argument("--out", help="folder for the tables that the job publishes")
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run.set_defaults(command=_run)

    refresh = subparsers.add_parser(
        "refresh",
        parents=[rules, mappings],
        help="rebuild bronze, silver, gold and the KPIs",
    )
    refresh.add_argument(
        "--source", required=True, help="table name or path of the extract"
    )
    refresh.add_argument("--kind", choices=SOURCE_FORMATS, default="parquet")
    refresh.add_argument(
        "--line-end",
        choices=_LINE_SEPARATORS,
        help="what ends a CSV record (default: like the header)",
    )
    refresh.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV value holds a line break, so files can be read in pieces",
    )
    refresh.add_argument("--out", required=True, help="folder of the stored layers")
    refresh.add_argument("--stop-after", choices=LAYERS, default=LAYERS[-1])
    refresh.set_defaults(command=_run_refresh)

    stream = subparsers.add_parser(
        "stream",
        parents=[rules, mappings],
        help="run one streaming job on a landing folder",
    )
    stream.add_argument("job", choices=STREAM_JOBS, metavar="JOB")
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--out", required=True, help="folder for the job's tables and progress"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, e.g. "5 minutes" (default: catch up and stop)',
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(command=_run_stream)
    return parser


def _rules_from_args(args: argparse.Namespace) -> Rules | None:
    """Build rules from ``--rules`` and ``--period``, or return None to keep the job's defaults."""
    rules = (
        Rules.from_settings(json.loads(args.rules.read_text())) if args.rules else None
    )
    return (
        replace(rules or STANDARD_RULES, period=Period(*args.period))
        if args.period
        else rules
    )


def _dictionaries_from_args(
    spark: SparkSession, args: argparse.Namespace
) -> LabelMappings | None:
    return (
        load_dictionaries(spark.read.parquet(args.mappings)) if args.mappings else None
    )


def _validate_job_options(job_name: str, job: Callable, **options) -> dict:
    """Return the ``options`` that are not None, raising ValueError for any that ``job`` does not accept."""
    provided = {key: value for key, value in options.items() if value is not None}
    unsupported = provided.keys() - inspect.signature(job).parameters.keys()
    if unsupported:
        raise ValueError(f"{job_name} has no use for: {', '.join(sorted(unsupported))}")
    return provided


def _list_jobs(args: argparse.Namespace) -> None:
    jobs = BATCH_JOBS | {name: job for name, (_, job) in STREAM_JOBS.items()}
    for name, job in jobs.items():
        print(f"{name:35} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run(args: argparse.Namespace) -> None:
    job = BATCH_JOBS[args.job]
    options = _validate_job_options(
        args.job, job, out_dir=args.out, rules=_rules_from_args(args)
    )
    result = job(
        build_session(),
        SilverBackedDataDir(args.data, args.silver) if args.silver else args.data,
        **options,
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _run_refresh(args: argparse.Namespace) -> None:
    rules = _rules_from_args(args) or STANDARD_RULES
    spark = build_session()
    read_options = (
        args.kind,
        _LINE_SEPARATORS.get(args.line_end),
        not args.single_line,
    )
    fingerprint = (
        None
        if args.kind == "table"
        else repr((hash_file_listing(spark, args.source), *read_options))
    )
    raw_df = read_encounters(spark, args.source, *read_options)
    mappings = _dictionaries_from_args(spark, args)
    tables = write_layers(
        raw_df,
        args.out,
        mappings or STANDARD_DICTIONARIES,
        rules,
        args.stop_after,
        fingerprint,
    )
    if args.stop_after == LAYERS[-1]:
        tables.describe().orderBy("layer", "encounter_year").show(truncate=False)


def _run_stream(args: argparse.Namespace) -> None:
    table_name, build_job = STREAM_JOBS[args.job]
    rules = _rules_from_args(args)
    spark = build_session()
    options = _validate_job_options(
        args.job,
        build_job,
        rules=rules,
        dictionaries=_dictionaries_from_args(spark, args),
    )
    job = build_job(
        read_stream(spark, args.landing, table_name, args.files_per_batch),
        args.out,
        **options,
    )
    if args.every:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
