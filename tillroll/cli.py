"""Command-line interface, run with ``python -m tillroll <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from tillroll import queries
from tillroll.config import CurationRules
from tillroll.functions.privacy import SALT_ENV_VAR, MissingSaltError
from tillroll.operators.validation import NO_WORKBOOKS, InvalidInputError
from tillroll.plans.batch_run import run_on_folder, run_on_workbook
from tillroll.plans.table_runs import consolidate_workbooks
from tillroll.plans.workbook_runs import export_workbooks, run_workbooks
from tillroll.schemas import ID_TYPES
from tillroll.session import build_session
from tillroll.sinks.audit import read_audit
from tillroll.sources.workbooks import workbook_files
from tillroll.storage import write_table

log = logging.getLogger("tillroll")


def _build_rules(arguments: argparse.Namespace) -> CurationRules:
    return CurationRules(id_type=arguments.id_type)


def _load_uploads(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    files = workbook_files(spark, arguments.input)
    if not files.inputFiles():
        raise InvalidInputError(NO_WORKBOOKS, arguments.input)
    return files


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    run_pipeline = (
        run_on_workbook if arguments.input.lower().endswith(".xlsx") else run_on_folder
    )
    return run_pipeline(
        spark, arguments.input, arguments.output, rules=_build_rules(arguments)
    )


def _run_each(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    files = _load_uploads(spark, arguments)
    rules = _build_rules(arguments)
    if arguments.exports:
        audits = export_workbooks(files, arguments.output, rules=rules).outcomes()
    else:
        audits = run_workbooks(files, arguments.output, rules=rules)
    return audits.groupBy("run_status", "error").count()


def _consolidate(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    consolidate_workbooks(
        _load_uploads(spark, arguments), arguments.output, rules=_build_rules(arguments)
    )
    return read_audit(spark, arguments.output)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query = queries.get_available_queries()[arguments.name]
    dirs = {"output_dir": arguments.output, "curated_dir": arguments.curated}
    kwargs = {
        name: path for name, path in dirs.items() if name in signature(query).parameters
    }
    result = query(spark, arguments.input, **kwargs)
    if arguments.output and "output_dir" not in kwargs:
        return write_table(result, arguments.output, arguments.name)
    return result


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll",
        epilog=f"Jobs that mask personal data need a salt in {SALT_ENV_VAR}.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the ready-made queries")

    run = commands.add_parser(
        "run", help="curate one set of inputs, export it and audit the run"
    )
    run.add_argument(
        "--input", required=True, help="an .xlsx file, or a folder of Parquet tables"
    )
    run.add_argument(
        "--output", required=True, help="the folder for the exports and the audit"
    )
    run.set_defaults(job=_run)

    run_each = commands.add_parser(
        "run-each", help="curate every workbook in a folder separately"
    )
    run_each.add_argument("--input", required=True, help="a folder of .xlsx files")
    run_each.add_argument(
        "--output", required=True, help="the folder for rows, KPIs and audits"
    )
    run_each.add_argument(
        "--exports", action="store_true", help="write files for each workbook"
    )
    run_each.set_defaults(job=_run_each)

    merge = commands.add_parser(
        "consolidate", help="curate all workbooks in a folder as one run"
    )
    merge.add_argument("--input", required=True, help="a folder of .xlsx files")
    merge.add_argument(
        "--output", required=True, help="the folder for the tables, KPIs and audit"
    )
    merge.set_defaults(job=_consolidate)

    for command in (run, run_each, merge):
        command.add_argument(
            "--id-type", choices=ID_TYPES, default="bigint", help="what ids are"
        )

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=queries.get_available_queries(), metavar="name")
    query.add_argument("--input", required=True, help="a folder of Parquet tables")
    query.add_argument(
        "--output", help="a folder for the query's files, or else its whole result"
    )
    query.add_argument(
        "--curated", help="the output of curated_transactions, for a report to read"
    )
    query.set_defaults(job=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of its result and return the exit code."""
    arguments = _parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in queries.get_available_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.job(build_session(), arguments).show(truncate=60)
    except (InvalidInputError, MissingSaltError) as exc:
        log.error("%s", exc)
        return 1
    return 0
