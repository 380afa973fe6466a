"""Case surveillance jobs on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from epitide import schemas
from epitide.jobs import stages
from epitide.jobs.climate_load import publish_climate_panel
from epitide.jobs.decision_report import publish_decision_report
from epitide.jobs.export_load import ExportLoader
from epitide.jobs.monthly_study import publish_monthly_study
from epitide.jobs.refresh import refresh_star_schema
from epitide.jobs.star_schema import publish_star_schema
from epitide.jobs.weekly_forecast import publish_weekly_forecast
from epitide.plans.catalog import PLANS
from epitide.plans.folders import OtherStudyError
from epitide.plans.updates import updated_data_run
from epitide.runtime import get_or_create_session
from epitide.sources import readers
from epitide.sources.outputs import IncompleteOutputError, OutputFolder
from epitide.study import DEFAULT_STUDY, Study

_USER_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    IncompleteOutputError,
    OtherStudyError,
    schemas.MissingColumnsError,
)


def _get_input_options(args: Namespace) -> dict[str, str | bool | None]:
    csv_options = {
        "sep": args.separator,
        "encoding": args.encoding,
        "multiLine": args.multi_line,
    }
    return {"file_format": args.format, **csv_options}


def _fact(args: Namespace, out: OutputFolder) -> DataFrame:
    if args.fact_csv is None:
        return out.read_fact()
    return readers.read_exact_csv(
        out.spark, args.fact_csv, schemas.FACT_SCHEMA, not args.single_line
    )


def etl(args: Namespace, out: OutputFolder, study: Study) -> None:
    """Publish raw notifications as a star schema with summaries and indicators."""
    raw = readers.read_notifications(out.spark, args.input, **_get_input_options(args))
    publish_star_schema(raw, out, study)


def load_climate(args: Namespace, out: OutputFolder, _: Study) -> None:
    """Publish climate readings as the panel that the monthly study needs."""
    publish_climate_panel(readers.read_climate(out.spark, args.input, args.format), out)


def load_exports(args: Namespace, out: OutputFolder, study: Study) -> None:
    """Load the new ones among a folder of delivered notification files."""
    ExportLoader(out, study).load_folder(args.input)


def refresh(args: Namespace, out: OutputFolder, study: Study) -> None:
    """Republish the star schema with all loaded exports and reports, and any given here."""
    if args.exports:
        ExportLoader(out, study).load_folder(args.exports)
    reports, corrections = (
        readers.read_with_schema(out.spark, path, columns) if path else None
        for path, columns in (
            (args.reports, schemas.FEED_SCHEMA),
            (args.corrections, schemas.CORRECTION_SCHEMA),
        )
    )
    refresh_star_schema(out, reports=reports, corrections=corrections, study=study)


def weekly_forecast(args: Namespace, out: OutputFolder, study: Study) -> None:
    """Train, test and publish the weekly forecast from the folder's fact table."""
    publish_weekly_forecast(out, study, fact=_fact(args, out))


def monthly_study(args: Namespace, out: OutputFolder, study: Study) -> None:
    """Compare the monthly forecasters on the folder's fact table and climate panel."""
    publish_monthly_study(out, study, _fact(args, out)).orderBy("rmse").show(
        truncate=False
    )


def decision_report(args: Namespace, out: OutputFolder, study: Study) -> None:
    """Publish the channel, ranking and projection of the folder's fact table."""
    publish_decision_report(out, study, _fact(args, out)).show(
        truncate=False, vertical=True
    )


def etl_and_forecast(args: Namespace, out: OutputFolder, study: Study) -> None:
    """Run etl and then weekly-forecast, keeping what an earlier run finished."""
    stages.run_stages(
        args.input, out, study, redo=args.redo, **_get_input_options(args)
    )


def update(args: Namespace, out: OutputFolder, study: Study) -> None:
    """Refresh the star schema from a data folder, and rerun all three jobs on all its cases."""
    updated_data_run(out.spark, args.input, out.path, study, args.current_year)


def plan(args: Namespace, out: OutputFolder, study: Study) -> None:
    """Run a ready-made plan on a data folder and store its result under results/NAME."""
    chosen = PLANS[args.name]
    options = {"output_dir": out.path, "study": study}
    accepted = {
        k: v for k, v in options.items() if k in inspect.signature(chosen).parameters
    }
    out.write_table(
        f"results/{args.name}", chosen(out.spark, args.input, **accepted)
    ).show()


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epitide", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("plans", help="List the ready-made plans.")

    def add(
        job: Callable[..., None], reads: str | None = None
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        if reads:
            command.add_argument("--input", required=True, help=reads)
        command.add_argument(
            "--folder", required=True, help="where the outputs are published"
        )
        command.add_argument("--first-year", type=int, default=DEFAULT_STUDY.first_year)
        command.add_argument("--last-year", type=int, default=DEFAULT_STUDY.last_year)
        command.add_argument(
            "--outbreak-years",
            type=int,
            nargs="*",
            default=DEFAULT_STUDY.outbreak_years,
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        return command

    load, both = (add(job, "the raw notifications") for job in (etl, etl_and_forecast))
    both.add_argument(
        "--redo", action="store_true", help="load again even if it was finished"
    )
    for command in (load, both):
        command.add_argument("--separator", default=";", help="of a CSV input")
        command.add_argument("--encoding", default="UTF-8", help="of a CSV input")
        command.add_argument(
            "--multi-line", action="store_true", help="quoted fields span lines"
        )
    for command in (load, both, add(load_climate, "the climate readings")):
        command.add_argument(
            "--format", help="csv, parquet or table; by default told by the path"
        )
    add(load_exports, "the folder of delivered files")
    command = add(refresh)
    command.add_argument("--exports", help="a folder of delivered files")
    command.add_argument("--reports", help="a table of new reports")
    command.add_argument("--corrections", help="a table of amendments and withdrawals")
    for command in map(add, (weekly_forecast, monthly_study, decision_report)):
        command.add_argument(
            "--fact-csv", help="take the cases from this file or folder instead"
        )
        command.add_argument(
            "--single-line",
            action="store_true",
            help="no field spans lines, so skip that check",
        )
    add(update, "the folder of input tables").add_argument(
        "--current-year", type=int, help="by default the year after --last-year"
    )
    add(plan, "the folder of input tables").add_argument(
        "name", choices=PLANS, metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "plans":
        for name, listed in PLANS.items():
            print(f"{name:30} {listed.__doc__}")
        return 0

    try:
        study = Study(args.first_year, args.last_year, tuple(args.outbreak_years))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("epitide").setLevel(logging.INFO)
    try:
        args.job(
            args,
            OutputFolder(get_or_create_session(dict(args.conf)), args.folder),
            study,
        )
    except _USER_ERRORS as error:
        print(f"epitide: {error}", file=sys.stderr)
        return 1
    return 0
