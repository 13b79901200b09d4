"""Load the warehouse, or run any other job, from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from tallygrid.conventions import SHEET_YEARS, DEFAULT_CONVENTIONS, Conventions
from tallygrid.functions.numbers import UNIT_RULES, NumberRule
from tallygrid.plans.catalog import JOBS
from tallygrid.session import build_session
from tallygrid.sources.releases import ReleaseFolder, resolve_output_folder
from tallygrid.sources.schemas import LayoutError
from tallygrid.warehouse.cells import SheetRules
from tallygrid.warehouse.facts import FACTS
from tallygrid.warehouse.inputs import LoadValidationError
from tallygrid.warehouse.load import run_load

EXIT_REFUSED = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallygrid").setLevel(logging.INFO)
    try:
        return options.command(options)
    except LayoutError as error:
        print(f"tallygrid: {error}", file=sys.stderr)
        return EXIT_REFUSED


def _load_command(options: argparse.Namespace) -> int:
    spark = build_session()
    try:
        result = run_load(
            spark,
            options.sources,
            options.masters,
            options.warehouse,
            fact=FACTS[options.fact],
            initial_dimensions=options.initial_dimensions,
            rules=SheetRules(options.years, {**UNIT_RULES, **dict(options.unit)}),
            conventions=Conventions(
                options.blank, options.aggregate_area, tuple(options.quantiles)
            ),
            strict=options.strict,
        )
    except LoadValidationError as error:
        with resolve_output_folder(
            spark, options.report, "refusal"
        ).publishing() as report:
            report.write("findings", error.validation.findings).show(truncate=False)
        violation_count = sum(error.validation.violations.values())
        print(
            f"tallygrid: {error}; all {violation_count} are in {report.path('findings')}",
            file=sys.stderr,
        )
        return EXIT_REFUSED
    result.stage_sizes().show(truncate=False)
    return 0


def _run_command(options: argparse.Namespace) -> int:
    spark, job = build_session(), JOBS[options.job]
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, options.data, output_dir=options.output)
    else:
        result = job(spark, options.data)
        if options.output:
            with ReleaseFolder(spark, options.output).publishing() as release:
                result = release.write(options.job, result)
    result.show(options.show)
    return 0


def _list_command(options: argparse.Namespace) -> int:
    if options.job:
        print(inspect.getdoc(JOBS[options.job]))
    else:
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
        }
        print("\n".join(f"{name:32}{summary}" for name, summary in summaries.items()))
    return 0


def _parse_unit_rule(text: str) -> tuple[str, NumberRule]:
    unit, _, rule_name = text.rpartition("=")
    if not unit or rule_name not in NumberRule.__members__:
        raise argparse.ArgumentTypeError(
            f"expected UNIT={'|'.join(NumberRule.__members__)}"
        )
    return unit, NumberRule[rule_name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser("load", help="load sheets into the warehouse")
    load_parser.set_defaults(command=_load_command)
    load_parser.add_argument(
        "--sources", required=True, help="folder of CSV sheets, or with source_rows"
    )
    load_parser.add_argument(
        "--masters", required=True, help="folder with the four masters"
    )
    load_parser.add_argument("--warehouse", required=True, help="folder to publish to")
    load_parser.add_argument(
        "--initial-dimensions", help="folder with dimensions for the first load"
    )
    load_parser.add_argument(
        "--fact", choices=FACTS, default="graded", help="the kind of fact table"
    )
    load_parser.add_argument(
        "--years", type=int, nargs="+", default=SHEET_YEARS, help="year columns"
    )
    load_parser.add_argument(
        "--unit",
        type=_parse_unit_rule,
        action="append",
        default=[],
        metavar="UNIT=RULE",
        help="add or change how a unit's cells are read, such as Rupiah=WHOLE_NUMBER",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="write nothing if any check fails"
    )
    load_parser.add_argument(
        "--report", help="folder for the findings of a refused strict load"
    )
    load_parser.add_argument(
        "--blank",
        default=DEFAULT_CONVENTIONS.empty_attribute,
        help="text for a missing attribute",
    )
    load_parser.add_argument(
        "--aggregate-area",
        type=int,
        default=DEFAULT_CONVENTIONS.aggregate_area,
        help="code of the whole country",
    )
    load_parser.add_argument(
        "--quantiles",
        type=float,
        nargs=3,
        default=DEFAULT_CONVENTIONS.quantiles,
        help="of the grades A, B and C",
    )

    run_parser = subparsers.add_parser("run", help="run one job on a folder of tables")
    run_parser.set_defaults(command=_run_command)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from `list`"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument("--output", help="folder to publish to")
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    list_parser = subparsers.add_parser("list", help="list the jobs, or describe one")
    list_parser.set_defaults(command=_list_command)
    list_parser.add_argument("job", nargs="?", choices=JOBS, metavar="JOB")
    return parser
