"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tallymill.jobs import Job, all_jobs
from tallymill.session import build_session
from tallymill.sources.scratch import scratch_space

_HELP = {
    "data_dir": "the folder that holds the input tables",
    "out_dir": "the folder for everything that the job stores",
    "load_time": "the time that loaded rows are stamped with",
    "prefix": "the start of the paths of the files in question",
    "symbol_pattern": "a regular expression whose first group finds the symbol in a file's path",
    "files_per_batch": "the most input files that one batch takes",
    "every": "keep running, with a batch at this interval, such as '1 minute'",
    "drop_folder": "the folder in which the files land",
    "history_dir": "the folder with the daily_bars that the stored table starts as",
    "pattern": "a glob for the names of the files in question",
    "database": "the catalog's database; by default it is named after the output folder",
    "buckets": "into how many buckets a new fact table is cut; by default one per 2 GB",
    "defer": "leave merged rows beside the table, where only this library's jobs see them",
    "url": "the database's JDBC address",
    "properties": "JDBC connection properties, such as user and password",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then preview its result or save it as Parquet."""
    options = vars(build_parser().parse_args(argv))
    job_func, master, save_path, show_rows = map(
        options.pop, ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)

    spark = build_session(master)
    with scratch_space(spark):
        result = job_func(spark, **options)
        if save_path:
            result.write.parquet(save_path)
        elif show_rows:
            result.show(show_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each registered job."""
    parser = argparse.ArgumentParser(
        prog="tallymill",
        description="Run a batch or streaming job.",
        epilog="@FILE stands for the arguments in that file, one per line. Use it for passwords.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job_func in all_jobs().items():
        description = inspect.getdoc(job_func)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job_func)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for the result"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
        _add_parameters(subparser, job_func)
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job_func: Job) -> None:
    hints = get_type_hints(job_func)
    _, source, *parameters = inspect.signature(job_func).parameters.values()
    subparser.add_argument(source.name, help=_HELP.get(source.name))
    for parameter in parameters:
        name, default = parameter.name, parameter.default
        flag = f"--{name.replace('_', '-')}"
        arg_options = _get_argparse_options(hints[name])
        if _is_required(parameter):
            subparser.add_argument(
                flag, required=True, help=_HELP.get(name), **arg_options
            )
        else:
            default_help = (
                None
                if default is None
                else f"default: {' '.join(str(default).split())}"
            )
            help_text = "; ".join(filter(None, [_HELP.get(name), default_help]))
            subparser.add_argument(flag, default=default, help=help_text, **arg_options)


def _is_required(parameter: inspect.Parameter) -> bool:
    """Return whether a job parameter is required on the command line.

    The ``out_dir`` and date defaults are only meant for ad hoc runs from Python: scratch space is
    deleted on exit, and a fixed date would make a scheduled job silently reprocess the same day.
    """
    has_no_default = parameter.default is parameter.empty
    return (
        has_no_default
        or parameter.name == "out_dir"
        or isinstance(parameter.default, date)
    )


def _get_argparse_options(hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for parsing a value of the given type."""
    if isinstance(hint, UnionType):
        hint = get_args(hint)[0]
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(hint) is Sequence:
        return {"nargs": "+", **_get_argparse_options(get_args(hint)[0])}
    if get_origin(hint) is Mapping:
        key_type = get_args(hint)[0]

        def json_object(text: str) -> dict:
            return {
                key_type(key): value for key, value in dict(json.loads(text)).items()
            }

        return {"type": json_object, "metavar": "JSON"}
    return {"type": hint.fromisoformat if hint in (date, datetime) else hint}
