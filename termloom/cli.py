"""Run a job from the command line. Use @FILE to read arguments from a file, one per line."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from datetime import date

from termloom.catalog import JOBS
from termloom.session import build_session
from termloom.settings import DEFAULT_SETTINGS, LABEL_FORMATS, Settings
from termloom.sinks.output import Output
from termloom.sinks.workbook_style import DEFAULT_STYLE, WorkbookStyle
from termloom.sources.tables import SCHEMAS, InputError

_PATH_OPTION_HELP = {
    "folder": "read the uploaded files in this folder, or this one file, and not their table",
    "calendar_pdf": "take the holidays from this PDF calendar, or from a folder with school_id=N subfolders of them",
    "calendar_folder": "read the PDF calendars in the school_id=N subfolders of this folder, and not their tables",
    "history_dir": "the output of cell_history to read; it is published there first if need be",
}


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, where NAME is one of {', '.join(SCHEMAS)}"
        )
    return name, path


def _parse_target(text: str) -> tuple[str, str]:
    heading, has_format, label_format = text.partition("=")
    if not has_format and heading not in LABEL_FORMATS:
        raise argparse.ArgumentTypeError(
            f"{heading} needs a label format, as in {heading}='[Subject] [Venue]'"
        )
    return heading, (
        label_format.replace("\\n", "\n") if has_format else LABEL_FORMATS[heading]
    )


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    add_arg = parser.add_argument_group("settings").add_argument
    add_arg(
        "--first-day",
        type=date.fromisoformat,
        help="the calendar's first day (%(default)s)",
    )
    add_arg(
        "--calendar-end",
        type=date.fromisoformat,
        help="the day after its last (1 December of the next year)",
    )
    add_arg(
        "--cutoff", type=date.fromisoformat, help="the last day to show (%(default)s)"
    )
    add_arg(
        "--no-cutoff",
        dest="cutoff",
        action="store_const",
        const=None,
        help="show the whole calendar",
    )
    add_arg(
        "--weekends", nargs="*", metavar="DAY", help="the closed days of the week (Sun)"
    )
    add_arg(
        "--pages",
        nargs="*",
        type=int,
        metavar="N",
        help="the zero-based calendar pages to read (2 3)",
    )
    add_arg(
        "--all-pages",
        dest="pages",
        action="store_const",
        const=None,
        help="read every calendar page",
    )
    add_arg(
        "--targets",
        nargs="+",
        type=_parse_target,
        metavar="HEADING[=FORMAT]",
        help="the timetables wanted (Staff Venue)",
    )
    add_arg(
        "--no-students",
        dest="count_students",
        action="store_false",
        help="count every class size as 0",
    )
    add_arg(
        "--close-on-suspensions",
        action="store_true",
        help="also close the days on which classes are suspended",
    )
    add_arg(
        "--required-headings",
        nargs="*",
        metavar="HEADING",
        help="what a workbook must have (the ten usual ones)",
    )
    add_arg(
        "--size-heading",
        help="the heading of the class sizes in a workbook (%(default)s)",
    )
    add_arg(
        "--hours-title", help="the word in the header of an hours column (%(default)s)"
    )
    add_arg(
        "--students-title",
        help="the words in the header of a students column (%(default)s)",
    )
    parser.set_defaults(**dataclasses.asdict(DEFAULT_SETTINGS))


def _add_style_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("style", inspect.getdoc(WorkbookStyle))
    for name, default in dataclasses.asdict(DEFAULT_STYLE).items():
        group.add_argument(
            "--" + name.replace("_", "-"),
            type=type(default),
            default=default,
            help="(%(default)s)",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termloom", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        add_arg = subparser.add_argument
        add_arg(
            "--input", help="the folder that holds NAME.parquet for each input table"
        )
        add_arg(
            "--table",
            action="append",
            default=[],
            type=_parse_named_path,
            metavar="NAME=PATH",
            help="the path of one table",
        )
        add_arg(
            "--output",
            help="the folder to publish to; without it, the first rows are printed",
        )
        for option, parameter in inspect.signature(job).parameters.items():
            flag = "--" + option.replace("_", "-")
            default = parameter.default
            if option == "settings":
                _add_settings_arguments(subparser)
            elif option == "style":
                _add_style_arguments(subparser)
            elif option == "added_targets":
                add_arg(
                    flag,
                    nargs="*",
                    type=_parse_target,
                    default=default,
                    metavar="HEADING=FORMAT",
                    help="(Remarks)",
                )
            elif option == "export_id":
                add_arg(
                    flag, type=int, help="the export at which to read the timetable"
                )
            elif option in _PATH_OPTION_HELP:
                add_arg(flag, help=_PATH_OPTION_HELP[option])
            elif isinstance(default, (int, float, date)):
                parse = (
                    date.fromisoformat if isinstance(default, date) else type(default)
                )
                add_arg(flag, type=parse, default=default, help="(%(default)s)")
    return parser


def _settings_from_args(args: dict) -> Settings:
    values = {field.name: args[field.name] for field in dataclasses.fields(Settings)}
    values["targets"] = dict(values["targets"])
    return Settings(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. If it does not publish its own output, publish its result as a table named after it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in (vars(args) | {"output_dir": args.output}).items()
        if name in job_params
    }
    if "added_targets" in job_params:
        options["added_targets"] = dict(args.added_targets)
    if "style" in job_params:
        options["style"] = WorkbookStyle(
            **{name: getattr(args, name) for name in dataclasses.asdict(DEFAULT_STYLE)}
        )
    if "settings" in job_params:
        try:
            options["settings"] = _settings_from_args(vars(args))
        except ValueError as error:
            parser.error(str(error))

    inputs = {
        name: f"{args.input}/{name}.parquet" for name in SCHEMAS if args.input
    } | dict(args.table)
    spark = build_session()
    try:
        result_df = job(spark, inputs, **options)
    except InputError as error:
        parser.error(str(error))

    if not args.output:
        result_df.show(truncate=40)
        return
    output = Output(spark, args.output)
    if "output_dir" not in job_params:
        with output.release() as release:
            release.write(args.job, result_df)
    for name in output:
        print(f"{name}:", *output.paths(name))
