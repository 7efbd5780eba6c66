"""Command-line interface: ``python -m wearline JOB FOLDER [options]``. Options come from each job's signature."""

import argparse
import dataclasses
import inspect
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType

from wearline.errors import WearlineError
from wearline.plans import (
    audits,
    evaluation,
    explanation,
    exploration,
    features,
    fleet,
    ingestion,
    pipelines,
    preparation,
    scoring,
    selection,
    timeline,
    training,
    tuning,
)
from wearline.session import NARROW_ROW_SETTINGS, build_session
from wearline.streaming import readings, requests
from wearline.streaming.runtime import StreamingJob

_MODULES = (
    *(ingestion, timeline, audits, exploration, features, selection, preparation),
    *(
        training,
        tuning,
        pipelines,
        scoring,
        evaluation,
        explanation,
        fleet,
        requests,
        readings,
    ),
)
JOBS: dict[str, Callable] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    settings: Mapping[str, str] = NARROW_ROW_SETTINGS,
) -> int:
    """Run the selected job, show or save its result, and return the exit code."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    try:
        spark = build_session(settings=settings)
        result = job(
            spark,
            **{p.name: _resolve_argument(p, args) for p in _get_job_parameters(job)},
        )
        result_df = result.wait() if isinstance(result, StreamingJob) else result
    except WearlineError as error:
        print(f"{args['job']}: {error}", file=sys.stderr)
        return 1
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(args["show"])
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass parameters expand to one option per field."""
    parser = argparse.ArgumentParser(
        prog="wearline", description="Equipment telemetry and failure risk on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        for parameter in _get_job_parameters(job):
            if (
                parameter.default is parameter.empty
                and parameter.kind is not parameter.KEYWORD_ONLY
            ):
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print this many rows of the result",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table instead",
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    if isinstance(annotation, UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is typing.Literal:
        kwargs = {"choices": typing.get_args(annotation)}
    elif typing.get_origin(annotation) is Sequence:
        kwargs = {"nargs": "*", "type": typing.get_args(annotation)[0]}
    else:
        kwargs = {"type": annotation}
    required = default is inspect.Parameter.empty
    help_text = None if required or default is None else f"default: {default}"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        required=required,
        help=help_text,
        **kwargs,
    )


def _resolve_argument(parameter: inspect.Parameter, args: dict[str, object]) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return args[parameter.name]
    return type(parameter.default)(
        *[args[field.name] for field in dataclasses.fields(parameter.default)]
    )
