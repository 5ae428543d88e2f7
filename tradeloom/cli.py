"""Run a job from the command line. Arguments are derived from the job function's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from tradeloom.errors import Refused
from tradeloom.jobs import JOBS_BY_AREA, Job
from tradeloom.session import build_session


def _get_argparse_options(annotation: Any) -> dict[str, Any] | None:
    """Return the argparse options for a type annotation, or None if the type cannot be parsed from a string."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_options(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Sequence:
        return _get_argparse_options(type_args[0]) | {"nargs": "+"}
    if annotation == Mapping[str, Any]:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation in (int, str):
        return {"type": annotation}
    parse_fn = getattr(annotation, "parse", None) or getattr(
        annotation, "fromisoformat", None
    )
    return {"type": parse_fn} if parse_fn else None


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        options = _get_argparse_options(parameter.annotation)
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            subparser.add_argument(parameter.name, **options)
        elif parameter.default is parameter.empty:
            subparser.add_argument(flag, required=True, **options)
        elif options:
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
    subparser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing its start",
    )


def build_parser(
    jobs_by_area: Mapping[str, Sequence[Job]] = JOBS_BY_AREA,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for area, jobs in jobs_by_area.items():
        for job in jobs:
            description = inspect.getdoc(job)
            summary = f"[{area}] {description.splitlines()[0]}"
            _add_arguments(
                subparsers.add_parser(
                    job.__name__, help=summary, description=description
                ),
                job,
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs_by_area: Mapping[str, Sequence[Job]] = JOBS_BY_AREA,
) -> None:
    jobs_by_name = {job.__name__: job for jobs in jobs_by_area.values() for job in jobs}
    options = vars(build_parser(jobs_by_area).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    try:
        result_df = jobs_by_name[job_name](
            build_session(f"tradeloom {job_name}"), **options
        )
    except Refused as exc:
        raise SystemExit(f"{job_name} was refused: {exc}") from exc
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
