"""Run any job, report, audit, model or stream. Keyword-only parameters become CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from types import ModuleType, UnionType
from typing import get_args, get_origin

from lotledger import audits, jobs, models, reports, streaming
from lotledger.session import build_session
from lotledger.sources.typed_lots import TypedLot, parse_lot

_PACKAGES = (jobs, reports, audits, models, streaming)

_ARG_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    TypedLot: parse_lot,
}


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = _PACKAGES
) -> None:
    """Run a command exported by ``packages``, then show its first rows or save the full result."""
    options = vars(build_parser(packages).parse_args(argv))
    command, data_dir, save_path, num_rows = map(
        options.pop, ("command", "data_dir", "save", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotledger").setLevel(logging.INFO)
    result = command(build_session(), data_dir, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=40)


def build_parser(packages: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotledger", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for package in packages:
        for name in package.__all__:
            command = getattr(package, name)
            description = inspect.getdoc(command).replace("``", "")
            summary = description.partition("\n")[0]
            _add_options(
                subparsers.add_parser(name, help=summary, description=description),
                command,
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    parser.add_argument("data_dir", help="the folder that holds the tables")
    for param in inspect.signature(command).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            required = param.default is param.empty
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or not param.default
                    else f"default: {param.default}"
                ),
                **_get_argument_kwargs(param.annotation),
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show; default: 20"
    )


def _get_argument_kwargs(annotation: type) -> dict:
    if isinstance(annotation, UnionType):
        return _get_argument_kwargs(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_kwargs(get_args(annotation)[0])}
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is tuple:
        return {"type": partial(_parse_tuple, get_args(annotation))}
    return {"type": _ARG_PARSERS.get(annotation, annotation)}


def _parse_tuple(types: Sequence[type], text: str) -> tuple:
    """Parse a colon-separated tuple, such as ``C1619:101``."""
    fields = zip(types, text.rsplit(":", len(types) - 1), strict=True)
    return tuple(
        _ARG_PARSERS.get(field_type, field_type)(field) for field_type, field in fields
    )
