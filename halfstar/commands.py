"""Build a CLI from functions that take a SparkSession and string arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from halfstar.session import build_session


def run_command(
    program: str,
    description: str,
    commands: Sequence[Callable[..., None]],
    argv: Sequence[str] | None = None,
    choices: Mapping[str, Mapping[str, str]] | None = None,
) -> None:
    """Parse ``argv`` and dispatch to the matching function in ``commands``.

    Each parameter after the session becomes a positional argument, or an option if it has a default.
    ``choices`` maps parameter names to their allowed values, each with a line of help text.
    """
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if choices and name in choices:
                subparser.add_argument(name, choices=choices[name], metavar=name)
                subparser.epilog = "\n".join(
                    f"{value:28}{summary}" for value, summary in choices[name].items()
                )
            else:
                subparser.add_argument(
                    name
                    if parameter.default is parameter.empty
                    else f"--{name.replace('_', '-')}"
                )

    kwargs = vars(parser.parse_args(argv))
    selected_command = kwargs.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    selected_command(
        SparkSession.getActiveSession()
        or build_session(f"{program} {selected_command.__name__}"),
        **kwargs,
    )
