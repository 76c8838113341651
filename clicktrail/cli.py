"""Command-line interface. Run `python -m clicktrail <command> --help` for each job's usage."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from clicktrail import commands
from clicktrail.plans.rules import PRESETS
from clicktrail.queries.catalog import QUERIES, public_functions
from clicktrail.runtime import build_session
from clicktrail.streaming.attribution import ChannelReportStream, DeviceLastClickStream
from clicktrail.streaming.campaigns import ClickLandingStream, HourlyTouchStream
from clicktrail.streaming.sales import SessionMetricsStream, UniquePurchaseStream

STREAM_JOBS = {
    "session_metrics": SessionMetricsStream,
    "device_last_click": DeviceLastClickStream,
    "blended_report": ChannelReportStream,
    "unique_purchases": UniquePurchaseStream,
    "hourly_touches": HourlyTouchStream,
    "click_landings": ClickLandingStream,
}


class ChoiceParser:
    """An argparse type that looks up an option's value in a mapping of choices."""

    def __init__(self, choices: Mapping[str, object]):
        self._choices = choices

    def __call__(self, name: str) -> object:
        if name not in self._choices:
            raise argparse.ArgumentTypeError(
                f"{name!r} is not one of: {', '.join(self._choices)}"
            )
        return self._choices[name]

    def several(self, names: str) -> dict[str, object]:
        """Parse a comma-separated list of names into a dict of the matching choices."""
        return {name: self(name) for name in names.split(",")}

    def described(self) -> str:
        """Format help text listing each choice with the first line of its docstring."""
        return "\n".join(
            f"{name}\n    {inspect.getdoc(choice).splitlines()[0]}"
            for name, choice in self._choices.items()
        )


_CHOICES_HELP = "one of those listed below"

# Maps each command parameter to its parser and help text.
OPTIONS = {
    "data": (str, "folder that holds raw_events.parquet and the other input tables"),
    "treated": (str, "folder of the treated table"),
    "table": (str, "folder of a table that a job has written"),
    "output": (str, "folder that the result is kept in"),
    "delivery": (str, "name of this load; loading the same name again replaces it"),
    "first": (date.fromisoformat, "first day, as YYYY-MM-DD"),
    "last": (date.fromisoformat, "last day, included"),
    "run_date": (date.fromisoformat, "day of the run, as YYYY-MM-DD"),
    "since": (date.fromisoformat, "run all unfinished nights from this run date on"),
    "as_of": (
        datetime.fromisoformat,
        "instant with its offset, such as 2026-01-13T03:00Z",
    ),
    "lookback_days": (int, "days for which a touch can be inherited (default: 30)"),
    "history_days": (int, "days read before the first date (default: the lookback)"),
    "every": (
        str,
        "interval between batches, such as '5 minutes' (default: stop once caught up)",
    ),
    "files_per_batch": (int, "most input files per batch (default: 512 GiB of them)"),
    "grouped": (
        ChoiceParser({"yes": True, "no": False}),
        "yes if each input file holds one shard, which saves a shuffle (default: no)",
    ),
    "rules": (
        ChoiceParser(PRESETS),
        f"one of {', '.join(PRESETS)} (default: device_range)",
    ),
    "reports": (
        ChoiceParser(PRESETS).several,
        f"comma-separated, of {', '.join(PRESETS)}",
    ),
    "sentinel": (
        str,
        "filler text for an unknown source or medium (default: Data Not Available)",
    ),
    "placeholder_transactions": (
        lambda patterns: [pattern for pattern in patterns.split(",") if pattern],
        "comma-separated LIKE patterns of invalid transaction ids (default: those of the presets)",
    ),
    "job": (ChoiceParser(STREAM_JOBS), _CHOICES_HELP),
    "name": (ChoiceParser(QUERIES), _CHOICES_HELP),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clicktrail", description="Last-click attribution jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in public_functions(commands).items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            parse, help_text = OPTIONS[parameter.name]
            if help_text == _CHOICES_HELP:
                subparser.epilog = parse.described()
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parse,
                help=help_text,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    options.pop("command")(build_session(), **options)
