"""Command-line interface: `python -m tickpress <command> --option value ...`.

The master, the catalog and all other cluster settings come from `spark-submit` or Spark's defaults.
"""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tickpress.commands import COMMANDS, NewsOptions
from tickpress.functions.times import parse_day
from tickpress.plans.chains import MarketTables
from tickpress.queries import catalogue
from tickpress.sources.messages import message_sink, message_source
from tickpress.streaming.running import Run


def clock_shift(text: str) -> dt.timedelta | None:
    """Parse `--shift` as a number of hours, or return None for `utc`."""
    return None if text == "utc" else dt.timedelta(hours=float(text))


# Parameters that expand into one CLI option per field of the given class.
_OPTION_GROUPS = {"news": NewsOptions, "run": Run, "derived": MarketTables}

_PARSERS = {
    **dict.fromkeys(["day", "since", "test_from", "until"], parse_day),
    **dict.fromkeys(["days", "misfiled_days", "state_partitions"], int),
    "fetched_from": dt.datetime.fromisoformat,
    "shift": clock_shift,
    "sink": message_sink,
    "source": message_source,
}

_HELP = {
    "aliases": "table or YAML file that gives each ticker its alias",
    "checkpoint": "shared folder in which the stream keeps its progress",
    "data_dir": "folder with one <table>.parquet per input table",
    "day": "yyyy-MM-dd; today if left out",
    "days": "number of days to load",
    "enriched": "the enriched article table",
    "errors": "table for rejected input",
    "every": 'trigger interval such as "10 seconds"; without it, work off the backlog and end',
    "feeds": "text file of `url channel_code` lines",
    "fetched_from": "items fetched at or after this UTC time are new",
    "financial": "the financial aggregate table",
    "history": "the tick history table",
    "items": "table of raw feed items",
    "joined": "the table of bars with articles",
    "labels": "table of readers' ratings",
    "landing": "folder that holds the loaders' `history` and `online` folders",
    "lexicon": "table or YAML file that gives words their polarity",
    "marks": "table, YAML or JSON file that gives each ticker its newest landed tick time",
    "media": "the media aggregate table",
    "messages": "table of archived tick messages",
    "misfiled_days": "how many days a stored tick's date can be off its time; without it, each day is searched once",
    "model": "output folder of train-direction",
    "name": "one of: %(choices)s",
    "output": "where the result goes",
    "patterns": "table or YAML file that gives each alias its regular expression",
    "phrases": "heed negation, intensifiers, exclamation marks and emoticons",
    "pool_newsless": "put each day's bars without articles in one folder, not in one per company",
    "quotes": "table of the price provider's answers",
    "run_id": "name of this run; repeat it to resume",
    "shift": "hours to add to the exchange's wall clock (6), or `utc` to apply its offset",
    "since": "first trade date, yyyy-MM-dd (%(default)s)",
    "sink": "kafka://servers/topic, or a folder for JSON lines",
    "source": "kafka://servers/topic[?from=earliest], parquet:<folder>, or a folder of JSON lines",
    "state": "folder for the table that the job keeps between runs",
    "state_partitions": "partitions of the stream's state, fixed at its first start",
    "table": "a path, or a name in the catalog",
    "test_from": "first day held out for testing, yyyy-MM-dd",
    "tickers": "YAML list of tickers, which each get a mark; a batch command loads only these",
    "tone_model": "output folder of train-tone, to score with its newest model in place of a lexicon",
    "until": "last trade date; with it, only the days from --since to this one are replaced",
    "whole_words": "match company names as whole words only",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in `argv`. Invalid arguments exit with a usage message before Spark starts."""
    parser = _build_parser()
    parsed_args = vars(parser.parse_args(argv))
    command = COMMANDS[parsed_args["command"]]
    try:
        kwargs = _build_kwargs(command, parsed_args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickpress").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tickpress {parsed_args['command']}")
    command(
        builder.config("spark.ui.enabled", parsed_args["spark_ui"]).getOrCreate(),
        **kwargs,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickpress", description="Share prices beside the news, on Spark."
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_parameters(target):
        name, default = parameter.name, parameter.default
        if name in _OPTION_GROUPS:
            _add_options(parser, _OPTION_GROUPS[name])
        elif name == "name":
            parser.add_argument(
                name, metavar=name, choices=list(catalogue()), help=_HELP[name]
            )
        else:
            value_kwargs = {
                "type": _PARSERS.get(name, str),
                "default": default,
                "required": default is parameter.empty,
            }
            option_kwargs = (
                {"action": "store_true"} if default is False else value_kwargs
            )
            parser.add_argument(
                "--" + name.replace("_", "-"), help=_HELP[name], **option_kwargs
            )


def _build_kwargs(target: Callable, parsed_args: dict) -> dict:
    names = [parameter.name for parameter in _get_parameters(target)]
    groups = {
        name: cls(**_build_kwargs(cls, parsed_args))
        for name, cls in _OPTION_GROUPS.items()
        if name in names
    }
    return {
        name: groups[name] if name in groups else parsed_args[name] for name in names
    }
