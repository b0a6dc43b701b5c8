"""Command-line interface for the file-based jobs. Each command's arguments are derived from its job's signature."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from patronlens.jobs import (
    evaluation,
    graph,
    itemsets,
    predictions,
    reviews,
    similarity,
    tables,
)
from patronlens.operators.itemsets import TooManyChunksError
from patronlens.session import build_session
from patronlens.sources.lines import InvalidLineError

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "profile": reviews.report_profile,
    "rank-states": reviews.report_state_ranking,
    "frequent-sets": itemsets.report_frequent_sets,
    "active-user-sets": itemsets.report_active_user_sets,
    "two-pass-sets": itemsets.report_two_pass_sets,
    "similar-businesses": similarity.report_similar_businesses,
    "predict": predictions.report_predictions,
    "split-ratings": evaluation.split_ratings,
    "backtest": evaluation.backtest_recommendations,
    "betweenness": graph.report_betweenness,
    "communities": graph.report_communities,
    "crowd-communities": graph.store_crowd_communities,
    "weak-points": graph.store_weak_points,
    "path-index": graph.store_path_index,
    "load-reviews": tables.load_reviews,
    "load-ratings": tables.load_ratings,
    "extract-ratings": tables.extract_ratings,
}

_HELP = {
    "input_path": "the input file, folder or pattern",
    "review_path": "the JSON-lines reviews",
    "business_path": "the JSON-lines businesses",
    "train_path": "the CSV ratings to learn from",
    "test_path": "the CSV pairs to score",
    "output_path": "where to write the result",
    "betweenness_path": "where to write the link scores",
    "method": "the algorithm",
    "share": "the share of each user's ratings to hold out",
    "cutoff": "the time, such as 2023-07-01, from which reviews are held out",
    "list_length": "the number of businesses to recommend to each user",
    "min_shared": "link users with at least this many businesses in common",
    "min_similarity": "the least Jaccard similarity of a pair",
    "row_threshold": "keep the baskets with more lines than this",
    "by": "whose baskets to mine: a user's businesses, or a business's users",
    "support": "the least number of baskets that must hold a set",
    "chunks": "the number of chunks that candidates are drawn from; a third of the support at most",
    "max_cuts": "the number of links to remove",
    "iterations": "the most times that users take over their neighbours' commonest label",
    "score_on": "the graph that modularity is measured on",
    "count_repeats": "count a shared business once per combination of the two users' lines",
    "strict": "fail on an unusable line instead of setting it aside",
    "dialect": "whether the CSV files use quotes (RFC 4180), and whether those may hold line breaks",
    "user_field": "the JSON field that names the user",
    "business_field": "the JSON field that names the business",
    "rating_field": "the JSON field that holds the rating",
}
_POSITIVE_INT_PARAMS = (
    "support",
    "chunks",
    "max_cuts",
    "iterations",
    "min_shared",
    "list_length",
)


def positive_integer(text: str) -> int:
    """Parse a positive integer argument, so that invalid values are rejected before Spark starts."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is bool:
        options = {"action": "store_true"}
    elif parameter.annotation is datetime.datetime:
        options = {"type": datetime.datetime.fromisoformat}
    elif get_origin(parameter.annotation) is Literal:
        options = {"choices": get_args(parameter.annotation)}
    else:
        options = {
            "type": (
                positive_integer
                if parameter.name in _POSITIVE_INT_PARAMS
                else parameter.annotation
            )
        }
    options["help"] = _HELP[parameter.name]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            **options,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="patronlens", description="Mine reviews, visits and ratings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the session configured by ``spark-submit``, falling back to a local session."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("patronlens").setLevel(logging.INFO)
    try:
        COMMANDS[command](build_session(f"patronlens {command}"), **arguments)
    except (FileExistsError, InvalidLineError, TooManyChunksError) as error:
        raise SystemExit(f"patronlens {command}: {error}") from error
