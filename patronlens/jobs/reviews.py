"""Reports on JSON-lines review files."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from patronlens import filesystem
from patronlens.jobs.inputs import JobInputs
from patronlens.operators.reviews import review_profile, state_ranking
from patronlens.sources.json_lines import BUSINESS, PROFILED_REVIEW, REVIEW_STARS
from patronlens.sources.reports import STATE_HEADER, write_delimited, write_json_report
from patronlens.workspace import materialize

logger = logging.getLogger(__name__)


def report_profile(
    spark: SparkSession, input_path: str, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Profile the reviews and write the result as a single JSON file."""
    reviews = JobInputs(spark, output_path, strict).json(
        "reviews", input_path, PROFILED_REVIEW
    )
    profile = materialize(review_profile(reviews))
    write_json_report(profile, output_path)
    return profile


def report_state_ranking(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the states ranked by average star rating.

    The top five state names are logged and written to ``_top_states.json`` in the output directory.
    """
    inputs = JobInputs(spark, output_path, strict)
    ranking = state_ranking(
        inputs.json("reviews", review_path, REVIEW_STARS),
        inputs.json("businesses", business_path, BUSINESS),
    )
    write_delimited(ranking, output_path, STATE_HEADER, order=["place"])
    top_states = [row.state for row in ranking.orderBy("place").take(5)]
    filesystem.write_text(
        spark, f"{output_path}/_top_states.json", json.dumps(top_states)
    )
    logger.info("Top states: %s", top_states)
    return ranking.select("state", "stars", "n_reviews", "place")
