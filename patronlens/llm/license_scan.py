"""Detect license mentions, notices and license texts in a corpus by template matching.

The templates are compiled once into an automaton that each task streams its documents through, so the corpus is
never shuffled. Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from patronlens.llm.arrays import to_list_array, to_struct_array
from patronlens.llm.license_templates import CONFIDENCE, TEMPLATES, Template
from patronlens.llm.tasks import make_text_udf
from patronlens.llm.template_automaton import TemplateAutomaton
from patronlens.llm.words import encode_words

MATCHES_SCHEMA = (
    "array<struct<label: string, evidence: string, start: bigint, end: bigint>>"
)


def _is_outermost_match(
    evidence_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the matches that are not contained in a longer match of the same evidence type."""
    stride = ends.max(initial=0) + 1
    spans, inverse = np.unique(
        [evidence_ids * stride + starts, -(evidence_ids * stride + ends)],
        axis=1,
        return_inverse=True,
    )
    prev_max_end = np.append(-1, np.maximum.accumulate(-spans[1]))[:-1]
    return (-spans[1] > prev_max_end)[inverse]


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels of an array of matches."""
    return sort_array(array_distinct(matches["label"]))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, template ``matches``, their sorted ``labels`` and a ``score``.

    Each match has its template's ``label`` and ``evidence``, and a zero-based word range ``[start, end)``. A match
    contained in a longer match of the same evidence type is dropped, so "CC BY-NC" does not also match "CC BY". Matches
    with identical ranges are all kept. Matches are ordered by start, end and template. The score is the
    :data:`~license_templates.CONFIDENCE` of the strongest evidence, or 0 if nothing matches.

    Texts are scanned in full regardless of length. Null or empty texts have no words. Null and duplicate ids get no
    special handling, and empty input gives empty output. Other columns are not read, so they may have any name.
    """
    automaton = TemplateAutomaton.of([template.markup for template in templates])
    labels = pa.array([template.label for template in templates], pa.string())
    evidence = pa.array([template.evidence for template in templates], pa.string())
    evidence_ids = evidence.dictionary_encode().indices.to_numpy().astype(np.int64)
    confidence = np.array([CONFIDENCE[template.evidence] for template in templates])

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        word_ids, offsets = encode_words(texts, automaton.vocabulary)
        template_ids, starts, ends = automaton.matches(word_ids, offsets)
        outermost = np.stack([starts, ends, template_ids])[
            :, _is_outermost_match(evidence_ids[template_ids], starts, ends)
        ]
        starts, ends, template_ids = np.unique(outermost, axis=1)
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        scores = np.zeros(len(texts))
        np.maximum.at(scores, doc_indices, confidence[template_ids])
        spans = {
            "start": starts - offsets[doc_indices],
            "end": ends - offsets[doc_indices],
        }
        matches = to_struct_array(
            label=labels.take(template_ids),
            evidence=evidence.take(template_ids),
            **spans,
        )
        return to_struct_array(
            n_words=np.diff(offsets),
            matches=to_list_array(matches, doc_indices, len(texts)),
            score=scores,
        )

    scan_result = make_text_udf(
        scan_batch, f"n_words bigint, matches {MATCHES_SCHEMA}, score double"
    )(text_column)
    return documents.select(
        col(id_column).alias("id"), scan_result.alias("found")
    ).select(
        col("id").alias(id_column),
        "found.n_words",
        "found.matches",
        distinct_labels(col("found.matches")).alias("labels"),
        "found.score",
    )
