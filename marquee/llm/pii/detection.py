"""PII detection and redaction over a corpus. Documents are scanned within their partitions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import merge_ranges
from marquee.llm.pii.model import KINDS, SpanModel
from marquee.llm.pii.rules import find_rule_matches
from marquee.llm.pii.spans import find_triggers
from marquee.llm.texts import Columns, TextBuffer, apply_text_kernel

_RESULT_SCHEMA = "pii_spans array<struct<kind: string, by_rule: boolean, start: int, end: int>>, redacted_text string"


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text`` to ``docs`` by scanning each row's full ``text``.

    Spans include all rule matches, plus model entities not contained in a rule match. Offsets are in code points,
    and spans are sorted by start, then by ``KINDS`` order. In the redacted text, overlapping or adjacent spans are
    replaced by a single placeholder such as ``[EMAIL]``, based on the first span's kind.

    Null text has no spans and stays null. All rows are preserved, including duplicates. Existing columns with these
    names are overwritten.
    """
    scanned = apply_text_kernel(
        docs, lambda column: _scan(TextBuffer(column), model), _RESULT_SCHEMA
    )
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders, leaving everything else unchanged."""
    scanned = find_personal_data(docs.select("text", F.struct("*").alias("row")), model)
    return scanned.select(
        F.col("row").withField("text", F.col("redacted_text")).alias("row")
    ).select("row.*")


def _scan(texts: TextBuffer, model: SpanModel) -> Columns:
    lines, source_offsets = _extract_candidate_lines(texts)
    matches = sorted(
        (start, end, KINDS.index(kind))
        for start, end, kind in find_rule_matches(lines.raw)
    )
    rule_spans = np.array(matches, np.int64).reshape(-1, 3).T
    model_spans = model.entities(lines)
    max_rule_ends = np.append(0, np.maximum.accumulate(rule_spans[1]))[
        np.searchsorted(rule_spans[0], model_spans[0], "right")
    ]
    spans = np.hstack([rule_spans, model_spans[:, model_spans[1] > max_rule_ends]])

    order = np.lexsort((spans[1], spans[2], spans[0]))
    starts, ends, kinds = spans[:, order]
    shifts = (source_offsets - lines.starts)[lines.owners(starts)]
    starts, ends = starts + shifts, ends + shifts
    merged_starts, merged_ends = merge_ranges(starts, ends)
    placeholders = pa.array([f"[{kind.upper()}]" for kind in KINDS]).take(
        kinds[np.searchsorted(starts, merged_starts)]
    )
    return {
        "pii_spans": texts.spans(
            starts, ends, kind=pa.array(KINDS).take(kinds), by_rule=order < len(matches)
        ),
        "redacted_text": texts.rewritten(merged_starts, merged_ends, placeholders),
    }


def _extract_candidate_lines(texts: TextBuffer) -> tuple[TextBuffer, np.ndarray]:
    """Return lines containing a trigger and their start offsets. Every rule match and entity lies within such a line."""
    line_feeds = np.flatnonzero(texts.data == ord("\n"))
    line_indices = np.unique(np.searchsorted(line_feeds, find_triggers(texts)))
    starts = np.append(0, line_feeds + 1)[line_indices]
    return TextBuffer(texts.cut(starts, line_feeds[line_indices])), starts
