"""Detect and remove corpus passages that overlap with benchmark items.

A suffix automaton of the items is sent to the executors, so documents are scanned within their partitions.
A benchmark too large for one automaton is sharded, and the sparse matches from earlier shards are joined into the
final scan.
"""

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import group_into_lists, merge_ranges_by_group, to_struct_array
from marquee.llm.automaton import SuffixAutomaton
from marquee.llm.texts import (
    Columns,
    TextBuffer,
    WordSpans,
    apply_text_kernel,
    byte_class,
    temp_column_name,
    valid_utf8_text,
)
from marquee.operators.blocks import hash_bucket
from marquee.operators.joins import join_dimension
from marquee.session import materialize

WINDOW_WORDS = 13
MAX_COVERAGE = Fraction(1, 20)

# Target bytes of item text per automaton. Each automaton is built on the driver and sent to every executor.
AUTOMATON_BYTES = 2**23

_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_MATCHES_TYPE = (
    "array<struct<item_id: string, first_word: int, end_word: int, longest: int>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, matches {_MATCHES_TYPE}, hit_spans array<struct<start: int, end: int>>, "
    "clean_text string"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: Fraction = MAX_COVERAGE,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the overlap between each full ``text`` and the benchmark items ``(item_id, text)``.

    Words are runs of digits, letters and non-ASCII characters, compared case-insensitively for A-Z only. A word is
    matched if it is part of ``window`` consecutive words found in an item, or of a full match of a shorter item.

    - ``n_words``, ``n_hit``: the total and matched word counts.
    - ``contaminated``: whether there are matches and they cover at least ``max_coverage`` of the words.
    - ``matches``: the word ranges matched by each item, with the length of the longest match ending in each range.
    - ``item_ids``: the distinct ids of the matched items, sorted as strings.
    - ``hit_spans``, ``clean_text``: the matched spans as code point offsets, and the text with those spans removed.

    Null text has no words and stays null. Items without words never match; items with a null id can match but are
    omitted from ``item_ids``. All rows are preserved, including duplicates, and the new columns overwrite existing
    columns of the same name.
    """
    items = items.select(F.col("item_id").cast("string"), valid_utf8_text()).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / automaton_bytes
    )
    shard_id = hash_bucket(n_shards, "item_id", "text")
    *prior_shards, last_shard = (
        items.filter((F.col("text") != "") & (shard_id == i)) for i in range(n_shards)
    )

    prior_matches_col = temp_column_name()
    scanned = apply_text_kernel(
        _with_matches(docs, prior_shards, window, prior_matches_col),
        _BenchmarkMatcher(last_shard, window).judge,
        _RESULT_SCHEMA,
        prior_matches_col,
    )
    meets_threshold = (
        F.col("n_hit") * max_coverage.denominator
        >= F.col("n_words") * max_coverage.numerator
    )
    return scanned.drop(prior_matches_col).withColumns(
        {
            "item_ids": F.array_sort(
                F.array_distinct(F.array_compact("matches.item_id"))
            ),
            "contaminated": (F.col("n_hit") > 0) & meets_threshold,
            "clean_text": F.coalesce("clean_text", "text"),
        }
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: Fraction = MAX_COVERAGE,
) -> DataFrame:
    """Drop contaminated documents and remove matched passages from the rest."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), items, window, max_coverage
    )
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return (
        annotated.filter("NOT contaminated")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, shards: list[DataFrame], window: int, output_col: str
) -> DataFrame:
    """Add each document's matches against the benchmark shards as ``output_col``, scanning one shard at a time."""
    empty_matches = F.array().cast(_MATCHES_TYPE)
    if not shards:
        return docs.withColumn(output_col, empty_matches)
    join_key = temp_column_name()
    text_hash = F.sha2("text", 256)

    def match_shard(shard: DataFrame) -> DataFrame:
        scanned = apply_text_kernel(
            docs.select("text"),
            _BenchmarkMatcher(shard, window).match,
            f"matches {_MATCHES_TYPE}",
        )
        return materialize(
            scanned.filter("size(matches) > 0").select(
                text_hash.alias(join_key), "matches"
            )
        )

    matches = reduce(DataFrame.union, map(match_shard, shards))
    matches_by_text = materialize(
        matches.groupBy(join_key).agg(
            F.flatten(F.collect_set("matches")).alias(output_col)
        )
    )
    joined = join_dimension(
        docs.withColumn(join_key, text_hash), matches_by_text, [join_key], "left"
    )
    return joined.drop(join_key).withColumn(
        output_col, F.coalesce(output_col, empty_matches)
    )


class _BenchmarkMatcher:
    """Matches texts against one size-bounded benchmark shard."""

    def __init__(self, items: DataFrame, window: int):
        table = items.toArrow()
        words, tokens = _extract_normalized_words(TextBuffer(table["text"]))
        encoded = tokens.dictionary_encode()
        self._ids = table["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            encoded.indices.to_numpy(), words.counts, len(self._vocabulary), window
        )

    def match(self, column: pa.Array) -> Columns:
        _, text_indices, matches = self._scan(TextBuffer(column))
        return {"matches": group_into_lists(matches, text_indices, len(column))}

    def judge(self, column: pa.Array, prior_matches: pa.ListArray) -> Columns:
        """Merge this shard's matches with ``prior_matches`` and compute the result columns."""
        texts = TextBuffer(column)
        words, text_indices, matches = self._scan(texts)
        text_indices = np.append(text_indices, prior_matches.value_parent_indices())
        matches = pa.concat_arrays(
            [matches, prior_matches.flatten().cast(matches.type)]
        )
        order = np.argsort(text_indices, kind="stable")
        span_text_indices, start_words, end_words = merge_ranges_by_group(
            text_indices, matches.field("first_word"), matches.field("end_word")
        )
        starts = words.starts[words.offsets[span_text_indices] + start_words]
        ends = words.ends[words.offsets[span_text_indices] + end_words - 1]
        return {
            "n_words": words.counts,
            "n_hit": np.bincount(
                span_text_indices, end_words - start_words, len(texts)
            ),
            "matches": group_into_lists(
                matches.take(order), text_indices[order], len(texts)
            ),
            "hit_spans": texts.spans(starts, ends),
            "clean_text": texts.rewritten(starts, ends, pa.repeat("", len(starts))),
        }

    def _scan(self, texts: TextBuffer) -> tuple[WordSpans, np.ndarray, pa.StructArray]:
        """Return the word spans, the text index of each match, and the matches."""
        words, tokens = _extract_normalized_words(texts)
        token_ids = pc.index_in(tokens, self._vocabulary).fill_null(-1).to_numpy()
        is_text_start = np.zeros(len(token_ids) + 1, bool)
        is_text_start[words.offsets] = True
        windows = self._automaton.find(token_ids, is_text_start[:-1])

        item_indices, counts = self._automaton.items_of(windows.states)
        text_indices = np.repeat(
            np.searchsorted(words.offsets, windows.lasts, side="right") - 1, counts
        )
        pair_keys, pair_ids = np.unique(
            text_indices * len(self._ids) + item_indices, return_inverse=True
        )
        window_ends = np.repeat(windows.lasts, counts) - words.offsets[text_indices] + 1
        match_pair_ids, start_words, end_words = merge_ranges_by_group(
            pair_ids, window_ends - np.repeat(windows.sizes, counts), window_ends
        )
        max_lengths = np.zeros(len(match_pair_ids), np.int64)
        window_to_match = np.searchsorted(
            match_pair_ids << 32 | end_words, pair_ids << 32 | window_ends
        )
        np.maximum.at(max_lengths, window_to_match, np.repeat(windows.longest, counts))
        text_indices, item_indices = np.divmod(
            pair_keys[match_pair_ids], len(self._ids)
        )
        return (
            words,
            text_indices,
            to_struct_array(
                item_id=self._ids.take(item_indices),
                first_word=start_words,
                end_word=end_words,
                longest=max_lengths,
            ),
        )


def _extract_normalized_words(texts: TextBuffer) -> tuple[WordSpans, pa.Array]:
    words = texts.words(_WORD_BYTES)
    return words, pc.ascii_lower(
        texts.cut(words.starts, words.ends).view(pa.large_string())
    )
