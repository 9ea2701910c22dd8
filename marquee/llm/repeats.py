"""Remove passages that already occur in an earlier document, using suffix sorting.

A global suffix array would have to be rewritten once per byte of the longest document. Instead, the corpus is
split into short fragments, which are partitioned so that identical windows land in the same partition:

1. Shuffle documents once, into blocks. Each block reports its anchors (4 bytes per roughly 15 bytes of text).
2. Aggregate the reports. An anchor found in only one document rules out a duplicate, so its fragments are not sent.
3. Each block sends its remaining fragments to their anchors' partitions, deduplicated to the earliest document's
   copy. Fragments of a skewed anchor are split into single windows and distributed by window instead.
4. Each partition sorts its suffixes column by column and reports duplicate windows back to their blocks.
5. Each block removes those windows.

Hashes are only used for routing, so the result is exact. Values sent from one partition to another are packed into
one row of arrays. However often a passage occurs, a partition receives it at most once from each block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marquee.llm import bwt
from marquee.llm.arrays import (
    to_binary_array,
    from_binary_array,
    flatten_lists,
    group_into_lists,
    merge_ranges,
    lengths_to_offsets,
    find_run_starts,
    to_struct_array,
)
from marquee.llm.fragments import MIN_WINDOW, Fragments, split_into_fragments
from marquee.llm.task_files import SharedFolder
from marquee.llm.texts import TextBuffer
from marquee.operators.blocks import hash_bucket
from marquee.session import parallelism, new_scratch_dir
from marquee.sources.files import FileSystemClient

WINDOW_BYTES = 50
BLOCK_BYTES = 2**23

# An anchor with more fragments than this is treated as skewed, since it could overload its partition.
SKEW_THRESHOLD_FRAGMENTS = 100_000

# On a large corpus, each task processes this many logical partitions sequentially.
_PARTS_PER_TASK = 32

# Fragments are too scattered for Spark's shuffle compression, which only finds matches within a short range.
_CODEC = "zstd"

_FLAGS = pa.list_(pa.int8())
_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_ROUTING_FIELDS = {"part": pa.int32(), "sender": pa.int32()}
_REPORTS_SCHEMA = pa.schema(
    _ROUTING_FIELDS | {"tags": _INTS, "counts": _INTS, "in_several": _FLAGS}
)
_SHARED_ANCHORS_SCHEMA = pa.schema(
    _ROUTING_FIELDS | {"tags": _INTS, "is_crowded": _FLAGS}
)
_REMOVALS_SCHEMA = pa.schema(_ROUTING_FIELDS | {"starts": _INTS, "lengths": _INTS})
_FRAGMENTS_SCHEMA = pa.schema(
    [*_REMOVALS_SCHEMA, ("doc_ids", _LONGS), ("content", pa.binary())]
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed_spans": _SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def remove_duplicate_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    skew_threshold: int = SKEW_THRESHOLD_FRAGMENTS,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, removed_spans, kept)``, removing passages of ``text`` seen in earlier documents.

    A byte is removed if it is within ``window`` consecutive UTF-8 bytes that also occur in a document with a smaller
    ``doc_id``. Matching uses the full, unmodified input texts. ``removed_spans`` holds the maximal removed byte
    ranges. ``kept`` is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty, and rows with a null ``doc_id`` are dropped. Rows that share an id each produce
    a result and are not deduplicated against each other. Other columns are ignored.
    """
    if not MIN_WINDOW <= window <= bwt.MAX_PREFIX:
        raise ValueError(
            f"The window must have {MIN_WINDOW} to {bwt.MAX_PREFIX} bytes."
        )
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).where("doc_id IS NOT NULL")
    n_bytes = (
        docs.agg(F.sum(F.greatest(F.octet_length("text"), F.lit(window)))).first()[0]
        or 0
    )
    n_parts = max(math.ceil(n_bytes / block_bytes), parallelism(spark))
    n_tasks = max(
        min(n_parts, _PARTS_PER_TASK * parallelism(spark)), n_parts // _PARTS_PER_TASK
    )
    scratch_dir = new_scratch_dir(spark)
    steps = _DedupSteps(
        window,
        n_parts,
        skew_threshold,
        FileSystemClient(spark, scratch_dir).qualified(scratch_dir),
    )

    def group_by_partition(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_tasks, "part").groupBy("part")

    def group_docs_by_block() -> GroupedData:
        """Build a separate plan for each of the three consumers. The plans are equal, so Spark reuses one shuffle."""
        part = hash_bucket(n_parts, "doc_id").alias("part")
        return group_by_partition(
            docs.select(
                part,
                F.col("doc_id").alias("doc_id"),
                F.make_valid_utf8("text").alias("text"),
            )
        )

    reports = _apply_cogrouped(
        steps.report_anchors, _REPORTS_SCHEMA, group_docs_by_block()
    )
    shared_anchors = _apply_cogrouped(
        steps.count_anchors, _SHARED_ANCHORS_SCHEMA, group_by_partition(reports)
    )
    fragments = _apply_cogrouped(
        steps.send_fragments,
        _FRAGMENTS_SCHEMA,
        group_docs_by_block(),
        group_by_partition(shared_anchors),
    )
    removals = _apply_cogrouped(
        steps.find_repeats, _REMOVALS_SCHEMA, group_by_partition(fragments)
    )
    return _apply_cogrouped(
        _remove_spans,
        _RESULT_SCHEMA,
        group_docs_by_block(),
        group_by_partition(removals),
    )


def _apply_cogrouped(
    step: Callable[..., pa.Table],
    schema: pa.Schema,
    grouped: GroupedData,
    messages: GroupedData | None = None,
) -> DataFrame:
    if messages is None:
        return grouped.applyInArrow(
            lambda part: step(part).cast(schema), from_arrow_schema(schema)
        )
    return grouped.cogroup(messages).applyInArrow(
        lambda part, part_messages: step(part, part_messages).cast(schema),
        from_arrow_schema(schema),
    )


@dataclass(frozen=True)
class _DedupSteps:
    """Per-partition logic for steps 1 to 4. An anchor's key combines the partition that counts it and a 32-bit tag."""

    window: int
    n_parts: int
    crowded_fragments: int
    folder: str

    def report_anchors(self, block: pa.Table) -> pa.Table:
        texts = TextBuffer(block["text"])
        fragments = split_into_fragments(texts, self.window)
        keys = self._keys(fragments)
        order = np.argsort(keys)
        keys = keys[order]
        text_indices = texts.owners(fragments.starts)[order]
        run_starts = find_run_starts(keys)
        in_multiple_docs = np.minimum.reduceat(
            text_indices, run_starts
        ) < np.maximum.reduceat(text_indices, run_starts)
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
        return _build_messages(
            block,
            keys >> 32,
            tags=keys.astype(np.int32),
            counts=counts,
            in_several=in_multiple_docs,
        )

    def count_anchors(self, reports: pa.Table) -> pa.Table:
        tags = flatten_lists(reports["tags"])
        anchor_ids = np.unique(tags, return_inverse=True)[1]
        is_shared = (
            np.bincount(anchor_ids, 1 + flatten_lists(reports["in_several"])) > 1
        )[anchor_ids]
        is_skewed = (
            np.bincount(anchor_ids, flatten_lists(reports["counts"]))
            > self.crowded_fragments
        )[anchor_ids[is_shared]]
        return _build_messages(
            reports,
            _get_sender_ids(reports, "tags")[is_shared],
            tags=tags[is_shared],
            is_crowded=is_skewed,
        )

    def send_fragments(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Route fragments with shared anchors to their partitions.

        Duplicates of an earlier document in the same block are already known removals and are sent without content.
        """
        ids, texts = _sort_block(block)
        fragments = split_into_fragments(texts, self.window)
        shared_keys = _get_sender_ids(shared_anchors, "tags") << 32 | flatten_lists(
            shared_anchors["tags"]
        ).view(np.uint32)
        match_indices = (
            pc.index_in(self._keys(fragments), pa.array(shared_keys))
            .fill_null(-1)
            .to_numpy()
        )
        is_skewed = flatten_lists(shared_anchors["is_crowded"]).astype(bool)[
            match_indices[match_indices >= 0]
        ]
        fragments = fragments[match_indices >= 0]

        messages = []
        is_first = _is_in_first_document(fragments, ids, texts)
        windows = fragments[is_first & is_skewed].single_windows(texts, self.window)
        is_first_window = _is_in_first_document(windows, ids, texts)
        for candidates in (fragments[is_first & ~is_skewed], windows[is_first_window]):
            candidates = candidates[
                np.argsort(self._keys(candidates) >> 32, kind="stable")
            ]
            parts = self._keys(candidates) >> 32
            lengths = candidates.ends - candidates.starts
            rows = _build_messages(
                block,
                parts,
                starts=candidates.starts,
                lengths=lengths,
                doc_ids=ids[texts.owners(candidates.starts)],
            )
            data, offsets = from_binary_array(candidates.content(texts))
            part_ranges = pairwise(offsets[np.append(find_run_starts(parts), -1)])
            content = [
                pa.compress(data[start:end], _CODEC, asbytes=True)
                for start, end in part_ranges
            ]
            messages.append(
                rows.append_column("content", pa.array(content, pa.binary()))
            )
        for duplicates in (fragments[~is_first], windows[~is_first_window]):
            starts, ends = merge_ranges(duplicates.starts, duplicates.ends)
            rows = _build_messages(
                block,
                np.full(len(starts), _get_partition_id(block)),
                starts=starts,
                lengths=ends - starts,
            )
            messages.append(rows)
        return pa.concat_tables(messages, promote_options="default")

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Find duplicate windows and return the spans to remove, routed to their source blocks.

        A fragment has fewer windows than a window has bytes, so its duplicate windows merge into a single span.
        """
        is_known_duplicate = messages["content"].is_null()
        fragments = messages.filter(pc.invert(is_known_duplicate))
        ids = flatten_lists(fragments["doc_ids"])
        lengths = flatten_lists(fragments["lengths"])
        uncompressed_sizes = np.diff(
            lengths_to_offsets(lengths)[
                lengths_to_offsets(
                    pc.list_value_length(fragments["lengths"]).to_numpy()
                )
            ]
        )
        content = map(
            pa.Codec(_CODEC).decompress,
            fragments["content"].to_pylist(),
            uncompressed_sizes.tolist(),
        )
        encoded = to_binary_array(
            b"".join(content), lengths_to_offsets(lengths)
        ).dictionary_encode()
        content_ids, (data, offsets) = encoded.indices.to_numpy(), from_binary_array(
            encoded.dictionary
        )
        n_windows = np.diff(offsets) - self.window + 1

        window_ids = bwt.assign_window_ids(
            data, offsets, self.window, SharedFolder(self.folder)
        )
        min_doc_ids = _min_id_by_group(
            window_ids, np.repeat(_min_id_by_group(content_ids, ids), n_windows)
        )[window_ids]
        first_window = lengths_to_offsets(n_windows)[content_ids]
        span_starts = lengths.copy()
        span_ends = np.zeros_like(lengths)
        for offset in range(n_windows.max(initial=0)):
            candidates = np.flatnonzero(lengths >= offset + self.window)
            duplicates = candidates[
                min_doc_ids[first_window[candidates] + offset] < ids[candidates]
            ]
            span_starts[duplicates], span_ends[duplicates] = (
                np.minimum(span_starts[duplicates], offset),
                offset + self.window,
            )

        matched = np.flatnonzero(span_ends)
        starts = flatten_lists(fragments["starts"]) + span_starts
        removals = _build_messages(
            messages,
            _get_sender_ids(fragments, "starts")[matched],
            starts=starts[matched],
            lengths=(span_ends - span_starts)[matched],
        )
        return pa.concat_tables(
            [
                removals.cast(_REMOVALS_SCHEMA),
                messages.filter(is_known_duplicate)
                .select(_REMOVALS_SCHEMA.names)
                .cast(_REMOVALS_SCHEMA),
            ]
        )

    def _keys(self, fragments: Fragments) -> np.ndarray:
        return (
            (fragments.anchors >> 32) % self.n_parts << 32
            | fragments.anchors & 0xFFFFFFFF
        ).view(np.int64)


def _remove_spans(block: pa.Table, cuts: pa.Table) -> pa.Table:
    ids, texts = _sort_block(block)
    starts, ends = merge_ranges(
        flatten_lists(cuts["starts"]),
        flatten_lists(cuts["starts"]) + flatten_lists(cuts["lengths"]),
    )
    text_indices = texts.owners(starts)
    spans = to_struct_array(
        start=starts - texts.starts[text_indices], end=ends - texts.starts[text_indices]
    )
    deduplicated = texts.spliced(starts, ends, pa.repeat("", len(starts)))
    return pa.table(
        [
            ids,
            texts.ends - texts.starts,
            group_into_lists(spans, text_indices, len(texts)),
            deduplicated,
        ],
        _RESULT_SCHEMA.names,
    )


def _sort_block(block: pa.Table) -> tuple[np.ndarray, TextBuffer]:
    """Return a block's ids and texts in a deterministic order, so byte positions match across steps."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_numpy(), TextBuffer(block["text"])


def _is_in_first_document(
    fragments: Fragments, ids: np.ndarray, texts: TextBuffer
) -> np.ndarray:
    content_ids = fragments.content(texts).dictionary_encode().indices.to_numpy()
    ids = ids[texts.owners(fragments.starts)]
    return ids == _min_id_by_group(content_ids, ids)[content_ids]


def _min_id_by_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _build_messages(
    sender: pa.Table, parts: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack values into one row of arrays for each distinct destination partition in ``parts``."""
    order = np.argsort(parts, kind="stable")
    run_starts = find_run_starts(parts[order])
    offsets = np.append(run_starts, len(parts)).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table(
        {
            "part": parts[order[run_starts]],
            "sender": np.full(len(run_starts), _get_partition_id(sender)),
        }
        | arrays
    )


def _get_partition_id(part: pa.Table) -> int:
    return part["part"][0].as_py()


def _get_sender_ids(messages: pa.Table, column: str) -> np.ndarray:
    """Return the source partition id for each element of an array column."""
    return np.repeat(
        messages["sender"].to_numpy().astype(np.int64),
        pc.list_value_length(messages[column]).to_numpy(),
    )
