"""Token ids stored in raw binary shards, with an index for constant-time document lookup.

A folder contains the following files, with all binary data in little-endian byte order:

- ``shard-N.ids``: token ids only. Documents are sorted by ascending ``doc_id`` across shards.
- ``index-N.mph``: the pilots of a minimal perfect hash function, followed by one ``SLOT_DTYPE`` record per key.
  A ``doc_id`` is assigned to a file by its fingerprint modulo the number of index files.
- ``manifest.json``: the token dtype and the size of every file. It is written last and marks the folder as complete.

Fingerprints of ``doc_id`` values never collide, so lookups have no false positives.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from marquee.llm import perfect_hash
from marquee.llm.arrays import (
    to_binary_array,
    merge_ranges,
    lengths_to_offsets,
    batch_slices_by_size,
    find_run_starts,
    mix64,
    unmix64,
)
from marquee.llm.task_files import SharedFolder
from marquee.llm.tokenization import Encoder, partition_by_id_range
from marquee.session import materialize
from marquee.sources.files import FileSystemClient

KEYS_PER_INDEX = 2**16

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)

_LOCATION_FIELDS = ("shard", "offset", "n_tokens")
_LOCATIONS_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
_TOKENS_PER_READ = 2**20


@dataclass(frozen=True)
class TokenFiles:
    """A complete folder of token files, with the token count of each shard and the key count of each index file."""

    folder: str
    dtype: str
    shard_tokens: list[int]
    index_keys: list[int]

    @staticmethod
    def open(folder: str) -> "TokenFiles":
        with SharedFolder(folder).open("manifest.json") as manifest:
            return TokenFiles(folder, **json.load(manifest))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if it is not stored.

        Takes three small reads (pilot, slot and token ids) and does not require Spark.
        """
        fingerprint = mix64(np.array([doc_id], np.int64))
        index_id = int(fingerprint[0]) % len(self.index_keys)
        if not (n_keys := self.index_keys[index_id]):
            return None
        with SharedFolder(self.folder).open(_index_name(index_id)) as index:
            pilot = _read_array(
                index,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.compute_buckets(fingerprint, n_keys)[0],
                1,
            )
            slot = _read_array(
                index,
                SLOT_DTYPE,
                perfect_hash.compute_slots(fingerprint, pilot, n_keys)[0],
                1,
                _pilot_bytes(n_keys),
            )[0]
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with SharedFolder(self.folder).open(_shard_name(slot["shard"])) as shard:
            return _read_array(
                shard, np.dtype(self.dtype), slot["offset"], slot["n_tokens"]
            )

    def fetch(self, keys: DataFrame, dtype: str | None = None) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for each distinct ``doc_id`` in ``keys`` that is stored.

        ``start`` is the document's global token offset. ``ids`` holds raw values of ``dtype``, which defaults to
        the stored dtype. Only keys and locations are shuffled: first by index file, then by shard.
        """
        keys = keys.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        locations = _group_by_index_file(keys, len(self.index_keys)).applyInArrow(
            lambda group: self._locate(group), _LOCATIONS_SCHEMA
        )
        locations_by_shard = locations.repartitionById(
            len(self.shard_tokens), F.col("shard").cast("int")
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        load = partial(self._load, wanted=np.dtype(dtype or self.dtype))
        return locations_by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            load, schema
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document by inverting the fingerprints."""

        def read_doc_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield pa.record_batch(
                    {"doc_id": unmix64(self._index(index_id)[1]["fingerprint"])}
                )

        return spark.range(len(self.index_keys)).mapInArrow(
            read_doc_ids, "doc_id bigint"
        )

    def _index(self, index_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Read the pilots and slots of an index file. An index with no keys has no file and returns empty arrays."""
        if not (n_keys := self.index_keys[index_id]):
            return np.empty(0, perfect_hash.PILOT_DTYPE), np.empty(0, SLOT_DTYPE)
        with SharedFolder(self.folder).open(_index_name(index_id)) as index:
            pilots = _read_array(
                index, perfect_hash.PILOT_DTYPE, 0, perfect_hash.n_buckets(n_keys)
            )
            return pilots, _read_array(
                index, SLOT_DTYPE, 0, n_keys, _pilot_bytes(n_keys)
            )

    def _locate(self, keys: pa.Table) -> pa.Table:
        pilots, slots = self._index(keys["index"][0].as_py())
        if n_keys := len(slots):
            fingerprints = mix64(keys["doc_id"].to_numpy())
            slots = slots[
                perfect_hash.compute_slots(
                    fingerprints,
                    pilots[perfect_hash.compute_buckets(fingerprints, n_keys)],
                    n_keys,
                )
            ]
            slots = slots[slots["fingerprint"] == fingerprints]
        locations = {name: slots[name].astype(np.int64) for name in _LOCATION_FIELDS}
        return pa.table({"doc_id": unmix64(slots["fingerprint"])} | locations)

    def _load(
        self, batches: Iterator[pa.RecordBatch], wanted: np.dtype
    ) -> Iterator[pa.RecordBatch]:
        shard_starts = lengths_to_offsets(self.shard_tokens)
        for batch in batches:
            for rows in np.split(
                np.arange(len(batch)), find_run_starts(batch["shard"].to_numpy())[1:]
            ):
                locations = batch.take(rows)
                for batch_slice in batch_slices_by_size(
                    locations["n_tokens"].to_numpy(), _TOKENS_PER_READ
                ):
                    yield self._load_places(
                        locations[batch_slice], shard_starts, wanted
                    )

    def _load_places(
        self, locations: pa.RecordBatch, shard_starts: np.ndarray, wanted: np.dtype
    ) -> pa.RecordBatch:
        """Load documents from one shard, coalescing adjacent ranges into a single read."""
        shard_id = locations["shard"][0].as_py()
        dtype = np.dtype(self.dtype)
        offsets = locations["offset"].to_numpy()
        n_tokens = locations["n_tokens"].to_numpy()
        with SharedFolder(self.folder).open(_shard_name(shard_id)) as shard:
            read_ranges = zip(*merge_ranges(offsets, offsets + n_tokens))
            token_ids = np.concatenate(
                [
                    _read_array(shard, dtype, start, end - start)
                    for start, end in read_ranges
                ]
            )
        token_bytes = to_binary_array(
            token_ids.astype(wanted), lengths_to_offsets(n_tokens) * wanted.itemsize
        ).cast(pa.binary())
        starts = shard_starts[shard_id] + offsets
        return pa.record_batch(
            {
                "doc_id": locations["doc_id"],
                "start": starts,
                "n_tokens": n_tokens,
                "ids": token_bytes,
            }
        )


def write_token_files(
    docs: DataFrame, encoder: Encoder, folder: str, keys_per_index: int = KEYS_PER_INDEX
) -> TokenFiles:
    """Tokenize each ``text`` in full and write one shard per task to a new folder shared by all executors.

    Null text is treated as empty and still gets an end token. Rows with a null ``doc_id`` are dropped. If several
    rows share an id, the text that sorts first is stored. Empty input produces a valid folder with no documents.
    Other columns are ignored.
    """
    fs_client = FileSystemClient(docs.sparkSession, folder)
    if fs_client.matching(f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    folder = fs_client.qualified(folder)
    unique_docs = (
        partition_by_id_range(docs.filter("doc_id IS NOT NULL"))
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    written = unique_docs.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _write_shard(batches, encoder, folder), _LOCATIONS_SCHEMA
    )
    locations = materialize(written)

    # Only manifest metadata is collected to the driver: one row per file.
    shard_stats = (
        locations.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
    )
    n_indexes = max(
        math.ceil(sum(n_docs for _, _, n_docs in shard_stats) / keys_per_index), 1
    )
    index_stats = _group_by_index_file(locations, n_indexes).applyInArrow(
        lambda group: _write_index(group, folder), "i long, n long"
    )
    shard_tokens = {shard_id: n_tokens for shard_id, n_tokens, _ in shard_stats}
    index_keys = dict(index_stats.collect())
    result = TokenFiles(
        folder,
        encoder.dtype.str,
        [
            shard_tokens.get(shard_id, 0)
            for shard_id in range(max(shard_tokens, default=0) + 1)
        ],
        [index_keys.get(index_id, 0) for index_id in range(n_indexes)],
    )
    manifest = {
        name: value for name, value in asdict(result).items() if name != "folder"
    }
    fs_client.create_text(f"{folder}/manifest.json", json.dumps(manifest))
    return result


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream a task's documents into its shard and yield their locations."""
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    n_written = 0
    with SharedFolder(folder).publish(_shard_name(shard_id)) as shard:
        for docs in encoder.encode(chain([first_batch], batches)):
            shard.write(docs.ids)
            location_columns = [
                np.full(len(docs.doc_ids), shard_id),
                n_written + docs.offsets[:-1],
                np.diff(docs.offsets),
            ]
            yield pa.record_batch(
                [docs.doc_ids, *location_columns], ["doc_id", *_LOCATION_FIELDS]
            )
            n_written += len(docs.ids)


def _write_index(locations: pa.Table, folder: str) -> pa.Table:
    index_id = locations["index"][0].as_py()
    n_keys = len(locations)
    fingerprints = mix64(locations["doc_id"].to_numpy())
    pilots = perfect_hash.find_pilots(fingerprints)
    slot_indices = perfect_hash.compute_slots(
        fingerprints, pilots[perfect_hash.compute_buckets(fingerprints, n_keys)], n_keys
    )
    slots = np.empty(n_keys, SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = fingerprints
    for name in _LOCATION_FIELDS:
        slots[name][slot_indices] = locations[name].to_numpy()
    with SharedFolder(folder).publish(_index_name(index_id)) as index:
        index.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"i": [index_id], "n": [n_keys]})


def _group_by_index_file(df: DataFrame, n_indexes: int) -> GroupedData:
    def compute_index_ids(doc_ids: pa.Array) -> pa.Array:
        return pa.array(mix64(doc_ids.to_numpy()) % n_indexes).cast(pa.int32())

    with_index_id = df.withColumn(
        "index", F.arrow_udf(compute_index_ids, "int")("doc_id")
    )
    return with_index_id.repartitionById(n_indexes, "index").groupBy("index")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    raw = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(raw, dtype, int(count))


def _pilot_bytes(n_keys: int) -> int:
    return perfect_hash.n_buckets(n_keys) * perfect_hash.PILOT_DTYPE.itemsize


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.ids"


def _index_name(index_id: int) -> str:
    return f"index-{index_id:06d}.mph"
