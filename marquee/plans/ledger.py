"""Apply writes in event-time order, however late they arrive, while preserving other jobs' writes.

For every key it has processed, a job tracks a snapshot of the initial rows, the writes received since, and a
checksum of the rows it last wrote. A batch replays only the affected keys. A checksum mismatch means that another
job has modified the key. The key then starts a new epoch from the stored rows, which preserves that change.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.joins import join_dimension, prune_by_keys, apply_bloom_filter
from marquee.session import materialize, materialize_all
from marquee.sources.store import Store, Update
from marquee.tables import API_REQUESTS, Table

WRITE_ID = ["route", "request_id"]


@dataclass(frozen=True)
class Replay:
    """Affected ``keys`` with their epochs, their ``stored`` rows, and the ``writes`` to apply to the ``opening`` snapshot."""

    keys: DataFrame
    stored: DataFrame
    opening: DataFrame
    writes: DataFrame


class Ledger:
    """Tracks the replay state of ``job`` for a keyed ``table``. Writes use the request schema, including the key columns."""

    def __init__(self, store: Store, job: str, table: Table):
        self._store = store
        self._table = table
        self._key = list(table.key)
        prefix = f"{job}_{table.name}"
        schema = StructType.fromDDL(table.schema)
        key_schema = ", ".join(
            f"{key} {schema[key].dataType.simpleString()}" for key in table.key
        )
        key_layouts = (table.key,)
        self._marks = Table(
            f"{prefix}_marks",
            f"{key_schema}, epoch bigint, digest decimal(38)",
            table.key,
            key_layouts,
        )
        self.openings = Table(
            f"{prefix}_openings", f"{table.schema}, epoch bigint", layouts=key_layouts
        )
        self.writes = Table(
            f"{prefix}_writes",
            f"{API_REQUESTS.schema}, epoch bigint",
            tuple(WRITE_ID),
            key_layouts,
        )

    def open(
        self,
        update: Update,
        affected_keys: DataFrame,
        new_writes: DataFrame,
        retracted_writes: DataFrame | None = None,
    ) -> Replay:
        """Record ``new_writes`` and delete ``retracted_writes``. ``affected_keys`` must be distinct and cover both."""
        key_columns = self._key
        next_epoch = self._store.note(self._marks.name, 0) + 1
        stored = materialize(self._of(self._table, affected_keys, key_columns))
        saved_checksums = self._of(self._marks, affected_keys, key_columns)
        key_epochs = self._digests(affected_keys, stored).join(
            saved_checksums, [*key_columns, "digest"], "left"
        )
        keys = materialize(key_epochs.drop("digest").fillna({"epoch": next_epoch}))

        new_snapshot_rows = join_dimension(
            stored, keys.filter(F.col("epoch") == next_epoch), key_columns
        )
        new_writes = materialize(join_dimension(new_writes, keys, key_columns))
        stale_ids = (
            new_writes.select(WRITE_ID)
            if retracted_writes is None
            else new_writes.select(WRITE_ID).union(retracted_writes.select(WRITE_ID))
        )
        snapshot, writes = materialize_all(
            self._store.spark,
            lambda: self._of(self.openings, keys, keys.columns).unionByName(
                new_snapshot_rows
            ),
            lambda: self._of(self.writes, keys, keys.columns)
            .join(stale_ids, WRITE_ID, "left_anti")
            .unionByName(new_writes),
        )
        update.note(self._marks.name, next_epoch)
        update.append(self.openings, snapshot.filter(F.col("epoch") == next_epoch))
        update.merge(self.writes, new_writes, deleted_keys=retracted_writes)
        return Replay(
            keys, stored, snapshot.select(stored.columns), writes.drop("epoch")
        )

    def close(self, update: Update, replay: Replay, df: DataFrame) -> DataFrame:
        """Replace all rows for the affected keys with ``df`` and return the rows written."""
        df = materialize(df.select(replay.stored.columns))
        update.merge(self._table, df, deleted_keys=replay.stored)
        update.merge(self._marks, self._digests(replay.keys, df))
        return df

    def _of(self, table: Table, keys: DataFrame, join_columns: list[str]) -> DataFrame:
        df = apply_bloom_filter(self._store.read_or_empty(table), keys, self._key)
        return join_dimension(
            prune_by_keys(df, keys, self._key[0]), keys, join_columns, "left_semi"
        ).select(df.columns)

    def _digests(self, keys: DataFrame, df: DataFrame) -> DataFrame:
        checksums = df.groupBy(self._key).agg(F.sum(_row_hash(df)).alias("digest"))
        return keys.join(checksums, self._key, "left").withColumn(
            "digest", F.zeroifnull("digest")
        )


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*df.columns).cast("decimal(28)")
