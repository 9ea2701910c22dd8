"""Maintain the accounts table from requests that may arrive out of order."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import tables
from marquee.functions.text import name_hash
from marquee.operators.history import Journal
from marquee.operators.joins import semi_join
from marquee.plans.ledger import Ledger, Replay
from marquee.session import materialize
from marquee.sources.store import Store, Update

ACCOUNT_ROUTES = ("register", "pref", "remove_user")


class AccountManager:
    """Applies one job's sign-ups, genre preferences and deletions to the accounts table."""

    def __init__(self, store: Store, job: str):
        self._store = store
        self._ledger = Ledger(store, job, tables.ACCOUNTS)

    def open(self, update: Update, requests: DataFrame) -> Replay:
        """Record the account writes in ``requests`` and load the replay state for all usernames in ``requests``."""
        writes = requests.filter(_is_account_write()).withColumn(
            "uid", name_hash("username")
        )
        return self._ledger.open(update, self.with_rivals(requests), writes)

    def close(self, update: Update, replay: Replay, requests: DataFrame) -> Journal:
        """Persist the replayed accounts and return a journal that validates the writes and all other ``requests``."""
        journal = Journal.open(
            replay.writes.unionByName(requests.filter(~_is_account_write())),
            replay.opening,
        )
        self._ledger.close(update, replay, journal.final_accounts(replay.opening))
        return journal

    def with_rivals(self, requests: DataFrame) -> DataFrame:
        """Return the distinct usernames in ``requests`` and, transitively, all that hold or requested the same uids.

        Only these usernames can be affected by a late-arriving sign-up or deletion.
        """
        source_dfs = map(
            self._store.read_or_empty,
            (tables.ACCOUNTS, self._ledger.openings, self._ledger.writes),
        )
        username_uids = reduce(
            DataFrame.union, (df.select("username", "uid") for df in source_dfs)
        )
        usernames = frontier = materialize(
            requests.select("username").dropna().distinct()
        )
        while True:
            uids = (
                semi_join(username_uids, frontier, "username")
                .select("uid")
                .union(frontier.select(name_hash("username")))
            )
            frontier = materialize(
                semi_join(username_uids, uids, "uid")
                .select("username")
                .subtract(usernames)
            )
            if frontier.isEmpty():
                return usernames
            usernames = usernames.union(frontier)


def _is_account_write() -> Column:
    return F.col("route").isin(*ACCOUNT_ROUTES) & F.col("username").isNotNull()
