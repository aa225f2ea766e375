"""The inputs every job starts from, read once per job."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_LIMITS, STICKY, Limits
from ..operators import activity, graph, ledger, parse, stats
from ..session import read_written
from ..sources import tables


@dataclass
class Inputs:
    """Lazily built DataFrames over the tables in ``data_dir``.

    ``now`` fixes the clock used when the ledger has no finished run.
    """

    spark: SparkSession
    data_dir: str
    now: datetime | None = None
    _history: dict = field(default_factory=dict)

    @cached_property
    def messages(self) -> DataFrame:
        return tables.read_messages(self.spark, self.data_dir)

    @cached_property
    def files(self) -> DataFrame:
        return tables.read_files(self.spark, self.data_dir)

    @cached_property
    def tx(self) -> DataFrame:
        """T: valid payments of both sources, repeats kept."""
        return parse.transactions(self.messages, self.files)

    @cached_property
    def stored(self) -> DataFrame:
        return stats.stored_stats(
            tables.read_sender_stats(self.spark, self.data_dir),
            tables.read_receiver_stats(self.spark, self.data_dir),
        )

    @cached_property
    def ledger(self) -> DataFrame:
        return tables.read_ledger(self.spark, self.data_dir)

    @cached_property
    def counters(self) -> DataFrame:
        return tables.read_counters(self.spark, self.data_dir)

    @cached_property
    def origin(self) -> datetime:
        """Start of the first window to process, from the ledger."""
        return ledger.next_window_start(self.ledger, ledger.default_start(self.now))

    def counts(self, days: int = 1) -> DataFrame:
        """Counts per role, party and window from ``origin`` on."""
        return activity.windowed_counts(self.tx, self.origin, days, since=self.origin)

    def history(self, policy: str = STICKY, limits: Limits = DEFAULT_LIMITS, days: int = 1) -> DataFrame:
        key = (policy, limits, days)
        if key not in self._history:
            self._history[key] = stats.stats_history(self.counts(days), self.stored, policy, limits)
        return self._history[key]

    def latest(self, policy: str = STICKY, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
        """State per role and party after the last window."""
        return stats.latest_states(self.history(policy, limits), self.stored)


def store_numbered(payments: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """(payments, numbers): ``payments`` stored under ``path`` once each, with a number in
    place of each party id; ``numbers`` (party_id, number) leads back to the ids."""
    spark = payments.sparkSession
    payments.write.parquet(f"{path}/payments")
    stored = read_written(spark, f"{path}/payments", payments.schema)
    numbers = graph.number_parties(stored)
    numbered = graph.with_numbers(stored, numbers, *graph.SIDES).distinct()
    numbered.write.parquet(f"{path}/numbered")
    return read_written(spark, f"{path}/numbered", numbered.schema), numbers
