"""The stats store: where the daily batch keeps its state between runs.

Layout under ``store_dir``:

* ``ledger/``       appended ledger rows of this store (Parquet);
* ``stats/<id>/``   the full stats state after the window of ledger row id;
* ``party/<id>/``   the party directory after that window;
* ``history/``      what each run made of every party and window (Parquet,
  by run). With the nearest ``stats/`` snapshot it gives the state after any
  window, also of those that one run committed together;
* ``timeline/``     append-only state changes (role, party_id, valid_from,
  known, blacklisted): the stored state with no start, then every row a
  committed window created or whose flag it changed, valid from the window's
  end. The screening stream reads it in every micro-batch;
* ``restated/``     the same for parties whose flags a correction changed: all
  their changes again, which replace the earlier ones.

The stored tables under ``data_dir`` are the state before the store's first
window. Every run takes a fresh id, reads the snapshot the latest finished
ledger row names, writes its results to folders named by its own id and
appends its ledger row, with that id, last. Readers only follow committed
ids, so a run that stops before its commit leaves files nobody reads, is
simply repeated, and never applies a window twice. Nothing is ever deleted
or overwritten: Parquet cannot be overwritten while it is read, and history
is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators import screening, stats
from ..session import path_exists, read_written
from ..sources import tables
from ..streaming.instant_limits import breaching_counts

# Timeline partition of the stored state, which needs no ledger row.
STORED_COMMIT = "stored"

LEDGER_SCHEMA = (
    "id string, batch_start_dt timestamp, batch_end_dt timestamp, "
    "process_start_dt timestamp, process_end_dt timestamp"
)


@dataclass
class StatsStore:
    spark: SparkSession
    data_dir: str
    store_dir: str

    def _read(self, path: str, schema: str | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read
            if schema:
                reader = reader.schema(schema)
            return reader.parquet(path)
        except AnalysisException:
            return None

    def store_ledger(self) -> DataFrame:
        got = self._read(f"{self.store_dir}/ledger", LEDGER_SCHEMA)
        return got if got is not None else self.spark.createDataFrame([], LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """The given ledger plus this store's rows."""
        return tables.read_ledger(self.spark, self.data_dir).unionByName(self.store_ledger())

    def finished_runs(self) -> DataFrame:
        """(commit, at): this store's finished ledger rows and when they finished."""
        done = self.store_ledger().where(F.col("process_end_dt").isNotNull())
        return done.select(F.col("id").alias("commit"), F.col("process_end_dt").alias("at"))

    def latest_commit(self) -> str | None:
        """Id of this store's latest finished ledger row, if any. A correction
        covers windows again and counts from when it finished."""
        row = (
            self.store_ledger()
            .where(F.col("process_end_dt").isNotNull())
            .orderBy(F.col("batch_end_dt").desc(), F.col("process_end_dt").desc(), F.col("batch_start_dt"), F.col("id"))
            .select("id")
            .first()
        )
        return row["id"] if row else None

    def stored_stats(self) -> DataFrame:
        """The state before this store's first window."""
        return stats.stored_stats(
            tables.read_sender_stats(self.spark, self.data_dir),
            tables.read_receiver_stats(self.spark, self.data_dir),
        )

    def current_stats(self) -> DataFrame:
        commit = self.latest_commit()
        return self.stored_stats() if commit is None else self.spark.read.parquet(self.stats_path(commit))

    HISTORY_COLUMNS = [*stats.HISTORY_COLUMNS, "step", "prev_exists", "prev_blacklisted"]
    HISTORY_SCHEMA = (
        "role string, party_id string, window_start timestamp, cnt bigint, last_cnt bigint, max_cnt bigint, max_limit bigint, "
        "chg_limit double, blacklisted boolean, step string, prev_exists boolean, prev_blacklisted boolean, commit string"
    )

    def append_history(self, hist: DataFrame, commit: str) -> None:
        """What one run made of every party and window; it counts once committed."""
        hist.select(*self.HISTORY_COLUMNS).write.parquet(f"{self.store_dir}/history/commit={commit}")

    def run_history(self, commit: str) -> DataFrame:
        """The history that one run wrote, committed or not."""
        return read_written(self.spark, f"{self.store_dir}/history/commit={commit}", self.HISTORY_SCHEMA.removesuffix(", commit string"))

    def committed_history(self, by: datetime | None = None) -> DataFrame:
        """One row per role, party and committed window, as the latest run has it;
        with ``by``, as it was known at that moment."""
        runs = self.finished_runs()
        if by is not None:
            runs = runs.where(F.col("at") <= F.lit(by))
        rows = read_written(self.spark, f"{self.store_dir}/history", self.HISTORY_SCHEMA).join(runs, "commit")
        if not path_exists(self.spark, f"{self.store_dir}/corrections"):
            # Each window was committed once.
            return rows.select(*self.HISTORY_COLUMNS)
        rest = [c for c in self.HISTORY_COLUMNS if c not in (*stats.KEY, "window_start")]
        return (
            rows.groupBy(*stats.KEY, "window_start")
            .agg(F.max_by(F.struct(*rest), "at").alias("_row"))
            .select(*stats.KEY, "window_start", "_row.*")
        )

    def state_after(self, commit: str) -> DataFrame:
        """The state that the ledger row ``commit`` stands for, as it was known then.

        A run that committed several windows stored one snapshot, after the last of
        them. The others start from the nearest earlier snapshot and apply the
        history since. The driver looks at no more than one row per window."""
        done = self.store_ledger().where(F.col("process_end_dt").isNotNull())
        row = done.where(F.col("id") == commit).first()
        if row is None:
            raise ValueError(f"no finished run {commit!r}")
        earlier = done.where(
            (F.col("batch_end_dt") <= F.lit(row["batch_end_dt"])) & (F.col("process_end_dt") <= F.lit(row["process_end_dt"]))
        )
        base, since = self.stored_stats(), None
        newest_first = earlier.orderBy((F.col("id") == commit).desc(), F.col("batch_end_dt").desc(), F.col("process_end_dt").desc())
        for r in newest_first.select("id", "batch_end_dt").collect():
            if path_exists(self.spark, self.stats_path(r["id"])):
                base, since = self.spark.read.parquet(self.stats_path(r["id"])), r["batch_end_dt"]
                break
        steps = self.committed_history(row["process_end_dt"]).where(F.col("window_start") < F.lit(row["batch_end_dt"]))
        if since is not None:
            steps = steps.where(F.col("window_start") >= F.lit(since))
        return stats.latest_states(steps, base).select(*stats.KEY, *stats.STATE_COLUMNS, "last_window_start")

    def current_directory(self) -> DataFrame:
        commit = self.latest_commit()
        got = self._read(f"{self.store_dir}/party/{commit}") if commit else None
        # With a limit of 0, Spark knows that it is empty and plans no join with it.
        return got if got is not None else self.spark.createDataFrame([], "party_id string, party_name string").limit(0)

    def stats_path(self, commit: str) -> str:
        return f"{self.store_dir}/stats/{commit}"

    def party_path(self, commit: str) -> str:
        return f"{self.store_dir}/party/{commit}"

    TIMELINE_SCHEMA = "role string, party_id string, valid_from timestamp, known boolean, blacklisted boolean, commit string"

    def timeline_path(self) -> str:
        return f"{self.store_dir}/timeline"

    def ensure_timeline(self) -> None:
        """Seed the timeline with the stored state the first time."""
        seed = f"{self.timeline_path()}/commit={STORED_COMMIT}"
        if path_exists(self.spark, f"{seed}/_SUCCESS"):
            return
        stats.as_timeline(self.stored_stats()).write.mode("append").parquet(seed)

    def append_timeline(self, changes: DataFrame, commit: str) -> None:
        """Write one run's state changes under its own id; they count once
        the run's ledger row is committed."""
        changes.write.parquet(f"{self.timeline_path()}/commit={commit}")

    def restate(self, changes: DataFrame, commit: str) -> None:
        """Write all state changes of parties that a correction changed."""
        changes.write.parquet(f"{self.store_dir}/restated/commit={commit}")

    def restated_parties(self) -> DataFrame:
        """(role, party_id, at): parties whose flags a correction changed, and when it last did."""
        rows = read_written(self.spark, f"{self.store_dir}/restated", self.TIMELINE_SCHEMA)
        return rows.join(self.finished_runs(), "commit").groupBy(*stats.KEY).agg(F.max("at").alias("at"))

    def committed_timeline(self) -> DataFrame:
        """The timeline rows of the stored state and of committed runs."""
        rows = self.spark.read.schema(self.TIMELINE_SCHEMA).parquet(self.timeline_path())
        done = self.finished_runs()
        seed = self.spark.createDataFrame([(STORED_COMMIT, datetime(1970, 1, 1))], "commit string, at timestamp")
        if not path_exists(self.spark, f"{self.store_dir}/restated"):
            return rows.join(done.unionByName(seed), "commit", "left_semi").drop("commit")
        again = read_written(self.spark, f"{self.store_dir}/restated", self.TIMELINE_SCHEMA)
        since = self.restated_parties().withColumnRenamed("at", "_since")
        timed = rows.join(done.unionByName(seed), "commit").unionByName(again.join(done, "commit"))
        valid = F.col("_since").isNull() | (F.col("at") >= F.col("_since"))
        return timed.join(since, stats.KEY, "left").where(valid).drop("commit", "at", "_since")

    def append_ledger(self, rows: DataFrame) -> None:
        """The commit: appended only after every data write of the run."""
        rows.coalesce(1).write.mode("append").parquet(f"{self.store_dir}/ledger")


class CommittedLists:
    """Screens payments against the short blacklist and the known parties of a store.

    Both lists are kept in memory and read again only after a run has committed, so
    a micro-batch reads one small ledger and no state. They hold for the sticky
    policy, under which a flag, once set, stays."""

    def __init__(self, store: StatsStore):
        self.store = store
        self.commit: str | None = None
        self.lists: tuple[DataFrame, DataFrame] | None = None

    def screen(self, payments: DataFrame, at: str = "tx_dt") -> DataFrame:
        commit = self.store.latest_commit()
        if self.lists is None or commit != self.commit:
            for old in self.lists or ():
                old.unpersist()
            timeline = self.store.committed_timeline()
            known, blacklist = screening.state_since(timeline), screening.state_since(timeline.where("blacklisted"))
            self.lists, self.commit = (known.persist(), blacklist.persist()), commit
        return screening.screen_by_list(payments, *self.lists, at)


class CommittedBreaches:
    """The daily count with which each party passes a limit, kept in memory and
    worked out again only after a run has committed."""

    def __init__(self, store: StatsStore):
        self.store = store
        self.commit: str | None = None
        self.counts: DataFrame | None = None

    def read(self) -> DataFrame:
        commit = self.store.latest_commit()
        if self.counts is None or commit != self.commit:
            if self.counts is not None:
                self.counts.unpersist()
            self.counts = breaching_counts(self.store.committed_history(), self.store.stored_stats()).persist()
            self.commit = commit
        return self.counts


def new_run_id() -> str:
    """Ledger id of one run: a fresh uuid, also naming the run's folders."""
    import uuid

    return str(uuid.uuid4())


__all__ = ["CommittedBreaches", "CommittedLists", "StatsStore", "new_run_id"]
