"""Incremental updates to stored ratings, co-occurrence counts and recommendation lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, xxhash64

from corater.concurrency import map_concurrently, run_concurrently
from corater.functions.instants import utc_midnight
from corater.operators.changes import (
    RATING_UPDATE_SCHEMA,
    changes_to_updates,
    events_to_updates,
    is_valid_change,
    latest_verdicts,
)
from corater.operators.cooccurrence import ITEM_PAIR, cooccurrence, cooccurrence_change
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import USER_ITEM_KEY
from corater.operators.recommender import recommend
from corater.plans.inputs import LIST_LENGTH
from corater.sources.stored import KeyedTable, LogTable
from corater.sources.tables import TABLE_COLUMNS, read_table, table_schema
from corater.sources.workspace import materialize, scratch_path

# Commit number of a table's initial load. Later commits are numbered in arrival order.
BASE_BATCH_NO = 0

# Fingerprint of a delivered batch of changes, used to detect replays.
_DELIVERY_SCHEMA = "batch_no int, n_changes bigint, digest decimal(38, 0)"


class RatingStore:
    """Stores the current rating per user and item, maintained by merging batches of changes.

    Deletes are kept as timestamped tombstones so that an older, late-arriving change cannot undo them. Batches may
    therefore arrive out of order and in several parts; replays are detected by content hash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.verdicts = LogTable(
            spark, f"{path}/verdicts", RATING_UPDATE_SCHEMA, latest_verdicts
        )
        self.quarantine = LogTable(
            spark,
            f"{path}/quarantine",
            table_schema("rating_changes"),
            _deduplicate_changes,
        )
        self.deliveries = LogTable(spark, f"{path}/deliveries", _DELIVERY_SCHEMA)

    def load_base(self, events: DataFrame) -> None:
        """Run the initial load from the rating log, unless it is already committed."""
        self.verdicts.commit(BASE_BATCH_NO, latest_verdicts(events_to_updates(events)))

    def merge(self, changes: DataFrame) -> None:
        """Merge all `changes` in one commit and quarantine invalid rows. A replay is a no-op."""
        if not (pending := self._pending(changes)).isEmpty():
            self._commit(changes, pending)

    def catch_up(self, changes: DataFrame) -> int:
        """Merge batches one by one in order, so a failure loses at most one. Return the number of new batches."""
        pending = self._pending(changes)
        # Sort by batch before writing so that each batch can be read without scanning the others.
        pending_changes = lookup_join(
            changes, pending, ["batch_no"], ["change_id"], "left_semi"
        )
        pending_changes = materialize(
            pending_changes.sortWithinPartitions("batch_no"), "changes"
        )
        for delivery in pending.orderBy("batch_no").toLocalIterator():
            in_batch = col("batch_no") == delivery.batch_no
            self._commit(pending_changes.filter(in_batch), pending.filter(in_batch))
        return pending.count()

    def ratings(
        self, before: int | None = None, users: DataFrame | None = None
    ) -> DataFrame:
        """Return `user_id`, `item_id`, `rating`, `updated_at`, optionally before a given commit or for `users` only."""
        return (
            self.verdicts.read(before, users)
            .filter(~col("removed"))
            .select(*USER_ITEM_KEY, "rating", "updated_at")
        )

    def _pending(self, changes: DataFrame) -> DataFrame:
        """Return the fingerprints of the batches in `changes` that have not been fully merged."""
        digest = F.sum(
            xxhash64(*TABLE_COLUMNS["rating_changes"]).cast("decimal(38, 0)")
        )
        fingerprints = changes.groupBy("batch_no").agg(
            count("*").alias("n_changes"), digest.alias("digest")
        )
        return materialize(
            fingerprints.join(
                self.deliveries.read(), fingerprints.columns, "left_anti"
            ),
            "deliveries",
        )

    def _commit(self, changes: DataFrame, deliveries: DataFrame) -> None:
        """Commit `changes` and record `deliveries` last, so after a failure the rows are rewritten and deduplicated."""
        rows_by_table = {
            self.quarantine: changes.filter(~is_valid_change()),
            self.verdicts: latest_verdicts(changes_to_updates(changes)),
        }
        map_concurrently(
            changes.sparkSession,
            lambda table: table.commit(
                table.next_number(BASE_BATCH_NO + 1), rows_by_table[table]
            ),
            rows_by_table,
        )
        self.deliveries.commit(self.deliveries.next_number(), deliveries)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return changes.drop("commit_no").distinct()


class CountStore:
    """Keeps co-occurrence counts in sync with a `RatingStore`, recounting only the users affected by a batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.histories = RatingStore(spark, f"{path}/ratings")
        self.counts = KeyedTable(
            spark,
            f"{path}/counts",
            "item_a bigint, item_b bigint, cnt bigint",
            ITEM_PAIR,
        )

    def load_base(self, events: DataFrame) -> None:
        """Run the initial load from the rating log, unless it is already committed."""

        def load_base_counts() -> None:
            if not self.counts.has(BASE_BATCH_NO):
                user_items = materialize(
                    events_to_updates(events).select(*USER_ITEM_KEY).distinct(),
                    "ratings",
                )
                self.counts.upsert(BASE_BATCH_NO, cooccurrence(user_items))

        run_concurrently(
            events.sparkSession,
            lambda: self.histories.load_base(events),
            load_base_counts,
        )

    def apply(self, changes: DataFrame) -> None:
        """Merge changes, update the affected pairs and delete those whose count drops to zero. A replay is a no-op.

        Each counts commit uses the number of the last ratings commit it includes, so if the job fails between the
        two commits, the next call catches up.
        """
        self.histories.merge(changes)
        start_commit = self.counts.next_number()
        end_commit = self.histories.verdicts.next_number()
        if start_commit >= end_commit:
            return
        affected_users = (
            self.histories.verdicts.added_since(start_commit)
            .select("user_id")
            .distinct()
        )
        before, after = map_concurrently(
            changes.sparkSession,
            lambda commit_no: materialize(
                self.histories.ratings(commit_no, affected_users).select(
                    *USER_ITEM_KEY
                ),
                "histories",
            ),
            (start_commit, end_commit),
        )
        deltas = cooccurrence_change(before, after).withColumnRenamed("cnt", "change")
        new_count = coalesce("cnt", lit(0)) + col("change")
        updated = deltas.join(self.counts.read(), ITEM_PAIR, "left")
        self.counts.commit(
            end_commit - 1,
            updated.withColumns({"cnt": new_count, "deleted": new_count == 0}),
        )


def open_list_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the published recommendations table, which holds a rank per user and item."""
    return KeyedTable(
        spark, path, "user_id bigint, item_id bigint, rnk bigint", USER_ITEM_KEY
    )


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two sets of recommendation lists, labelling each changed entry `insert`, `delete` or `move`."""
    old = old.select(*USER_ITEM_KEY, col("rnk").alias("old_rnk"))
    new = new.select(*USER_ITEM_KEY, col("rnk").alias("new_rnk"))
    change_type = (
        when(isnull("old_rnk"), "insert")
        .when(isnull("new_rnk"), "delete")
        .otherwise("move")
    )
    changed_rows = old.join(new, USER_ITEM_KEY, "full").filter(
        ~col("old_rnk").eqNullSafe(col("new_rnk"))
    )
    return changed_rows.select(
        *USER_ITEM_KEY, change_type.alias("change"), "old_rnk", "new_rnk"
    )


def merge_list_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Merge `list_changes` output into a table from `open_list_table`. Ranks are absolute, so this is idempotent."""
    table.commit(
        table.next_number(),
        changes.withColumns({"rnk": col("new_rnk"), "deleted": isnull("new_rnk")}),
    )


def refresh_lists(table: KeyedTable, recommendations: DataFrame) -> DataFrame:
    """Sync a table from `open_list_table` with `recommendations` by merging only the diff, and return that diff."""
    changes = materialize(list_changes(table.read(), recommendations), "list-changes")
    merge_list_changes(table, changes)
    return changes


def merge_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ratings after merging all weekly batches of inserts, updates and deletes.

    The latest update per user and item wins, regardless of its batch. Columns: `user_id`, `item_id`, `rating`,
    `updated_at`.
    """
    store = RatingStore(spark, scratch_path(spark, "rating-store"))
    store.load_base(read_table(spark, data_dir, "rating_events"))
    store.catch_up(read_table(spark, data_dir, "rating_changes"))
    return store.ratings()


def update_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all rating changes and return the stored co-occurrence counts from before and after the update.

    Columns: `item_a`, `item_b`, `old_cnt`, `new_cnt`, for pairs present in either snapshot.
    """
    store = CountStore(spark, scratch_path(spark, "count-store"))
    store.load_base(read_table(spark, data_dir, "rating_events"))
    old_counts = store.counts.read().withColumnRenamed("cnt", "old_cnt")
    store.apply(read_table(spark, data_dir, "rating_changes"))
    return old_counts.join(
        store.counts.read().withColumnRenamed("cnt", "new_cnt"), ITEM_PAIR, "full"
    ).fillna(0)


def publish_list_changes(
    spark: SparkSession,
    data_dir: str,
    published_on: date = date(2024, 12, 1),
    top_k: int = LIST_LENGTH,
) -> DataFrame:
    """Publish recommendations as of `published_on`, refresh them using all ratings, and return the changes.

    Columns: `user_id`, `item_id`, `change`, `old_rnk`, `new_rnk`.
    """
    events = read_table(spark, data_dir, "rating_events")
    earlier_events = events.filter(col("received_at") < utc_midnight(published_on))
    table = open_list_table(spark, scratch_path(spark, "lists"))
    _, recommendations = run_concurrently(
        spark,
        lambda: table.upsert(0, recommend(earlier_events, top_k=top_k)),
        lambda: recommend(events, top_k=top_k),
    )
    return refresh_lists(table, recommendations)
