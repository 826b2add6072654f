"""Impression deduplication and upserts, with change feeds and merge metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from adweir.functions.clock import event_day
from adweir.functions.keys import has_non_null_key, row_digest
from adweir.schema import COLUMNS, KEY, REVENUE, VALUE_COLUMNS

INSERT = "insert"
STALE = "stale"
UNCHANGED = "unchanged"
UPDATE = "update"


def keep_latest(df: DataFrame, prefer: str | None = None) -> DataFrame:
    """Deduplicate by key, keeping the row with the latest ``time``. Nulls count as earliest.

    Ties go to rows whose ``prefer`` column is true, then to the latest ``received_at``, then to
    the lowest remaining values, so the result is independent of input order. Spark keeps only the
    top-ranked row per key before the shuffle, so each task shuffles one row for a hot key.
    """
    tiebreakers = [name for name in (prefer, "received_at") if name in df.columns]
    sort_exprs = [f"`{name}` DESC NULLS LAST" for name in ["time", *tiebreakers]]
    extra_columns = [
        name for name in df.columns if name not in (*COLUMNS, *tiebreakers, "is_new")
    ]
    sort_exprs += [
        f"`{name}` ASC NULLS LAST"
        for name in VALUE_COLUMNS + extra_columns
        if name != "time"
    ]
    # Put the most selective key column first so the sort rarely needs to compare the others.
    window = f"PARTITION BY {', '.join(reversed(KEY))} ORDER BY {', '.join(sort_exprs)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")


def union_history(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union both inputs by column name, flagging batch rows with ``is_new``."""
    return stored.withColumn("is_new", lit(False)).unionByName(
        batch.withColumn("is_new", lit(True)), allowMissingColumns=True
    )


def merge_latest(
    stored: DataFrame, batch: DataFrame, batch_wins_ties: bool = True
) -> DataFrame:
    """Upsert a batch into the stored rows, dropping batch rows with a null key column.

    If ``batch_wins_ties`` is false, neither input takes precedence, so the result does not depend
    on how records are split into batches.
    """
    combined = union_history(stored, batch.filter(has_non_null_key()))
    return keep_latest(combined, prefer="is_new" if batch_wins_ties else None).drop(
        "is_new"
    )


def merge_small_batch(
    stored: DataFrame, batch: DataFrame, batch_wins_ties: bool = True
) -> DataFrame:
    """Return the same result as ``merge_latest`` without shuffling unmatched stored rows.

    The batch's keys are broadcast, so the caller must first check that they are small enough.
    """
    matched, unmatched = split_by_keys(stored, batch)
    merged = merge_latest(matched, batch, batch_wins_ties)
    return merged.unionByName(unmatched, allowMissingColumns=True)


def split_by_keys(
    stored: DataFrame, small_batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into (matched, unmatched) by batch keys, which must fit in a broadcast."""
    keys = broadcast(small_batch.filter(has_non_null_key()).select(KEY).distinct())
    return stored.join(keys, KEY, "left_semi"), stored.join(keys, KEY, "left_anti")


def is_later(left: str, right: str) -> Column:
    """Return whether timestamp column ``left`` is after ``right``. Nulls count as earliest."""
    return coalesce(col(left) > col(right), col(left).isNotNull())


def get_latest_times(batch: DataFrame) -> DataFrame:
    """Return the latest ``time`` for each non-null key in a batch."""
    return (
        batch.filter(has_non_null_key()).groupBy(*KEY).agg(F.max("time").alias("time"))
    )


def classify_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the latest batch row per key with ``action``, ``stored_time`` and ``stored_revenue``.

    Rows are compared by digest to avoid shuffling full stored rows.
    """
    digest = row_digest([name for name in stored.columns if name != "received_at"])
    stored_digests = stored.select(
        *KEY,
        col("time").alias("stored_time"),
        col(REVENUE).alias("stored_revenue"),
        digest.alias("stored_digest"),
    )
    action = (
        when(isnull("stored_digest"), INSERT)
        .when(is_later("stored_time", "time"), STALE)
        .when(col("stored_digest") == digest, UNCHANGED)
        .otherwise(UPDATE)
    )
    joined = keep_latest(batch.filter(has_non_null_key())).join(
        stored_digests, KEY, "left"
    )
    return joined.select(
        *batch.columns, action.alias("action"), "stored_time", "stored_revenue"
    )


def build_change_feed(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each batch key's merge action, with its stored and incoming time and revenue."""
    key_counts = (
        batch.filter(has_non_null_key())
        .groupBy(*KEY)
        .agg(count("*").alias("batch_rows"))
    )
    return (
        classify_batch(stored, batch)
        .join(key_counts, KEY)
        .select(
            *KEY,
            "action",
            "batch_rows",
            "stored_time",
            "stored_revenue",
            col("time").alias("batch_time"),
            col(REVENUE).alias("batch_revenue"),
        )
    )


def compute_daily_merge_metrics(stored: DataFrame, backlog: DataFrame) -> DataFrame:
    """Compute metrics for one merge per ``received_at`` day, covering all days in a single pass.

    A key's merge outcome depends only on its latest time so far. That is a running maximum over
    at most one row per key and day, so no intermediate table snapshots are built.
    """
    arrivals = backlog.groupBy(*KEY, event_day("received_at").alias("run_day")).agg(
        count("*").alias("rows"), F.max("time").alias("time")
    )
    prior_runs_window = (
        Window.partitionBy(*reversed(KEY))
        .orderBy(asc_nulls_first("run_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Stored rows have a null run_day, so they sort before the first run.
    key_history = (
        stored.select(*KEY, "time")
        .unionByName(arrivals, allowMissingColumns=True)
        .withColumn("is_known", count("*").over(prior_runs_window) > 0)
        .withColumn("table_time", F.max("time").over(prior_runs_window))
    )
    key_exists = col("is_known")
    is_stale = is_later("table_time", "time")
    daily_metrics = key_history.groupBy("run_day").agg(
        F.sum("rows").alias("batch_rows"),
        F.sum(when(has_non_null_key(), 0).otherwise(col("rows"))).alias(
            "null_key_rows"
        ),
        count_if(has_non_null_key() & ~key_exists).alias("inserted_keys"),
        count_if(has_non_null_key() & key_exists & ~is_stale).alias("replaced_keys"),
        count_if(has_non_null_key() & key_exists & is_stale).alias("stale_keys"),
    )
    return daily_metrics.select(
        "*",
        expr("batch_rows - null_key_rows - inserted_keys").alias("duplicates_dropped"),
        F.sum("inserted_keys").over(Window.orderBy("run_day")).alias("table_rows"),
    ).filter(col("run_day").isNotNull())
