"""Shared model helpers: time-based split, validation split and categorical feature encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat_ws, lit, pmod, unix_date

from adweir.functions.clock import event_day
from adweir.functions.keys import key_hash

DAYS_PER_WEEK = 7

_ROWS_PER_VALIDATION_ROW = 8


def epoch_day() -> Column:
    """Return the event date as days since the Unix epoch."""
    return unix_date(event_day())


def is_before_last_week(impressions: DataFrame) -> Column:
    """Flag rows before the seven-day window ending on the latest event date. Never null."""
    last_day = impressions.agg(F.max(epoch_day())).first()[0]
    return coalesce(epoch_day() <= lit(last_day) - DAYS_PER_WEEK, lit(False))


def is_validation_row() -> Column:
    """Flag the training rows held out to validate a model against its baseline."""
    return pmod(key_hash("tuning"), lit(_ROWS_PER_VALIDATION_ROW)) == 0


def feature_tokens(columns: Sequence[str]) -> Column:
    """Encode each column as a ``name=value`` token. Null is its own category, encoded as ``name``."""
    return array(*[concat_ws("=", lit(name), name) for name in columns]).alias("tokens")
