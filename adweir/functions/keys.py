"""Null checks and hash expressions for keys and rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

from adweir.schema import COLUMNS, KEY


def has_non_null_key(columns: Sequence[str] = KEY) -> Column:
    """Return true when every key column is non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def key_hash(salt: str) -> Column:
    """Return a 64-bit hash of the key. Different salts give independent hashes."""
    return row_hash(KEY, salt)


def row_hash(columns: Sequence[str], salt: str) -> Column:
    """Return a null-aware 64-bit hash of the given columns.

    Spark's hash functions skip nulls, so (null, 1) and (1, null) would otherwise collide.
    """
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return expr(f"xxhash64('{salt}', {hash_args})")


def row_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """Return a 128-bit digest for comparing rows without shuffling their full contents."""
    return struct(*[row_hash(columns, half).alias(half) for half in ("high", "low")])
