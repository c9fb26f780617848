"""Deterministic row hashing that is reproducible in any SQL engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring


def key_hash(key_col: str, salt: str, seed: int) -> Column:
    """Return the first eight hex digits of ``MD5('<salt>:<seed>:<key>')`` as an unsigned integer.

    Different salts produce independent hashes of the same key.
    """
    digest = md5(concat(lit(f"{salt}:{seed}:"), col(key_col).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")
