"""Deterministic hashing and sampling. Results depend only on values, not on task retries or file layout."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(salt: str, *keys: Column | str) -> Column:
    """Return a salted 64-bit hash of the key columns. Different salts give independent hashes."""
    return F.xxhash64(F.lit(salt), *keys)


def bucket(num_buckets: Column | int, salt: str, *keys: Column | str) -> Column:
    """Hash keys uniformly into buckets numbered 0 to ``num_buckets - 1``."""
    return F.pmod(draw(salt, *keys), F.lit(num_buckets))


def in_sample(percent: int, salt: str, *keys: Column | str) -> Column:
    """Flag about ``percent``% of keys. Rows are sampled by key, and larger samples are supersets of smaller ones."""
    return bucket(100, salt, *keys) < percent


def salted_digest(key: Column, salt: str) -> Column:
    """Return the SHA-256 hex digest of ``key:salt``, for selections that other tools must be able to reproduce."""
    return F.sha2(F.concat(key.cast("string"), F.lit(f":{salt}")), 256)


def digest_modulo(digest: Column | str, modulus: Column | int) -> Column:
    """Return a SHA-256 hex digest, read as an unsigned integer, modulo ``modulus``, which must be below 2**31."""

    def accumulate_word(remainder: Column, start: Column) -> Column:
        word = F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")
        return (F.shiftleft(remainder, 32) + word) % modulus

    return F.aggregate(
        F.expr("sequence(1, 64, 8)"), F.lit(0).cast("bigint"), accumulate_word
    )


def stable_id(*key_parts: object) -> int:
    """Return a non-negative 63-bit ID that depends only on the ``repr`` of the arguments."""
    return int.from_bytes(hashlib.sha256(repr(key_parts).encode()).digest()[:8]) >> 1
