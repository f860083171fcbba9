"""Deterministic, size-limited sampling for fitting models and indexes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**53


def bounded_sample(
    df: DataFrame, keys: Sequence[str], limit: int, seed: int
) -> DataFrame:
    """Return up to ``limit`` distinct rows with the lowest key hashes, regardless of partitioning.

    The input is pre-filtered to a small multiple of ``limit`` rows to keep the final sort cheap.
    """
    fraction = min(1.0, (4 * limit + 100) / max(df.count(), 1))
    key_hash = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_RANGE))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .distinct()
        .orderBy(key_hash)
        .limit(limit)
    )
