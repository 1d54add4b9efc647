"""Deterministic sampling based on a hash of the row key, stable across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

SEED = 42
TRAIN_FRACTION = 0.8
TRAIN = "train"
TEST = "test"


def hash_uniform(key: str, seed: int = SEED) -> Column:
    """Hash a key to [0, 1) using the first 32 bits of the MD5 of `<seed>:<key>`, reproducible in any engine."""
    digest = md5(concat_ws(":", lit(str(seed)), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("double") / 2**32


def split_by(is_train: Column) -> Column:
    """Return a `split` column that is train where the condition is true and test otherwise."""
    return when(is_train, TRAIN).otherwise(TEST).alias("split")


def train_only_split() -> Column:
    """Return a `split` column that assigns every row to the training set."""
    return lit(TRAIN).alias("split")


def random_split(
    key: str, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return an unstratified `split` column. Rows with the same key are assigned to the same split."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    return split_by(hash_uniform(key, seed) < train_share)
