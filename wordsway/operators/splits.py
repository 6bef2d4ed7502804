"""Train/test splitting of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.functions.sampling import SEED, key_bucket, uniform_draw

TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.7
BUCKETS = 10_000


def _split_name(is_training: Column) -> Column:
    return F.when(is_training, TRAIN).otherwise(TEST)


def split_by_key(
    corpus: DataFrame, key: str, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``bucket`` (0 to 9,999) and ``split``, based only on an MD5 hash of the key.

    A row stays in the same split when the table is reordered, grows or is read by another engine.
    """
    bucketed = corpus.withColumn("bucket", key_bucket(key, BUCKETS, seed))
    return bucketed.withColumn(
        "split", _split_name(F.col("bucket") < round(train_share * BUCKETS))
    )


def split_at_random(
    corpus: DataFrame,
    key: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` using an independent seeded random value for each row.

    With a unique ``key``, the value is a hash of it and is stable across retries and repartitioning.
    Otherwise it depends on the row's position in its partition, so write the result before use.
    """
    random_value = F.rand(seed) if key is None else uniform_draw(key, seed)
    return corpus.withColumn("split", _split_name(random_value < train_share))


def get_train_test(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a corpus that has a ``split`` column."""
    return corpus.filter(F.col("split") == TRAIN), corpus.filter(F.col("split") == TEST)
