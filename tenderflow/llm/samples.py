"""Size-checked broadcasts, and bounded samples of labelled rows to fit a model on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Tables of at most so many short rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
DEALT = 8


def small(df: DataFrame) -> DataFrame:
    """Mark a table for broadcasting if counting shows that it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def pick_rows(labelled: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` distinct keys of each label at most, by their hashes.

    Each label is dealt into ``DEALT`` parts that give their share. Shares of
    up to 1000 rows are cut off in every task before the shuffle, so a label
    with most rows doesn't burden one task.
    """
    keys = labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    keys = keys.withColumn("_part", F.pmod(F.xxhash64(F.lit(5), key), F.lit(DEALT)))
    order = Window.partitionBy(label, "_part").orderBy(F.xxhash64(F.lit(11), key), key)
    return (keys.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= -(-per_label // DEALT))
            .drop("_rank", "_part").distinct())


def excerpt(text: Column, key: Column, chars: int) -> Column:
    """Up to ``chars`` characters from a place that depends on the key's hash only."""
    room = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    return F.substr(text, (F.pmod(F.xxhash64(key), room) + 1).cast("int"), F.lit(chars))


def sample_texts(docs: DataFrame, picked: DataFrame, label: str, key: str, text: str, chars: int) -> pd.DataFrame:
    """Excerpts of the picked rows' texts; the picked keys are bounded, so they are broadcast."""
    found = docs.select(key, text).join(F.broadcast(picked), key)
    cut = found.select(F.col(label), F.col(key), excerpt(F.coalesce(F.col(text), F.lit("")), F.col(key), chars).alias("excerpt"))
    return cut.toPandas().sort_values([key, label, "excerpt"], ignore_index=True)
