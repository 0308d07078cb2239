"""Comparison of all members of a group in tiles of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, key: str) -> DataFrame:
    """Send each row to every pair of blocks that its own block takes part in.

    The column ``blocks`` says into how many blocks a row's group is dealt by
    ``key``. Adds block, low and high; the rows of one group with equal low and
    high form a tile of at most two blocks, and any two rows meet in one tile
    where they are to be compared: their own block's if they share it.
    """
    return (members.withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other"))


def stars(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links a[i] - b[i] among n nodes, the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
