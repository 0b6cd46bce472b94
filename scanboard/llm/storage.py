"""Intermediate tables of the corpus jobs.

What a later step reads more than once is written as Parquet to the
cluster's shared folder, so no work is repeated when an executor is lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.session import scratch_dir, ship_package

FILTER_BITS = 1 << 23


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under a new folder of the shared folder and read it back."""
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package."""
    ship_package(spark)


def membership_filter(values: DataFrame, column: str) -> np.ndarray:
    """A fixed-size bit map of a column's 64-bit values: no false negatives.

    At most ``FILTER_BITS`` bit positions reach the driver, whatever the
    number of values.  Test with :func:`may_contain`; an exact join on what
    passes removes the false positives.
    """
    spots = values.select(F.pmod(F.col(column), F.lit(FILTER_BITS)).cast("int").alias("spot")).distinct()
    bits = np.zeros(FILTER_BITS, bool)
    bits[spots.toArrow()["spot"].to_numpy()] = True
    return np.packbits(bits)


def may_contain(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit ``values`` may be in a :func:`membership_filter`."""
    spot = np.mod(values, FILTER_BITS)
    return (bits[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8)) & 1 == 1
