"""Looking up keys whose rows are unevenly spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.functions.text import col
from qualis.session import unused_name

# A key is frequent when it holds more than one of so many equal shares of the rows, so there are
# fewer frequent keys than shares, whatever the table's size.
SHARES = 10_000
# Bits of a filter for each key of a look-up table, and the most bits (128 MB) that are sent to executors.
BITS_PER_KEY, MOST_BITS = 8, 1 << 30


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys with more than one share of ``rows``: ``__frequent`` and ``__shares``, how many they hold.

    At most ``SHARES`` rows, which makes them safe to broadcast.
    """
    return most_frequent(rows.groupBy(col(key).alias("__frequent")).agg(F.count(F.lit(1)).alias("__n")))


def most_frequent(counts: DataFrame) -> DataFrame:
    """``frequent_keys`` of rows that are counted already: ``__n`` rows have the key ``__frequent``."""
    total = counts.agg(F.sum("__n").alias("__all"))
    shares = F.ceil(F.col("__n") * F.lit(float(SHARES)) / F.col("__all")).cast("int")
    return counts.where(F.col("__frequent").isNotNull()).crossJoin(F.broadcast(total)).select(
        "__frequent", shares.alias("__shares")).where("__shares > 1")


def salted_join(rows: DataFrame, key: str, lookup: DataFrame, lookup_key: str, how: str,
                source: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` with ``lookup``, which holds each key once, by an inner, left or left anti join.

    Keys are counted in ``source``, or in ``rows`` if that isn't given: where ``rows`` are costly to
    compute, a table that they come from tells as well which keys are frequent.  ``counts`` gives the keys
    in column ``lookup_key`` with their rows ``__n`` where they are counted already.

    A frequent key is dealt over as many salts as it holds shares of the rows, and its lookup row is
    copied to each of them; other lookup rows are not copied.  Rows without a key, which match nothing,
    are dealt likewise.  The salt comes from the row and from the task that read it, so equal rows spread
    too, and a repeated task deals its rows as before.  Adaptive execution cannot split such a join, as
    the lookup is an aggregate that keeps its own partitioning.
    """
    salt, shares = unused_name(rows.columns, "salt"), unused_name(rows.columns, "shares")
    frequent = (frequent_keys(rows if source is None else source, key) if counts is None
                else most_frequent(counts.select(F.col(lookup_key).alias("__frequent"), "__n")))
    hashed = [col(name) for name, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    dealt = F.xxhash64(F.spark_partition_id(), *hashed)
    salted = (rows.join(F.broadcast(frequent.withColumnRenamed("__shares", shares)), col(key) == F.col("__frequent"), "left")
              .withColumn(salt, F.when(col(key).isNull(), F.pmod(dealt, F.lit(SHARES)))
                          .when(F.col(shares).isNotNull(), F.pmod(dealt, F.col(shares))).otherwise(0).cast("int"))
              .drop("__frequent", shares))
    spread = (lookup.join(F.broadcast(frequent), F.col(lookup_key) == F.col("__frequent"), "left")
              .withColumn("__to", F.explode(F.sequence(F.lit(0), F.coalesce("__shares", F.lit(1)) - 1)))
              .drop("__frequent", "__shares"))
    same = (col(key) == F.col(lookup_key)) & (F.col(salt) == F.col("__to"))
    return salted.join(spread, same, how).drop(salt, "__to")


def with_likely(rows: DataFrame, key: Column, lookup: DataFrame, lookup_key: str, flag: str) -> DataFrame:
    """Add ``flag``, false only where ``key`` is surely not in ``lookup``; ``rows`` are not shuffled.

    Each key of ``lookup``, a stored table, sets one bit of a bitmap that is sent to all executors.  About
    one in ``BITS_PER_KEY`` of the other rows is flagged too, so a join of the flagged rows has to follow.
    """
    size = min(MOST_BITS, max(1 << 15, BITS_PER_KEY * lookup.count()))
    bit = lambda value: F.pmod(F.xxhash64(value), F.lit(size))
    bitmaps = lookup.select(bit(F.col(lookup_key)).alias("bit")).groupBy(
        F.bitmap_bucket_number("bit").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("__bits"))
    place = F.bitmap_bit_position(bit(key)).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("__bits"), F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, place.bitwiseAND(7)) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit(key)) == F.col("__bucket"), "left").withColumn(
        flag, found).drop("__bucket", "__bits")
