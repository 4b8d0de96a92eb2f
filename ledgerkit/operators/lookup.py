"""Many-to-one lookups of a fact table in a dimension keyed by one column.

The dimension is broadcast only after its size has been measured against a
limit.  Beyond the limit the join is a shuffle join, and keys that hold a large
share of the fact rows are salted: their fact rows spread over several
partitions and their (single) dimension row is copied to each.  The salt comes
from a hash of the row, so a retried task puts every row in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_WIDTH = {
    T.LongType: 8, T.IntegerType: 4, T.ShortType: 2, T.ByteType: 1, T.BooleanType: 1,
    T.DoubleType: 8, T.FloatType: 4, T.DateType: 4, T.TimestampType: 8, T.DecimalType: 16,
}


def fits_broadcast(dim: DataFrame, limit_bytes: int) -> bool:
    """Measure the dimension, strings by their length, and compare it with the limit."""
    if limit_bytes <= 0:
        return False
    fixed = 16 + sum(_WIDTH.get(type(f.dataType), 16) for f in dim.schema.fields)
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in dim.schema.fields if isinstance(f.dataType, T.StringType)]
    size = dim.agg(F.sum(sum(texts, F.lit(fixed)).cast("bigint"))).first()[0]
    return (size or 0) <= limit_bytes


def hot_keys(fact: DataFrame, key: str, share: float = 0.01, sample_rows: int = 200_000, seed: int = 17) -> dict:
    """Keys holding at least ``share`` of a row sample of the fact table, with their estimated rows.

    The sample has about ``sample_rows`` rows whatever the table size.  At most
    ``1 / share`` keys can qualify, so the result is bounded.  The sample only
    finds the keys; every fact row is still joined.
    """
    n = fact.count()
    if n == 0:
        return {}
    sample = fact.select(key).sample(fraction=min(1.0, sample_rows / n), seed=seed).where(F.col(key).isNotNull())
    # One pass over the sample: the window runs over its distinct keys, at most ``sample_rows`` rows.
    counted = sample.groupBy(key).count().withColumn("_total", F.sum("count").over(Window.partitionBy()))
    rows = counted.where(F.col("count") >= F.lit(share) * F.col("_total")).collect()
    return {r[key]: int(n * r["count"] / r["_total"]) for r in rows}


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_share: float = 0.01,
    rows_per_salt: int = 5_000_000,
    max_salts: int = 65536,
) -> DataFrame:
    """Join ``fact`` with a dimension that has one row per ``key``.

    ``how`` is 'left' or 'inner'.  A fact row never multiplies, because the
    dimension is unique on the key.  Beyond the broadcast limit, each hot key
    is spread over about ``rows_per_salt`` fact rows per partition (at most
    ``max_salts`` partitions), and its dimension row is copied once per salt.
    """
    if fits_broadcast(dim, broadcast_bytes):
        return fact.join(F.broadcast(dim), key, how)
    hot = hot_keys(fact, key, share=hot_share)
    # Null keys match nothing, so their rows go wherever there is room.
    salts = F.when(F.col(key).isNull(), F.lit(max_salts))
    for k, rows in hot.items():
        count = F.lit(int(min(max_salts, max(2, -(-rows // rows_per_salt)))))
        salts = salts.when(F.col(key) == F.lit(k), count)
    salts = salts.otherwise(F.lit(1))
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(*fact.columns), salts).cast("int"))
    salted_dim = dim.where(F.col(key).isNotNull()).withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    # Spark judges a stored dimension by its compressed files, so it might broadcast it in spite of its measured size.
    return salted_fact.join(salted_dim.hint("merge"), [key, "_salt"], how).drop("_salt")
