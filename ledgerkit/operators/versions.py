"""One row per key from versioned rows (first or last in a given order).

Uses ``min_by`` / ``max_by`` over a struct of the whole row.  Both are ordinary
aggregates, so Spark computes a partial winner per key in every map task before
the shuffle: a key repeated on a third of all rows still ships one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.schemas import CUSTOMER_LOAD_ORDER


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None, last: bool) -> DataFrame:
    cols = list(cols or df.columns)
    agg = F.max_by if last else F.min_by
    return (
        df.groupBy(*keys)
        .agg(agg(F.struct(*cols), F.struct(*order)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (all of its columns, nulls kept)."""
    return _pick(df, keys, order, cols, last=True)


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row that is smallest in ``order``."""
    return _pick(df, keys, order, cols, last=False)


def customer_latest(customers: DataFrame) -> DataFrame:
    """Each customer's most recent version: its last row in load order."""
    return latest_by(customers, ["cust_id"], CUSTOMER_LOAD_ORDER)


def customer_earliest(customers: DataFrame) -> DataFrame:
    """Each customer's first version in load order."""
    return earliest_by(customers, ["cust_id"], CUSTOMER_LOAD_ORDER)


def customer_profile(customers: DataFrame) -> DataFrame:
    """One row per customer: name and salary of its first row, country of its last row.

    The reports take the name and salary a customer was first loaded with, and the
    country it moved to last.  Columns a caller does not select are pruned from
    the aggregate by the optimizer.
    """
    order = F.struct(*CUSTOMER_LOAD_ORDER)
    return (
        customers.groupBy("cust_id")
        .agg(
            F.min_by(F.struct("name", "salary"), order).alias("_first"),
            F.max_by(F.struct("country_code"), order).alias("_last"),
        )
        .select(
            "cust_id",
            F.col("_first.name").alias("name"),
            F.col("_first.salary").alias("salary"),
            F.col("_last.country_code").alias("country_code"),
        )
    )


def purchase_latest(purchases: DataFrame) -> DataFrame:
    """Each purchase id's most recently arrived delivery."""
    return latest_by(purchases, ["txn_id"], ["ingested_at"])


def purchase_earliest(purchases: DataFrame) -> DataFrame:
    """Each purchase id's first delivery."""
    return earliest_by(purchases, ["txn_id"], ["ingested_at"])
