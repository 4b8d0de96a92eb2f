"""Schemas and column names of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("salary", T.DecimalType(18, 2)),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

PURCHASES = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("total", T.DecimalType(18, 2)),
    T.StructField("num_items", T.IntegerType()),
    T.StructField("txn_ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

SEEDS = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])

RAW_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]

# Load order of customer extract rows: file name (names sort by load date), then line.
CUSTOMER_LOAD_ORDER = ["src_file", "line_no"]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
