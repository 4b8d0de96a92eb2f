"""Jobs that start from the landing folder's text lines.

Library functions take the lines (a DataFrame of ``path, line_no, line``) and
output folders; the ``run_*`` functions read the lines of a data folder's
``raw_lines`` table and write into a fresh folder below the checkpoint root.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import kmeans as km
from ledgerkit.operators import reports
from ledgerkit.operators.lookup import lookup
from ledgerkit.session import stored, work_dir
from ledgerkit.sources import landing
from ledgerkit.sources import report_text as rt
from ledgerkit.sources.tables import read_customers, read_if_written, read_purchases, read_raw_lines

# ---------------------------------------------------------------- scans


def _quarantined(spark: SparkSession, parsed: DataFrame, source: str, name: str, folder: str | None) -> None:
    landing.quarantine(parsed, source).write.parquet(f"{folder or work_dir(spark, name)}/quarantine")


def run_scan_customers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed customer rows; the lines that do not fit are written to a quarantine table."""
    parsed = landing.parse_customers(landing.lines_of(read_raw_lines(spark, data_dir), landing.CUSTOMER_MARK))
    _quarantined(spark, parsed, "customer", "scan_customers", folder)
    return landing.usable(parsed, [name for name, _, _ in landing.CUSTOMER_LAYOUT])


def run_scan_transactions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed transaction rows; the lines that do not fit are written to a quarantine table."""
    parsed = landing.parse_transactions(landing.lines_of(read_raw_lines(spark, data_dir), landing.TRANSACTION_MARK))
    _quarantined(spark, parsed, "transaction", "scan_transactions", folder)
    return landing.usable(parsed, [name for name, _, _ in landing.TRANSACTION_LAYOUT])


def run_scan_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_routed(read_raw_lines(spark, data_dir))


def run_scan_points(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Point vectors; the lines that are not vectors of finite numbers go to a quarantine table."""
    parsed = landing.parse_points(landing.lines_of(read_raw_lines(spark, data_dir), landing.POINT_MARK))
    _quarantined(spark, parsed, "point", "scan_points", folder)
    return landing.usable(parsed, ["features"])


def run_scan_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_centers(read_raw_lines(spark, data_dir))


def run_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.bad_lines(read_raw_lines(spark, data_dir))


def run_customer_totals_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.customer_totals_raw_keys(read_raw_lines(spark, data_dir))


# ---------------------------------------------------------------- report text of the table reports


def _written(spark: SparkSession, lines: DataFrame, name: str, folder: str | None) -> DataFrame:
    """Write the report text; the lines are computed once, for the report and the caller."""
    lines = stored(lines, f"{name}_rows")
    rt.write_report(lines, folder or work_dir(spark, name))
    return lines


def run_country_range_lines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    rows = reports.customers_in_country_range(read_customers(spark, data_dir))
    return _written(spark, rt.country_range_lines(rows), "country_range_lines", folder)


def run_customer_totals_lines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    totals = reports.customer_totals(read_purchases(spark, data_dir))
    return _written(spark, rt.customer_totals_lines(totals), "customer_totals_lines", folder)


def run_customer_summary_lines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    summary = reports.customer_summary(read_customers(spark, data_dir), read_purchases(spark, data_dir))
    return _written(spark, rt.customer_summary_lines(summary), "customer_summary_lines", folder)


def run_country_summary_lines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    summary = reports.country_summary(read_customers(spark, data_dir), read_purchases(spark, data_dir))
    return _written(spark, rt.country_summary_lines(summary), "country_summary_lines", folder)


def run_centers_text(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit k-means from the seeds and write the centers as a center file (one file, cluster order)."""
    from ledgerkit.plans.reports import _seeded_points

    seeds, coords = _seeded_points(spark, data_dir, keep=True)
    centers = km.centers_frame(spark, km.fit(coords, seeds).centers)
    rt.write_center_file(centers, folder or work_dir(spark, "centers_text"), mode="ignore")
    return rt.center_lines(centers)


# ---------------------------------------------------------------- whole report jobs


@dataclass
class ReportOutput:
    result: DataFrame
    quarantine: DataFrame
    unknown: DataFrame | None = None


def _customers_from(parsed: DataFrame) -> DataFrame:
    """Parsed customer lines in the customer-table shape (file path as the load order)."""
    return parsed.select(
        "cust_id", "name", "age", "country_code", "salary",
        F.col("path").alias("src_file"), "line_no",
    )


def _staged(parsed: DataFrame, stage_dir: str | None, name: str) -> DataFrame:
    """The parsed lines, written once to ``stage_dir`` when given so every output reads them back."""
    if stage_dir is None:
        return parsed
    path = f"{stage_dir}/{name}"
    parsed.write.parquet(path)
    return parsed.sparkSession.read.parquet(path)


def country_range_report(lines: DataFrame, lo: int = 2, hi: int = 6, stage_dir: str | None = None) -> ReportOutput:
    """Customer lines with an integer id and country; rows in [lo, hi] with a constant one."""
    parsed = landing.parse_customers(landing.lines_of(lines, landing.CUSTOMER_MARK), ("cust_id", "country_code"))
    parsed = _staged(parsed, stage_dir, "customer")
    rows = landing.usable(parsed, ["cust_id", "country_code"])
    return ReportOutput(reports.customers_in_country_range(rows, lo, hi), landing.quarantine(parsed, "customer"))


def customer_totals_report(lines: DataFrame, stage_dir: str | None = None) -> ReportOutput:
    """Transaction lines with an integer customer id and an amount; count and total per id."""
    parsed = landing.parse_transactions(landing.lines_of(lines, landing.TRANSACTION_MARK), ("cust_id", "total"))
    parsed = _staged(parsed, stage_dir, "transaction")
    rows = landing.usable(parsed, ["cust_id", "total", "num_items"])
    return ReportOutput(reports.customer_totals(rows), landing.quarantine(parsed, "transaction"))


def _routed_pair(lines: DataFrame, cust_required, txn_required, stage_dir: str | None = None):
    kind = landing.route_kind("path", landing.ROUTES[:2])
    routed = lines.withColumn("_kind", kind)
    cust = landing.parse_customers(routed.where(F.col("_kind") == "customer").drop("_kind"), cust_required)
    txn = landing.parse_transactions(routed.where(F.col("_kind") == "transaction").drop("_kind"), txn_required)
    cust, txn = _staged(cust, stage_dir, "customer"), _staged(txn, stage_dir, "transaction")
    bad = landing.quarantine(cust, "customer").unionByName(landing.quarantine(txn, "transaction"))
    customers = _customers_from(landing.usable(cust, ["cust_id", "name", "age", "country_code", "salary"]))
    purchases = landing.usable(txn, ["txn_id", "cust_id", "total", "num_items"])
    return customers, purchases, bad


def customer_summary_report(lines: DataFrame, stage_dir: str | None = None) -> ReportOutput:
    """Every customer of one folder with transaction count, total and smallest item count."""
    customers, purchases, bad = _routed_pair(lines, ("cust_id", "salary"), ("cust_id", "total", "num_items"), stage_dir)
    summary, unknown = reports.customer_summary_with_unknown(customers, purchases, store=stage_dir is not None)
    return ReportOutput(summary, bad, unknown)


def country_summary_report(lines: DataFrame, stage_dir: str | None = None) -> ReportOutput:
    """Per country of the customers' last lines: active customers, extreme transaction totals."""
    customers, purchases, bad = _routed_pair(lines, ("cust_id", "country_code"), ("cust_id", "total"), stage_dir)
    known = customers.select("cust_id").distinct()
    unknown = reports.per_customer_purchases(purchases.where(F.col("cust_id").isNotNull())).join(
        known, "cust_id", "left_anti"
    ).select("cust_id", "num_txns")
    return ReportOutput(reports.country_summary(customers, purchases), bad, unknown)


def write_report_job(out: ReportOutput, lines: DataFrame, out_dir: str) -> None:
    """Write the report text, the quarantined lines and any unknown-customer side output."""
    rt.write_report(lines, f"{out_dir}/report")
    out.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    if out.unknown is not None:
        out.unknown.write.mode("errorifexists").parquet(f"{out_dir}/unknown_customers")


def run_country_range_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or work_dir(spark, "country_range_report")
    out = country_range_report(read_raw_lines(spark, data_dir), stage_dir=f"{root}/parsed")
    result = stored(out.result, "country_range_rows")
    write_report_job(out, rt.country_range_lines(result), root)
    return result


def run_customer_totals_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or work_dir(spark, "customer_totals_report")
    out = customer_totals_report(read_raw_lines(spark, data_dir), stage_dir=f"{root}/parsed")
    result = stored(out.result, "customer_totals_rows")
    write_report_job(out, rt.customer_totals_lines(result), root)
    return result


def run_customer_summary_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or work_dir(spark, "customer_summary_report")
    out = customer_summary_report(read_raw_lines(spark, data_dir), stage_dir=f"{root}/parsed")
    result = stored(out.result, "customer_summary_rows")
    write_report_job(out, rt.customer_summary_lines(result), root)
    return result


def run_country_summary_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or work_dir(spark, "country_summary_report")
    out = country_summary_report(read_raw_lines(spark, data_dir), stage_dir=f"{root}/parsed")
    result = stored(out.result, "country_summary_rows")
    write_report_job(out, rt.country_summary_lines(result), root)
    return result


# ---------------------------------------------------------------- k-means job


def kmeans_job(lines: DataFrame, out_dir: str, max_iter: int = km.MAX_PASSES) -> DataFrame:
    """Read seeds and points from text, fit, and write the final center file.

    Point lines must have as many numbers as the first seed; others go to
    ``out_dir/quarantine``.  Each pass is saved under ``out_dir/passes`` and a
    rerun with the same ``out_dir`` resumes after the last saved pass.  The seed
    file is only read.
    """
    spark = lines.sparkSession
    seeds = km.collect_centers(landing.scan_centers(lines))
    dim = km.dimension(seeds)
    parsed = landing.parse_points(landing.lines_of(lines, landing.POINT_MARK), dim)
    coords = read_if_written(spark, f"{out_dir}/points")
    if coords is None:
        landing.quarantine(parsed, "point").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        valid = parsed.where(F.col("reason").isNull())
        valid.select(*[F.col("features")[j].alias(x) for j, x in enumerate(km.coord_names(dim))]).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/points")
        coords = spark.read.parquet(f"{out_dir}/points")
    result = km.fit(coords, seeds, max_iter=max_iter, state_dir=f"{out_dir}/passes")
    final = result.frame(spark)
    rt.write_center_file(final, f"{out_dir}/centers_{result.iterations}", mode="ignore")
    return final


def run_kmeans_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return kmeans_job(read_raw_lines(spark, data_dir), folder or work_dir(spark, "kmeans_job"))


# ---------------------------------------------------------------- landing load


# Columns of each typed table as (parsed column, table column).
TYPED_TABLES = {
    "customer": [(f"customer.{name}", name) for name, _, _ in landing.CUSTOMER_LAYOUT],
    "transaction": [(f"transaction.{name}", name) for name, _, _ in landing.TRANSACTION_LAYOUT],
    "point": [("vector.features", "features")],
    "seed": [("vector.features", "center")],
}

#: Lines of one file that one task writes; larger files are written by several.
LINES_PER_TASK = 5_000_000


def _overwrite_partition(rows: DataFrame, path: str) -> None:
    """Replace only the ``load_id`` partitions present in ``rows``."""
    (rows.repartition("load_id", F.floor(F.col("line_no") / LINES_PER_TASK)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path))


def load_landing(lines: DataFrame, target: str) -> DataFrame:
    """Load routed files into typed tables below ``target``; a file already loaded is skipped.

    Writes ``target/<kind>`` (customer, transaction, point, seed) and
    ``target/quarantine`` partitioned by ``load_id``, then records the files in
    ``target/manifest``.  Each file has its own load id, so a file whose load
    stopped before it was recorded replaces only its own rows when it is loaded
    again, whatever other files come with it.  Returns the per-file report of
    every file loaded so far: kind, lines, loaded and rejected lines.
    """
    spark = lines.sparkSession
    manifest_path = f"{target}/manifest"
    manifest, fresh = read_if_written(spark, manifest_path), lines
    if manifest is not None:
        done = manifest.select("path").distinct().withColumn("_loaded", F.lit(True))
        fresh = lookup(lines, done, "path", "left").where(F.col("_loaded").isNull()).drop("_loaded")
    staged_path = f"{target}/_staging/{uuid.uuid4().hex}"
    landing.parse_routed(fresh).withColumn("ok", F.col("reason").isNull()).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path).withColumn("load_id", F.xxhash64("path"))
    for kind, cols in TYPED_TABLES.items():
        rows = staged.where((F.col("kind") == kind) & F.col("ok")).select(
            "path", "line_no", *[F.col(src).alias(dst) for src, dst in cols], "load_id"
        )
        _overwrite_partition(rows, f"{target}/{kind}")
    bad = staged.where(~F.col("ok")).select("path", "line_no", "kind", "line", "reason", "load_id")
    _overwrite_partition(bad, f"{target}/quarantine")
    report = staged.groupBy("path", "kind").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("ok"), 1)).alias("loaded")
    ).select("path", "kind", "lines", "loaded", (F.col("lines") - F.col("loaded")).alias("rejected"))
    report.write.mode("append").parquet(manifest_path)
    return spark.read.parquet(manifest_path).select("path", "kind", "lines", "loaded", "rejected")


def run_landing_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return load_landing(read_raw_lines(spark, data_dir), folder or work_dir(spark, "landing"))


# ---------------------------------------------------------------- DuckDB statements over raw_lines

_I, _A = landing.sql_is_integer, landing.sql_is_amount

COUNTRY_RANGE_REPORT_SQL = f"""
SELECT CAST(f0 AS BIGINT) AS cust_id, 1 AS one FROM ({landing.sql_fields('Customers', 4)})
WHERE {_I('f0')} AND {_I('f3')} AND CAST(f3 AS INTEGER) BETWEEN 2 AND 6"""

CUSTOMER_TOTALS_REPORT_SQL = f"""
SELECT CAST(f1 AS BIGINT) AS cust_id, count(*) AS num_txns, sum(CAST(f2 AS DECIMAL(18,2))) AS total_sum
FROM ({landing.sql_fields('Transactions', 3)}) WHERE {_I('f1')} AND {_A('f2')} GROUP BY CAST(f1 AS BIGINT)"""

_TXN_LINES = landing.sql_fields("Transactions", 4, "AND NOT contains(path, 'Customers')")

CUSTOMER_SUMMARY_REPORT_SQL = f"""
WITH c AS (SELECT path, line_no, CAST(f0 AS BIGINT) AS cust_id, p[2] AS name, CAST(f4 AS DECIMAL(18,2)) AS salary
           FROM ({landing.sql_fields('Customers', 5)}) WHERE {_I('f0')} AND {_A('f4')}),
first_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY path, line_no) AS rn FROM c)
              WHERE rn = 1),
t AS (SELECT CAST(f1 AS BIGINT) AS cust_id, CAST(f2 AS DECIMAL(18,2)) AS total, CAST(f3 AS INTEGER) AS num_items
      FROM ({_TXN_LINES}) WHERE {_I('f1')} AND {_A('f2')} AND {_I('f3')}),
stats AS (SELECT cust_id, count(*) AS n, sum(total) AS s, min(num_items) AS m FROM t GROUP BY cust_id)
SELECT f.cust_id, f.name, f.salary, coalesce(n, 0) AS num_txns, coalesce(s, 0) AS total_sum, m AS min_items
FROM first_row f LEFT JOIN stats USING (cust_id)"""

COUNTRY_SUMMARY_REPORT_SQL = f"""
WITH c AS (SELECT path, line_no, CAST(f0 AS BIGINT) AS cust_id, CAST(f3 AS INTEGER) AS country_code
           FROM ({landing.sql_fields('Customers', 4)}) WHERE {_I('f0')} AND {_I('f3')}),
last_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY path DESC, line_no DESC) AS rn
             FROM c) WHERE rn = 1),
t AS (SELECT CAST(f1 AS BIGINT) AS cust_id, CAST(f2 AS DECIMAL(18,2)) AS total
      FROM ({_TXN_LINES}) WHERE {_I('f1')} AND {_A('f2')})
SELECT l.country_code, count(DISTINCT t.cust_id) AS num_customers, min(t.total) AS min_total, max(t.total) AS max_total
FROM t JOIN last_row l USING (cust_id) GROUP BY l.country_code"""

_TRIMMED = ", ".join(f"regexp_replace(p[{i + 1}], '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS f{i}" for i in range(5))
_ALL_NUMBERS = (r"list_bool_and(list_transform(list_transform(string_split(line, ','), "
                r"lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), "
                r"lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') "
                r"AND isfinite(TRY_CAST(x AS DOUBLE))))")

LANDING_LOAD_SQL = f"""
WITH r AS (SELECT *, CASE WHEN contains(path, 'Customers') THEN 'customer'
                          WHEN contains(path, 'Transactions') THEN 'transaction'
                          WHEN contains(path, 'Points') THEN 'point'
                          WHEN contains(path, 'Seeds') THEN 'seed' END AS kind,
                string_split(line, ',') AS p FROM raw_lines),
t AS (SELECT *, {_TRIMMED} FROM r WHERE kind IS NOT NULL),
c AS (SELECT path, kind, count(*) AS lines,
             count(*) FILTER (WHERE CASE kind
               WHEN 'customer' THEN coalesce({_I('f0')} AND {_I('f2')} AND {_I('f3')} AND {_A('f4')}, false)
               WHEN 'transaction' THEN coalesce({_I('f0')} AND {_I('f1')} AND {_I('f3')} AND {_A('f2')}, false)
               ELSE coalesce({_ALL_NUMBERS}, false) END) AS loaded
      FROM t GROUP BY path, kind)
SELECT path, kind, lines, loaded, lines - loaded AS rejected FROM c"""
