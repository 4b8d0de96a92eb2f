"""The landing folder: comma-separated text files routed by their path.

Lines are rows ``(path, line_no, line)``.  :func:`read_landing` produces them
from text files; the parsers turn them into typed rows and set aside the lines
that do not fit, with a reason, so one bad line never fails a load.

Layouts (fields by position, no header, no quoting, extra fields ignored):

* customers: ``cust_id, name, age, country_code, salary``
* transactions: ``txn_id, cust_id, total, num_items``
* points and centers: any number of coordinates
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.functions.text import field, parse_amount, parse_integer, parse_vector, split_fields, trim_space
from ledgerkit.operators.lookup import fits_broadcast
from ledgerkit.session import stored

# Path markers that route a file, checked in this order.
CUSTOMER_MARK = "Customers"
TRANSACTION_MARK = "Transactions"
POINT_MARK = "Points"
SEED_MARK = "Seeds"

ROUTES = [(CUSTOMER_MARK, "customer"), (TRANSACTION_MARK, "transaction"), (POINT_MARK, "point"), (SEED_MARK, "seed")]

# (column, field position, kind) per layout; kinds: 'bigint', 'int', 'amount', 'text'.
CUSTOMER_LAYOUT = [("cust_id", 0, "bigint"), ("name", 1, "text"), ("age", 2, "int"),
                   ("country_code", 3, "int"), ("salary", 4, "amount")]
TRANSACTION_LAYOUT = [("txn_id", 0, "bigint"), ("cust_id", 1, "bigint"), ("total", 2, "amount"),
                      ("num_items", 3, "int")]
# Columns without which a line is set aside, unless a report asks for fewer.
CUSTOMER_REQUIRED = ("cust_id", "age", "country_code", "salary")
TRANSACTION_REQUIRED = ("txn_id", "cust_id", "total", "num_items")


# ---------------------------------------------------------------- reading text files

BLOCK_TABLE_BYTES = 256 * 1024 * 1024


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files below ``path`` as ``(path, line_no, line)``.

    Line numbers are exact and 1-based without sorting the data: Spark reads each
    file block in order, so a line's position inside its block follows from the
    row id, and the lines of earlier blocks of the same file come from a small
    per-block count table.

    The text is read once, into a table below the session's checkpoint folder.  How Spark
    cuts files into blocks can change while a cluster grows or shrinks, so numbers
    taken from one reading would not fit the lines of another.
    """
    raw = stored(
        spark.read.option("recursiveFileLookup", "true").text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        ),
        "landing_lines",
    )
    blocks = raw.groupBy("path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "landing_blocks")
    # One row per file block (about a million for 100 TB in 128 MB blocks): broadcast it
    # after measuring it, so the lines themselves are never shuffled.
    if fits_broadcast(blocks, BLOCK_TABLE_BYTES):
        blocks = F.broadcast(blocks)
    return raw.join(blocks, ["path", "_block"]).select(
        "path", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line"
    )


def read_customer_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed customer rows of the customer text files below ``path``."""
    return scan_customers(read_landing(spark, path))


def read_transaction_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed transaction rows of the transaction text files below ``path``."""
    return scan_transactions(read_landing(spark, path))


def read_routed_files(spark: SparkSession, path: str) -> DataFrame:
    """Customer and transaction lines of one folder, tagged by their file path."""
    return scan_routed(read_landing(spark, path))


def read_point_files(spark: SparkSession, path: str) -> DataFrame:
    """Point vectors of the point text files below ``path``."""
    return scan_points(read_landing(spark, path))


def read_center_file(spark: SparkSession, path: str) -> DataFrame:
    """Centers of a center (seed) file: the n-th non-blank line is cluster n."""
    return scan_centers(read_landing(spark, path), mark="")


# ---------------------------------------------------------------- routing


def route_kind(path: str | F.Column = "path", routes: Sequence[tuple[str, str]] = ROUTES) -> F.Column:
    """The kind of a file by the first marker its whole path contains (case-sensitive), else null."""
    p = F.col(path) if isinstance(path, str) else path
    expr = None
    for mark, kind in routes:
        expr = F.when(p.contains(mark), F.lit(kind)) if expr is None else expr.when(p.contains(mark), F.lit(kind))
    return expr


def lines_of(lines: DataFrame, mark: str) -> DataFrame:
    """Lines whose path contains ``mark``."""
    return lines.where(F.col("path").contains(mark))


def scan_routed(lines: DataFrame) -> DataFrame:
    """Customer and transaction lines of one folder, tagged with their source; others dropped."""
    routes = [(CUSTOMER_MARK, "customer"), (TRANSACTION_MARK, "transaction")]
    return (
        lines.select("path", "line_no", route_kind("path", routes).alias("source"), "line")
        .where(F.col("source").isNotNull())
    )


# ---------------------------------------------------------------- layouts


def _typed(fields: F.Column, pos: int, kind: str) -> F.Column:
    raw = field(fields, pos)
    if kind == "text":
        return raw
    if kind == "amount":
        return parse_amount(raw)
    return parse_integer(raw, kind)


def _first_failure(layout: Sequence[tuple[str, int, str]], required: Sequence[str], prefix: str = "") -> F.Column:
    """Why a line with fields ``_f`` is unusable: the first required column that is missing or not typed."""
    positions = {name: pos for name, pos, _ in layout}
    kinds = {name: kind for name, _, kind in layout}
    reason = F.lit(None).cast("string")
    for name in required:
        what = "an integer" if kinds[name] in ("int", "bigint") else "an amount" if kinds[name] == "amount" else "present"
        check = F.when(F.size("_f") <= positions[name], F.lit(f"too few fields for {name}")).when(
            F.col(prefix + name).isNull(), F.lit(f"{name} is not {what}")
        )
        reason = F.coalesce(reason, check)
    return reason


def parse_layout(lines: DataFrame, layout: Sequence[tuple[str, int, str]], required: Sequence[str]) -> DataFrame:
    """Split each line and type its fields; ``reason`` names the first required field that fails.

    Returns ``path, line_no, line, <layout columns>, reason``; ``reason`` is null
    for a usable line.  Text fields are kept verbatim; others are trimmed of
    spaces, tabs and carriage returns before they are checked.
    """
    fields = split_fields("line")
    cols = [_typed(F.col("_f"), pos, kind).alias(name) for name, pos, kind in layout]
    parsed = lines.select("path", "line_no", "line", fields.alias("_f")).select("path", "line_no", "line", "_f", *cols)
    return parsed.withColumn("reason", _first_failure(layout, required)).drop("_f")


def parse_customers(lines: DataFrame, required: Sequence[str] = CUSTOMER_REQUIRED) -> DataFrame:
    return parse_layout(lines, CUSTOMER_LAYOUT, required)


def parse_transactions(lines: DataFrame, required: Sequence[str] = TRANSACTION_REQUIRED) -> DataFrame:
    return parse_layout(lines, TRANSACTION_LAYOUT, required)


def parse_points(lines: DataFrame, dim: int | None = None) -> DataFrame:
    """Each line as a vector of finite numbers; with ``dim``, only vectors of that length are usable."""
    vec = parse_vector("line")
    reason = F.when(vec.isNull(), F.lit("not a list of finite numbers"))
    if dim is not None:
        reason = reason.when(F.size(vec) != dim, F.lit(f"not {dim} coordinates"))
    return lines.select("path", "line_no", "line", vec.alias("features"), reason.alias("reason"))


def usable(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The typed rows of the usable lines."""
    return parsed.where(F.col("reason").isNull()).select("path", "line_no", *columns)


def quarantine(parsed: DataFrame, source: str | None = None) -> DataFrame:
    """The unusable lines with their path, line number, text and reason."""
    out = parsed.where(F.col("reason").isNotNull())
    cols = ["path", "line_no"]
    if source is not None:
        cols.append(F.lit(source).alias("source"))
    return out.select(*cols, "line", "reason")


def scan_customers(lines: DataFrame) -> DataFrame:
    """Typed customer rows of the customer files; lines that do not fit give no row."""
    parsed = parse_customers(lines_of(lines, CUSTOMER_MARK))
    return usable(parsed, [name for name, _, _ in CUSTOMER_LAYOUT])


def scan_transactions(lines: DataFrame) -> DataFrame:
    """Typed transaction rows of the transaction files ('12,50' reads as total 12, items 50)."""
    parsed = parse_transactions(lines_of(lines, TRANSACTION_MARK))
    return usable(parsed, [name for name, _, _ in TRANSACTION_LAYOUT])


def scan_points(lines: DataFrame) -> DataFrame:
    """Vectors of the point files: one or more finite numbers per line."""
    return usable(parse_points(lines_of(lines, POINT_MARK)), ["features"])


def parse_routed(lines: DataFrame, routes: Sequence[tuple[str, str]] = ROUTES) -> DataFrame:
    """Every line of a routed file, parsed by its file's layout in one scan; other files are dropped.

    Returns ``path, line_no, line, kind, reason`` and one struct of typed columns per layout
    (``customer``, ``transaction``, ``vector``), null for lines of another kind.
    """
    routed = lines.select("path", "line_no", "line", route_kind("path", routes).alias("kind")).where("kind is not null")
    is_vector = F.col("kind").isin("point", "seed")
    fields = F.when(~is_vector, split_fields("line"))
    parsed = routed.withColumn("_f", fields).withColumn("_v", F.when(is_vector, parse_vector("line")))
    structs, reasons = [], F.when(is_vector & F.col("_v").isNull(), F.lit("not a list of finite numbers"))
    for kind, layout in [("customer", CUSTOMER_LAYOUT), ("transaction", TRANSACTION_LAYOUT)]:
        typed = F.struct(*[_typed(F.col("_f"), pos, how).alias(name) for name, pos, how in layout])
        structs.append(F.when(F.col("kind") == kind, typed).alias(kind))
    structs.append(F.when(is_vector, F.struct(F.col("_v").alias("features"))).alias("vector"))
    parsed = parsed.select("path", "line_no", "line", "kind", "_f", "_v", *structs)
    for kind, layout, required in [("customer", CUSTOMER_LAYOUT, CUSTOMER_REQUIRED),
                                   ("transaction", TRANSACTION_LAYOUT, TRANSACTION_REQUIRED)]:
        reasons = reasons.when(F.col("kind") == kind, _first_failure(layout, required, f"{kind}."))
    return parsed.withColumn("reason", reasons).drop("_f", "_v")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every customer, transaction and point line that its file's layout cannot parse."""
    parsed = parse_routed(lines, ROUTES[:3]).where(F.col("reason").isNotNull())
    return parsed.select("path", "line_no", F.col("kind").alias("source"), "line", "reason")


# ---------------------------------------------------------------- center files


def scan_centers(lines: DataFrame, mark: str = SEED_MARK) -> DataFrame:
    """Centers of a center file: the n-th non-blank line (by line number) is cluster n.

    Each line, trimmed of white space (a leading tab included), must be a list of
    finite numbers, and all lines must have the same length; otherwise the job
    fails.  A center file holds one line per cluster.
    """
    kept = lines_of(lines, mark).where(trim_space(F.col("line")) != "")
    vec = parse_vector(trim_space(F.col("line")))
    in_file = Window.partitionBy("path")
    numbered = kept.select(
        "path", "line_no", "line", vec.alias("center"),
        F.row_number().over(in_file.orderBy("line_no")).cast("int").alias("cluster_id"),
    )
    sized = numbered.withColumn("_lo", F.min(F.size("center")).over(in_file)).withColumn(
        "_hi", F.max(F.size("center")).over(in_file)
    )
    check = (
        F.when(F.col("center").isNull(), F.raise_error(F.concat(F.lit("center line is not numeric: "), F.col("line"))))
        .when(F.col("_lo") != F.col("_hi"), F.raise_error(F.lit("center lines differ in length")))
        .otherwise(F.lit(True))
    )
    return sized.where(check).select("cluster_id", "center")


# ---------------------------------------------------------------- raw keys


def customer_totals_raw_keys(lines: DataFrame) -> DataFrame:
    """Transaction count and total per customer key exactly as written (untrimmed text).

    A line counts when it has at least three fields and field 2 is an amount.
    """
    fields = split_fields("line")
    total = parse_amount(field(fields, 2))
    return (
        lines_of(lines, TRANSACTION_MARK)
        .select(field(fields, 1).alias("cust_key"), total.alias("total"), F.size(fields).alias("_n"))
        .where((F.col("_n") >= 3) & F.col("total").isNotNull())
        .groupBy("cust_key")
        .agg(F.count(F.lit(1)).alias("num_txns"), F.sum("total").alias("total_sum"))
    )


# ---------------------------------------------------------------- DuckDB statements over raw_lines

_TRIM = r"regexp_replace({x}, '^[ \t\r]+|[ \t\r]+$', '', 'g')"
_INT = r"regexp_full_match({x}, '-?[0-9]+')"
_AMOUNT = r"regexp_full_match({x}, '-?[0-9]+(\.[0-9]{{1,2}})?')"


def sql_fields(mark: str, n: int, extra: str = "") -> str:
    """DuckDB: lines of paths containing ``mark`` with fields f0..f{n-1} trimmed (p holds all fields)."""
    trimmed = ", ".join(_TRIM.format(x=f"p[{i + 1}]") + f" AS f{i}" for i in range(n))
    return (f"SELECT path, line_no, line, p, {trimmed} FROM "
            f"(SELECT *, string_split(line, ',') AS p FROM raw_lines WHERE contains(path, '{mark}') {extra})")


def sql_is_integer(x: str) -> str:
    return _INT.format(x=x)


def sql_is_amount(x: str) -> str:
    return _AMOUNT.format(x=x)


SCAN_CUSTOMERS_SQL = f"""
SELECT path, line_no, CAST(f0 AS BIGINT) AS cust_id, p[2] AS name, CAST(f2 AS INTEGER) AS age,
       CAST(f3 AS INTEGER) AS country_code, CAST(f4 AS DECIMAL(18,2)) AS salary
FROM ({sql_fields('Customers', 5)})
WHERE {_INT.format(x='f0')} AND {_INT.format(x='f2')} AND {_INT.format(x='f3')} AND {_AMOUNT.format(x='f4')}"""

SCAN_TRANSACTIONS_SQL = f"""
SELECT path, line_no, CAST(f0 AS BIGINT) AS txn_id, CAST(f1 AS BIGINT) AS cust_id,
       CAST(f2 AS DECIMAL(18,2)) AS total, CAST(f3 AS INTEGER) AS num_items
FROM ({sql_fields('Transactions', 4)})
WHERE {_INT.format(x='f0')} AND {_INT.format(x='f1')} AND {_AMOUNT.format(x='f2')} AND {_INT.format(x='f3')}"""

SCAN_ROUTED_SQL = """
SELECT path, line_no,
       CASE WHEN contains(path, 'Customers') THEN 'customer' ELSE 'transaction' END AS source, line
FROM raw_lines WHERE contains(path, 'Customers') OR contains(path, 'Transactions')"""

_VECTOR = r"""(SELECT path, line_no, line,
        list_transform(string_split({text}, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS parts
      FROM raw_lines WHERE contains(path, '{mark}') {extra})"""
_VECTOR_OK = r"""list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                                  AND isfinite(TRY_CAST(x AS DOUBLE))))"""

SCAN_POINTS_SQL = f"""
SELECT path, line_no, list_transform(parts, lambda x: CAST(x AS DOUBLE)) AS features
FROM {_VECTOR.format(text='line', mark='Points', extra='')} WHERE {_VECTOR_OK}"""

SCAN_CENTERS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY path, line_no) AS INTEGER) AS cluster_id,
       list_transform(parts, lambda x: CAST(x AS DOUBLE)) AS center
FROM """ + _VECTOR.format(
    text=r"regexp_replace(line, '^\s+|\s+$', '', 'g')", mark="Seeds",
    extra=r"AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''",
)

CUSTOMER_TOTALS_RAW_KEYS_SQL = f"""
SELECT p[2] AS cust_key, count(*) AS num_txns, sum(CAST(f2 AS DECIMAL(18,2))) AS total_sum
FROM ({sql_fields('Transactions', 3)})
WHERE len(p) >= 3 AND {_AMOUNT.format(x='f2')} GROUP BY p[2]"""
