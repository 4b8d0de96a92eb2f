"""The line parsers agree with a plain-Python statement of the layout rules on random lines."""

import math
import random
import re
from decimal import Decimal

from ledgerkit.schemas import RAW_LINES
from ledgerkit.sources import landing

INT = re.compile(r"-?[0-9]+")
AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def trim(x):
    return re.sub(r"^[ \t\r]+|[ \t\r]+$", "", x)


def as_int(x, bits):
    t = trim(x)
    if not INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def as_amount(x):
    t = trim(x)
    return Decimal(t).quantize(Decimal("0.01")) if AMOUNT.fullmatch(t) else None


def customer(line):
    f = line.split(",")
    if len(f) < 5:
        return None
    row = (as_int(f[0], 64), f[1], as_int(f[2], 32), as_int(f[3], 32), as_amount(f[4]))
    return None if None in (row[0], row[2], row[3], row[4]) else row


def transaction(line):
    f = line.split(",")
    if len(f) < 4:
        return None
    row = (as_int(f[0], 64), as_int(f[1], 64), as_amount(f[2]), as_int(f[3], 32))
    return None if None in row else row


def vector(line):
    parts = [p.strip(" \t\n\r\x0b\x0c") for p in line.split(",")]
    if not all(NUMBER.fullmatch(p) for p in parts):
        return None
    values = [float(p) for p in parts]
    return values if all(math.isfinite(v) for v in values) else None


def random_field(rng):
    kind = rng.random()
    if kind < 0.45:
        core = str(rng.randint(0, 10 ** rng.randint(1, 12)))
        if rng.random() < 0.2:
            core = "-" + core
        if rng.random() < 0.3:
            core += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 3)))
    elif kind < 0.6:
        core = rng.choice(["", "n/a", "N/A", "NaN", "1e3", "2.5E-1", "+4", "0007", "abc", "1,5", '"x'])
    else:
        core = "".join(rng.choice("ab Z-.09é") for _ in range(rng.randint(0, 6)))
    pad = lambda: rng.choice(["", "", " ", "\t", "  "])
    return pad() + core + pad() + (rng.choice(["", "\r"]) if rng.random() < 0.1 else "")


def test_parsers_match_the_rules(spark):
    rng = random.Random(20260101)
    lines = [",".join(random_field(rng) for _ in range(rng.randint(1, 7))) for _ in range(3000)]
    for mark, parse, scan, cols in [
        ("Customers", customer, landing.scan_customers, ["cust_id", "name", "age", "country_code", "salary"]),
        ("Transactions", transaction, landing.scan_transactions, ["txn_id", "cust_id", "total", "num_items"]),
        ("Points", vector, landing.scan_points, ["features"]),
    ]:
        path = f"/landing/{mark}/random.txt"
        df = spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(lines)], RAW_LINES)
        got = {r.line_no: tuple(r[c] for c in cols) for r in scan(df).collect()}
        expected = {}
        for i, t in enumerate(lines):
            row = parse(t)
            if row is not None:
                expected[i + 1] = (row,) if mark == "Points" else row
        assert got == expected, mark
        assert len(expected) > 10
