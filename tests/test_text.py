"""Landing text: parsing rules, exact line numbers from files, report and center file round trips."""

import glob
import os
import random
from decimal import Decimal as D

import pytest

from comparing import canon
from ledgerkit.plans import text_jobs
from ledgerkit.schemas import RAW_LINES
from ledgerkit.sources import landing

CUST = "s3a://bucket/in/Customers/part-0.csv"
TXN = "s3a://bucket/in/Transactions/part-0.csv"
PTS = "s3a://bucket/in/Points/part-0.txt"
SEEDS = "s3a://bucket/in/Seeds/seeds.txt"


def lines_df(spark, path, texts):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], RAW_LINES)


def test_customer_lines(spark):
    # made-up extract lines with a header, padding, quotes, short rows and bad numbers
    df = lines_df(spark, CUST, [
        "cust_id,name,age,country_code,salary", " 07 ,\tAl  ,30,4,1.00\r", '5,"Al, Jr",30,4,1.00',
        "6,Bo,n/a,2,3.5", "8,Cy", "", "9,Di,40,3,12.345", "10,Ed,41,-1,-5.5,gold,extra",
    ])
    got = {r.line_no: (r.cust_id, r.name, r.age, r.country_code, r.salary) for r in landing.scan_customers(df).collect()}
    assert got == {2: (7, "\tAl  ", 30, 4, D("1.00")), 8: (10, "Ed", 41, -1, D("-5.50"))}
    bad = {r.line_no: r.reason for r in landing.bad_lines(df).collect()}
    assert set(bad) == {1, 3, 4, 5, 6, 7}


def test_transaction_lines_read_as_fields_fall(spark):
    df = lines_df(spark, TXN, ["1,7,12,50,1", "2, 7 ,N/A,2", "3,7,1e3,1", "4,07,10.5,2", "5,8,9.99", "6,9,,1"])
    got = {r.line_no: (r.cust_id, r.total, r.num_items) for r in landing.scan_transactions(df).collect()}
    assert got == {1: (7, D("12.00"), 50), 4: (7, D("10.50"), 2)}
    raw = {r.cust_key: (r.num_txns, r.total_sum) for r in landing.customer_totals_raw_keys(df).collect()}
    assert raw == {"7": (1, D("12.00")), "07": (1, D("10.50")), "8": (1, D("9.99"))}


def test_point_and_center_lines(spark):
    pts = lines_df(spark, PTS, ["1.5, 2", "3", "NaN,3.0", "", "a,b", "1e400,1", "-2.5e1, +4"])
    got = {r.line_no: r.features for r in landing.scan_points(pts).collect()}
    assert got == {1: [1.5, 2.0], 2: [3.0], 7: [-25.0, 4.0]}
    seeds = lines_df(spark, SEEDS, ["\t1.0, 2.0", "  ", "3.5, 4"])
    assert [(r.cluster_id, r.center) for r in landing.scan_centers(seeds).orderBy("cluster_id").collect()] == [
        (1, [1.0, 2.0]), (2, [3.5, 4.0])]
    broken = lines_df(spark, SEEDS, ["1.0, 2.0", "x, 1"])
    with pytest.raises(Exception):
        landing.scan_centers(broken).collect()


def test_routing_is_on_the_whole_path(spark):
    df = spark.createDataFrame([
        ("/in/Customers/Transactions.csv", 1, "x"), ("/in/Transactions/a.csv", 1, "y"), ("/in/notes.txt", 1, "z"),
        ("/in/customers/a.csv", 1, "w"),
    ], RAW_LINES)
    got = {r.path: r.source for r in landing.scan_routed(df).collect()}
    assert got == {"/in/Customers/Transactions.csv": "customer", "/in/Transactions/a.csv": "transaction"}


def test_read_landing_numbers_lines_exactly(spark, scratch):
    folder = os.path.join(scratch, "in", "Customers")
    os.makedirs(folder)
    texts = {f"f{k}.csv": [f"{k}{i:05d},name {i},1,2,3.00" for i in range(3000 + 500 * k)] for k in range(3)}
    for name, rows in texts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = landing.read_landing(spark, os.path.join(scratch, "in")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.path), {})[r.line_no] = r.line
    for name, rows in texts.items():
        assert by_file[name] == {i + 1: t for i, t in enumerate(rows)}


def test_landing_load_is_idempotent(spark, scratch):
    df = lines_df(spark, CUST, ["1,A,3,4,5.00", "bad"]).unionByName(lines_df(spark, TXN, ["1,1,2.00,3"])).unionByName(
        lines_df(spark, PTS, ["1,2", ""]))
    target = os.path.join(scratch, "tables")
    first = {r.path: (r.kind, r.lines, r.loaded, r.rejected) for r in text_jobs.load_landing(df, target).collect()}
    assert first == {CUST: ("customer", 2, 1, 1), TXN: ("transaction", 1, 1, 0), PTS: ("point", 2, 1, 1)}
    text_jobs.load_landing(df, target)
    assert spark.read.parquet(f"{target}/customer").count() == 1
    assert spark.read.parquet(f"{target}/quarantine").count() == 2
    assert spark.read.parquet(f"{target}/manifest").count() == 3


def test_landing_loads_keep_the_rows_of_earlier_ones(spark, scratch):
    target = os.path.join(scratch, "tables")
    files = {f"/in/Customers/c{k}.csv": [f"{k}{n},A,3,4,5.00" for n in range(k)] for k in (1, 2, 2 + 2, 3)}
    lines = None
    for path, rows in files.items():  # files with odd and even numbers of lines, one after another
        new = lines_df(spark, path, rows)
        lines = new if lines is None else lines.unionByName(new)
        report = text_jobs.load_landing(lines, target)
        assert report.columns == ["path", "kind", "lines", "loaded", "rejected"]
    again = text_jobs.load_landing(lines, target)
    assert canon(again.collect()) == canon(report.collect())
    assert spark.read.parquet(f"{target}/customer").count() == sum(map(len, files.values()))


def test_a_load_that_stopped_before_its_record_adds_nothing_twice(spark, scratch):
    target = os.path.join(scratch, "tables")
    first, second = lines_df(spark, CUST, ["1,A,3,4,5.00"]), lines_df(spark, "/in/Customers/later.csv", ["2,B,3,4,5.00"])
    text_jobs.load_landing(first, target)
    os.rename(f"{target}/manifest", f"{scratch}/lost")
    text_jobs.load_landing(first.unionByName(second), target)
    assert sorted(r.cust_id for r in spark.read.parquet(f"{target}/customer").collect()) == [1, 2]


def test_finished_kmeans_job_returns_its_result_again(spark, scratch):
    lines = lines_df(spark, PTS, ["1,2", "9,9", "8,9"]).unionByName(lines_df(spark, "/in/Seeds/seeds.txt", ["0, 0", "9, 9"]))
    first = text_jobs.kmeans_job(lines, f"{scratch}/job")
    assert canon(text_jobs.kmeans_job(lines, f"{scratch}/job").collect()) == canon(first.collect())


def test_text_file_readers(spark, scratch):
    root = os.path.join(scratch, "landing")
    for folder, name, body in [("Customers", "c.csv", "1,Ada,30,2,5.00\nbad\n2,Bo,31,6,6.00\n"),
                               ("Transactions", "t.csv", "1,1,2.50,3\n2,2,x,1\n"),
                               ("Points", "p.txt", "1.0, 2.0\n\n3,4\n"),
                               ("Seeds", "seeds.txt", "\t1.0, 2.0\n5.5, 6\n")]:
        os.makedirs(os.path.join(root, folder))
        with open(os.path.join(root, folder, name), "w") as fh:
            fh.write(body)
    cust = landing.read_customer_files(spark, os.path.join(root, "Customers"))
    assert sorted((r.line_no, r.cust_id) for r in cust.collect()) == [(1, 1), (3, 2)]
    txn = landing.read_transaction_files(spark, os.path.join(root, "Transactions"))
    assert [(r.line_no, r.total) for r in txn.collect()] == [(1, D("2.50"))]
    routed = landing.read_routed_files(spark, root)
    assert sorted(r.source for r in routed.collect()) == ["customer"] * 3 + ["transaction"] * 2
    pts = landing.read_point_files(spark, os.path.join(root, "Points"))
    assert sorted(r.features for r in pts.collect()) == [[1.0, 2.0], [3.0, 4.0]]
    seeds = landing.read_center_file(spark, os.path.join(root, "Seeds", "seeds.txt"))
    assert [(r.cluster_id, r.center) for r in seeds.orderBy("cluster_id").collect()] == [(1, [1.0, 2.0]), (2, [5.5, 6.0])]


def test_landing_text_is_read_once_and_large_files_are_written_by_several_tasks(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/in/Customers")
    with open(f"{scratch}/in/Customers/c.csv", "w") as file:
        file.writelines(f"{k},A,3,4,5.00\n" for k in range(1, 41))
    lines = landing.read_landing(spark, f"{scratch}/in")
    assert "Format: Text" not in lines._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.line_no, r.line.split(",")[0]) for r in lines.collect()) == [(k, str(k)) for k in range(1, 41)]
    monkeypatch.setattr(text_jobs, "LINES_PER_TASK", 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it joins tasks as small as these
    text_jobs.load_landing(lines, f"{scratch}/tables")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(spark.read.parquet(f"{scratch}/tables/customer").inputFiles()) > 1
    assert spark.read.parquet(f"{scratch}/tables/customer").count() == 40
