"""Drop-line parsing agrees with the CSV feed reader; validation gives the right reasons.

The lines below are made up for the test, including malformed ones.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from tillroll.operators.quality import quarantine_sales, read_checked_sales
from tillroll.sources.csv_feeds import SALES_SCHEMA, csv_scan
from tillroll.sources.drops import parse_lines, quarantined_lines, split_drops, well_formed_sales
from tillroll.sources.tables import read_star

HEADER = "saleId,netSales,salesUnits,storeId,dateId,productId"
LINES = [
    ("90000000001,35.95,1,10003,6910,000100071", None),
    ('90000000002,649.75,5,1002,6978,"000000042"', None),
    ("90000000003,32.36,oops,10000,7271,000100176", "bad_value"),
    ("90000000004,-143.9, -2,10001,7271,000100196", "bad_value"),
    ("90000000005,n/a,1,10011,7265,000100210", "bad_value"),
    ("90000000006,NaN,2,10011,7265,000100210", None),
    ("90000000007,,2,10011,7265,000100210", None),
    ("90000000008,12.5,2.0,10011,7265,000100210", "bad_value"),
    ("90000000009,12.5,2,10011,72-65,000100210", "bad_value"),
    ("90000000010,12.5,2,10011,7265", "field_count"),
    ("90000000011,12.5,2,10011,7265,000100210,extra", "field_count"),
    ("90000000012,303.5080883081711,-1,10009,7185, 0001 ", None),
    ('90000000013,1.0,1,1,7185,"a,b"', None),
    ("", "empty"),
    ("99999999999999999999,1.0,1,1,7185,x", "bad_value"),
]


def _drops(spark):
    arrived = dt.datetime(2020, 12, 1, 8, 30, 0)
    rows = [("incoming/f1.csv", 1, arrived, HEADER)]
    rows += [("incoming/f1.csv", i + 2, arrived, line) for i, (line, _) in enumerate(LINES)]
    schema = "file_name string, line_no int, arrived_at timestamp_ntz, line string"
    return spark.createDataFrame(rows, schema)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_parse_agrees_with_csv_reader(spark, scratch):
    path = os.path.join(scratch, "f1.csv")
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER] + [line for line, _ in LINES]) + "\n")
    read = [tuple(r) for r in csv_scan(spark, path, SALES_SCHEMA).collect()]
    drops = _drops(spark)
    parsed = parse_lines(drops.where("line_no != 1 AND line != ''")).orderBy("line_no").collect()
    got = [tuple(r[3:]) for r in parsed]
    assert len(read) == len(got) == len(LINES) - 1
    for x, y in zip(read, got):
        assert all(_same(a, b) for a, b in zip(x, y)), (x, y)


def test_quarantine_reasons(spark):
    drops = _drops(spark)
    bad = {r["line_no"]: r["reason"] for r in quarantined_lines(drops).collect()}
    expected = {i + 2: reason for i, (_, reason) in enumerate(LINES) if reason not in (None, "empty")}
    assert bad == expected
    good = {r["line_no"] for r in well_formed_sales(drops).collect()}
    assert good == {i + 2 for i, (_, reason) in enumerate(LINES) if reason is None}


def test_loaded_lines_and_quarantine_hold_every_data_line(spark, scratch):
    drops = _drops(spark)
    bad = split_drops(drops, f"{scratch}/sales", f"{scratch}/bad")
    loaded = spark.read.parquet(f"{scratch}/sales")
    assert {r["line_no"] for r in loaded.collect()} == {i + 2 for i, (_, reason) in enumerate(LINES) if reason is None}
    assert loaded.count() + bad.count() == len([line for line, _ in LINES if line])


def test_clean_and_rejected_sales_equal_the_input(spark, data_dir, scratch):
    t = read_star(spark, f"{data_dir}/odd")
    rejected = quarantine_sales(t, f"{scratch}/sales")
    clean = read_checked_sales(spark, f"{scratch}/sales", "clean")
    assert rejected.where("reason is null").isEmpty() and not clean.isEmpty() and not rejected.isEmpty()
    both = clean.unionByName(rejected.drop("reason"))
    assert both.exceptAll(t.sales.select(*both.columns)).isEmpty() and both.count() == t.sales.count()
