"""The weekly report's rules on a small hand-made set of feeds and its variants.

The feeds are made up for the test. They hold two products that differ only
by leading zeros, a NULL gender, two stores sharing a channel, a return, NaN,
empty and unparsable measures, and sales that must drop (other year, unknown
store, unknown product, NULL key, unknown day).
"""

from __future__ import annotations

import math
import os

import pytest

from tillroll.operators.report import weekly_sales
from tillroll.plans.weekly_job import run_weekly_job
from tillroll.sources.csv_feeds import read_feeds

CALENDAR = """datekey,datecalendarday,datecalendaryear,weeknumberofseason
100,1,2018,1
106,7,2018,1
107,8,2018,2
464,31,2018,27
465,1,2019,1
"""

PRODUCTS = """productid,division,gender,category
007,APPAREL,KIDS,GOLF
7,APPAREL,KIDS,GOLF
B2,FOOTWEAR,,RUNNING
"""

STORES = """storeid,channel,country
1,Digital,NL
2,Digital,DE
3,Retail,NL
"""

SALES = """saleId,netSales,salesUnits,storeId,dateId,productId
1,10.5,1,1,100,007
2,4.5,2,1,100,007
3,20.0,3,2,106,7
4,100.0,4,1,464,007
5,-5.0,-1,3,107,7
6,8.0,1,1,107,B2
7,NaN,2,1,107,B2
8,,oops,1,107,B2
9,999.0,9,1,465,007
10,999.0,9,4,100,007
11,999.0,9,1,100,ZZ
12,999.0,9,1,,007
13,999.0,9,1,101,007
"""

EXPECTED_V0 = {
    ("APPAREL", "KIDS", "GOLF", "Digital", 2018, 1): (135.0, 10),
    ("APPAREL", "KIDS", "GOLF", "Digital", 2018, 2): (0.0, 0),
    ("APPAREL", "KIDS", "GOLF", "Retail", 2018, 1): (0.0, 0),
    ("APPAREL", "KIDS", "GOLF", "Retail", 2018, 2): (-5.0, -1),
    ("FOOTWEAR", None, "RUNNING", "Digital", 2018, 1): (0.0, 0),
    ("FOOTWEAR", None, "RUNNING", "Digital", 2018, 2): (8.0, 3),
    ("FOOTWEAR", None, "RUNNING", "Retail", 2018, 1): (0.0, 0),
    ("FOOTWEAR", None, "RUNNING", "Retail", 2018, 2): (0.0, 0),
}


def _write(folder: str, calendar=CALENDAR, products=PRODUCTS, stores=STORES, sales=SALES):
    paths = []
    for name, text in [("calendar", calendar), ("product", products), ("store", stores), ("sales", sales)]:
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w") as fh:
            fh.write(text)
        paths.append(path)
    return paths


def _report(spark, folder, year=2018, week=None, **feeds):
    paths = _write(folder, **feeds)
    rows = weekly_sales(read_feeds(spark, *paths), year, week).collect()
    return {tuple(r[:6]): (r[6], r[7]) for r in rows}


def _summary(rows):
    weeks = sorted({k[5] for k in rows})
    net = sum(v[0] for v in rows.values())
    units = sum(v[1] for v in rows.values())
    return len(rows), weeks, net, units


def test_base_case_rows_exactly(spark, scratch):
    assert _report(spark, scratch) == EXPECTED_V0


@pytest.mark.parametrize(
    "case, kwargs, feeds, expected",
    [
        ("V1 week 1 keeps both year ends", {"week": 1}, {}, (4, [1], 135.0, 10)),
        ("V2 a week no day has", {"week": 53}, {}, (0, [], 0, 0)),
        ("V3 anchor shifts later years", {"year": 2019}, {}, (4, [1], 999.0, 9)),
        ("V4 repeated store row multiplies", {}, {"stores": STORES + "1,Digital,NL\n"}, (8, [1, 2], 261.0, 22)),
        ("V5 NULL key makes week 0", {}, {"calendar": CALENDAR + ",9,2018,2\n"}, (12, [0, 1, 2], 138.0, 12)),
        ("V6 earlier key moves the anchor", {}, {"calendar": CALENDAR + "93,25,2017,26\n"}, (8, [2, 3], 138.0, 12)),
        ("V7 empty stores", {}, {"stores": "storeid,channel,country\n"}, (0, [], 0, 0)),
        ("V8 empty sales", {}, {"sales": SALES.splitlines()[0] + "\n"}, (8, [1, 2], 0.0, 0)),
        ("V9 week 0 is never kept", {"week": 0}, {"calendar": CALENDAR + ",9,2018,2\n"}, (0, [], 0, 0)),
        ("V10 empty calendar", {}, {"calendar": CALENDAR.splitlines()[0] + "\n"}, (0, [], 0, 0)),
    ],
)
def test_variants(spark, scratch, case, kwargs, feeds, expected):
    rows = _report(spark, scratch, **kwargs, **feeds)
    n, weeks, net, units = _summary(rows)
    assert (n, weeks, units) == (expected[0], expected[1], expected[3]), case
    assert math.isclose(net, expected[2], abs_tol=1e-9), case


def test_totals_are_never_null(spark, scratch):
    rows = _report(spark, scratch)
    assert all(v[0] is not None and v[1] is not None for v in rows.values())


def test_job_writes_once_and_reads_back(spark, scratch):
    paths = _write(scratch)
    out = os.path.join(scratch, "report")
    written = run_weekly_job(spark, *paths, out, 2018)
    got = {tuple(r[:6]): (r[6], r[7]) for r in written.collect()}
    assert got == EXPECTED_V0
    with pytest.raises(Exception):
        run_weekly_job(spark, *paths, out, 2018)


def test_missing_input_fails_before_output(spark, scratch):
    from pyspark.errors import AnalysisException

    paths = _write(scratch)
    out = os.path.join(scratch, "report")
    with pytest.raises(AnalysisException):
        run_weekly_job(spark, paths[0], paths[1], os.path.join(scratch, "missing.csv"), paths[3], out)
    assert not os.path.exists(out)
