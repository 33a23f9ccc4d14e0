"""Returned units and the sales they undo, on small made-up sales."""

from __future__ import annotations

from tillroll.operators.returned_units import return_matching
from tillroll.sources.tables import SALES, SCHEMAS


def test_latest_unreturned_sale_is_undone_first(spark):
    rows = [
        # Sale id, net sales, units, store, day, product.
        (1, 30.0, 3, 1, 10, "a"),
        (2, 20.0, 2, 1, 11, "a"),
        (2, 20.0, 2, 1, 11, "a"),  # a repeat
        (3, -40.0, -4, 1, 12, "a"),
        (4, None, -3, 1, 13, "a"),
        (5, 10.0, 1, 1, 14, "a"),  # too late for the returns before it
        (6, -5.0, -1, 1, 9, "b"),
        (7, 5.0, 1, 2, 9, "b"),  # another store
        (8, -8.0, -1, 2, 9, "b"),
        (9, -8.0, None, 2, 9, "b"),
        (10, -8.0, -1, None, 9, "b"),
    ]
    found = return_matching(spark.createDataFrame(rows, SCHEMAS[SALES])).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [
            (1, "a", 12, 11, 2, 20.0),
            (1, "a", 12, 10, 2, 20.0),
            (1, "a", 13, 10, 1, 0.0),
            (1, "a", 13, None, 2, 0.0),
            (1, "b", 9, None, 1, 5.0),
            (2, "b", 9, 9, 1, 8.0),
        ],
        key=str,
    )
