"""Tables that are updated month by month."""

import datetime as dt
import os
import tempfile

from slotwise.sources.monthly import MonthlyTable


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_changed_months_are_rewritten(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="monthly-"), "table")

    def version(*some):
        return spark.createDataFrame([(i, m and dt.datetime(2024, m, 5), v) for i, m, v in some],
                                     "id string, created_at timestamp_ntz, v string")

    first = version(("a", 1, "x"), ("b", 1, None), ("c", 2, "x"), ("d", 3, "x"), ("e", None, "x"), ("f", 4, "x"))
    table = MonthlyTable(spark, folder, first.schema)
    assert {r.change for r in table.refresh(first).collect()} == {"inserted"} and rows(table.read()) == rows(first)
    second = version(("a", 1, "x"), ("b", 1, "y"), ("c", 2, "x"), ("e", None, "z"), ("f", 5, "x"), ("g", 1, None))
    got = {r.id: (r.month and r.month.month, r.change, r.changed_columns) for r in table.refresh(second).collect()}
    assert got == {"b": (1, "updated", ["v"]), "d": (3, "deleted", None), "e": (None, "updated", ["v"]),
                   "f": (5, "updated", ["created_at"]), "g": (1, "inserted", None)}
    assert rows(table.read()) == rows(second)
    want = (2, {"2024-01": 2, "2024-02": 1, "2024-03": None, "2024-04": None, "2024-05": 2, "undated": 2})
    assert table.places() == want
    assert table.refresh(second).count() == 0 and table.places() == want
    assert table.refresh(second.limit(0)).count() == 6 and table.read().count() == 0
