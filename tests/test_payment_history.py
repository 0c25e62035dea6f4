"""Recent payments of a payer and hourly totals, against answers worked out payment by payment."""

import datetime as dt
import json

import pytest

from helpers import  rows
from ledgerflow.operators.trailing import trailing_sums
from ledgerflow.streaming import totals


def test_trailing_sums_at_every_border(spark):
    events = [(i, k, at) for i, (k, at) in enumerate((k, at) for k in "ab" for at in [-13, -12, -1, 0, 0, 1, 3, 4, 11, 12, 12, 13, 16, 24, 25, 60])]
    df = spark.createDataFrame(events, "id long, k string, at long")
    got = {}
    for r in trailing_sums(df, ["k"], ["id"], "at", "id", 12, 3).collect():
        got[r.id] = got.get(r.id, 0) + (r.value or 0)
    assert got == {i: sum(j for j, k2, at2 in events if k2 == k and at - 12 <= at2 < at) for i, k, at in events}
