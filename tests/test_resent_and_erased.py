"""Events sent again, and customers erased for good."""

import datetime as dt

from helpers import rows, sorted_rows
from ledgerflow.operators.resent import resent_records, without_resent
from ledgerflow.plans import erasure, ingest
from ledgerflow.session import new_run_dir

LOG = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


def test_the_earliest_record_of_an_event_stays(spark):
    at = lambda s: dt.datetime(2026, 1, 1, 0, 0, s)
    event = lambda e: f'{{"event_id": "{e}"}}'.encode()
    log = [("t", 0, 1, event("a"), at(5)), ("t", 1, 9, event("a"), at(4)), ("t", 1, 8, event("a"), None),          # the earliest time
           ("t", 3, 1, event("b"), None), ("t", 2, 7, event("b"), None), ("t", 2, 6, event("b"), None),            # then partition and offset
           ("u", 0, 1, event("a"), at(9)), ("t", 0, 2, event("A"), at(9)),                                         # other topic, other name
           ("t", 0, 3, b'{"event_id": 7}', at(1)), ("t", 0, 4, b'{"event_id": 7}', at(1)), ("t", 0, 5, None, at(1))]  # no event_id
    df = spark.createDataFrame([(t, p, o, None, v, ts) for t, p, o, v, ts in log] * 2, LOG)
    resent = resent_records(df)
    assert rows(resent) == sorted_rows([("t", 0, 1, "a", 1, 9), ("t", 1, 8, "a", 1, 9), ("t", 3, 1, "b", 2, 6), ("t", 2, 7, "b", 2, 6)])
    kept = without_resent(df, resent).select("topic", "partition", "offset")
    assert rows(kept.unionByName(resent.select("topic", "partition", "offset"))) == sorted_rows(r[:3] for r in log)


def customers(spark):
    """Made-up customers: one deleted, one back again, one deleted in only one of two partitions, two with broken key bytes."""
    profiles = [(0, 1, b"gone", b"{}"), (0, 2, b"gone", None), (0, 3, b"back", None), (0, 4, b"back", b"{}"), (0, 5, b"half", None), (1, 5, b"half", b"{}"),
                (0, 6, b"\xff", None), (0, 7, b"\xfe", b"{}"), (0, 8, None, None), (1, 9, b"Gone", b"{}")]
    orders = [(0, i, k, b"{}") for i, k in enumerate([b"gone", b"gone", b"back", b"\xff", b"\xfe", None, b"gone "])]
    return spark.createDataFrame([(t, p, o, k, v, None) for t, found in (("profiles", profiles), ("orders", orders)) for p, o, k, v in found], LOG)


def test_erased_records_stay_away(spark):
    log, root = customers(spark), new_run_dir(spark, "test-erasure")
    keys = erasure.deleted_keys(log.where("topic = 'profiles'"))
    assert rows(keys) == [(b"gone",), (b"\xff",)]
    raw = log.selectExpr("'g' AS group_id", "topic", "partition", "offset", "key", "value")
    from ledgerflow.operators.log import decode_records
    for name, records in (("bytes", raw), ("text", decode_records(raw))):
        ingest.write_once(spark, records, f"{root}/{name}")
        assert rows(erasure.erase(f"{root}/{name}", f"{root}/{name}-2", keys, log)) == [(b"gone", 4, 2), (b"\xff", 2, 2)]
        left = rows(spark.read.parquet(f"{root}/{name}-2"))
        assert len(left) == log.count() - 6
        # Neither a replay nor a second erasure, with a replay after it, changes what is left.
        ingest.write_once(spark, records, f"{root}/{name}-2")
        assert rows(erasure.erase(f"{root}/{name}-2", f"{root}/{name}-3", keys, log)) == [(b"gone", 0, 0), (b"\xff", 0, 0)]
        ingest.write_once(spark, records, f"{root}/{name}-3", groups=["g"])
        assert rows(spark.read.parquet(f"{root}/{name}-2")) == rows(spark.read.parquet(f"{root}/{name}-3")) == left
        # A customer who comes back is stored again.
        ingest.write_once(spark, records.where("offset = 1").withColumn("offset", records["offset"] + 100), f"{root}/{name}-3")
        assert spark.read.parquet(f"{root}/{name}-3").count() == len(left) + 2
