"""Byte decoding and UTF-8 checks against Python's own decoder."""

from helpers import distinct_log, read, rows, sorted_rows, utf8
from ledgerflow.functions.text import decode_utf8, is_valid_utf8_bytes
from ledgerflow.plans import log_reports

# Made-up byte strings covering the ill-formed cases of the Unicode standard.
ODD_BYTES = [
    b"a\xffb", b"", b"plain", b"\xc0\x80", b"\xed\xa0\x80", b"\xf0\x9f\x98", b"\xe2\x82",
    b"\xf4\x90\x80\x80", b"caf\xc3\xa9", b"\xf0\x9f\x98\x80", b"\xef\xbc\xa1", b"\x80\x80x",
    b"\xe0\x80\xaf", b"\xf8\x88\x80\x80\x80", None,
]


def test_decode_matches_python(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(ODD_BYTES)], "i int, b binary")
    got = {r.i: (r.s, r.ok) for r in df.select("i", decode_utf8("b").alias("s"),
                                                is_valid_utf8_bytes("b").alias("ok")).collect()}
    for i, b in enumerate(ODD_BYTES):
        want_ok = None
        if b is not None:
            try:
                b.decode("utf-8")
                want_ok = True
            except UnicodeDecodeError:
                want_ok = False
        assert got[i] == (utf8(b), want_ok), b
    assert got[0][0] == "a�b"


def test_decode_records(spark, tables):
    want = sorted_rows((r["topic"], r["partition"], r["offset"], utf8(r["key"]), utf8(r["value"]))
                       for r in read(tables, "log_records"))
    assert rows(log_reports.decode_records(spark, tables)) == want


def _bad(b):
    if b is None:
        return False
    try:
        bytes(b).decode("utf-8")
        return False
    except UnicodeDecodeError:
        return True


def test_invalid_utf8_records(spark, tables):
    want = sorted_rows((t, p, o, _bad(r["key"]), _bad(r["value"]))
                       for (t, p, o), r in distinct_log(tables).items() if _bad(r["key"]) or _bad(r["value"]))
    assert rows(log_reports.invalid_utf8_records(spark, tables)) == want
    assert want
