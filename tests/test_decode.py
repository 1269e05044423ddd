"""Literal decoding and framing cases, under ANSI mode on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from widthwise.domains import DOMAINS
from widthwise.functions.decode import decode_date, decode_decimal, decode_frame, decode_identifier, decode_integer, decode_text
from widthwise.layouts import Layout, parse_spec
from widthwise.operators.framing import fixed_width_scan

CASES = [
    # (decoder, input, expected)
    (decode_text, " AB  ", " AB"),
    (decode_text, "    ", ""),
    (decode_text, "A\tB\t ", "A\tB\t"),
    (decode_identifier, "000120034", "000120034"),
    (decode_identifier, "000000000", "000000000"),
    (decode_date, "20240229", dt.date(2024, 2, 29)),
    (decode_date, "99999999", None),
    (decode_date, "99991231", dt.date(9999, 12, 31)),
    (decode_date, "20240230", None),
    (decode_date, "20241301", None),
    (decode_date, "00000000", None),
    (decode_date, "        ", None),
    (decode_date, "2024-3-1", None),
    (decode_date, "2O240101", None),
    (lambda c: decode_integer(c), "00042", 42),
    (lambda c: decode_integer(c), "999", 999),
    (lambda c: decode_integer(c), " 12", 12),
    (lambda c: decode_integer(c), "12 ", 12),
    (lambda c: decode_integer(c), "0A1", None),
    (lambda c: decode_integer(c), "0O1", None),
    (lambda c: decode_integer(c), "   ", None),
    (lambda c: decode_integer(c), "+12", None),
    (lambda c: decode_integer(c), "9999999999", None),
    (lambda c: decode_integer(c, signed=True), "-0042", -42),
    (lambda c: decode_integer(c, signed=True), "X0042", 42),
    (lambda c: decode_decimal(c, 9, 4), "000012345", Decimal("1.2345")),
    (lambda c: decode_decimal(c, 8, 3), "00030500", Decimal("30.500")),
    (lambda c: decode_decimal(c, 5, 0), "00120", Decimal("120")),
    (lambda c: decode_decimal(c, 5, 2), "     ", None),
    (lambda c: decode_decimal(c, 5, 2), "  123", Decimal("1.23")),
    (lambda c: decode_decimal(c, 5, 2), "1O000", None),
    (lambda c: decode_decimal(c, 11, 2, signed=True), "-00000123456", Decimal("-1234.56")),
    (lambda c: decode_decimal(c, 11, 2, signed=True), "-00000000000", Decimal("0.00")),
    (lambda c: decode_decimal(c, 11, 2, signed=True), "+99999999999", Decimal("999999999.99")),
    (lambda c: decode_decimal(c, 11, 2, signed=True), " 00000000100", Decimal("1.00")),
    (lambda c: decode_decimal(c, 11, 2, signed=True), "X00000000100", Decimal("1.00")),
    (lambda c: decode_decimal(c, 11, 2, signed=True), "000000000100", Decimal("1.00")),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_literal_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [(i, text) for i, (_, text, _) in enumerate(CASES)]
        df = spark.createDataFrame(rows, "i int, raw string")
        cols = [F.when(F.col("i") == i, fn(F.col("raw"))).alias(f"c{i}") for i, (fn, _, _) in enumerate(CASES)]
        out = {r["i"]: r for r in df.select("i", *cols).collect()}
        for i, (_, text, expected) in enumerate(CASES):
            got = out[i][f"c{i}"]
            assert got == expected, f"case {i} {text!r}: got {got!r}, expected {expected!r}"
            if isinstance(expected, Decimal):
                assert str(got) == str(expected), f"case {i}: scale of {got!r} differs from {expected!r}"
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def _layout():
    # A 12-character record made up for the test: id, amount, filler.
    return Layout("TOY", 12, parse_spec("Id:4:t Amount:5:n5,2 FILLER:3:f"), key=("Id",), required_key="Id")


def test_record_length_split_rejects_wrong_lengths(spark):
    lay = _layout()
    lines = [
        ("A1  00123   ",),  # valid
        ("A1  00123  ",),  # filler trimmed: short
        ("A1  00123    ",),  # long
        ("",),  # empty
        ("\x1a",),  # end-of-file mark
        ("É1  00123   ",),  # right length in characters, not in bytes
    ]
    df = spark.createDataFrame(lines, "value string")
    good, bad = fixed_width_scan(df, lay)
    assert sorted(r["Id"] for r in good.collect()) == ["A1", "É1"]
    assert sorted(r["raw_length"] for r in bad.collect()) == [0, 1, 11, 13]
    assert good.count() + bad.count() == len(lines)


def test_crlf_and_lf_files_give_the_same_rows(spark, tmp_path):
    from widthwise.sources.landing import read_landed_text

    rows = ["A1  00123   ", "B2  00456   ", ""]
    (tmp_path / "crlf").mkdir()
    (tmp_path / "lf").mkdir()
    (tmp_path / "crlf" / "X.TXT").write_bytes("\r\n".join(rows).encode() + b"\r\n")
    (tmp_path / "lf" / "X.TXT").write_bytes("\n".join(rows).encode() + b"\n")
    a = sorted(r["value"] for r in read_landed_text(spark, str(tmp_path / "crlf")).collect())
    b = sorted(r["value"] for r in read_landed_text(spark, str(tmp_path / "lf")).collect())
    assert a == b == sorted(rows)


def test_reject_report_is_capped_but_every_reject_is_stored(spark):
    from widthwise.plans.loads import load_lines
    from widthwise.tables import Workspace

    lay = _layout()
    lines = [("BAD",)] * 1500 + [("A1  00123   ",)] * 3
    df = spark.createDataFrame(lines, "value string")
    ws = Workspace(spark)
    res = load_lines(df, lay, ws)
    assert res.rejected_rows == 1500
    assert res.reported_rejects == 1000
    assert spark.table(res.rejects_table).count() == 1500
    assert spark.table(res.table).count() == 3
    # reload: the typed table is replaced, the rejects log grows
    res2 = load_lines(df, lay, ws)
    assert spark.table(res2.table).count() == 3
    assert spark.table(res2.rejects_table).count() == 3000
    from widthwise.tables import business_column_scan

    assert business_column_scan(spark, res2.table).columns == ["Id", "Amount"]


def test_layout_validation():
    with pytest.raises(ValueError, match="cover"):
        Layout("BAD", 10, parse_spec("A:4:t B:4:t"))
    with pytest.raises(ValueError, match="duplicate"):
        Layout("BAD", 8, parse_spec("A:4:t A:4:t"))
    with pytest.raises(ValueError, match="decimal"):
        from widthwise.layouts import Field

        Layout("BAD", 5, (Field("X", 1, 5, "decimal", 4, 2),))


def test_decoding_is_one_projection_without_shuffle_or_python(spark):
    from widthwise.domains import MEDICAL_CLAIMS

    df = spark.createDataFrame([("x" * 320, "f", None)], "value string, source_file string, file_modification_time timestamp")
    typed, _ = fixed_width_scan(df, MEDICAL_CLAIMS)
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_tables_widen_for_new_columns_and_refuse_changed_types(spark):
    from widthwise.tables import Workspace, write_table

    ws = Workspace(spark)
    table, path = ws.table("widen"), ws.table_path("widen")
    write_table(spark.createDataFrame([("a", 1)], "k string, n int"), table, path, mode="overwrite")
    write_table(spark.createDataFrame([("b", 2, "x")], "k string, n int, extra string"), table, path, mode="append")
    rows = {tuple(r) for r in spark.table(table).collect()}
    assert spark.table(table).columns == ["k", "n", "extra"]
    assert rows == {("a", 1, None), ("b", 2, "x")}
    with pytest.raises(TypeError, match="cannot become"):
        write_table(spark.createDataFrame([("c", "3")], "k string, n string"), table, path, mode="append")
    # rows arrive aligned by name, whatever their column order
    write_table(spark.createDataFrame([("z", "d", 4)], "extra string, k string, n int"), table, path, mode="append")
    assert ("d", 4, "z") in {tuple(r) for r in spark.table(table).collect()}


def test_a_line_is_walked_once_for_several_fields(spark):
    lay = DOMAINS["MEDICAL_CLAIMS"]
    plan = decode_frame(spark.range(1).select(F.col("id").cast("string").alias("value")), lay)._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.count("substring(value#") < len(lay.columns) / 3
