"""Type-2 history and latest-state merges: literal cases, laws, and the closed-form replay
checked against applying one merge per landed file."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from widthwise.domains import MEMBER, PROVIDER
from widthwise.operators.history import scd2_merge, scd2_replay, scd2_seed
from widthwise.operators.latest import latest_state, merge_latest_state
from widthwise.plans.curation import keyed_lines
from widthwise.sources.landing import read_domain_lines

SEED = [("1", "A", "n1"), ("2", "A", "n2"), ("3", "A", "n3"), ("4", None, "n4"), ("5", None, "n5"), ("6", "A", "n6")]
SOURCE = [("1", "A", "n1"), ("2", "B", "n2"), ("3", "A", "x3"), ("4", "B", "n4"), ("5", None, "n5"), ("7", "C", "n7")]
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

EXPECTED = {
    ("1", "A", "n1", D1, None, True),
    ("2", "A", "n2", D1, D2, False),
    ("2", "B", "n2", D2, None, True),
    ("3", "A", "n3", D1, None, True),
    ("4", None, "n4", D1, D2, False),
    ("4", "B", "n4", D2, None, True),
    ("5", None, "n5", D1, None, True),
    ("6", "A", "n6", D1, None, True),
    ("7", "C", "n7", D2, None, True),
}


def _rows(df):
    return {tuple(r) for r in df.select("id", "city", "name", "effective_date", "end_date", "is_current").collect()}


def test_scd2_merge_literal_case(spark):
    schema = "id string, city string, name string"
    dim = scd2_seed(spark.createDataFrame(SEED, schema), D1)
    src = spark.createDataFrame(SOURCE, schema)
    once = scd2_merge(dim, src, ["id"], ["city"], D2)
    assert _rows(once) == EXPECTED
    twice = scd2_merge(once, src, ["id"], ["city"], D2)
    assert _rows(twice) == EXPECTED


def test_scd2_merge_without_untracked_columns(spark):
    schema = "id string, city string, name string"
    dim = scd2_seed(spark.createDataFrame(SEED, schema), D1)
    src = spark.createDataFrame(SOURCE, schema)
    out = _rows(scd2_merge(dim, src, ["id"], ["city"], D2, carry_untracked=False))
    want = {(i, c, None if e == D2 else n, e, en, cur) for (i, c, n, e, en, cur) in EXPECTED}
    assert out == want


def test_latest_state_merge_literal_case(spark):
    schema = "id string, status string, amount decimal(11,2)"
    target = spark.createDataFrame([("1", "paid", Decimal("10.00")), ("2", "paid", Decimal("20.00"))], schema)
    source = spark.createDataFrame([("2", "void", None), ("3", "paid", Decimal("30.00"))], schema)
    out = {tuple(r) for r in merge_latest_state(target, source, ["id"]).collect()}
    assert out == {("1", "paid", Decimal("10.00")), ("2", "void", None), ("3", "paid", Decimal("30.00"))}
    again = {tuple(r) for r in merge_latest_state(merge_latest_state(target, source, ["id"]), source, ["id"]).collect()}
    assert again == out


def _sequential_history(spark, keyed, layout):
    """One merge per landed file, in landing order, each with the latest version so far."""
    files = keyed.select("source_file", "file_modification_time").distinct().orderBy("file_modification_time", "source_file").collect()
    dim = None
    for f in files:
        so_far = keyed.filter(
            (F.col("file_modification_time") < f["file_modification_time"])
            | ((F.col("file_modification_time") == f["file_modification_time"]) & (F.col("source_file") <= f["source_file"]))
        )
        source = latest_state(so_far, layout)
        as_of = f["file_modification_time"].astimezone(dt.timezone.utc).date() if f["file_modification_time"].tzinfo else f["file_modification_time"].date()
        if dim is None:
            dim = scd2_seed(source, as_of)
        else:
            dim = scd2_merge(dim, source, layout.key, layout.tracked, as_of)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    return dim


@pytest.mark.parametrize("domain_layout,folder", [(MEMBER, "sf0.001"), (PROVIDER, "sf0.01"), (MEMBER, "odd")])
def test_replay_equals_one_merge_per_file(spark, domain_layout, folder):
    import os

    lines_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    keyed = keyed_lines(read_domain_lines(spark, lines_dir, domain_layout), domain_layout).cache()
    closed = scd2_replay(keyed, domain_layout)
    brute = _sequential_history(spark, keyed, domain_layout)
    assert sorted(map(tuple, closed.collect()), key=repr) == sorted(map(tuple, brute.select(*closed.columns).collect()), key=repr)
    keyed.unpersist()


def test_history_laws(spark, sf_small):
    hist = scd2_replay(keyed_lines(read_domain_lines(spark, sf_small, MEMBER), MEMBER), MEMBER)
    per_key = hist.groupBy("Member_ID").agg(F.count_if("is_current").alias("cur"))
    assert per_key.filter(F.col("cur") != 1).count() == 0
    a, b = hist.alias("a"), hist.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.Member_ID") == F.col("b.Member_ID"))
        & (F.col("a.effective_date") < F.col("b.effective_date"))
        & (F.col("a.end_date").isNull() | (F.col("a.end_date") > F.col("b.effective_date"))),
    )
    assert overlaps.count() == 0


def test_repeated_key_takes_the_later_version(spark):
    from widthwise.layouts import Layout, parse_spec

    # Made-up two-field record: key and update date.
    lay = Layout("TOY", 12, parse_spec("K:4:t Last_Update_Date:8:D"), key=("K",), required_key="K")
    t1 = dt.datetime(2024, 1, 1)
    rows = [
        ("K1  20240105", "f1", t1),
        ("K1  20240101", "f2", t1 + dt.timedelta(days=1)),  # later file wins though older update date
        ("K2  20240301", "f1", t1),
        ("K2  20240302", "f1", t1),  # same file: later update date wins
    ]
    df = spark.createDataFrame(rows, "value string, source_file string, file_modification_time timestamp")
    out = {r["K"]: r["Last_Update_Date"] for r in latest_state(df, lay).collect()}
    assert out == {"K1": dt.date(2024, 1, 1), "K2": dt.date(2024, 3, 2)}


def test_composite_keys_are_compared_by_part(spark):
    from widthwise.layouts import Layout, parse_spec
    from widthwise.plans.curation import curated_frame

    # Made-up code-table rows whose joined keys collide: ("A::B", "C") and ("A", "B::C").
    lay = Layout(
        "CODES",
        20,
        parse_spec("Reference_Table_ID:6:t Code_Value:6:t Last_Update_Date:8:D"),
        key=("Reference_Table_ID", "Code_Value"),
        required_key="Code_Value",
        rule="LATEST_COMPOSITE",
    )
    t = dt.datetime(2024, 1, 1)
    rows = [("A::B  C     20240101", "f", t), ("A     B::C  20240101", "f", t), ("DIAG  C     20240101", "f", t)]
    df = spark.createDataFrame(rows, "value string, source_file string, file_modification_time timestamp")
    out = curated_frame(df, lay).collect()
    assert len(out) == 3
    assert sorted(r["Reference_Key"] for r in out) == ["A::B::C", "A::B::C", "DIAG::C"]


def test_repeated_source_keys_are_refused(spark):
    schema = "id string, status string"
    target = spark.createDataFrame([("1", "paid")], schema)
    source = spark.createDataFrame([("2", "void"), ("2", "paid")], schema)
    with pytest.raises(ValueError, match="repeated"):
        merge_latest_state(target, source, ["id"])


def test_blank_keys_are_refused_or_pass(spark):
    from widthwise.functions.columns import refuse_blank_keys

    ok = spark.createDataFrame([("1",), (" 2",)], "id string")
    assert refuse_blank_keys(ok, "id") is ok
    for bad in ([("1",), ("   ",)], [("1",), (None,)]):
        with pytest.raises(ValueError, match="blank"):
            refuse_blank_keys(spark.createDataFrame(bad, "id string"), "id")
