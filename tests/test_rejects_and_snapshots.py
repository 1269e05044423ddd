"""Causes of rejected lines, and the provider table on a given day."""

import datetime as dt

from widthwise.domains import LINE_TABLES, MEMBER, PROVIDER
from widthwise.plans import audits, members
from widthwise.plans.curation import CuratedTables


def test_every_reject_has_its_cause(spark, tmp_path):
    n = MEMBER.record_length
    values = ["x" * n, "", "\x1a", "x" * (n + 1), "x" * (n - 15), "É" * (n - 16), "x", "x"]
    when = dt.datetime(2024, 2, 1)
    schema = "value string, source_file string, file_modification_time timestamp"
    for table in LINE_TABLES.values():
        rows = [(v, "file:/m.txt", when) for v in values] if table == LINE_TABLES["MEMBER"] else []
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = {(r["domain"], r["cause"]): r["rejects"] for r in audits.reject_reason_breakdown(spark, str(tmp_path)).collect()}
    counts = {"EMPTY": 1, "END_OF_FILE_MARK": 1, "EXTRA_CHARACTERS": 1, "TRIMMED_FILLER": 1, "CUT_LINE": 3}
    assert found == {("MEMBER", cause): n for cause, n in counts.items()}


def test_a_version_that_ends_on_the_day_is_not_valid_on_it(spark, tmp_path):
    day = lambda d: dt.date(2024, 7, d)
    versions = [("P1", day(1), day(15)), ("P1", day(15), None), ("P2", day(16), None), ("P3", day(2), day(9))]
    tables = CuratedTables(str(tmp_path))
    known = spark.createDataFrame(versions, "Provider_ID string, effective_date date, end_date date")
    others = {f.name: f.dataType for f in PROVIDER.schema if f.name != "Provider_ID"}
    from pyspark.sql import functions as F

    known.select("*", *(F.lit(None).cast(t).alias(c) for c, t in others.items())).write.parquet(tables.path("PROVIDER"))
    rows = members.provider_snapshot_as_of(spark, tables, "2024-07-15").collect()
    assert [(r["Provider_ID"], r["effective_date"]) for r in rows] == [("P1", day(15))]
