"""Nightly merges, exports and column profiles."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import normalized
from widthwise.domains import DOMAINS
from widthwise.layouts import Layout, parse_spec
from widthwise.operators.framing import fixed_width_scan
from widthwise.plans import curation, extracts, profile
from widthwise.plans.curation import curated
from widthwise.sources.landing import LINE_SCHEMA, read_domain_lines
from widthwise.tables import Workspace

PEOPLE = Layout(
    "PEOPLE", 16, parse_spec("Id:3:t Plan:2:t Note:2:t Last_Update_Date:8:D FILLER:1:f"), ("Id",), "Id", ("Plan",), "SCD2"
)
BILLS = Layout("BILLS", 16, parse_spec("Id:3:t Plan:2:t Note:2:t Last_Update_Date:8:D FILLER:1:f"), ("Id",), "Id")
DAYS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]


def landed(spark, day, *records):
    at = dt.datetime.combine(day, dt.time(5), dt.timezone.utc)
    return spark.createDataFrame([(f"{r:<7}20240101 ", f"f-{day}", at) for r in records], LINE_SCHEMA)


def drops(spark):
    """Three made-up days: a first load with a blank key, a changed plan, then a changed note and an unchanged record."""
    return [
        landed(spark, DAYS[0], "a  P1n1", "b  P1n1", "   P9n9"),
        landed(spark, DAYS[1], "a  P2n1", "c  P1n1"),
        landed(spark, DAYS[2], "a  P2n2", "c  P1n1"),
    ]


def test_seeding_refuses_a_filled_history(spark):
    ws = Workspace(spark)
    source = fixed_width_scan(landed(spark, DAYS[0], "a  P1n1"), PEOPLE)[0]
    assert curation.seed_history(source, PEOPLE, ws, DAYS[0]).count() == 1
    with pytest.raises(ValueError, match="already holds a history"):
        curation.seed_history(source, PEOPLE, ws, DAYS[1])


def test_exported_lines_load_as_the_same_rows(spark, odd_dir):
    lines = extracts.export_curated_extracts(spark, odd_dir)
    for domain, lay in DOMAINS.items():
        typed, rejects = fixed_width_scan(lines.filter(F.col("domain") == domain).select("value"), lay)
        assert rejects.isEmpty()
        rows = curated(spark, odd_dir, domain)
        rows = rows.filter("is_current") if lay.rule == "SCD2" else rows
        assert normalized(typed.collect()) == normalized(rows.select(*lay.column_names).collect())


def test_column_profile(spark, sf_small):
    got = {(r["domain"], r["field"]): r for r in profile.catalog_load_profile(spark, sf_small).collect()}
    assert len(got) == sum(len(lay.columns) for lay in DOMAINS.values())
    for domain in ("FINANCE", "MEMBER"):
        lay = DOMAINS[domain]
        typed = [r.asDict() for r in fixed_width_scan(read_domain_lines(spark, sf_small, lay), lay)[0].collect()]
        for position, field in enumerate(lay.columns, start=1):
            values = [r[field.name] for r in typed if r[field.name] is not None and str(r[field.name]).strip(" ")]
            row = got[domain, field.name]
            assert (row["position"], row["loaded_rows"], row["filled_rows"]) == (position, len(typed), len(values))
            assert (row["min_value"], row["max_value"]) == ((str(min(values)), str(max(values))) if values else (None, None))
            exact = len(set(values))
            assert abs(row["approx_distinct"] - exact) <= math.ceil(0.05 * exact)
