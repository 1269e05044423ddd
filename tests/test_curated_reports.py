"""Reports over curated tables, layout catalogs and exact medians."""

import datetime as dt
import json
from decimal import Decimal

from widthwise.domains import DOMAINS
from widthwise.layouts import load_catalog
from widthwise.plans import claims
from widthwise.plans.curation import CuratedTables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reports_read_curated_tables_with_their_filters_in_the_scan(spark, sf_small, tmp_path, capsys):
    tables = CuratedTables(str(tmp_path / "curated"))
    tables.write(spark, sf_small, ("MEDICAL_CLAIMS",))
    report = claims.provider_paid_by_month(spark, tables)
    assert _rows(report) == _rows(claims.provider_paid_by_month(spark, sf_small))
    report.explain("formatted")
    scan = capsys.readouterr().out
    assert "EqualTo(Claim_Status,P)" in scan
    assert "Last_Update_Date" not in scan


def _claims_table(spark, tmp_path, rows):
    """Made-up claims with all other fields empty, as a curated table."""
    schema = DOMAINS["MEDICAL_CLAIMS"].schema
    tables = CuratedTables(str(tmp_path))
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(tables.path("MEDICAL_CLAIMS"))
    return tables


def test_an_amount_of_exactly_three_medians_is_no_outlier(spark, tmp_path):
    amounts = ["0.15"] * 20 + ["0.45", "0.46"]
    rows = [{"Claim_ID": f"C{k:02}", "Principal_Procedure_Code": "A", "Billed_Amount": Decimal(a)} for k, a in enumerate(amounts)]
    found = claims.billed_amount_outliers(spark, _claims_table(spark, tmp_path / "t", rows)).collect()
    assert [(r["Claim_ID"], r["median_billed"]) for r in found] == [("C21", 0.15)]


def test_medians_of_even_and_odd_groups(spark):
    rows = [("a", Decimal(v)) for v in (5, 1, 900, 3)] + [("b", Decimal(v)) for v in (7, 7, 1)] + [("c", Decimal(0))]
    df = spark.createDataFrame(rows, "g string, v decimal(11,2)")
    got = {r["g"]: (r["n"], int(r["low"]), int(r["high"])) for r in claims.exact_median_by(df, "g", "v").collect()}
    assert got == {"a": (4, 3, 5), "b": (3, 7, 7), "c": (1, 0, 0)}


def test_catalog_layouts_carry_types_and_keys(spark, tmp_path):
    field = lambda name, start, length, kind, column, **more: {
        "name": name, "start": start, "length": length, "kind": kind, "spark_type": column, **more
    }
    entry = {
        "file": "VISITS.TXT",
        "record_length": 30,
        "key": ["Visit_ID"],
        "fields": [
            field("Visit_ID", 1, 4, "X", "string"),
            field("Zip", 5, 9, "9", "string"),
            field("Seen", 14, 8, "9", "date"),
            field("Fee", 22, 6, "9", "decimal(5,2)", signed=True),
            field("Units", 28, 2, "9", "int"),
            field("FILLER", 30, 1, "X", "string", is_filler=True),
        ],
    }
    path = tmp_path / "catalog.json"
    path.write_text(json.dumps({"visits": entry}))
    layout = load_catalog(spark, str(path))["VISITS"]
    assert [f.dataType.simpleString() for f in layout.schema] == ["string", "string", "date", "decimal(5,2)", "int"]
    assert layout.key == ("Visit_ID",) and layout.required_key == "Visit_ID"

    from widthwise.plans.curation import curated_frame

    line = lambda visit, fee: f"{visit:4}12345678920240131{fee}07 "
    when = dt.datetime(2024, 2, 1)
    lines = spark.createDataFrame(
        [(line("V1", "-01250"), "a.txt", when), (line("V1", " 00300"), "b.txt", when + dt.timedelta(days=1)), (line("", " 00100"), "b.txt", when)],
        "value string, source_file string, file_modification_time timestamp",
    )
    rows = curated_frame(lines, layout).collect()
    assert [(r["Visit_ID"], r["Fee"], r["Units"]) for r in rows] == [("V1", Decimal("3.00"), 7)]
