"""Loads by landed file: ledgers, withdrawals, layouts by date, and histories by file date, on made-up files."""

import datetime as dt
import itertools

import pytest
from compare import assert_same_rows, duck_connection, normalized

from test_nightly import BILLS, PEOPLE
from widthwise.layouts import DatedLayout, Layout, load_dated_catalog, parse_spec, write_dated_catalog
from widthwise.plans import ledger, loads, repair
from widthwise.sources.landing import LINE_SCHEMA
from widthwise.tables import Workspace

UTC = dt.timezone.utc


def lines_of(spark, files):
    """Lines of files named by date; each lands on the given day."""
    rows = [
        (f"{r:<7}20240101 ", f"file:/landing/X_{date}_S000.TXT", dt.datetime(2024, 1, day, 5, tzinfo=UTC)) for date, day, records in files for r in records
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_ledger_loads_each_file_once_even_after_a_stop(spark, tmp_path):
    ws, day = Workspace(spark), dt.date(2024, 1, 1)

    def stop():
        raise RuntimeError("stopped")

    (tmp_path / "a'1.txt").write_text("a  P1n120240101 \nshort\n")
    with pytest.raises(RuntimeError):
        ledger.append_new_files(BILLS, str(tmp_path), ws, day, before_recording=stop)
    assert ledger.append_new_files(BILLS, str(tmp_path), ws, day) == 1
    (tmp_path / "b.txt").write_text("a  P1n120240101 \n" * 3)
    (tmp_path / "c.txt").write_text("nothing valid\n")
    assert ledger.append_new_files(BILLS, str(tmp_path), ws, dt.date(2024, 1, 2)) == 2
    assert ledger.append_new_files(BILLS, str(tmp_path), ws, dt.date(2024, 1, 3)) == 0
    found = {r["source_file"]: (r["load_day"].day, r["typed_rows"], r["rejected_rows"]) for r in ledger.ledger(ws, BILLS).collect()}
    assert found == {"a'1.txt": (1, 1, 1), "b.txt": (2, 3, 0), "c.txt": (2, 0, 1)}
    assert spark.table(ws.table("bills")).count() == 4


def test_histories_do_not_depend_on_the_landing_order(spark):
    files = [("20240101", 1, ["a  P1n1", "b  P1n1"]), ("20240105", 2, ["a  P2n1"]), ("20240109", 3, ["a  P1n2", "b  P1n1"])]
    day = lambda n: dt.date(2024, 1, n)
    want = [("a", "P1", "n1", day(1), day(5)), ("a", "P2", "n1", day(5), day(9)), ("a", "P1", "n2", day(9), None), ("b", "P1", "n1", day(1), None)]
    for order in list(itertools.permutations(files))[::2]:
        table = repair.DatedHistory(Workspace(spark), PEOPLE, partitions=2)
        for file in [*order, order[0]]:
            table.apply(lines_of(spark, [file]))
        got = table.versions.rows().select("Id", "Plan", "Note", "effective_date", "end_date").collect()
        assert normalized(got) == normalized(want)


def test_a_file_is_read_by_the_layout_of_its_date(spark, tmp_path):
    new = Layout("BILLS", 6, parse_spec("Id:2:t Plan:2:t More:2:t"), ("Id",), "Id")
    old = Layout("BILLS", 4, parse_spec("Id:2:t Plan:2:t"), ("Id",), "Id")
    path = str(tmp_path / "catalog")
    write_dated_catalog(spark, path, [DatedLayout(new, dt.date(2024, 1, 5), dt.date(2024, 1, 31)), DatedLayout(old, None, dt.date(2024, 1, 4))])
    versions = load_dated_catalog(spark, path)["BILLS"]
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(v, f"X_{date}_S000.TXT", at) for v, date in [("a P1", "20240104"), ("b P1m1", "20240104"), ("b P1m1", "20240105"), ("c P1", "20240105"), ("d P1m1", "20240201")]]
    rows.append(("e P1", "unnamed", at))
    typed, rejects = loads.dated_scan(spark.createDataFrame(rows, LINE_SCHEMA), versions)
    assert {tuple(r)[:3] for r in typed.collect()} == {("a", "P1", None), ("b", "P1", "m1")}
    assert sorted(r["value"] for r in rejects.collect()) == ["b P1m1", "c P1", "d P1m1", "e P1"]
    write_dated_catalog(spark, f"{path}-2", [DatedLayout(new), DatedLayout(old, None, dt.date(2024, 1, 4))])
    with pytest.raises(ValueError, match="two layouts"):
        load_dated_catalog(spark, f"{path}-2")


@pytest.mark.parametrize("query,sql", [(repair.late_file_history_repair, repair.LATE_FILE_HISTORY_REPAIR_SQL)])
def test_results_equal_the_reference_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_connection(odd_dir), sql)
