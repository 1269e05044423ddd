"""Landing audits on a few lines each, made up for the test, with the expected rows written out."""

import datetime as dt

import pytest

from widthwise.domains import DOMAINS, LINE_TABLES, MEMBER
from widthwise.plans import audits

FIRST = "file:/landing/member/MEMBER_20240301_S001.TXT"
LATE = "file:/landing/member/MEMBER_20240201_S001.TXT"
OTHER = "file:/landing/member/MEMBER_20240101_S002.TXT"


def member(**values):
    """A member line of full length; fields that are not given are blank."""
    return "".join(values.get(f.name, "").ljust(f.length) for f in MEMBER.fields)


def landed(day):
    return dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)


@pytest.fixture
def audit(spark, tmp_path):
    """Runs an audit over member lines (value, source_file, day of landing); the other tables are empty."""

    def run(query, *lines):
        for domain, table in LINE_TABLES.items():
            rows = [(value, file, landed(day)) for value, file, day in lines] if domain == "MEMBER" else []
            frame = spark.createDataFrame(rows, "value string, source_file string, file_modification_time timestamp")
            frame.coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
        return sorted(tuple(r) for r in query(spark, str(tmp_path)).collect())

    return run


def test_lines_are_counted_by_length(audit):
    full = member(Member_ID="M1")
    found = audit(audits.record_length_audit, (full, FIRST, 1), (full[:-1], FIRST, 1), (full + " ", FIRST, 1), ("", FIRST, 1), ("x", LATE, 2))
    assert found == [("MEMBER", LATE, len(full), 1, 0, 1, 0, 0), ("MEMBER", FIRST, len(full), 4, 1, 1, 1, 1)]


def test_only_full_lines_with_a_blank_key_are_listed(audit):
    blank = member(Last_Name="Doe")
    found = audit(audits.required_key_check, (blank, FIRST, 1), (member(Member_ID="M1"), FIRST, 1), (blank[:-1], FIRST, 1))
    assert found == [("MEMBER", FIRST, blank)]


def test_a_line_sent_again_is_listed_once_with_its_first_file(audit):
    again, once = member(Member_ID="M1", City="A"), member(Member_ID="M1", City="B")
    found = audit(audits.resent_record_detection, (again, LATE, 2), (again, FIRST, 1), (again, FIRST, 1), (once, FIRST, 1), ("", FIRST, 1), ("", LATE, 2))
    assert found == [("MEMBER", "M1", again, 3, 2, FIRST)]


def test_a_file_is_late_only_against_its_own_sender(audit):
    line = member(Member_ID="M1")
    found = [r[:3] + r[4:5] for r in audit(audits.late_drop_detection, (line, FIRST, 1), (line, LATE, 2), (line, OTHER, 3))]
    assert found == [("MEMBER", LATE, dt.date(2024, 2, 1), FIRST)]


def test_open_and_undecodable_values_are_told_apart(audit):
    lines = [
        member(Member_ID="M1", DOB="19800229", Eligibility_End="99999999", Household_Size="04"),
        member(Member_ID="M2", DOB="19810229", Eligibility_End="99991231", Household_Size="x4"),
    ]
    found = {r[1]: r[3:] for r in audit(audits.decode_field_audit, *((v, FIRST, 1) for v in lines)) if r[0] == "MEMBER"}
    assert (found["DOB"], found["Eligibility_End"], found["Household_Size"]) == ((2, 1, 0), (2, 0, 1), (2, 1, 0))
    assert all(len(v) == len(lines[0]) == sum(f.length for f in MEMBER.fields) == DOMAINS["MEMBER"].record_length for v in lines)
