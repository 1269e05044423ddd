"""Claims for research, members' own records, and the cost of services already rendered."""

import pytest
from compare import assert_same_rows, duck_connection
from pyspark.sql import functions as F

from widthwise.plans import releases, reserves
from widthwise.plans.curation import curated


def test_incurred_claims_equal_the_reference_sql(spark, odd_dir):
    found = reserves.incurred_claims_estimate(spark, odd_dir)
    assert_same_rows(found, duck_connection(odd_dir), reserves.INCURRED_CLAIMS_SQL)
    assert found.filter("ultimate < paid").isEmpty()


def test_released_claims_equal_the_reference_sql_and_hide_small_groups(spark, odd_dir):
    released = releases.deidentified_claims_release(spark, odd_dir, secret=b"made up for this test").persist()
    assert_same_rows(released.drop("claim_token", "member_token"), duck_connection(odd_dir), releases.DEIDENTIFIED_CLAIMS_SQL)
    groups = released.groupBy("age_band", "Gender", "zip3").agg(F.count_distinct("member_token").alias("members"))
    assert groups.agg(F.min("members")).first()[0] >= releases.LEAST_GROUP
    assert released.select("claim_token").distinct().count() == released.count()


def test_tokens_depend_on_the_secret_alone(spark):
    ids = spark.createDataFrame([("M1",), ("M1",), ("M2",), (None,)], "id string")
    first, again, other = ([r[0] for r in ids.select(releases.tokens(s)("id")).collect()] for s in (b"a", b"a", b"b"))
    assert first == again and first[0] == first[1] != first[2] and first[3] is None
    assert not set(first[:3]) & set(other[:3])


def test_small_groups_join_a_coarser_one_or_go(spark):
    rows = [("a", "F", "100")] * 3 + [("b", "F", "100")] + [("b", "F", "200")] + [("c", "F", "100")]
    members = spark.createDataFrame([(str(k), *r) for k, r in enumerate(rows)], "Member_ID string, age_band string, Gender string, zip3 string")
    left = releases._hidden(members, 2).select("age_band", "zip3").collect()
    assert sorted(map(tuple, left)) == [("a", "100")] * 3 + [("b", "000")] * 2


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return releases.member_access_records(spark, odd_dir)


def test_member_records_list_what_the_reference_sql_lists(spark, odd_dir, records):
    columns = ["Member_ID"]
    for name, (_, _, key, _) in releases.LISTS.items():
        columns += [F.size(name).cast("long").alias(name), F.when(F.size(name) > 0, F.array_join(f"{name}.{key}", ",")).alias(f"{name}_ids")]
    assert_same_rows(records.select(*columns), duck_connection(odd_dir), releases.MEMBER_ACCESS_LISTS_SQL)
    claims = records.select(F.explode("claims").alias("c")).select("c.Claim_ID", "c.provider_name", "c.diagnosis")
    assert_same_rows(claims, duck_connection(odd_dir), releases.MEMBER_ACCESS_CLAIMS_SQL)


def test_listed_rows_keep_their_values(spark, odd_dir, records):
    fills = records.select(F.explode("fills").alias("f")).select("f.*")
    own = curated(spark, odd_dir, "PHARMACY_CLAIMS").join(records.select("Member_ID"), "Member_ID", "left_semi").select(*fills.columns)
    assert fills.exceptAll(own).isEmpty() and own.exceptAll(fills).isEmpty()
