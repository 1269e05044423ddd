"""Landing audits: framing, rejects, blank keys, decode failures, late and re-sent files.

Each audit reads the landed lines of one or all record types and is a single
Spark job of filters and aggregations; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..domains import DOMAINS, LINE_TABLES, MEDICAL_CLAIMS, MEMBER, SCD2
from ..functions import duck_sql
from ..functions.columns import is_blank, name_date, required_key_blank, sender, utc_date, version_order
from ..functions.decode import decode_columns, decode_field, raw_slice, typed_columns
from ..layouts import DATE, DATE_SENTINEL
from ..operators.framing import record_length_split
from ..operators.history import scd2_close_changed, scd2_seed, tracked_changes_per_file
from ..operators.latest import latest_state
from ..sources.landing import read_domain_lines
from ..tables import Workspace
from .curation import CuratedTables, curated, keyed_lines, seed_history, valid_lines


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def per_domain(spark: SparkSession, lines_dir: str, build) -> DataFrame:
    """Apply ``build(lines, layout)`` to every record type and stack the results."""
    return _union([build(read_domain_lines(spark, lines_dir, lay), lay) for lay in DOMAINS.values()])


def reject_reason_breakdown(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Rejected lines per record type, file and cause, for follow-up with the sender.

    A line that lost no more characters than its trailing filler holds can be
    repaired; a cut one must be sent again.
    """

    def build(lines, lay):
        length = F.length("value")
        filler = sum(f.length for f in lay.fields if f.is_filler)
        cause = (
            F.when(length == 0, "EMPTY")
            .when(F.col("value") == "\x1a", "END_OF_FILE_MARK")
            .when(length > lay.record_length, "EXTRA_CHARACTERS")
            .when(length >= lay.record_length - filler, "TRIMMED_FILLER")
            .otherwise("CUT_LINE")
        )
        counts = lines.filter(length != lay.record_length).groupBy("source_file", cause.alias("cause")).agg(F.count(F.lit(1)).alias("rejects"))
        return counts.select(F.lit(lay.domain).alias("domain"), "source_file", "cause", "rejects")

    return per_domain(spark, lines_dir, build)


def record_length_audit(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Per record type and file: lines, and how many are valid, short, long or empty."""

    def build(lines, lay):
        n = F.length("value")
        return lines.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(n == lay.record_length).alias("valid_lines"),
            F.count_if((n < lay.record_length) & (n > 0)).alias("short_lines"),
            F.count_if(n > lay.record_length).alias("long_lines"),
            F.count_if(n == 0).alias("empty_lines"),
        ).select(
            F.lit(lay.domain).alias("domain"),
            "source_file",
            F.lit(lay.record_length).alias("record_length"),
            "lines", "valid_lines", "short_lines", "long_lines", "empty_lines",
        )

    return per_domain(spark, lines_dir, build)


def reject_quarantine_all(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Every wrong-length line of every record type, unchanged, with its length and file."""

    def build(lines, lay):
        _, bad = record_length_split(lines, lay.record_length)
        return bad.select(F.lit(lay.domain).alias("domain"), "source_file", "value", F.col("raw_length").cast("int"))

    return per_domain(spark, lines_dir, build)


def required_key_check(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Valid lines whose required key decodes to '' or NULL, to refuse or quarantine before typed writes."""

    def build(lines, lay):
        good = valid_lines(lines, lay)
        return good.filter(required_key_blank(lay)).select(F.lit(lay.domain).alias("domain"), "source_file", "value")

    return per_domain(spark, lines_dir, build)


def decode_field_audit(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Per record type and date or numeric field: values checked, undecodable, and open-date sentinels.

    All fields of a type share one aggregation over its valid lines; what does not
    decode and is no sentinel is invalid.  Only one row of counts per task is shuffled.
    """

    def build(lines, lay):
        fields = [f for f in lay.columns if f.audit_kind]
        opened = {f.name: F.count_if(raw_slice(f) == DATE_SENTINEL) if f.kind == DATE else F.lit(0).cast("bigint") for f in fields}
        counts = valid_lines(lines, lay).agg(
            F.count(F.lit(1)).alias("_lines"),
            *[F.count(decode_field(f)).alias(f"_known_{f.name}") for f in fields],
            *[opened[f.name].alias(f"_open_{f.name}") for f in fields],
        )
        rows = [
            F.struct(
                F.lit(lay.domain).alias("domain"),
                F.lit(f.name).alias("field_name"),
                F.lit(f.audit_kind).alias("kind"),
                F.col("_lines").alias("checked_values"),
                (F.col("_lines") - F.col(f"_known_{f.name}") - F.col(f"_open_{f.name}")).alias("invalid_values"),
                F.col(f"_open_{f.name}").alias("sentinel_values"),
            )
            for f in fields
        ]
        return counts.select(F.inline(F.array(*rows)))

    return per_domain(spark, lines_dir, build)


def late_drop_detection(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Files that landed after a later-dated file from the same sender.

    Works on distinct files, never on lines: a running maximum of name dates in
    landing order finds the late files, and only those are matched against the
    sender's files to name the earliest-dated one that overtook them.
    """

    def build(lines, lay):
        files = (
            lines.groupBy("source_file")
            .agg(F.max("file_modification_time").alias("landed_at"))
            .select(
                F.lit(lay.domain).alias("domain"),
                "source_file",
                name_date("source_file").alias("name_date"),
                sender("source_file").alias("sender"),
                "landed_at",
            )
            .filter(F.col("name_date").isNotNull())
        )
        return files

    files = per_domain(spark, lines_dir, build)
    landed_before = Window.partitionBy("domain", "sender").orderBy("landed_at", "source_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    late = files.withColumn("_max_before", F.max("name_date").over(landed_before)).filter(
        F.col("_max_before") > F.col("name_date")
    )
    g = files.select(
        "domain", "sender",
        F.col("source_file").alias("overtaken_by"),
        F.col("name_date").alias("_g_date"),
        F.col("landed_at").alias("overtaken_landed_at"),
    )
    pairs = late.join(g, ["domain", "sender"]).filter(
        (F.col("_g_date") > F.col("name_date")) & (F.col("overtaken_landed_at") < F.col("landed_at"))
    )
    first = Window.partitionBy("domain", "source_file").orderBy("_g_date", "overtaken_by")
    return (
        pairs.withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") == 1)
        .select("domain", "source_file", "name_date", "landed_at", "overtaken_by", "overtaken_landed_at")
    )


def resent_record_detection(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Lines sent more than once (within a file or across files), per record type."""

    def build(lines, lay):
        good = valid_lines(lines, lay)
        if len(lay.key) > 1:
            key = F.concat_ws("::", *decode_columns(lay, lay.key))
        else:
            key = decode_field(lay.field(lay.key[0]))
        # one shuffle of lines: copies collapse map-side, and a line's set of files is at most the files landed
        grouped = good.groupBy("value").agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
            F.min(F.struct("file_modification_time", "source_file")).getField("source_file").alias("first_file"),
        )
        return grouped.filter(F.col("occurrences") >= 2).select(
            F.lit(lay.domain).alias("domain"), key.alias("record_key"), "value", "occurrences", "files", "first_file"
        )

    return per_domain(spark, lines_dir, build)


def claim_version_history(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Every distinct typed version of each claim, numbered by first arrival; the latest marked."""
    lay = MEDICAL_CLAIMS
    keyed = keyed_lines(read_domain_lines(spark, lines_dir, lay), lay)
    versions = (
        keyed.select(
            decode_field(lay.field("Claim_ID")).alias("Claim_ID"),
            F.struct(*typed_columns(lay)).alias("_row"),
            version_order(lay).alias("_o"),
        )
        .groupBy("Claim_ID", "_row")
        .agg(F.min("_o").alias("_first"), F.max("_o").alias("_last"))
    )
    per_claim = Window.partitionBy("Claim_ID")
    return versions.select(
        "Claim_ID",
        F.row_number().over(per_claim.orderBy("_first")).cast("int").alias("version_number"),
        F.col("_first.src").alias("first_source_file"),
        F.col("_row.Claim_Frequency_Code").alias("Claim_Frequency_Code"),
        F.col("_row.Claim_Status").alias("Claim_Status"),
        F.col("_row.Paid_Amount").alias("Paid_Amount"),
        F.col("_row.Last_Update_Date").alias("Last_Update_Date"),
        (F.col("_last") == F.max("_last").over(per_claim)).alias("is_latest"),
    )


def member_tracked_changes(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Per landed member file, the members whose tracked attributes changed against earlier files."""
    keyed = keyed_lines(read_domain_lines(spark, lines_dir, MEMBER), MEMBER)
    return tracked_changes_per_file(keyed, MEMBER)


def _landing_days(keyed: DataFrame) -> DataFrame:
    return keyed.withColumn("_day", utc_date("file_modification_time"))


def member_history_seed(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Seed an empty member history from the files of the first landing day."""
    lines = read_domain_lines(spark, lines_dir, MEMBER)
    days = _landing_days(keyed_lines(lines, MEMBER))
    first_day = lines.agg(F.min(utc_date("file_modification_time"))).first()[0]
    source = latest_state(days.filter(F.col("_day") == first_day), MEMBER)
    return seed_history(source, MEMBER, Workspace(spark), first_day)


# Where one record type names records of another: (referring type, field, type referred to).
REFERENCES = (
    ("MEDICAL_CLAIMS", "Member_ID", "MEMBER"),
    ("PHARMACY_CLAIMS", "Member_ID", "MEMBER"),
    ("FINANCE", "Member_ID", "MEMBER"),
    ("PRIOR_AUTH", "Member_ID", "MEMBER"),
    ("TPL", "Member_ID", "MEMBER"),
    ("MEDICAL_CLAIMS", "Billing_Provider_ID", "PROVIDER"),
    ("MEDICAL_CLAIMS", "Rendering_Provider_ID", "PROVIDER"),
    ("MEDICAL_CLAIMS", "Referring_Provider_ID", "PROVIDER"),
    ("FINANCE", "Provider_ID", "PROVIDER"),
    ("PRIOR_AUTH", "Requesting_Provider_ID", "PROVIDER"),
    ("PRIOR_AUTH", "Servicing_Provider_ID", "PROVIDER"),
    ("MEMBER", "PCP_Provider_ID", "PROVIDER"),
    ("PROVIDER", "Group_Affiliation_ID", "PROVIDER"),
    ("FINANCE", "Claim_ID", "MEDICAL_CLAIMS"),
    ("MEDICAL_CLAIMS", "Prior_Auth_Number", "PRIOR_AUTH"),
    ("PHARMACY_CLAIMS", "Prior_Auth_Number", "PRIOR_AUTH"),
)


def dangling_reference_audit(spark: SparkSession, lines_dir: str | CuratedTables) -> DataFrame:
    """Ids that curated records refer to but no curated table holds, with the number of records naming each.

    Ids are counted before they are looked up, so an id that many records name is
    one row in the lookup.
    """

    def current(domain: str) -> DataFrame:
        rows = curated(spark, lines_dir, domain)
        return rows.filter("is_current") if DOMAINS[domain].rule == SCD2 else rows

    named = []
    for domain in dict.fromkeys(r[0] for r in REFERENCES):
        ids = [
            F.struct(F.lit(field).alias("field"), F.lit(target).alias("target"), F.col(field).alias("missing_id"))
            for source, field, target in REFERENCES
            if source == domain
        ]
        named.append(current(domain).select(F.lit(domain).alias("domain"), F.inline(F.array(*ids))))
    counted = _union(named).filter(~is_blank(F.col("missing_id"))).groupBy("domain", "field", "missing_id", "target").agg(
        F.count(F.lit(1)).alias("records")
    )
    held = _union(
        [current(t).select(F.lit(t).alias("target"), F.col(DOMAINS[t].key[0]).alias("missing_id")) for t in dict.fromkeys(r[2] for r in REFERENCES)]
    )
    return counted.join(held, ["target", "missing_id"], "left_anti").select("domain", "field", "missing_id", "target", "records")


def member_close_changed(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The seeded history after only the closing pass of the second landing day's files."""
    lines = read_domain_lines(spark, lines_dir, MEMBER)
    days = _landing_days(keyed_lines(lines, MEMBER))
    first_day = lines.agg(F.min(utc_date("file_modification_time"))).first()[0]
    landed = utc_date("file_modification_time")
    second_day = lines.filter(landed > first_day).agg(F.min(landed)).first()[0]
    seed = scd2_seed(latest_state(days.filter(F.col("_day") == first_day), MEMBER), first_day)
    source = latest_state(days.filter(F.col("_day") == second_day), MEMBER)
    return scd2_close_changed(seed, source, MEMBER.key, MEMBER.tracked, second_day)


# Reference SQL (DuckDB, line tables as views) for the audits above.
def _each_domain(template) -> str:
    return "\nUNION ALL\n".join(template(lay) for lay in DOMAINS.values())


RECORD_LENGTH_AUDIT_SQL = _each_domain(
    lambda lay: f"""SELECT '{lay.domain}' AS domain, source_file, {lay.record_length} AS record_length,
       count(*) AS lines,
       count(*) FILTER (WHERE length(value) = {lay.record_length}) AS valid_lines,
       count(*) FILTER (WHERE length(value) < {lay.record_length} AND length(value) > 0) AS short_lines,
       count(*) FILTER (WHERE length(value) > {lay.record_length}) AS long_lines,
       count(*) FILTER (WHERE length(value) = 0) AS empty_lines
FROM {LINE_TABLES[lay.domain]} GROUP BY source_file"""
)

REJECT_QUARANTINE_ALL_SQL = _each_domain(
    lambda lay: f"""SELECT '{lay.domain}' AS domain, source_file, value, CAST(length(value) AS INTEGER) AS raw_length
FROM {LINE_TABLES[lay.domain]} WHERE length(value) <> {lay.record_length}"""
)

REQUIRED_KEY_CHECK_SQL = _each_domain(
    lambda lay: f"""SELECT '{lay.domain}' AS domain, source_file, value FROM ({duck_sql.valid_lines_sql(lay)})
WHERE rtrim({duck_sql.decode_sql(lay.field(lay.required_key))}, ' ') = ''"""
)

RESENT_RECORD_DETECTION_SQL = _each_domain(
    lambda lay: f"""SELECT '{lay.domain}' AS domain,
       {" || '::' || ".join(duck_sql.decode_sql(lay.field(k)) for k in lay.key)} AS record_key,
       value, count(*) AS occurrences, count(DISTINCT source_file) AS files,
       arg_min(source_file, (file_modification_time, source_file)) AS first_file
FROM ({duck_sql.valid_lines_sql(lay)}) GROUP BY value HAVING count(*) >= 2"""
)

LATE_DROP_DETECTION_SQL = f"""
WITH files AS (
  {_each_domain(lambda lay: f"SELECT DISTINCT '{lay.domain}' AS domain, source_file, file_modification_time AS landed_at FROM {LINE_TABLES[lay.domain]}")}
), named AS (
  SELECT *, CAST(strptime(regexp_extract(source_file, '_([0-9]{{8}})_S[0-9]{{3}}\\.TXT$', 1), '%Y%m%d') AS DATE) AS name_date,
         regexp_extract(source_file, '_[0-9]{{8}}_(S[0-9]{{3}})\\.TXT$', 1) AS sender
  FROM files WHERE regexp_matches(source_file, '_[0-9]{{8}}_S[0-9]{{3}}\\.TXT$')
)
SELECT f.domain, f.source_file, f.name_date, f.landed_at,
       arg_min(g.source_file, (g.name_date, g.source_file)) AS overtaken_by,
       arg_min(g.landed_at, (g.name_date, g.source_file)) AS overtaken_landed_at
FROM named f JOIN named g
  ON f.domain = g.domain AND f.sender = g.sender AND g.name_date > f.name_date AND g.landed_at < f.landed_at
GROUP BY f.domain, f.source_file, f.name_date, f.landed_at
"""

DECODE_FIELD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{lay.domain}' AS domain, '{f.name}' AS field_name, '{f.audit_kind}' AS kind,
       count(*) AS checked_values,
       count(*) FILTER (WHERE ({duck_sql.decode_sql(f)}) IS NULL AND {"substr(value, %d, 8) <> '99999999'" % f.start if f.kind == DATE else "TRUE"}) AS invalid_values,
       count(*) FILTER (WHERE {"substr(value, %d, 8) = '99999999'" % f.start if f.kind == DATE else "FALSE"}) AS sentinel_values
FROM ({duck_sql.valid_lines_sql(lay)})"""
    for lay in DOMAINS.values()
    for f in lay.columns
    if f.audit_kind
)


def _member_lines_sql() -> str:
    key = duck_sql.decode_sql(MEMBER.field("Member_ID"))
    lud = duck_sql.decode_sql(MEMBER.field("Last_Update_Date"))
    return (
        f"SELECT {key} AS k, {lud} AS lud, file_modification_time AS fmt, source_file AS src, value, "
        f"CAST(timezone('UTC', file_modification_time) AS DATE) AS day FROM ({duck_sql.keyed_lines_sql(MEMBER)})"
    )


def _member_latest_on(day_sql: str) -> str:
    return f"""SELECT {duck_sql.typed_select(MEMBER)} FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY fmt DESC, lud DESC NULLS LAST, src DESC, value DESC) AS rn
  FROM ({_member_lines_sql()}) WHERE day = ({day_sql})) WHERE rn = 1"""


_FIRST_DAY = f"SELECT min(day) FROM ({_member_lines_sql()})"
_SECOND_DAY = f"SELECT min(day) FROM ({_member_lines_sql()}) WHERE day > ({_FIRST_DAY})"
_MEMBER_NAMES = ", ".join(f'"{c}"' for c in MEMBER.column_names)

MEMBER_HISTORY_SEED_SQL = f"""SELECT {_MEMBER_NAMES}, ({_FIRST_DAY}) AS effective_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
FROM ({_member_latest_on(_FIRST_DAY)})"""

MEMBER_CLOSE_CHANGED_SQL = f"""WITH seed AS ({MEMBER_HISTORY_SEED_SQL}), src AS ({_member_latest_on(_SECOND_DAY)}),
marked AS (
  SELECT seed.*, src."Member_ID" IS NOT NULL AND ({" OR ".join(f'seed."{t}" IS DISTINCT FROM src."{t}"' for t in MEMBER.tracked)}) AS changed
  FROM seed LEFT JOIN src ON src."Member_ID" = seed."Member_ID"
)
SELECT {", ".join(f'"{c}"' for c in MEMBER.column_names)}, effective_date,
       CASE WHEN changed THEN ({_SECOND_DAY}) ELSE end_date END AS end_date, NOT changed AS is_current
FROM marked"""

MEMBER_TRACKED_CHANGES_SQL = f"""WITH lines AS ({_member_lines_sql()}),
files AS (SELECT DISTINCT k, fmt, src FROM lines),
cur AS (
  SELECT f.k, f.fmt, f.src, l.value, row_number() OVER (PARTITION BY f.k, f.fmt, f.src ORDER BY l.lud DESC NULLS LAST, l.value DESC) AS rn
  FROM files f JOIN lines l ON l.k = f.k AND l.fmt = f.fmt AND l.src = f.src
),
prev AS (
  SELECT f.k, f.fmt, f.src, l.value,
         row_number() OVER (PARTITION BY f.k, f.fmt, f.src ORDER BY l.fmt DESC, l.lud DESC NULLS LAST, l.src DESC, l.value DESC) AS rn
  FROM files f JOIN lines l ON l.k = f.k AND (l.fmt < f.fmt OR (l.fmt = f.fmt AND l.src < f.src))
),
pairs AS (
  SELECT c.src AS source_file, c.k AS "Member_ID",
         list_filter([{", ".join(f"CASE WHEN ({duck_sql.decode_sql(MEMBER.field(t), 'c.value')}) IS DISTINCT FROM ({duck_sql.decode_sql(MEMBER.field(t), 'p.value')}) THEN '{t}' END" for t in [f.name for f in MEMBER.columns if f.name in MEMBER.tracked])}], lambda x: x IS NOT NULL) AS changed_columns
  FROM cur c JOIN prev p ON p.k = c.k AND p.fmt = c.fmt AND p.src = c.src
  WHERE c.rn = 1 AND p.rn = 1
)
SELECT * FROM pairs WHERE len(changed_columns) > 0"""


def _claim_version_history_sql() -> str:
    lay = MEDICAL_CLAIMS
    lud = duck_sql.decode_sql(lay.field("Last_Update_Date"))
    struct = "{" + ", ".join(f"'{f.name}': \"{f.name}\"" for f in lay.columns) + "}"
    return f"""WITH typed AS (
  SELECT {duck_sql.typed_select(lay)}, {lud} AS lud, file_modification_time AS fmt, source_file AS src, value
  FROM ({duck_sql.keyed_lines_sql(lay)})
), keyed AS (SELECT *, CAST(to_json({struct}) AS VARCHAR) AS vk FROM typed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "Claim_ID", vk ORDER BY fmt, lud NULLS FIRST, src, value) AS rn_first,
            row_number() OVER (PARTITION BY "Claim_ID" ORDER BY fmt DESC, lud DESC NULLS LAST, src DESC, value DESC) AS rn_latest
  FROM keyed
), latest AS (SELECT "Claim_ID", vk FROM ranked WHERE rn_latest = 1),
firsts AS (SELECT * FROM ranked WHERE rn_first = 1)
SELECT f."Claim_ID",
       CAST(row_number() OVER (PARTITION BY f."Claim_ID" ORDER BY f.fmt, f.lud NULLS FIRST, f.src, f.value) AS INTEGER) AS version_number,
       f.src AS first_source_file, f."Claim_Frequency_Code", f."Claim_Status", f."Paid_Amount", f."Last_Update_Date",
       l.vk IS NOT NULL AS is_latest
FROM firsts f LEFT JOIN latest l ON l."Claim_ID" = f."Claim_ID" AND l.vk = f.vk"""


CLAIM_VERSION_HISTORY_SQL = _claim_version_history_sql()


def _current_sql(domain: str) -> str:
    lay = DOMAINS[domain]
    return f"SELECT * FROM ({duck_sql.history_sql(lay)}) WHERE is_current" if lay.rule == SCD2 else duck_sql.latest_sql(lay)


DANGLING_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS domain, '{field}' AS field, "{field}" AS missing_id, '{target}' AS target, count(*) AS records
FROM ({_current_sql(source)})
WHERE trim("{field}", ' ') <> '' AND "{field}" NOT IN
  (SELECT {duck_sql.decode_sql(DOMAINS[target].field(DOMAINS[target].key[0]))} FROM ({duck_sql.keyed_lines_sql(DOMAINS[target])}))
GROUP BY "{field}\""""
    for source, field, target in REFERENCES
)
