"""DuckDB SQL text for reference queries that check the Spark jobs.

These builders state field decoding a second, independent way (DuckDB string
and date functions, numbers scaled through integer division rather than text
splicing), over the line tables registered as views under their own names.
Only field positions are shared with the Spark decoders.
"""

from __future__ import annotations

from ..domains import LINE_TABLES
from ..layouts import DATE, DECIMAL, DIGITS, INT, TEXT, Field, Layout


def _raw(f: Field, value: str = "value") -> str:
    return f"substr({value}, {f.start}, {f.length})"


def decode_sql(f: Field, value: str = "value") -> str:
    raw = _raw(f, value)
    if f.kind == TEXT:
        return f"rtrim({raw}, ' ')"
    if f.kind == DIGITS:
        return raw
    if f.kind == DATE:
        return (
            f"CASE WHEN regexp_full_match({raw}, '[0-9]{{8}}') AND {raw} <> '99999999' "
            f"THEN CAST(try_strptime({raw}, '%Y%m%d') AS DATE) END"
        )
    if f.kind in (INT, DECIMAL):
        digits = f"substr({raw}, 2)" if f.signed else raw
        t = f"trim({digits}, ' ')"
        if f.kind == INT:
            num = f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
        else:
            num = (
                f"CASE WHEN regexp_full_match({t}, '[0-9]+') AND length({t}) <= {f.precision} "
                f"THEN CAST(CAST({t} AS HUGEINT) AS DECIMAL(38,0)) / CAST(POWER(10, {f.scale}) AS DECIMAL(38,0)) END"
            )
            num = f"CAST({num} AS DECIMAL({f.precision},{f.scale}))"
        if f.signed:
            return f"CASE WHEN substr({raw}, 1, 1) = '-' THEN -({num}) ELSE {num} END"
        return num
    raise ValueError(f.kind)


def typed_select(layout: Layout, value: str = "value") -> str:
    return ",\n       ".join(f'{decode_sql(f, value)} AS "{f.name}"' for f in layout.columns)


def valid_lines_sql(layout: Layout) -> str:
    return f"SELECT * FROM {LINE_TABLES[layout.domain]} WHERE length(value) = {layout.record_length}"


def keyed_lines_sql(layout: Layout) -> str:
    key = decode_sql(layout.field(layout.required_key))
    return f"SELECT * FROM ({valid_lines_sql(layout)}) WHERE rtrim({key}, ' ') <> ''"


def latest_sql(layout: Layout) -> str:
    """Typed latest version per key: greatest (file time, update date with NULL lowest, file, line)."""
    keys = ", ".join(decode_sql(layout.field(k)) for k in layout.key)
    lud = decode_sql(layout.field("Last_Update_Date"))
    return f"""
SELECT {typed_select(layout)}
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {keys}
    ORDER BY file_modification_time DESC, {lud} DESC NULLS LAST, source_file DESC, value DESC) AS rn
  FROM ({keyed_lines_sql(layout)})
) WHERE rn = 1"""


def history_sql(layout: Layout) -> str:
    """Type-2 history by brute force: for every landed file that holds a key, the key's
    latest line among all files landed up to it (a join, not a running window), then a
    version wherever a tracked column differs from the previous run's source."""
    key = decode_sql(layout.field(layout.key[0]))
    lud = decode_sql(layout.field("Last_Update_Date"))
    names = ", ".join(f'"{f.name}"' for f in layout.columns)
    changed = " OR ".join(f'"{t}" IS DISTINCT FROM lag("{t}") OVER w' for t in layout.tracked)
    return f"""
WITH lines AS (
  SELECT {key} AS k, {lud} AS lud, file_modification_time AS fmt, source_file AS src, value FROM ({keyed_lines_sql(layout)})
), runs AS (
  SELECT DISTINCT k, fmt, src FROM lines
), sourced AS (
  SELECT r.k, r.fmt AS run_fmt, r.src AS run_src, l.value,
         row_number() OVER (PARTITION BY r.k, r.fmt, r.src
                            ORDER BY l.fmt DESC, l.lud DESC NULLS LAST, l.src DESC, l.value DESC) AS rn
  FROM runs r JOIN lines l ON l.k = r.k AND (l.fmt < r.fmt OR (l.fmt = r.fmt AND l.src <= r.src))
), typed AS (
  SELECT k, run_fmt, run_src, {typed_select(layout)} FROM sourced WHERE rn = 1
), flagged AS (
  SELECT *, row_number() OVER w AS run_no, ({changed}) AS changed FROM typed
  WINDOW w AS (PARTITION BY k ORDER BY run_fmt, run_src)
), versions AS (
  SELECT *, CAST(timezone('UTC', run_fmt) AS DATE) AS effective_date FROM flagged WHERE run_no = 1 OR changed
)
SELECT {names}, effective_date,
       lead(effective_date) OVER (PARTITION BY k ORDER BY run_fmt, run_src) AS end_date,
       lead(effective_date) OVER (PARTITION BY k ORDER BY run_fmt, run_src) IS NULL AS is_current
FROM versions"""
