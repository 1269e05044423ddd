"""Raw ingest and the typed stream over small landing folders built by the test."""

import os
import time

import pytest

from widthwise.layouts import Layout, parse_spec
from widthwise.streaming import raw_ingest, typed_stream
from widthwise.tables import Workspace

# A made-up 12-character record type: id, amount, filler.
TOY = Layout("TOY", 12, parse_spec("Id:4:t Amount:5:n5,2 FILLER:3:f"), key=("Id",), required_key="Id")


def _land(folder, name, lines, when):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\r\n" for line in lines))
    os.utime(path, (when, when))


class StopOnce:
    def __init__(self):
        self.armed = True

    def __call__(self, batch_id):
        if self.armed:
            self.armed = False
            raise RuntimeError("stopped between writes")


def _counts(spark, targets):
    typed = typed_stream.read_typed(spark, TOY, targets)
    rejects = spark.read.parquet(targets.rejects)
    return typed.count(), rejects.count()


def test_typed_stream_survives_a_stop_between_writes(spark, tmp_path):
    ws = Workspace(spark)
    landing = tmp_path / "landing"
    landing.mkdir()
    raw_root, ckpt = ws.path("raw"), ws.path("checkpoints")
    targets = typed_stream.TypedTargets.under(ws.path("typed"), ws.namespace, "toy")
    typed_ckpt = ws.path("checkpoints", "typed")
    now = time.time()

    def ingest():
        raw_ingest.ingest_available(spark, {"TOY": str(landing)}, raw_root, ckpt, layouts={"TOY": TOY})

    _land(landing, "a.txt", ["A1  00100   ", "A2  00200   ", "A3  00300   ", "SHORT"], now - 100)
    ingest()
    typed_stream.run_typed_stream(spark, TOY, raw_root, targets, typed_ckpt)
    assert _counts(spark, targets) == (3, 1)

    ingest()
    typed_stream.run_typed_stream(spark, TOY, raw_root, targets, typed_ckpt)
    assert _counts(spark, targets) == (3, 1)

    _land(landing, "b.txt", ["B1  00100   ", "B2  00200   ", "B3  00300    "], now - 50)
    ingest()
    with pytest.raises(Exception, match="stopped between writes"):
        typed_stream.run_typed_stream(spark, TOY, raw_root, targets, typed_ckpt, on_rejects_written=StopOnce())
    typed_stream.run_typed_stream(spark, TOY, raw_root, targets, typed_ckpt)
    assert _counts(spark, targets) == (5, 2)

    _land(landing, "a.txt", ["Z9  00900   "], now)  # rewritten in place under a seen name: not read again
    ingest()
    typed_stream.run_typed_stream(spark, TOY, raw_root, targets, typed_ckpt)
    assert _counts(spark, targets) == (5, 2)
    assert raw_ingest.read_raw(spark, raw_root, layouts={"TOY": TOY}).count() == 7


def test_latest_state_stream_with_snapshots_equals_batch(spark, tmp_path):
    from widthwise.operators.latest import latest_state
    from widthwise.sources.landing import read_landed_text
    from widthwise.streaming import curated_streams

    # made-up record type with an update date, so later versions can be told apart
    lay = Layout("TOY2", 12, parse_spec("K:4:t Last_Update_Date:8:D"), key=("K",), required_key="K")
    landing = tmp_path / "landing"
    landing.mkdir()
    now = time.time()
    drops = [
        ["K1  20240101", "K2  20240101", "    20240101"],
        ["K1  20240201", "K3  20240105"],
        ["K2  20231231", "K4  20240301", "BAD"],
        ["K1  20240115", "K5  99999999"],
        ["K3  20240110"],
    ]
    for i, lines in enumerate(drops):
        _land(landing, f"d{i}.txt", lines, now - 100 + i)
    ws = Workspace(spark)
    state = ws.path("state")
    q = curated_streams.start_latest_state_stream(
        spark, lay, str(landing), state, ws.path("ckpt"), max_files_per_trigger=1, compact_every=2
    )
    q.awaitTermination()
    got = {tuple(r) for r in curated_streams.latest_state_table(spark, state, lay).collect()}
    lines = read_landed_text(spark, str(landing))
    keyed = lines.filter("length(value) = 12 AND trim(substring(value, 1, 4)) <> ''")
    want = {tuple(r) for r in latest_state(keyed, lay).collect()}
    assert got == want
    assert len(got) == 5


def test_history_stream_of_files_with_equal_times_equals_batch(spark, tmp_path):
    from widthwise.operators.history import scd2_replay
    from widthwise.sources.landing import read_landed_text
    from widthwise.streaming import curated_streams

    # made-up record type: a key, a tracked plan and an update date
    spec = parse_spec("K:2:t Plan:2:t Last_Update_Date:8:D")
    lay = Layout("TOY3", 12, spec, key=("K",), required_key="K", tracked=("Plan",), rule="SCD2")
    landing = tmp_path / "landing"
    landing.mkdir()
    ws, now = Workspace(spark), int(time.time()) - 100
    for names in ("fbd", "ghi"):
        for k, name in enumerate(names):
            lines = [f"K1P{ord(name) % 10}20240101", f"K2P{k // 2}20240101", f"  P{k}20240101"]
            _land(landing, f"{name}.txt", lines, now)
        curated_streams.start_history_stream(spark, lay, str(landing), ws.path("history"), ws.path("ckpt")).awaitTermination()
    got = sorted(map(str, curated_streams.history_table(spark, ws.path("history"), lay).collect()))
    keyed = read_landed_text(spark, str(landing)).filter("length(value) = 12 AND trim(substring(value, 1, 2)) <> ''")
    want = sorted(map(str, scd2_replay(keyed, lay).collect()))
    assert got == want
    assert len([r for r in got if "K='K1'" in r]) == 6


def test_each_micro_batch_reports_its_loaded_and_rejected_rows(spark, tmp_path):
    ws, landing, seen = Workspace(spark), tmp_path / "landing", []
    landing.mkdir()
    listener = typed_stream.LoadCounts(lambda name, batch, counts: seen.append((name[:9], batch, *counts.values())))
    spark.streams.addListener(listener)
    try:
        targets = typed_stream.TypedTargets.under(ws.path("typed"))
        drops = [["A1  00100   ", "A2  00200   ", "SHORT"], ["B1  00100   ", "    00200   ", "", "LONG" * 9]]
        for k, lines in enumerate(drops):
            _land(landing, f"{k}.txt", lines, time.time() - 100 + k)
            raw_ingest.ingest_available(spark, {"TOY": str(landing)}, ws.path("raw"), ws.path("checkpoints"), layouts={"TOY": TOY})
            typed_stream.run_typed_stream(spark, TOY, ws.path("raw"), targets, ws.path("checkpoints", "typed"))
        until = time.time() + 20
        while len(seen) < 2 and time.time() < until:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(listener)
    assert seen == [("typed_toy", 0, 2, 1, 0), ("typed_toy", 1, 1, 2, 1)]
