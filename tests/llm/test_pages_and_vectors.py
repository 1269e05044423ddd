"""Web archive packages and embedding near-duplicates."""

import base64
import hashlib
import io
import struct
import zipfile

import numpy as np
import pyarrow as pa

from widthwise.llm import vectors, warc


def test_pages_come_back_from_their_packages(spark):
    rows = [(1, "http://a/ b", "x"), (2, None, "x"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e\r\nX: 1", "é\r\n\r\n" * 9), (5, "http://e", "x"), (None, "http://f", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.archive_round_trip(pages).collect()
    assert len(got) == len(rows)
    by_id = {r["page_id"]: r for r in got if r["page_id"] != 5}
    assert by_id[1]["record_type"] == "response" and by_id[1]["payload"] == b"x"
    assert [(by_id[k]["record_type"], by_id[k]["refers_to"]) for k in (2, None, 3, 4)] == [("revisit", 1), ("revisit", 1), ("response", None), ("revisit", 3)]
    assert by_id[2]["payload_digest"] == base64.b32encode(hashlib.sha1(b"x").digest()).decode()
    assert sorted((r["record_type"], r["payload_bytes"]) for r in got if r["page_id"] == 5) == [("response", 54), ("revisit", 1)]
    assert warc.archive_round_trip(pages.filter("page_id = 9")).collect() == []


def test_directories_are_read_with_and_without_zip64(tmp_path):
    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w") as z:
        z.writestr("a", b"first")
        z.writestr("b", b"second")
        z.comment = b"a comment"
    with pa.OSFile(str(tmp_path / "p"), "w") as f:
        f.write(plain.getvalue())
    with pa.OSFile(str(tmp_path / "p")) as f:
        found = warc.stored_members(f)
        assert {n: f.seek(at) and f.read(size) or f.read(size) for n, (at, size) in found.items()} == {"a": b"first", "b": b"second"}

    # The same directory once more, with its place and the members' sizes and places moved to ZIP64 fields.
    data = b"PK\x03\x04" + bytes(22) + struct.pack("<HH", 1, 0) + b"a" + b"first"
    extra = struct.pack("<HHQQQ", 1, 24, 5, 5, 0)
    entry = b"PK\x01\x02" + bytes(16) + struct.pack("<IIHHHHHII", 0xFFFFFFFF, 0xFFFFFFFF, 1, len(extra), 0, 0, 0, 0, 0xFFFFFFFF) + b"a" + extra
    end64 = b"PK\x06\x06" + bytes(36) + struct.pack("<QQ", len(entry), len(data))
    locator = b"PK\x06\x07" + struct.pack("<IQI", 0, len(data) + len(entry), 1)
    end = b"PK\x05\x06" + bytes(8) + struct.pack("<IIH", 0xFFFFFFFF, 0xFFFFFFFF, 0)
    with pa.OSFile(str(tmp_path / "q"), "w") as f:
        f.write(data + entry + end64 + locator + end)
    with pa.OSFile(str(tmp_path / "q")) as f:
        assert warc.stored_members(f) == {"a": (31, 5)}


def _brute(ids, labels, x, least):
    near = (x @ x.T >= least) & (labels[:, None] == labels[None, :]) & ~np.eye(len(x), dtype=bool)
    root = ids.copy()
    while True:
        new = np.array([min(root[i], root[near[i]].min(initial=1 << 60)) for i in range(len(x))])
        if (new == root).all():
            return near.sum(axis=1), root
        root = new


def test_vector_links_match_brute_force_across_shards(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    x = np.vstack([centres[rng.integers(0, 60, 900)] + rng.normal(size=(900, 16)) * 0.12, rng.normal(size=(600, 16)), centres[:20], centres[:20]])
    ids, labels = np.arange(len(x)), np.arange(len(x)) // 7 % 2
    monkeypatch.setattr(vectors, "SHARD_ROWS", 300)
    rows = [(int(i), [float(v) for v in row], int(label)) for i, row, label in zip(ids, x, labels)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id").loc[ids]
    links, root = _brute(ids, labels, vectors.unit_rows(x), 0.98)
    assert got["n_links"].sum() >= 0.98 * links.sum() and (got["n_links"].to_numpy() <= links).all()
    assert (got["component_id"].to_numpy() == root).mean() > 0.97
    assert got["audited_recall"].iloc[0] > 0.9


def test_a_large_group_of_near_copies_keeps_all_its_links(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(size=16) + rng.normal(size=(1500, 16)) * 0.12, rng.normal(size=(300, 16))])
    monkeypatch.setattr(vectors, "SHARD_ROWS", 100)
    rows = [(i, [float(v) for v in row], 1) for i, row in enumerate(x)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id").sort_index()
    links, root = _brute(np.arange(len(x)), np.ones(len(x)), vectors.unit_rows(x), 0.98)
    assert links.sum() > 100_000
    assert got["n_links"].tolist() == links.tolist() and got["component_id"].tolist() == root.tolist()


def test_unusable_vectors_stay_alone(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [], 1),
        (6, [0.0, 0.0], 1), (7, [1.0, nan], 1), (8, [inf, 0.0], 1), (9, [1.0, None], 1), (10, [1.0, 0.0, 0.0], 1), (11, [1e-30, 0.0], 1),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_duplicate_vectors(frame).collect())
    assert got == [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), *((k, 0, k, True) for k in range(3, 11)), (11, 3, 1, False)]
    assert vectors.near_duplicate_vectors(frame.filter("vec_id = 0")).collect() == []


def test_packages_are_read_by_several_tasks(spark, tmp_path):
    pages = spark.range(60).selectExpr("id AS page_id", "'http://a' AS url", "repeat(string(id), 50) AS html").repartition(5)
    packages = warc.write_packages(pages, str(tmp_path))
    assert packages.count() > 1
    records = warc.read_packages(packages, str(tmp_path))
    assert records.rdd.getNumPartitions() == packages.count()
    assert records.count() == 60
