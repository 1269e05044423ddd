"""Web archives in ZIP packages, written and read record by record.

A package holds a WARC file, each record its own gzip member, and an index of where
the records lie.  Both are stored in the ZIP without further compression, so a
reader needs only the package's directory and the index to fetch any record by its
byte range: nothing is unpacked, and the file is never read whole.

Records with equal payloads are written once, as the response with the smallest
page id; the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import shared_root
from .frames import numbered, settled, stored, unused_name

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.jsonl"
PACKAGE_BYTES = 64 << 20
READING_TASKS = 20_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


# --- writing ---------------------------------------------------------------


def _record(row: dict, date: str) -> bytes:
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    payload = row["payload"]
    headers = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Record-ID": name(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "urn:unknown", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = _HTTP.format(len(payload)).encode()
    if row["revisit"]:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = name(row["first_id"])
    else:
        block += payload
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items())
    squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
    return squeeze.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + squeeze.flush()


def _package_writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes the rows into packages under names of this attempt's own and returns those it has finished."""
        store, root = open_store(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row:
            path, index, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                    while row and at < PACKAGE_BYTES:
                        record = _record(row, date)
                        warc.write(record)
                        index.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX_MEMBER, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path.removeprefix(root).lstrip("/")], "records": pa.array([len(index)], pa.int64())})

    return write


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes every row of ``pages`` as a WARC record under ``folder``; returns (path, records) per package.

    Only packages in the returned table count: a task that was lost may leave others
    behind.  A NULL payload is an empty one.  Among rows with an equal payload and
    page id, one is the response.
    """
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    row = unused_name(pages, "row")
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = stored(
        numbered(pages, row).select(
            F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col(row).alias("row")).alias("key"),
            F.col(url_col).cast("string").alias("url"),
            payload.alias("payload"),
            F.sha1(payload).alias("sha1"),
        )
    )
    first = settled(rows.groupBy("sha1").agg(F.min("key").alias("first")))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.join(first, "sha1").select(
        F.col("key.id").cast("string").alias("page_id"), "url", "payload", "sha1", (F.col("key") != F.col("first")).alias("revisit"), F.col("first.id").cast("string").alias("first_id")
    )
    return settled(records.mapInArrow(_package_writer(folder, date), "path string, records long"))


# --- reading ---------------------------------------------------------------


def _zip64(extra: bytes, values: list[int]) -> list[int]:
    """``values`` with those that are saturated replaced from the ZIP64 extra field, in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Name to (offset, length) of the data of every stored member, from the central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        plain, packed, header = _zip64(extra, [plain, packed, header])
        if method == 0:
            file.seek(header + 26)
            found[name] = (header + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def parse_record(data: bytes) -> dict:
    """One gzip member as a dict of its WARC headers, in lower case, and ``block``."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    return fields | {"block": rest[: int(fields["content-length"])]}


_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 1000
_PAGE = pa.schema(
    [
        ("page_id", pa.string()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _index_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            with store.open_input_file(f"{root}/{path}") as file:
                members = stored_members(file)
                data_at, _ = members[WARC_MEMBER]
                at, length = members[INDEX_MEMBER]
                file.seek(at)
                entries = [json.loads(line) for line in file.read(length).splitlines()]
                held, size = [], 0
                for entry in entries:
                    file.seek(data_at + entry["offset"])
                    held.append(_page(file.read(entry["length"])))
                    size += held[-1]["payload_bytes"]
                    if size >= _BATCH_BYTES or len(held) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(held, _PAGE)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, _PAGE)

    return read


def _page(data: bytes) -> dict:
    r = parse_record(data)
    http, _, payload = r["block"].partition(b"\r\n\r\n")
    revisit = r["warc-type"] == "revisit"
    page = lambda urn: urn.removeprefix("<urn:page:").removesuffix(">") or None
    if revisit:
        size, digest = int(re.search(rb"(?i)content-length: *(\d+)", http)[1]), r["warc-payload-digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "page_id": page(r["warc-record-id"]),
        "url": r["warc-target-uri"],
        "record_type": r["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": page(r["warc-refers-to"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed ``packages``, fetched by byte range.

    Digests and sizes of responses are computed from what was read; a revisit has
    those of the record that it refers to, and no payload.
    """
    # A stated number of partitions is kept; adaptive execution would merge the short list of paths into one task.
    tasks = max(1, min(packages.count(), READING_TASKS))
    return packages.select("path").repartition(tasks).mapInArrow(
        _index_reader(folder),
        "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary",
    )


def archive_round_trip(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Writes ``pages`` into packages in the shared folder and reads all records back."""
    folder = f"{shared_root(pages.sparkSession)}/packages-{uuid.uuid4().hex}"
    kind = pages.schema[id_col].dataType
    records = read_packages(write_packages(pages, folder, id_col), folder)
    return records.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
