"""The queries over a folder of tables, column by column against plain Python versions."""

import base64
import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from widthwise.llm import queries

from plain import slow_fingerprint, slow_groups, slow_spans

WORDS = "the of and to a in is was that for House river letter Garden water é 漢字 x1 # |".split()
# Made-up personal data for the test.
PERSONAL = ["ann@example.org", "call +49 30 1234567 now", "4111 1111 1111 1111", "10.0.0.255", "10.0.0.256", "4111 1111 1111 1112"]


def _texts():
    rng = random.Random(11)
    made = [" ".join(rng.choices(WORDS, k=rng.choice([0, 1, 3, 40, 90]))) for _ in range(40)]
    made += [f"{t}\n{rng.choice(PERSONAL)} {rng.choice(PERSONAL)}\n{t[:50]}" for t in made[:24]]
    return [None, "", " \n\t\x0b ", "12 + 34", "a " * 20_000, "é" * 5000, *made, *made[:8]]


@pytest.fixture(scope="module")
def documents():
    return {10 * k + 3: text for k, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, "en" if k % 4 else None, "ab"[k % 2], len(t or "")) for k, t in documents.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def _by_id(frame, key="doc_id"):
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def _remainder(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def _sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_near_duplicate_documents(spark, folder, documents):
    got = _by_id(queries.near_duplicate_documents(spark, folder))
    ids = list(documents)
    prints = [slow_fingerprint(t) for t in documents.values()]
    want = {k: (f"{p:016x}", ids[root]) for k, p, root in zip(ids, prints, slow_groups(prints, 2))}
    assert {k: (r["fingerprint"], r["component_id"]) for k, r in got.items()} == want


def test_document_quality(spark, folder, documents):
    got = _by_id(queries.document_quality(spark, folder))
    assert got.keys() == documents.keys()
    for k, text in documents.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        r = got[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == want
        assert not (failed and r["kept"])


def test_personal_data(spark, folder, documents):
    got = _by_id(queries.personal_data(spark, folder))
    assert got.keys() == documents.keys()
    kinds = ("email", "ip", "card", "phone")
    for k, text in documents.items():
        spans = slow_spans(text or "")
        named = [f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans]
        r = got[k]
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(s[1] == i for s in spans) for i in range(4)]
        assert r["base_sha256"] == _sha256(",".join(named).encode())
        assert set(named) <= set(r["spans"].split(","))


def test_document_languages(spark, folder, documents):
    got = _by_id(queries.document_languages(spark, folder))
    assert {k: r["held_out"] for k, r in got.items()} == {k: _remainder(k, 5) == 0 for k in documents}
    for k, text in documents.items():
        assert got[k]["lang_pred"] == ("en" if any(c.isalpha() for c in text or "") else "und")
        assert 0 <= got[k]["score"] <= 1


def test_document_tokens(spark, folder, documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    got = _by_id(queries.document_tokens(spark, folder))
    want = {}
    for k, text in documents.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want[k] = (len(ids), _sha256(struct.pack(f"<{len(ids)}I", *ids)), _sha256(decoded.encode()))
    assert {k: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for k, r in got.items()} == want


def test_document_shards(spark, folder, documents):
    got = _by_id(queries.document_shards(spark, folder))
    data = {k: (t or "").encode() for k, t in documents.items()}
    assert {k: (r["size"], r["text_crc32"]) for k, r in got.items()} == {k: (len(d) + 1, zlib.crc32(d)) for k, d in data.items()}
    assert {(r["law"], r["grown_shard"]) for r in got.values()} == {("bytes", None)}
    slots = {}
    for r in got.values():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) <= set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archived_pages(spark, tmp_path):
    html = {5: "<p>é</p>", 2: None, 9: "<p>é</p>", 7: "", 4: "x" * 100_000, 1: "\r\n\r\nWARC/1.0\r\n", 3: "<p>é</p>"}
    rows = [(k, f"http://example.org/{k}", h) for k, h in html.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    want = {}
    for k, h in html.items():
        payload = (h or "").encode()
        first = min(j for j, other in html.items() if (other or "") == (h or ""))
        kind = ("response", None) if first == k else ("revisit", first)
        want[k] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)
    got = _by_id(queries.archived_pages(spark, str(tmp_path)), "page_id")
    assert {k: tuple(r)[1:] for k, r in got.items()} == want


def test_near_duplicate_embeddings(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(40, 8)), 5, axis=0) + rng.normal(size=(200, 8)) * 0.1
    x = np.float32(np.vstack([x, x[:10], np.zeros((2, 8))]))
    label = [None if k % 50 == 0 else k // 100 for k in range(len(x))]
    rows = [(k, [float(v) for v in row], label[k]) for k, row in enumerate(x)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    double = x.astype(np.float64)
    length = np.linalg.norm(double, axis=1)
    linked = [
        [
            j
            for j in range(len(x))
            if j != i and label[i] is not None and label[i] == label[j] and length[i] * length[j] > 0 and double[i] @ double[j] >= 0.98 * length[i] * length[j]
        ]
        for i in range(len(x))
    ]
    root = list(range(len(x)))
    while (new := [min([root[i], *(root[j] for j in js)]) for i, js in enumerate(linked)]) != root:
        root = new
    got = _by_id(queries.near_duplicate_embeddings(spark, str(tmp_path)), "vec_id")
    assert sum(map(len, linked)) > 100
    assert {k: (r["n_links"], r["component_id"], r["kept"]) for k, r in got.items()} == {k: (len(js), root[k], root[k] == k) for k, js in enumerate(linked)}


def test_the_pipeline_keeps_clean_documents_once_and_without_personal_data(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    common = "the of and to a in is was that for it with as his on be at by had not".split()
    plain = [f"{w}{e}" for w in "garden river letter window teacher market summer village doctor bridge".split() for e in ("", "s", "ed", "ing")]
    texts = [" ".join(rng.choice(common if i % 2 else plain) for i in range(160)) + "." for _ in range(60)]
    texts = [t + " Write to someone@example.org today." if k % 3 == 0 else t for k, t in enumerate(texts)]
    rows = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in enumerate([*texts, *texts[:20], "too short", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    got = _by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert 0 < len(got) == len({k % 60 for k in got}) and got.keys() <= set(range(80))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, r in got.items():
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r["n_tokens"] == len(ids) and r["round_trip"] and "@example" not in decoded
        if k % 3:
            assert decoded == texts[k % 60]
