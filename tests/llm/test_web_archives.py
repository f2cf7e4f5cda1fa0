"""Web archives against plain Python over the same pages, a round trip, and records damaged on purpose."""

from __future__ import annotations

import hashlib
import random

import pytest

zstandard = pytest.importorskip("zstandard")

from quadro.llm.web_archives import BadRecord, build_record, page_number, parse_record, read_archives, read_frames, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def made_up_pages() -> list[tuple]:
    rng = random.Random(3)
    long = "".join(rng.choices("abcdefgh <>", k=300_000))
    same = "<p>the same page</p>" * 60
    pages = [(k, f"https://example.org/{k}", f"<p>{rng.random()}</p>" * rng.randint(1, 200), "x") for k in range(300)]
    pages += [(1000 + k, None, same, None) for k in range(700)]  # most rows are copies of one page
    pages += [(2000, "a b\r\nc", long, "x"), (2001, "", long, "x"), (2002, "u", None, "x"), (2003, "u", "", "x"), (2004, "é", "short", "x"), (2005, "é", "short", "x")]
    return [*pages, (-7, "u", "Σ🙂\r\n\r\n" * 300, "x"), (None, "u", "no id", "x")]


@pytest.mark.parametrize("least", [1000, 1])
def test_archives_hold_each_payload_once(spark, tmp_path, least):
    pages = made_up_pages()
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(5), path, least)
    records = read_archives(spark, path).withColumn("page_id", page_number("record_id")).withColumn("kept", page_number("refers_to")).collect()
    payloads = {page_id: (html or "").encode() for page_id, _, html, _ in pages}
    kept: dict[bytes, int] = {}
    for page_id, payload in payloads.items():
        if page_id is not None and len(payload) >= least:
            kept[payload] = max(page_id, kept.get(payload, page_id))
    assert sorted(r.page_id or 0 for r in records) == sorted(p[0] or 0 for p in pages)
    for r in records:
        payload = payloads[r.page_id]
        holder = kept.get(payload, r.page_id)
        assert r.problem is None and r.payload_bytes == len(payload) and r.payload_digest == hashlib.sha1(payload).hexdigest()
        if holder == r.page_id:
            assert (r.record_type, r.kept, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.kept, r.payload) == ("revisit", holder, None)


def test_no_pages_give_no_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_frames_of_other_writers(tmp_path):
    samples = [f"record {k} of an archive with a dictionary".encode() * 5 for k in range(500)]
    words = zstandard.train_dictionary(4096, samples, k=64, d=8)
    packed = zstandard.ZstdCompressor().compress(words.as_bytes())
    archive = (0x184D2A5D).to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
    for number, sample in enumerate(samples):
        writer = zstandard.ZstdCompressor(dict_data=words, write_checksum=number % 2 == 0, write_content_size=number % 3 == 0)
        archive += writer.compress(sample)
    assert list(read_frames(archive)) == samples
    with pytest.raises(zstandard.ZstdError):
        list(read_frames(archive[:-3]))
    with pytest.raises(zstandard.ZstdError):
        list(read_frames(archive + b"no frame"))


@pytest.mark.parametrize(
    ("old", "new"),
    [(b"WARC/1.1", b"HTTP/1.1"), (b"WARC-Date: now\r\n", b""), (b"Content-Length: 5", b"Content-Length: 4"), (b"hello", b"hallo"), (b"hello", b"hello!"), (b"WARC-Type: ", b": ")],
)
def test_damaged_records_are_told_apart(old, new):
    record = build_record(1, "u", b"hello", hashlib.sha1(b"hello").hexdigest(), None, "now")
    assert parse_record(record)["payload"] == b"hello"
    with pytest.raises(BadRecord):
        parse_record(record.replace(old, new))  # the damage is made up for this test
