"""Archives: what is written comes back, whole or record by record."""

from __future__ import annotations

import hashlib

from ledgerline.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, size int"


def pages(spark):
    """Made-up pages: copies, short copies, nulls, repeated rows and odd bytes."""
    long, short = "<p>" + "ä\r\n\r\nWARC/1.1\r\n" * 40, "tiny"
    texts = [long, "x" * 200, short, None, "", long, short, "x" * 200, "y" * 300, long]
    rows = [(i, f"http://h/{i} b", text, "d", 1) for i, text in enumerate(texts)]
    rows += [rows[0], rows[5], (None, None, long, "d", 1)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_round_trip(spark, tmp_path):
    rows, df = pages(spark)
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(df, folder)
    got = warc.read_records(index, folder).collect()
    assert len(got) == len(rows)
    text = {row[0]: (row[2] or "").encode() for row in rows}
    first = {5: 0, 9: 0, 7: 1}
    for r in got:
        payload = text[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.refers_to == first.get(r.page_id)
        assert r.record_type == ("revisit" if r.page_id in first else "response")
        assert r.payload is None if r.page_id in first else bytes(r.payload) == payload


def test_selected_records_are_read_alone(spark, tmp_path):
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(pages(spark)[1], folder)
    some = warc.read_records(index.where("page_id in (1, 8)"), folder).collect()
    assert sorted((r.page_id, bytes(r.payload)[:1]) for r in some) == [(1, b"x"), (8, b"y")]
    assert warc.read_records(index.limit(0), folder).count() == 0


def test_neighbouring_ranges_are_read_together():
    far = warc.GAP_BYTES + 20
    places = [(0, 10), (10, 5), (far, 7), (far + 7, warc.READ_BYTES)]
    assert list(warc.byte_ranges(places)) == [places[:2], places[2:3], places[3:]]
