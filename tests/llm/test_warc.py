import gzip
import hashlib
import io

import pytest

from ledgerline.llm import warc

PAGES = "page_id long, url string, html string"


def test_round_trip_with_revisits(spark):
    long = "é" * 80
    rows = [(1, "http://a/ü?q=1", long), (2, "http://b\r\nX: y", long), (3, None, "short"), (4, "u", "short"), (5, "v", None), (7, "w", "<p>\r\n\r\n" * 90_000), (None, "n", long), (9, "z", long), (9, "z", long)]
    records = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, PAGES))).collect()
    assert len(records) == len(rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in records:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha256(html[r.page_id]).hexdigest())
        again = r.page_id in (2, 9)
        assert (r.record_type, r.refers_to, r.digest_ok) == (("revisit", 1, None) if again else ("response", None, True))
    assert {r.url for r in records} >= {"http://a/ü?q=1", "http://b\r\nX: y", ""}
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], PAGES))).count() == 0


def test_one_gzip_member_for_each_record_and_damage_is_found():
    payload = b"made-up page " * 9
    one = warc.record(1, "u", payload, hashlib.sha256(payload).hexdigest(), None, "2020-01-01T00:00:00Z")
    assert gzip.decompress(one).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert [r[0] for r in warc.read_records(io.BytesIO(one + one))] == [1, 1]
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(one + one[:-30])))
    # A payload changed after its digest was written.
    wrong = warc.record(1, "u", payload + b"!", hashlib.sha256(payload).hexdigest(), None, "2020-01-01T00:00:00Z")
    assert [r[-1] for r in warc.read_records(io.BytesIO(wrong))] == [False]
