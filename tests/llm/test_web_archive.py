"""Pages written to archives and read back."""

import base64
import hashlib

from starmart.llm.web_archive import CHUNK_BYTES, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, refers_to string"


def test_round_trip(spark, scratch):
    long = "<p>é</p>" * (CHUNK_BYTES // 3)
    pages = {1: "same", 2: None, 3: long, 4: "same", 5: "", 6: "same", 7: "WARC/1.1\r\n\r\n"}
    df = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y" if i % 2 else None, t, "x") for i, t in pages.items()], SCHEMA)
    rows = read_archives(write_archives(df, scratch)).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r["page_id"], r["chunk_no"])):
        whole[r["page_id"]] = whole.get(r["page_id"], b"") + bytes(r["chunk"])
        digest = r["payload_digest"], r["payload_bytes"]
        text = (pages[r["page_id"]] or "").encode()
        if r["record_type"] == "response":
            text = whole[r["page_id"]]
        assert digest == (base64.b32encode(hashlib.sha1(text).digest()).decode(), len(text))
    kinds = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in rows if r["last"]}
    assert kinds == {1: ("revisit", 6), 2: ("revisit", 5), 3: ("response", None), 4: ("revisit", 6), 5: ("response", None),
                     6: ("response", None), 7: ("response", None)}
    assert whole[3] == long.encode() and whole[6] == b"same"
    assert max(len(r["chunk"]) for r in rows) == CHUNK_BYTES


def test_responses_are_http_messages(spark, scratch):
    df = spark.createDataFrame([(1, "http://a.example/", "<p>é</p>\r\n\r\nx", None), (2, None, None, None)], SCHEMA)
    files = write_archives(df.coalesce(1), scratch).collect()
    data = b"".join(open(f["path"].removeprefix("file:"), "rb").read() for f in files)
    records = {}
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        records[fields["WARC-Record-ID"]] = fields["Content-Type"], data[:size]
        assert data[size: size + 4] == b"\r\n\r\n"
        data = data[size + 4:]
    for page, payload in ((1, "<p>é</p>\r\n\r\nx".encode()), (2, b"")):
        kind, block = records[f"<urn:page:{page}>"]
        status, _, body = block.partition(b"\r\n\r\n")
        assert kind.startswith("application/http") and status.startswith(b"HTTP/1.1 200 OK\r\n") and body == payload
        assert f"Content-Length: {len(payload)}".encode() in status


def test_empty_table(spark, scratch):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), scratch)).collect() == []
