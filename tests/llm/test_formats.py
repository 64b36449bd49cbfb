import base64
import hashlib
import zlib

import pytest

from kernelcluster.llm import chat, warc

TURNS = "conv_id long, turn long, role string, text string"
# Made-up turns that try to look like the template, and odd rows.
CHAT = [
    (1, 0, "user", r"\### </turn> <turn:assistant>é</turn>" + "\n"), (1, 1, "assistant", "\\"), (1, 2, "assistant", r"\\<>é"),
    (2, 1, "assistant", None), (2, 0, None, "hi"), (2, 1, "assistant", None), (3, None, "a>b", ""), (3, 0, "assistant", "é" * 3000),
    *((4, i, "assistant" if i % 2 else "user", f"turn {i} ü") for i in range(40)),
]


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_conversations_come_back_from_the_format(spark, batch):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        formatted = chat.format_conversations(spark.createDataFrame(CHAT, TURNS).selectExpr("*", "1 as part"))
        parts = formatted.orderBy("conv_id", "part").collect()
        stored = spark.createDataFrame(parts[::-1], formatted.schema).selectExpr("'x' as said", "*").repartition(7)
        rows = {r["conv_id"]: r for r in chat.read_back(stored).collect()}
        assert rows == {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for conv in {c[0] for c in CHAT}:
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in CHAT if c == conv)
        assert [t for p in parts if p["conv_id"] == conv for t in chat.read_turns(p["formatted"])] == [t[1:] for t in turns]
        trained = "".join(x for _, r, x in turns if r == "assistant")
        said = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        assert tuple(rows[conv])[1:5] == (
            len(turns), hashlib.sha256(said.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest())
        assert rows[conv]["formatted_chars"] == sum(len(p["formatted"]) for p in parts if p["conv_id"] == conv)


def test_no_conversations(spark):
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], TURNS))).count() == 0


# Made-up pages; one looks like an archive, one needs several chunks.
PAGES = {
    1: "same", 2: None, 3: "same", 4: "WARC/1.1\r\nContent-Length: 3\r\n\r\n", 5: "é" * 400_000, 6: "", 7: "same", 8: "same longer",
}


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back_from_archives(spark, tmp_path, least):
    rows = [(i, None if i == 3 else f"http://x.example/{i} \n", html, "x") for i, html in PAGES.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    archives = warc.write_archives(pages, str(tmp_path), least_bytes=least)
    chunks = warc.read_archives(archives, str(tmp_path)).collect()
    bodies = {i: (html or "").encode() for i, html in PAGES.items()}
    for i, body in bodies.items():
        mine = sorted((c for c in chunks if c["page_id"] == i), key=lambda c: c["chunk"])
        first = max(j for j, other in bodies.items() if other == body) if len(body) >= least else i
        assert [c["last"] for c in mine] == [False] * (len(mine) - 1) + [True]
        assert mine[-1]["refers_to"] == (None if first == i else first)
        assert mine[-1]["record_type"] == ("response" if first == i else "revisit")
        assert mine[-1]["payload_bytes"] == len(body)
        assert mine[-1]["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert b"".join(c["data"] for c in mine) == (body if first == i else b"")
    assert all(len(c["data"]) <= warc.CHUNK_BYTES for c in chunks)


def test_every_record_is_compressed_on_its_own(spark, tmp_path):
    pages = spark.createDataFrame([(i, None, html) for i, html in PAGES.items()], "page_id long, url string, html string")
    seen = 0
    for file, records in warc.write_archives(pages, str(tmp_path)).collect():
        rest = (tmp_path / file).read_bytes()
        for _ in range(records):
            unpack = zlib.decompressobj(wbits=31)
            assert unpack.decompress(rest).startswith(b"WARC/1.1\r\n") and unpack.eof
            rest, seen = unpack.unused_data, seen + 1
        assert not rest
    assert seen == len(PAGES)


def test_pages_that_share_an_id_or_have_none_keep_their_payloads(spark, tmp_path):
    # Made-up pages: one id with three payloads, one of them twice, and pages without an id.
    given = [(1, "short"), (1, "long " * 100_000), (1, "é"), (1, "é"), (2, "short"), (None, "short"), (None, "alone"), (None, None)]
    pages = spark.createDataFrame([(i, None, html) for i, html in given], "page_id long, url string, html string")
    records = {}
    for c in warc.read_archives(warc.write_archives(pages, str(tmp_path)), str(tmp_path)).orderBy("chunk").collect():
        page, refers_to, data = records.get((c["file"], c["record"]), (c["page_id"], c["refers_to"], b""))
        records[c["file"], c["record"]] = page, refers_to, data + c["data"]
    assert sorted(records.values(), key=str) == sorted(
        [(i, 2, b"") if html == "short" and i != 2 else (i, None, (html or "").encode()) for i, html in given], key=str)


def test_a_large_payload_is_written_from_bounded_chunks(spark):
    html = "".join(f"{i:07d}é" for i in range(100_000))
    pages = spark.createDataFrame([(1, None, html), (2, None, None)], "page_id long, url string, html string")
    chunks = warc.split_pages(pages).orderBy("page_id", "chunk").collect()
    assert [len(c["data"]) for c in chunks] == [warc.CHUNK_BYTES] * 3 + [900_000 - 3 * warc.CHUNK_BYTES, 0]
    assert b"".join(c["data"] for c in chunks) == html.encode()


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, str(tmp_path)), str(tmp_path)).count() == 0
