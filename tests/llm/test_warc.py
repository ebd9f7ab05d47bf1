import hashlib

import zstandard

from churnlens.llm import warc

PAGE = "<p>made-up page</p>" * 10


def pages(spark):
    rows = [(i, f"http://h/{i} é\n", f"<p>{i}</p>" * (i + 1), "x") for i in range(60)]
    rows += [(100, "u", PAGE, ""), (90, None, PAGE, ""), (110, "u", PAGE, ""), (120, "u", None, ""), (121, "u", "", ""), (130, "u", "é" * 200_000, ""), (130, "u", "é" * 200_000, "")]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)


def test_round_trip(spark, tmp_path):
    rows, df = pages(spark)
    warc.write_archives(df, str(tmp_path / "archives"))
    found = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert len(found) == len(rows) and not any(r.problem for r in found)
    text = {r[0]: (r[2] or "").encode() for r in rows}
    for r in found:
        page = int(r.record_id.removeprefix("urn:page:"))
        assert (r.payload_bytes, r.payload_digest) == (len(text[page]), hashlib.sha256(text[page]).hexdigest())
        if page in (100, 110):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:90", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, text[page])


def test_archives_stay_small(spark, tmp_path):
    rows, df = pages(spark)
    warc.write_archives(df.coalesce(1), str(tmp_path / "small"), archive_bytes=2_000)
    files = list((tmp_path / "small").glob("part-*"))
    assert len(files) > 3 and all(f.read_bytes()[:4] in (warc.DICTIONARY_MAGIC, zstandard.FRAME_HEADER) for f in files)
    found = warc.read_archives(spark, str(tmp_path / "small")).collect()
    assert len(found) == len(rows) and not any(r.problem for r in found)


def test_dictionary_is_loaded_from_the_first_frame():
    samples = [f"record {i} of many alike, with header lines and a body {i * 7}".encode() * 5 for i in range(500)]
    learnt = warc.train_dictionary(samples)
    compressor = zstandard.ZstdCompressor(dict_data=learnt)
    record = warc._record(1, "http://h/", b"body", hashlib.sha256(b"body").hexdigest(), None, "2024-01-01T00:00:00Z")
    for data in (learnt.as_bytes(), zstandard.ZstdCompressor().compress(learnt.as_bytes())):
        archive = warc.DICTIONARY_MAGIC + len(data).to_bytes(4, "little") + data + compressor.compress(record) * 2
        assert [(r["problem"], r["payload"]) for r in warc.records(archive)] == [(None, b"body")] * 2


def test_faults_are_reported():
    squeeze = zstandard.ZstdCompressor().compress
    good = warc._record(1, "http://h/", b"body", hashlib.sha256(b"body").hexdigest(), None, "2024-01-01T00:00:00Z")
    problem = lambda *frames: [r["problem"] for r in warc.records(b"".join(frames))]
    assert problem(squeeze(good.replace(b"body", b"bodY")), squeeze(good)) == ["wrong payload digest", None]
    assert problem(squeeze(good[:-4])) == ["wrong content-length"]
    assert problem(squeeze(good.replace(b"WARC-Date", b"X-Date"))) == ["missing warc-date"]
    assert problem(squeeze(b"nothing")) == ["no WARC header"]
    assert problem(squeeze(good), squeeze(good)[:-9]) == [None, "broken frame"]
    assert problem() == []


def test_empty_table(spark, tmp_path):
    warc.write_archives(pages(spark)[1].limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
