"""Web archives (WARC) compressed with Zstandard, one frame for each record.

An archive may begin with a skippable frame that holds the dictionary its records were
compressed with.  The reader loads it, decodes frame by frame and checks each record's headers
and lengths.  The writer stores a payload once; pages that repeat it become revisit records.

Archives are written with Spark's text writer, so they reach any storage that Spark can write
and survive repeated tasks.  It ends each row with a separator; an empty skippable frame serves
as one, which every Zstandard reader passes over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.frames import join_lookup, saved

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18", re.DOTALL)
SMALLEST_REVISIT = 100
SAMPLE_BYTES, DICTIONARY_BYTES = 4_000_000, 32_768
CHUNK = 1 << 16
BATCH_BYTES = 8_000_000
ARCHIVE_BYTES = 64_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, problem string")


def _record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    revisit = refers_to is not None
    target = re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), url or f"urn:page:{page_id}")
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block += b"" if revisit else payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A compression dictionary, or none where the samples are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def _archives(date: str, archive_bytes: int):
    """Whole archives of about ``archive_bytes``: a dictionary, learnt from a task's first pages, then records."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor, lead, done, size = None, b"", [], 0
        for frame in frames:
            if compressor is None:
                samples, seen = [], 0
                for html in frame["html"]:
                    samples.append((html or "").encode()[:SAMPLE_BYTES // 100])
                    seen += len(samples[-1])
                    if seen > SAMPLE_BYTES:
                        break
                learnt = train_dictionary(samples)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=learnt, write_content_size=True)
                if learnt:
                    data = learnt.as_bytes()
                    lead = DICTIONARY_MAGIC + len(data).to_bytes(4, "little") + data
            for page_id, url, html, digest, refers in zip(*(frame[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                done.append(compressor.compress(_record(page_id, url, (html or "").encode(), digest, None if pd.isna(refers) else int(refers), date)))
                size += len(done[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"archive": [lead + b"".join(done)]})
                    done, size = [], 0
        if done:
            yield pd.DataFrame({"archive": [lead + b"".join(done)]})

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    Of equal payloads of at least 100 bytes the one with the smallest ``page_id`` is stored as a
    response and the others refer to it.  A null ``html`` is an empty payload.  Rows that repeat
    the smallest id are responses each; other columns are ignored.  ``date`` stands in every record.
    A new archive begins once one has ``archive_bytes``, so only a single larger record exceeds that.
    """
    marked = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    repeated = saved(marked.where(F.octet_length("html") >= SMALLEST_REVISIT).groupBy("digest")
                     .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = join_lookup(marked, repeated, ["digest"], "page_id", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))
    archived = rows.mapInPandas(_archives(date, archive_bytes), "archive binary").select(F.col("archive").cast("string"))
    archived.write.option("lineSep", EMPTY_FRAME).option("compression", "none").option("maxRecordsPerFile", 1).text(folder)


def _parse(data: bytes) -> dict[str, object]:
    """One record's fields; ``problem`` says what is wrong with it, else it is null."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    bare = lambda key: fields.get(key, "").strip("<>") or None
    out = {"record_id": bare("warc-record-id"), "record_type": bare("warc-type"), "target_uri": fields.get("warc-target-uri"),
           "refers_to": bare("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
           "payload_bytes": None, "payload": None, "problem": None}
    length = fields.get("content-length", "")
    if not found or not lines[0].startswith("WARC/1."):
        return out | {"problem": "no WARC header"}
    if missing := [k for k in ("warc-record-id", "warc-type", "warc-date", "content-length") if not fields.get(k)]:
        return out | {"problem": f"missing {missing[0]}"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "wrong content-length"}
    block = rest[:-4]
    if not fields.get("content-type", "").startswith("application/http"):
        return out | {"payload": block, "payload_bytes": len(block)}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(stated[1]) if stated else None}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if stated and int(stated[1]) != len(payload):
        return out | {"problem": "wrong payload length"}
    if out["payload_digest"] and len(out["payload_digest"]) == 64 and hashlib.sha256(payload).hexdigest() != out["payload_digest"]:
        return out | {"problem": "wrong payload digest"}
    return out


def records(archive: bytes) -> Iterator[dict[str, object]]:
    """The records of one archive.  A broken frame gives a last record that says so."""
    view, at, decoder = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if SKIPPABLE.match(view, at) and at + 8 <= len(view):
            end = at + 8 + int.from_bytes(view[at + 4:at + 8], "little")
            if at == 0 and view[:4] == DICTIONARY_MAGIC:
                data = bytes(view[8:end])
                if data[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            at = end
            continue
        frame, parts = decoder.decompressobj(), []
        try:
            while not frame.eof and at < len(view):
                fed = view[at:at + CHUNK]
                parts.append(frame.decompress(fed))
                at += len(fed) - len(frame.unused_data)
        except zstandard.ZstdError:
            parts = None
        if parts is None or not frame.eof:
            yield _parse(b"") | {"problem": "broken frame"}
            return
        yield _parse(b"".join(parts))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, with ``problem`` null for valid ones.

    A task holds one archive at a time, compressed.  Archives from elsewhere may have up to 2 GB.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for frame in frames:
            for archive in frame["content"]:
                done, size = [], 0
                for record in records(archive):
                    done.append(record)
                    size += len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(done, columns=columns).astype({"payload_bytes": "Int64"})
                        done, size = [], 0
                if done:
                    yield pd.DataFrame(done, columns=columns).astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(read, RECORD)
