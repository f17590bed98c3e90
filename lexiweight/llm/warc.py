"""WARC archives in Zstandard form: written and read by Spark, one frame per record.

An archive starts with a skippable frame that holds a compression dictionary;
every record then is a Zstandard frame of its own, so a reader can start at any
record. Spark's text writer stores the frames, one per row: the line separator
is an empty skippable frame, which every Zstandard reader steps over. Archives
therefore land on any file system Spark writes to, and a lost executor's files
are committed or redone like those of any other job.

Of pages with the same payload of ``MIN_SHARED_BYTES`` or more, the one with the
largest id is stored as a ``response``; the others are ``revisit`` records that
refer to it and keep no payload.

Defined cases: a null payload is written as an empty one; a null address is left
out of the header; a row without an id is always a response; repeated rows are
stored each; an empty table gives no records; other columns are ignored. A
record that breaks the format is returned with ``error`` set, and reading goes
on with the next frame where that can still be found.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiweight.llm.texts import salted
from lexiweight.session import fresh_folder, materialize
from lexiweight.sources.tables import table_path

MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 32 << 20
SALTS = 32

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
# An empty skippable frame; all its bytes are ASCII, so it can be a line separator.
FRAME_SEPARATOR = ((0x184D2A50).to_bytes(4, "little") + bytes(4)).decode("ascii")
DICTIONARY_BYTES = 16 << 10
SAMPLE_BYTES = 1 << 20
FLUSH_BYTES = 8 << 20
DATE = "1970-01-01T00:00:00Z"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

RECORD_SCHEMA = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, payload binary, error string"
)


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload another page stores."""
    facts = pages.select("page_id", F.sha1("payload").alias("digest")).filter(
        F.col("page_id").isNotNull() & (F.octet_length("payload") >= MIN_SHARED_BYTES)
    )
    facts = materialize(facts, "payload-digests")
    shared = (
        facts.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
        .filter(F.col("least") < F.col("refers_to"))
        .drop("least")
    )
    # One payload may belong to a large part of all pages, so its rows are dealt over several tasks.
    dealt = facts.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    return (
        dealt.join(salted(shared, SALTS), ["digest", "salt"])
        .filter(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "digest", "refers_to")
        .distinct()
    )


def _record(page_id, url, payload: bytes, refers_to) -> bytes:
    """The bytes of one record; a revisit keeps the HTTP head, with the payload's length, but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head.append(f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>")
    head.append(f"WARC-Date: {DATE}")
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is None:
        body += payload
    else:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for records like these; with too few to train one, the first record itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(records[0][:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer, waiting, held = None, [], 0
    as_batch = lambda frames: pa.record_batch([pa.array(frames, pa.binary())], names=["frame"])

    def start() -> tuple[zstandard.ZstdCompressor, list[bytes]]:
        dictionary = _dictionary(waiting)
        raw = dictionary.as_bytes()
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        return packer, [DICTIONARY_MAGIC + len(raw).to_bytes(4, "little") + raw, *map(packer.compress, waiting)]

    for batch in batches:
        frames = []
        for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
            record = _record(page_id, url, payload, refers_to)
            if packer is None:
                waiting.append(record)
                held += len(record)
                if held >= SAMPLE_BYTES:
                    packer, frames = start()
            else:
                frames.append(packer.compress(record))
        yield as_batch(frames)
    if packer is None and waiting:
        yield as_batch(start()[1])


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Store ``page_id, url, html`` as archives of about ``archive_bytes`` of payload each in the new folder ``path``."""
    pages = pages.select(
        F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    )
    total = pages.agg(F.sum(F.octet_length("payload") + 500)).first()[0] or 0
    n_archives = total // archive_bytes + 1
    dealt = pages.withColumn("digest", F.sha1("payload")).repartition(n_archives, "page_id", "digest")
    # Dealt alike, the small table of revisits meets the payloads without another shuffle of them.
    shared = materialize(revisits(pages), "revisits").repartition(n_archives, "page_id", "digest")
    records = dealt.join(shared, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    frames = records.mapInArrow(_frames, "frame binary")
    frames.select(F.col("frame").cast("string")).write.text(path, lineSep=FRAME_SEPARATOR)


def _split_frames(content: memoryview) -> Iterator[bytes]:
    """The decoded frames of an archive; the dictionary frame and separators are used up here."""
    at, decoder = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        magic = int.from_bytes(content[at : at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            end = at + 8 + int.from_bytes(content[at + 4 : at + 8], "little")
            if content[at : at + 4] == DICTIONARY_MAGIC:
                raw = bytes(content[at + 8 : end])
                # The format allows the dictionary itself to be compressed.
                if raw.startswith(zstandard.FRAME_HEADER):
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at = end
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            chunk = content[at : at + 65536]
            if not chunk:
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(reference: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", reference)
    return int(found[1]) if found else None


def parse_record(record: bytes) -> tuple:
    """One row of ``RECORD_SCHEMA``; ``error`` names the first rule that the record breaks."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    broken = lambda why: (None, headers.get("warc-target-uri"), None, None, headers.get("warc-type"), None, None, why)
    if not gap or not head.startswith(b"WARC/1."):
        return broken("no WARC header")
    if missing := [name for name in REQUIRED if not headers.get(name)]:
        return broken(f"missing {missing[0]}")
    if headers["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        return broken("wrong content-length")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    length = _headers(http).get("content-length", "")
    if not gap or not length.isdigit():
        return broken("no HTTP header")
    revisit = headers["warc-type"] == "revisit"
    try:
        digest = base64.b32decode(headers.get("warc-payload-digest", "").removeprefix("sha1:"))
    except ValueError:
        return broken("unreadable payload digest")
    if not revisit and (len(payload) != int(length) or hashlib.sha1(payload).digest() != digest):
        return broken("payload differs from its length or digest")
    refers_to = _page(headers.get("warc-refers-to", ""))
    url = headers.get("warc-target-uri")
    return _page(headers["warc-record-id"]), url, int(length), digest.hex(), headers["warc-type"], refers_to, payload, None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string())
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    as_batch = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            try:
                for record in _split_frames(memoryview(content.as_buffer())):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held >= FLUSH_BYTES:
                        yield as_batch(rows)
                        rows, held = [], 0
            except (ValueError, zstandard.ZstdError) as error:
                rows.append((None,) * 7 + (f"unreadable frame: {error}",))
            if rows:
                yield as_batch(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, checked: the columns of ``RECORD_SCHEMA``."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    return files.mapInArrow(_records, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a table folder and list what the archives hold."""
    path = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(table_path(folder, "pages")), path)
    return read_archives(spark, path).drop("payload")
