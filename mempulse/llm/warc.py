"""Web archives of Zstandard frames with a shared dictionary: a writer and a validating reader.

An archive starts with a skippable frame that holds the dictionary, itself compressed or not.
Each record is a frame of its own, compressed with that dictionary. A page whose payload another
page holds is written as a *revisit* record, which keeps the headers and names the other record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.llm.storage import create, one_task_per_row, open_input, stored
from mempulse.session import fresh_dir

_DICTIONARY_MAGIC = 0x184D2A5D
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"  # pages carry no time of capture, and the header is mandatory
_DICTIONARY_SAMPLE = 200
_READ_BYTES = 64 << 10
_PAGE_URN = re.compile(r"<urn:page:(-?\d*)>")

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, payload binary"
)


class CorruptArchive(ValueError):
    """An archive with a bad frame, header, length or digest."""


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _one_line(url: str | None) -> str | None:
    return None if url is None else re.sub(r"[\r\n]+", " ", url).strip()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page: dict) -> bytes:
    """One record from ``page_id, url, payload, digest`` and, for a revisit, ``refers_to``."""
    revisit = page["refers_to"] is not None
    http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(page["payload"])}
    block = _headers("HTTP/1.1 200 OK", http) + (b"" if revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page["page_id"]),
        "WARC-Date": _DATE,
        "WARC-Target-URI": _one_line(page["url"]),
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _urn(page["refers_to"]) if revisit else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _split_headers(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not found or not lines[0].startswith(first):
        raise CorruptArchive(f"headers don't start with {first.decode()} or don't end")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise CorruptArchive(f"a header line without a colon: {line[:80]!r}")
        fields[name.decode().strip().lower()] = value.decode().strip()
    return fields, rest


def _length(fields: dict[str, str]) -> int:
    value = fields.get("content-length", "")
    if not value.isdecimal():
        raise CorruptArchive("no valid Content-Length")
    return int(value)


def parse_record(data: bytes) -> dict:
    """A row of :data:`RECORDS`; refuses records with bad headers, lengths or digests."""
    fields, rest = _split_headers(data, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "warc-payload-digest"} - set(fields)
    if missing:
        raise CorruptArchive(f"missing headers: {sorted(missing)}")
    length = _length(fields)
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise CorruptArchive(f"the block has {len(rest) - 4} bytes, not {length}")
    http, payload = _split_headers(rest[:length], b"HTTP/1.")
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    page = _PAGE_URN.fullmatch(fields["warc-record-id"])
    refers_to = _PAGE_URN.fullmatch(fields.get("warc-refers-to", ""))
    if kind not in ("response", "revisit") or not page or (kind == "revisit") != bool(refers_to):
        raise CorruptArchive(f"a {kind} record with wrong identifiers")
    if kind == "response":
        if len(payload) != _length(http):
            raise CorruptArchive("the payload's length differs from the HTTP header")
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise CorruptArchive("the payload doesn't match its digest")
    return {
        "page_id": int(page[1]) if page[1] else None,
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": int(refers_to[1]) if refers_to else None,
        "payload_bytes": _length(http),
        "payload_digest": digest,
        "payload": payload if kind == "response" else None,
    }


def make_dictionary(samples: list[bytes], size: int = 16 << 10) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``samples``, or their raw start where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        raw = b"".join(samples)[:size].ljust(8, b"\0")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(stream, records: Iterable[bytes]) -> int:
    """Write records as one archive; its dictionary comes from the first of them."""
    records, sample = iter(records), []
    for record in records:
        sample.append(record)
        if len(sample) == _DICTIONARY_SAMPLE:
            break
    dictionary = make_dictionary(sample)
    packed = zstandard.ZstdCompressor(level=9).compress(dictionary.as_bytes())
    stream.write(struct.pack("<II", _DICTIONARY_MAGIC, len(packed)) + packed)
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
    count = 0
    for part in (sample, records):
        for record in part:
            stream.write(compress(record))
            count += 1
    return count


def read_archive(stream) -> Iterator[bytes]:
    """The decompressed records of an archive, one frame at a time."""
    magic, size = struct.unpack("<II", stream.read(8).ljust(8, b"\0"))
    packed = stream.read(size) if magic == _DICTIONARY_MAGIC else b""
    if magic != _DICTIONARY_MAGIC or len(packed) != size:
        raise CorruptArchive("no dictionary frame at the start")
    raw = zstandard.ZstdDecompressor().decompress(packed) if packed[:4] == _ZSTD_MAGIC else packed
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
    frame, parts, data = decompressor.decompressobj(), [], b""
    while data := data or stream.read(_READ_BYTES):
        try:
            parts.append(frame.decompress(data))
        except zstandard.ZstdError as error:
            raise CorruptArchive(f"a bad frame: {error}") from error
        data = b""
        if frame.eof:
            yield b"".join(parts)
            data = frame.unused_data
            frame, parts = decompressor.decompressobj(), []
    if parts:
        raise CorruptArchive("the last frame is cut off")


def find_revisits(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` for every page.

    Of pages with equal payloads, that with the largest id is the one the others refer to. Only
    digests are grouped; the groups of several pages are stored first, so Spark knows their size
    when it plans the join and moves the payloads only if there are many such groups.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    groups = hashed.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    copied = stored(pages.sparkSession, groups.where("n > 1").select("digest", "latest"), f"{folder}/copied")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    return hashed.join(copied, "digest", "left").select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html``; one row (``path, records``) per archive, stored in ``folder``.

    Each task writes one archive, and the rows name only those of successful tasks. NULL html is an
    empty payload; rows with a repeated id and payload are all responses if the id is the largest
    of its group; an empty table gives archives without records, or none.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, system, path = create(f"{folder}/archives", "pages", ".warc.zst")
        with system.open_output_stream(path, compression=None) as stream:
            rows = (page.as_py() for batch in batches for page in batch.to_struct_array())
            records = write_archive(stream, map(format_record, rows))
        yield pa.RecordBatch.from_pylist([{"path": uri, "records": records}])

    manifest = find_revisits(pages, folder).mapInArrow(write, "path string, records long")
    return stored(pages.sparkSession, manifest, f"{folder}/manifest")


def read_archives(archives: DataFrame, batch_bytes: int = 16 << 20) -> DataFrame:
    """The records (:data:`RECORDS`) of all archives in the column ``path``.

    A revisit's length and digest are those of the payload it refers to; its payload is NULL.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows, held = [], 0
            with open_input(path) as stream:
                for number, record in enumerate(read_archive(stream)):
                    try:
                        rows.append(parse_record(record))
                    except CorruptArchive as error:
                        raise CorruptArchive(f"{path}, record {number}: {error}") from error
                    held += len(record)
                    if held > batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return one_task_per_row(archives.select("path")).mapInArrow(read, RECORDS)


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives, read them back and report each record without its payload."""
    folder = fresh_dir(spark, "archives")
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
