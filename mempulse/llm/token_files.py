"""Token-id files of independent Zstandard frames, readable one document at a time.

Layout of a file:

* one Zstandard frame per document, holding its ids as little-endian unsigned integers of 16 bits,
  or of 32 bits where the vocabulary needs them;
* a skippable frame with the documents' ids, in the order of the frames;
* a skippable frame with the seek table of the public seekable format: the compressed size, the
  size and a checksum (low 32 bits of XXH64) of each frame, then the number of frames.

Standard decoders skip the last two, so the file also decompresses as one stream of ids.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mempulse.llm.encoding import encode_rows, encoder, id_and_text, vocabulary_file
from mempulse.llm.storage import create, one_task_per_row, open_input, stored
from mempulse.session import fresh_dir

_SKIPPABLE = struct.Struct("<II")  # magic, size of the content
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER = struct.Struct("<IBI")  # number of frames, descriptor, magic of the seekable format
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_READ_BYTES = 8 << 20


class CorruptTokenFile(ValueError):
    """A file whose seek table, sizes or checksums don't agree with its frames."""


class TokenFileWriter:
    """Appends documents to an output stream; :meth:`close` adds the two tables."""

    def __init__(self, stream, id_bytes: int):
        self._stream = stream
        self._type = f"<u{id_bytes}"
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._frames: list[tuple[int, int, int]] = []
        self._doc_ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        raw = np.frombuffer(ids, "<u4").astype(self._type).tobytes()
        frame = self._compress(raw)
        self._stream.write(frame)
        self._frames.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self._doc_ids.append(doc_id)

    def close(self) -> None:
        known = np.array([i is not None for i in self._doc_ids], np.uint8)
        doc_ids = np.array([i or 0 for i in self._doc_ids], "<i8")
        width = np.dtype(self._type).itemsize
        index = self._compress(bytes([width]) + known.tobytes() + doc_ids.tobytes())
        table = np.array(self._frames, "<u4").tobytes()
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._stream.write(_SKIPPABLE.pack(_INDEX_MAGIC, len(index)) + index)
        self._stream.write(_SKIPPABLE.pack(_TABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFileReader:
    """Reads the tables of a random-access file, then only the frames that are asked for."""

    def __init__(self, file):
        self._file = file
        size = file.size()
        count, descriptor, magic = _FOOTER.unpack(self._at(size - _FOOTER.size, _FOOTER.size))
        if magic != _SEEKABLE_MAGIC or descriptor != _HAS_CHECKSUMS:
            raise CorruptTokenFile("no seek table with checksums at the end")
        table_at = size - _FOOTER.size - 12 * count
        if self._at(table_at - 8, 8) != _SKIPPABLE.pack(_TABLE_MAGIC, size - table_at):
            raise CorruptTokenFile("the seek table's size is wrong")
        self._frames = np.frombuffer(self._at(table_at, 12 * count), "<u4").reshape(-1, 3)
        self._ends = self._frames[:, 0].astype(np.int64).cumsum()
        index_at = int(self._ends[-1]) if count else 0
        magic, length = _SKIPPABLE.unpack(self._at(index_at, 8))
        if magic != _INDEX_MAGIC or index_at + 8 + length != table_at - 8:
            raise CorruptTokenFile("the frames' sizes don't add up")
        self._decompress = zstandard.ZstdDecompressor().decompress
        index = self._decompress(self._at(index_at + 8, length))
        self._type = f"<u{index[0]}"
        known, doc_ids = index[1 : 1 + count], np.frombuffer(index, "<i8", offset=1 + count)
        self.doc_ids = [i if k else None for i, k in zip(doc_ids.tolist(), known)]
        self.token_counts = (self._frames[:, 1] // index[0]).astype(np.int64)

    def _at(self, offset: int, length: int) -> bytes:
        data = self._file.read_at(length, offset) if offset >= 0 else b""
        if len(data) != length:
            raise CorruptTokenFile("the file ends early")
        return data

    def documents(self, wanted: Collection[int] | None = None) -> Iterator[tuple[int, bytes]]:
        """``(number of the frame, ids as unsigned 32-bit integers)``; all, or those in ``wanted``.

        Neighbouring frames are fetched together; only wanted frames are decompressed.
        """
        chosen = [n for n, i in enumerate(self.doc_ids) if wanted is None or i in wanted]
        at, block = 0, b""
        for place, n in enumerate(chosen):
            length, size, checksum = self._frames[n].tolist()
            start = int(self._ends[n]) - length
            if start + length > at + len(block):
                last = n
                for following in chosen[place + 1 :]:
                    if following != last + 1 or self._ends[following] - start > _READ_BYTES:
                        break
                    last = following
                at, block = start, self._at(start, int(self._ends[last]) - start)
            try:
                raw = self._decompress(block[start - at : start - at + length]) if size else b""
            except zstandard.ZstdError as error:
                raise CorruptTokenFile(f"frame {n} can't be read: {error}") from error
            if len(raw) != size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
                raise CorruptTokenFile(f"frame {n} doesn't match its size or checksum")
            yield n, np.frombuffer(raw, self._type).astype("<u4").tobytes()


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int | None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text and write its ids in ascending order of document id; one row per file.

    The rows (``part``, ``path``, ``documents``, ``tokens``, in the order of ``part``) are stored
    in ``folder`` too and name only the files of successful tasks. A NULL or empty text has only
    the end id; a NULL document id sorts first; repeated ids are all written, in any order among
    themselves; an empty table gives files without documents, or none.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_bytes = 2 if encoder(vocabulary).tokenizer.get_vocab_size() <= 1 << 16 else 4
        uri, system, path = create(f"{folder}/files", "part", ".tokens.zst")
        documents = tokens = 0
        with system.open_output_stream(path, compression=None) as stream:
            writer = TokenFileWriter(stream, id_bytes)
            for doc_id, ids in encode_rows(batches, vocabulary, end_id):
                writer.add(doc_id, ids)
                documents += 1
                tokens += len(ids) // 4
            writer.close()
        row = {"part": TaskContext.get().partitionId(), "path": uri, "documents": documents, "tokens": tokens}
        yield pa.RecordBatch.from_pylist([row])

    ordered = id_and_text(docs, id_col, text_col).orderBy("doc_id")
    manifest = ordered.mapInArrow(write, "part long, path string, documents long, tokens long")
    return stored(docs.sparkSession, manifest, f"{folder}/manifest")


def read_token_files(manifest: DataFrame, wanted: Collection[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents, or of the few ids in ``wanted``.

    ``start`` counts the ids of all documents before it over all files. Only one row per file is
    gathered to find where each file starts.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with open_input(file["path"]) as opened:
                    reader = TokenFileReader(opened)
                    starts = file["start"] + reader.token_counts.cumsum() - reader.token_counts
                    rows, held = [], 0
                    for n, ids in reader.documents(wanted):
                        rows.append((reader.doc_ids[n], int(starts[n]), len(ids) // 4, ids))
                        held += len(ids)
                        if held > _READ_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    return one_task_per_row(placed).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids"])


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to seekable files, read them back and digest each
    document's ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_dir(spark, "token-files")
    manifest = write_token_files(docs, folder, vocabulary_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
