"""SentencePiece ids of whole texts, with the bytes of the text that each piece stands for.

The library says which pieces a text has, but a piece is a part of the *normalised* text: a model's
character map may replace, join or drop characters, and spaces are written as U+2581. So the text is
normalised here as well, by the longest prefix that the map knows at each position, and every
normalised byte keeps the position of the source byte it came from. The pieces' lengths then lead
back to the source. Both normalised texts must have the same length, else the row is refused.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mempulse.llm.encoding import id_and_text, vocabulary_file

SPACE = "▁".encode()
ENCODED = "doc_id long, n_tokens long, ids binary, starts array<int>, ends array<int>"


def message_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """``(number, value)`` of a serialized protocol buffer's fields; fixed-size values as bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield field, message[at : at + size]
        at += size


class CharacterMap:
    """A compiled map from character sequences to their normal form.

    It holds a double-array trie of UTF-8 keys, whose values are positions in a block of
    NUL-terminated replacements.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self._replacements = compiled[4 + size :]
        changed = {a for a in range(128) if self.longest_prefix(bytes([a]), 0)[0]}
        joined = {a for a in range(128) for b in range(128) if self.longest_prefix(bytes([a, b]), 0)[0] == 2}
        kept = "".join(re.escape(chr(a)) for a in range(1, 128) if a not in changed | joined and a != 32)
        # ASCII characters that stay as they are, whatever ASCII character follows.
        self.unchanged = re.compile(f"[{kept}]+(?=[\\x00-\\x7f]|$)".encode() if kept else b"(?!)")

    def longest_prefix(self, source: bytes, at: int) -> tuple[int, bytes]:
        """The length of the longest key at a position, 0 if none is there, and its replacement."""
        units = self._units
        length, value, unit = 0, 0, units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for read in range(at, len(source)):
            byte = source[read]
            node ^= byte
            unit = units[node]
            if unit & 0x800000FF != byte:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                length, value = read + 1 - at, units[node] & 0x7FFFFFFF
        return length, self._replacements[value : self._replacements.index(0, value)] if length else b""

    def normalise(self, source: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Start, end and normal form of each part of a UTF-8 text, in order."""
        at = 0
        while at < len(source):
            run = self.unchanged.match(source, at)
            if run:
                yield at, run.end(), run[0]
                at = run.end()
                continue
            length, replacement = self.longest_prefix(source, at)
            if not length:
                length = 1 if source[at] < 128 else 2 + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                replacement = source[at : at + length]
            yield at, at + length, replacement
            at += length


class PieceEncoder:
    """A SentencePiece model that tells which source bytes each piece covers.

    Texts longer than ``part_characters`` are encoded in parts if the model allows it, so that the
    library's working memory stays bounded: none of its pieces may go on after the end of a word.
    """

    def __init__(self, path: str, part_characters: int = 500_000):
        self.model = SentencePieceProcessor(model_file=path)
        flags = {3: 1, 4: 1, 5: 1}  # dummy prefix, extra white space removed, spaces escaped
        compiled, suffix = b"", 0
        for field, value in message_fields(self.model.serialized_model_proto()):
            if field == 3:
                normaliser = dict(message_fields(value))
                flags |= {k: v for k, v in normaliser.items() if k in flags}
                compiled = normaliser.get(2, compiled)
            elif field == 2:
                suffix = dict(message_fields(value)).get(24, suffix)
        if suffix or not flags[5]:
            raise ValueError("models that keep spaces, or put them at the end of words, aren't supported")
        self.prefix, self.squeeze = bool(flags[3]), bool(flags[4])
        self.map = CharacterMap(compiled) if compiled else None
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i).encode() for i in ids]
        self._lengths = np.array([
            0 if self.model.is_control(i) else 1 if self.model.is_byte(i) else len(p) for i, p in zip(ids, pieces)
        ])
        self._opens = np.array([p.startswith(SPACE) for p in pieces])
        apart = self.prefix and not self.squeeze and not self.map
        self._apart = apart and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self._part = part_characters

    def _parts(self, text: str) -> Iterator[str]:
        """The text, cut at single spaces after a word if it is long; those spaces are left out,
        as the library puts one before each part."""
        start = 0
        while self._apart and len(text) - start > self._part:
            cut = re.compile(r"(?<=[^ ▁]) ").search(text, start + self._part)
            if not cut or cut.end() == len(text):
                break
            yield text[start : cut.start()]
            start = cut.end()
        yield text[start:]

    def alignment(self, source: bytes) -> np.ndarray:
        """For each byte of the normalised text, and its end, the source byte that it came from."""
        if not source:
            return np.zeros(1, np.int32)
        if not self.map and not self.squeeze:
            width = np.where(np.frombuffer(source, np.uint8) == 32, len(SPACE), 1)
            found = np.repeat(np.arange(len(source), dtype=np.int32), width)
            return np.concatenate([np.zeros(len(SPACE) * self.prefix, np.int32), found, np.int32([len(source)])])
        parts = self.map.normalise(source) if self.map else ((i, i + 1, source[i : i + 1]) for i in range(len(source)))
        normal, origins = bytearray(), []
        begun, after_space, end = False, self.squeeze, 0
        for start, end, form in parts:
            if not begun:
                if self.squeeze and form == b" ":
                    continue
                begun = True
                if self.prefix:
                    normal += SPACE
                    origins += [start] * len(SPACE)
            same = form == source[start:end]
            if after_space:
                start += same * (len(form) - len(form.lstrip(b" ")))
                form = form.lstrip(b" ")
            for i, byte in enumerate(form):
                written = SPACE if byte == 32 else form[i : i + 1]
                normal += written
                origins += [start + i * same] * len(written)
            if form:
                after_space = self.squeeze and form.endswith(b" ")
        while self.squeeze and normal.endswith(SPACE):
            end = origins[-len(SPACE)]
            del normal[-len(SPACE) :], origins[-len(SPACE) :]
        return np.array([*origins, end], np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end id, and where in the UTF-8 text each piece starts and ends."""
        ids, lengths = [], []
        for part in self._parts(text):
            found = self.model.encode(part, return_type="numpy").astype(np.int64)
            length = self._lengths[found]
            if (found == self.model.unk_id()).any():
                length = np.array([len(p.encode()) for p in self.model.encode(part, out_type=str)])
            ids.append(found)
            lengths.append(length)
        source = text.encode("utf-8", "replace")
        origins = self.alignment(source)
        ends = np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int64)
        if ends[-1] != len(origins) - 1:
            raise ValueError(f"{len(origins) - 1} normalised bytes, but pieces of {ends[-1]}")
        places, end = origins[ends], np.int32([len(source)])
        whole = np.concatenate([[self.model.bos_id()], *ids, [self.model.eos_id()]]).astype("<u4")
        return whole, np.concatenate([[np.int32(0)], places[:-1], end]), np.concatenate([[np.int32(0)], places[1:], end])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, put together from parts if it is long and the model allows it."""
        parts, start, size = [], 0, max(1, self._part // 4)
        while self._apart and len(ids) - start > size:
            openings = np.flatnonzero(self._opens[ids[start + size :]])
            if not len(openings):
                break
            cut = start + size + int(openings[0])
            parts.append(self.model.decode(ids[start:cut].tolist()))
            start = cut
        return " ".join([*parts, self.model.decode(ids[start:].tolist())])


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder of one model file, kept between tasks."""
    return PieceEncoder(path)


BATCH_BYTES = 16 << 20


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids, starts, ends`` of every row: the model's ids and their source bytes.

    ``ids`` are little-endian unsigned 32-bit numbers, begin and end id included; ``starts`` and
    ``ends`` hold the byte of the UTF-8 text at which each piece begins and ends (from 0). A NULL text
    counts as empty and has only the begin and end id. Rows with repeated or NULL ids are encoded like
    all others, and an empty table gives no rows. Very long texts are encoded whole, in parts where
    that can't change the ids.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            rows, held = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encoder.encode(text.as_py())
                rows.append((key, *found))
                held += 3 * found[0].nbytes
                if held > BATCH_BYTES:
                    yield encoded_batch(rows)
                    rows, held = [], 0
            yield encoded_batch(rows)

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, ENCODED)


def encoded_batch(rows: list[tuple]) -> pa.RecordBatch:
    bounds = np.cumsum([0, *(len(row[1]) for row in rows)]).astype(np.int32)

    def lists(column: int) -> pa.ListArray:
        return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *(row[column] for row in rows)]))

    return pa.RecordBatch.from_arrays(
        [
            pa.array([row[0] for row in rows], pa.int64()),
            pa.array(np.diff(bounds), pa.int64()),
            pa.array([row[1].tobytes() for row in rows], pa.binary()),
            lists(2),
            lists(3),
        ],
        ["doc_id", "n_tokens", "ids", "starts", "ends"],
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: the text that the model makes of each row's ids again."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            texts = [encoder.decode(np.frombuffer(ids.as_buffer(), "<u4")) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    narrow = encoded.select("doc_id", "n_tokens", "ids")
    return narrow.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, text string")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model_file = vocabulary_file("piece_bpe_32k.model")
    found = decode_pieces(encode_pieces(docs, model_file), model_file)
    return found.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
