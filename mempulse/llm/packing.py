"""Cost-balanced packing of token sequences into training sequences of a fixed capacity.

Training time of a sequence grows with its tokens (linear layers) and, per document in it, with
the square of the document's tokens (attention). Documents are assigned in descending length,
each to the sequence with the lowest estimated cost so far among those with room for it. When no
sequence has room for a whole document, it is cut, so all sequences of a window are filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.llm.encoding import encode_rows, id_and_text, vocabulary_file

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
_ID_BYTES = 4


@dataclass(frozen=True)
class Piece:
    """``length`` consecutive ids of one document, from its id number ``start`` on."""

    doc_id: int | None
    ids: bytes
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.ids, self.start, length),
            Piece(self.doc_id, self.ids, self.start + length, self.length - length),
        )


def assign(
    pieces: Iterable[Piece], capacity: int, linear: float, quadratic: float
) -> tuple[list[list[Piece]], list[Piece]]:
    """Completely filled sequences, and the pieces (fewer tokens than ``capacity``) left over."""
    full: list[list[Piece]] = []
    short: list[Piece] = []
    for piece in pieces:
        while piece.length >= capacity:
            head, piece = piece.cut(capacity)
            full.append([head])
        if piece.length:
            short.append(piece)
    count = sum(p.length for p in short) // capacity
    room = np.full(count, capacity)
    cost = np.zeros(count)
    filled: list[list[Piece]] = [[] for _ in range(count)]
    left: list[Piece] = []
    short.sort(key=lambda p: -p.length)
    for piece in short:
        while piece.length:
            fits = np.flatnonzero(room >= piece.length)
            if not len(fits):
                fits = np.flatnonzero(room)
            if not len(fits):
                left.append(piece)
                break
            best = fits[cost[fits].argmin()]
            head, piece = piece.cut(min(piece.length, int(room[best])))
            filled[best].append(head)
            room[best] -= head.length
            cost[best] += linear * head.length + quadratic * head.length**2
    return full + filled, left


def tail_sequences(left: list[Piece]) -> Iterator[list[Piece]]:
    """The last pieces in sequences whose lengths are powers of two, which need no padding."""
    total = sum(p.length for p in left)
    rest = iter(left)
    piece = next(rest, None)
    for bit in reversed(range(total.bit_length())):
        room = total & (1 << bit)
        sequence = []
        while room:
            head, tail = piece.cut(min(room, piece.length))
            sequence.append(head)
            room -= head.length
            piece = tail if tail.length else next(rest, None)
        if sequence:
            yield sequence


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 2048,
    linear: float = 1.0,
    quadratic: float = 1 / 4096,
    window_tokens: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document's ids (``end_id`` last) into sequences; one row per piece.

    Each task packs its own documents in windows of about ``window_tokens``, so no shuffle is
    needed and memory stays bounded by a window and the longest text. What a window leaves over
    (less than one sequence) goes into the next; a task's last leftover becomes sequences whose
    lengths are powers of two, so no sequence is padded. ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit integers; ``offset`` is its place in its sequence.

    A NULL or empty text has only the end id. Rows with a NULL or repeated id are packed like
    any others; an empty table gives no rows; other columns are ignored. The result depends on
    the order of rows in each partition, so the input should be a stored table.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 33

        def rows(sequences: Iterable[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            columns: list[list] = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    ids = p.ids[p.start * _ID_BYTES : (p.start + p.length) * _ID_BYTES]
                    tokens = len(p.ids) // _ID_BYTES
                    row = (p.doc_id, p.start, p.length, tokens, sequence_id, offset, ids)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += p.length
                sequence_id += 1
            types = [pa.int64()] * 6 + [pa.binary()]
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        window: list[Piece] = []
        tokens = 0
        for key, ids in encode_rows(batches, vocabulary, end_id):
            window.append(Piece(key, ids, 0, len(ids) // _ID_BYTES))
            tokens += window[-1].length
            if tokens >= window_tokens:
                sequences, window = assign(window, capacity, linear, quadratic)
                tokens = sum(p.length for p in window)
                yield rows(sequences)
        sequences, window = assign(window, capacity, linear, quadratic)
        yield rows([*sequences, *tail_sequences(window)])

    return id_and_text(docs, id_col, text_col).mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``documents`` packed into sequences of 2048 tokens, with a digest of each
    piece's ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = pack_documents(docs, vocabulary_file("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
