"""Benchmark passages inside documents, found despite small edits.

A passage of ``m`` characters changed by at most ``k`` edits keeps at least ``m - q + 1 - k * q`` of
its q-grams (the q-gram lemma), and insertions and deletions move them by at most ``k`` diagonals
(position in the document minus position in the passage). So shared q-grams are counted in
overlapping bands of diagonals; only regions with enough of them are aligned, within the band.

A line of underscores would share its only q-gram with itself at every place. Such repetitive q-grams
aren't counted. Passages that then have too few q-grams left, and short ones, are found by pieces: of
``k + 1`` pieces, ``k`` edits leave one unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.llm.characters import MIX, code_points

Q = 12
_TABLE_BITS = 22
MOST_DIAGONALS = 1 << 20  # aligned at once, which bounds the memory for a long repetitive text
_OUTSIDE = np.uint32(0xFFFFFFFF)  # stands for what lies before or after a text, and equals no character
_POWERS = [np.uint32(pow(int(MIX), n, 1 << 32)) for n in (1, 2, 4)]
FOUND = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"


def character_codes(text: str) -> np.ndarray:
    """One code point per character of the text, in lower case, any white space as a blank."""
    # U+0130 is the only character that lower() makes longer, which would shift all places after it.
    codes = code_points(text.replace("\u0130", "i").lower())
    return np.where((codes >= 9) & (codes <= 13) | (codes == 160), np.uint32(32), codes)


def qgram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of :data:`Q` (12) characters, from those of 1, 2, 4 and 8."""
    if len(codes) < Q:
        return np.zeros(0, np.uint32)
    one = (codes + np.uint32(1)) * MIX
    two = one[:-1] * _POWERS[0] + one[1:]
    four = two[:-2] * _POWERS[1] + two[2:]
    eight = four[:-4] * _POWERS[2] + four[4:]
    twelve = eight[:-4] * _POWERS[2] + four[8:]
    return (twelve ^ (twelve >> np.uint32(15))) * MIX


def banded_alignment(
    passage: np.ndarray, region: np.ndarray, band: int, start: int | None = None
) -> tuple[int, int]:
    """The least edits that turn ``passage`` into a part of ``region``, and where that part ends.

    The part may start at any of the first ``band`` characters, or only at ``start`` if given; only as
    many diagonals count.
    """
    steps = np.arange(band)
    padded = np.concatenate([region, np.full(max(0, len(passage) + band - len(region)), _OUTSIDE)])
    edits = np.zeros(band, int)
    if start is not None:
        edits = np.where(steps < start, len(passage) + band, steps - start)
    for row, code in enumerate(passage):
        changed = edits + (padded[row : row + band] != code)
        removed = np.append(edits[1:] + 1, len(passage) + band)
        edits = np.minimum.accumulate(np.minimum(changed, removed) - steps) + steps
    best = int(edits.argmin())
    return int(edits[best]), min(len(passage) + best, len(region))


def repetitive(codes: np.ndarray) -> np.ndarray:
    """Whether each q-gram repeats its first 1 to 6 characters over its whole length."""
    found = np.zeros(max(0, len(codes) - Q + 1), bool)
    for period in range(1, Q // 2 + 1):
        equal = np.cumsum(np.append(0, codes[:-period] == codes[period:]))
        found |= (equal[Q - period :] - equal[: len(equal) - Q + period])[: len(found)] == Q - period
    return found


@dataclass(frozen=True)
class Passage:
    item_id: int
    codes: np.ndarray
    budget: int

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Place and text of one more piece than there may be edits."""
        bounds = [n * len(self.codes) // (self.budget + 1) for n in range(self.budget + 2)]
        for start, end in zip(bounds, bounds[1:]):
            yield start, as_text(self.codes[start:end])


def as_text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def places(text: str, piece: str, whole_words: bool) -> np.ndarray:
    """Where ``piece`` starts in the text, overlaps included."""
    found, at = [], text.find(piece)
    while at >= 0:
        end = at + len(piece)
        if not whole_words or not (text[max(0, at - 1) : at].isalnum() or text[end : end + 1].isalnum()):
            found.append(at)
        at = text.find(piece, at + 1)
    return np.array(found, int)


class PassageIndex:
    """The q-grams of passages; :meth:`find` lists the passages in a text.

    One edit is allowed per ``characters_per_edit`` characters. Passages of fewer than 12 characters
    only count as whole words, and blank ones are never found.
    """

    def __init__(self, items: Sequence[tuple[int, str]], characters_per_edit: int = 20):
        if characters_per_edit <= Q + 1:
            raise ValueError(f"q-grams only find passages with an edit per more than {Q + 1} characters")
        self.passages: list[Passage] = []
        self._pieces: dict[tuple[str, bool], list[tuple[Passage, int]]] = {}
        grams, counted, least = [np.zeros(0, np.uint32)], [np.zeros(0, int)], []
        for item_id, text in items:
            codes = character_codes(text.strip())
            passage = Passage(item_id, codes, len(codes) // characters_per_edit)
            telling = np.flatnonzero(~repetitive(codes))
            if len(telling) > passage.budget * Q:
                self.passages.append(passage)
                grams.append(qgram_hashes(codes)[telling])
                counted.append(telling)
                least.append(len(telling) - passage.budget * Q)
            elif len(codes):
                for start, piece in passage.pieces():
                    self._pieces.setdefault((piece, len(codes) < Q), []).append((passage, start))
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._passage = np.repeat(np.arange(len(self.passages)), [len(g) for g in grams[1:]])[order]
        self._place = np.concatenate(counted)[order]
        self._step = np.array([p.budget + 1 for p in self.passages], int)
        self._least = np.array(least, int)
        self._maybe = np.zeros(1 << _TABLE_BITS, bool)
        self._maybe[self._hashes >> np.uint32(32 - _TABLE_BITS)] = True

    def _regions(self, codes: np.ndarray) -> Iterator[tuple[Passage, int, int]]:
        """Passages with the first and the number of the diagonals on which they may lie.

        Neighbouring bands that share enough q-grams with a passage make one region.
        """
        hashes = qgram_hashes(codes)
        at = np.flatnonzero(self._maybe[hashes >> np.uint32(32 - _TABLE_BITS)])
        first = np.searchsorted(self._hashes, hashes[at], "left")
        count = np.searchsorted(self._hashes, hashes[at], "right") - first
        total = int(count.sum())
        if not total:
            return
        hits = np.repeat(first - np.cumsum(count) + count, count) + np.arange(total)
        passage = self._passage[hits]
        band = (np.repeat(at, count) - self._place[hits]) // self._step[passage]
        # Passage and band in one number; bands may be negative, but not below the longest passage.
        lowest, bands = int(band.min()) - 1, int(band.max() - band.min()) + 3
        keys = passage * bands + band - lowest
        keys, shared = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
        keys = keys[shared >= self._least[keys // bands]]
        for run in np.split(keys, np.flatnonzero(np.diff(keys) > 1) + 1):
            if len(run):
                found = self.passages[int(run[0]) // bands]
                start = (int(run[0]) % bands + lowest) * (found.budget + 1)
                yield found, start - found.budget, (len(run) + 1) * (found.budget + 1) + 2 * found.budget

    def _regions_by_pieces(self, codes: np.ndarray) -> Iterator[tuple[Passage, int, int]]:
        """The same for the passages that are found by their pieces."""
        text = as_text(codes) if self._pieces else ""
        starts: dict[int, tuple[Passage, list[np.ndarray]]] = {}
        for (piece, whole_words), owners in self._pieces.items():
            if piece in text:
                at = places(text, piece, whole_words)
                for passage, place in owners:
                    starts.setdefault(id(passage), (passage, []))[1].append(at - place)
        for passage, found in starts.values():
            diagonals = np.unique(np.concatenate(found))
            width = 2 * passage.budget + 1
            apart = (np.diff(diagonals) > width) | (np.diff(diagonals // MOST_DIAGONALS) > 0)
            for run in np.split(diagonals, np.flatnonzero(apart) + 1):
                if len(run):
                    yield passage, int(run[0]) - passage.budget, int(run[-1] - run[0]) + width

    def find(self, text: str | None) -> list[dict]:
        """``item_id, start, end, edits`` of the closest occurrence of each passage in the text."""
        codes = character_codes(text or "")
        best: dict[int, dict] = {}
        for passage, low, width in chain(self._regions(codes), self._regions_by_pieces(codes)):
            known = best.get(passage.item_id)
            if known and not known["edits"]:
                continue
            region = codes[max(0, low) : max(0, low + len(passage.codes) + width)]
            region = np.concatenate([np.full(max(0, -low), _OUTSIDE), region])
            edits, end = banded_alignment(passage.codes, region, width)
            if edits > passage.budget or known and known["edits"] <= edits:
                continue
            # Backwards from where it ends, to where it starts.
            budget = passage.budget
            before = np.concatenate([np.full(budget, _OUTSIDE), region[:end][::-1]])
            _, length = banded_alignment(passage.codes[::-1], before, 2 * budget + 1, start=budget)
            best[passage.item_id] = {
                "item_id": passage.item_id, "start": max(0, low + end + budget - length), "end": low + end, "edits": edits,
            }
        return list(best.values())


def leaked_passages(
    text: str | Column, benchmark: DataFrame, characters_per_edit: int = 20, part_characters: int = 20_000_000
) -> Column:
    """For a text column, the benchmark items it contains: an array of :data:`FOUND` structs.

    ``benchmark`` has ``item_id`` and ``text``; rows without a text are ignored, and of items with
    the same id the closest counts. NULL and empty texts contain nothing. The items' index is
    broadcast, so a benchmark of more than ``part_characters`` is searched for in several parts.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = size // part_characters + 1
    context = benchmark.sparkSession.sparkContext
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        found.append(_finder(context.broadcast(PassageIndex([tuple(r) for r in rows], characters_per_edit)))(text))
    return F.concat(*found)


def _finder(index):
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("item_id", "start", "end", "edits")]))

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.find(text.as_py()) for text in texts], kind)

    return find


def leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id, item_id, start, end, edits``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = leaked_passages("text", spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.select("doc_id", F.inline(found))
