"""Token ids of whole texts, with repeated words encoded once per Python worker.

A vocabulary file is read by the ``tokenizers`` library on the executors, so its path must be
readable there. Encoding a word costs far more than looking it up, and words repeat, so each
worker keeps a bounded cache from a word (with the white space before it) to its ids, and looks each
different word of a group of texts up once. Texts are split before white space and after letters
only, where the supported pre-tokenizers always split. The few texts with characters for which that
isn't certain are encoded as a whole.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Classes of characters: a text is cut wherever the class falls, so before white space and after letters.
_SPACE, _OTHER, _LETTER, _UNSURE = range(4)
_JOINED_CHARACTERS = 1 << 20


def _character_classes() -> np.ndarray:
    of_category = {"Zs": _SPACE, "Zl": _SPACE, "Zp": _SPACE, "No": _UNSURE, "Nl": _UNSURE}
    of_category |= dict.fromkeys(("Lu", "Ll", "Lt", "Lm", "Lo"), _LETTER)
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter((of_category.get(c, _OTHER) for c in categories), np.uint8)
    classes[9:14] = _SPACE
    # Programs differ on whether these are white space; the last is the one letter whose lower case
    # ends in a mark.
    classes[[0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0x130]] = _UNSURE
    return classes


_CLASSES = _character_classes()


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCachingEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as ``Tokenizer.encode`` does."""

    def __init__(self, path: str, cache_entries: int = 800_000, longest_cached: int = 64):
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content for token in added]
        self._cache: dict[str, bytes] = {}
        self._cache_entries = cache_entries
        self._longest_cached = longest_cached

    def _encode_each(self, texts: Sequence[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text. All are cut into words together, and each different word is looked up once."""
        joined = "".join(texts)
        if not joined:
            return [b""] * len(texts)
        starts = np.cumsum([0, *map(len, texts)])
        edges = np.flatnonzero(self._cuts(texts, joined, starts))
        utf8 = joined.encode()
        at = edges
        if len(utf8) > len(joined):
            first_bytes = np.flatnonzero(np.frombuffer(utf8, np.int8) >= -64)
            at = np.append(first_bytes, len(utf8))[edges]
        buffers = [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(utf8)]
        words = pa.Array.from_buffers(pa.string(), len(edges) - 1, buffers).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids_of(different), pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(edges, starts)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data]).to_pylist()

    def _cuts(self, texts: Sequence[str], joined: str, starts: np.ndarray) -> np.ndarray:
        """Whether a word starts at each place of the joined texts; the last place is their end."""
        classes = _CLASSES[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        cuts = np.zeros(len(joined) + 1, bool)
        np.less(classes[1:], classes[:-1], out=cuts[1:-1])
        unsure = np.searchsorted(starts, np.flatnonzero(classes == _UNSURE), "right") - 1
        whole = set(unsure.tolist())
        whole.update(n for n, text in enumerate(texts) if not unicodedata.is_normalized("NFC", text))
        for token in self._added:
            if token in joined:
                whole.update(n for n, text in enumerate(texts) if token in text)
        for n in whole:
            cuts[starts[n] : starts[n + 1]] = False
        cuts[starts] = True
        return cuts

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of different words, from the cache where it has them."""
        found = list(map(self._cache.get, words))
        missing = [w for w, ids in zip(words, found) if ids is None]
        if missing:
            new = dict(zip(missing, self._encode_each(missing)))
            if len(self._cache) + len(new) > self._cache_entries:
                self._cache.clear()
            if len(new) <= self._cache_entries:
                self._cache.update((w, ids) for w, ids in new.items() if len(w) <= self._longest_cached)
            found = [new[w] if ids is None else ids for w, ids in zip(words, found)]
        return found


@lru_cache(maxsize=2)
def encoder(path: str) -> WordCachingEncoder:
    """The worker's encoder of one vocabulary file, kept between tasks.

    A task has one core, so the library's own threads are off unless the environment asks for them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCachingEncoder(path)


def encode_rows(
    batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int | None
) -> Iterator[tuple[int | None, bytes]]:
    """``(id, ids)`` for each row of two-column batches, ``end_id`` appended to each text's ids."""
    encode_all = encoder(vocabulary).encode_all
    end = b"" if end_id is None else np.uint32(end_id).astype("<u4").tobytes()
    for batch in batches:
        for keys, texts in _groups(batch):
            for key, ids in zip(keys, encode_all(texts)):
                yield key, ids + end


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[str]]]:
    """The batch's rows in groups of about a million characters, so that little is held at once."""
    keys, texts, size = [], [], 0
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        keys.append(key)
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= _JOINED_CHARACTERS:
            yield keys, texts
            keys, texts, size = [], [], 0
    yield keys, texts


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns every operator works on, so that other columns' names can't clash."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text")
    )
