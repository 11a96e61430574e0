"""Encoding, packing, token files and length counts against the tokenizer itself."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from mempulse.llm.encoding import WordCachingEncoder, encode_rows, vocabulary_file
from mempulse.llm.packing import pack_documents
from mempulse.llm.token_counts import length_histogram, length_table, tokens_kept_at
from mempulse.llm.token_files import CorruptTokenFile, TokenFileReader, read_token_files, write_token_files

from .rows import documents, folder, odd_texts

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def ids_of(name: str) -> dict:
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in odd_texts().items()}


@pytest.mark.parametrize("name", [BYTES, WORDS])
@pytest.mark.parametrize("entries", [0, 50, 100_000])
def test_cached_words_give_the_same_ids(name, entries):
    encoder = WordCachingEncoder(vocabulary_file(name), entries)
    for _ in range(2):
        for key, ids in ids_of(name).items():
            assert np.frombuffer(encoder.encode(odd_texts()[key] or ""), "<u4").tolist() == ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_texts_encoded_together_keep_their_own_ids(name):
    texts = [t or "" for t in odd_texts().values()]
    want = list(ids_of(name).values())
    encoder = WordCachingEncoder(vocabulary_file(name))
    for order in (1, -1):
        found = encoder.encode_all(texts[::order])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == want[::order]


def test_new_words_of_many_texts_are_encoded_once(monkeypatch):
    encoded = []
    encode_each = WordCachingEncoder._encode_each
    monkeypatch.setattr(WordCachingEncoder, "_encode_each", lambda self, w: encoded.append(w) or encode_each(self, w))
    monkeypatch.setattr("mempulse.llm.encoding.encoder", lambda path: WordCachingEncoder(path))
    rows = pa.record_batch({"id": [1, 2, 3], "text": ["a new word", "one more word", None]})
    found = dict(encode_rows([rows], vocabulary_file(BYTES), None))
    assert [sorted(words) for words in encoded] == [[" more", " new", " word", "a", "one"]]
    assert found[3] == b"" and len(found[1]) == len(found[2]) == 12


def test_every_id_is_packed_once_without_padding(spark):
    rows = pack_documents(documents(spark).repartition(2), vocabulary_file(WORDS), 1, capacity=64, window_tokens=500).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for key, ids in ids_of(WORDS).items():
        parts = sorted(pieces.pop(key), key=lambda r: r.start)
        assert [r.start for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
        assert np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist() == [*ids, 1]
        assert {r.doc_tokens for r in parts} == {len(ids) + 1}
    assert not pieces
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
        total = sum(r.length for r in parts)
        assert total <= 64 and total & (total - 1) == 0


def test_token_files_round_trip_and_single_documents(spark):
    manifest = write_token_files(documents(spark).repartition(3), folder(), vocabulary_file(BYTES), 0)
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    want = ids_of(BYTES)
    assert [r.doc_id for r in rows] == sorted(want, key=lambda i: i or 0)
    start = 0
    for r in rows:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, [*want[r.doc_id], 0])
        start += r.n_tokens
    assert sorted(r.doc_id for r in read_token_files(manifest, {5, 12, 99}).collect()) == [5, 12]


def test_damaged_token_files_are_refused(spark, tmp_path):
    manifest = write_token_files(documents(spark).coalesce(1), folder(), vocabulary_file(BYTES), 0)
    data = bytearray(open(manifest.first().path, "rb").read())
    data[12] ^= 1
    (tmp_path / "damaged").write_bytes(data)
    opened = fs.LocalFileSystem().open_input_file(str(tmp_path / "damaged"))
    with pytest.raises(CorruptTokenFile):
        list(TokenFileReader(opened).documents())


def test_length_table_answers_every_limit(spark):
    lengths = [len(ids) for ids in ids_of(BYTES).values()]
    table = length_table(length_histogram(documents(spark), vocabulary_file(BYTES)))
    rows = {r.n_tokens: r for r in table.collect()}
    assert {n: r.documents for n, r in rows.items()} == Counter(lengths)
    for n, r in rows.items():
        assert r.documents_from == sum(x >= n for x in lengths)
        assert r.tokens_from == sum(x for x in lengths if x >= n)
        assert r.share_to == pytest.approx(sum(x <= n for x in lengths) / len(lengths))
    for limit in (0, 1, 7, 300, 10**6):
        assert tokens_kept_at(table, limit) == sum(min(x, limit) for x in lengths)


def test_empty_tables(spark):
    none = documents(spark, {})
    assert pack_documents(none, vocabulary_file(WORDS), 1).count() == 0
    assert read_token_files(write_token_files(none, folder(), vocabulary_file(BYTES), 0)).count() == 0
    assert length_table(length_histogram(none, vocabulary_file(BYTES))).count() == 0
