"""SentencePiece ids, spans and decoding against the library itself."""

from __future__ import annotations

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from mempulse.llm.encoding import vocabulary_file
from mempulse.llm.pieces import PieceEncoder, decode_pieces, encode_pieces, message_fields

from .rows import documents, odd_texts, words

MODEL = "piece_bpe_32k.model"
# Made-up texts with ligatures, full-width letters, combining marks, control characters and spaces.
TEXTS = [
    "", " ", "   ", " a", "a ", "  two  spaces  ", "ﬁne ﬂow ½ ①", "ＡＢＣ　ｄｅｆ", "été À",
    "\x01", "a\x01 b", "\x01 \x02a", "▁under▁line ▁", "line\nbreak\t tab\r\n", "\U0001f600 一二", "㌀㍿ ...ﷺ", "ೋ x​z",
    "<s> </s> <unk>", "x" * 50 + " " + "é" * 30,
]


def field(number: int, value: bytes) -> bytes:
    size, prefix = len(value), b""
    while size > 127:
        prefix += bytes([size & 127 | 128])
        size >>= 7
    return bytes([number * 8 + 2]) + prefix + bytes([size]) + value


def model_with(folder, name: str | None, squeeze: bool) -> str:
    """The model file with another normaliser: a later field of the file replaces an earlier one."""
    plain = SentencePieceProcessor(model_file=vocabulary_file(MODEL)).serialized_model_proto()
    normaliser = bytes([4 * 8, squeeze])
    if name:
        rules = SentencePieceNormalizer(rule_name=name).serialized_model_proto()
        compiled = dict(message_fields(dict(message_fields(rules))[3]))[2]
        normaliser += field(2, compiled)
    path = folder / f"{name}-{squeeze}.model"
    path.write_bytes(plain + field(3, normaliser))
    return str(path)


@pytest.mark.parametrize("name", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_spans_are_those_of_the_library(tmp_path, name, squeeze):
    path = model_with(tmp_path, name, squeeze)
    model, encoder = SentencePieceProcessor(model_file=path), PieceEncoder(path)
    for text in [*TEXTS, *(t or "" for t in odd_texts().values())]:
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == model.encode(text, add_bos=True, add_eos=True)
        for piece, start, end in zip(model.encode(text, return_type="proto").pieces, starts[1:], ends[1:]):
            if not model.is_byte(piece.id):
                assert (start, end) == (piece.begin, piece.end)
        assert encoder.decode(ids) == model.decode(ids.tolist())


def test_long_texts_are_encoded_in_parts():
    path = vocabulary_file(MODEL)
    model, encoder = SentencePieceProcessor(model_file=path), PieceEncoder(path, part_characters=40)
    for text in [*TEXTS, " ".join(words(5, 400)), "a  b " * 100, "é ▁ 一 " * 60]:
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == model.encode(text, add_bos=True, add_eos=True)
        assert encoder.decode(ids) == model.decode(ids.tolist())
        assert ends[:-1].tolist() == starts[1:].tolist()


def test_documents_round_trip(spark):
    path = vocabulary_file(MODEL)
    model = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(documents(spark).repartition(3), path)
    rows = {r.doc_id: r for r in decode_pieces(encoded, path).collect()}
    for key, text in odd_texts().items():
        ids = np.frombuffer(rows[key].ids, "<u4").tolist()
        assert ids == model.encode(text or "", add_bos=True, add_eos=True)
        assert (rows[key].n_tokens, rows[key].text) == (len(ids), model.decode(ids))
    assert {len(r.starts) == len(r.ends) == r.n_tokens for r in encoded.collect()} == {True}
    assert decode_pieces(encode_pieces(documents(spark, {}), path), path).count() == 0
