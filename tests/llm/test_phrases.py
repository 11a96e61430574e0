"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from mempulse.llm.phrases import collocations, document_collocations, suffixes

from .rows import documents, folder, words


def brute_force(rows, least=10, top=2000, percent=50):
    counts, totals, found = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            ws = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(ws)
            counts.update((lang, *ws[i : i + k]) for k in (1, 2, 3) for i in range(len(ws) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    longest = Counter()
    for (lang, *ws), a in frequent.items():
        if len(ws) == 3:
            for part in (ws[:2], ws[1:]):
                longest[lang, *part] = max(longest[lang, *part], a)
    for (lang, *ws), a in frequent.items():
        if 100 * longest[lang, *ws] >= percent * a:
            continue
        cuts = [(counts[lang, *ws[:k]], counts[lang, *ws[k:]]) for k in range(1, len(ws))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(ws).encode(), l, r))
    return [
        (lang, n + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, items in found.items()
        for n, (score, a, phrase, l, r) in enumerate(sorted(items)[:top])
    ]


def made_up(seed: int) -> list[tuple[str | None, str | None]]:
    """Texts of few words, so that phrases repeat and overlap, in three languages."""
    pick = random.Random(seed)
    vocabulary = [*words(seed, 12), "the", "THE", "é", "É", "a b"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! "]
    texts = ["".join(pick.choice(vocabulary) + pick.choice(ends) for _ in range(pick.randint(0, 400))) for _ in range(160)]
    return [*zip(["en", "fr", None, "und"] * 40, texts), ("en", None), ("de", ""), ("en", "same " * 500), ("en", " . ")]


@pytest.mark.parametrize("group_words", [2_000_000, 300, 20])
def test_collocations_are_exact(spark, group_words):
    rows = made_up(3)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count int, word string").repartition(3)
    got = [tuple(r) for r in collocations(docs, folder(), top=60, group_words=group_words).collect()]
    assert sorted(got) == sorted(brute_force(rows, top=60)) and len(got) > 100


def test_collocations_of_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = [tuple(r) for r in document_collocations(spark, root).collect()]
    assert sorted(got) == sorted(brute_force(rows)) and got
    assert collocations(documents(spark, {}), folder()).count() == 0


@pytest.mark.parametrize("window", [1, 7, 64, 1 << 22])
def test_stretches_do_not_change_the_suffixes(window):
    texts = ["", *(t or "" for _, t in made_up(4)[:6]), "x" * 300, " " * 200, "one two " * 20]
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    whole = np.concatenate([found for found, *_ in suffixes([batch], 1 << 22)], axis=1)
    parts = np.concatenate([found for found, *_ in suffixes([batch], window)], axis=1)
    assert np.array_equal(whole, parts)


def test_suffixes_of_many_texts_take_little_memory():
    texts = [" ".join(words(seed, 1000)) for seed in range(20)] * 100
    batch = pa.record_batch([pa.array(["en"] * 6000), pa.array(texts * 3)], ["lang", "text"])
    tracemalloc.start()
    try:
        assert sum(found.shape[1] for found, *_ in suffixes([batch])) == 6_000_000
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()
