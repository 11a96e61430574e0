"""Repeated lines, near-duplicate documents and graph components against brute force."""

from __future__ import annotations

import glob
import os
import re
import tempfile
import time
from collections import Counter

import numpy as np
import pytest

from mempulse.llm.graph import components
from mempulse.llm.lines import drop_repeated_lines
from mempulse.llm.shingles import parity_sketch, shingle_set, signatures
from mempulse.llm.similar import near_duplicates
from mempulse.llm.storage import stored

from .rows import documents, folder, odd_texts, words

SPACE = " \t\n\x0b\f\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def shingled(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    size = min(5, len(found))
    return frozenset(tuple(found[i : i + size]) for i in range(len(found) - size + 1)) if size else frozenset()


def linked(a: frozenset, b: frozenset) -> bool:
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


@pytest.mark.parametrize("batches", [1, 4])
def test_repeated_lines(spark, batches):
    texts = odd_texts()
    keys: dict = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            keys.setdefault(line.strip(SPACE).translate(LOWER), set()).add(i or 0)
    got = drop_repeated_lines(documents(spark).repartition(3), folder(), batches=batches).collect()
    assert len(got) == len(texts)
    for r in got:
        lines = (texts[r.doc_id] or "").split("\n")
        held = [keys[x.strip(SPACE).translate(LOWER)] for x in lines]
        kept = [
            x for x, docs in zip(lines, held)
            if len(x.strip(SPACE)) < 20 or len(docs) < 3 or max(docs) == (r.doc_id or 0)
        ]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert (r.ids, r.start) == ("extra", 7)
    assert drop_repeated_lines(documents(spark, {}), folder()).count() == 0


def test_settled_lines_are_left_out_of_later_batches(spark):
    line, path = "a line that every one of the documents holds", folder()
    texts = {**{i: f"{line}\nonly in document {i} of them all" for i in range(40)}, None: line}
    got = drop_repeated_lines(documents(spark, texts), path, batches=2)
    assert {r.doc_id for r in got.where("n_dropped = 0").collect()} == {39}
    assert [spark.read.parquet(f"{path}/run-00000{n}").count() for n in (1, 2)] == [21, 20]


def near_copies() -> dict[int, str]:
    """Families of texts of many sizes whose similarities lie around the threshold."""
    texts, number = {}, 100
    for family, size in enumerate([1, 3, 5, 6, 8, 12, 20, 40, 64, 68, 80, 90, 150, 400, 1500]):
        base = words(family + 10, size)
        for changes in range(9):
            copy = list(base)
            for k in range(changes * max(1, size // 60)):
                copy[(k * 7919 + changes) % size] = f"new{family}x{changes}x{k}"
            texts[number] = " ".join(copy)
            number += 1
    return texts


def test_near_duplicates(spark):
    texts = {i: t for i, t in {**odd_texts(), **near_copies()}.items() if i is not None}
    sets = {i: shingled(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and linked(sets[a], sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), folder()).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in texts}
    assert near_duplicates(documents(spark, {}), folder()).count() == 0
    assert near_duplicates(documents(spark), folder()).count() == len(odd_texts())


def test_similar_sets_share_a_signature_and_sketches_bound_their_difference():
    pick = np.random.default_rng(3)
    for size in [2, 3, 4, 7, 30, 63, 64, 65, 85, 86, 113, 114, 300, 5000]:
        for _ in range(30):
            a = np.unique(pick.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            b = np.sort(np.concatenate([a[pick.permutation(size)[: -(-3 * size // 4)]]]))
            assert set(signatures(a).tolist()) & set(signatures(b).tolist()), size
            distance = sum(int(x).bit_count() for x in (parity_sketch(a) ^ parity_sketch(b)).view(np.uint64))
            assert distance <= len(np.setxor1d(a, b))
    assert len(shingle_set("a b c d e f a b c d e")) == len(shingled("a b c d e f a b c d e"))


def test_long_texts_that_only_quote_the_same_phrase_are_no_candidates():
    phrase = words(99, 16)
    holders = Counter()
    for number in range(200):
        text = words(1000 + number, 1200)
        text[number : number + len(phrase)] = phrase
        holders.update(set(signatures(shingle_set(" ".join(text))).tolist()))
    assert sum(n * (n - 1) // 2 for n in holders.values()) < 200


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        local = spark.conf.get("spark.local.dir", None) or os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir()
        return set(glob.glob(f"{local}/blockmgr-*/*/shuffle_*.data"))

    before = shuffled()
    rows = stored(spark, spark.range(1000).repartition(3, "id"), f"{folder()}/rows")
    deadline = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
    assert rows.count() == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 40)]
    edges = spark.createDataFrame([*path, *star, (500, 500)], "a long, b long")
    got = {r.node: r.component for r in components(edges, folder()).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 1 for i in range(2, 40)}}
