"""Language and quality models on held-out documents, leaked passages, and exact search."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mempulse.llm import contamination, language, nearest, quality

from .rows import documents, folder, odd_texts, words

SAMPLE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark):
    found = language.document_languages(spark, SAMPLE).where("held_out")
    known = found.join(spark.read.parquet(f"{SAMPLE}/documents.parquet"), "doc_id").where("lang IS NOT NULL")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(spark):
    docs = documents(spark)
    got = docs.select("doc_id", language.predict_language(spark, language.fit_language_model(docs), "text").alias("f"))
    got = {r.doc_id: tuple(r.f) for r in got.collect()}
    assert {i for i, f in got.items() if f == ("und", 0.0)} == {1, 2, 3, 4}
    assert {f for i, f in got.items() if i not in (1, 2, 3, 4)} == {("en", 1.0)}
    unlearnt = language.fit_language_model(docs.limit(0))
    assert {r.f.lang for r in docs.select(language.predict_language(spark, unlearnt, "text").alias("f")).collect()} == {"und"}


def test_long_texts_are_scored_in_parts(spark):
    text = " ".join(words(90, 3000))
    assert "".join(language.parts(text, 1000)) == text and len(list(language.parts(text, 1000))) > 10
    assert [*language.parts("")] == [] and [*language.parts("x" * 50, 10)] == ["x" * 50]
    pick = np.random.default_rng(1)
    model = language.LanguageModel(["a", "b"], np.log(pick.random((1 << 8, 2), np.float32)), 3, 8)
    long = f"{text} " * 60
    buckets = np.concatenate([language.ngram_buckets(p, 3, 8) for p in language.parts(long)])
    best = model.log_probability[buckets].sum(axis=0, dtype=float).argmax()
    for batch in (1000, 10**9):
        assert model.score([None, long, "x", long], batch)["lang"].tolist()[1::2] == [model.languages[best]] * 2


def test_quality_separates_labelled_documents(spark):
    labels = spark.read.parquet(f"{SAMPLE}/labels.parquet").where("doc_id % 2 = 0")
    docs = spark.read.parquet(f"{SAMPLE}/documents.parquet")
    models = quality.fit_language_models(docs.join(labels, "doc_id", "left"), F.col("quality") == 1)
    others = spark.read.parquet(f"{SAMPLE}/labels.parquet").where("doc_id % 2 = 1")
    scored = docs.join(others, "doc_id").select("quality", quality.loss_difference(spark, models, "text").alias("s"))
    good, bad = ([r.s.difference for r in scored.where(f"quality = {q}").collect()] for q in (1, 0))
    assert np.mean([[g < b for b in bad] for g in good]) > 0.9
    odd = documents(spark).select(quality.loss_difference(spark, models, "text").alias("s")).collect()
    assert len(odd) == len(odd_texts()) and all(r.s.n_tokens > 0 and np.isfinite(r.s.difference) for r in odd)


def brute_force_losses(texts, good, text, order=4, strength=20.0):
    """Both models' mean loss from counts of every n-gram itself, without buckets."""
    padded = ["\x02" * (order - 1) + t + "\x03" for t in texts]
    losses = []
    everything = Counter(t[i : i + n] for t in padded for n in range(1, order + 1) for i in range(len(t) - n + 1))
    chosen = Counter(t[i : i + n] for t, g in zip(padded, good) if g for n in range(1, order + 1) for i in range(len(t) - n + 1))
    vocabulary = sum(len(gram) == 1 for gram in everything) + 1
    total = sum(c for gram, c in chosen.items() if len(gram) == 1)
    scale = total / sum(c for gram, c in everything.items() if len(gram) == 1)
    text = "\x02" * (order - 1) + text + "\x03"
    for counts, factor in ((chosen, 1), (everything, scale)):
        loss = 0
        for end in range(order, len(text) + 1):
            p = (factor * counts[text[end - 1]] + strength / vocabulary) / (total + strength)
            for n in range(2, order + 1):
                count, context = (factor * counts[gram] for gram in (text[end - n : end], text[end - n : end - 1]))
                p = (count + strength * p) / (max(context, count) + strength)
            loss -= np.log(p)
        losses.append(loss / (len(text) - order + 1))
    return losses


def test_losses_match_counts_of_every_ngram(spark):
    texts = [" ".join(words(80 + n, 60)) for n in range(12)]
    rows = [(n, t, n % 3 == 0) for n, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (12, None, True), (13, "", None)], "doc_id long, text string, good boolean")
    models = quality.fit_language_models(docs.repartition(3), F.col("good"))
    for text in (texts[0], texts[1], "", "unseen \u4e00 text"):
        want = brute_force_losses([*texts, "", ""], [*(r[2] for r in rows), True, False], text)
        count, losses = models.losses(text)
        assert count == len(text) + 1 and losses == pytest.approx(want, rel=1e-3)
    empty = quality.fit_language_models(docs.limit(0), F.col("good"))
    assert np.ptp(empty.losses("some text")[1]) == 0


def test_good_documents_are_bounded_and_agreed(spark):
    rows = [(1, 1), (1, 0), (2, 1), (2, 1), (3, 1), (4, None), (None, 1), (5, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    assert {r.doc_id for r in quality.known_good(labels).collect()} == {2, 3}
    assert quality.known_good(labels).count() == 2
    assert [quality.bucket_bits(n) for n in (0, 2**25 - 1, 2**30, 2**35, 2**60)] == [20, 20, 21, 22, 23]


def test_every_good_document_is_learnt_from(spark):
    labels = spark.range(300_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    assert quality.known_good(labels).count() == 300_000


def edited(text: str, edits: int) -> str:
    """Changes, drops and adds characters in turn, spread over the text."""
    out = list(text)
    for k in range(edits):
        at = (k + 1) * len(text) // (edits + 1)
        out[at] = ("#", "", out[at] + "#")[k % 3]
    return "".join(out)


def test_passages_are_found_despite_edits(spark):
    items = {1: " ".join(words(50, 40)), 2: " ".join(words(51, 20)), 3: "tiny", 4: None, 5: "exactly twelve"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    around = " ".join(words(52, 500))
    texts = {**odd_texts(), 20: f"{around} {items[1].upper()} {around}", 21: items[2], 22: items[1][:60] + around, 23: items[5]}
    budget = len(items[1]) // 20
    texts |= {30 + n: f"{around}\n{edited(items[1], n)}\n{around}" for n in range(budget + 1)}
    # Cut off at either end of the text, by as much as counts as edits and by more.
    texts |= {70: items[1][budget:] + around, 71: around + items[1][:-budget]}
    texts |= {72: items[1][2 * budget :] + around, 73: around + items[1][: -2 * budget], 74: items[1][150:]}
    texts |= {24: "a TINY one", 25: "destiny, tinyer"}
    texts[60] = f"{around} {edited(items[1], 2 * budget + 4)} {around}"
    for part_characters in (20_000_000, 150):
        leaked = contamination.leaked_passages("text", benchmark, part_characters=part_characters)
        got = documents(spark, texts).select("doc_id", F.inline(leaked)).collect()
        found = {(r.doc_id, r.item_id): r for r in got}
        assert set(found) == {(20, 1), (21, 2), (23, 5), (24, 3), (70, 1), (71, 1), *((30 + n, 1) for n in range(budget + 1))}
        assert [found[30 + n, 1].edits for n in range(budget + 1)] == list(range(budget + 1))
        assert texts[20][found[20, 1].start : found[20, 1].end].lower() == items[1]


def fewest_edits(passage: str, text: str, whole: bool = False) -> int:
    """The least edits that turn the passage into any part of the text, or all, from the whole table."""
    row = [m * whole for m in range(len(text) + 1)]
    for n, wanted in enumerate(passage, 1):
        last, row = row, [n]
        for m, got in enumerate(text, 1):
            row.append(min(last[m - 1] + (wanted != got), last[m] + 1, row[-1] + 1))
    return row[-1] if whole else min(row)


def test_repetitive_and_short_passages_match_brute_force():
    pick = random.Random(8)
    units = ["_" * 15, "_" * 30, "ab" * 9, "- " * 8, "=", "some words", "of a question", "x", ". "]
    items = ["".join(pick.choices(units, k=pick.randint(1, 5))).strip() for _ in range(80)]
    items = [(n, item) for n, item in enumerate(items) if len(item) >= contamination.Q]
    assert {20, 21, 22, 23} & {len(item) for _, item in items}
    index = contamination.PassageIndex(items)
    for _ in range(25):
        text = "".join(pick.choices([*units, *(item for _, item in items)], k=8))
        text = edited(text, pick.randint(0, 6))
        want = {n: fewest_edits(item, text) for n, item in items}
        got = index.find(text)
        assert {f["item_id"]: f["edits"] for f in got} == {n: e for n, e in want.items() if e <= len(dict(items)[n]) // 20}
        assert all(fewest_edits(dict(items)[f["item_id"]], text[f["start"] : f["end"]], whole=True) == f["edits"] for f in got)


def test_lines_of_one_character_against_many_fill_in_items():
    blank = "_" * 40
    items = [(n, f"{' '.join(words(n, 4))} {blank} {' '.join(words(n + 5000, 4))}") for n in range(1000)]
    found = contamination.PassageIndex([*items, (1000, blank)]).find(f"{'_' * 10_000}\n{items[7][1]}")
    assert {f["item_id"]: f["edits"] for f in found} == {7: 0, 1000: 0}


def test_case_is_ignored_beside_a_capital_that_lower_makes_longer():
    item = " ".join(words(53, 30))
    before = "\u0130stanbul " * 3
    found = contamination.PassageIndex([(1, item)]).find(f"{before}{item.upper()} \u0130zmir")
    assert found == [{"item_id": 1, "start": len(before), "end": len(before) + len(item), "edits": 0}]


@pytest.mark.parametrize("shape", ["spread", "equal", "few"])
def test_top_k_is_exact(spark, shape):
    pick = np.random.default_rng(4)
    count = 4 if shape == "few" else 700
    values = pick.integers(-9, 9, (count, 6)) if shape != "equal" else np.ones((count, 6), int)
    rows = [(i, [float(x) for x in v[: 6 - i % 2]]) for i, v in enumerate(values)]
    data = spark.createDataFrame(rows, "id long, vector array<double>")
    got = nearest.top_k_join(data.where("id % 10 = 0"), data, folder(), data_block=200, query_block=30)
    padded = np.array([v + [0.0] * (6 - len(v)) for _, v in rows])
    want = set()
    for q in range(0, count, 10):
        scores = padded @ padded[q]
        order = [i for i in np.lexsort((np.arange(count), -scores)) if i != q][:5]
        want |= {(q, n + 1, int(i), float(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in got.collect()} == want
    assert nearest.top_k_join(data, data.limit(0), folder()).count() == 0


def test_pipeline_keeps_texts_with_letters_if_no_language_is_known(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, SAMPLE)
    assert {r.doc_id for r in kept.collect()} == set(odd_texts()) - {1, 2, 3, 4}


def test_pipeline_drops_near_duplicates_by_row(spark):
    copied, clean = " ".join(words(60, 80)), " ".join(words(61, 80))
    repeated, unnamed = " ".join(words(62, 80)), " ".join(words(63, 80))
    rows = [(7, copied), (5, copied), (7, clean), (8, repeated), (8, repeated), (None, unnamed), (None, unnamed), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, SAMPLE)
    assert kept.columns == docs.columns
    want = [(5, copied), (7, clean), (8, repeated), (None, unnamed)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_pipeline_keeps_columns_and_clean_documents(spark):
    docs = spark.read.parquet(f"{SAMPLE}/documents.parquet").limit(300)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, SAMPLE)
        if name != "packing":
            assert kept.columns == docs.columns
        before, after = docs.select("doc_id").distinct().count(), kept.select("doc_id").distinct().count()
        assert 0.8 * before <= after <= before, name
        path = folder() + "/kept"
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
