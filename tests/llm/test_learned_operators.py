"""Classifiers on held-out documents, preference formatting and the corpus pipeline."""

import math
import os
import tracemalloc
from collections import Counter
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dosewise.llm import jobs, language_id, quality, toxicity
from dosewise.llm.chat_format import preference_pairs
from texts import odd_texts


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with a further column whose name the training uses itself."""
    return spark.createDataFrame([(i, text, -1) for i, text in enumerate(odd_texts())], "doc_id long, text string, _label int")


def accuracy(scored, labels, column):
    held_out = scored.where("held_out").join(labels, "doc_id").where(F.col(column).isNotNull())
    return held_out.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


def test_quality_and_toxicity_of_held_out_documents(spark, root, odd):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    assert accuracy(jobs.quality_scores(spark, root), labels, "quality") > 0.97
    assert accuracy(jobs.toxicity_scores(spark, root), labels, "toxic") > 0.97
    none = labels.where("false")
    scores = quality.score(odd, quality.train(odd, none)).collect()
    assert len(scores) == odd.count() and all(0 <= r["score"] <= 1 for r in scores)
    decoder = toxicity.Decoder(toxicity.character_model(odd))
    scores = toxicity.score(odd, decoder, toxicity.train(odd, none, decoder)).collect()
    assert len(scores) == odd.count() and all(0 <= r["score"] <= 1 for r in scores)


def test_quality_is_learned_from_every_pair_of_labelled_documents(spark):
    """At the learned weights, the loss over all pairs of made-up statistics no longer falls in any direction."""
    rng = np.random.default_rng(1)
    x, good = rng.random((600, len(quality.statistics("")))), rng.random(600) < 0.7
    x[good, 0] *= 0.6
    rows = spark.createDataFrame([(r.tolist(), int(g)) for r, g in zip(x, good)], "row array<double>, label int").repartition(5)
    found = quality.fit(rows)
    gaps = (np.sqrt(x[good])[:, None] - np.sqrt(x[~good])[None]).reshape(-1, x.shape[1])
    slope = gaps.T @ (1 / (1 + np.exp(gaps @ found.weights))) / len(gaps) - 1e-4 * found.weights
    assert np.abs(found.weights).max() > 1 and np.abs(slope).max() < 1e-4
    assert (np.sqrt(x) @ found.weights < found.cut).sum() == (~good).sum()


@pytest.fixture(scope="module")
def decoder():
    """Learns letters from a few words made up for the test."""
    texts = ["stupid moron scum idiot"] * 5 + ["you are a man", "ein blöder mann"] * 5
    return toxicity.Decoder(toxicity.CharacterModel(*toxicity.count_ngrams(texts)))


def test_disguised_words_are_restored(decoder):
    found = decoder.words("You $tuuupid M0R0N, such s c u m and 1d10t!")
    assert {"stupid", "moron", "scum", "idiot", "you", "such", "and"} <= found


def test_longer_ngrams_and_accented_letters_are_learned():
    """Texts made up for the test: only the first of four letters tells what follows, or an accented one."""
    model = toxicity.CharacterModel(*toxicity.count_ngrams(["kabcx mabcz"] * 3 + ["öd ud un un"] * 3))
    key = lambda letters: sum(toxicity._code(c) << 12 * i for i, c in enumerate(reversed(letters)))
    assert model.after(key("kabcx")) > model.after(key("kabcz")) and model.after(key("mabcz")) > model.after(key("mabcx"))
    assert model.after(key(" öd")) > model.after(key(" ud"))


@pytest.mark.parametrize("text, word", [
    ("you are a s t u p i d man", "stupid"), ("y o u i d i o t", "idiot"), ("what (s t u p i d) man", "stupid"), ("b l ö d e r", "blöder"),
])
def test_spelled_out_words_are_split_and_restored(decoder, text, word):
    """Spelled-out insults, made up for the test."""
    assert word in decoder.words(text)


@pytest.mark.parametrize("text, word", [
    ("st" + "u" * 40 + "pid", "stupid"), ("y o u " * 40 + "i d i o t", "idiot"), ("stuupid", "stupid"), ("iddiioott", "idiot"),
    ("€in", "ein"), ("bl0öder", "blöder"), ("scum" + "-" * 200_000 + "m0ron", "moron"),
])
def test_disguises_of_any_length_and_letters_are_restored(decoder, text, word):
    """Disguised insults, made up for the test."""
    assert word in decoder.words(text)


def test_remembered_words_take_little_memory():
    """A worker keeps many restored words, here letter strings made up for the test: some 100 bytes each at most."""
    decoder = toxicity.Decoder(toxicity.CharacterModel(*toxicity.count_ngrams(["a good book", "a bad pool"])))
    words = ["".join(letters) + "oo" for letters in islice(product("abdeglmnoprst", repeat=5), 0, None, 75)]
    tracemalloc.start()
    try:
        restored = sum(len(decoder.restore(word)) > 0 for word in words)
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert restored == len(words) and held < 150 * len(words)


def test_languages_of_held_out_documents(spark, root, odd):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = jobs.languages(spark, root).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    model = language_id.train(odd.withColumn("lang", F.lit("xx")))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd, model).collect()}
    assert [got[i] for i in range(7)] == ["und"] * 6 + ["xx"]
    nothing = language_id.train(odd.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in language_id.identify(odd, nothing).collect()} == {"und"}


def test_language_scores_equal_a_sum_over_single_ngrams(spark, odd):
    """Short texts and one longer than a block, in made-up languages, scored one n-gram at a time."""
    texts = ["the cat sat on the mat", "le chat est là", "die Katze sitzt", "ab" * 40_000 + " the cat", "x", *["the cat le chat"] * 3, *odd_texts()]
    docs = spark.createDataFrame([(i, text, "abc"[i % 3]) for i, text in enumerate(texts)], "doc_id long, text string, lang string").coalesce(1)
    names, logs = language_id.train(docs)
    found = language_id.identify(docs, (names, logs)).collect()
    assert len(found) == len(texts) and names == ["a", "b", "c"]
    for r in found:
        text = texts[r["doc_id"]]
        if r["lang_pred"] == "und":
            assert r["score"] == 0 and not any(c.isalpha() for c in text or "")
            continue
        total = [float(row[-1]) for row in logs]
        for bucket, n in Counter(int(b) for part in language_id._trigrams(text) for b in part).items():
            total = [t + n * float(row[bucket]) for t, row in zip(total, logs)]
        best = max(total)
        assert r["score"] == pytest.approx(1 / sum(math.exp(t - best) for t in total), rel=1e-6)
        assert total[names.index(r["lang_pred"])] == pytest.approx(best, rel=1e-9)


def test_preference_pairs(spark):
    """Conversations made up for the test: a shared start, a missing side and nulls."""
    rows = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "yo"),
        (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", None), (1, "rejected", 2, "user", "q"),
        (2, "chosen", 0, "user", "x"),
    ]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    got = {r["pair_id"]: r for r in preference_pairs(turns).collect()}
    assert got[1]["n_shared"] == 1 and got[1]["prompt"] == "<|user|>\nhi\n"
    assert got[1]["chosen"] == "<|assistant|>\nyo\n" and got[1]["rejected"] == "<|assistant|>\n\n<|user|>\nq\n"
    assert [got[1]["chosen"][s : s + n] for s, n in got[1]["chosen_mask"]] == ["yo"]
    assert [n for _, n in got[1]["rejected_mask"]] == [0]
    assert got[2]["prompt"] == "" and got[2]["chosen"] == "<|user|>\nx\n" and got[2]["rejected"] == ""
    assert preference_pairs(turns.where("false")).count() == 0


def test_pipeline_keeps_clean_documents_and_their_text(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root)
    assert set(out.columns) >= {"doc_id", "ids", "n_tokens", "text"}
    assert 0.6 * docs.count() < out.count() < docs.count() and out.join(docs, "doc_id").count() == out.count()
