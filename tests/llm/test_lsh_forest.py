"""Near copies found by sorted signatures, compared with all pairs of the full sets."""

import random
import re

import numpy as np
import pytest

from dosewise.llm import lsh_forest
from dosewise.llm.lsh_forest import near_copies
from texts import odd_texts

FOLD = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(FOLD)) if w]
    return {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Per text: set size, smallest reachable id, and whether it is that id."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def changed(rng, words, count):
    """Replaces words that lie next to each other, which changes count + 4 shingles."""
    at = rng.randrange(len(words) - count)
    return words[:at] + [f"n{rng.random()}" for _ in range(count)] + words[at + count :]


def found(spark, texts, extra=()):
    rows = [(i, t, 0) for i, t in texts.items()]
    result = near_copies(spark.createDataFrame(rows, "doc_id long, text string, component_id int").repartition(6))
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    return {r[0]: tuple(r)[1:] for r in result.collect()}


def test_odd_texts_and_copies_near_the_limit(spark):
    rng = random.Random(3)
    texts = odd_texts()
    for i in range(40):
        base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        texts += [" ".join(base), *(" ".join(changed(rng, base, n)) for n in (1, 4, 5, 6, 8, 14))]
    texts = dict(enumerate(texts))
    want = brute_force(texts)
    assert found(spark, texts) == want
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_groups_and_a_crowd_with_a_shared_passage(spark, monkeypatch):
    """Regions are divided until they are small, and the last ones are searched whole."""
    monkeypatch.setattr(lsh_forest, "SMALL", 8)
    monkeypatch.setattr(lsh_forest, "DEPTHS", (1, 2, 4))
    rng = random.Random(4)
    say = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, base, chain = say(70), say(150), say(120)
    texts = [" ".join(base)] * 50 + [" ".join(changed(rng, base, 9)) for _ in range(150)]
    for i in range(100):
        chain = changed(rng, chain, 2)
        texts.append(" ".join(chain))
    for i in range(100):
        own = say(60)
        texts += [" ".join(passage + own), " ".join(passage + changed(rng, own, 2))]
    texts = dict(enumerate(texts))
    assert found(spark, texts) == brute_force(texts)


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b, c = lsh_forest.signatures([hashes[:2000], hashes[200:2200], hashes[2200:]])
    assert (a == b).mean() == pytest.approx(1800 / 2200, abs=0.1) and (a == c).mean() < 0.05


def test_comparisons_are_short_enough_to_be_compiled(spark, monkeypatch):
    """Java only interprets methods of more than 8000 bytes, which takes ten times as long."""
    sizes, verified = [], lsh_forest._verified

    def recorded(pairs, docs):
        plan = pairs.where("a != b")._jdf.queryExecution()
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        sizes.extend(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan.explainString(mode))))
        return verified(pairs, docs)

    monkeypatch.setattr(lsh_forest, "_verified", recorded)
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    texts = {i: " ".join(changed(rng, base, 2 + i)) for i in range(12)}
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(before, ("false", "-1")):
            spark.conf.set(k, v)
        assert found(spark, texts) == brute_force(texts)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sizes and max(sizes) <= 8000, sizes
