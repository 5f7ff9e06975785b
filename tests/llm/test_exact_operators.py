"""Operators with one right answer, compared with plain Python over small texts."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dosewise.llm import common
from dosewise.llm.bpe import Prefixes, Vocabulary, decode, encode, round_trip
from dosewise.llm.decontamination import benchmark_hits
from dosewise.llm.exact_dedup import exact_duplicates, frequent_digests
from dosewise.llm.line_dedup import drop_repeated_lines
from dosewise.llm.ngram_join import similar_documents
from dosewise.llm.pretokens import SPLIT
from dosewise.llm.token_counts import token_counts
from texts import odd_texts

FOLD = {c: c + 32 for c in range(65, 91)}
RANKS = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(odd_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names operators use themselves."""
    rows = [(i, text, -1, -1) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines long, _dropped long").repartition(5)


@pytest.fixture(params=[250_000, 0])
def sent_groups(request, monkeypatch):
    """Groups of equal rows are joined by both ways: sent to the rows, and by a shuffle beside the largest ones."""
    monkeypatch.setattr(common, "BROADCAST_GROUPS", request.param)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_exact_duplicates(docs, texts, no_docs):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[(text or "").translate(FOLD)].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(k.encode()).digest()) for k, g in groups.items() for i in g}
    for support in (0.001, 0.04):
        got = exact_duplicates(docs, support=support).collect()
        assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in got} == want and len(got) == len(texts)
    assert exact_duplicates(no_docs).count() == 0


def test_frequent_digests_are_found(spark):
    """One value in the first rows of each partition, before others that are all different."""
    value = F.when(F.col("id") % 1250 < 500, F.lit("often")).otherwise(F.col("id").cast("string"))
    rows = spark.range(0, 5000, 1, 4).select(F.unhex(F.sha2(value, 256)).alias("digest"))
    found = {bytes(r["digest"]) for r in frequent_digests(rows, 0.1).collect()}
    assert hashlib.sha256(b"often").digest() in found and len(found) <= 10


def test_repeated_lines(sent_groups, docs, texts, no_docs):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(FOLD)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = drop_repeated_lines(docs).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got} == want
    assert sum(r["n_dropped"] for r in got) > 20
    assert drop_repeated_lines(no_docs).count() == 0


def test_similar_documents(sent_groups, docs, texts, no_docs):
    sets = {}
    for i, text in texts.items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(FOLD)) if w]
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and group[b] > group[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b] = group[a]
    got = {r[0]: (r[1], r[2]) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert len(set(group.values())) < len(texts) - 15
    assert similar_documents(no_docs).count() == 0


def test_large_group_of_near_copies(spark):
    """Frequent shingles are indexed in pairs; a chain of small changes stays one group."""
    base, rows = [f"w{i}" for i in range(120)], []
    for i in range(150):
        base[(i * 7) % 120] = f"new{i}"
        rows.append((i, " ".join(base)))
    rows += [(1000 + i, f"{i} " + " ".join([*(f"w{j}" for j in range(60)), *(f"{i}-{j}" for j in range(20))])) for i in range(80)]
    got = {r[0]: r[2] for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == 0 for i in range(150)) and all(got[i] == i for i in range(1000, 1080))


def test_benchmark_hits(spark, docs, texts, no_docs):
    long = texts[13].split(" ")
    items = [("7", " ".join(long[3:25])), ("10", " ".join(long[10:30]) + " no more"), ("2", "One, two!"), ("3", None), ("4", "..."), ("2b", "two")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    want = {}
    for i, text in texts.items():
        held, hit, found = words(text), set(), set()
        for item, item_text in items:
            item_words = words(item_text)
            n = min(13, len(item_words))
            windows = {tuple(item_words[a : a + n]) for a in range(len(item_words) - n + 1)} if n else set()
            for a in range(len(held) - n + 1):
                if tuple(held[a : a + n]) in windows:
                    hit.update(range(a, a + n))
                    found.add(item)
        want[i] = (len(held), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(held))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in benchmark_hits(docs, table).collect()}
    assert got == want and sum(w[3] for w in want.values()) >= 3
    assert benchmark_hits(no_docs, table).count() == 0
    clean = benchmark_hits(docs, table.where("false")).collect()
    assert len(clean) == len(texts) and not any(r["n_hit"] or r["contaminated"] for r in clean)


def test_many_benchmark_windows(docs, spark, monkeypatch):
    """Over 30,000 windows that no document holds change nothing, nor does a filter too small for them."""
    table = spark.createDataFrame([(1, odd_texts()[13])], "item_id long, text string")
    columns = ["doc_id", "n_words", "n_hit", "items", "contaminated"]
    want = sorted(benchmark_hits(docs, table).select(columns).collect())
    assert any(r["contaminated"] for r in want)
    unheard = spark.range(2, 5).select(F.col("id").alias("item_id"), F.expr(
        "array_join(transform(sequence(1, 10500), i -> concat('unheard', i * id)), ' ')").alias("text"))
    many = table.unionByName(unheard)
    assert sorted(benchmark_hits(docs, many).select(columns).collect()) == want
    monkeypatch.setattr("dosewise.llm.decontamination.FILTER_BITS", 1024)
    assert sorted(benchmark_hits(docs, many).select(columns).collect()) == want


def test_bpe_matches_tiktoken_and_decodes(docs, texts, no_docs):
    ranks = Vocabulary.read(RANKS).ids
    library = tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    rows = decode(encode(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    assert sorted(round_trip(docs, RANKS).collect()) == sorted(rows)
    assert decode(encode(no_docs, RANKS), RANKS).count() == round_trip(no_docs, RANKS).count() == 0


def test_appending_and_editing_encoded_bytes():
    vocabulary, rng = Vocabulary.read(RANKS), random.Random(3)
    some = lambda n: "".join(rng.choice("abeinorst é") for _ in range(n)).encode()
    for _ in range(300):
        data, new = some(rng.randint(0, 60)), some(rng.randint(0, 6))
        a = rng.randint(0, len(data))
        b = rng.randint(a, len(data))
        edited = Prefixes(vocabulary, data)
        edited.replace(a, b, new)
        edited.append(new)
        whole = Prefixes(vocabulary, data[:a] + new + data[b:] + new)
        assert edited.last == whole.last and edited.ids() == whole.ids()
        assert whole.ids(a) == Prefixes(vocabulary, data[:a]).ids()


def test_token_counts(spark, docs, texts, no_docs):
    extra = {1000: "a<|endoftext|> b  <|endoftext|>", 1001: " lead", 1002: "double  space\n\n x "}
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(extra.items()), "doc_id long, text string"))
    library = Tokenizer.from_file(os.path.expandvars(TOKENIZER))
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in (texts | extra).items()}
    for sent in (400_000, 50, 0):  # pre-tokens counted by the workers, by both ways, by the join
        assert {r[0]: (r[1], r[2]) for r in token_counts(both, TOKENIZER, sent_rows=sent).collect()} == want
    assert token_counts(no_docs, TOKENIZER).count() == 0
