"""Aligned tokens, compared with the tokenizers' own ids and a plain search for shared borders."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dosewise.llm.token_alignment import align, link_support, pair_counts
from texts import odd_texts

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"
PIECES = "$TOKENIZER_DIR/piece_bpe_32k.model"
# Texts made up for the test: special strings, bytes that look like pieces, and white space of all kinds.
ODD = ["▁a b", "<|endoftext|> hi </s>", " <0x41> a", "a\n  b \n c", "  x  ", "a\x00b", "漢字 　 x", "\x1c a \x85 b", "ﬁ é ½", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(odd_texts() + ODD))


@pytest.fixture(scope="module")
def expected(texts):
    """Per text: ids in both vocabularies and the groups between borders that both have."""
    a, b = Tokenizer.from_file(os.path.expandvars(TOKENIZER)), sentencepiece.SentencePieceProcessor(model_file=os.path.expandvars(PIECES))
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(printable)))}
    piece = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    out = {}
    for key, text in texts.items():
        out[key] = []
        if not text:
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spelled_a, spelled_b = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a], [piece(i) for i in ids_b]
        if b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            while ids_a:
                i = j = 1
                while (n := sum(map(len, spelled_a[:i]))) != (m := sum(map(len, spelled_b[:j]))):
                    i, j = i + (n < m), j + (m < n)
                out[key].append((ids_a[:i], ids_b[:j]))
                del ids_a[:i], spelled_a[:i], ids_b[:j], spelled_b[:j]
    return out


def test_alignment_and_support(spark, texts, expected):
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, pairs int").repartition(4)
    aligned = align(docs, TOKENIZER, PIECES).cache()
    got = {r["doc_id"]: r for r in aligned.collect()}
    write = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    assert {i: r["groups"] for i, r in got.items()} == {i: write(g) for i, g in expected.items()}
    for i, groups in expected.items():
        assert (got[i]["n_a"], got[i]["n_b"], got[i]["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
    assert not expected[next(i for i, t in texts.items() if t == "▁a b")]

    links = {i: [(a, b) for of_a, of_b in groups for a in of_a for b in of_b] for i, groups in expected.items()}
    docs_with = Counter(pair for held in links.values() for pair in set(held))
    most = Counter()
    for (a, _), n in docs_with.items():
        most[a] = max(most[a], n)
    want = {i: (len(held), sum(docs_with[p] == most[p[0]] for p in held), sum(docs_with[p] for p in held)) for i, held in links.items() if held}
    counts = pair_counts(aligned, PIECES)
    assert {(r["a"], r["b"]): r["docs"] for r in counts.collect()} == docs_with
    for sent in (10**6, 50, 0):  # all, some and none of the pairs are sent to the workers
        assert {r[0]: tuple(r)[1:] for r in link_support(aligned, counts, sent_pairs=sent).collect()} == want


def test_no_documents(spark):
    aligned = align(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, PIECES)
    assert aligned.count() == 0 and link_support(aligned, pair_counts(aligned, PIECES)).count() == 0
