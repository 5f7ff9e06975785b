"""Similarity join of documents by their word shingles, exact, with token-combination prefixes.

Two documents are linked if the Jaccard similarity of their shingle sets reaches a threshold.
The work is done in steps, each of which only drops pairs that can't be linked:

1. Similar sets share most of their smallest hashes. Documents whose smallest hashes are
   mostly found nowhere else have no partner and leave (``_with_partners``). Equal sets are
   represented by one document from here on.
2. The remaining shingles are ordered by frequency, rare ones first. The first ones of a set,
   its prefix, are its signatures: rare shingles by themselves, frequent ones as pairs
   (``signatures``). Linked sets share a signature.
3. In each group of equal signatures all members are compared with one of them, then with
   another one while that finds many links. Most groups are settled by these links, however
   large they are (``_star_links``).
4. Only members of a group that are not connected yet are compared with each other, if a
   bound on their overlap allows a link (``_open_links``).
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.common import join_groups, small_enough
from dosewise.llm.shingles import shingle_sets
from dosewise.sources import pin

SIZE = 5  # words in a shingle
NUM, DEN = 4, 5  # least similarity, as a fraction
SETTLED = 0.005  # further centres are tried until one links fewer of the sets than this
FREQUENT = 64  # documents from which on a shingle is indexed in pairs


def _least_overlap(n: int) -> int:
    """Shingles of a set of ``n`` that any linked set holds too."""
    return -(-NUM * n // DEN)


def _spare(n: int) -> int:
    """Smallest hashes taken beyond those that may all be missing in a linked set."""
    return max(1, n // 10)


def _sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: set size, a digest of the set, its smallest hashes, and how many must occur elsewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                sizes, digests, first, need = [], [], [], []
                for held in shingle_sets(part.column(1), SIZE):
                    n = len(held)
                    sizes.append(n)
                    digests.append(hashlib.blake2b(held.tobytes(), digest_size=16).digest())
                    first.append(held[: n - _least_overlap(n) + _spare(n)].view(np.int64))
                    need.append(_spare(_least_overlap(n)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(first, pa.list_(pa.int64())), pa.array(need, pa.int64())],
                    names=["id", "n", "digest", "first", "need"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n long, digest binary, first array<long>, need long")


def _with_partners(sketches: DataFrame) -> DataFrame:
    """Documents that share enough of their smallest hashes with any others."""
    alone = (
        sketches.select("id", F.explode("first").alias("hash"))
        .groupBy("hash").agg(F.count(F.lit(1)).alias("docs"), F.min("id").alias("id"))
        .where(F.col("docs") == 1).groupBy("id").agg(F.count(F.lit(1)).alias("alone"))
    )
    rows = sketches.where(F.col("n") > 0).select("id", "n", "digest", (F.size("first") - F.col("need")).alias("most"))
    return rows.join(alone, "id", "left").where(F.coalesce("alone", F.lit(0)) <= F.col("most")).select("id", "n", "digest")


def _sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                held = [x.view(np.int64) for x in shingle_sets(part.column(1), SIZE)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(held, pa.list_(pa.int64()))], names=["rep", "hashes"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"rep {rows.schema['id'].dataType.simpleString()}, hashes array<long>")


def signatures(n: int, shared: np.ndarray, docs: np.ndarray) -> list[int]:
    """Signatures of a set of ``n`` shingles, so that linked sets have one in common.

    ``shared`` holds the shingles that other sets hold too and ``docs`` how many sets hold
    them, in the common order (rarest first). A linked set lacks at most ``missing`` shingles,
    so the prefix must hold one more than that. A rare shingle counts fully. Frequent ones are
    dealt into classes, and ``k`` of them in one class only count as ``k - 1``, because a pair
    needs two: the prefix is extended by one for each class. There are more classes for larger
    sets, which keeps the pairs in proportion to the set; sets near the border between two
    sizes are indexed for both.
    """
    missing = n - _least_overlap(n)
    alone = n - len(shared)
    if alone > missing:
        return []
    out: list[int] = []
    band = n.bit_length()
    for size in {band, _least_overlap(n).bit_length()}:
        weight, classes = alone, defaultdict(list)
        number = max(1, (1 << size) // 64)
        for hashed, held_by in zip(shared.tolist(), docs.tolist()):
            if weight > missing:
                break
            if held_by < FREQUENT:
                weight += 1
                out.append(hash((size, hashed)))
            else:
                held = classes[hashed % number]
                weight += bool(held)
                held.append(hashed)
        out.extend(hash((size, *pair)) for held in classes.values() for pair in combinations(sorted(held), 2))
    return out


def _parity(hashes: np.ndarray, n: int) -> np.ndarray:
    """One bit per bucket, flipped by every hash that falls in it: differing bits are differing hashes."""
    bits = np.bincount(hashes.view(np.uint64) % np.uint64(1024), minlength=1024) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _indexed(ordered: DataFrame, kind: str) -> DataFrame:
    """Per set: its shared hashes, its signatures and the parity bits of the shared hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                found, hashes, bits = [], [], []
                for n, shared, docs in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                    shared, docs = np.array(shared, np.int64), np.array(docs, np.int64)
                    found.append(signatures(n, shared, docs))
                    hashes.append(shared)
                    bits.append(_parity(shared, n))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(x, pa.list_(pa.int64())) for x in (hashes, found, bits))],
                    names=["rep", "n", "hashes", "signatures", "bits"])

    return ordered.mapInArrow(run, f"rep {kind}, n long, hashes array<long>, signatures array<long>, bits array<long>")


def _may_link(a: str, b: str) -> Column:
    """An upper bound on the overlap of two sets, from their sizes and parity bits, reaches the threshold."""
    col = lambda side, name: F.col(f"{side}.{name}")
    differ = sum((F.bit_count(F.get(col(a, "bits"), i).bitwiseXOR(F.get(col(b, "bits"), i))) for i in range(16)), F.lit(0))
    overlap = (col(a, "shared") + col(b, "shared") - differ) / 2
    return (overlap * (NUM + DEN) >= NUM * (col(a, "n") + col(b, "n"))) & (col(a, "n") * DEN >= col(b, "n") * NUM) & (col(b, "n") * DEN >= col(a, "n") * NUM)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the distinct pairs (a, b), those whose sets reach the threshold."""
    side = lambda name: sets.select(F.col("rep").alias(name), F.col("n").alias(f"n_{name}"), F.col("hashes").alias(f"h_{name}"))
    both = F.size(F.array_intersect("h_a", "h_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(both * (NUM + DEN) >= NUM * (F.col("n_a") + F.col("n_b"))).select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """Names the connected components of links (a, b): ``rep`` and ``component``, its smallest member.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are. Each step is an aggregate and a join, and
    the number of rounds grows with the logarithm of the longest path.
    """
    edges = pin(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = pin(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("rep"), F.col("v").alias("component"))
        state = now


def _open_groups(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Groups of a signature whose members aren't all connected yet, with each member's component.

    Of groups with the same members only one is kept.
    """
    named = groups.join(components, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    held = named.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("rep")).alias("print"))
    once = held.where("low < high").groupBy("low", "high", "members", "print").agg(F.min("signature").alias("signature"))
    return named.join(once, "signature", "left_semi")


def _star_links(open_groups: DataFrame, sets: DataFrame, turn: int) -> DataFrame:
    """Links between the members of each open group and one of them, another one at each turn.

    The first centre is the most typical member: the one with the fewest shingles of its own,
    which is likely to be the text that the others were copied from. Then comes the one with
    the smallest id, then random ones.
    """
    order = [F.struct(-F.col("shared") / F.col("n"), "rep"), F.col("rep")][turn] if turn < 2 else F.xxhash64("rep", F.lit(turn))
    centre = F.min_by(F.struct("rep", "n", "shared", "bits", "component"), order)
    rows = open_groups.alias("m").join(open_groups.groupBy("signature").agg(centre.alias("c")), "signature")
    pairs = rows.where((F.col("m.component") != F.col("c.component")) & _may_link("m", "c"))
    return _verified(pairs.select(F.least("m.rep", "c.rep").alias("a"), F.greatest("m.rep", "c.rep").alias("b")).distinct(), sets)


def _open_links(open_groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between all members of a group that are in different components so far."""
    apart = (F.col("a.component") != F.col("b.component")) & (F.col("a.rep") < F.col("b.rep"))
    both = (F.col("a.signature") == F.col("b.signature")) & apart & _may_link("a", "b")
    pairs = open_groups.alias("a").join(open_groups.alias("b"), both)
    return _verified(pairs.select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")).distinct(), sets)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a shorter
    text has its whole word sequence as one shingle. Returns one row per document: the id,
    ``n_shingles`` (size of its set) and ``component_id``, the smallest id that can be reached
    over links, itself included. Null and empty texts have no shingles and no links. Ids must
    not repeat. No pair of a group of copies is formed except with its first member.
    """
    sketches = pin(_sketches(docs, id_col, text_col))
    kind = sketches.schema["id"].dataType.simpleString()
    alive = pin(_with_partners(sketches))
    # Equal sets: the smallest id stands for all.
    equal = pin(alive.groupBy("digest").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    members = pin(join_groups(alive.select("id", "n", "digest"), equal, "digest", "copies").select("id", "n", "rep"))
    reps = members.where(F.col("id") == F.col("rep")).select("rep", "n")

    texts = docs.select(F.col(id_col).alias("rep"), F.col(text_col).alias("text"))
    hashes = pin(_sets(texts.join(small_enough(reps.select("rep")), "rep"), "rep", "text"))
    each = hashes.select("rep", F.explode("hashes").alias("hash"))
    common = each.groupBy("hash").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") > 1)
    ordered = each.join(common, "hash").groupBy("rep").agg(F.array_sort(F.collect_list(F.struct("docs", "hash"))).alias("shared"))
    ordered = ordered.join(reps, "rep").select("rep", "n", F.col("shared.hash").alias("hash"), F.col("shared.docs").alias("docs"))
    sets = pin(_indexed(ordered, kind).where(F.size("signatures") > 0))

    groups = sets.select("rep", "n", F.size("hashes").alias("shared"), "bits", F.explode("signatures").alias("signature"))
    links = sets.select(F.col("rep").alias("a"), F.col("rep").alias("b")).where("false")
    components, number = connected(links), sets.count()
    for turn in count():
        open_groups = pin(_open_groups(groups, components))
        found = pin(_star_links(open_groups, sets, turn))
        links = links.unionByName(found)
        components = connected(links)
        if not number or turn and found.count() < SETTLED * number:
            break
    links = links.unionByName(_open_links(pin(_open_groups(groups, components)), sets))
    named = members.join(connected(links), "rep", "left").select("id", F.coalesce("component", "rep").alias("component"))
    return sketches.select("id", "n").join(named, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
