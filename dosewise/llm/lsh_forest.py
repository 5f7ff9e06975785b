"""Near copies by a forest of sorted MinHash signatures, confirmed on the full sets of shingles.

A tree of the forest is one order of the documents: by a row of MinHash values, from another
place of the signature on for each tree. Documents that share the first values of a row lie next
to each other and form a region. A region is worked on as shallow as its size allows:

1. All its members are compared with its most typical one. This settles groups of copies,
   however large they are.
2. If members of a small region are not connected yet, they are compared with each other.
3. A large one is divided by further values of the row, until its parts are small too.

Two documents with 85 of 100 shingles in common share a value with a probability of 0.85, so that in
a region of one value all 16 trees together miss them once in 10**13 times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.common import join_groups, small_enough, stored
from dosewise.llm.ngram_join import connected
from dosewise.llm.shingles import U64, shingle_sets, text_runs
from dosewise.sources import pin

SIZE = 5  # words in a shingle
NUM, DEN = 85, 100  # least similarity, as a fraction
TREES = 16
VALUES = 128  # MinHash values of a signature
DEPTHS = (1, 4, 16)  # values that the members of a region share
SMALL = 2048  # members up to which a region isn't divided further
BUCKETS = 1024
LONGS = 24  # of both sketches in bits
MOST_DIFFERENT = 45  # values in which similar documents differ at most; 18 are expected

_rng = np.random.default_rng(20210105)
_FLIP = _rng.integers(0, 2**63, VALUES, dtype=U64)
_SPREAD = _rng.integers(0, 2**63, VALUES, dtype=U64) | U64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of some sets that aren't empty, one row each."""
    first = np.cumsum([0, *map(len, sets[:-1])])
    hashes = np.concatenate(sets)
    out = np.empty((len(sets), VALUES), np.uint32)
    for i in range(VALUES):
        out[:, i] = np.minimum.reduceat((hashes ^ _FLIP[i]) * _SPREAD[i], first) >> U64(32)
    return out


def bit_sketches(sets: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Two sketches of each set, 24 longs in all, whose differing bits tell how much two sets differ.

    The first 8 longs hold four bits of each MinHash value in slices: the first bits of all values
    together, then the second ones. The other 16 hold one bit for each of 1024 buckets, flipped by every
    shingle that falls in it: two sets differ in at least as many shingles as bits.
    """
    slices = [np.packbits((values >> k & 1).astype(np.uint8), axis=1) for k in range(4)]
    odd = np.array([np.bincount(s & U64(BUCKETS - 1), minlength=BUCKETS) & 1 for s in sets], np.uint8)
    return np.concatenate([*slices, np.packbits(odd, axis=1)], axis=1).view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document: set size, a digest of the set, its signature and its sketches in bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_runs(batch.column(1)):
                sets = list(shingle_sets(texts, SIZE))
                held = [s for s in sets if len(s)]
                values = signatures(held) if held else np.zeros((0, VALUES), np.uint32)
                rows = iter(zip(values.view(np.int32), bit_sketches(held, values) if held else []))
                found = [next(rows) if len(s) else (None, None) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.int64()))],
                    names=["id", "n", "digest", "signature", "bits"])
                at += len(texts)

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, digest binary, signature array<int>, bits array<long>")


def _members(active: DataFrame, reps: DataFrame, depth: int) -> DataFrame:
    """The regions of some documents (rep, tree) that share ``depth`` values of the tree's row."""
    trees = pin(active.groupBy("rep").agg(F.expr("bit_or(shiftleft(1, tree))").alias("trees")))
    start = F.col("tree") * (VALUES // TREES) + 1
    row = F.slice(F.concat("signature", "signature"), start, F.lit(depth))
    each = reps.join(small_enough(trees), "rep").withColumn("tree", F.expr(f"explode(filter(sequence(0, {TREES - 1}), t -> (shiftright(trees, t) & 1) = 1))"))
    return pin(each.select(F.xxhash64("tree", row).alias("region"), "tree", "rep", "weight"))


def _may_link(a: str, b: str) -> Column:
    """Neither the sizes nor the signatures of two sets rule out that they are similar.

    ``a`` and ``b`` are what the columns of each side begin with. Every long has its own column: Java
    compiles the comparison only while it is short, and one of arrays ran ten times as long.
    """
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    apart = [F.col(f"{a}{i}").bitwiseXOR(F.col(f"{b}{i}")) for i in range(LONGS)]
    values = sum((F.bit_count(reduce(Column.bitwiseOR, apart[g:8:2])) for g in (0, 1)), F.lit(0))
    shingles = sum(map(F.bit_count, apart[8:]), F.lit(0))
    close = (n_a * DEN >= n_b * NUM) & (n_b * DEN >= n_a * NUM)
    return close & (values <= MOST_DIFFERENT) & (shingles * (DEN + NUM) <= (DEN - NUM) * (n_a + n_b))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those whose full sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_runs(batch.column(1)):
                held = [s.view(np.int64) for s in shingle_sets(texts, SIZE)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(held, pa.list_(pa.int64()))], names=["id", "hashes"])
                at += len(texts)

    pairs = pin(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = docs.join(small_enough(pin(needed)), "id").select("id", "text")
    sets = stored(sets.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, hashes array<long>"), "sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("hashes").alias(f"h_{name}"))
    both, each = F.size(F.array_intersect("h_a", "h_b")), F.size("h_a") + F.size("h_b")
    return pin(pairs.join(side("a"), "a").join(side("b"), "b").where(both * (NUM + DEN) >= NUM * each).select("a", "b"))


def _open_members(members: DataFrame, components: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members with the names of their components, and the regions where these differ.

    A region comes with its size and its centre, the member whose values most others share.
    """
    named = members.join(components, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    centre = F.max(F.struct("weight", "rep", "component"))
    regions = named.groupBy("region").agg(
        F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"), centre.alias("c"))
    return named, pin(regions.where("low < high").select("region", "members", "c"))


def _with_sketches(rows: DataFrame, reps: DataFrame, name: str) -> DataFrame:
    """Adds set size and sketches of the document that a column names, as ``<name>_n`` and ``<name>_0`` to ``<name>_23``."""
    needed = small_enough(pin(rows.select(F.col(name).alias("rep")).distinct()))
    bits = [F.get("bits", F.lit(i)).alias(f"{name}_{i}") for i in range(LONGS)]
    held = reps.join(needed, "rep", "left_semi").select(F.col("rep").alias(name), F.col("n").alias(f"{name}_n"), *bits)
    return rows.join(held, name)


def _extended(links: DataFrame, components: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All links so far, and the components that they make."""
    if found.isEmpty():
        return links, components
    links = links.unionByName(found)
    return links, connected(links)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose sets of five-word shingles have a Jaccard similarity of 0.85 or more.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a shorter text
    has its whole word sequence as one shingle. Returns one row per document: the id,
    ``n_shingles`` (size of its set), ``component_id`` (the smallest id that can be reached over links,
    itself included) and ``kept`` (it has that smallest id). Null and empty texts have no shingles
    and no links. Ids must not repeat. Every link is confirmed on the full sets.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs), "sketches")
    # Equal sets: the smallest id stands for all.
    distinct = pin(sketches.where(F.col("n") > 0).groupBy("digest").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    reps = sketches.join(small_enough(distinct.select(F.col("rep").alias("id"))), "id", "left_semi").withColumnRenamed("id", "rep")

    first = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(VALUES - 1), F.lit(VALUES // TREES)), lambda i: F.get("signature", i)))
    rows = reps.select("rep", first.alias("tree", "value")).select("rep", "tree", F.xxhash64("tree", "value").alias("region"))
    shared = pin(rows.groupBy("region").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    active = pin(join_groups(rows, shared, "region", "members"))
    weights = pin(active.groupBy("rep").agg(F.sum(F.log2("members")).alias("weight")))
    reps = stored(reps.join(small_enough(weights), "rep").select("rep", "n", "signature", "bits", "weight"), "shared")

    links = distinct.select(F.col("rep").alias("a"), F.col("rep").alias("b")).where("false")
    components = distinct.select("rep", F.col("rep").alias("component")).where("false")
    for depth in DEPTHS:
        members = _members(active, reps, depth)
        named, regions = _open_members(members, components)
        apart = join_groups(named, regions, "region", "members").where("component != c.component")
        apart = pin(apart.select(F.least("rep", "c.rep").alias("a"), F.greatest("rep", "c.rep").alias("b")).distinct())
        near = _with_sketches(_with_sketches(apart, reps, "a"), reps, "b").where(_may_link("a_", "b_"))
        links, components = _extended(links, components, _verified(near.select("a", "b"), docs))
        named, regions = _open_members(members, components)
        small = regions if depth == DEPTHS[-1] else regions.where(F.col("members") <= SMALL)
        left = pin(_with_sketches(named.join(small.select("region"), "region", "left_semi").select("region", "rep", "component"), reps, "rep"))
        other = (F.col("a.region") == F.col("b.region")) & (F.col("a.rep") < F.col("b.rep")) & (F.col("a.component") != F.col("b.component"))
        near = left.alias("a").join(left.alias("b"), other & _may_link("a.rep_", "b.rep_"))
        links, components = _extended(links, components, _verified(near.select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")), docs))
        large = regions.where(F.col("members") > SMALL).select("region", "members")
        if large.isEmpty():
            break
        active = pin(join_groups(named.select("rep", "tree", "region"), large, "region", "members"))
    named = distinct.join(components, "rep", "left").select("digest", "copies", F.coalesce("component", "rep").alias("component"))
    found = join_groups(sketches.where(F.col("n") > 0).select("id", "n", "digest"), pin(named), "digest", "copies").select("id", "n", "component")
    alone = sketches.where(F.col("n") == 0).select("id", "n", F.col("id").alias("component"))
    return found.unionByName(alone).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
