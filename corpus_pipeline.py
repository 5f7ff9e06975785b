"""Prepares a text corpus for training: filtering, deduplication, decontamination and tokens.

Each stage takes the documents that its predecessor kept and returns those it keeps, with
the same columns; the last one returns token ids. ``run`` stores what each stage returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.catalog import table_path
from dosewise.llm import bpe, decontamination, line_dedup, ngram_join, toxicity
from dosewise.llm.common import small_enough
from dosewise.llm.jobs import RANK_FILE, TOXIC_SCORE
from dosewise.sources import new_run_dir, pin


def _without(docs: DataFrame, found: DataFrame, rejected: Column) -> DataFrame:
    """The documents whose id isn't among the rejected rows of an operator's result."""
    return docs.join(small_enough(pin(found.where(rejected).select("doc_id"))), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops toxic documents; the terms are learned from the labelled ones among them."""
    decoder = toxicity.Decoder(toxicity.character_model(docs))
    lexicon = toxicity.train(docs, spark.read.parquet(table_path(root, "labels")), decoder)
    return _without(docs, toxicity.score(docs, decoder, lexicon), F.col("score") >= TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes lines that many documents share out of all but one."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near copies."""
    return _without(docs, ngram_join.similar_documents(docs), F.col("doc_id") != F.col("component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a notable share of benchmark text."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    return _without(docs, decontamination.benchmark_hits(docs, items), F.col("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    coded = bpe.round_trip(docs, RANK_FILE)
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in a folder and returns the last one's rows.

    What each stage returns is stored as Parquet in a new folder below ``spark.checkpoint.dir``
    and read again by the next.
    """
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
