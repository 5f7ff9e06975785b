"""Runnable jobs: each applies one operator to the tables in a folder, with its default settings.

The tables are Parquet: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text). Vocabulary files are looked for in the
folder that the environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.catalog import table_path
from dosewise.llm import (
    bpe, decontamination, exact_dedup, language_id, line_dedup, lsh_forest, ngram_join, quality, token_alignment, token_counts,
    toxicity, whitening)
from dosewise.llm.common import stored
from dosewise.llm.language_id import fold

RANK_FILE = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "$TOKENIZER_DIR/byte_bpe_50k.json"
PIECE_FILE = "$TOKENIZER_DIR/piece_bpe_32k.model"
TOXIC_SCORE = 0.7
TOKEN_LIMIT = 512


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "documents").select("doc_id", "text")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies: each document's number of shingles and the smallest id of its group."""
    return ngram_join.similar_documents(_texts(spark, root))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because others hold them too, and a digest of what is left."""
    kept = line_dedup.drop_repeated_lines(_texts(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, root: str, rank_file: str = RANK_FILE) -> DataFrame:
    """Encodes every document and decodes it again: token count and digests of ids and bytes."""
    coded = bpe.round_trip(_texts(spark, root), rank_file)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the ids; the rest is held out."""
    docs, held_out = _texts(spark, root), fold(F.col("doc_id"), 5) == 0
    ranking = quality.train(docs, _read(spark, root, "labels").where(~held_out))
    return quality.score(docs, ranking).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the ids; the rest is held out."""
    docs, held_out = _texts(spark, root), fold(F.col("doc_id"), 3) == 1
    decoder = toxicity.Decoder(toxicity.character_model(docs))
    lexicon = toxicity.train(docs, _read(spark, root, "labels").where(~held_out), decoder)
    return toxicity.score(docs, decoder, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids; the rest is held out."""
    docs, held_out = _read(spark, root, "documents"), fold(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str = TOKENIZER_FILE) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.token_counts(_texts(spark, root), tokenizer_file).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark text in every document: words hit, items found, and whether it is contaminated."""
    hits = decontamination.benchmark_hits(_texts(spark, root), _read(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_texts(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in the 32 directions of greatest variance, each scaled to variance one."""
    vectors = _read(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    share = F.array(*(F.lit(float(v) / model.total) for v in model.variances)).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(whitening.identity_error(vectors, model)).alias("identity_error"))


def aligned_tokens(spark: SparkSession, root: str, tokenizer_file: str = TOKENIZER_FILE, piece_file: str = PIECE_FILE) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual those links are."""
    texts = _texts(spark, root)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(token_alignment.align(texts, tokenizer_file, piece_file).select("doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"), "aligned")
    support = token_alignment.link_support(aligned, stored(token_alignment.pair_counts(aligned, piece_file), "pairs"))
    return aligned.drop("pairs", "times").join(support, "doc_id", "left").fillna(0, ["n_links", "n_best", "count_sum"])


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies, found by sorted signatures, and which document of each group stays."""
    return lsh_forest.near_copies(_texts(spark, root))
