"""Each text operator applied to a folder of tables, as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import (bpe, brown, classifier, decontaminate, fmindex, pieces, privacy, quality, search, similarity, suffixes,
                       toxicity, whitening)
from quipu.session import ensure_checkpoint_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and the text they decode to, as counts and digests."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    tokens = bpe.encode(docs, tokenizer_file()).drop("text")
    return bpe.decode(tokens, tokenizer_file(), text="decoded").select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document, with an end id, and the text they decode to, as counts and digests."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    ids = pieces.encode(docs, model_file).drop("text")
    return pieces.decode(ids, model_file, text="decoded").select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and the items."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, from a model that never saw a quarter of the labels."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = _read(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score(docs, toxicity.train_on(docs, labels), name="score").select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document without its text; read more than once, so kept."""
    ensure_checkpoint_dir(spark)
    docs = _read(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return quality.count(docs).drop("text").checkpoint()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it is kept, given the record of its source."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality.judge(_counted(spark, data_dir), "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "host_rate")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is good, from its counts, its source and the language there."""
    counted = _counted(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    weights = classifier.train(counted, _read(spark, data_dir, "labels").filter(~held_out))
    return classifier.score(counted, weights, "source", "lang").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= 0.5).alias("kept"), "host_share", "path_share")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document: those of a strict form, and all."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = privacy.find(privacy.extract(docs).drop("text"))
    names = F.array(*map(F.lit, privacy.KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")

    strict = F.filter("spans", lambda s: s["seed"])
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{name}") for kind, name in enumerate(privacy.KINDS)],
        F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of five-word shingles and the group of near copies of every document."""
    return similarity.components(_read(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur elsewhere."""
    return suffixes.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 35-word passages that occur elsewhere."""
    return fmindex.remove_passages(_read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model that learns from six sevenths of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model, counted = brown.train(docs.filter(~held_out))
    return brown.score(docs, model, counted).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).alias("train_tokens"),
        "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, whitened, over entries in steps of 1/64.

    A deviation beyond the range of a long is null.
    """
    vectors = _read(spark, data_dir, "embeddings").select(
        "vec_id", F.transform(whitening.to_grid("embedding", 1 / 64), lambda x: x + 1_000_000).alias("x"))
    return whitening.whiten(vectors, "vec_id", "x").withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit the words of each benchmark item best."""
    return search.search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
