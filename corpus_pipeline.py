"""Prepares a corpus of documents for training a language model, stage by stage.

``documents`` and the tables of labels and benchmark items lie in one folder.
Each stage is a function of (spark, docs, data_dir) and works on what the stage
before has kept.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import bpe, decontaminate, privacy, similarity, toxicity
from quipu.llm.queries import tokenizer_file
from quipu.session import scratch_path


def _pack(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that none meets a column that an operator adds."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"))


def _unpack(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are more likely harmless than toxic."""
    model = toxicity.train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model, name="_toxicity").filter("_toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies.

    Every row is a document of its own, whether its id is missing or not unique.
    Documents without words are no copies of each other.  Rows are numbered as
    they are read, so ``docs`` must come straight from a stored table.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    first = (similarity.components(rows, key="_row").join(rows.select("_row", "doc_id"), "_row")
             .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
             .select("first._row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that share no passage with a benchmark item; a null text shares none."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _unpack(decontaminate.find_items(_pack(docs), items).filter("n_hit = 0"), docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in the place of each occurrence; a null text stays null."""
    masked = _unpack(privacy.mask(privacy.find(privacy.extract(_pack(docs)))), docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into tokens, packed as little-endian unsigned 32-bit integers; a null text has none."""
    return bpe.encode(docs, tokenizer_file()).select(
        "doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_contaminated),
    ("private_data", mask_private_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each one's rows are written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
