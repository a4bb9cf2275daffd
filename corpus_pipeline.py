"""Turn a table of raw documents into a mixed, deduplicated and encoded corpus.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is written as Parquet and read again as the next stage's documents.  All but the
last return the columns of documents, whatever they are called.  An empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.byte_bpe import encode_texts
from haulbook.llm.mixing import mix_documents
from haulbook.llm.repeated_passages import remove_repeats
from haulbook.llm.shingle_join import near_duplicates
from haulbook.llm.staging import staged
from haulbook.llm.toxicity import score_texts, train


def packed(docs: DataFrame) -> Column:
    """All columns but the text as one, so that a stage's own columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")


def unpacked(docs: DataFrame) -> list[Column]:
    """The columns of `docs` from a frame that holds them packed, beside the text."""
    return [F.col("text") if c == "text" else F.col(f"document.`{c}`").alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with a toxicity of 0.5 or more, learnt from the labels table.

    Null and empty texts stay, and equal texts share their fate.
    """
    weights = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_texts(docs.select("text", packed(docs)), weights).filter("score < 0.5").select(*unpacked(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group that is alike to 0.8 or more in 5-word shingles.

    The one with the smallest doc_id stays, or any one of those that share it.
    Rows without doc_id stay only if their group has no other.
    """
    # Ids may be absent or repeated, so rows are told apart by a number of their own.
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), "text", packed(docs)), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), n=5, percent=80)
    ids = rows.select("row", "document.doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "row"))
    kept = (
        groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
        .groupBy("component_id").agg(first.alias("first")).select("first.row")
    )
    gone = staged(ids.select("row").join(kept, "row", "left_anti"), "near-duplicates")
    return rows.join(gone, "row", "left_anti").select(*unpacked(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once; n_chars follows the text.

    Documents left without a word go.  Null texts stay, as empty ones.
    """
    cut = remove_repeats(docs.select("doc_id", "text", packed(docs))).filter("n_words = 0 OR n_removed < n_words")
    cut = cut.select(*unpacked(docs))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and draw documents until each source has its share of the words.

    Equal rows are drawn one by one; a null source is a source of its own.
    """
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add `token_ids`, the token ids of every text; a null text has none."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline-{name}")
    return docs
