"""Mix the sources of a corpus to target weights.

Each source gets a share of all words by its weight, up to a number of times
its own size.  A source takes as many complete epochs as its target holds;
what remains is drawn without replacement with the exponential keys of
Efraimidis and Spirakis: a document of quality weight w gets the key
-ln(u) / w and the documents with the smallest keys come first, until their
words fill the remainder.  The number u comes from a hash of the document, so
reruns agree.

No source is sorted as a whole.  Keys fall into slices of about SLICE_ROWS
documents, by the distribution that the source's mean key suggests; the slices' sums show which one the remainder ends in, and only
that slice is ordered.  What is left is one row per source, which any row can
be held against, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 20_000
# Quality weight of a text without any letter; a text of letters alone has 1.
LEAST_QUALITY = 0.1


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """Weight of a document: the squared share of characters other than digits and ASCII signs."""
    signs = F.regexp_count(text, F.lit(r"[!-@\[-`{-~]"))
    share = 1 - signs / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share * share, F.lit(0.0)), F.lit(LEAST_QUALITY))


def draw_key(seed: int = 0) -> Column:
    """The exponential key of a row of documents: smaller keys are drawn first."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return -F.log((bits + 0.5) / float(1 << 53)) / quality(F.col("text"))


def source_targets(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """One row per source: source, source_size, documents, rate (of its exponential keys), target.

    Sources in code point order, null last, have the given weights in turn.
    Targets share the words of all sources by weight; a source whose share is
    over `max_epochs` times its size stops there and the others share the rest.
    """
    sizes = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"), F.sum("key").alias("keys")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    most = F.col("source_size") * float(max_epochs)
    # Sources reach their limit in the order of limit over weight.  `level` is the
    # words per unit of weight if exactly the sources before this one are full.
    everything = Window.partitionBy()
    before = Window.orderBy(most / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The first source that its own level leaves room for has the level that holds for all.
    first = F.when(F.col("level") * F.col("weight") <= most, F.struct(most / F.col("weight"), "place", "level"))
    return (
        sizes.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", F.min(first).over(everything)["level"])
        .select(
            "source", "source_size", "documents", (F.col("documents") / F.col("keys")).alias("rate"),
            F.least(F.coalesce(F.col("level") * F.col("weight"), most), most).alias("target"),
        )
    )


def draw_limits(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """One row per source that says what the mix takes of each document.

    `sized` holds source, size and key.  Adds to the columns of
    :func:`source_targets`: epochs, and of the draw after them last_key and
    last_share.  Documents with a smaller key than last_key are drawn whole,
    those with that key to the share last_share.
    """
    # Written tables have a known size, so Spark copies these few rows to every
    # task instead of sending a large source's documents to one.
    targets = staged(source_targets(sized, weights, max_epochs), "mix-targets")
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target")) - F.col("epochs") * F.col("source_size")
    )
    slices = F.ceil(F.col("limit.documents") / SLICE_ROWS)
    keyed = (
        sized.alias("row")
        .join(targets.alias("limit"), F.col("row.source").eqNullSafe(F.col("limit.source")))
        .select(
            "row.source", "row.size", "row.key", "limit.rest",
            F.floor((1 - F.exp(-F.col("row.key") * F.col("limit.rate"))) * slices).alias("slice"),
        )
    )
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        keyed.groupBy("source", "slice", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    )
    smaller = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        keyed.alias("row")
        .join(
            ends.alias("end"),
            F.col("row.source").eqNullSafe(F.col("end.source")) & (F.col("row.slice") == F.col("end.slice")),
        )
        .groupBy("row.source", "row.key", "end.rest", "end.before")
        .agg(F.sum("row.size").alias("words"))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(smaller), F.lit(0)))
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select(
            "source", F.col("key").alias("last_key"),
            ((F.col("rest") - F.col("before")) / F.col("words")).alias("last_share"),
        )
    )
    limits = (
        targets.alias("limit")
        .join(last.alias("last"), F.col("limit.source").eqNullSafe(F.col("last.source")), "left")
        .select("limit.source", "source_size", "target", "epochs", "last_key", "last_share")
    )
    return staged(limits, "mix-limits")


def drawn_share() -> Column:
    """How much of a document the draw after the complete epochs takes, from 0 to 1."""
    return (
        F.when(F.col("key") < F.col("last_key"), F.lit(1.0))
        .when(F.col("key") == F.col("last_key"), F.col("last_share"))
        .otherwise(F.lit(0.0))
    )


def size_and_key(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size in words and draw key of every document, written once."""
    thin = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw_key(seed).alias("key"))
    return staged(thin, "mix-sizes")


def mixed_words(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """How many words of each document the mix takes.

    One row per input row: doc_id, size, source_size, target, taken.  A null
    source is a source of its own; a null text has size 0.  Equal rows count
    one by one.  Where the remainder ends inside a document, `taken` counts
    the words that still fit, so a source is within a few words of its target.
    """
    sized = size_and_key(docs, seed)
    limits = draw_limits(sized, weights, max_epochs)
    taken = F.col("epochs") * F.col("size") + F.floor(F.col("size") * drawn_share() + 1e-6)
    return (
        sized.alias("row")
        .join(limits.alias("limit"), F.col("row.source").eqNullSafe(F.col("limit.source")))
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its columns.

    Documents stay whole: the one that the remainder ends in is taken if at
    least half of it fits.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    limits = draw_limits(size_and_key(docs, seed), weights, max_epochs)
    copies = (F.col("epochs") + F.round(drawn_share())).cast("int")
    return (
        docs.select("source", draw_key(seed).alias("key"), columns.alias("document")).alias("row")
        .join(limits.alias("limit"), F.col("row.source").eqNullSafe(F.col("limit.source")))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select("document.*")
    )


def run_mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents of a folder of tables, sources weighing 1, 2, 3 in turn."""
    return mixed_words(spark.read.parquet(f"{root}/documents.parquet"))
