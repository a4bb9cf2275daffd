"""Audit replicas of WARC archives by Merkle trees.

A replica is a table of the records as they are stored: file, offset, length,
page_id and record (the bytes).  Every record is hashed.  Those that begin in
the same RANGE_BYTES of a file are hashed together with their offsets and
lengths, then FAN_OUT neighbouring ranges at a time, level by level, up to one
root per file.  An audit compares the roots of two replicas and goes down only
where they differ, so a sound file costs one comparison and damage is located
to single records and their byte ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.staging import staged

FAN_OUT = 16
RANGE_BYTES = 1 << 16


def warc_record(page_id: Column, url: Column, html: Column) -> Column:
    """A WARC/1.1 resource record as binary; null fields count as empty."""
    body = F.coalesce(html, F.lit("")).cast("binary")
    digest = F.sha2(body, 256)
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]+", " "),
        F.lit("\r\nWARC-Block-Digest: sha256:"), digest,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def offsets(lengths: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Where each record of a partition begins if they lie one behind the other."""
    at = 0
    for part in lengths:
        ends = part.cumsum() + at
        yield ends - part
        at = ends.iloc[-1] if len(ends) else at


def archive_records(pages: DataFrame) -> DataFrame:
    """Lay out pages (page_id, url, html) as archives: file, offset, length, page_id, record.

    Every partition becomes a file, in the order of its rows.  Write the result
    once: the places hold for that copy.
    """
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"))
    begin = F.pandas_udf(offsets, "long").asNondeterministic()
    rows = pages.select(F.col("page_id").cast("long"), record.alias("record"))
    length = F.octet_length("record").cast("long")
    return rows.select(
        F.spark_partition_id().alias("file"), begin(length).alias("offset"), length.alias("length"), "page_id", "record"
    )


def archive_index(records: DataFrame) -> DataFrame:
    """Place, page_id and hash of every stored record."""
    return records.select("file", "offset", "length", "page_id", F.sha2("record", 256).alias("hash"))


def range_nodes(index: DataFrame) -> DataFrame:
    """The lowest nodes (file, node, hash): one for each RANGE_BYTES of a file in which records begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "hash")))
    joined = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["offset"], p["length"], p["hash"])), ",")
    return index.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(
        F.sha2(joined.cast("binary"), 256).alias("hash")
    )


def tree_level(below: DataFrame) -> DataFrame:
    """The nodes above those of (file, node, hash): FAN_OUT side by side are hashed together in order."""
    parts = F.array_sort(F.collect_list(F.struct("node", "hash")))
    joined = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["node"].cast("string"), p["hash"])), ",")
    return below.groupBy("file", F.floor(F.col("node") / FAN_OUT).alias("node")).agg(
        F.sha2(joined.cast("binary"), 256).alias("hash")
    )


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """The (file, node) whose hashes differ or that only one side has.

    They are written, as both sides of the level below are cut down to them;
    otherwise every level would double the plan.
    """
    other = right.withColumnRenamed("hash", "other")
    found = left.join(other, ["file", "node"], "full").filter(~F.col("hash").eqNullSafe(F.col("other")))
    return staged(found.select("file", "node"), "archive-differences")


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """The records in which two replicas, given as tables of stored records, differ.

    One row per place: file, offset, length, page_id and fault: `changed`, or
    `missing` or `added` for a record that the right or the left replica lacks
    there.  Length and page_id are the left one's if it has them.  Equal
    replicas give no rows.
    """
    indexes = [staged(archive_index(x), "archive-index") for x in (left, right)]
    levels = [tuple(staged(range_nodes(x), "archive-tree") for x in indexes)]
    last = levels[0][0].select("node").union(levels[0][1].select("node")).agg(F.coalesce(F.max("node"), F.lit(0))).first()[0]
    while last:
        levels.append(tuple(staged(tree_level(x), "archive-tree") for x in levels[-1]))
        last //= FAN_OUT
    found = differing(*levels.pop())
    while levels:
        branches = found.select("file", F.col("node").alias("branch"))
        inside = [
            x.withColumn("branch", F.floor(F.col("node") / FAN_OUT)).join(branches, ["file", "branch"], "left_semi").drop("branch")
            for x in levels.pop()
        ]
        found = differing(*inside)
    own, theirs = (
        x.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(found, ["file", "node"], "left_semi")
        .select("file", "offset", F.struct("length", "page_id", "hash").alias(side))
        for x, side in zip(indexes, ("own", "theirs"), strict=True)
    )
    fault = F.when(F.col("theirs").isNull(), "missing").when(F.col("own").isNull(), "added").otherwise("changed")
    record = F.coalesce("own", "theirs")
    same = (F.col("own.length") == F.col("theirs.length")) & (F.col("own.hash") == F.col("theirs.hash"))
    return own.join(theirs, ["file", "offset"], "full").filter(~F.coalesce(same, F.lit(False))).select(
        "file", "offset", record["length"].alias("length"), record["page_id"].alias("page_id"), fault.alias("fault")
    )
