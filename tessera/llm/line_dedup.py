"""Drop lines that many documents share.

Long lines are hashed and partitioned by ranges of their hashes, and within a
partition sorted by hash, document and position. So each group of equal lines
passes by as one stream, whose first document keeps the line. A busy range
of hashes is cut into slices by document, so a line that a third of the corpus
holds is spread over many tasks; the slices' first documents then settle which
one keeps it.

What comes out isn't text but, for each document that loses lines, a bitmap of
the lines it keeps, compressed to runs. Only these meet the texts again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import let
from tessera.session import new_work_dir
from tessera.storage import materialize

#: Shorter lines (in characters, without the white space around them) always stay.
LEAST_CHARS = 40
#: A line goes if so many documents hold it.
LEAST_DOCUMENTS = 5
#: Ranges of hashes whose lines are counted to find busy ones.
RANGE_BITS = 16
#: Lines in a slice that no count justifies to cut further.
SLICE = 1000
_BLANKS = " \t\n\x0b\f\r"
_LINE = ["line_a", "line_b"]
_DOCUMENT = ["doc", "text_key"]


def _identified(docs: DataFrame) -> DataFrame:
    """Add ``doc``, the id with null as smallest, and ``text_key``, which tells rows with equal ids apart."""
    return docs.withColumns({"doc": F.coalesce("doc_id", F.lit(-(1 << 63))), "text_key": F.xxhash64("text")})


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space around it, ASCII letters in lower case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def long_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Document, number of lines, position and two hashes of every line of at least ``least_chars`` characters."""
    lines = _identified(docs.select("doc_id", "text")).select(*_DOCUMENT, _lines(F.col("text")).alias("lines"))
    placed = lines.select(*_DOCUMENT, F.size("lines").alias("n_lines"), F.posexplode("lines").alias("position", "line"))
    return (placed.filter(F.length(F.btrim("line", F.lit(_BLANKS))) >= least_chars).withColumn("line", line_key(F.col("line")))
            .select(*_DOCUMENT, "n_lines", "position", F.xxhash64("line").alias("line_a"),
                    F.xxhash64(F.lit(1), "line").alias("line_b")))


def sliced(lines: DataFrame) -> DataFrame:
    """Add ``slices``, how many parts the line's range of hashes is cut into, and ``slice``, the part of its document."""
    reach = F.shiftrightunsigned("line_a", 64 - RANGE_BITS)
    counts = lines.groupBy(reach.alias("reach")).agg(F.count("*").alias("n"))  # at most 2 ** RANGE_BITS rows
    usual = counts.agg((4 * F.sum("n") / (1 << RANGE_BITS) + SLICE).alias("usual"))
    busy = (counts.crossJoin(usual).filter("n > usual").select("reach", F.ceil(F.col("n") / F.col("usual")).alias("slices")))
    return (lines.withColumn("reach", reach).join(F.broadcast(busy), "reach", "left").drop("reach")
            .withColumn("slices", F.coalesce("slices", F.lit(1)))
            .withColumn("slice", F.pmod(F.xxhash64(*_DOCUMENT), F.col("slices"))))


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``doc, text_key, n_dropped`` and ``keep`` of each document that loses lines.

    ``keep`` lists the runs of lines that stay, as ``start`` and ``lines``.
    """
    spark = docs.sparkSession
    lines = materialize(long_lines(docs, least_chars), new_work_dir(spark, "long-lines"))
    group = Window.partitionBy(*_LINE, "slice")
    stream = group.orderBy(F.col("doc").desc(), F.col("text_key").desc(), "position")
    streamed = (sliced(lines).repartitionByRange("line_a", "slice").withColumn("nth", F.dense_rank().over(stream))
                .withColumn("found", F.max("nth").over(group)))
    shared = materialize(streamed.filter((F.col("slices") > 1) | (F.col("found") >= least_documents)),
                         new_work_dir(spark, "shared-lines"))
    first = F.struct("doc", "text_key")
    over_slices = Window.partitionBy(*_LINE)
    heads = (shared.filter("nth = 1").groupBy(*_LINE, "slice").agg(F.max(first).alias("first"), F.max("found").alias("found"))
             .select(*_LINE, "slice", F.sum("found").over(over_slices).alias("documents"),
                     F.max("first").over(over_slices).alias("keeper")))
    gone = (shared.drop("found").join(heads, [*_LINE, "slice"])
            .filter((F.col("documents") >= least_documents) & (first != F.col("keeper"))))
    edges = F.concat(F.array(F.lit(-1)), F.sort_array("gone"), F.array("n_lines"))
    runs = let(edges, lambda e: F.filter(
        F.transform(F.slice(e, 2, F.size(e)), lambda end, i: F.struct(
            (F.get(e, i) + 1).alias("start"), (end - F.get(e, i) - 1).alias("lines"))), lambda run: run["lines"] > 0))
    return (gone.groupBy(*_DOCUMENT).agg(F.max("n_lines").alias("n_lines"), F.collect_set("position").alias("gone"))
            .select(*_DOCUMENT, F.size("gone").alias("n_dropped"), runs.alias("keep")))


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``; input columns of these names are replaced.

    A line of at least ``least_chars`` characters that ``least_documents``
    documents hold stays only in the document with the largest id, there as
    often as it stands. White space around a line and the case of ASCII letters
    don't count. A null or empty text has one empty line. Null ids are smallest;
    rows with equal id and text count as one document and get equal results,
    rows with equal id and other texts as several in a fixed order.
    """
    added = ["n_lines", "n_dropped", "kept_text", "keep", *_DOCUMENT]
    bitmaps = materialize(keep_bitmaps(docs, least_chars, least_documents), new_work_dir(docs.sparkSession, "keep-lines"))
    lines = _lines(F.col("text"))
    kept = let(lines, lambda x: F.array_join(F.flatten(F.transform(
        F.col("keep"), lambda run: F.slice(x, run["start"] + 1, run["lines"]))), "\n"))
    return (_identified(docs.drop(*added)).join(bitmaps, _DOCUMENT, "left").withColumns({
        "n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long"),
        "kept_text": F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept)})
        .drop("keep", *_DOCUMENT))
