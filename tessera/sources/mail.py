"""Mail files as crawled documents, and the crawl output's text lines read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import base_name, flatten_line_breaks, trim_control


def crawl(files: DataFrame, path: str = "path", contents: str = "contents") -> DataFrame:
    """One ``(doc_id, text)`` document per file with non-empty trimmed contents.

    ``doc_id`` is the base name of the path, so equal names in different
    folders share an id. The text is trimmed of U+0000 to U+0020 and each
    white-space run holding a line break becomes one space.
    """
    text = flatten_line_breaks(trim_control(F.col(contents)))
    return (files.select(base_name(path).alias("doc_id"), text.alias("text"))
            .filter(F.col("text") != ""))


def read_mail_folder(spark: SparkSession, glob: str) -> DataFrame:
    """``(path, contents)`` for every file under a folder or glob, subfolders included, one row per whole file.

    File paths come percent-encoded from the file source; they are decoded
    with a literal ``+`` protected first, so ``a+b.txt`` keeps its plus sign.
    Empty files give no row.
    """
    raw = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return (spark.read.text(glob, wholetext=True, recursiveFileLookup=True)
            .select(decoded.alias("path"), F.col("value").alias("contents")))


def crawl_line(doc_id, text):
    """The ``(doc_id,text)`` line a crawl writes per document."""
    return F.concat(F.lit("("), doc_id, F.lit(","), text, F.lit(")"))


def load_crawl_output(lines: DataFrame, value: str = "value") -> DataFrame:
    """Records back from ``(doc_id,text)`` lines: split at the first comma, parentheses removed.

    Lines not of that form are dropped; an id holding a comma splits wrongly.
    """
    pattern = r"^\(([^,]*),(.*)\)\z"
    v = F.col(value)
    return (lines.filter(v.rlike(r"(?s)^\([^,]*,.*\)\z"))
            .select(trim_control(F.regexp_extract(v, "(?s)" + pattern, 1)).alias("doc_id"),
                    trim_control(F.regexp_extract(v, "(?s)" + pattern, 2)).alias("text")))


def mail_corpus(files: DataFrame, folder: str) -> DataFrame:
    """Lines of the files under folder name ``folder`` (such as ham or spam), split at CR LF or LF."""
    in_folder = files.filter(F.col("path").rlike(f"(^|/){folder}/[^/]*$"))
    return in_folder.select(F.explode(F.split(F.col("contents"), r"\r?\n", -1)).alias("value"))
