"""Word statistics, inverted indexes, phrase counts and sliding n-grams.

All counting is ``explode`` of a token array followed by a grouped count, so
Spark aggregates partially on the map side and only one row per distinct key
and partition crosses the shuffle; skewed words (a third of all tokens) cost
no more than rare ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import index_tokens, split_tokens, trim_control, wildcard_phrase_regex, word_tokens
from tessera.operators.ordering import top_k, with_following_tokens, with_latest, with_row_number


def tokens(lines: DataFrame, text: str = "line", lowercase: bool = True) -> DataFrame:
    """One row per word token of the ``text`` column."""
    return lines.select(F.explode(word_tokens(text, lowercase)).alias("word"))


def tokenize(df: DataFrame, text: str = "line", kind: str = "word", lowercase: bool = True,
             keep_empty: bool = False) -> DataFrame:
    """One row per token with its 0-based ``pos`` within the row (all input columns kept)."""
    return df.select("*", F.posexplode(split_tokens(text, kind, lowercase, keep_empty)).alias("pos", "word"))


def remove_stop_words(toks: DataFrame, stop_words: DataFrame | list[str], drop_numbers: bool = True,
                      word: str = "word") -> DataFrame:
    """Drop tokens in ``stop_words`` and, with ``drop_numbers``, tokens made only of digits.

    ``stop_words`` is a list or a table of any size with a column ``word``; an
    anti join takes them out, which Spark broadcasts only if they are few.
    """
    if isinstance(stop_words, list):
        stop_words = toks.sparkSession.createDataFrame([(w,) for w in stop_words], "word string")
    out = toks.filter(~F.col(word).rlike(r"^[0-9]+\z")) if drop_numbers else toks
    return out.join(stop_words.select(F.col("word").alias(word)), word, "left_anti").select(*toks.columns)


def word_counts(lines: DataFrame, text: str = "line", lowercase: bool = True) -> DataFrame:
    """``(word, n)``: occurrences of each word token over all rows."""
    return tokens(lines, text, lowercase).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def corpus_size(counts: DataFrame) -> DataFrame:
    """``(tokens, vocabulary)`` from word counts."""
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tokens"),
                      F.count(F.lit(1)).alias("vocabulary"))


def first_letter_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """``(letter, n)``: token occurrences per first character, case kept, letter descending."""
    first = tokens(lines, text, lowercase=False).select(F.substring("word", 1, 1).alias("letter"))
    return first.groupBy("letter").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("letter").desc())


def words_by_count(counts: DataFrame) -> DataFrame:
    """``(n, words)``: for each count, the sorted words having it.

    The words seen once form one array whatever the corpus size; the long
    ``(word, n)`` table stays the primary result and arrays are built last.
    """
    return counts.groupBy("n").agg(F.array_sort(F.collect_list("word")).alias("words"))


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """``(n, n_words)``: how many distinct words occur exactly ``n`` times."""
    return counts.groupBy("n").agg(F.count(F.lit(1)).alias("n_words"))


def relative_frequency(counts: DataFrame) -> DataFrame:
    """``(word, freq)``: each word's share of all token occurrences."""
    total = counts.agg(F.sum("n").alias("__total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("word", (F.col("n") / F.col("__total")).cast("double").alias("freq")))


def sort_by_word(counts: DataFrame) -> DataFrame:
    """Counts ranked by word, greatest word first."""
    return with_row_number(counts, [F.col("word").desc()]).select("rank", "word", "n")


def sort_by_count(counts: DataFrame, ascending: bool = True) -> DataFrame:
    """Counts ranked by count (ascending by default), then word ascending."""
    by_count = F.col("n").asc() if ascending else F.col("n").desc()
    return with_row_number(counts, [by_count, F.col("word").asc()]).select("rank", "word", "n")


def sort_by_length(counts: DataFrame, ascending: bool = False) -> DataFrame:
    """Counts ranked by word length (descending by default), then word ascending."""
    with_len = counts.withColumn("length", F.length("word").cast("int"))
    by_length = F.col("length").asc() if ascending else F.col("length").desc()
    return (with_row_number(with_len, [by_length, F.col("word").asc()])
            .select("rank", "length", "word", "n"))


def top_words(docs: DataFrame, k: int = 100, min_length: int = 1, text: str = "text") -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent index tokens (case kept) of at least ``min_length``."""
    toks = docs.select(F.explode(index_tokens(text, lowercase=False)).alias("word"))
    counts = toks.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n")


def union_word_count(*corpora: DataFrame, text: str = "value") -> DataFrame:
    """One word count over several corpora of lines, duplicates kept."""
    combined = corpora[0].select(text)
    for other in corpora[1:]:
        combined = combined.unionByName(other.select(text))
    return word_counts(combined, text)


def search_terms(lines: DataFrame, all_of: list[str], any_of: list[str], text: str = "line") -> DataFrame:
    """Rows whose lower-cased text holds every ``all_of`` string and any ``any_of`` string."""
    low = F.lower(F.col(text))
    cond = F.lit(True)
    for s in all_of:
        cond = cond & low.contains(s)
    if any_of:
        some = F.lit(False)
        for s in any_of:
            some = some | low.contains(s)
        cond = cond & some
    return lines.filter(cond).withColumn(text, low)


# ---------------------------------------------------------------- inverted index

def term_doc_counts(docs: DataFrame, lowercase: bool = True, text: str = "text") -> DataFrame:
    """``(word, doc_id, n)``: index-token occurrences per document; equal ids add up."""
    toks = docs.select("doc_id", F.explode(index_tokens(text, lowercase)).alias("word"))
    return toks.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("n"))


def postings_from_counts(tdc: DataFrame) -> DataFrame:
    """``(word, n_docs, total, postings)`` with postings sorted by count descending, then id.

    One word's postings form one array, so the hottest word's documents meet
    in one task; :mod:`tessera.operators.index` keeps them in blocks instead.
    """
    entries = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("doc_id"))))
    grouped = tdc.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("total"),
                                      entries.alias("__e"))
    postings = F.transform("__e", lambda e: F.struct(e["doc_id"].alias("doc_id"), (-e["neg"]).alias("n")))
    return grouped.select("word", "n_docs", F.col("total").cast("long").alias("total"), postings.alias("postings"))


def inverted_index(docs: DataFrame, stop_words: DataFrame | list[str] | None = None,
                   drop_numbers: bool = False) -> DataFrame:
    """Per lower-cased word, the documents holding it with counts.

    ``stop_words`` and, with ``drop_numbers``, all-digit tokens are removed
    before the first aggregate.
    """
    toks = docs.select("doc_id", F.explode(index_tokens("text")).alias("word"))
    if stop_words is not None or drop_numbers:
        toks = remove_stop_words(toks, [] if stop_words is None else stop_words, drop_numbers)
    return postings_from_counts(toks.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("n")))


def postings_line(index: DataFrame):
    """The text line of an index entry: ``(word,n_docs,total,(doc,n), (doc,n)...)``."""
    rendered = F.array_join(F.transform("postings", lambda p: F.format_string("(%s,%d)", p["doc_id"], p["n"])), ", ")
    return F.format_string("(%s,%d,%d,%s)", F.col("word"), F.col("n_docs"), F.col("total"), rendered)


def docs_containing(docs: DataFrame, word: str) -> DataFrame:
    """``(doc_id, word)``: distinct documents with a case-sensitive whole index token equal to ``word``."""
    hit = F.array_contains(index_tokens("text", lowercase=False), word)
    return docs.filter(hit).select("doc_id", F.lit(word).alias("word")).distinct()


# ---------------------------------------------------------------- phrases and n-grams

def top_phrases(lines: DataFrame, pattern: str = "% love % %", k: int = 100, text: str = "line") -> DataFrame:
    """``(rank, ngram, n)``: the most frequent matches of a wildcard phrase within lower-cased lines."""
    regex = wildcard_phrase_regex(pattern)
    matches = lines.select(F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(regex), 0)).alias("ngram"))
    counts = matches.groupBy("ngram").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("ngram").asc()]).select("rank", "ngram", "n")


def sliding_ngrams(lines: DataFrame, n: int, order: tuple = ("file_name", "line_no"), text: str = "line") -> DataFrame:
    """``(pos, ngram)``: every run of ``n`` adjacent word tokens along the whole corpus, across line and file ends."""
    runs = with_following_tokens(lines.select(*order, text), [F.col(c) for c in order], word_tokens(text), n - 1)
    return runs.select("pos", F.concat_ws(" ", "run").alias("ngram"))


def ngram_counts(grams: DataFrame) -> DataFrame:
    """``(rank, ngram, n_seen)`` ordered by frequency descending, then n-gram."""
    counts = grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("n_seen"))
    return (with_row_number(counts, [F.col("n_seen").desc(), F.col("ngram").asc()])
            .select("rank", "ngram", "n_seen"))


def speaker_words(lines: DataFrame) -> DataFrame:
    """``(file_name, speaker, speeches, words)``: how often and how much each character of each play speaks.

    A line of capitals with a full stop names who speaks the lines after it.
    Stage directions (``[``) and headings (``ACT``) are spoken by nobody and end
    no speech. Only word counts are sorted, not the lines.
    """
    line = trim_control(F.coalesce("line", F.lit("")))
    spoken = lines.select("file_name", "line_no", line.alias("line")).filter(~F.col("line").rlike(r"^(\[|ACT )"))
    name = F.when(F.col("line").rlike(r"^[A-Z]+( [A-Z]+)*\.\z"), F.rtrim("line", F.lit(".")))
    counted = spoken.select("file_name", "line_no", name.alias("named"), F.size(word_tokens("line")).alias("n"))
    speaking = F.when(F.col("named").isNotNull(), F.struct("file_name", F.col("named").alias("speaker")))
    known = with_latest(counted, ["file_name", "line_no", "named", "n"], speaking, "now")
    return (known.filter(F.col("now.file_name").eqNullSafe(F.col("file_name")) & F.col("now").isNotNull())
            .groupBy("file_name", F.col("now.speaker").alias("speaker"))
            .agg(F.count("named").alias("speeches"),
                 F.coalesce(F.sum(F.when(F.col("named").isNull(), F.col("n"))), F.lit(0)).alias("words")))
