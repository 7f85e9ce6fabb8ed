"""Jobs over play lines and mail files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.format import pair_line
from tessera.functions.text import INDEX_RUN, base_name
from tessera.operators import index
from tessera.operators import text as T
from tessera.operators.bayes import NaiveBayes
from tessera.operators.ordering import top_k
from tessera.operators.topics import find_topics
from tessera.session import new_work_dir
from tessera.sources.mail import crawl, crawl_line, load_crawl_output as parse_crawl_lines, mail_corpus, read_mail_folder
from tessera.storage import materialize, read_pairs, read_table, write_ordered_lines, write_pairs

# Stop words used when no list is given: common English function words.
DEFAULT_STOP_WORDS = ["the", "and", "of", "to", "in", "that", "is", "it", "you", "my"]


def _plays(spark, base):
    return read_table(spark, base, "play_lines").select("file_name", "line_no", "line")


def _docs(spark, base):
    return crawl(read_table(spark, base, "mail_files"))


def word_count(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Count each lower-cased word of the play lines and write ``(word,n)`` lines.

    The output folder must not exist yet (a fresh, time-unique folder is
    taken when ``out`` is not given).
    """
    out = out or new_work_dir(spark, "word-count")
    counts = materialize(T.word_counts(_plays(spark, base)), f"{out}/table")
    counts.select(pair_line(F.col("word"), F.col("n")).alias("value")).write.mode("errorifexists").text(f"{out}/text")
    return counts


def words_by_count(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """For each count, the sorted case-kept words having it; lines written ascending by count."""
    out = out or new_work_dir(spark, "words-by-count")
    grouped = materialize(T.words_by_count(T.word_counts(_plays(spark, base), lowercase=False)), f"{out}/table")
    line = F.format_string("(%d,%s)", F.col("n"), F.array_join("words", " "))
    write_ordered_lines(line, grouped, [F.col("n")], f"{out}/text")
    return grouped.orderBy("n")


def _ranked_counts(spark, base, ranker, name, out):
    out = out or new_work_dir(spark, name)
    ranked = materialize(ranker(T.word_counts(_plays(spark, base))), f"{out}/table")
    write_ordered_lines(pair_line(F.col("word"), F.col("n")), ranked, [F.col("rank")], f"{out}/text")
    return ranked.orderBy("rank")


def sort_by_word(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Word counts ranked by word descending, written in that order."""
    return _ranked_counts(spark, base, T.sort_by_word, "sort-by-word", out)


def sort_by_count(spark: SparkSession, base: str, ascending: bool = True) -> DataFrame:
    """Word counts ranked by count (ascending by default), then word."""
    return T.sort_by_count(T.word_counts(_plays(spark, base)), ascending)


def sort_by_length(spark: SparkSession, base: str, ascending: bool = False) -> DataFrame:
    """Word counts ranked by word length (descending by default), then word."""
    return T.sort_by_length(T.word_counts(_plays(spark, base)), ascending)


def first_letter_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Token occurrences per first character, case kept; ``(letter,n)`` lines written letter descending."""
    out = out or new_work_dir(spark, "first-letter")
    counts = materialize(T.first_letter_counts(_plays(spark, base)), f"{out}/table")
    write_ordered_lines(pair_line(F.col("letter"), F.col("n")), counts, [F.col("letter").desc()], f"{out}/text")
    return counts.orderBy(F.col("letter").desc())


def corpus_size(spark: SparkSession, base: str) -> DataFrame:
    """Token occurrences and vocabulary size of the play lines."""
    return T.corpus_size(T.word_counts(_plays(spark, base)))


def frequency_spectrum(spark: SparkSession, base: str) -> DataFrame:
    """How many distinct words occur exactly n times, for each n."""
    return T.frequency_spectrum(T.word_counts(_plays(spark, base)))


def relative_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Each word's share of all token occurrences."""
    return T.relative_frequency(T.word_counts(_plays(spark, base)))


def search_terms(spark: SparkSession, base: str, all_of=("love",), any_of=("thou", "thy")) -> DataFrame:
    """Play lines holding every all_of string and any any_of string, ignoring case."""
    return T.search_terms(_plays(spark, base), list(all_of), list(any_of)).select("file_name", "line_no", "line")


def top_phrases(spark: SparkSession, base: str, pattern: str = "% love % %", k: int = 100,
                out: str | None = None) -> DataFrame:
    """The ``k`` most frequent matches of a wildcard phrase; ranked ``(ngram,n)`` lines in one file."""
    out = out or new_work_dir(spark, "top-phrases")
    ranked = T.top_phrases(_plays(spark, base), pattern, k)
    ranked = materialize(ranked, f"{out}/table")
    (ranked.orderBy("rank").coalesce(1).select(pair_line(F.col("ngram"), F.col("n")).alias("value"))
     .write.mode("errorifexists").text(f"{out}/text"))
    return ranked.orderBy("rank")


def sliding_ngrams(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Every run of n adjacent word tokens along the whole play corpus."""
    return T.sliding_ngrams(_plays(spark, base), n)


def ngram_counts(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Frequencies of the sliding n-grams, most frequent first."""
    return T.ngram_counts(T.sliding_ngrams(_plays(spark, base), n))


def tokenize(spark: SparkSession, base: str, separator: str = "word", lower_case: bool = True,
             keep_empty: bool = True) -> DataFrame:
    """Tokens of every play line with their positions, counted from 1."""
    toks = T.tokenize(_plays(spark, base), kind=separator, lowercase=lower_case, keep_empty=keep_empty)
    return toks.select("file_name", "line_no", (F.col("pos") + 1).alias("pos"), "word")


def speaker_words(spark: SparkSession, base: str) -> DataFrame:
    """How often and how much each character speaks in each play."""
    return T.speaker_words(_plays(spark, base))


# ---------------------------------------------------------------- mail

def crawl_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Crawl every file in the tree under ``folder`` into ``(doc_id, text)`` records and write their lines."""
    out = out or new_work_dir(spark, "crawl")
    return _write_crawl(crawl(read_mail_folder(spark, folder)), out)


def _write_crawl(docs: DataFrame, out: str) -> DataFrame:
    docs = materialize(docs, f"{out}/table")
    docs.select(crawl_line(F.col("doc_id"), F.col("text")).alias("value")).write.mode("errorifexists").text(
        f"{out}/text")
    return docs


def crawl_mail(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Turn each mail file into a ``(doc_id, text)`` record and write ``(doc_id,text)`` lines."""
    return _write_crawl(_docs(spark, base), out or new_work_dir(spark, "crawl"))


def load_crawl_output(spark: SparkSession, base: str) -> DataFrame:
    """Run the crawl, then read its written text lines back into records."""
    out = new_work_dir(spark, "crawl")
    crawl_mail(spark, base, out)
    return parse_crawl_lines(spark.read.text(f"{out}/text"))


def term_doc_counts(spark: SparkSession, base: str) -> DataFrame:
    """Index-token occurrences per crawled mail document."""
    return T.term_doc_counts(_docs(spark, base))


def _index_job(spark, base, out, name, **kw):
    out = out or new_work_dir(spark, name)
    crawl_dir = f"{out}/crawl"
    docs = crawl_mail(spark, base, crawl_dir)
    entries = materialize(T.inverted_index(docs, **kw), f"{out}/table")
    write_ordered_lines(T.postings_line(entries), entries, [F.col("word")], f"{out}/text")
    return entries


def inverted_index(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Crawl the mail, index it, and write one line per word ascending."""
    return _index_job(spark, base, out, "inverted-index")


def inverted_index_filtered(spark: SparkSession, base: str, stop_words=tuple(DEFAULT_STOP_WORDS),
                            out: str | None = None) -> DataFrame:
    """The inverted index without stop words and all-digit tokens."""
    return _index_job(spark, base, out, "inverted-index-filtered", stop_words=list(stop_words), drop_numbers=True)


def docs_containing(spark: SparkSession, base: str, word: str = "the") -> DataFrame:
    """Distinct mail documents holding a whole token, case-sensitive."""
    return T.docs_containing(_docs(spark, base), word)


def index_mail(spark: SparkSession, base: str, out: str | None = None) -> str:
    """Store the crawled mail's index for :func:`lookup_term` and :func:`rank_mail`; returns its folder."""
    out = out or new_work_dir(spark, "mail-index")
    index.write_index(_docs(spark, base), out)
    return out


def lookup_term(spark: SparkSession, base: str, key: str = "love", stored: str | None = None) -> DataFrame:
    """The inverted-index entry of one word (lower-cased first), from the index in ``stored`` or a new one."""
    return index.look_up(spark, stored or index_mail(spark, base), key)


def rank_mail(spark: SparkSession, base: str, query: str = "King's love, love lov'd", stored: str | None = None) -> DataFrame:
    """Mail documents that hold a word of ``query``, most relevant first; case, order and repeats don't matter.

    ``stored`` is the folder of an index; without one the mail is indexed first.
    """
    words = sorted(set(re.findall(INDEX_RUN, query.lower())))
    return index.search(spark, stored or index_mail(spark, base), words)


def pack_mail_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Gather the small mail files into few sequence files, path as key and contents as value, and read them back."""
    out = out or new_work_dir(spark, "mail-pack")
    write_pairs(read_table(spark, base, "mail_files"), "path", "contents", out)
    return read_pairs(spark, out, "path", "contents")


def spam_classifier(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Learn spam from ham on nine tenths of the labelled mail, store the model, and score the rest.

    A file's folder is its label. Files whose leading number ends in 0 are
    held out. The model is stored under ``out`` for later mail.
    """
    out = out or new_work_dir(spark, "spam-model")
    files = read_table(spark, base, "mail_files").select("path", "contents").withColumns({
        "kind": F.regexp_extract("path", r"(?:^|/)(ham|spam)/[^/]*\z", 1),
        "held_out": base_name("path").rlike(r"^[0-9]*0(?![0-9])")}).filter(F.col("kind") != "")
    model = NaiveBayes.train(files.filter(~F.col("held_out")), "contents", "kind", "spam", "ham", out)
    return (model.score(files.filter("held_out"), "path", "contents", ["kind"])
            .withColumn("predicted", F.when(F.col("log_odds") > 0, "spam").otherwise("ham")))


def mail_topics(spark: SparkSession, base: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Each crawled mail's share of ``k`` topics, with the topics' typical words; the model is stored under ``out``."""
    return find_topics(_docs(spark, base), out or new_work_dir(spark, "mail-topics"), k)


def top_words(spark: SparkSession, base: str, k: int = 100, min_length: int = 1) -> DataFrame:
    """The k most frequent mail tokens of at least a minimum length."""
    return T.top_words(_docs(spark, base), k, min_length)


def union_word_count(spark: SparkSession, base: str) -> DataFrame:
    """One word count over the ham and the spam folders read as two corpora."""
    files = read_table(spark, base, "mail_files")
    return T.union_word_count(mail_corpus(files, "ham"), mail_corpus(files, "spam"))


def head_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` crawled documents by doc_id, then text."""
    return top_k(_docs(spark, base), n, [F.col("doc_id"), F.col("text")]).select("rank", "doc_id", "text")


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """One ``value`` row per line of the given files or folders (LF-separated, a CR stays)."""
    return spark.read.text(paths, lineSep="\n").select("value")
