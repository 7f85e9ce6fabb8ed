"""Independent DuckDB statements of the results of the text jobs, over the raw tables as views.

Each constant states a job's result independently of the Spark code; the
tests run both and compare.
"""

# Word tokens of the play lines, lower-cased; one row per occurrence.
_PLAY_WORDS = """
play_words AS (
  SELECT unnest(regexp_extract_all(lower(line), '[A-Za-z0-9_]+')) AS word FROM play_lines
), counts AS (
  SELECT word, count(*) AS n FROM play_words GROUP BY word
)"""

WORD_COUNT = f"WITH {_PLAY_WORDS} SELECT word, n FROM counts"

CORPUS_SIZE = f"WITH {_PLAY_WORDS} SELECT coalesce(sum(n), 0)::BIGINT AS tokens, count(*) AS vocabulary FROM counts"

FREQUENCY_SPECTRUM = f"WITH {_PLAY_WORDS} SELECT n, count(*) AS n_words FROM counts GROUP BY n"

RELATIVE_FREQUENCY = f"""WITH {_PLAY_WORDS}
SELECT word, n::DOUBLE / (SELECT sum(n) FROM counts) AS freq FROM counts"""

SORT_BY_WORD = f"""WITH {_PLAY_WORDS}
SELECT row_number() OVER (ORDER BY word DESC) AS rank, word, n FROM counts"""

SORT_BY_COUNT = f"""WITH {_PLAY_WORDS}
SELECT row_number() OVER (ORDER BY n, word) AS rank, word, n FROM counts"""

SORT_BY_LENGTH = f"""WITH {_PLAY_WORDS}
SELECT row_number() OVER (ORDER BY length(word) DESC, word) AS rank, length(word)::INTEGER AS length, word, n
FROM counts"""

FIRST_LETTER_COUNTS = """
SELECT substr(word, 1, 1) AS letter, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM play_lines)
GROUP BY letter"""

WORDS_BY_COUNT = """
WITH c AS (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM play_lines) GROUP BY word)
SELECT n, list(word ORDER BY word) AS words FROM c GROUP BY n"""

SEARCH_TERMS = """
SELECT file_name, line_no, lower(line) AS line FROM play_lines
WHERE contains(lower(line), 'love') AND (contains(lower(line), 'thou') OR contains(lower(line), 'thy'))"""

TOP_PHRASES = """
WITH m AS (
  SELECT unnest(regexp_extract_all(lower(line),
         '[A-Za-z0-9_'']+\\s+love\\s+[A-Za-z0-9_'']+\\s+[A-Za-z0-9_'']+')) AS ngram FROM play_lines),
c AS (SELECT ngram, count(*) AS n FROM m GROUP BY ngram)
SELECT CAST(row_number() OVER (ORDER BY n DESC, ngram) AS INTEGER) AS rank, ngram, n FROM c
ORDER BY n DESC, ngram LIMIT 100"""

# Corpus positions of the word tokens: play lines by file and line, tokens left to right.
_POSITIONS = """
lines AS (
  SELECT file_name, line_no, regexp_extract_all(lower(line), '[A-Za-z0-9_]+') AS toks FROM play_lines
), located AS (
  SELECT toks, coalesce(sum(len(toks)) OVER (ORDER BY file_name, line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM lines WHERE len(toks) > 0
), positions AS (
  SELECT start + i AS pos, toks[i] AS word
  FROM located, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i)
), bigrams AS (
  SELECT pos, word || ' ' || lead(word) OVER (ORDER BY pos) AS ngram FROM positions
)"""

SLIDING_BIGRAMS = f"WITH {_POSITIONS} SELECT pos::BIGINT AS pos, ngram FROM bigrams WHERE ngram IS NOT NULL"

BIGRAM_COUNTS = f"""WITH {_POSITIONS}, c AS (
  SELECT ngram, count(*) AS n_seen FROM bigrams WHERE ngram IS NOT NULL GROUP BY ngram)
SELECT row_number() OVER (ORDER BY n_seen DESC, ngram) AS rank, ngram, n_seen FROM c"""

# Crawled mail documents: base name and flattened, trimmed text.
_DOCS = """
docs AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS doc_id,
         regexp_replace(regexp_replace(contents, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                        '\\s*[\\r\\n]\\s*', ' ', 'g') AS text
  FROM mail_files
), tdc AS (
  SELECT word, doc_id, count(*) AS n
  FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[A-Za-z0-9_'']+')) AS word FROM docs)
  GROUP BY word, doc_id
)"""

CRAWL_MAIL = f"WITH {_DOCS} SELECT doc_id, text FROM docs WHERE text <> ''"

TERM_DOC_COUNTS = f"WITH {_DOCS} SELECT word, doc_id, n FROM tdc"

INVERTED_INDEX = f"""WITH {_DOCS}
SELECT word, count(*) AS n_docs, sum(n)::BIGINT AS total,
       list({{'doc_id': doc_id, 'n': n}} ORDER BY n DESC, doc_id) AS postings
FROM tdc GROUP BY word"""

INVERTED_INDEX_FILTERED = f"""WITH {_DOCS}
SELECT word, count(*) AS n_docs, sum(n)::BIGINT AS total,
       list({{'doc_id': doc_id, 'n': n}} ORDER BY n DESC, doc_id) AS postings
FROM tdc
WHERE word NOT IN ('the', 'and', 'of', 'to', 'in', 'that', 'is', 'it', 'you', 'my')
  AND NOT regexp_full_match(word, '[0-9]+')
GROUP BY word"""

LOOKUP_LOVE = f"""WITH {_DOCS}
SELECT word, count(*) AS n_docs, sum(n)::BIGINT AS total,
       list({{'doc_id': doc_id, 'n': n}} ORDER BY n DESC, doc_id) AS postings
FROM tdc WHERE word = 'love' GROUP BY word"""

DOCS_CONTAINING_THE = f"""WITH {_DOCS}
SELECT DISTINCT doc_id, 'the' AS word FROM docs
WHERE list_contains(regexp_extract_all(text, '[A-Za-z0-9_'']+'), 'the')"""

TOP_WORDS = """
WITH t AS (
  SELECT unnest(regexp_extract_all(regexp_replace(contents, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                   '[A-Za-z0-9_'']+')) AS word FROM mail_files),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c
ORDER BY n DESC, word LIMIT 100"""

UNION_WORD_COUNT = """
WITH lines AS (
  SELECT unnest(string_split_regex(contents, '\\r?\\n')) AS value FROM mail_files
  WHERE regexp_matches(path, '(^|/)(ham|spam)/[^/]*$'))
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM lines) GROUP BY word"""

# Tokens of every play line with empty ones kept, except those at the end of a line that isn't empty.
TOKENIZE = """
WITH t AS (SELECT DISTINCT file_name, line_no, line, regexp_replace(lower(line), '[^a-z0-9_]+$', '') AS kept, copies
           FROM (SELECT *, count(*) OVER (PARTITION BY file_name, line_no) AS copies FROM play_lines)),
s AS (SELECT *, CASE WHEN line <> '' AND kept = '' THEN [] ELSE string_split_regex(kept, '[^a-z0-9_]+') END AS words FROM t)
SELECT file_name, line_no, i::INTEGER AS pos, words[i] AS word
FROM s, LATERAL (SELECT unnest(range(1, len(words) + 1)) AS i), LATERAL (SELECT unnest(range(copies)))"""

# Mail by relevance to the words king's, love and lov'd.
RANK_MAIL = f"""WITH {_DOCS},
lengths AS (SELECT doc_id, sum(n) AS len FROM tdc GROUP BY doc_id),
stats AS (SELECT count(*) AS docs, avg(len) AS mean FROM lengths),
hits AS (SELECT *, count(*) OVER (PARTITION BY word) AS d FROM tdc WHERE word IN ('king''s', 'love', 'lov''d'))
SELECT doc_id, count(*)::INTEGER AS matched,
       sum(ln(1 + (docs - d + 0.5) / (d + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len / mean))) AS score
FROM hits JOIN lengths USING (doc_id), stats GROUP BY doc_id ORDER BY score DESC, doc_id"""

# Held-out mail under a naive Bayes model of the rest.
SPAM_CLASSIFIER = """
WITH f AS (SELECT path, regexp_extract(path, '(?:^|/)(ham|spam)/[^/]*$', 1) AS kind,
                  regexp_extract(path, '[^/]*$') AS name, contents
           FROM mail_files),
g AS (SELECT path, kind, contents, coalesce(regexp_extract(name, '^[0-9]+') LIKE '%0', false) AS held FROM f WHERE kind <> ''),
w AS (SELECT path, kind, held, unnest(regexp_extract_all(lower(contents), '[A-Za-z0-9_]+')) AS word FROM g),
c AS (SELECT word, count(*) FILTER (kind = 'spam') AS s, count(*) FILTER (kind = 'ham') AS h FROM w WHERE NOT held GROUP BY word),
t AS (SELECT sum(s) AS ts, sum(h) AS th, count(*) AS v FROM c),
p AS (SELECT ln((count(*) FILTER (kind = 'spam') + 1) / (count(*) FILTER (kind = 'ham') + 1)) AS prior FROM g WHERE NOT held),
e AS (SELECT path, sum(ln((s + 1) / (ts + v)) - ln((h + 1) / (th + v))) AS x FROM w JOIN c USING (word), t WHERE held GROUP BY path)
SELECT path, kind, prior + coalesce(x, 0) AS log_odds, CASE WHEN prior + coalesce(x, 0) > 0 THEN 'spam' ELSE 'ham' END AS predicted
FROM g LEFT JOIN e USING (path), p WHERE held"""

HEAD_ROWS = f"""WITH {_DOCS}
SELECT CAST(row_number() OVER (ORDER BY doc_id, text) AS INTEGER) AS rank, doc_id, text
FROM docs WHERE text <> '' ORDER BY doc_id, text LIMIT 10"""

MAIL_FILES = "SELECT path, contents FROM mail_files"

# Speeches and words per play and speaker; a line belongs to the last name at or before it.
SPEAKER_WORDS = r"""
WITH t AS (SELECT file_name, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM play_lines),
s AS (SELECT *, CASE WHEN regexp_full_match(line, '[A-Z]+( [A-Z]+)*\.') THEN line[:-2] END AS named
      FROM t WHERE NOT starts_with(line, '[') AND NOT starts_with(line, 'ACT ')),
k AS (SELECT *, last_value(named IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no, named NULLS FIRST
                                                    ROWS UNBOUNDED PRECEDING) AS speaker FROM s)
SELECT file_name, speaker, count(named) AS speeches,
       coalesce(sum(len(regexp_extract_all(lower(line), '[A-Za-z0-9_]+'))) FILTER (named IS NULL), 0)::BIGINT AS words
FROM k WHERE speaker IS NOT NULL GROUP BY file_name, speaker"""
