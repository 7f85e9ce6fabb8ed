"""Independent DuckDB statements of the results of the verse jobs, over the raw line tables as views."""

_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

# Verses: split at the first three pipes, plain integer chapter and verse, book and text trimmed.
VERSES_CTE = f"""
parts AS (
  SELECT file_name, line_no,
         regexp_extract(line, '(?s)^([^|]*)\\|([^|]*)\\|([^|]*)\\|(.*)$', ['b', 'c', 'v', 't']) AS p
  FROM verse_lines WHERE regexp_full_match(line, '(?s)[^|]*\\|[^|]*\\|[^|]*\\|.*')
), verses AS (
  SELECT file_name, line_no, {_TRIM.format(x='p.b')} AS book,
         CASE WHEN regexp_full_match(p.c, '[0-9]+') THEN try_cast(p.c AS INTEGER) END AS chapter,
         CASE WHEN regexp_full_match(p.v, '[0-9]+') THEN try_cast(p.v AS INTEGER) END AS verse,
         {_TRIM.format(x='p.t')} AS text
  FROM parts
), good AS (SELECT * FROM verses WHERE chapter IS NOT NULL AND verse IS NOT NULL)"""

LOAD_VERSES = f"WITH {VERSES_CTE} SELECT * FROM good"

VERSES_PER_BOOK = f"WITH {VERSES_CTE} SELECT book, count(*) AS n FROM good WHERE book <> '' GROUP BY book"

SEARCH_TEXT_LOVE = f"WITH {VERSES_CTE} SELECT book, chapter, verse, text FROM good WHERE contains(text, 'love')"

GROUP_TEXT_LENGTH = f"""WITH {VERSES_CTE}, c AS (SELECT book, sum(length(text))::BIGINT AS chars FROM good GROUP BY book)
SELECT row_number() OVER (ORDER BY chars DESC, book) AS rank, book, chars FROM c"""

_BOOK_WORDS = """
book_words AS (
  SELECT book, word, count(*) AS count
  FROM (SELECT book, unnest(regexp_extract_all(lower(text), '[A-Za-z0-9_]+')) AS word FROM good)
  GROUP BY book, word
), chars AS (SELECT book, sum(length(text)) AS chars FROM good GROUP BY book)"""

INVERSE_TERM_DENSITY = f"""WITH {VERSES_CTE}, {_BOOK_WORDS}
SELECT w.book, w.word, (c.chars / w.count)::DOUBLE AS density FROM book_words w JOIN chars c USING (book)"""

TERM_SCORES = f"""WITH {VERSES_CTE}, {_BOOK_WORDS}, s AS (
  SELECT w.book, w.word,
         (c.chars::DOUBLE / w.count * sum(w.count) OVER (PARTITION BY w.word)
          / (SELECT sum(count) FROM book_words))::DOUBLE AS score
  FROM book_words w JOIN chars c USING (book))
SELECT book, word, score, row_number() OVER (PARTITION BY book ORDER BY score, word) AS rank FROM s"""

GROUP_TOKENS = f"""WITH {VERSES_CTE}, toks AS (
  SELECT book, chapter, verse, file_name, line_no, regexp_extract_all(lower(text), '[A-Za-z0-9_]+') AS t FROM good
), located AS (
  SELECT book, t, coalesce(sum(len(t)) OVER (PARTITION BY book ORDER BY chapter, verse, file_name, line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM toks WHERE len(t) > 0)
SELECT book, (start + i)::BIGINT AS pos, t[i] AS word
FROM located, LATERAL (SELECT unnest(generate_series(1, len(t))) AS i)"""

ABBREVS_CTE = f"""
abbrev_parts AS (
  SELECT line_no, string_split_regex({_TRIM.format(x='line')}, '[ \\t]+') AS p,
         regexp_extract({_TRIM.format(x='line')}, '^[^ \\t]*[ \\t]+(.*)$', 1) AS rest
  FROM book_abbrevs
), abbrevs AS (
  SELECT {_TRIM.format(x='p[1]')} AS book, {_TRIM.format(x='rest')} AS bookName, line_no AS bookRank
  FROM abbrev_parts WHERE len(p) >= 2
)"""

LOAD_ABBREVS = f"WITH {ABBREVS_CTE} SELECT * FROM abbrevs"

VERSES_WITH_TITLES_ORDERED = f"""WITH {VERSES_CTE}, {ABBREVS_CTE}
SELECT row_number() OVER (ORDER BY a.bookRank NULLS FIRST, v.chapter, v.verse, v.file_name, v.line_no) AS rank,
       a.bookName, v.chapter, v.verse, v.text
FROM good v JOIN abbrevs a ON v.book = a.book"""

SPLIT_KEY_TEXT = """
WITH p AS (SELECT file_name, line_no, string_split(line, '|') AS f FROM verse_lines),
q AS (SELECT file_name, line_no, f, list_filter(list_transform(generate_series(1, len(f)), lambda i: CASE WHEN f[i] <> '' THEN i END), lambda i: i IS NOT NULL) AS nz FROM p)
SELECT file_name, line_no, f[1] AS key, CASE WHEN len(nz) = 0 THEN f[1] ELSE f[nz[len(nz)]] END AS text FROM q"""

VERSES_PARQUET_LOVE = f"WITH {VERSES_CTE} SELECT * FROM good WHERE contains(text, 'love')"
