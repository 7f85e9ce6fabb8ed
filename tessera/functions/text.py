"""Tokenizers and text normalisation as Spark column expressions.

Two tokenizers exist because counting jobs and indexing jobs treat the
apostrophe differently:

* word tokens: runs of ASCII letters, digits and underscore (``o'er`` gives
  ``o`` and ``er``; ``été`` gives ``t``);
* index tokens: runs that may also hold apostrophes (``it's`` stays whole).

Both drop empty tokens. Extracting runs with ``regexp_extract_all`` equals
splitting at the complementary characters and discarding empty pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_RUN = r"[A-Za-z0-9_]+"
INDEX_RUN = r"[A-Za-z0-9_']+"

# Characters U+0000 to U+0020: what the loaders trim from both ends of a field.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str, lowercase: bool = True) -> Column:
    """Array of word tokens of ``text``."""
    source = F.lower(_col(text)) if lowercase else _col(text)
    return F.regexp_extract_all(source, F.lit(WORD_RUN), 0)


def index_tokens(text: Column | str, lowercase: bool = True) -> Column:
    """Array of index tokens of ``text`` (apostrophes kept inside tokens)."""
    source = F.lower(_col(text)) if lowercase else _col(text)
    return F.regexp_extract_all(source, F.lit(INDEX_RUN), 0)


WORD_SEPARATORS = r"[^A-Za-z0-9_]+"
INDEX_SEPARATOR = r"[^A-Za-z0-9_']"


def split_tokens(text: Column | str, kind: str = "word", lowercase: bool = True, keep_empty: bool = False) -> Column:
    """Array of tokens under either tokenizer, optionally keeping empty tokens.

    With ``keep_empty`` the split follows the classic line-splitting rules:
    word tokens split at separator runs, index tokens at every single
    separator character (so adjacent separators give empty tokens); an empty
    line gives one empty token, a line of separators only gives none, and
    trailing separators are dropped before splitting.
    """
    source = F.lower(_col(text)) if lowercase else _col(text)
    if not keep_empty:
        return index_tokens(source, False) if kind == "index" else word_tokens(source, False)
    sep = INDEX_SEPARATOR if kind == "index" else WORD_SEPARATORS
    one = INDEX_SEPARATOR if kind == "index" else WORD_SEPARATORS[:-1]
    stripped = F.regexp_replace(source, rf"(?<!{one}){one}++\z", "")  # tried once per run of separators
    return (F.when(source == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep, -1)))


def trim_control(text: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.btrim(_col(text), F.lit(CONTROL_AND_SPACE))


def flatten_line_breaks(text: Column | str) -> Column:
    """Replace each white-space run holding a CR or LF by one space."""
    return F.regexp_replace(_col(text), r"(?<!\s)[^\S\r\n]*+[\r\n]\s*+", " ")


def base_name(path: Column | str) -> Column:
    """The part of a path after its last slash."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def wildcard_phrase_regex(pattern: str) -> str:
    """Turn a phrase pattern into a Java regex.

    The pattern is lower-cased; ``%`` stands for a run of word characters or
    apostrophes, a white-space run for one or more white-space characters,
    and every other character for itself.
    """
    out = []
    pending_space = False
    for ch in pattern.lower():
        if ch.isspace():
            pending_space = True
            continue
        if pending_space:
            out.append(r"\s+")
            pending_space = False
        if ch == "%":
            out.append(INDEX_RUN)
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch)
    if pending_space:
        out.append(r"\s+")
    return "".join(out)
