"""Keyword statistics of subtitle text.

Lines are cleaned and split into tokens with built-in expressions; tokens are
counted with map-side partial aggregation before any shuffle; stop words are
removed from the *counted* table (one row per distinct word) with a
anti-join, so the join touches each word once rather
than each occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.text import has_non_space, is_blank, raw_word_pieces
from learnlytics.operators.ranking import top_n

# Known misspellings in subtitles and their corrections (one identity entry).
DEFAULT_CORRECTIONS = {"jav": "java", "hybernate": "hibernate", "tedius": "tedious", "java": "java"}


def cleaned_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per cleaned word occurrence, in a column ``word``.

    Lines are reduced to ASCII letters and white space and lower-cased, then
    split on the space character; empty and white-space-only tokens are
    dropped. A line that is blank after cleaning yields no token, so blank
    lines drop out without a separate pass over the text.
    """
    pieces = lines.select(F.explode(raw_word_pieces(F.col(text_col))).alias("word"))
    return pieces.where(has_non_space(F.col("word")))


def word_counts(lines: DataFrame, stop_words: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of every cleaned word that is not a stop word: word, occurrences.

    Stop words match exactly (case and spaces included).
    """
    counts = cleaned_words(lines, text_col).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    stops = stop_words.select(F.col("word")).where(F.col("word").isNotNull()).distinct()
    return counts.join(stops, "word", "left_anti")


def top_keywords(
    lines: DataFrame, stop_words: DataFrame, n: int = 10, text_col: str = "value"
) -> DataFrame:
    """The ``n`` most frequent non-stop words: rank, word, occurrences (ties by word)."""
    counts = word_counts(lines, stop_words, text_col)
    ranked = top_n(counts, [F.col("occurrences").desc(), F.col("word").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "word", "occurrences")


def corrected_word_counts(
    lines: DataFrame, corrections: dict[str, str] | None = None, text_col: str = "value"
) -> DataFrame:
    """Word counts after replacing known misspellings, once; no stop words removed.

    The correction table is a small parameter, applied as a map literal; each
    token is looked up once and the result is not corrected again.
    """
    table = DEFAULT_CORRECTIONS if corrections is None else corrections
    lookup = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    tokens = cleaned_words(lines, text_col).select(F.col("word").alias("token"))
    fixed = F.coalesce(F.element_at(lookup, F.col("token")), F.col("token"))
    return tokens.groupBy(fixed.alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))


def token_totals(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Totals of raw space-split tokens: lines, blank_lines, tokens, long_tokens, colon_tokens.

    Nothing is cleaned: punctuation, digits, tabs and case stay; only empty
    tokens are dropped. Lengths are in code points.
    """
    pieces = lines.select(
        is_blank(F.col(text_col)).alias("blank"),
        F.posexplode_outer(F.split(F.col(text_col), " ")).alias("pos", "tok"),
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    token = F.col("tok") != ""
    return pieces.agg(
        F.count_if(first).cast("bigint").alias("lines"),
        F.count_if(first & F.col("blank")).cast("bigint").alias("blank_lines"),
        F.count_if(token).cast("bigint").alias("tokens"),
        F.count_if(token & (F.length("tok") > 1)).cast("bigint").alias("long_tokens"),
        F.count_if(token & F.col("tok").contains(":")).cast("bigint").alias("colon_tokens"),
    )


# Reference SQL (DuckDB dialect). DuckDB's regular expressions know no \s
# shorthand identical to Java's, so white space is spelled out.

_CLEAN = "lower(regexp_replace(value, '[^a-zA-Z \\t\\n\\x0B\\f\\r]', '', 'g'))"

SUBTITLE_WORD_COUNTS_SQL = f"""
WITH toks AS (
  SELECT unnest(string_split({_CLEAN}, ' ')) AS word FROM subtitle_lines)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM toks
WHERE regexp_matches(word, '[^ \\t\\n\\x0B\\f\\r]')
  AND word NOT IN (SELECT word FROM boring_words WHERE word IS NOT NULL)
GROUP BY word
"""

TOP_KEYWORDS_SQL = f"""
WITH counts AS ({SUBTITLE_WORD_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank,
       word, occurrences
FROM counts ORDER BY occurrences DESC, word LIMIT 10
"""

SUBTITLE_CORRECTED_WORD_COUNTS_SQL = f"""
WITH toks AS (
  SELECT unnest(string_split({_CLEAN}, ' ')) AS token FROM subtitle_lines),
fixed AS (
  SELECT CASE token WHEN 'jav' THEN 'java' WHEN 'hybernate' THEN 'hibernate'
                    WHEN 'tedius' THEN 'tedious' ELSE token END AS word
  FROM toks WHERE regexp_matches(token, '[^ \\t\\n\\x0B\\f\\r]'))
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM fixed GROUP BY word
"""

SUBTITLE_TOKEN_TOTALS_SQL = """
WITH lines AS (
  SELECT value, list_filter(string_split(value, ' '), lambda t: t <> '') AS toks FROM subtitle_lines)
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE NOT regexp_matches(value, '[^\\x00-\\x20]')) AS BIGINT) AS blank_lines,
       CAST(coalesce(sum(len(toks)), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(len(list_filter(toks, lambda t: length(t) > 1))), 0) AS BIGINT) AS long_tokens,
       CAST(coalesce(sum(len(list_filter(toks, lambda t: contains(t, ':')))), 0) AS BIGINT) AS colon_tokens
FROM lines
"""
