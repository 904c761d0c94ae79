"""Subtitle keyword jobs: cleaning rules, small cases and SQL oracles."""

from __future__ import annotations

import pytest

from learnlytics import catalog
from learnlytics.plans import keywords
from tests.oracle import assert_same_rows

ORACLES = [
    ("top_keywords", keywords.TOP_KEYWORDS_SQL),
    ("subtitle_word_counts", keywords.SUBTITLE_WORD_COUNTS_SQL),
    ("subtitle_token_totals", keywords.SUBTITLE_TOKEN_TOTALS_SQL),
    ("subtitle_corrected_word_counts", keywords.SUBTITLE_CORRECTED_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_oracles(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(catalog, name)(spark, data_dir), sql, data_dir)


def test_cleaning_rules(spark):
    lines = spark.createDataFrame(
        [("Don't use spring-boot, café!",), ("\t  ",), ("JAVA\tjava  java 42",), ("The the",)],
        "value string",
    )
    stops = spark.createDataFrame([("the",), ("The",), ("java ",)], "word string")
    got = {r.word: r.occurrences for r in keywords.word_counts(lines, stops).collect()}
    assert got == {"dont": 1, "use": 1, "springboot": 1, "caf": 1, "java\tjava": 1, "java": 1}


def test_top_keywords_ties_and_rank(spark):
    lines = spark.createDataFrame([("b a c b a d",)], "value string")
    stops = spark.createDataFrame([("d",)], "word string")
    got = [(r.rank, r.word, r.occurrences) for r in keywords.top_keywords(lines, stops, n=2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_corrections_applied_once(spark):
    lines = spark.createDataFrame([("jav hybernate tedius java Jav",)], "value string")
    got = {r.word: r.occurrences for r in keywords.corrected_word_counts(lines).collect()}
    assert got == {"java": 3, "hibernate": 1, "tedious": 1}
    chain = keywords.corrected_word_counts(lines, {"jav": "java", "java": "coffee"}).collect()
    assert {r.word: r.occurrences for r in chain} == {"java": 2, "coffee": 1, "hybernate": 1, "tedius": 1}


def test_token_totals_small(spark):
    lines = spark.createDataFrame(
        [("INFO: shard 7 moved twice",), ("DEBUG: shard 7 idle again",), ("  ",), ("",)],
        "value string",
    )
    (r,) = keywords.token_totals(lines).collect()
    assert (r.lines, r.blank_lines, r.tokens, r.long_tokens, r.colon_tokens) == (4, 2, 10, 8, 2)


def test_token_totals_message_lines(spark):
    # Log messages made up for the test.
    lines = spark.createDataFrame(
        [("INFO: cache warmed in 9 s",), ("DEBUG: 3 workers joined",), ("INFO: queue drained",)], "value string"
    )
    (r,) = keywords.token_totals(lines).collect()
    assert (r.tokens, r.long_tokens, r.colon_tokens) == (13, 10, 3)


def test_word_counts_match_a_plain_python_count(spark):
    import random
    import re
    from collections import Counter

    rng = random.Random(3)
    alphabet = list("abcXYZ ") * 4 + ["  ", "\t", "\r", "\x0b", "\x0c", "\x1c", "é", "ß", "'", "-", "7", ".", "\n"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    stops = ["abc", "Abc", "a ", "x"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    stop_df = spark.createDataFrame([(w,) for w in stops], "word string")
    got = {r.word: r.occurrences for r in keywords.word_counts(df, stop_df).collect()}

    white = " \t\n\x0b\x0c\r"
    expected = Counter()
    for line in lines:
        cleaned = re.sub(r"[^a-zA-Z \t\n\x0b\x0c\r]", "", line).lower()
        for token in cleaned.split(" "):
            if token and any(c not in white for c in token) and token not in stops:
                expected[token] += 1
    assert got == dict(expected)
