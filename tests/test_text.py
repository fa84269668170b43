"""Stemming, lexemes and LIKE patterns."""

from __future__ import annotations

import pytest
from factweave.functions.stemmer import stem
from factweave.functions.text import STOP_WORDS, lexemes_of

STEMS = {
    "running": "run", "runs": "run", "builds": "build", "building": "build",
    "compilers": "compil", "database": "databas", "widgets": "widget", "skies": "sky",
    "dying": "die", "generously": "generous", "ran": "ran", "news": "news",
    "hiking": "hike", "hiked": "hike", "mountains": "mountain", "studies": "studi",
    "libraries": "librari", "allergies": "allergi", "coffees": "coffe",
    "happily": "happili", "relational": "relat", "consistency": "consist",
    "knackeries": "knackeri", "exceedingly": "exceed", "innings": "inning",
}


@pytest.mark.parametrize("word,want", sorted(STEMS.items()))
def test_stem(word, want):
    assert stem(word) == want


def test_stop_list_has_127_words_in_order():
    assert len(STOP_WORDS) == 127 and STOP_WORDS[0] == "i" and STOP_WORDS[-1] == "now"


def test_lexemes():
    assert lexemes_of("hiked the mountains") == ["hike", "mountain"]
    assert lexemes_of("of the") == []
    assert lexemes_of("project_tidewater 42nd runs") == ["project", "tidewat", "42nd", "run"]
    assert lexemes_of(None) == []


def test_lexemes_column_matches_driver_side(spark):
    from factweave.functions.text import lexemes_col
    from pyspark.sql import functions as F
    texts = ["Hiking the MOUNTAINS, twice!", "", "ξσρηνζ στρδυ café Café", "a_b-c 3d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [sorted(r.l) for r in df.select(lexemes_col(F.col("t")).alias("l")).collect()]
    assert got == [sorted(lexemes_of(t)) for t in texts]
