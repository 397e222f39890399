"""Searching crash records: the default substring rule, the exact rule, and batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashrisk.operators import search
from crashrisk.operators.search import like_contains_pattern, substring_match_pairs
from crashrisk.sources.tables import persons_in


@pytest.mark.parametrize(
    "value,text,hit",
    [
        ("Clear", "Clear", True),
        ("Clear/Cloudy", "Clear", True),
        ("clear", "Clear", False),
        (None, "Clear", False),
        ("Dry", "D_y", True),
        ("Dry", "", True),
        ("a\\b", "a\\b", True),
        ("ab", "a\\b", False),
        ("50% off", "50%", True),
    ],
)
def test_like_rule(spark, value, text, hit):
    df = spark.createDataFrame([(value,)], "v string")
    got = df.select(F.coalesce(F.col("v").like(like_contains_pattern(text)), F.lit(False))).first()[0]
    assert got is hit


def test_age_matches_as_decimal_text(spark):
    df = spark.createDataFrame([(5,), (25,), (58,), (60,), (None,)], "DRIVER_AGE int")
    got = sorted(r[0] for r in df.filter(search.substring_match(F.col("DRIVER_AGE"), "5")).collect())
    assert got == [5, 25, 58]


def test_adding_a_criterion_never_adds_rows(spark, small_dir):
    persons = persons_in(spark, small_dir)
    a = {tuple(r) for r in search.search_crashes(persons, locality="HARBORVIEW").collect()}
    b = {tuple(r) for r in search.search_crashes(persons, locality="HARBORVIEW", weather="Clear").collect()}
    c = {tuple(r) for r in search.search_crashes(persons, locality="HARBORVIEW", weather="Clear", age=5).collect()}
    assert c <= b <= a and len(b) < len(a)


def test_substring_index_join_equals_checking_every_pair(spark):
    crits = ["HAR", "D_y", "", "%", "_", "a\\b", "Clear", "x%y", "ÉLOI", "Cl_ar/C%"]
    values = ["HARBORVIEW", "Dry", "Clear/Cloudy", "a\\b", "ab", "LAC-SAINT-ÉLOI", "xy", "x-y", "", "C"]
    c = spark.createDataFrame([(x,) for x in crits], "crit string")
    v = spark.createDataFrame([(x,) for x in values], "value string")
    got = {tuple(r) for r in substring_match_pairs(c, v).collect()}
    expected = {
        tuple(r)
        for r in c.crossJoin(v).filter(F.like(F.col("value"), search.like_contains_pattern_col(F.col("crit")))).collect()
    }
    assert got == expected and ("D_y", "Dry") in got and ("", "") in got


def test_preview_is_the_same_whatever_the_input_layout(spark, small_dir):
    persons = persons_in(spark, small_dir)
    a = search.preview_matches(search.search_crashes(persons, locality="HARBORVIEW", weather="Clear")).collect()
    shuffled = persons.repartition(7, "PERS_NUMB").sortWithinPartitions(F.col("CRASH_NUMB").desc())
    b = search.preview_matches(search.search_crashes(shuffled, locality="HARBORVIEW", weather="Clear")).collect()
    assert a == b and [r["rank"] for r in a] == list(range(1, len(a) + 1)) and len(a) == 20
