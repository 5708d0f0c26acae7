"""Label cleaning, title case and list splitting on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from scrubline.functions.text import clean_label, similarity_key, strip_whitespace, title_case

LABELS = [
    ("\t new   ORLEANS\n", "New Orleans"),
    ("o'fallon", "O'Fallon"),
    ("wilkes-barre", "Wilkes-Barre"),
    ("st.louis", "StLouis"),
    ("tampa , fl", "Tampa  Fl"),
    ("reno .", "Reno "),
    (".", ""),
    (" Saint Paul　", "Saint Paul"),
    ("\x1cmesa\x1f", "Mesa"),
    ("3rd street", "3Rd Street"),
    ("ÉCOLE élan", "École Élan"),
    ("", ""),
    (None, None),
]


def _one(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_label_cases(spark):
    got = _one(spark, clean_label, [v for v, _ in LABELS])
    assert got == [want for _, want in LABELS]


def test_title_case_matches_letter_runs(spark):
    values = ["mcdonald's", "a-b c", "ß", "x1y"]
    assert _one(spark, title_case, values) == ["Mcdonald'S", "A-B C", "SS", "X1Y"]


def test_strip_only_edges(spark):
    assert _one(spark, strip_whitespace, ["\n a  b \t"]) == ["a  b"]


def test_similarity_key(spark):
    assert _one(spark, similarity_key, ["  Saint-Paul é!  ", "ÅB", "Łódź"]) == ["saint paul", "b", "łdź"]
