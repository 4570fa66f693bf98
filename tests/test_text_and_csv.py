"""Column expressions against plain-Python references: cleaning, keywords, white-space
trimming, CSV field splitting and rating parsing."""

from __future__ import annotations

import csv
import random
import re

from pyspark.sql import functions as F

from newsmill.functions.csv import csv_fields, rating_of
from newsmill.functions.text import clean_text, keywords, strip_ws

# Made-up headline fragments covering links, accents, apostrophes, newlines and no-break spaces.
CLEAN_CASES = [
    (None, ""),
    ("Read https://a.b/c now", "Read  now"),
    ("It isn't a start-up", "It isnt a startup"),
    ("Café up 5%!", "Caf up 5!"),
    ("one\ntwo", "onetwo"),
    ("httpd and http rock", "and http rock"),
    ("HTTP://A.B", "HTTPA.B"),
    ("a http://x good", "a good"),
    ("*** ---", ""),
    ("  padded  ", "padded"),
    ("emoji 🚀 gone", "emoji  gone"),
    ("ends with http", "ends with http"),
]


def py_clean(s):
    if not s:
        return ""
    s = re.sub(r"http\S+", "", s)
    s = re.sub(r"[^A-Za-z0-9 .,!?]+", "", s)
    return s.strip()


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CLEAN_CASES)], "i int, s string")
    got = dict(df.select("i", clean_text("s").alias("c")).collect())
    for i, (s, expected) in enumerate(CLEAN_CASES):
        assert got[i] == expected, s
        assert py_clean(s) == expected


def test_keywords_and_strip(spark):
    texts = ["DON'T stop2go ÉCOLE abc", "the The tHe", "a bb ccc dddd", None, "　 padded "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["k"], r["s"]) for r in df.select("i", keywords("t").alias("k"), strip_ws("t").alias("s")).collect()}
    for i, t in enumerate(texts):
        if t is None:
            assert got[i] == (None, None)
            continue
        assert got[i][0] == re.findall(r"[a-z]{3,}", t.lower())
        assert got[i][1] == t.strip()


def _random_line(rng: random.Random) -> str:
    atoms = ['"', '""', ",", " ", "a", "Bc", "x y", " ", "é", "'", "1", "-1", '"q,"', "\t"]
    return "".join(rng.choice(atoms) for _ in range(rng.randint(0, 14)))


def test_csv_fields_match_python_csv(spark):
    rng = random.Random(7)
    lines = [_random_line(rng) for _ in range(3000)]
    lines += ['v1," Alpha, Two ",x,y,don\'t stop2go,-1', 'v1,Alpha,x,"first half', 'a"b,"c""d"e,f', '"', '""', ","]
    lines = [ln for ln in lines if ln != ""]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    got = dict(df.select("i", csv_fields("line").alias("f")).collect())
    for i, ln in enumerate(lines):
        expected = next(csv.reader([ln]))
        assert got[i] == expected, repr(ln)


def test_rating_rules(spark):
    cases = {"1": 1, "-1": -1, "0": 0, "01": 1, "-0": 0, " 1": 1, "-1 ": -1, "+1": None, "1.0": None,
             "--1": None, "2": None, "": None, "n/a": None, "NaN": None, "positive": None, "0001": 1}
    df = spark.createDataFrame(list(cases.items()), "raw string, expected int")
    for r in df.select("raw", "expected", rating_of("raw").alias("got")).collect():
        assert r["got"] == r["expected"], r["raw"]
