"""Cleaning of text values."""

from __future__ import annotations

from ordermart.functions.text import WHITESPACE, clean


def test_only_outer_white_space_goes(spark):
    inner = ["a", "!", "~", "\x7f", "é", "Ł b", "a　b", ""]
    values = inner + [f"{w}{v}{x}" for v in inner for w in WHITESPACE for x in ("", " ", w)] + [f"{v}{w}" for v in inner for w in WHITESPACE]
    found = spark.createDataFrame([(v,) for v in [*values, None]], "v string").select("v", clean("v").alias("c")).collect()
    assert {r.v: r.c for r in found} == {v: v.strip(WHITESPACE) or None for v in values} | {None: None}
