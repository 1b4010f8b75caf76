"""License detection by ordered signature rules.

Rules are regular expressions with a keyword; an expression runs only on texts that
contain its keyword. Detections inside another one of the same or a higher priority are
dropped, so "Licensed under the Apache License, Version 2.0" counts once. A plain search
for word phrases runs beside the rules, and its labels always stay.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.license_rules import GAPS, Rule, rules

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: How sure a detection of each priority is.
TRUST = (0.7, 0.9, 1.0)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPAN = "struct<start:int,back:int,urgency:int,label:string,end:int>"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.transform(F.array(value), body)[0]


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """Where phrases start in a list of words: (place, label), in text order."""
    def label(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, name in phrases.items():
            first, *rest = phrase.split(" ")
            same = word == first
            for k, part in enumerate(rest, 1):
                same &= F.get(words, i + k) == part
            found = F.when(same, name).otherwise(found)
        return F.struct(i.alias("place"), found.alias("label"))

    return F.filter(F.transform(words, label), lambda x: x["label"].isNotNull())


def _matches(text: Column, rule: Column) -> Column:
    """All matches of one rule, from the lengths of the matches and of what lies between."""
    def spans(found: Column) -> Column:
        gaps = F.split(text, rule["pattern"])
        steps = F.transform(found, lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("n")))

        def step(acc: Column, s: Column) -> Column:
            start, end = acc["at"] + s["gap"], acc["at"] + s["gap"] + s["n"]
            span = F.struct(start.alias("start"), (-end).alias("back"), (-rule["priority"]).alias("urgency"),
                            rule["label"].alias("label"), end.alias("end"))
            return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).cast(f"array<{_SPAN}>").alias("out"))

        return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out")),
                           step, lambda acc: acc["out"])

    return _let(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), spans)


def _outermost(spans: Column) -> Column:
    """Spans that lie in no other span of the same or a higher priority.

    In order of start, longest first, a span lies in an earlier one if that one ends
    later; the latest end so far is kept for every priority.
    """
    start = F.struct(F.lit(0).alias("e1"), F.lit(0).alias("e2"), F.lit(0).alias("e3"),
                     F.array().cast(f"array<{_SPAN}>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        level = -s["urgency"]
        reach = F.greatest(acc["e3"], F.when(level <= 2, acc["e2"]).otherwise(0), F.when(level == 1, acc["e1"]).otherwise(0))
        ends = [F.when(level == k, F.greatest(acc[f"e{k}"], s["end"])).otherwise(acc[f"e{k}"]).alias(f"e{k}")
                for k in (1, 2, 3)]
        return F.struct(*ends, F.when(reach >= s["end"], acc["out"]).otherwise(
            F.concat(acc["out"], F.array(s))).cast(f"array<{_SPAN}>").alias("out"))

    return F.aggregate(F.array_sort(spans), start, step, lambda acc: acc["out"])


def _plain(keyword: str) -> str:
    """A keyword with its gaps as one space each."""
    return re.sub(" +", " ", keyword.translate(str.maketrans(GAPS, " " * len(GAPS))))


def _stem(keyword: str) -> str:
    """The word of a keyword to look for in texts whose gaps are still as they came."""
    words = _plain(keyword).split()
    return next((w for w in words if "licen" in w), max(words, key=len, default=""))


def _gate(text: Column, words: Sequence[str], found: Sequence[Rule]) -> Column:
    """Whether a text may have detections: true for every text that has one.

    It spares most texts the search for each keyword. Rules that need the word
    "license" share it instead of their own keywords.
    """
    stems = {*words, *("licen" if re.search(r"licen\[sc\]e(?!\)\?)", r.pattern) else _stem(r.keyword) for r in found)}
    needed = sorted(s for s in stems if not any(o != s and o in s for o in stems))
    return _let(F.lower(text), lambda low: reduce(or_, (F.contains(low, F.lit(s)) for s in needed), F.lit(False)))


def find_licenses(docs: DataFrame, text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
                  rule_set: Sequence[Rule] | None = None) -> DataFrame:
    """``docs`` without the text, with what licenses it names.

    New columns: n_words (runs of a-z, A-Z, 0-9 and characters above U+007F), n_base
    (places of phrases), first_word and last_word (the first and last of them, in words
    from 0, or null), base_labels and labels (distinct, sorted, joined by commas, empty
    if none), score (how sure the surest detection is, 0 if none) and detections
    (start, end, label and priority of every match that stays). Null texts count as
    empty. Expressions see the text in lower case with all of ``GAPS`` made spaces.
    Columns of ``docs`` with these names are replaced.
    """
    found = list(rules() if rule_set is None else rule_set)
    table = F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(_plain(r.keyword)).alias("keyword"),
                               F.lit(r.pattern).alias("pattern"), F.lit(r.priority).alias("priority")) for r in found))
    text = F.coalesce(F.col(text_col), F.lit(""))
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
    none = F.array().cast(f"array<{_SPAN}>")
    nowhere = F.array().cast("array<struct<place:int,label:string>>")
    gate = _gate(text, [max(p.split(" "), key=len) for p in phrases], found)

    def scan(low: Column) -> Column:
        words = F.array_remove(F.split(F.regexp_replace(low, _GAPS, " "), " "), "")

        def spans(flat: Column) -> Column:
            active = _let(F.regexp_replace(flat, "  +", " "),
                          lambda plain: F.filter(table, lambda r: F.contains(plain, r["keyword"])))
            return _outermost(F.flatten(F.transform(active, lambda r: _matches(flat, r))))

        # One space for every character of a gap, so that places in the text stay the same.
        flat = F.translate(low, GAPS, " " * len(GAPS))
        return F.struct(
            _let(words, lambda w: _phrase_places(w, phrases)).cast("array<struct<place:int,label:string>>").alias("base"),
            _let(flat, spans).alias("spans"))

    scanned = docs.select(
        *(c for c in docs.columns if c != text_col and c not in new),
        F.regexp_count(text, F.lit(_WORDS)).cast("long").alias("n_words"),
        F.when(gate, _let(F.translate(text, _UPPER, _LOWER), scan))
        .otherwise(F.struct(nowhere.alias("base"), none.alias("spans"))).alias("_found"))
    base, spans = F.col("_found.base"), F.col("_found.spans")
    trust = F.array(*map(F.lit, TRUST))
    return scanned.select(
        "*", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["place"]).cast("long").alias("first_word"),
        F.array_max(base["place"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base["label"])), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base["label"], spans["label"])), ",").alias("labels"),
        F.greatest(F.when(F.size(base) > 0, TRUST[0]).otherwise(0.0), F.coalesce(
            F.array_max(F.transform(spans, lambda s: F.get(trust, -s["urgency"] - 1))), F.lit(0.0))).alias("score"),
        F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["label"], (-s["urgency"]).alias("priority")))
        .alias("detections")).drop("_found")
