"""Words that are spelling variants of more frequent words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
To find such pairs without comparing all words, letters are mapped to a few symbols. Every
word lists the reduced words that are one edit away from its own; those are looked up among
the reduced words of the vocabulary, and the words found are compared letter by letter.
A small alphabet keeps the lists short, a larger one the number of words that share a form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.scratch import Scratch
from logweave.llm.tokens import blocks_of_texts

#: Latin letters with and without accents, in UTF-8, after lower-casing A-Z.
WORD = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
#: Symbols that letters are mapped to.
SYMBOLS = 6
#: An odd number whose powers tell the places of symbols apart.
BASE = 0x9E3779B97F4A7C15


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of whole texts, counted in blocks of texts."""
    for batch in batches:
        for block in blocks_of_texts(batch, 0):
            found: Counter[bytes] = Counter()
            for text in block.column(0).cast(pa.binary()).to_pylist():
                if text:
                    found.update(WORD.findall(text.lower()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
                ["word", "n"])


def vocabulary(texts: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: words of at least ``min_length`` letters that occur ``min_count`` times or more."""
    return (texts.select(F.col(text_col).alias("text")).mapInArrow(_words, "word string, n long")
            .where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _form(symbols: np.ndarray, power: np.ndarray) -> np.ndarray:
    """A number for each row of symbols; a word in a few symbols has the same one anywhere."""
    return (symbols * power).sum(axis=-1)


def reduced_forms(words: list[str], symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The reduced words one edit away from the reduced form of each word.

    Returns the index of the word, the form, and whether it is the word's own form. Of two
    forms one edit apart, only the longer one lists the other, or the one with the higher
    symbol; so every pair is found once, and by its own form from both sides.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        index = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words[k] for k in index).encode("utf-32-le"), np.uint32).reshape(-1, length)
        symbol = (letters % symbols + 1).astype(np.uint64)
        power = np.cumprod(np.full(length, BASE, np.uint64))
        terms, own = symbol * power, _form(symbol, power)
        found.append((index, own, np.ones(len(index), bool)))
        # Without letter k, the letters after it move one place down.
        moved = np.zeros_like(terms)
        moved[:, 1:] = symbol[:, 1:] * power[:-1]
        without = (np.cumsum(terms, axis=1) - terms) + (moved.sum(axis=1)[:, None] - np.cumsum(moved, axis=1))
        # Leaving out either of two equal neighbours gives the same form.
        first = np.ones(symbol.shape, bool)
        first[:, 1:] = symbol[:, 1:] != symbol[:, :-1]
        edits = [(first, without)]
        edits += [(symbol > lower, own[:, None] - terms + np.uint64(lower) * power) for lower in range(1, symbols)]
        for chosen, form in edits:
            found.append((index[np.nonzero(chosen)[0]], form[chosen], np.zeros(chosen.sum(), bool)))
    parts = zip(*found) if found else ([np.array([], t)] for t in (np.int64, np.uint64, bool))
    index, form, own = (np.concatenate(list(part)) for part in parts)
    return index, form.view(np.int64), own


def _near(words: DataFrame, symbols: int) -> DataFrame:
    """``(word, other, m)``: every word with each word near it, and that word's count."""

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                index, form, own = reduced_forms(part["word"].to_pylist(), symbols)
                yield pa.RecordBatch.from_arrays(
                    [part["word"].take(pa.array(index)), part["n"].take(pa.array(index)), pa.array(form), pa.array(own)],
                    ["word", "n", "form", "own"])

    forms = words.select("word", "n").mapInArrow(around, "word string, n long, form long, own boolean")
    others = forms.where("own").select("form", F.col("word").alias("other"), F.col("n").alias("m"))
    pairs = forms.join(others, "form").where(
        (F.levenshtein("word", "other", 1) == 1) & (~F.col("own") | (F.col("word") < F.col("other"))))
    both = F.explode(F.array(F.struct("word", "other", "m"),
                             F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("m"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, root)`` for words with a form: the last word on the way from form to form.

    Every round doubles the steps taken. Counts at least double at every step, so there
    are fewer than 64 steps and six rounds always end.
    """
    links = scratch.save(forms.select("word", F.col("form").alias("root")), "links")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.save(links.join(ahead, "root", "left"), "ahead")
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return links


def spelling_variants(texts: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                      ratio: int = 2, symbols: int = SYMBOLS) -> DataFrame:
    """The vocabulary of ``texts`` with the more frequent spelling of each word.

    Words are runs of Latin letters (A-Z lower-cased, accented letters as they are) from whole
    texts. A word's ``form`` is the most frequent word near it (at a tie the first in code-point
    order), if that occurs at least ``ratio`` times as often; ``root`` is where following the
    forms ends, the word itself if it has none. Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` (near words) and ``form_n``. Null and empty texts have no words; an empty table
    gives no rows; other columns are ignored.
    """
    with Scratch(texts.sparkSession, "spelling") as scratch:
        words = scratch.save(vocabulary(texts, text_col, min_length, min_count), "words")
        best = F.min(F.struct((-F.col("m")).alias("order"), "other"))
        near = _near(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
        joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best")["order"])
        chosen = F.col("form_n") >= ratio * F.col("n")
        found = scratch.save(joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(chosen, F.col("best")["other"]).alias("form"), F.when(chosen, F.col("form_n")).alias("form_n")), "forms")
        roots = _roots(found.where("form IS NOT NULL"), scratch)
        return scratch.save(found.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "variants", keep=True)
