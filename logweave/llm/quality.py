"""Quality rules whose thresholds follow the data.

Measures of every text are summarised in quantile sketches for each language and
source. Sketches merge, so a source that holds a third of all rows is summarised in
every task, and groups that are too small borrow the sketch of their language, or of
all texts, without reading the rows again. A text fails a rule when its measure lies
far outside the bulk of its group; the thresholds are joined back to the measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.scratch import Scratch
from logweave.operators.joins import join_dimension

#: Words in the windows whose repeats count.
REPEAT_WINDOW = 8
#: Groups with fewer texts take the thresholds of their language, or of all texts.
MIN_GROUP = 200
#: Measures with a threshold, each with the smallest distance from the group's median
#: that may fail a text. It keeps groups of nearly equal texts from losing the rest.
MEASURES = {"symbol_share": 0.05, "capital_share": 0.25, "echo_share": 0.2, "dup_line_share": 0.5}
#: How many times the distance from median to 90th percentile is still usual.
SPREAD = 4.0

_BLANK = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of REPEAT_WINDOW words found twice or more in a list.

    Window hashes are sorted with their positions, so that repeats are neighbours; the
    covered words are then counted from one position to the next.
    """
    size = REPEAT_WINDOW

    def covered(sorted_pairs: Column) -> Column:
        again = F.filter(sorted_pairs, lambda p, i: (
            (i > 0) & (F.get(sorted_pairs, i - 1)["hash"] == p["hash"])) | F.coalesce(
                F.get(sorted_pairs, i + 1)["hash"] == p["hash"], F.lit(False)))
        return _let(F.array_sort(F.transform(again, lambda p: p["place"])), lambda places: F.aggregate(
            places, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda acc, p: F.struct((acc["total"] + p + size - F.greatest(acc["end"], p)).alias("total"),
                                    (p + size).alias("end")),
            lambda acc: acc["total"]))

    def windows(hashes: Column) -> Column:
        # Near the end fewer words are left; such a window equals no other.
        return F.transform(hashes, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, size))))

    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        _let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))), covered)))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with its counts and shares as further columns.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words are counts; null
    texts have none. The names in MEASURES are shares between 0 and 1.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        *(c for c in docs.columns if c != text_col),
        _let(F.filter(F.split(text, _BLANK), lambda w: w != ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))).alias("n_echoes"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))).alias("_words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("_capitals"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x)))
                                       .cast("long").alias("again"))).alias("_lines"))
    chars, n_words = F.greatest("_words.word_chars", F.lit(1)), F.greatest("_words.n_words", F.lit(1))
    return counted.select(
        "*", F.col("_words.n_words").alias("n_words"), F.col("_words.n_repeat_words").alias("n_repeat_words"),
        F.col("_words.word_chars").alias("word_chars"),
        F.col("_lines.again").alias("n_dup_lines"), (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("_capitals") / chars).alias("capital_share"),
        (F.col("_words.n_echoes") / n_words).alias("echo_share"),
        (F.col("_lines.again") / F.greatest("_lines.n", F.lit(1))).alias("dup_line_share"),
    ).drop("_words", "_lines", "_capitals")


def adaptive_thresholds(measures: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    """The largest usual value of every measure, for each language and source."""
    sketches = measures.groupBy(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")).agg(
        F.count("*").alias("texts"), *(F.kll_sketch_agg_double(F.col(m)).alias(m) for m in MEASURES))

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("texts").alias("texts"), *(
            F.kll_merge_agg_double(F.col(m)).alias(m) for m in MEASURES))

    by_lang = merged("lang").select(F.col("lang").alias("l"), F.struct("texts", *MEASURES).alias("of_lang"))
    overall = merged().first()
    levels = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("l")))

    def usual(m: str) -> Column:
        sketch = (F.when(F.col("texts") >= MIN_GROUP, F.col(m))
                  .when(F.col("of_lang.texts") >= MIN_GROUP, F.col("of_lang")[m]).otherwise(F.lit(overall[m])))
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.9))
        return middle + F.greatest(F.lit(MEASURES[m]), F.least(SPREAD * (high - middle), F.lit(4 * MEASURES[m])))

    return levels.select("lang", "source", *(usual(m).alias(f"most_{m}") for m in MEASURES))


def quality_verdicts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                     min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Measures of every text and whether it is kept.

    Returns the columns of ``docs`` except the text, the counts and shares of
    ``text_measures``, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows) and ``kept`` (false if
    base_failed or if any measure is above the threshold of its language and source).
    Null texts have no words and fail. Null languages and sources are groups of their
    own. Columns of ``docs`` that have the name of a result column are replaced.
    """
    new = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES}
    source = docs.select(
        F.struct(*(F.col(c) for c in docs.columns if c != text_col and c not in new)).alias("row"),
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    with Scratch(docs.sparkSession, "quality") as scratch:
        measured = scratch.save(text_measures(source), "measures", keep=True)
        limits = scratch.save(adaptive_thresholds(measured, "lang", "source"), "thresholds", keep=True)
    # Groups are joined by a key that no null lacks.
    key = F.struct(F.col("lang").isNull(), F.coalesce("lang", F.lit("")), F.col("source").isNull(),
                   F.coalesce("source", F.lit("")))
    judged = join_dimension(measured.withColumn("group", F.to_json(key)),
                            limits.select(F.to_json(key).alias("group"), *(f"most_{m}" for m in MEASURES)), "group")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.col(m) <= F.col(f"most_{m}")
    return judged.select("row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *MEASURES,
                         failed.alias("base_failed"), (~failed & usual).alias("kept"))
