"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir), works on all documents that the stage before
it kept, and returns the columns of ``documents``; the last one returns the packed pieces.
Between stages the documents are written as Parquet, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.exact_dups import exact_duplicates
from logweave.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from logweave.llm.near_dups import near_duplicates
from logweave.llm.packing import pack_documents
from logweave.llm.repeats import remove_repeats
from logweave.llm.scratch import Scratch
from logweave.llm.tokens import tokenizer_path
from logweave.operators.joins import join_dimension
from logweave.session import table_path

#: Documents with a smaller share of words in their main language are rejected.
MIN_LANGUAGE_SHARE = 0.35


#: Put before the names of columns that the stages hand on, so that no operator's columns clash with them.
KEPT = "kept "


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the id and the text renamed."""
    return docs.toDF(*(c if c in ("doc_id", "text") else KEPT + c for c in docs.columns))


def _as_before(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return rows.select(*(F.col(c if c in ("doc_id", "text") else f"`{KEPT}{c}`").alias(c) for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject texts in no known language; fill in the language where it is missing.

    If no document has a language, there is nothing to judge by: all stay as they are.
    """
    model = fit_language_model(docs)
    if not model.labels:
        return docs
    found = identify_languages(_apart(docs), model)
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE))
    return _as_before(known.withColumn(KEPT + "lang", F.coalesce(F.col(KEPT + "lang"), "lang_pred")), docs)


def _numbered(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with ``row``, a number for every row. Ids may repeat, so rows are told apart by it.

    The numbers are written down with the rows, as they could differ when computed again.
    """
    return scratch.save(docs.withColumn("row", F.monotonically_increasing_id()), "numbered", keep=True)


def _one_of_each(rows: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` with only one row of every group, the one with the smallest ``doc_id``.

    ``groups`` has every ``row`` and the smallest row of its ``group``.
    """
    others = groups.where(F.col("row") != F.col("group")).select("row", "group")
    members = others.union(others.select(F.col("group").alias("row"), "group").distinct())
    placed = scratch.save(join_dimension(rows.select("row", "doc_id"), members, "row"), "members", keep=True)
    # Null ids come last.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = placed.groupBy("group").agg(F.min(order)["row"].alias("row")).select("row")
    extra = join_dimension(placed.select("row"), first, "row", "left_anti")
    return join_dimension(rows, extra, "row", "left_anti").drop("row")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    with Scratch(spark, "exact-copies") as scratch:
        rows = _numbered(_apart(docs), scratch)
        groups = exact_duplicates(rows, "row").withColumnRenamed("keep_id", "group")
        return _as_before(_one_of_each(rows, groups, scratch), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    with Scratch(spark, "near-copies") as scratch:
        rows = _numbered(_apart(docs), scratch)
        groups = near_duplicates(rows, "row").withColumnRenamed("component_id", "group")
        return _as_before(_one_of_each(rows, groups, scratch), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere; documents with no words left go."""
    with Scratch(spark, "passages") as scratch:
        left = remove_repeats(_numbered(_apart(docs), scratch), "row").where("n_removed < n_words")
        return _as_before(left.withColumn(KEPT + "n_chars", F.length("text").cast("long")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_path(), size=1024, end_id=2)


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder; returns the packed pieces.

    The table of a stage goes once the next one has read it.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    with Scratch(spark, "stage") as scratch:
        for name, stage in STAGES:
            before = docs
            docs = scratch.save(stage(spark, docs, data_dir), name.replace(" ", "-"), keep=name == STAGES[-1][0])
            scratch.drop(before)
    return docs
