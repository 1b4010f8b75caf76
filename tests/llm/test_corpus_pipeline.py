"""The whole pipeline on small tables made up for the tests."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa

import corpus_pipeline
from logweave.llm.language_id import fit_language_model, identify_languages
from logweave.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _packed(spark, folder, rows: list[tuple[int | None, str]], lang: str | None = "en") -> list[tuple[int | None, int]]:
    docs = spark.createDataFrame([(i, text, lang, "web", len(text)) for i, text in rows], SCHEMA)
    docs.repartition(3).write.parquet(str(folder / "documents.parquet"))
    return sorted((r["doc_id"], r["ids_crc32"]) for r in corpus_pipeline.run(spark, str(folder)).collect())


def test_one_row_of_each_group_stays_where_ids_repeat(spark, tmp_path):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]
    twice, copied, other, similar, alone = (" ".join(draw.choices(words, k=60)) for _ in range(5))
    rows = [(1, twice), (1, twice),  # loaded twice
            (2, copied), (3, copied), (3, other),  # another text under the id of a copy
            (4, similar), (5, similar + " end"), (5, alone)]
    kept = [(1, twice), (2, copied), (3, other), (4, similar), (5, alone)]
    ids = encoder(tokenizer_path()).encode(pa.array([text for _, text in kept]))
    want = [(i, zlib.crc32(x.astype("<u4").tobytes() + (2).to_bytes(4, "little"))) for (i, _), x in zip(kept, ids)]
    assert _packed(spark, tmp_path, rows) == sorted(want)


def test_tables_without_languages(spark, tmp_path):
    assert _packed(spark, tmp_path / "empty", []) == []
    assert [i for i, _ in _packed(spark, tmp_path / "unlabelled", [(1, "one two"), (2, "three")], None)] == [1, 2]
    docs = spark.createDataFrame([(1, "one two", None)], "doc_id long, text string, lang string")
    found = identify_languages(docs, fit_language_model(docs)).first()
    assert (found["lang_pred"], found["score"]) == ("und", 0.0)


def test_other_columns_pass_the_stages_unchanged(spark, tmp_path):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]
    rows = [(k, " ".join(draw.choices(words, k=60)), "en", "web", 0, f"row {k}", f"score {k}", k) for k in range(6)]
    docs = spark.createDataFrame(rows, SCHEMA + ", row string, score string, n_words int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == [*(c.split()[0] for c in SCHEMA.split(", ")), "row", "score", "n_words"]
    assert sorted(tuple(r)[5:] for r in docs.collect()) == [r[5:] for r in rows]
