"""SentencePiece encoding and decoding by one Viterbi pass over an automaton's matches.

An Aho-Corasick automaton holds all pieces. Walking over a text it reports, at each
position, every piece that ends there (the piece of its state and those along the
output links); each match relaxes the best score of that position. The best path is the
encoding with the highest sum of piece scores. No piece runs from a letter into a space,
so the parts between such places are encoded on their own and remembered.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tokens import PieceMemory, blocks_of_texts

#: How pieces write a space.
SPACE = "▁"


class PieceCodec(PieceMemory):
    """Encoder and decoder for the pieces and scores of a SentencePiece model file.

    Encoding is reversible: every text comes back as it was. Characters without a piece,
    and SPACE itself, become pieces of single bytes. As usual for these models, texts are
    encoded with a space in front, which decoding removes.
    """

    def __init__(self, path: str):
        super().__init__()
        import ahocorasick
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._automaton = ahocorasick.Automaton()
        self._byte_ids = [0] * 256
        self._bytes: list[bytes] = []
        lowest = 0.0
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._byte_ids[int(piece[3:5], 16)] = i
                self._bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or SPACE in piece.lstrip(SPACE):
                self._bytes.append(b"")
            else:
                score = model.get_score(i)
                lowest = min(lowest, score)
                self._automaton.add_word(piece, (len(piece), score, i))
                self._bytes.append(piece.replace(SPACE, " ").encode())
        self._automaton.make_automaton()
        self._byte_score = lowest - 10

    def best_path(self, text: str) -> list[int]:
        """Ids of the pieces with the highest sum of scores; SPACE stands for spaces."""
        worst, byte_score = float("-inf"), self._byte_score
        best = [0.0] + [worst] * len(text)
        link = [(1, -1)] * (len(text) + 1)
        open_from = 1
        for last, (size, score, i) in self._automaton.iter(text):
            while open_from <= last:
                # A position that no piece reaches takes the character before it as bytes.
                if best[open_from] == worst:
                    best[open_from] = best[open_from - 1] + byte_score
                open_from += 1
            score += best[last + 1 - size]
            if score > best[last + 1]:
                best[last + 1], link[last + 1] = score, (size, i)
        out, at = [], len(text)
        while at:
            size, i = link[at]
            if i < 0:
                char = " " if text[at - 1] == SPACE else text[at - 1]
                out += [self._byte_ids[b] for b in reversed(char.encode())]
            else:
                out.append(i)
            at -= size
        return out[::-1]

    def new_ids(self, new: list[str]) -> list[bytes]:
        mark = [self._byte_ids[b] for b in SPACE.encode()]
        out = []
        for piece in new:
            ids = []
            for k, part in enumerate(piece.split(SPACE)):
                ids += (mark if k else []) + self.best_path(part.replace(" ", SPACE))
            out.append(array("I", ids).tobytes())
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.fill_null("")
        return super().encode(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, np.uint32).tolist())).decode()[1:]


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """One codec for each worker process and model."""
    return PieceCodec(path)


def model_path(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a model file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _with_ids(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks_of_texts(batch):
            ids = [x.tobytes() for x in codec(model).encode(block.column(1))]
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(ids, pa.binary())], ["row", "ids"])


def _with_text(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            texts = [codec(model).decode(ids) for ids in batch.column(1)[k:k + 256].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0)[k:k + 256], pa.array(texts, pa.string())], ["row", "text"])


def encode_texts(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the text column replaced by its piece ids (little-endian unsigned
    32-bit integers). Null texts count as empty and have no ids. A column that is
    already called ``ids_col`` is replaced."""
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), F.col(text_col).alias("text"))
    schema = rows.select("row", F.lit(b"").alias("ids")).schema
    out = rows.mapInArrow(lambda batches: _with_ids(batches, model), schema)
    return out.select(*(F.col("row")[c].alias(c) for c in rest), F.col("ids").alias(ids_col))


def decode_texts(docs: DataFrame, model: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """The reverse of ``encode_texts``; null ids give an empty text."""
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"),
                       F.coalesce(F.col(ids_col), F.lit(b"")).alias("ids"))
    schema = rows.select("row", F.lit("").alias("text")).schema
    out = rows.mapInArrow(lambda batches: _with_text(batches, model), schema)
    return out.select(*(F.col("row")[c].alias(c) for c in rest), F.col("text").alias(text_col))
