"""Token ids of whole texts, with the work done once per distinct piece of text."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces whose ids a Python worker remembers as recent ones, as many again as older
#: ones, and the longest such piece in characters.
CACHE_PIECES = 150_000
CACHE_LENGTH = 48
#: Texts are encoded in blocks of about this many bytes.
BLOCK_BYTES = 4 << 20
#: Marks the places where texts are cut. Texts that hold it themselves aren't cut.
CUT = "\0"


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def blocks_of_texts(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose texts have about BLOCK_BYTES each."""
    block = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


def _gather(values: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that ``index`` names, one after another, and where each
    begins and the last ends; run k of ``values`` has ``lengths[k]`` items."""
    starts = np.cumsum(lengths) - lengths
    ends = np.concatenate([[0], np.cumsum(lengths[index])])
    place = np.repeat(starts[index] - ends[:-1], lengths[index]) + np.arange(ends[-1])
    return values[place], ends


class PieceMemory:
    """Ids of texts that are joined from pieces, each encoded on its own.

    Texts are cut between a letter, digit or sign and the space after it. Most pieces are
    common words, whose ids are remembered: those of the recent texts, and those of the
    texts before them until they fall out of use.
    """

    def __init__(self):
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def new_ids(self, new: list[str]) -> list[bytes]:
        """Ids of pieces that aren't remembered."""
        raise NotImplementedError

    def uncut(self, texts: pa.Array) -> pa.Array:
        """Which texts must be encoded in one go."""
        return pc.match_substring(texts, CUT)

    def cut_further(self, pieces: pa.Array) -> pa.Array:
        """Pieces with CUT at more places where they may be cut."""
        return pieces

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces."""
        recent, older = self._recent, self._older
        missing = [p for p in pieces if p not in recent]
        recent.update((p, older[p]) for p in missing if p in older)
        new = [p for p in missing if p not in recent]
        recent.update(zip(new, self.new_ids(new)))
        out = [recent[p] for p in pieces]
        for piece in new:
            if len(piece) > CACHE_LENGTH:
                del recent[piece]
        if len(recent) > CACHE_PIECES:
            self._recent, self._older = {}, recent
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text as unsigned 32-bit integers; null texts are empty."""
        texts = texts.fill_null("")
        whole = self.uncut(texts)
        odd = pc.match_substring_regex(texts, r" (?:[^\p{L}\p{N}\p{P}\p{S}]|\z)")
        cut = pc.replace_substring(pc.if_else(whole, "", texts), " ", CUT + " ")
        if pc.any(odd).as_py():
            careful = pc.replace_substring_regex(texts.filter(odd), r"([\p{L}\p{N}\p{P}\p{S}]) ", rf"\1{CUT} ")
            cut = pc.if_else(whole, "", pc.replace_with_mask(cut, odd, careful))
        split = pc.split_pattern(cut, CUT)
        words = split.flatten().dictionary_encode()
        parts = pc.split_pattern(self.cut_further(words.dictionary), CUT)
        atoms = parts.flatten().dictionary_encode()

        # One long string becomes Python text much faster than many short ones.
        all_atoms = pa.ListArray.from_arrays(pa.array([0, len(atoms.dictionary)], pa.int32()), atoms.dictionary)
        found = self._ids(pc.binary_join(all_atoms, CUT)[0].as_py().split(CUT))
        ids, lengths = np.frombuffer(b"".join(found), np.uint32), np.array([len(x) // 4 for x in found], np.int64)
        ids, ends = _gather(ids, lengths, atoms.indices.to_numpy())
        ids, ends = _gather(ids, np.diff(ends[parts.offsets.to_numpy()]), words.indices.to_numpy())
        bounds = ends[split.offsets.to_numpy()].tolist()
        out = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            out[k] = np.frombuffer(self.new_ids([texts[k].as_py()])[0], np.uint32)
        return out


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as they are, the others as
    the characters from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + k) for k, b in enumerate(others)}


_BYTES = _byte_letters()
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f" ?[{_LETTERS}]+")


class PieceEncoder(PieceMemory):
    """Ids of a byte-level BPE tokenizer.

    Such a tokenizer splits a text where a space follows a non-space, between a
    letter and a sign or digit, and on both sides of a lone line break, whatever stands
    around these places. So the parts between them can be encoded on their own. Texts with
    the string of a special token, which becomes that token's id, are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def uncut(self, texts: pa.Array) -> pa.Array:
        found = super().uncut(texts)
        for token in self._special:
            found = pc.or_(found, pc.match_substring(texts, token))
        return found

    def cut_further(self, pieces: pa.Array) -> pa.Array:
        lines = pc.replace_substring_regex(pieces, r"([!-~À-ÿ])(\n)([!-~À-ÿ])", rf"\1{CUT}\2{CUT}\3")
        return pc.replace_substring_regex(lines, rf"([{_LETTERS}])([!-@\[-`{{-~])", rf"\1{CUT}\2")

    def _word(self, word: str) -> bytes:
        """Ids of letters with or without a space before them, which are never split."""
        if word.isascii():
            letters = word.replace(" ", _BYTES[32])
        else:
            letters = word.encode().decode("latin-1").translate(_BYTES)
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()

    def new_ids(self, new: list[str]) -> list[bytes]:
        words = [_WORD.fullmatch(piece) for piece in new]
        rest = iter(self._tokenizer.encode_batch_fast(
            [piece for piece, word in zip(new, words) if not word], add_special_tokens=False))
        return [self._word(piece) if word else array("I", next(rest).ids).tobytes() for piece, word in zip(new, words)]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process and tokenizer."""
    return PieceEncoder(path)


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int | None = None):
    """(ids column, list of token ids as uint32 arrays) for blocks of (id, text) batches.

    Null texts are empty; ``end_id`` is appended to every text.
    """
    end = np.array([] if end_id is None else [end_id], np.uint32)
    for batch in batches:
        for block in blocks_of_texts(batch):
            yield block.column(0), [np.concatenate([ids, end]) for ids in encoder(path).encode(block.column(1))]
