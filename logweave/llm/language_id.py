"""Language identification with a linear-chain conditional random field over words.

Each word is scored for every language by its byte n-grams (those at its edges are its
affixes) and by the word itself, which is the lexicon. Learned transitions connect
neighbouring words, and forward-backward gives every word a probability per language, so
a text that switches between languages is labelled piece by piece. A text's language is
the one with most of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.word_hashes import blocks, mix, span_hashes, word_spans

#: Training reads about this many texts of each language, those with the smallest hash of
#: their id, and this many characters of each, in pieces from all over the text.
SAMPLE_TEXTS, SAMPLE_CHARS, SAMPLE_PIECES = 300, 600, 6
#: Feature weights; features share a weight when their hashes do.
WEIGHTS = 1 << 18
GRAMS = (2, 3, 4)
UNKNOWN = "und"
#: Texts are labelled in blocks of about this many bytes.
BLOCK_BYTES = 1 << 18
_SEGMENT = 64
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words of a text column.

    Returns the feature numbers, where each distinct word's features start, the distinct
    word of every word, and the offsets of each row's words.
    """
    raw, starts, ends, offsets = word_spans(texts)
    if not len(starts):
        empty = np.empty(0, np.int64)
        return empty, empty, empty, offsets
    codes = _LOWER[raw]
    names = span_hashes(codes + np.uint64(1), starts, ends)
    names, first, which = np.unique(names, return_index=True, return_inverse=True)
    # The distinct words side by side, each between two marks.
    sizes = ends[first] - starts[first] + 2
    begin = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(begin, sizes)
    edge = (at == 0) | (at == np.repeat(sizes, sizes) - 1)
    text = np.where(edge, 0, codes[np.minimum(np.repeat(starts[first], sizes) + np.maximum(at - 1, 0), len(raw) - 1)])
    found, owner = [(mix(names) % np.uint64(WEIGHTS)).astype(np.int64)], [np.arange(len(names))]
    word = np.repeat(np.arange(len(names)), sizes)
    for n in GRAMS:
        if len(text) < n:
            continue
        gram = np.full(len(text) - n + 1, n, np.uint64)
        for k in range(n):
            gram = gram << np.uint64(8) | text[k:len(text) - n + 1 + k].astype(np.uint64)
        inside = word[: len(gram)] == word[n - 1:]
        found.append((mix(gram[inside]) % np.uint64(WEIGHTS)).astype(np.int64))
        owner.append(word[: len(gram)][inside])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(names))), which, offsets


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray,
              expected: np.ndarray | None = None) -> np.ndarray:
    """Probability of every label at every word, by forward-backward.

    The expected number of moves from each label to each other one is added to
    ``expected``, if given.

    ``scores`` is words by labels, ``first`` marks words that start a text and ``moves``
    holds the transition scores. The words form one chain whose links are cut at the
    texts. It is worked on in segments: products of the steps of all segments at once,
    then one pass over the segments, then all segments at once again.
    """
    n, labels = scores.shape
    rows = -(-n // _SEGMENT)
    pad = rows * _SEGMENT - n
    weight = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60.0))
    weight = np.concatenate([weight, np.ones((pad, labels))]).reshape(rows, _SEGMENT, labels)
    weight = np.ascontiguousarray(weight.swapaxes(0, 1))
    cuts = np.concatenate([first, np.ones(pad, bool)]).reshape(rows, _SEGMENT)
    cuts = [np.flatnonzero(cuts[:, t]) for t in range(_SEGMENT)]
    step = np.exp(np.maximum(moves - moves.max(), -60.0))

    def forward(state: np.ndarray, t: int) -> np.ndarray:
        """States (segments, any, labels) after word t of every segment."""
        moved = (state.reshape(-1, labels) @ step).reshape(state.shape)
        moved[cuts[t]] = state[cuts[t]].sum(axis=2, keepdims=True)
        moved *= weight[t][:, None, :]
        return moved / moved.sum(axis=(1, 2), keepdims=True) if t % 2 else moved

    product = np.tile(np.eye(labels), (rows, 1, 1))
    for t in range(_SEGMENT):
        product = forward(product, t)
    entry, leave = np.empty((rows, 1, labels)), np.empty((rows, labels))
    state = np.full((1, labels), 1 / labels)
    for r in range(rows):
        entry[r] = state
        state = state @ product[r]
        state /= state.sum()
    state = np.full(labels, 1 / labels)
    for r in range(rows - 1, -1, -1):
        leave[r] = state
        state = product[r] @ state
        state /= state.sum()
    out = np.empty_like(weight)
    state = entry
    for t in range(_SEGMENT):
        state = forward(state, t)
        out[t] = state[:, 0]
    state = leave
    for t in range(_SEGMENT - 1, -1, -1):
        back = state * weight[t]
        if expected is not None:
            # Both ends of every link at once: what leads to it, the move, what follows.
            before = out[t - 1] if t else entry[:, 0]
            total = ((before @ step) * back).sum(axis=1)
            total[cuts[t]] = np.inf
            expected += (before / total[:, None]).T @ back * step
        out[t] *= state
        state = back @ step.T
        state[cuts[t]] = back[cuts[t]].sum(axis=1, keepdims=True)
        if t % 2:
            state /= state.sum(axis=1, keepdims=True)
    out = out.swapaxes(0, 1).reshape(-1, labels)[:n]
    return out / out.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, features: np.ndarray, begin: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[features], begin, axis=0)

    def word_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every language for every word, and the offsets of each text's words."""
        features, begin, which, offsets = word_features(texts)
        if not len(which):
            return np.empty((0, len(self.labels))), offsets
        first = np.zeros(len(which), bool)
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        return marginals(self.word_scores(features, begin)[which], first, self.moves), offsets

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its share of the words for every text; texts without words, and all
        texts if the model has no labels: UNKNOWN, 0."""
        if not self.labels:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found, offsets = self.word_probabilities(texts)
        total = np.zeros((len(found) + 1, len(self.labels)))
        np.cumsum(found, axis=0, out=total[1:])
        words = np.diff(offsets)
        share = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(words, 1)[:, None]
        best = share.argmax(axis=1)
        return ([self.labels[b] if n else UNKNOWN for b, n in zip(best, words)],
                np.where(words > 0, np.clip(share.max(axis=1), 0, 1), 0.0))


def train(texts: list[str], langs: list[str], steps: int = 25, seed: int = 7) -> LanguageModel:
    """Fit weights and transitions to labelled texts by gradient steps on the likelihood.

    Texts carry one label each. To learn how languages switch, they are cut into runs of
    a dozen words or so, which are then shuffled: every run's successor is often in another language.
    Without texts the model has no labels.
    """
    labels = sorted(set(langs))
    if not labels:
        return LanguageModel([], np.zeros((WEIGHTS, 0)), np.zeros((0, 0)))
    features, begin, which, offsets = word_features(pa.array(texts, pa.string()))
    size = len(labels)
    weights, moves = np.zeros((WEIGHTS, size)), np.zeros((size, size))
    if not len(which):
        return LanguageModel(labels, weights, moves)
    truth = np.repeat([labels.index(x) for x in langs], np.diff(offsets))
    rng = np.random.default_rng(seed)
    cuts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], rng.integers(0, len(which), len(which) // 12)]))
    runs = np.split(np.arange(len(which)), cuts[1:])
    order = np.concatenate([runs[k] for k in rng.permutation(len(runs))])
    # Runs of one language that follow each other in the text stay as likely as a switch.
    which, truth = np.concatenate([which, which[order]]), np.concatenate([truth, truth[order]])
    first = np.zeros(len(which), bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    first[len(order)::50] = True
    goal = np.eye(size)[truth]
    inner = np.flatnonzero(~first)
    seen = goal[inner - 1].T @ goal[inner]
    counts = np.diff(np.append(begin, len(features)))
    words = len(begin)
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps):
        scores = np.add.reduceat(weights[features], begin, axis=0)[which]
        pair = np.zeros_like(moves)
        found = marginals(scores, first, moves, pair)
        error = np.stack([np.bincount(which, (goal - found)[:, k], words) for k in range(size)], axis=1)
        change = np.stack([np.bincount(features, np.repeat(error[:, k], counts), WEIGHTS) for k in range(size)], axis=1)
        change = change / len(which) - 1e-6 * weights
        squares += change ** 2
        weights += 0.3 * change / np.sqrt(squares)
        move_change = (seen - pair) / len(inner)
        move_squares += move_change ** 2
        moves += 0.1 * move_change / np.sqrt(move_squares)
    return LanguageModel(labels, weights.astype(np.float32), moves)


def _pieces(text_col: str) -> Column:
    """Texts up to SAMPLE_CHARS, and evenly spaced pieces of longer ones, without the words they cut."""
    text, size = F.col(text_col), SAMPLE_CHARS // SAMPLE_PIECES
    places = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PIECES - 1)), lambda k: F.regexp_replace(
        F.substring(text, (F.lit(1) + k * (F.length(text) - size) / (SAMPLE_PIECES - 1)).cast("int"), F.lit(size)),
        r"^\S+\s|\s\S+$", ""))
    return F.when(F.length(text) <= SAMPLE_CHARS, text).otherwise(F.array_join(places, "\n"))


def labelled_sample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, text) of the texts to learn from: about SAMPLE_TEXTS per language."""
    docs = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = docs.groupBy(lang_col).agg(F.count("*").alias("n"))
    # The hash of an id is uniform, so its range tells which share of a language to take.
    share = F.when(F.col("n") <= SAMPLE_TEXTS, 2.0).otherwise(SAMPLE_TEXTS / F.col("n") * 2 - 1)
    limits = F.broadcast(chosen.select(lang_col, share.alias("limit")))
    return (docs.join(limits, lang_col).where(F.xxhash64(id_col) / F.lit(2.0 ** 63) <= F.col("limit"))
            .select(F.col(lang_col).alias("lang"), _pieces(text_col).alias("text")))


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel:
    """Learn from a bounded sample of labelled texts (see SAMPLE_TEXTS)."""
    rows = sorted((r["lang"], r["text"]) for r in labelled_sample(docs, id_col, text_col, lang_col).collect())
    return train([text for _, text in rows], [lang for lang, _ in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of words in that language.

    Null texts and texts without a letter get UNKNOWN and 0. Only the text is read for
    the prediction, and only it is sent to Python. Columns that already have these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(texts[start:end]) for start, end in blocks(texts, BLOCK_BYTES)]
        langs = pa.array([lang for part, _ in found for lang in part], pa.string())
        scores = pa.array(np.concatenate([[], *(part for _, part in found)]))
        # Workers wait for their next task; the memory of this one is free until then.
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([langs, scores], ["lang", "score"])

    # As the optimizer takes the function for a random one, it never runs it twice on a text.
    label = F.arrow_udf(predicted, "lang string, score double").asNondeterministic()
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.select("*", label(F.col(text_col)).alias("found language"))
    return found.withColumns({
        "lang_pred": F.when(known, F.col("found language")["lang"]).otherwise(UNKNOWN),
        "score": F.when(known, F.col("found language")["score"]).otherwise(0.0)}).drop("found language")
