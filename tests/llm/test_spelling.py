"""Spelling variants against a comparison of all words, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from logweave.llm.spelling import reduced_forms, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _variants(counts: Counter) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in words if _near(w, o)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= 2 * words[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("symbols", [2, 12])
def test_variants_equal_a_comparison_of_all_words(spark, symbols):
    draw = random.Random(symbols)
    stems = ["".join(draw.choices("abcéß", k=draw.randint(4, 8))) for _ in range(40)]
    counts = Counter()
    for stem in stems:
        for _ in range(6):
            k, letter = draw.randrange(len(stem)), draw.choice(["", "a", "é"])
            counts[stem[:k] + letter + stem[k + 1:]] += draw.choice([1, 3, 9, 27, 81])
    counts.update({"aaaaaa": 3, "aaaaab": 6, "aaaabb": 12, "aaabbb": 24, "aabbbb": 48})  # a long way to the root
    words = [word for word, n in counts.items() for _ in range(n)]
    draw.shuffle(words)
    texts = [" ".join(words[k:k + 50]) for k in range(0, len(words), 50)] + [None, "", " 12 ", "ĀĀĀĀĀ KKKKK"]
    table = spark.createDataFrame([(t, "mine", -1) for t in texts], "text string, word string, n int").repartition(4)
    got = spelling_variants(table, symbols=symbols)
    assert {tuple(r) for r in got.collect()} == _variants(counts)
    assert got.count() == len(_variants(counts))


def test_words_are_letters_with_only_ascii_lower_cased(spark):
    table = spark.createDataFrame([("HouSes, hOuses;houses-\nÉcoles École5 Écoles(ÉCOLES) Écoles " + "long " * 9,)], "text string")
    assert {(r["word"], r["n"]) for r in spelling_variants(table).collect()} == {("houses", 3), ("Écoles", 4)}
    assert spelling_variants(table.where("false")).collect() == []


def test_near_words_meet_in_one_form():
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abcdé", k=draw.randint(1, 5))) for _ in range(300)})
    index, form, own = reduced_forms(words, 4)
    of = {words[k]: f for k, f, o in zip(index, form, own) if o}
    lists = {w: set() for w in words}
    for k, f in zip(index, form):
        lists[words[k]].add(f)
    assert len(form) == sum(map(len, lists.values()))
    for a in words:
        for b in words:
            if a < b and _near(a, b):
                assert (of[b] in lists[a]) != (of[a] in lists[b]) or of[a] == of[b]
