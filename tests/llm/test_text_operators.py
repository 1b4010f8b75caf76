"""The text operators against plain Python rules, on small rows made up for the tests:
nulls, empty and long texts, ties, repeated rows, clashing column names, empty tables."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.llm.exact_dups import exact_duplicates
from logweave.llm.html_text import default_tree, extract_text, main_text
from logweave.llm.language_id import identify_languages, marginals, train
from logweave.llm.licenses import find_licenses
from logweave.llm.near_dups import near_duplicates
from logweave.llm.packing import pack_documents
from logweave.llm.piece_codec import codec, decode_texts, encode_texts, model_path
from logweave.llm.quality import quality_verdicts
from logweave.llm.repeats import remove_repeats
from logweave.llm.token_store import read_tokens, write_tokens
from logweave.llm.tokens import encoder, tokenizer_path

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(400)]


def _prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


def _corpus() -> dict[int, str | None]:
    passage, original = _prose(50), _prose(90)
    edited = original.split()
    edited[40] = "changed"
    texts = [None, "", "  \n ", "one", "One", "a b c d", _prose(3000), original, original, original.upper(),
             " ".join(edited), _prose(30) + "\n" + passage + " " + _prose(30), passage, _prose(20) + " " + passage,
             "same " * 100, "café naïve 日本 語 😀 ▁x", " lead  and trail \n", _prose(36), _prose(34)]
    return dict(enumerate(texts, 1))


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, corpus):
    """The corpus with columns whose names the operators also use."""
    rows = [(i, t, "en", "web", -1, "mine") for i, t in corpus.items()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_words int, row string").repartition(3)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _near_groups(texts: dict[int, str | None]) -> tuple[dict[int, int], dict[int, int]]:
    """Set size and smallest reachable id of every text, from comparing all pairs."""
    def shingles(text):
        words = [w.lower() for w in _words(text)]
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in texts for b in texts
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group, before = {i: i for i in texts}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: len(s) for i, s in sets.items()}, group


def test_near_duplicates_equal_all_pairs(docs, corpus):
    sizes, group = _near_groups(corpus)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (sizes[i], group[i], group[i] == i) for i in corpus}
    assert group[11] == 8  # the edited copy


def test_near_duplicates_among_edited_copies(spark):
    """Copies with changed, added and cut words, and copies of those: many share buckets
    with the original without being similar to it, but are similar to each other."""
    draw, texts = random.Random(8), [_prose(120).split()]
    for _ in range(150):
        words = list(draw.choice(texts[:20]))
        for _ in range(draw.randint(1, 5)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        cut = draw.choice([0, 0, 5, 15])
        texts.append(words[cut:] + draw.choices(WORDS, k=draw.choice([0, 0, 8])))
    texts = {i: " ".join(words) for i, words in enumerate(draw.sample(texts, len(texts)))}
    _, group = _near_groups(texts)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group
    assert 1 < len(set(group.values())) < len(texts)


def test_exact_duplicates_equal_grouping(docs, corpus):
    got = {r["doc_id"]: r for r in exact_duplicates(docs, keep="largest").collect()}
    for i, text in corpus.items():
        same = [k for k, t in corpus.items() if (t or "") == (text or "")]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert got[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_exact_duplicates_of_very_common_texts(spark):
    """Copies spread over all slots, beside texts that only differ after a long common opening."""
    opening = "the same opening " * 10
    texts = ["common"] * 4000 + [None, ""] * 1500 + [opening + str(k // 3) for k in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(rows).collect()}
    first, size = {}, Counter(t or "" for t in texts)
    for k, text in enumerate(texts):
        first.setdefault(text or "", k)
    assert got == {k: (first[t or ""], size[t or ""], first[t or ""] == k) for k, t in enumerate(texts)}


def test_repeats_equal_counted_windows(docs, corpus):
    seen = Counter(tuple(w[k:k + 35]) for w in map(_words, corpus.values()) for k in range(len(w) - 34))
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        words = _words(corpus[r["doc_id"]])
        out = [any(seen[tuple(words[s:s + 35])] > 1 for s in range(max(0, k - 34), min(k, len(words) - 35) + 1))
               for k in range(len(words))]
        assert _words(r["text"]) == [w for w, gone in zip(words, out) if not gone]
        assert (r["n_words"], r["n_removed"], r["row"]) == (len(words), sum(out), "mine")


def test_quality_counts(docs, corpus):
    for r in quality_verdicts(docs).collect():
        words = _words(corpus[r["doc_id"]])
        seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = sum(any(seen[tuple(words[s:s + 8])] > 1 for s in range(max(0, k - 7), min(k, len(words) - 8) + 1))
                    for k in range(len(words)))
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), again)
        assert r["word_chars"] == sum(len(w.decode()) for w in words)
        assert r["base_failed"] == (len(words) < 20 or 100 * again > 30 * len(words))
        assert r["kept"] == (not r["base_failed"])


def test_token_store_and_packing_equal_direct_encoding(spark, docs, corpus, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in corpus.items()}
    write_tokens(docs, str(tmp_path / "store"), tokenizer_path(), end_id=0)
    start = 0
    for r in read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids[r["doc_id"]] + [0]
        assert r["start"] == start
        start += r["n_tokens"]
    sequences: dict[int, list] = {}
    done: Counter = Counter()
    for r in sorted(pack_documents(docs, tokenizer_path(), size=64).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        own = (ids[r["doc_id"]] + [2])[r["start"]:r["start"] + r["length"]]
        assert r["start"] == done[r["doc_id"]] and r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        assert r["length"] == 64 or r["piece"] == 0
        done[r["doc_id"]] += r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert done == {i: len(x) + 1 for i, x in ids.items()}
    for pieces in sequences.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64


def test_cut_texts_get_the_ids_of_whole_ones():
    """Made-up mixes of spaces, line breaks, signs and letters, NUL included."""
    bits = [" ", " ", "  ", "\n", "\t", "\r\n", "\x85", "\0", "\u180e", "a", "The", "é", "ß", "中", "²", "23", ".", ",",
            "'s", "$", "×", "🙂", "▁", "<|endoftext|>"]
    texts = ["".join(RNG.choices(bits, k=RNG.randint(0, 30))) for _ in range(3000)]
    tokens, pieces = encoder(tokenizer_path()), codec(model_path())
    for text, ids, piece_ids in zip(texts, tokens.encode(pa.array(texts)), pieces.encode(pa.array(texts))):
        assert ids.tobytes() == tokens.new_ids([text])[0]
        assert piece_ids.tobytes() == (pieces.new_ids([" " + text])[0] if text else b"")


def test_pieces_decode_to_the_same_text(docs, corpus):
    back = decode_texts(encode_texts(docs, model_path()), model_path())
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {i: t or "" for i, t in corpus.items()}


def test_label_and_move_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    scores, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.array([True, False, False, True, False, False, False])
    words, pairs, total = np.zeros((7, 3)), np.zeros((3, 3)), 0.0
    for path in product(range(3), repeat=7):
        links = [(path[k - 1], path[k]) for k in range(1, 7) if not first[k]]
        weight = np.exp(sum(scores[k, x] for k, x in enumerate(path)) + sum(moves[link] for link in links))
        total += weight
        words[np.arange(7), path] += weight
        for link in links:
            pairs[link] += weight
    expected = np.zeros((3, 3))
    np.testing.assert_allclose(marginals(scores, first, moves, expected), words / total)
    np.testing.assert_allclose(expected, pairs / total)


def test_languages_follow_their_words(docs):
    words = {"aa": ["kalo", "kamu", "kari"], "bb": ["strent", "brenst", "drunst"]}
    texts = [(" ".join(RNG.choices(words[x], k=40)), x) for x in words for _ in range(30)]
    model = train(*map(list, zip(*texts)))
    spark = docs.sparkSession
    rows = spark.createDataFrame([(1, "kamu kari kalo"), (2, "brenst strent"), (3, None), (4, "12 !?")],
                                 "doc_id int, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(rows, model).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    # More text than is labelled at once.
    long = spark.createDataFrame([(k, "kamu kari kalo " * 4000) for k in range(20)] + [(20, None), (21, "12 " * 90000)],
                                 "doc_id int, text string").coalesce(1)
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(long, model).collect()}
    assert got == {k: "aa" if k < 20 else "und" for k in range(22)}
    mixed, _ = model.word_probabilities(pa.array(["kamu kari kalo kari brenst strent drunst brenst"]))
    assert [model.labels[k] for k in mixed.argmax(axis=1)] == ["aa"] * 4 + ["bb"] * 4


def test_licenses(spark):
    rows = spark.createDataFrame([
        (1, "Licensed under the Apache License, Version 2.0. MIT License"), (2, None), (3, "cc by\ncc by"),
        (4, "SPDX-License-Identifier: GPL-3.0-only"), (5, "submit licenses")], "doc_id int, text string")
    got = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["labels"]) for r in find_licenses(rows).collect()}
    assert got == {1: (2, 3, 8, "apache,apache-2.0,mit"), 2: (0, None, None, ""), 3: (2, 0, 2, "cc-by"),
                   4: (0, None, None, "gpl-3.0"), 5: (0, None, None, "")}


def test_license_expressions_and_short_names(spark):
    cases = {
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit",
        "// SPDX-License-Identifier: GPL-2.0-or-later AND (BSD-3-Clause OR ISC)\n": "bsd-3-clause,gpl-2.0,isc",
        "SPDX-License-Identifier: MIT\nwritten for apache-2.0 servers": "mit",
        "dedicated to the public domain": "public-domain", "placed in the public domain": "public-domain",
        "GPLv3": "gpl-3.0", "under GPL v2": "gpl-2.0", "LGPLv2.1": "lgpl-2.1", "a public domain": "",
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string").withColumn("same", F.col("text"))
    assert {r["same"]: r["labels"] for r in find_licenses(rows).collect()} == cases


def test_licenses_in_wrapped_notices_and_comments(spark):
    cases = [
        ("Redistribution and use in source and\n# binary forms, with or without\n# modification, are permitted", "bsd"),
        ("Permission to use, copy, modify, and/or distribute this\nsoftware for any purpose with or\n without fee", "isc"),
        ("subject to the Mozilla Public\n// License, v. 2.0", "mpl-2.0"),
        (" * the GNU General Public License as published by\n * the Free Software Foundation, either version 3", "gpl-3.0"),
        ("GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1", "lgpl-2.1"),
        ("Permission is hereby granted, free of\n;; charge, to any person obtaining\n;; a copy", "mit"),
        ("under CC-BY-NC-SA 4.0", "cc-by-nc-sa"), ("BSD-3-Clause License", "bsd-3-clause"), ("MIT\u00a0License", "mit"),
        ("see https://www.gnu.org/licenses/old-licenses/gpl-2.0.html", "gpl"), ("SPDX-License-Identifier: MIT", "mit"),
        ("https://creativecommons.org/licenses/by-nc/4.0/", "cc-by-nc"), ("permit licensed parts", ""),
    ]
    rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id int, text string")
    for r in find_licenses(rows).collect():
        text, label = cases[r["doc_id"]]
        assert {d["label"] for d in r["detections"]} == ({label} if label else set()), text
        assert label in r["labels"].split(","), text
        if label == "cc-by-nc-sa":
            assert [text[d["start"]:d["end"]] for d in r["detections"]] == ["CC-BY-NC-SA 4.0"]


def test_page_text(spark):
    page = ("<title>t</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies here.</div><article>"
            "<h1>A &amp; B</h1><p>Short.<p>One  <b>two</b>\n three<script>x</script></p></article>"
            "<section id=comments><p>I liked this article a lot, thank you for it!</p></section>")
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x")], "page_id int, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_text(rows).collect()} == {
        1: "A & B\n\nShort.\n\nOne two three", 2: "", 3: ""}


def _main_blocks(page: str) -> list[str]:
    return [b for b in main_text(page).split("\n\n") if b]


def test_page_text_without_semantic_elements():
    """Headings, bylines and short paragraphs stay; links and lines between them go."""
    draw = random.Random(2)
    links = "".join(f"<li><a href=/{w}>{w}</a></li>" for w in WORDS[:4])
    for sizes in ((8, 4, 50, 30), (10, 2, 40, 15, 18, 9, 20, 12), (6, 25, 14, 11, 19), (7, 5, 100, 3, 60, 10)):
        text = [" ".join(draw.choices(WORDS, k=n)) for n in sizes]
        body = "".join(f"<p>{t}</p>" for t in text)
        assert _main_blocks(f"<div>{body}</div>") == text
        assert _main_blocks(f"<ul>{links}</ul><div>{body}</div><ul>{links}</ul><p>All rights kept here</p>") == text


def test_page_text_leaves_long_furniture_out():
    draw = random.Random(4)
    long = [" ".join(draw.choices(WORDS, k=n)) for n in (34, 45, 70, 120)]
    for text in long:
        for tag in ("footer", "div class=advert", "div id=comments"):
            end = tag.split()[0]
            page = f"<article><p>{long[0]}</p><p>Short end.</p></article><{tag}><p>{text}</p><p>Ann</p><p>{text}</p></{end}>"
            assert _main_blocks(page) == [long[0], "Short end."]


def test_page_text_inside_named_wrappers():
    text = "<header class=entry-header><h1>Title</h1></header><p>One two three.</p>"
    want = ["Title", "One two three."]
    assert _main_blocks(f"<div class='content-sidebar-wrap'><main>{text}</main><div class=sidebar>Side</div></div>") == want
    assert _main_blocks(f"<div id=has-banner><div><article class=post>{text}</article></div></div>") == want
    assert _main_blocks(f"<article>{text}<div class=comments><article>I agree.</article></div></article>") == want
    assert _main_blocks(f"<article>{text}</article><div id=comments><article class=comment>I agree.</article></div>") == want
    assert _main_blocks(f"<article>{text}</article><footer><article>Imprint</article></footer>") == want
    assert _main_blocks(f"<article><svg class='a>b' /><math/>{text}<svg><text>x</text></svg></article>") == want


@pytest.mark.parametrize("page", [
    "<nav><a href=/>Home</a></nav><article><h1>{0}</h1><p>{1}</p><ul><li><a href=/a>One</a></li><li><a href=/b>Two more"
    "</a></li></ul><p>{2}</p></article>",
    "<body><form id=aspnetForm><div class=nav><a href=/>Home</a></div><article><h1>{0}</h1><p>{1}</p><p>{2}</p></article>"
    "</form></body>",
    "<body><a name=top><h1>{0}</h1><p>{1}</p><p>{1}</p><p>{2}</p><div class=footer>All rights reserved</div></body>",
    '<article><div class="article-header"><h1>{0}</h1></div><p>{1}</p><p>{2}</p></article>',
    '<article><h1>{0}</h1><section id="related-work"><p>{1}</p></section><h2 id="search">Search</h2><p>{2}</p></article>',
])
def test_page_text_keeps_the_whole_article(page):
    title, long, end = "A title of five words", _prose(60), _prose(18)
    found = _main_blocks(page.format(title, long, end))
    assert [block for block in found if block in (title, long, end)] == [
        title, *([long] * page.count("{1}")), end]
    assert not {"Home", "All rights reserved"} & set(found)
    assert ("Search" in found) == ("Search" in page)


def test_no_leaf_of_the_page_tree_is_a_tie():
    def leaves(tree):
        return [tree] if isinstance(tree, float) else leaves(tree[2]) + leaves(tree[3])
    assert all(abs(share - 0.5) > 0.1 for share in leaves(default_tree()))


def test_empty_tables(docs, tmp_path):
    none = docs.where("false")
    write_tokens(none, str(tmp_path / "store"), tokenizer_path())
    for found in (near_duplicates(none), exact_duplicates(none), remove_repeats(none), quality_verdicts(none),
                  find_licenses(none), pack_documents(none, tokenizer_path()), encode_texts(none, model_path()),
                  extract_text(none, "text"), read_tokens(docs.sparkSession, str(tmp_path / "store"))):
        assert found.count() == 0
    assert docs.select(F.count("*")).first()[0] > 0


def test_strings_of_special_tokens_get_the_ids_of_the_library():
    from tokenizers import Tokenizer
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|><|endoftext|>\0b", "<|endoftext", "plain text, twice"]
    plain = Tokenizer.from_file(tokenizer_path())
    assert [ids.tolist() for ids in encoder(tokenizer_path()).encode(pa.array(texts))] == [
        plain.encode(text, add_special_tokens=False).ids for text in texts]
