"""Spelling variants against comparing all words with all."""

import itertools
import random

import numpy as np
import pytest

from shoplake.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1 :] or len(a) == len(b) and a[k + 1 :] == b[k + 1 :])


def made_up_words():
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randrange(2, 9))) for _ in range(700)}
    return sorted(words | {"a" * 400, "a" * 401, "x" + "a" * 400})


def test_words_one_edit_apart_are_found_in_a_scan():
    words = made_up_words()
    points = np.array([ord(c) for w in words for c in w])
    sizes = np.array([len(w) for w in words])
    places = np.arange(len(words)) // 100
    a, b = spellings.one_edit_apart(points, np.cumsum(sizes) - sizes, sizes, places)
    want = {(i, j) for i, j in itertools.permutations(range(len(words)), 2) if places[i] == places[j] and one_edit(words[i], words[j])}
    assert len(a) == len(want) and set(zip(a.tolist(), b.tolist())) == want


@pytest.mark.parametrize("part", [spellings.PART_WORDS, 16])
def test_forms_and_roots(spark, monkeypatch, part):
    monkeypatch.setattr(spellings, "PART_WORDS", part)
    counts = {w: 3 ** (k % 9) for k, w in enumerate(made_up_words())}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    found = {r["word"]: tuple(r)[1:] for r in spellings.group_spellings(table, times=3).collect()}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(own, key=lambda x: (-counts[x], x), default=None) for w, own in near.items()}
    form = {w: f if f and counts[f] >= 3 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert found == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Colour colour, ÉTUDIER études x2y"), (2, None), (3, ""), (4, "colour ÉTUDIER")], "doc_id long, text string")
    found = spellings.count_words(docs, min_letters=6)
    assert {tuple(r) for r in found.collect()} == {("colour", 3), ("Étudier", 2)}
    assert spellings.group_spellings(spellings.count_words(docs.limit(0))).count() == 0
