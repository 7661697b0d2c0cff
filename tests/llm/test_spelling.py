"""Near words and their forms against comparing every two words."""

import random
from collections import Counter

import pytest

from ledgerline.llm import spelling
from ledgerline.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    return any(long[:i] + long[i + 1 :] == (short if len(long) > len(short) else short[:i] + short[i + 1 :]) for i in range(len(long)))


def made_up_words(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(n)]
    return {w: rng.choice([2, 3, 30, 31, 300, 4000]) for w in words} | {"a" * 300: 5, "a" * 299: 50, "a" * 150 + "b" + "a" * 149: 5}


@pytest.mark.parametrize("tile", [8_192, 7])
def test_near_words_equal_comparing_all(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "CELLS", 50)
    words = made_up_words(250, 2)
    found = [tuple(r) for r in near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()]
    expected = {(a, words[a], b, words[b]) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len(expected) and set(found) == expected


def test_forms_and_roots(spark):
    words = made_up_words(250, 3)
    forms = {}
    for a, n in words.items():
        near = sorted((b for b in words if one_edit(a, b)), key=lambda b: (-words[b], b))
        forms[a] = (near[0] if near and words[near[0]] >= 10 * n else None, len(near))

    def root(w):
        return root(forms[w][0]) if forms[w][0] else w

    expected = {(w, form, root(w), words[w], near, words.get(form)) for w, (form, near) in forms.items()}
    found = {tuple(r) for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)).collect()}
    assert found == expected
    assert any(r[1] and r[1] != r[2] for r in found)


def test_words_of_odd_texts(spark):
    texts = ["Straßen straßen STRAßEN", "ÀBCDEFG àbcdefg Àbcdefg", None, "", "short " * 9, "x1abcdefgh-abcdefgh", "letters" * 20_000, "letters" * 20_000]
    docs = spark.createDataFrame([(t, "mine", 1) for t in texts], "text string, run string, n int")
    assert {tuple(r) for r in word_counts(docs).collect()} == {("straßen", 3), ("Àbcdefg", 2), ("abcdefgh", 2), ("letters" * 20_000, 2)}
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0
    assert Counter(r.n for r in word_counts(docs, 1, 1).collect())[9] == 1
