"""Spelling variants against plain comparison of all words; the words are made up for the test."""

import random
import re
from collections import Counter

import pytest

from meterline.llm.spelling import near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    count = Counter(w for x in texts if x for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), x)))
    words = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, words[w], len(near[w]), words.get(form[w])


@pytest.mark.parametrize("letters, seed", [("ab", 1), ("abcé", 2), ("abcdefghij", 3)])
def test_variants_match_comparison_of_all_words(spark, letters, seed):
    draw = random.Random(seed)
    stems = ["".join(draw.choices(letters, k=draw.randint(5, 9))) for _ in range(60)]
    words = []
    for _ in range(6000):
        word = draw.choice(stems[: draw.choice((5, 20, 60))])
        if draw.random() < 0.3:
            i = draw.randrange(len(word))
            word = word[:i] + draw.choice(["", draw.choice(letters), word[i] + draw.choice(letters)]) + word[i + 1 :]
        words.append(draw.choice((word, word.upper() if word.isascii() else word, word)))
    texts = [" ".join(words[i : i + 50]) for i in range(0, 6000, 50)] + [None, "", " - 12 ", "1 2 3, Āā"]
    docs = spark.createDataFrame([(x, "clash") for x in texts], "text string, word string").repartition(3)
    got = [(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()]
    assert sorted(got, key=str) == sorted(expected(texts), key=str)


def test_forms_are_followed_to_the_last(spark):
    docs = spark.createDataFrame([("planes " * 5 + "planet " * 25 + "plamet " * 125,)], "text string")
    assert {r.word: (r.form, r.root) for r in spelling_variants(docs).collect()} == {
        "planes": ("planet", "plamet"), "planet": ("plamet", "plamet"), "plamet": (None, "plamet")}


def test_repeated_bigrams_do_not_hide_a_pair(spark):
    words = ["aaaaaa", "aaaaaaa", "aaabaaa", "ababab", "bababa", "abababa", "aabbab"]
    found = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).select("word", "other").collect()}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_no_documents_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
