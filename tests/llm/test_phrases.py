"""Phrases against plain counting; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterline.llm import phrases as module
from meterline.llm.phrases import phrases
from meterline.llm.trie import DoubleArrayTrie


def expected(rows, least, most):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        found = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            longer = [b for q, b in frequent.items() if len(q) > len(p)
                      and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * b >= 80 * a for b in longer):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["The", "the", "of", "a", "é", "\x01x", "new", "york", "city", "Ünion", "-", "\U0001F600", *(f"w{i}" for i in range(40))]
    fixed = ["new york city", "a b c d e", "york city of the", "the the the the the", "é ü"]
    made = []
    for i in range(400):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words[: draw.choice((4, 50))]) for _ in range(draw.randint(0, 60))]
        made.append((draw.choice(["en", "de", None, "und", "", "x\ny"]),
                     "".join(x + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "; "]) for x in parts)))
    return [*made, made[0], ("en", None), ("fr", ""), (None, " . ")]


@pytest.mark.parametrize("least, most, trie_bytes", [(30, 2000, 1 << 23), (5, 40, 2000)])
def test_phrases_match_plain_counting(spark, rows, least, most, trie_bytes):
    docs = spark.createDataFrame([(*x, "clash") for x in rows], "lang string, text string, phrase string").repartition(3)
    got = sorted(tuple(r) for r in phrases(docs, least, most, trie_bytes).collect())
    assert got == sorted(expected(rows, least, most)) and len(got) > 20


def test_tries_hold_only_chosen_phrases_and_their_parts(spark, rows, monkeypatch):
    held, count = [], module.count_phrases
    monkeypatch.setattr(module, "count_phrases", lambda docs, wanted, size: held.append(wanted.count()) or count(docs, wanted, size))
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = phrases(docs, 5, 2).collect()
    assert len(found) > 5 and held[0] <= 7 * len(found)


def test_no_documents_have_no_phrases(spark):
    assert phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_finds_every_key_and_nothing_else():
    draw = random.Random(6)
    keys = sorted({bytes(draw.choices(b"abcdefgh" if draw.random() < 0.5 else range(1, 256), k=draw.randint(1, 9))) for _ in range(20_000)})
    trie = DoubleArrayTrie(np.frombuffer(b"".join(keys), np.uint8), np.cumsum([len(x) for x in keys]))
    assert [trie.key[trie.walk(x)] for x in keys] == list(range(1, len(keys) + 1))
    known = set(keys)
    for _ in range(5000):
        other = bytes(draw.choices(b"abcdefgh", k=draw.randint(1, 9)))
        state = trie.walk(other)
        assert (state >= 0 and trie.key[state] > 0) == (other in known)
