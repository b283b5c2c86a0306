"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from playtrace.llm import collocations
from playtrace.llm.phrase_trie import NOWHERE, ROOT, TrieLevel


def plain(rows, best):
    """All phrases of each language counted in memory."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= 10 and not (len(p) == 2 and any(
                    100 * n >= 50 * a and n >= 10 and p in (q[:2], q[1:]) for q, n in f.items() if len(q) == 3)):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            yield lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(2)
    names = ["New", "york", "Ünï", "éa", "Éa", "\x1c", "of", "the", "a-b", "日本"]
    weights = [9, 9, 3, 3, 1, 1, 20, 30, 2, 4]
    made = [(dice.choice(["en", "en", "fr", None]), "".join(
        w + dice.choice([" "] * 9 + ["\t", "  ", ". ", ",", "\n", "\r\n", "?! "]) for w in dice.choices(names, weights, k=dice.randrange(60))))
        for _ in range(120)]
    return made + made[:20] + [("en", None), (None, None), ("xx", " .\n"), ("en", "new york city " * 3000), ("en", "q" * 9000), ("und", "of the the " * 30)]


@pytest.mark.parametrize("best,in_trie", [(2000, 8_000_000), (7, 8_000_000), (2000, 60)])
def test_collocations(spark, rows, monkeypatch, best, in_trie):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", in_trie)
    frame = spark.createDataFrame([(*r, 1, "k") for r in rows], "lang string, text string, n long, key string").repartition(3)
    assert sorted(map(tuple, collocations.collocations(frame, best).collect())) == sorted(plain(rows, best))


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_trie_levels():
    dice = np.random.default_rng(4)
    words = np.unique(dice.integers(0, 2**64, 20_000, np.uint64))
    level = TrieLevel(ROOT, words)
    states = level.follow(ROOT, words)
    assert len(np.unique(states)) == len(words) and states.min() >= 0
    assert (level.follow(ROOT, words + np.uint64(1)) == NOWHERE).all()
    # One state with very many steps, others with few.
    steps = np.unique(np.stack((np.where(dice.random(50_000) < 0.4, states[7], dice.choice(states, 50_000)), dice.integers(0, len(words), 50_000))), axis=1)
    second = TrieLevel(steps[0], words[steps[1]])
    assert len(np.unique(second.follow(steps[0], words[steps[1]]))) == steps.shape[1]
    assert (second.follow(np.full(9, NOWHERE), words[:9]) == NOWHERE).all()
