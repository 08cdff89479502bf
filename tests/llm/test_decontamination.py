"""Benchmark overlap against a search of every window, on texts made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from fleetgap.llm import decontamination as D


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, window):
    words = _words(text)
    hit, found, longest = set(), set(), 0
    for item, other in items:
        own = _words(other)
        size = min(window, len(own))
        for j in range(len(own) - size + 1 if own else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == own[j : j + size]:
                    n = size
                    while i + n < len(words) and j + n < len(own) and words[i + n] == own[j + n]:
                        n += 1
                    longest = max(longest, n)
                    hit.update(range(i, i + size))
                    found.update([] if item is None else [item])
    return len(words), hit, found, longest


@pytest.mark.parametrize("window", [1, 3, 13])
def test_every_window_is_found(window):
    rng = random.Random(window)
    # Few different words, so that passages repeat within and between items.
    vocabulary = ["a", "B", "ç", "x9", "unknown"] if window > 1 else [f"w{i}" for i in range(40)]

    def text(most: int) -> str:
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(most)))

    items = [(i, text(30).replace("unknown", "a")) for i in range(25)] + [(None, "x9 x9 B"), (3, "a"), (4, None), (5, " . ")]
    items += [(i + 50, other) for i, (_, other) in enumerate(items[:3])]
    if window > 3:
        items = [(i, other) for i, other in items if len(_words(other)) > 6]
    docs = [f"{text(40)} {rng.choice(items)[1] or ''} {text(5)}" for _ in range(60)] + [None, "", "-", items[0][1]]
    found = D.search_shard(docs, D.BenchmarkSuffixes(items, window))
    for text_, (n, spans, own, longest) in zip(docs, found, strict=True):
        hit = {i for a, b in spans for i in range(a, b)}
        assert (n, hit, set(own), longest) == _expected(text_, items, window)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_suffixes_are_in_order():
    ids = np.array([2, 1, 2, 1, 2, 0, 1, 2, 1, 0], np.uint32)
    want = sorted(range(10), key=lambda i: ids[i:].tolist())
    assert D.suffix_order(ids, 10).tolist() == want


def test_memory_does_not_grow_with_the_length_of_items():
    rng = random.Random(1)
    vocabulary = [f"{i:x}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=4000))) for i in range(20)]
    text = " ".join(rng.choices(vocabulary, k=500_000))
    tracemalloc.start()
    found = D.search_shard([text, items[7][1]], D.BenchmarkSuffixes(items, 13))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[1] == (4000, [(0, 4000)], [7], 4000) and found[0][1] == []
    assert peak < 100 * len(text)
