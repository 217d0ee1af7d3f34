"""Periodic runs against a search that compares every word with every later one."""

from __future__ import annotations

import random

from enerlake.llm.periods import collapse_runs


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs (start, period, length), by trying every period."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            if words[i] != words[i + period]:
                i += 1
                continue
            first = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - first + period
            root = words[first:first + period]
            shorter = any(period % d == 0 and root == root[:d] * (period // d) for d in range(1, period))
            if length >= max(12, 2 * period) and not shorter:
                found.append((first, period, length))
    return sorted(found)


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_those_of_a_full_search(documents):
    rng = random.Random(5)
    texts = []
    for i in range(80):
        size, n = rng.choice([1, 2, 3, 50, 1000]), rng.choice([0, 1, 11, 12, 13, 40, 150, 500, 900])
        words = [f"w{rng.randrange(size)}" for _ in range(n)]
        for _ in range(rng.choice([0, 1, 2, 4])):  # passages that repeat themselves, some nested in others
            if n > 20:
                period, start = rng.choice([1, 2, 3, 7, 15, 16, 17, 40, 64, 130, 500]), rng.randrange(n)
                end = min(n, start + int(period * rng.choice([1.5, 2, 2.5, 6, 40])))
                for j in range(start + period, end):
                    words[j] = words[j - period]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts.append(" ".join(f"w{i % 300}" if i > 50 else "start" for i in range(1000)))
    found = {r["doc_id"]: r for r in collapse_runs(documents(texts)).collect()}
    assert len(found) == len(texts)
    longest = 0
    for i, text in enumerate(texts):
        expected = runs_of(text.split())
        assert [tuple(r) for r in found[i]["runs"]] == expected, i
        assert found[i]["collapsed"] == collapsed(text.split(), expected)
        longest = max([longest, *(p for _, p, _ in expected)])
    assert longest > 256


def test_long_texts_and_one_word_repeated(documents):
    words = [f"w{i}" for i in range(30_000)]
    texts = [" ".join(words * 6 + words[:17]), "no " * 400_000]
    long, same = sorted(collapse_runs(documents(texts)).collect(), key=lambda r: r["doc_id"])
    assert [tuple(r) for r in long["runs"]] == [(0, 30_000, 180_017)]
    assert long["collapsed"] == " ".join(words)
    assert [tuple(r) for r in same["runs"]] == [(0, 1, 400_000)] and same["collapsed"] == "no"


def test_odd_rows(odd, documents):
    rows = collapse_runs(odd).collect()
    assert len(rows) == odd.count()
    assert [[tuple(r) for r in row["runs"]] for row in rows if row["runs"]] == [[(0, 4, 12)]]
    once = {6: "ÀÉ ß 漢字 🙂"}
    assert sorted(r["collapsed"] for r in rows) == sorted(
        once.get(r["doc_id"], " ".join((r["text"] or "").split())) for r in odd.collect())
    clashing = collapse_runs(odd.withColumnRenamed("source", "Runs").withColumnRenamed("lang", "period"))
    assert clashing.columns == ["doc_id", "text", "period", "n_chars", "runs", "collapsed"]
    assert clashing.count() == odd.count()
    assert collapse_runs(documents([])).count() == 0


def test_rows_with_the_same_id_and_text(documents):
    text = "one two three " * 5
    rows = collapse_runs(documents([(1, text), (1, text), (1, "else"), (None, text)])).collect()
    assert sorted(r["collapsed"] for r in rows) == ["else", "one two three", "one two three", "one two three"]
    assert sorted(len(r["runs"]) for r in rows) == [0, 1, 1, 1]
