"""Spelling variants against a comparison of all words; the words are made up."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np

from farelake.llm import queries, spelling
from farelake.llm.spelling import spelling_variants, word_counts


def edits(word: str, letters: str) -> set[str]:
    """All strings one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def expected(counts: dict[str, int], times: int = 5) -> set[tuple]:
    letters = "".join(sorted(set("".join(counts))))
    form, near = {}, {}
    for word, n in counts.items():
        found = [w for w in edits(word, letters) if w in counts]
        near[word] = len(found)
        top = min(found, key=lambda w: (-counts[w], w), default=None)
        form[word] = top if top and counts[top] >= times * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, near[w], counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(2)
    base = ["".join(draw.choice(list("abcdé"), n)) for n in draw.integers(6, 10, 300)]
    words = {w: int(n) for w, n in zip(base, draw.integers(5, 9, 300))}
    for i, word in enumerate(list(words)):
        for edit in draw.choice(sorted(edits(word, "abcdéÿ÷")), 6):
            words.setdefault(str(edit), int(5 * 6 ** (i % 5)))
    words |= {"x" * 3000: 7, "x" * 3001: 70, "abcdef": 5, "abcdeg": 25, "abcdeh": 125, "abcdei": 125}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    for size in (50, 4096):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", size)
        assert {tuple(r) for r in spelling_variants(table).collect()} == expected(words)
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    rows = [(1, "Straße STRASSE-straße ÉCOLE école\nschool"), (1, "Straße STRASSE-straße ÉCOLE école\nschool"),
            (2, None), (3, ""), (None, "strasse"), (4, "ab" * 50_000 + " 12 strasse")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, run int")
    found = {r.word: r.n for r in word_counts(docs, queries.F.col("run"), 6, 1).collect()}
    assert found == {"straße": 4, "strasse": 4, "school": 2, "ab" * 50_000: 1}


def test_document_words_equal_brute_force(spark, sf001):
    counts: Counter = Counter()
    for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{row.doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {tuple(r) for r in queries.word_variants(spark, sf001).collect()} == expected(words)
