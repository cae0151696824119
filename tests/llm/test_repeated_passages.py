"""Removal of passages that repeat across documents, against a search of every window."""

import random

import numpy as np
import pytest

from fieldbook.llm import repeated_passages


def brute_force(rows, window=50):
    """doc_id, words, words removed and words left of each row, from all windows of all rows."""
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            key = tuple(words[start : start + window])
            first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for doc_id, words in split:
        gone = [False] * len(words)
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if first[tuple(words[start : start + window])] < doc_id:
                gone[start : start + window] = [True] * window
        kept = b" ".join(word for word, away in zip(words, gone) if not away).decode()
        out.append((doc_id, len(words), sum(gone), kept))
    return sorted(out, key=str)


def made_up_documents():
    """Unlike texts with passages, copies and edits in common, one passage in half of them."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [rng.choices(vocabulary, k=size) for size in (49, 50, 51, 70, 130)]
    rows = []
    for doc_id in range(120):
        words = rng.choices(vocabulary, k=rng.randint(0, 120))
        for passage in rng.sample(passages, k=rng.randint(0, 3)) + [passages[3]] * (doc_id % 2):
            at = rng.randint(0, len(words))
            words[at:at] = passage
        rows.append((doc_id, rng.choice([" ", "\n", "  \t"]).join(words)))
    rows += [(200 + i, rows[i][1]) for i in range(10)]
    rows += [(300 + i, " ".join(["same"] * size)) for i, size in enumerate((49, 50, 51, 200, 3))]
    rows += [(400, None), (401, ""), (402, " \n"), (None, rows[7][1]), (403, "été " * 60), (404, "été " * 60)]
    # one id for two texts, and a row that is there twice
    return rows + [(5, rows[9][1]), (9, rows[9][1]), (9, rows[9][1])]


@pytest.mark.parametrize("block_texts", [256, 4])
def test_repeats_equal_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(repeated_passages, "BLOCK_TEXTS", block_texts)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS spans", "1 AS place")
    found = repeated_passages.without_repeats(docs)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows)
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_windows_across_factor_boundaries_are_found():
    # a reference ends the first factor in the middle of a window that another one holds whole
    text = np.arange(1, 85, dtype=np.uint64)
    left, right = text.copy(), text.copy()
    left[40:] = 900
    right[:20] = 901
    right[75:] = 902
    ends = repeated_passages.reach(text, np.array([left, right]))
    spans = repeated_passages.repeated_spans(ends)
    assert ends[0] == 40 and set().union(*(range(*span) for span in spans)) == set(range(20, 75))
    assert repeated_passages.repeated_spans(repeated_passages.reach(text, np.array([left]))) == []
