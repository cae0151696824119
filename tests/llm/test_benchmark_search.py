"""The benchmark search against plain edit distances, and on texts that repeat themselves."""

import random
import string
import time

import numpy as np

from fieldbook.llm import decontamination


def fewest_edits(segment, text):
    """Least edit distance between ``segment`` and any part of ``text``."""
    costs = np.zeros(len(text) + 1, np.int64)
    for letter in segment:
        changed = np.append(costs[0] + 1, np.minimum(costs[:-1] + (text != letter), costs[1:] + 1))
        costs = np.minimum.accumulate(changed - np.arange(len(changed))) + np.arange(len(changed))
    return costs.min()


def test_search_equals_edit_distances(monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_CHARS", 400)
    rng = random.Random(11)
    items = [(i, "".join(rng.choices(string.ascii_lowercase, k=size))) for i, size in enumerate((40, 60, 75, 130, 260))]
    index = decontamination.build_index(items)
    found_some = 0
    for _ in range(150):
        passage = list(rng.choice(items)[1])
        start = rng.randint(0, len(passage) // 2)
        passage = passage[start : start + rng.randint(30, 260)]
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randint(0, 1)] = rng.choices(string.ascii_lowercase, k=rng.randint(0, 1))
        filler = rng.choices(string.ascii_lowercase, k=rng.randint(0, 900))
        at = rng.randint(0, len(filler))
        text = "".join(filler[:at] + passage + filler[at:])
        codes = np.array([ord(letter) for letter in text])
        want = {
            int(item_id)
            for item_id, segment, size, budget in zip(index.item_ids, index.segments, index.sizes, index.budgets)
            if fewest_edits(segment[:size].astype(np.int64), codes) <= budget
        }
        assert {leak[0] for leak in decontamination.find_leaks(text, index)} == want
        found_some += bool(want)
    assert found_some > 40


def test_repetitive_texts_take_seconds():
    line = "The quick brown fox jumps over the lazy dog near the river bank. "
    index = decontamination.build_index([(1, line * 60), (2, "something else entirely " * 4)])
    began = time.monotonic()
    text = line * 15_000
    [(item_id, start, end, edits)] = decontamination.find_leaks(text, index)
    assert (item_id, start, edits) == (1, 0, 0) and end > len(text) - len(line)
    assert time.monotonic() - began < 60
