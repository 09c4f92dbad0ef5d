"""Repeated lines, source audit and ranked search against brute force, on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from tarmac.llm import ranked_search, repeated_lines

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
# Made-up texts: missing, empty, blank, other scripts, capitals beyond ASCII, and a very long one.
ODD = [None, "", " \n\t", "\n\n", "ÀB c \U0001f600 ß", "x\r\nX \n\x0bx", "long " * 20_000]


def _documents(seed=5):
    """Made-up documents: few different words, shared lines, repeated rows, missing ids, languages and sources."""
    rng = random.Random(seed)
    lines = [" ".join(f"{rng.choice('aébÉcD')}{rng.randrange(30)}" for _ in range(rng.randint(0, 8))) for _ in range(60)]
    texts = ["\n".join(rng.choice([" ", "\t", ""]) + rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    rows = [(i, t, rng.choice(["xx", "yy", None]), rng.choice(["s1", "s2", "S", ""]), "clash") for i, t in enumerate(texts + ODD)]
    return rows + rows[:20] + [(900 + i, *rows[3][1:]) for i in range(12)] + [(None, texts[5], "xx", None, "clash")] * 2


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines string").repartition(5)


@pytest.mark.parametrize("min_documents,min_chars", [(10, 1), (4, 0), (3, 6)])
def test_lines_equal_brute_force(docs, rows, min_documents, min_chars):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    texts = [(r[0], (r[1] or "").split("\n")) for r in rows]
    within = Counter(k for _, lines in texts for k in {key(x) for x in lines})
    goes = lambda line: len(key(line)) >= min_chars and within[key(line)] >= min_documents
    want = [(i, "\n".join(x for x in lines if not goes(x)), len(lines), sum(map(goes, lines))) for i, lines in texts]
    cleaned = repeated_lines.drop_repeated_lines(docs, min_documents, min_chars)
    assert cleaned.columns == ["doc_id", "text", "lang", "source", "n_lines", "n_dropped"]
    got = cleaned.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr) and any(w[3] for w in want)


@pytest.mark.parametrize("leaf,block_terms", [(128, 30_000), (4, 25)])
def test_search_equals_brute_force(spark, monkeypatch, docs, rows, leaf, block_terms):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    split = lambda text: Counter(t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
    found = [(r[0], split(r[1])) for r in rows if split(r[1])]
    words, within = sum(sum(c.values()) for _, c in found), Counter(t for _, c in found for t in c)
    items = [(1, rows[0][1]), (2, rows[7][1] + " unheard"), (3, None), (4, "."), (5, "unheard"), (None, rows[9][1]), (6, rows[11][1]), (6, "É1 a2 a2")]
    want = []
    for item, text in items:
        scored = []
        for doc, counts in found:
            room = 10 + 90 * sum(counts.values()) * len(found) // words
            score = sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * within[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * room))
                        for t in split(text) if t in counts)
            scored += [(-score, doc is None, doc)] * (score > 0)
        want += [(item, n, doc, -score) for n, (score, _, doc) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:10], 1)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.rank_documents(docs, asked).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
