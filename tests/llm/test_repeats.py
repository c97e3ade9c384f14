"""Repeated passages go, byte for byte as a search of all windows finds them."""

import random
import re
from collections import Counter

import pytest

from shelfwise.llm import repeats
from tests.llm.tables import odd_documents


def plain(rows, length):
    windows = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    for key, t in rows:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if windows[t[i : i + length]] > 1:
                gone[i : i + length] = b"x" * length
        yield key, len(t), gone.count(b"x"), len(re.findall(b"x+", gone)), bytes(c for c, g in zip(t, gone, strict=True) if not g)


def compare(docs, length):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    found = [(*r[:4], bytes(r[4])) for r in map(tuple, repeats.remove_repeats(docs, length).collect())]
    assert sorted(found, key=str) == sorted(plain(rows, length), key=str)


@pytest.mark.parametrize("surroundings", [3, 10_000])
def test_all_repeated_passages_go(spark, monkeypatch, surroundings):
    monkeypatch.setattr(repeats, "SURROUNDINGS", surroundings)
    monkeypatch.setattr(repeats, "SLAB_BYTES", 5_000)
    random.seed(surroundings)

    def text(n):
        return "".join(random.choice("abcd éß") for _ in range(n))

    shared = [text(random.randint(5, 90)) for _ in range(12)]
    rows = [(i, "".join(random.choice([text(random.randint(1, 40)), random.choice(shared)]) for _ in range(random.randint(0, 14)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "a" * 300), (203, "ab" * 400), (204, rows[3][1]), (204, rows[3][1]), (None, rows[3][1])]
    compare(spark.createDataFrame(rows, "doc_id long, text string"), 30)


def test_odd_rows_and_no_rows(spark):
    docs = odd_documents(spark)
    compare(docs, 200)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_texts_with_one_hash_are_told_apart(monkeypatch):
    # made up: a hash that is the same for all bytes
    monkeypatch.setattr(repeats.PrefixHashes, "of", lambda self, starts, ends: ends - starts)
    data = repeats.np.frombuffer(b"banana", repeats.np.uint8)
    order, shared = repeats.Suffixes(data, repeats.np.arange(6), repeats.np.full(6, 6)).ranked()
    assert order.tolist() == [5, 3, 1, 0, 4, 2] and shared.tolist() == [0, 1, 3, 0, 0, 2]
