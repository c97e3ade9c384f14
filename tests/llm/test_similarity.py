import re

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import near_duplicates, neighbours
from tests.llm.tables import ODD_TEXTS, documents, odd_documents


def groups_by_hand(texts, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_groups_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(400)])
    original = rng.choice(words, 120)
    passage = rng.choice(words, 40)
    texts = list(ODD_TEXTS)
    for changes in rng.integers(0, 9, 40):  # copies of one text, not all near to each other
        copy = original.copy()
        copy[rng.integers(0, 120, changes)] = "changed"
        texts.append(" ".join(copy))
    copy = original.copy()
    for place in range(0, 120, 5):  # each copy changes the one before it, far away from the original at last
        copy[place] = f"new{place}"
        texts.append(" ".join(copy))
    texts += [" ".join([*passage, *rng.choice(words, 25)]) for _ in range(40)]  # a shared passage is no copy
    template, answers = rng.choice(words, 90), [rng.choice(words, 30) for _ in range(8)]
    for k in range(40):  # one template filled in differently: copies only if the answers are nearly the same
        answer = answers[k % 8].copy()
        answer[rng.integers(0, 30)] = f"own{k}"
        texts.append(" ".join([*template[: 90 - k // 8], *answer]))
    found = near_duplicates.group(documents(spark, texts), size=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_hand(texts, 2)


def test_one_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = near_duplicates.deduplicate(docs)
    assert kept.columns == docs.columns or set(kept.columns) == set(docs.columns)
    expected = {g for _, g in groups_by_hand(ODD_TEXTS, 5).values()}
    assert {r["doc_id"] for r in kept.collect()} == expected
    assert near_duplicates.group(docs.limit(0)).count() == 0


def test_neighbours_match_a_full_search(spark):
    rng = np.random.default_rng(6)
    vectors = [v.tolist() for v in rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))]
    vectors[100:140] = [vectors[100]] * 40  # a vector with many copies
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).collect()
    matrix = np.array(vectors, np.float32).astype(float)
    hits = 0
    for query in range(0, 1500, 20):
        score = (matrix * matrix[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != query][:10]
        own = sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r["score"] for r in own], score[[r["vec_id"] for r in own]])
        hits += len({r["vec_id"] for r in own} & set(order))
    assert len(rows) == 750 and hits >= 0.95 * 750
    assert neighbours.nearest(table.limit(0), F.lit(True), 10).count() == 0
