import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import class_model
from tests.llm.tables import ODD_TEXTS, documents, odd_documents


def test_counts_are_exact_and_classes_help_on_held_out_texts(spark):
    rng = np.random.default_rng(8)
    kinds = [np.array([f"{k}{i}" for i in range(60)]) for k in ("a", "b")]  # two invented languages
    texts = [*ODD_TEXTS, *(" ".join(rng.choice(kinds[i % 2], 50)) for i in range(200))]
    rows = class_model.score(documents(spark, texts), learn=F.col("doc_id") % 5 != 0).collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for t in texts]
    count = Counter(w for i, own in enumerate(tokens) if i % 5 for w in own)
    total = sum(count.values())
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in count for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own), rel_tol=1e-9)
        assert math.isfinite(r["score"]) and r["score"] < 0
    held = [r for r in rows if r["doc_id"] % 5 == 0 and r["doc_id"] >= len(ODD_TEXTS)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 0.1 * sum(r["n_tokens"] for r in held)


def test_the_model_does_not_depend_on_how_the_table_is_split(spark):
    rng = np.random.default_rng(5)
    common = [np.array([f"{k}{i}" for i in range(40)]) for k in ("a", "b")]
    rare = np.array([f"r{i}" for i in range(4000)])  # too rare to be clustered by exchange
    texts = []
    for i in range(600):
        text = rng.choice(common[i % 2], 60)
        text[::6] = rng.choice(rare[i % 2 :: 2], 10)
        texts.append(" ".join(text))
    docs = documents(spark, texts)
    one, many = ({r["doc_id"]: r["score"] for r in class_model.score(docs.repartition(n, "doc_id"), F.col("doc_id") % 5 != 0).collect()} for n in (1, 7))
    assert len(one) == len(texts)
    assert all(math.isclose(one[i], many[i], rel_tol=1e-9) for i in one)


def test_exchange_finds_classes():
    follows = np.zeros((10, 10))
    follows[2:6, 6:] = follows[6:, 2:6] = 50  # two kinds of words that take turns
    classes = class_model.exchange(follows, 2, classes=2)
    assert len(set(classes[2:6])) == len(set(classes[6:])) == 1 and classes[2] != classes[6]


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert class_model.score(docs, F.lit(True)).count() == docs.count()
    assert class_model.score(docs.limit(0), F.lit(True)).count() == 0
    assert all(math.isfinite(r["score"]) for r in class_model.score(docs, F.lit(False)).collect())
