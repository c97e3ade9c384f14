from collections import Counter, defaultdict

import pytest

from shelfwise.llm import sharding
from tests.llm.tables import odd_documents


@pytest.mark.parametrize("range_rows", [7, 100_000])
def test_shards_share_the_mixture(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    docs = spark.range(1003).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 = 1 THEN NULL ELSE 's' || id % 5 END AS source")
    rows = sharding.interleaved_shards(docs, 10, of=docs["source"]).collect()
    assert {r["doc_id"] for r in rows} == set(range(1003)) and len(rows) == 1003
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {100, 101}
    for source, n in Counter(r["of"] for r in rows).items():
        own = Counter(r["shard"] for r in rows if r["of"] == source)
        assert all(abs(own[k] - n / 10) <= 2 for k in range(10)), source


def test_odd_rows_few_rows_and_no_rows(spark):
    docs = odd_documents(spark)
    rows = sharding.interleaved_shards(docs, 40).collect()
    assert len(rows) == docs.count() == len({r["shard"] for r in rows}) and {r["slot"] for r in rows} == {0}
    assert sharding.interleaved_shards(docs.limit(0), 40).count() == 0


def test_the_same_seed_gives_the_same_shards(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "'a' AS source")
    first, again = (set(map(tuple, sharding.interleaved_shards(docs.repartition(n), 7).collect())) for n in (2, 5))
    assert first == again
