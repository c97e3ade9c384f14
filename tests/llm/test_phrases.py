"""Collocations equal those that plain counting of all phrases finds."""

import random
import re
from collections import Counter

import pytest

from shelfwise.llm import phrases
from tests.llm.tables import odd_documents


def plain(rows, least, best):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    within = {(p[0], *p[i : i + n]) for p, a in candidates.items() for n in range(2, len(p) - 1) for i in range(1, len(p) - n + 1) if count[p[0], *p[i : i + n]] <= a}
    found = {}
    for p, a in candidates.items():
        if p not in within:
            cuts = [(1000 * a * total[p[0]] // (count[p[:k]] * count[p[0], *p[k:]]), k) for k in range(2, len(p))]
            score, k = min(cuts)
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), count[p[:k]], count[p[0], *p[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for lang, own in found.items() for i, (s, a, p, left, right) in enumerate(sorted(own)[:best])}


@pytest.mark.parametrize("room", [50, 400_000])
def test_equals_plain_counting(spark, monkeypatch, room):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", room)
    monkeypatch.setattr(phrases, "CONTAINER", 4)
    random.seed(room)
    words = ["a", "b", "C", "d-d", "Öl", "x\xa0y", "new york", "of the same kind", "e,", "f\n", "\tg."]
    rows = [(random.choice(["en", "en", "de", None]), " ".join(random.choices(words, k=random.randint(0, 60)))) for _ in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = [tuple(r) for r in phrases.collocations(docs, 5, 80).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 5, 80)


def test_odd_rows_and_no_rows(spark):
    docs = odd_documents(spark).withColumn("lang", phrases.F.col("source")).withColumn("phrase", phrases.F.lit(1))
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    assert {tuple(r) for r in phrases.collocations(docs, 2, 20).collect()} == plain(rows, 2, 20)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_a_task_hands_over_each_phrase_once(spark, monkeypatch):
    handed = spark.sparkContext.accumulator(0)
    frame = type(spark.range(1))
    plain_map = frame.mapInArrow

    def counting_map(rows, function, schema):
        def run(batches):
            for batch in function(batches):
                handed.add(batch.num_rows)
                yield batch

        return plain_map(rows, run, schema)

    monkeypatch.setattr(frame, "mapInArrow", counting_map)
    text = " ".join(f"w{i}" for i in range(40))
    found = phrases.frequent_phrases(spark.createDataFrame([("en", text)] * 6, "lang string, text string").coalesce(1), 5)
    assert found.count() == 1 + 40 + 39 + 38 + 37 + 36
    assert handed.value == found.count()
