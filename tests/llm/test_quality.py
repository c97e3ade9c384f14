import re
from collections import Counter

import numpy as np

from shelfwise.llm import quality
from tests.llm.tables import ODD_TEXTS, PROSE, documents, odd_documents


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = text.split("\n")
    again = sum(1 for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_counts_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, "a b c d e f g h " * 2 + "x", "a b c d e f g h i a b c d e f g h", "#a\n#a\n \n \n#a"]
    rows = quality.measure(documents(spark, texts)).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in rows} == {i: by_hand(t) for i, t in enumerate(texts)}


def test_rejects_junk_and_keeps_clean_text(spark):
    rng = np.random.default_rng(5)
    vocabulary = np.array([*PROSE.split(), *["river", "stone", "market", "window", "garden", "letter"] * 5])
    clean = [" ".join(rng.choice(vocabulary, 120)) + "." for _ in range(80)]
    # made-up junk: symbols on every word, and capitals with exclamation marks
    junk = [" ".join(f"{w}###" for w in t.split()) for t in clean[:10]] + [" ".join(f"{w.upper()}!!" for w in t.split()) for t in clean[10:20]]
    docs = documents(spark, clean + junk)
    model = quality.fit(quality.measure(docs))
    kept = {r["doc_id"] for r in quality.keep_good(docs, model).collect()}
    assert set(range(80)) <= kept
    assert not kept & set(range(80, 90))


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    model = quality.fit(quality.measure(docs))
    assert quality.measure(docs).count() == docs.count()
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r["text"] for r in kept.collect()} == {PROSE} if len(PROSE.split()) >= 20 else True
    empty = docs.limit(0)
    assert quality.keep_good(empty, quality.fit(quality.measure(empty))).count() == 0


def test_a_text_without_bad_votes_stays():
    model = quality.VoteModel(0.0, (0.2,) * 7, (-3.0,) * 7)
    assert model.log_odds(np.zeros((1, 7)))[0] >= 0


#: Clean prose and junk, made up for the test.
RUSSIAN = "Вчера вечером мы с друзьями гуляли по старому городу и долго говорили о книгах. Потом пошел дождь, и мы зашли в маленькое кафе на углу."
POLISH = "Wczoraj wieczorem spacerowaliśmy z przyjaciółmi po starym mieście i długo rozmawialiśmy o książkach. Potem zaczął padać deszcz."
CHINESE = "昨天晚上， 我们 在老城区散步。 后来 下起了雨， 于是 我们 走进 一家 小咖啡馆。 我们 喝茶， 听音乐， 谈论书籍。"
ADVERTS = "### $$$ %%% || buy <b> now *** 123 $99 && click #1 #win <a> free $$"


def shuffled(text, times, rng):
    words = text.split()
    return " ".join(" ".join(rng.permutation(words)) for _ in range(times))


def test_clean_text_in_any_language_stays(spark):
    rng = np.random.default_rng(7)
    clean = [shuffled(t, 5, rng) for t in [PROSE] * 60 + [RUSSIAN, POLISH, CHINESE] * 2]
    docs = documents(spark, clean + [shuffled(ADVERTS, 8, rng) for _ in range(12)])
    kept = {r["doc_id"] for r in quality.keep_good(docs, quality.fit(quality.measure(docs))).collect()}
    assert kept == set(range(len(clean)))


def test_the_verdict_equals_a_plain_expectation_maximisation(spark):
    rng = np.random.default_rng(3)
    good = rng.random(600) < 0.8
    right = rng.random((600, 7)) < 0.85
    votes = np.where(rng.random((600, 7)) < 0.3, 0, np.where(right == good[:, None], 1, -1))
    share, false, true = 0.8, [0.02] * 7, [0.4] * 7
    for _ in range(50):
        odds = [share / (1 - share) * np.prod([{1: (1 - f) / (1 - t), -1: f / t, 0: 1}[v] for v, f, t in zip(row, false, true)]) for row in votes]
        p = np.array([o / (1 + o) for o in odds])
        for k in range(7):
            no, any_vote = votes[:, k] < 0, votes[:, k] != 0
            false[k] = min(max((p[no].sum() + 1) / (p[any_vote].sum() + 50), 0.02), 0.25)
            true[k] = min(max(((1 - p)[no].sum() + 4) / ((1 - p)[any_vote].sum() + 10), 0.3), 0.9)
        share = min(max((p.sum() + 8) / 610, 0.5), 0.99)
    odds = [share / (1 - share) * np.prod([{1: (1 - f) / (1 - t), -1: f / t, 0: 1}[v] for v, f, t in zip(row, false, true)]) for row in votes]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(votes)], "doc_id long, votes array<int>")
    found = table.select("doc_id", quality.good_probability(quality.fit(table))).collect()
    assert np.allclose([p for _, p in sorted(found)], [o / (1 + o) for o in odds], atol=1e-6)
