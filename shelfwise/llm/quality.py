"""Keep or reject documents by weak supervision.

Seven rules look at a text and each votes good, bad or not at all. No rule decides alone:
expectation-maximisation over all documents' votes estimates how often each rule is right, and
a document stays if the votes, weighed by these accuracies, make good quality more probable
than bad. A document without a bad vote therefore always stays, and several good votes outweigh a
bad one. No rule depends on the language.

Only the number of documents per vote pattern reaches Spark's driver, 3 ** 7 rows at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columnar import pieces, sums, texts_of, word_keys, words

WINDOW = 8
#: No rule is trusted to call fewer good documents bad than this, so good votes can outweigh one bad one.
FALSE_ALARMS = 0.02
SYMBOLS = b"#*$%&|<>"
#: Punctuation around words, also that of Chinese and Japanese.
PUNCTUATION = ".,;:!?\"'()«»„“”…。、，！？；：「」（）"
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_alpha_words",
    "n_upper_words",
    "n_seen_words",
)
RULES = ("symbols", "repeats", "lines", "letters", "capitals", "common_words", "word_length")


class VoteModel(NamedTuple):
    """Log odds of good quality: before any vote, and what each rule's good or bad vote adds."""

    prior: float
    good: tuple[float, ...]
    bad: tuple[float, ...]

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        return self.prior + (votes > 0) @ np.array(self.good) + (votes < 0) @ np.array(self.bad)


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts that the rules use, for each text (columns :data:`MEASURES`).

    Words are runs without white space (space, \\t to \\r). ``n_repeat_words`` counts the words
    that stand in an 8-word window found twice or more in the text; ``n_dup_lines`` counts lines
    with a word that equal an earlier line.
    """
    codes, distinct, bounds = words(texts)
    n = np.diff(bounds)
    bare = pc.utf8_trim(distinct, characters=PUNCTUATION)
    of_word = np.repeat(np.arange(len(n)), n)
    seen = pd.Series(codes.astype(np.int64) * len(texts) + of_word).duplicated().to_numpy()

    def count(of_word: pa.Array) -> np.ndarray:
        return sums(of_word.to_numpy(zero_copy_only=False)[codes], bounds)

    raw = texts.buffers()
    edges = np.frombuffer(raw[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(raw[2] or b"", np.uint8)[edges[0] : edges[-1]]
    is_symbol = np.zeros(256, np.uint8)
    is_symbol[list(SYMBOLS)] = 1

    lines = pc.split_pattern(texts, "\n")
    line_bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False))))
    coded = lines.flatten().dictionary_encode()
    filled = pc.not_equal(pc.ascii_trim_whitespace(coded.dictionary), "").to_numpy(zero_copy_only=False)
    line = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    of_text = np.repeat(np.arange(len(texts)), np.diff(line_bounds))
    again = pd.Series(line * len(texts) + of_text).duplicated().to_numpy() & filled[line]

    return {
        "n_words": n,
        "word_chars": count(pc.utf8_length(distinct)),
        "n_symbols": sums(is_symbol[data], edges - edges[0]),
        "n_dup_lines": sums(again, line_bounds),
        "n_repeat_words": _repeated(word_keys(distinct)[codes], bounds),
        "n_lines": sums(filled[line], line_bounds),
        "n_alpha_words": count(pc.utf8_is_alpha(bare)),
        "n_upper_words": count(pc.and_(pc.utf8_is_upper(bare), pc.greater(pc.utf8_length(bare), 1))),
        "n_seen_words": sums(seen, bounds),
    }


def _repeated(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words per text that lie in a window of :data:`WINDOW` words which the text repeats."""
    starts = len(keys) - WINDOW + 1
    if starts <= 0:
        return np.zeros(len(bounds) - 1, np.int64)
    of_text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    window = of_text[:starts].astype(np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + keys[k : k + starts]
    inside = np.flatnonzero(of_text[:starts] == of_text[WINDOW - 1 :])
    twice = inside[pd.Series(window[inside]).duplicated(keep=False).to_numpy()]
    cover = np.zeros(len(keys) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    return sums(np.cumsum(cover[:-1]) > 0, bounds)


def votes(m: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text, one column per rule of :data:`RULES`: 1 good, -1 bad, 0 no vote."""
    n = np.maximum(m["n_words"], 1)
    long = m["n_words"] >= 20

    def vote(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        return np.where(long & bad, -1, np.where(long & good, 1, 0))

    symbols, repeats = m["n_symbols"] / n, m["n_repeat_words"] / n
    same_lines = m["n_dup_lines"] / np.maximum(m["n_lines"], 1)
    letters, capitals, seen = m["n_alpha_words"] / n, m["n_upper_words"] / n, m["n_seen_words"] / n
    length = m["word_chars"] / n
    return np.stack(
        [
            vote(symbols < 0.02, symbols > 0.1),
            vote(repeats < 0.05, repeats > 0.2),
            vote((same_lines == 0) & (m["n_lines"] > 1), (same_lines > 0.3) & (m["n_lines"] >= 5)),
            vote(letters > 0.9, letters < 0.6),
            vote(capitals < 0.1, capitals > 0.5),
            # prose in any language comes back to its common words; lists of codes or names don't
            vote(seen > 0.2, (seen < 0.05) & (m["n_words"] >= 100)),
            vote((length > 3.5) & (length < 8), (length < 2.5) | (length > 14)),
        ],
        axis=1,
    ).astype(np.int8)


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the counts of :data:`MEASURES` and ``votes`` for every row. NULL text counts as
    empty: zero counts, no vote. Columns of ``docs`` other than these two take no part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text"):
            found = measures(texts_of(batch.column("_text")))
            cast = pa.array(list(votes(found)), pa.list_(pa.int8()))
            yield pa.RecordBatch.from_arrays([batch.column("_key"), *[pa.array(found[x], pa.int64()) for x in MEASURES], cast], [key, *MEASURES, "votes"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, {', '.join(f'{x} bigint' for x in MEASURES)}, votes array<tinyint>")


def fit(measured: DataFrame, steps: int = 50) -> VoteModel:
    """Estimate the share of good documents and each rule's accuracy from all vote patterns.

    A rule has two accuracies, as most look for one defect only: how often it calls a good
    document bad (at first 2%, with the weight of 50 documents) and how often it finds a bad one
    (40%, with the weight of 10). The first stays below the second, so no vote counts against
    itself. An empty table gives the starting values.
    """
    patterns = measured.groupBy("votes").count().collect()
    pattern = np.array([r["votes"] for r in patterns], float).reshape(-1, len(RULES))
    weight = np.array([r["count"] for r in patterns], float)
    share, false, true = 0.8, np.full(len(RULES), 0.02), np.full(len(RULES), 0.4)
    for step in range(steps + 1):
        odds = np.log(share / (1 - share))
        model = VoteModel(float(odds), tuple(np.log((1 - false) / (1 - true)).tolist()), tuple(np.log(false / true).tolist()))
        if step == steps:
            return model
        good = weight / (1 + np.exp(-np.clip(model.log_odds(pattern), -50, 50)))
        bad = weight - good
        false = np.clip((good @ (pattern < 0) + 1) / (good @ (pattern != 0) + 50), FALSE_ALARMS, 0.25)
        true = np.clip((bad @ (pattern < 0) + 4) / (bad @ (pattern != 0) + 10), 0.3, 0.9)
        share = np.clip((good.sum() + 8) / (weight.sum() + 10), 0.5, 0.99)
    raise ValueError("steps must not be negative")


def good_probability(model: VoteModel, votes_column: str = "votes") -> Column:
    """Posterior probability of good quality from a column of votes."""
    score = F.lit(model.prior)
    for k, (good, bad) in enumerate(zip(model.good, model.bad, strict=True)):
        vote = F.col(votes_column)[k]
        score = score + F.when(vote > 0, good).when(vote < 0, bad).otherwise(0.0)
    return 1 / (1 + F.exp(-score))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or mostly repeating itself."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def keep_good(docs: DataFrame, model: VoteModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose votes make good quality the more probable and
    whose text is neither under 20 words nor repeats over 30% of its words. Texts are read anew
    instead of joined to stored verdicts, so no text is shuffled."""
    names = docs.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces((b.rename_columns([f"c{i}" for i in range(len(names))]) for b in batches), f"c{at}"):
            m = measures(texts_of(batch.column(at)))
            failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
            kept = batch.filter(pa.array((model.log_odds(votes(m)) >= 0) & ~failed))
            yield kept.rename_columns(names)

    return docs.mapInArrow(run, docs.schema)
