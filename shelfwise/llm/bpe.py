"""Byte-pair encoding by guess and proof, and its decoding.

Applying merges in order is slow. Here the longest vocabulary entry is taken at each place of a
word, which is mostly what merging would give. It is exactly that if every token is what its own
text merges to and no merge would have crossed a border between two neighbours. All borders of
a batch are tested at once; only words with a failing border are merged step by step.

Whether a merge crosses a border follows from how the two tokens were built. While they grow,
the symbols that touch the border change at known merge ranks. The border holds unless, at some
moment, the two symbols touching it form a merge that comes before either of them is used up.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columnar import pieces, texts_of, words
from shelfwise.llm.vocabulary import KnownWords, id_runs

NEVER = np.iinfo(np.int32).max
END = "\n"  # stands for the vocabulary's mark of a word's end


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: visible Latin-1 characters
    stand for themselves, the others for letters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {b: chr(b if b in visible else next(hidden)) for b in range(256)}


class WordBpe:
    """A ``tokenizers`` file of kind BPE with word ends that ignores case and white space."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.tokens = [""] * (max(model["vocab"].values()) + 1)
        for token, i in model["vocab"].items():
            self.tokens[i] = token
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens += [""] * (max([-1, *self._special.values()]) + 1 - len(self.tokens))
        for token, i in self._special.items():
            self.tokens[i] = token
        self._split_special = regex.compile("|".join(map(regex.escape, self._special)) or r"(?!)")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self._letters = _byte_letters()

        own = {t.removesuffix(suffix) + END if t.endswith(suffix) else t: i for t, i in model["vocab"].items()}
        own = {t: i for t, i in own.items() if i not in self._special.values()}
        self._id = own
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = model["vocab"]
        self._merge = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        keys = np.array([a * len(self.tokens) + b for a, b in self._merge], np.int64)
        order = np.argsort(keys)
        self._pairs, self._ranks = keys[order], np.array([r for r, _ in self._merge.values()], np.int64)[order]

        self._longest = ahocorasick.Automaton()
        for token, i in own.items():
            self._longest.add_word(token, i)
        self._longest.make_automaton()
        self._study_tokens(own)
        self.known = KnownWords(self._encode_words, self._encode_words([".", ","]))

    # what is known of each token ------------------------------------------------------------

    def _study_tokens(self, own: dict[str, int]) -> None:
        """For each token, the symbols at its left and right border while it is built, from the
        first character on, with the rank at which each is used up; and whether its text gives it."""
        n = len(self.tokens)
        self._sound = np.zeros(n, bool)
        spines: dict[int, tuple[list, list]] = {}
        for token, i in own.items():
            parts, built = self._merged(token)
            self._sound[i] = parts == [i]
            left, right = [], []
            for spine, side in ((left, 0), (right, 1)):
                node, used = i, NEVER
                while True:
                    spine.append((node, used))
                    if node not in built:
                        break
                    used, node = built[node][0], built[node][1 + side]
            spines[i] = (left[::-1], right[::-1])
        depth = max(len(s) for pair in spines.values() for s in pair)
        self._spine = np.zeros((2, n, depth), np.int64)
        self._used = np.full((2, n, depth), NEVER, np.int64)
        for i, pair in spines.items():
            for side, spine in enumerate(pair):
                self._spine[side, i, : len(spine)], self._used[side, i, : len(spine)] = zip(*spine, strict=True)

    def _merged(self, word: str) -> tuple[list[int], dict[int, tuple[int, int, int]]]:
        """Merge a word step by step; also how each symbol met on the way was built."""
        parts = [self._id[c] for c in (word[:-2] if word.endswith(END) and len(word) > 1 else word)]
        if word.endswith(END) and len(word) > 1:
            parts.append(self._id[word[-2:]])
        built: dict[int, tuple[int, int, int]] = {}
        while len(parts) > 1:
            rank, at = min((self._merge.get(pair, (NEVER, 0))[0], k) for k, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                break
            whole = self._merge[parts[at], parts[at + 1]][1]
            built[whole] = (rank, parts[at], parts[at + 1])
            parts[at : at + 2] = [whole]
        return parts, built

    def _borders_hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging would leave the border between each pair of tokens."""
        holds = np.ones(len(left), bool)
        rows = np.arange(len(left))
        i, j = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        while len(rows):
            a, b = left[rows], right[rows]
            used_a, used_b = self._used[1, a, i], self._used[0, b, j]
            key = self._spine[1, a, i] * len(self.tokens) + self._spine[0, b, j]
            at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
            rank = np.where(self._pairs[at] == key, self._ranks[at], NEVER)
            # of equal merges the leftmost goes first
            crossed = (rank < used_a) & (rank <= used_b) & (rank != NEVER)
            holds[rows[crossed]] = False
            on = ~crossed & (np.minimum(used_a, used_b) != NEVER)
            step_a, step_b = used_a <= used_b, used_b <= used_a
            rows, i, j = rows[on], (i + step_a)[on], (j + step_b)[on]
        return holds

    # encoding -------------------------------------------------------------------------------

    def _parts(self, text: str) -> list[str]:
        """The words that text without special tokens or ASCII white space is made of."""
        if text.isascii() and text.isalpha():
            return [text.lower() + END]
        text = unicodedata.normalize("NFC", text)
        lower = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        found = self._split.findall(lower)
        return [(w if w.isascii() else "".join(map(self._letters.__getitem__, w.encode()))) + END for w in found]

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        parts: list[str] = []
        counts = []
        for text in texts:
            before = len(parts)
            if "<|" in text and self._split_special.search(text):
                at = 0
                for m in self._split_special.finditer(text):
                    parts += [*self._parts(text[at : m.start()]), m[0]]
                    at = m.end()
                parts += self._parts(text[at:])
            else:
                parts += self._parts(text)
            counts.append(len(parts) - before)
        distinct = list(dict.fromkeys(parts))
        encoded = dict(zip(distinct, self._encode_parts(distinct), strict=True))
        out, at = [], 0
        for n in counts:
            out.append(encoded[parts[at]] if n == 1 else b"".join(map(encoded.__getitem__, parts[at : at + n])))
            at += n
        return out

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        plain = [p for p in parts if p not in self._special]
        found = [(end, token) for end, token in self._longest.iter_long("".join(plain))]
        ends, tokens = np.array(found, np.int64).reshape(-1, 2).T
        last = np.cumsum([len(p) for p in plain]) - 1
        of_part = np.searchsorted(last, ends)
        within = of_part[1:] == of_part[:-1]
        pair = np.flatnonzero(within)
        keys, at = np.unique(tokens[pair] * len(self.tokens) + tokens[pair + 1], return_inverse=True)
        holds = self._borders_hold(*np.divmod(keys, len(self.tokens)))[at]
        wrong = np.zeros(len(plain), bool)
        wrong[of_part[pair[~holds]]] = True
        wrong[of_part[~self._sound[tokens]]] = True
        bounds = np.searchsorted(of_part, np.arange(len(plain) + 1))
        wrong |= ends[np.maximum(bounds[1:] - 1, 0)] != last if len(ends) else True  # no token took the word's end
        bounds = bounds.tolist()
        raw = tokens.astype("<i4").tobytes()
        out = {p: raw[4 * a : 4 * b] for p, a, b in zip(plain, bounds, bounds[1:], strict=False)}
        for k in np.flatnonzero(wrong).tolist():
            out[plain[k]] = np.array(self._merged(plain[k])[0], "<i4").tobytes()
        out |= {token: np.array([i], "<i4").tobytes() for token, i in self._special.items()}
        return [out[p] for p in parts]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each whole text."""
        codes, distinct, bounds = words(texts)
        ids, at = id_runs(self.known.ids(distinct), codes)
        return pa.ListArray.from_arrays(pa.array(at[bounds], pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Each list's tokens, special ones too, joined by spaces, as for a file without decoder."""
        tokens = pa.array(self.tokens).take(ids.flatten())
        bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens), " ")


_CODECS: dict[str, WordBpe] = {}


def codec(file: str) -> WordBpe:
    """The codec of a vocabulary file, kept for later tasks of the same Python process."""
    if file not in _CODECS:
        _CODECS[file] = WordBpe(file)
    return _CODECS[file]


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of each whole text. NULL text counts as empty and has no ids. Repeated
    rows give repeated results; other columns take no part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in pieces(batches, "_text"):
                ids = codec(vocabulary).encode(texts_of(batch.column("_text")))
                yield pa.RecordBatch.from_arrays([batch.column("_key"), ids], [key, "ids"])
        finally:  # the process may decode next, beside another one that encodes
            codec(vocabulary).known.forget()

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and ``decoded``, the text that the ids stand for; NULL ids give ''."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = batch.column("ids")
                yield pa.RecordBatch.from_arrays([batch.column(key), ids, codec(vocabulary).decode(ids)], [key, "ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, ids array<int>, decoded string")
