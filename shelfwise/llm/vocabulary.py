"""Token ids of whole texts by the ``tokenizers`` library, each distinct word encoded once.

A corpus repeats its words, and subword models never join text across a word's end. So the
words of a piece of text are reduced to the distinct ones, the library encodes those that the
task hasn't met yet, and the ids are gathered back in order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfwise.llm.columnar import ragged

#: White space that isn't one space or newline between two words: such texts are encoded whole.
IRREGULAR = r"^[ \n]|[ \n]$|[ \n][ \n]|[\t\v\f\r\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
KEPT_WORDS = 800_000
#: Texts encoded at once: the more, the fewer distinct words are looked up again.
ENCODED_BYTES = 12 << 20


class KnownWords:
    """Token ids of words, as bytes, for those met lately.

    Words that were not used while half the limit was filled with others are forgotten; meeting
    them again costs time and changes no result. A full stop or comma after a letter or digit
    is always a token run of its own, so such words are looked up without it.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], stops: list[bytes], limit: int = KEPT_WORDS):
        self._encode, self._limit = encode, limit
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._stops = pa.array(stops, pa.binary())  # of "." and ","

    def forget(self) -> None:
        """Give up the memory of all words, as Spark lets idle Python processes live on."""
        self._recent, self._older = {}, {}

    def _look_up(self, words: list[str]) -> pa.Array:
        found = list(map(self._recent.get, words))
        unmet = [i for i, ids in enumerate(found) if ids is None]
        for i in unmet:
            found[i] = self._older.get(words[i])
        new = [i for i in unmet if found[i] is None]
        for i, ids in zip(new, self._encode([words[i] for i in new]), strict=True):
            found[i] = ids
        self._recent.update((words[i], found[i]) for i in unmet)
        if len(self._recent) > self._limit // 2:
            self._recent, self._older = {}, self._recent
        return pa.array(found, pa.binary())

    def ids(self, distinct: pa.Array) -> pa.Array:
        """The ids of each word, as little-endian 32-bit integers in one binary value."""
        ends = pc.match_substring_regex(distinct, "[A-Za-z0-9][.,]$")
        bare = pc.if_else(ends, pc.binary_slice(distinct.cast(pa.binary()), 0, -1), distinct.cast(pa.binary())).cast(pa.string())
        coded = bare.dictionary_encode()
        found = self._look_up(coded.dictionary.to_pylist()).take(coded.indices)
        stop = pc.if_else(ends, pc.if_else(pc.ends_with(distinct, "."), 0, 1), None)
        return pc.binary_join_element_wise(found, pc.fill_null(self._stops.take(stop), b""), b"")


def id_runs(of_words: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words with these codes, one after the other, and the bounds of each word's."""
    taken = of_words.take(pa.array(codes))
    _, offsets, data = taken.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(taken) + 1) // 4
    return np.frombuffer(data or b"", "<i4", int(bounds[-1])), bounds.astype(np.int64)


class TextEncoder:
    """``encode(texts)`` gives what the library's ``encode`` gives for each whole text, without
    added special tokens, truncation or padding. For byte-level BPE and BPE with word ends."""

    def __init__(self, file: str):
        self._library = Tokenizer.from_file(file)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = self._library.get_vocab_size()
        self._newline = len(self._whole("\n"))
        self._bytes = np.zeros(self.size, np.int64)
        for token, i in self._library.get_vocab().items():
            self._bytes[i] = len(token.removesuffix("</w>"))  # a character per byte in both kinds
        self._words = KnownWords(self._encode_words, [np.array(self._whole(stop), "<i4").tobytes() for stop in ".,"])

    def _whole(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words as they stand after a space, or after the newline that they begin with."""
        found = [b""] * len(words)
        for lined in (False, True):
            own = [i for i, w in enumerate(words) if w.startswith("\n") == lined]
            for k in range(0, len(own), 500):
                some = own[k : k + 500]
                group = [words[i] if lined or not words[i] else " " + words[i] for i in some]
                raw, ends = self._ends_by_bytes(group)
                for i, start, end in zip(some, [0, *ends], ends, strict=False):
                    found[i] = raw[4 * start : 4 * end]
        return found

    def _ends_by_bytes(self, group: list[str]) -> tuple[bytes, list[int]]:
        """Ids of the joined texts, and how many there are up to the end of each text."""
        joined = "".join(group)
        ids = np.array(self._library.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<i4")
        reached = np.cumsum(self._bytes[ids])
        blank = 0 if self._newline else 1  # such a vocabulary drops the white space
        wanted = np.cumsum([max(0, len(w.encode()) - blank) for w in group])
        ends = np.searchsorted(reached, wanted, side="right")
        if not len(ids) or reached[-1] != wanted[-1] or (reached[ends - 1] != wanted)[ends > 0].any():
            # normalisation or a special token changed a length; character offsets tell the same, slowly
            starts = [start for start, _ in self._library.encode(joined, add_special_tokens=False).offsets]
            ends = np.searchsorted(starts, np.cumsum([len(w) for w in group]), side="left")
        return ids.tobytes(), ends.tolist()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and the bounds of each text's ids."""
        odd = pc.match_substring_regex(texts, IRREGULAR)
        some_odd = pc.any(odd).as_py()
        regular = pc.if_else(odd, "", texts) if some_odd else texts
        # every text and line begins with a newline here, so a word's form says what precedes it
        lined = pc.replace_substring(pc.binary_join_element_wise("", regular, "\n"), "\n", " \n")
        split = pc.split_pattern(lined, " ")
        coded = split.flatten().dictionary_encode()
        ids, at = id_runs(self._words.ids(coded.dictionary), coded.indices.to_numpy(zero_copy_only=False))
        bounds = at[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))))]
        starts, counts = bounds[:-1] + self._newline, np.diff(bounds) - self._newline
        if some_odd:
            whole = {i: self._whole(texts[i].as_py()) for i in pc.indices_nonzero(odd).to_pylist()}
            starts[list(whole)] = len(ids) + np.cumsum([0, *map(len, whole.values())])[:-1]
            counts[list(whole)] = [len(w) for w in whole.values()]
            ids = ragged(np.concatenate((ids, *(np.array(w, np.int32) for w in whole.values()))), starts, counts)
        elif self._newline:
            ids = np.delete(ids, bounds[:-1])  # the first newline is not the text's
        return ids, np.concatenate(([0], np.cumsum(counts)))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(file: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept for later tasks of the same Python process."""
    if file not in _ENCODERS:
        _ENCODERS[file] = TextEncoder(file)
    return _ENCODERS[file]
