"""Token ids of text columns, with each distinct word given to the tokenizer only once.

This holds for tokenizers that drop white space and never join a letter with the punctuation
behind it, so that a text's ids are those of its pieces in a row. Pieces are looked up by a
64-bit hash in a table that each Python worker keeps from batch to batch.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallybayes.llm.words import Words, hash_words, split_words

#: Pieces a worker remembers, at about 30 bytes each; a full table is started anew.
TABLE_SIZE = 2_000_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON text, by default that of word_bpe_49k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _cut_at_punctuation(words: Words) -> Words:
    """Words cut between a letter and the punctuation behind it, which makes far fewer of them."""
    data = words.data
    cuts = np.flatnonzero(_LETTER[data[:-1]] & _PUNCTUATION[data[1:]]) + 1
    start = np.sort(np.concatenate([words.start, cuts]), kind="stable")
    end = np.sort(np.concatenate([words.end, cuts]), kind="stable")
    first = words.first + np.searchsorted(cuts, np.append(words.start, len(data))[words.first])
    return Words(data, start, end, first)


class Encoder:
    """Encodes batches of texts; `dtype` is the narrowest unsigned type for the vocabulary."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content.lower().encode() for t in added]
        # The model alone encodes a word of a-z faster, if nothing is done to such words before.
        probes = ["a", "tokenizers", "qzxjv", "internationally"]
        whole = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in probes]
        self.plain_words = whole == [self._ids(w) for w in probes]
        upper = [self.tokenizer.encode(w.upper(), add_special_tokens=False).ids for w in probes]
        self.folds_case = whole == upper
        self._clear()

    def _ids(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.begin = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.dtype)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if self.folds_case:
            pieces = [p.lower() if p.isascii() and p.isalpha() else p for p in pieces]
        found = [
            self._ids(p) if self.plain_words and p.isascii() and p.isalpha() and p.islower() else None
            for p in pieces
        ]
        others = [k for k, ids in enumerate(found) if ids is None]
        encoded = self.tokenizer.encode_batch_fast([pieces[k] for k in others], add_special_tokens=False)
        for k, e in zip(others, encoded):
            found[k] = e.ids
        count = np.fromiter(map(len, found), np.int32, len(found))
        begin = np.cumsum(count) - count + len(self.ids)
        at = np.searchsorted(self.hashes, hashes)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), self.dtype, int(count.sum()))])
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begin, self.count = np.insert(self.begin, at, begin), np.insert(self.count, at, count)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, `end_id` behind each text, and where each text's ids begin and end."""
        words = split_words(texts)
        raw = words.data.tobytes()
        # Added tokens are found as they are written, whatever surrounds them.
        special = any(t in raw.lower() for t in self.added)
        if not special:
            words = _cut_at_punctuation(words)
        hashes = hash_words(words, lower=self.folds_case and not special)
        distinct, seen, index = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if len(self.hashes) + int(new.sum()) > TABLE_SIZE:
            self._clear()
            new[:] = True
        if new.any():
            spans = zip(words.start[seen[new]].tolist(), words.end[seen[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, distinct)
        begin, count = self.begin[at][index], self.count[at][index]
        # each text's end id stands where its next word would begin
        total = np.concatenate([[0], np.cumsum(count)])
        bounds = total[words.first] + np.arange(len(words.first))
        out = np.empty(int(bounds[-1]), self.dtype)
        ends = np.zeros(len(out), bool)
        ends[bounds[1:] - 1] = True
        out[ends] = end_id
        place = np.arange(total[-1]) + np.repeat(begin - total[:-1], count)
        out[~ends] = self.ids[place]
        return out, bounds


_ENCODERS: dict[int, Encoder] = {}


def encoder(tokenizer: str) -> Encoder:
    """This process's encoder for a tokenizer."""
    key = hash(tokenizer)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(tokenizer)
    return _ENCODERS[key]
