"""Token ids of texts by a given tokenizer file.

Byte-level BPE never joins a word with the punctuation or the line end after it,
nor with the space before the next word. Texts are cut there, and a piece that
was encoded before need not be encoded again. Pieces are known by
64-bit hashes and found for a whole batch at a time; only new ones go to the
tokenizer. Texts that hold an added token of the tokenizer file are encoded whole. What a worker has learned stays with it for its next tasks.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from learnlytics.llm.hashing import BYTE_CODES, PrefixHash, text_bytes

KEPT_PIECES = 500_000
SPACE = re.compile(r"\s")
#: White space before a space that no word follows belongs to one run with it.
JOINED_SPACE = re.compile(r"\s (?!\S)")

LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
MARK = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes batches of texts, remembering the ids of pieces."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t["content"]) for t in json.loads(tokenizer_json).get("added_tokens") or []]
        self.added = re.compile("|".join(added) or r"(?!)")
        (self.line_end,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, "<u4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4") for f in found]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Adds pieces by ascending hash; words go in one call, a line each, and are cut again at the line ends."""
        plain = np.array([p != " " and not SPACE.search(p, p[0] == " ") and not self.added.search(p) for p in pieces], bool)
        count, first = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        (joined,) = self.encode(["".join(p + "\n" for p, simple in zip(pieces, plain) if simple)])
        ends = np.flatnonzero(joined == self.line_end)
        first[plain] = np.concatenate([[0], ends + 1])[:-1]
        count[plain] = ends - first[plain]
        others = self.encode([p for p, simple in zip(pieces, plain) if not simple])
        count[~plain] = sizes = np.array([len(o) for o in others], np.int64)
        first[~plain] = len(joined) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, first + len(self.pool))
        self.count = np.insert(self.count, at, count)
        self.pool = np.concatenate([self.pool, joined, *others])

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.known, hashes)
        found = at < len(self.known)
        found[found] = self.known[at[found]] == hashes[found]
        return at, found

    def _pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the table holds each piece of the texts, and the offsets of the texts in pieces."""
        data, offsets = text_bytes(column)
        cut = data == 32
        letter, mark, line = LETTER[data], MARK[data], data == 10
        cut[1:] |= mark[1:] & letter[:-1]
        single = line[1:] & (letter | mark)[:-1]
        cut[1:] |= single
        cut[2:] |= letter[2:] & single[:-1]
        for k, text in enumerate(column.to_pylist()):
            if text and (JOINED_SPACE.search(text) or self.added.search(text)):
                cut[offsets[k] : offsets[k + 1]] = False
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        hashes, back = np.unique(PrefixHash(BYTE_CODES[data]).slices(start, end), return_inverse=True)
        if len(self.known) > KEPT_PIECES:
            self.forget()
        at, found = self._places(hashes)
        if not found.all():
            one = np.zeros(len(hashes), np.int64)
            one[back] = np.arange(len(back))
            new = one[~found]
            raw = data.tobytes()
            self._learn(hashes[~found], [raw[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())])
            at, _ = self._places(hashes)
        return at[back], np.searchsorted(start, offsets)

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each text; 0 for null."""
        at, offsets = self._pieces(column)
        return np.diff(np.concatenate([[0], np.cumsum(self.count[at])])[offsets])

    def batch(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and the offset of each text; null has none."""
        at, offsets = self._pieces(column)
        count = self.count[at]
        ends = np.concatenate([[0], np.cumsum(count)])
        return self.pool[np.repeat(self.first[at] - ends[:-1], count) + np.arange(ends[-1])], ends[offsets]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """The worker's own encoder for this tokenizer."""
    return Encoder(tokenizer_json)
