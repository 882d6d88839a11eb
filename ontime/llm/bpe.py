"""Byte-pair merging of many words at once, with numpy.

The tokenizer file (the JSON that the ``tokenizers`` library loads) gives
the vocabulary and the ranked merges.  Supported are byte-level
vocabularies with an end-of-word suffix, lower-cased text and white space
dropped, so no token ever spans white space and a text is the sequence of
its words.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

# The tokenizer's split pattern: English contractions, letter runs, single
# digits, runs of anything else that isn't white space.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
)
PIECE_OR_LINE = regex.compile(PIECE.pattern + r"|\n")
NO_MERGE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable Latin-1, else the next free character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def lower(text: str) -> str:
    """Lower case character by character, so a final sigma isn't special."""
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


class WordEncoder:
    """Token ids of single words, remembered up to ``remember`` words."""

    def __init__(self, tokenizer_json: str, remember: int = 200_000):
        spec = json.loads(tokenizer_json)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.final = np.array([vocab[s + suffix] for s in symbols])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([vocab[p[i]] for p in pairs]) for i in (0, 1))
        self.joined = np.array([vocab[a + b] for a, b in pairs])
        self.width = max(vocab.values()) + 1
        keys = left * self.width + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        first_use = np.full(self.width, NO_MERGE)
        ranks = np.arange(len(pairs))
        np.minimum.at(first_use, left, ranks)
        np.minimum.at(first_use, right, ranks)
        # Whether what a merge makes is itself merged only at later ranks.
        self.settled = first_use[self.joined] > ranks
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.remember = remember
        self.words: dict[bytes, bytes] = {}

    def split(self, words: list[bytes]) -> list[list[str | int]]:
        """Each word's pieces in order; a special token is given by its id."""
        plain = unicodedata.normalize("NFC", b"\n".join(words).decode("utf-8", "replace"))
        out: list[list[str | int]] = [[]]
        for piece in PIECE_OR_LINE.findall(lower(plain)):
            if piece == "\n":
                out.append([])
            else:
                out[-1].append(piece)
        for i, word in enumerate(words):
            if b"<" in word and self.at_special and self.at_special.search(text := word.decode("utf-8", "replace")):
                out[i] = []
                for part in self.at_special.split(text):
                    out[i] += [self.special[part]] if part in self.special else self.split([part.encode()])[0]
        return out

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and how many each piece has.

        All pieces lie in one ragged array.  In every round each piece has
        its lowest-ranked pair merged, at its first place only where the
        result could be merged again before the pair's other places.
        """
        raw = [p.encode() for p in pieces]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        ids = self.inner[data]
        ends = np.cumsum(size) - 1
        ids[ends] = self.final[data[ends]]
        piece = np.repeat(np.arange(len(raw)), size)
        done_ids, done_piece = [], []
        while len(ids):
            rank = np.full(len(ids), NO_MERGE)
            key = ids[:-1] * self.width + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = np.flatnonzero((self.keys[at] == key) & (piece[1:] == piece[:-1]))
            rank[found] = self.order[at[found]]
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            keep = lowest != NO_MERGE
            done_ids.append(ids[~keep])
            done_piece.append(piece[~keep])
            hit = np.flatnonzero(keep & (rank == lowest))
            first = np.r_[True, piece[hit[1:]] != piece[hit[:-1]]][: len(hit)]
            hit = hit[first | self.settled[rank[hit]]]
            # In a run such as a a a a the pairs overlap: take every second.
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hit) != 1][: len(hit)], place, 0))
            hit = hit[(place - run) % 2 == 0]
            ids[hit] = self.joined[rank[hit]]
            keep[hit + 1] = False
            ids, piece = ids[keep], piece[keep]
        if not done_ids:
            return np.empty(0, np.int64), np.zeros(0, np.int64)
        owner = np.concatenate(done_piece)
        return np.concatenate(done_ids)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(raw))

    def learn(self, words: Iterable[bytes]) -> None:
        """Make ``self.words`` hold the ids of all the words, each as
        little-endian unsigned 32-bit integers."""
        words = set(words)
        fresh = list(words - self.words.keys())
        if len(self.words) + len(fresh) > self.remember:
            self.words = {w: self.words[w] for w in words & self.words.keys()}
        split = self.split(fresh)
        pieces = list({p for parts in split for p in parts if isinstance(p, str)})
        ids, count = self.merge(pieces)
        packed, ends = ids.astype("<u4").tobytes(), (np.cumsum(count) * 4).tolist()
        of = {p: packed[a:b] for p, a, b in zip(pieces, [0, *ends], ends)}
        of |= {i: int(i).to_bytes(4, "little") for i in self.special.values()}
        for word, parts in zip(fresh, split):
            self.words[word] = of[parts[0]] if len(parts) == 1 else b"".join([of[p] for p in parts])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, which share its words."""
    return WordEncoder(tokenizer_json)


def text_slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The column's texts as UTF-8 (null: empty), in runs of about ``most``
    bytes, each with the number of its first row."""
    start, held, run = 0, 0, []
    for i, text in enumerate(batch.column(column).cast(pa.binary())):
        run.append(text.as_py() or b"")
        held += len(run[-1])
        if held >= most:
            yield start, run
            start, held, run = i + 1, 0, []
    if run:
        yield start, run
