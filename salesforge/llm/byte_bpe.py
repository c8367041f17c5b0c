"""Byte-level BPE encoding and decoding, exact and in linear time.

Bytes stand as Latin-1 characters in the trie of an Aho-Corasick automaton, which finds the longest
token at any place. Encoding takes the longest token at each place and goes back to a shorter one
where two neighbours would have been merged otherwise; whether two tokens can stand side by side is
worked out once per pair and remembered.

Null texts count as empty and have no ids. Lone surrogates can't occur in Spark's UTF-8 strings.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from salesforge.llm.batches import column_function

#: Splits a text before merging; tokens never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered pieces and pairs per worker; beyond it the memory starts afresh, results stay the same.
MEMO_ENTRIES = 400_000


class Codec:
    """Encoder and decoder for one rank table (lines of a base64 token and its rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.texts = {rank: token for token, rank in self.ranks.items()}
        self.tokens = {rank: token.encode("latin-1") for rank, token in self.texts.items()}
        self.sizes = {rank: len(token) for rank, token in self.texts.items()}
        self.most = max(self.sizes.values())
        self.pieces_of = regex.compile(pattern).findall
        self.fits: dict[int, bool] = {}
        self.starts: dict[str, int] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.edged: set[str] = set()
        self.halves: dict[str, tuple[str, str]] = {}
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for _, token in sorted(self.texts.items()):
            if len(token) == 1 or self._halve(token):  # others never come out of merging
                self.trie.add_word(token)
        self.usable = {token: rank for token, rank in self.ranks.items() if len(token) == 1 or token in self.halves}
        #: The next shorter token with the same start, or -1.
        self.shorter = {
            rank: next((self.usable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.usable), -1)
            for token, rank in self.usable.items()
        }

    def _halve(self, token: str) -> bool:
        """Find the two tokens whose merge makes this one; those of lower ranks are known by then."""
        for i in range(1, len(token)):
            left, right = token[:i], token[i:]
            if (len(left) == 1 or left in self.halves) and (len(right) == 1 or right in self.halves):
                if self._apart(left, right, self.ranks[token]):
                    self.halves[token] = left, right
                    return True
        return False

    def _apart(self, left: str, right: str, limit: int) -> bool:
        """Whether no merge of a rank below `limit` joins the end of one token to the start of the next.

        Merges are undone from the last to the first; a pair across the border would have been
        merged instead if its rank is below that of the merge undone last.
        """
        ranks, halves = self.ranks, self.halves
        while True:
            if ranks.get(left + right, limit) < limit:
                return False
            if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                limit, left = ranks[left], halves[left][1]
            elif len(right) > 1:
                limit, right = ranks[right] + 1, halves[right][0]
            else:
                return True

    def _longest(self, text: str, at: int) -> int:
        """The longest token that the text has at a place."""
        ahead = text[at : at + self.most]
        ahead = ahead[: self.trie.longest_prefix(ahead)]  # begins some token
        if (found := self.starts.get(ahead)) is None:
            found = self.starts[ahead] = next(self.usable[ahead[:n]] for n in range(len(ahead), 0, -1) if ahead[:n] in self.usable)
        return found

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece of the split pattern."""
        text = piece.encode().decode("latin-1")
        if text in self.ranks:
            return (self.ranks[text],)
        sizes, shorter, fits, end = self.sizes, self.shorter, self.fits, len(text)
        out: list[int] = []
        dead: set[int] = set()
        at, last, token = 0, -1, self._longest(text, 0)
        while True:
            while token >= 0:
                if at + sizes[token] not in dead:
                    if last < 0:
                        break
                    if (fit := fits.get(last << 32 | token)) is None:
                        fit = self._fit(last, token)
                    if fit:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += sizes[token]
                if at == end:
                    return tuple(out)
                last, token = token, self._longest(text, at)
            else:  # nothing fits here: take a shorter token before this place
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
                last = out[-1] if out else -1

    def _fit(self, last: int, token: int) -> bool:
        if len(self.fits) >= MEMO_ENTRIES:
            self.fits.clear()
        fit = self.fits[last << 32 | token] = self._apart(self.texts[last], self.texts[token], len(self.ranks) + 1)
        return fit

    def _by_pieces(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.encode_piece, self.pieces_of(text))))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text.

        A space begins a new piece unless white space stands on both sides of it, so the words
        between spaces are encoded one by one and remembered; other texts are split as a whole.
        """
        first, *words = text.split(" ")
        known = self.known
        if len(known) >= MEMO_ENTRIES:
            known.clear()
            self.edged.clear()
        for word in {*words}.difference(known):
            known[word] = tuple(self._by_pieces(" " + word))
            if not word or word[0].isspace() or word[-1].isspace():
                self.edged.add(word)
        if first[-1:].isspace() or not self.edged.isdisjoint(words):
            return self._by_pieces(text)
        return self._by_pieces(first) + list(chain.from_iterable(map(known.__getitem__, words)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> Codec:
    return Codec(rank_file, pattern)


def encode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of a text, as array<int>. `rank_file`: the contents of the rank table."""

    def make():
        codec = _codec(rank_file, pattern)

        def work(texts: pa.Array) -> pa.Array:
            ids = [np.array(codec.encode(text or ""), np.int32) for text in texts.to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))

        return work

    return column_function(make, "array<int>")(text)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> pa.Array:
    """The bytes of every token by id, null where no token has it; decoding needs no more of a codec."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that token ids stand for. Null ids give no bytes; an id without a token is an error."""

    def make():
        tokens = _tokens(rank_file)

        def work(lists: pa.Array) -> pa.Array:
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(lists.flatten())), b"")
            if joined.null_count:
                raise ValueError("some ids have no token")
            return joined

        return work

    return column_function(make, "binary")(ids)
