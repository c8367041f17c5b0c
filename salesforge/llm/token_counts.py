"""Token counts of a subword model, with huge texts encoded in overlapping chunks.

Neighbouring chunks share some text. Both encodings of the shared text are compared, and the counts
are spliced where both have a token boundary that no merge can cross: a pair of characters that
stands side by side in no piece of the vocabulary. If the shared text has no such place, the overlap
doubles, in the end up to the rest of the text. So the counts are those of the whole text.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from salesforge.llm.batches import column_function

#: Characters of a chunk, and those it shares with the next one at first.
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128
SPACE = "▁"  # how the vocabulary writes a space


class Counter:
    """Counts the tokens of a sentencepiece model that leaves texts unchanged but for a space in front."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        single = [self.encoder.is_byte(i) for i in range(len(pieces))]
        self.sizes = np.array([1 if byte else len(piece.encode()) for piece, byte in zip(pieces, single)])
        self.faithful = self._faithful()

    def _faithful(self) -> bool:
        """Whether the model keeps every character, so that positions in texts and tokens agree."""
        return all(
            int(self.sizes[self.encoder.encode(text)].sum()) == len((SPACE + text.replace(" ", SPACE)).encode())
            for text in ("a  b ", " \tx\n\n", "Åﬁ ١", "\U0001f600\x01")
        )

    def _ends(self, text: str) -> np.ndarray:
        """Where the tokens of a text end, in bytes of the text written with the vocabulary's space."""
        return np.cumsum(self.sizes[self.encoder.encode(text)]) - len(SPACE.encode())

    def _splice(self, shared: str, left: np.ndarray, right: np.ndarray) -> int | None:
        """The last place in the shared text that is a stable boundary in both encodings, in bytes."""
        both = {*left.tolist()} & {*right.tolist()}
        at = len(shared.encode())
        for i in range(len(shared) - 1, 0, -1):
            at -= len(shared[i].encode())
            if at in both and shared[i - 1 : i + 1] not in self.joined:
                return at
        return None

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.faithful:
            return len(self.encoder.encode(text))
        text = text.replace(" ", SPACE)  # the model takes both for the same
        total, start, skip = 0, 0, -1  # skip: tokens of this chunk that end by this byte are counted already
        end = min(len(text), self.chunk)
        ends = self._ends(text[:end])
        while end < len(text):
            overlap, at = self.overlap, None
            while at is None and end < len(text):
                begin = max(start, end - overlap)
                onward = min(len(text), begin + self.chunk)
                if begin == start or onward <= end:  # no place so far: take this chunk further
                    end = min(len(text), end + max(self.chunk, overlap))
                    ends = self._ends(text[start:end])
                    overlap *= 2
                    continue
                before = len(text[start:begin].encode())
                following = self._ends(text[begin:onward])
                at = self._splice(text[begin:end], ends - before, following)
                if at is not None and before + at <= skip:
                    at = None
                overlap *= 2
            if at is None:
                break
            total += int(((ends > skip) & (ends <= before + at)).sum())
            start, end, ends, skip = begin, onward, following, at
        return total + int((ends > skip).sum())


@lru_cache(maxsize=2)
def _counter(model: bytes) -> Counter:
    return Counter(model)


def count_tokens(text: Column, model: bytes) -> Column:
    """The number of tokens of a text, as bigint. `model`: the contents of the model's file."""

    def make():
        counter = _counter(model)

        def work(texts: pa.Array) -> pa.Array:
            texts = [text or "" for text in texts.to_pylist()]
            out = np.zeros(len(texts), np.int64)
            short = [i for i, text in enumerate(texts) if len(text) <= counter.chunk]
            for at in range(0, len(short), 256):
                own = short[at : at + 256]
                out[own] = [len(ids) for ids in counter.encoder.encode([texts[i] for i in own], num_threads=1)]
            for i in {*range(len(texts))}.difference(short):
                out[i] = counter.count(texts[i])
            return pa.array(out)

        return work

    return column_function(make, "bigint")(text)
