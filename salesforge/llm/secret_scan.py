"""Secrets in texts: known key formats, and values in a credential's place that are hard to guess.

A value that stands where a credential would is cut in words, dates, repeats, keyboard walks and
single characters so that the product of their guesses is least. A value that still takes many
guesses is a secret; one like "required" or "password2024" isn't. Letters that read like a word cost as
much as a word of a large dictionary. Where only a space stands between a credential's name and a
value, as in prose, the value must also hold something that words don't.

Null and empty texts hold no secrets. Positions count characters from 0; ends are exclusive.
"""

from __future__ import annotations

import re
from math import log10

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesforge.llm.batches import column_function

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Text that announces a credential, and the value after it.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|api[ _-]?key|(?:access|private|signing)[ _-]key)["']?(?:\s{0,4}(?:[:=]|=>)\s{0,4}|\x20)["']?([^\s"'<>,;]{8,})"""
    r"""|://[^\s/:@]{1,64}:([^\s/@]{8,})@""",
    re.I | re.A,
)
#: Any text with a credential's context holds one of these.
HINTS = ("pass", "pwd", "secret", "token", "credential", "bearer", "key", "://")
KINDS = ("assign", "access", "hex", "guess")
#: Decimal logarithm of the guesses from which a value counts as a secret.
LEAST_GUESSES = 10.0
#: Frequent parts of weak passwords and of prose after a credential's name, most frequent first.
WORDS = """password the and for this that with your from user admin login welcome secret token test example sample
dummy changeme default required optional missing invalid expired letmein monkey dragon master qwerty sunshine princess
football baseball shadow superman batman summer winter spring autumn love hello freedom whatever trustno trust computer
internet server client access account value string number field null none true false undefined placeholder enter type
reset forgot confirm should must will not are was has have can public private key api pass word root guest""".split()
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d")
#: Stretches of letters that may be a word, and how words alternate between consonants and other letters.
_LETTERS = re.compile(r"[A-Z]?[^\W\d_A-Z]{3,}|[A-Z]{4,}")
_WORDLIKE = re.compile("[{0}]{{0,3}}(?:[^{0}]{{1,3}}[{0}]{{1,4}})*[^{0}]{{0,3}}".format("bcdfghjklmnpqrstvwxz"))
#: Decimal logarithm of the words in a large dictionary.
_DICTIONARY = 4.5
#: What prose puts in a credential's place: words, with marks between and around them.
_PROSE = re.compile(r"[\W_]*(?:[A-Z]?[^\W\d_A-Z]+|[A-Z]+)(?:[-/'’.:_]+(?:[A-Z]?[^\W\d_A-Z]+|[A-Z]+))*[\W_]*")
_RANK = {word: rank for rank, word in enumerate(WORDS, 1)}
_LONGEST = max(map(len, WORDS))
_NEXT = {(a, b) for row in ROWS for x in (row, row[::-1]) for a, b in zip(x, x[1:])}
_PLAIN = str.maketrans("430157@$!", "aeolstasi")


def _alphabet(char: str) -> int:
    return 10 if char.isdecimal() else 26 if char.isalpha() and char.isascii() else 33


def guesses(value: str) -> float:
    """Decimal logarithm of the guesses that the cheapest way to put a value together takes."""
    low = value.lower()
    plain = low.translate(_PLAIN)
    least = [0.0] + [float("inf")] * len(value)
    words = {m.end(): m.start() for m in _LETTERS.finditer(value) if _WORDLIKE.fullmatch(m[0].lower())}
    run = walk = 0  # where the run of one character, and the keyboard walk, that end here began
    for end in range(1, len(value) + 1):
        if end > 1:
            run = run if low[end - 1] == low[end - 2] else end - 1
            walk = walk if (low[end - 2], low[end - 1]) in _NEXT else end - 1
        best = least[end - 1] + log10(_alphabet(value[end - 1]))
        # The whole run or walk, or the end of it where a word takes its beginning.
        for first, choices in ((run, _alphabet(value[end - 1])), (walk, 2 * sum(map(len, ROWS)))):
            if end - first > 2:
                begins = (first, *range(max(first + 1, end - _LONGEST), end - 2))
                best = min(best, *(least[begin] + log10(choices * (end - begin)) for begin in begins))
        for begin in range(max(0, end - _LONGEST), end - 1):
            if rank := _RANK.get(low[begin:end]) or 2 * _RANK.get(plain[begin:end], 0):
                cased = 1 if value[begin:end] == low[begin:end] else 2
                best = min(best, least[begin] + log10(2 * rank * cased))
        if end in words:
            best = min(best, least[words[end]] + _DICTIONARY)
        least[end] = min(least[end], best)
        if low[end - 1].isdecimal() and (date := DATE.match(value, end - 1)):
            least[date.end()] = min(least[date.end()], least[end - 1] + log10(365 * 120 if date.end() - end > 3 else 120))
    return least[-1]


def find(text: str, least: float = LEAST_GUESSES) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, by start and then in the order of KINDS."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    low = text.lower()
    if any(hint in low for hint in HINTS):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= 12]
        taken = [(start, end) for _, start, end in found]
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            value = text[start:end]
            prose = text[start - 1] == " " and text[m.start() : start - 1][-1:].isalnum() and _PROSE.fullmatch(value)
            if not prose and not any(a <= start and end <= b for a, b in taken) and guesses(value) >= least:
                found.append(("guess", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def secrets(text: Column, least: float = LEAST_GUESSES) -> Column:
    """The secrets of a text as an array of kind, start and end."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def make():
        return lambda texts: pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find(x or "", least)] for x in texts.to_pylist()], kind)

    return column_function(make, SPANS)(text)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """A text with every stretch that its secrets cover replaced by a mark."""
    last = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def take(done, span):
        before = F.when(span["start"] >= done["at"], F.concat(F.substr(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.concat(done["out"], before).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    whole = F.aggregate(spans, last, take, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
