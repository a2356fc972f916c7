"""Find credentials in text, by known forms and by how hard a value is to guess.

Known forms are assignments to names like ``password``, access keys and long
hexadecimal numbers.  Beyond these, every value that stands behind a credential
word is split into the parts a guesser would try: common words, dates, repeats,
keyboard walks and, for the rest, single characters.  Dynamic programming finds
the split with the fewest guesses; values that stay expensive are reported, while
placeholders such as ``changeme123`` are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf, log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.words import slices

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# A value in quotes goes on to the same quote on its line, past escaped ones if another follows.  A name
# without a value is matched too, so that a long one is read once and not again from every word in it.
CONTEXT = re.compile(r"""(?ai:pass(?:word|wd|phrase)?|pwd|secret|token|credential|(?:api|access|private)[_-]?key|auth)"""
                     r"""(?:(?ai:s|key|value|[0-9_][a-z0-9_]*+)?["']?[ \t]*[:=][ \t]*(?:"""
                     r"""(?P<quote>["'])(?P<quoted>(?:\\[^\r\n]|(?!(?P=quote))[^\\\r\n]){6,}+"""
                     r"""|(?:(?!(?P=quote))[^\r\n]){6,}+)(?P=quote)"""
                     r"""|["']?(?P<plain>[^\s"'<>(){},;]{6,}))|(?ai:[0-9_][a-z0-9_]*+))""")
KINDS = ("assign", "access", "hex", "guess")

# Frequent words in passwords and placeholders, most frequent first.
COMMON_WORDS = """password admin welcome login master dragon monkey letmein shadow sunshine princess football baseball
secret token user test guest root default change changeme example sample your here null none true false value string
key api access private public hello love summer winter spring autumn monday friday january december company server
database service system prod dev stage local host home house water money happy angel star computer internet freedom
super batman tiger flower orange banana cookie coffee cheese pepper ginger soccer hockey hunter ranger""".split()
RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
LOOK_ALIKES = str.maketrans("4@3105$7", "aaeiosst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
# Letters that read like a word of some language: a vowel, and no five consonants in a row.
READABLE = re.compile(r"(?=[A-Za-z]?[a-z]*[aeiouy])(?![A-Za-z]*[bcdfghjklmnpqrstvwxz]{5})[A-Z]?[a-z]{3,}(?![A-Za-z])")
READABLE_COST = 6.0  # log10 of the words in a large dictionary
# Frequent letter pairs of words, most frequent first.
FREQUENT_PAIRS = frozenset("""
in er on re es ti ng an en te st ar at ed al le ra or ri nt li io co ne de is ic la it el ro ma nd ll se me ns
ta rs ve he ea ch to ca ha tr na di si ou ur ce as ie th ni ac il et pe lo sh ia mi ol ss ge om un rt am pr us
hi ho nc ec ad ts pa ct mo po em ly ai da ke oo ba so ck be ci vi fi ir ig ot sa ay bl ee ut ap su rd ul id no
wa im iv sc mp os tt sp tu gr do ga ow ag pi bo op pl ab cr ry we br rr ki fo ty gh pp bi fe ep gi oc ex cl va
cu um od rn ph rm wi nn bu ev ov ru ey fa ue ip og ld au qu ds lu rg ls av ak rc tl fr gu ht if eg lt ff pt up
ua mm mb ef ew wo go dr uc ui ei""".split())

_NEIGHBOURS = {(a, b) for row in KEYBOARD_ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))}
_LONGEST_WORD = max(map(len, COMMON_WORDS))
_MOST_REPEATED = 8  # longest unit of a repeat


def _character_cost(c: str) -> float:
    """log10 of the characters that a guesser would try at this place."""
    return log10(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 100)


def _word_cost(word: str) -> float:
    """log10 of the guesses for letters that read like a word: a dictionary's words, or more where the letters are odd.

    After each letter a guesser tries those that often follow it first, so long words and rare pairs cost more.
    """
    frequent = sum(pair in FREQUENT_PAIRS for pair in map("".join, zip(word, word[1:])))
    return max(READABLE_COST, frequent * log10(2) + (len(word) - 1 - frequent) * log10(26))


@lru_cache(maxsize=10_000)
def guess_cost(value: str) -> float:
    """log10 of the guesses needed for ``value`` by its cheapest split into parts.

    Takes time in proportion to the length of the value.
    """
    low = value.lower()
    plain = low.translate(LOOK_ALIKES)
    n = len(value)
    cost = [0.0] + [inf] * n
    walk = [1] * n  # length of the keyboard walk that ends here
    same = {unit: [0] * n for unit in range(1, _MOST_REPEATED + 1)}  # characters equal to those one unit before
    for i in range(1, n):
        if (low[i - 1], low[i]) in _NEIGHBOURS:
            walk[i] = walk[i - 1] + 1
        for unit, run in same.items():
            if i >= unit and value[i] == value[i - unit]:
                run[i] = run[i - 1] + 1
    readable = {m.end() - 1: m.start() for m in READABLE.finditer(value)}
    for i in range(n):
        if value[i] in "0123":  # a date may begin here
            for length in (4, 6, 7, 8, 10):
                if i + length <= n and DATE.fullmatch(value, i, i + length):
                    guesses = 365 * 120 if length > 4 else 120
                    cost[i + length] = min(cost[i + length], cost[i] + log10(guesses) + log10(2))
        # A part that ends at i.  Going from one part to the next costs a factor of two.
        best = cost[i] + _character_cost(value[i])
        if walk[i] >= 3:
            best = min(best, cost[i + 1 - walk[i]] + log10(47 * 2 * walk[i]) + log10(2))
        for unit, run in same.items():
            if run[i] >= unit:
                start = i + 1 - run[i]
                best = min(best, cost[start] + log10(1 + run[i] / unit) + log10(2))
        for length in range(3, min(_LONGEST_WORD, i + 1) + 1):
            begin = i + 1 - length
            rank = RANKS.get(low[begin:i + 1]) or 10 * RANKS.get(plain[begin:i + 1], 0)
            if rank:
                cased = 0 if low[begin:i + 1] == value[begin:i + 1] else log10(2)
                best = min(best, cost[begin] + log10(rank + 1) + cased + log10(2))
        if i in readable:
            best = min(best, cost[readable[i]] + _word_cost(low[readable[i]:i + 1]) + log10(2))
        cost[i + 1] = min(cost[i + 1], best)
    return cost[n]


def secret_spans(text: str, least_cost: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets by start, then kind; code points, end exclusive."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    values = [m.span("quoted" if m["quoted"] else "plain") for m in CONTEXT.finditer(text) if m["quoted"] or m["plain"]]
    spans += [("guess", start, end) for start, end in values if guess_cost(text[start:end]) >= least_cost]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def without_secrets(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """The text with every stretch covered by spans replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start > at or not parts:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_cost: float = 8.0) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``; ``secrets`` lists (kind, start, end).

    Values behind credential words are reported from 10 ** ``least_cost`` guesses on.
    Positions are code points, ends exclusive.

    A null text has no secrets.  Repeated rows are scanned each, ids may be null, and
    other columns of ``docs`` are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            found = [secret_spans(t or "", least_cost) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(
                [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kind)],
                names=["doc_id", "secrets"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        scan, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def redacted(docs: DataFrame, text_column: str = "text", least_cost: float = 8.0, mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts have ``mark`` in place of every secret."""
    text = docs.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [without_secrets(t, secret_spans(t, least_cost), mark) if t else t
                     for t in batch.column(text).to_pylist()]
            yield batch.set_column(text, batch.schema.field(text), pa.array(texts, batch.schema.field(text).type))

    return docs.mapInArrow(clean, docs.schema)
