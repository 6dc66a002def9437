"""Cutting texts into the words that public BPE vocabularies merge within.

Words are runs of letters, of numbers or of signs, and the English
contractions.  They are found by numpy in the UTF-8 bytes of many texts at
once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from wayfare.llm.pieces import Spans, text_bytes

#: What follows an apostrophe in the contractions that are words.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, NUMBER, SIGN = range(4)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point: white space, letter, number or (any other) sign.

    The Unicode tables are those of the tokenizer libraries, which may know fewer
    characters than other packages.  An encoding without merges turns the
    characters that its pattern finds into their bytes.
    """
    single = {bytes([b]): b for b in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        found = tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        kinds[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = kind
    return kinds


def code_points(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of UTF-8 bytes begin, and their code points."""
    lead = np.flatnonzero((raw[:-8] & 0xC0) != 0x80)
    first = raw[lead].astype(np.int32)
    points = first.copy()
    for size, least, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        held = np.flatnonzero((first >= least) & (first < 0x100 - (0x80 >> size)))
        point = first[held] & mask
        for i in range(1, size):
            point = point << 6 | raw[lead[held] + i] & 0x3F
        points[held] = point
    return lead, points


def cut_words(texts: pa.Array, kinds: np.ndarray, special: Mapping[str, int], spaces: bool = True) -> tuple[Spans, np.ndarray]:
    """The words of all texts, and the ids of those that are strings of ``special`` (-1 for the others).

    With ``spaces``, a space before a word belongs to it and the rest of the
    white space forms words too, so that the words make up the whole text.
    Without, white space only separates words, and every number character is
    a word of its own.
    """
    raw, offsets = text_bytes(texts)
    lead, points = code_points(raw)
    kind = kinds[points]
    text_first = np.zeros(len(lead) + 1, bool)
    text_first[np.searchsorted(lead, offsets)] = True
    whole = raw[:-8].tobytes()
    cuts = [(m.start(), m.end(), i) for s, i in special.items() for m in regex.finditer(regex.escape(s.encode()), whole)]
    cuts = [c for c in cuts if np.searchsorted(offsets, c[0], "right") == np.searchsorted(offsets, c[1] - 1, "right")]
    for a, b, _ in cuts:
        text_first[np.searchsorted(lead, (a, b))] = True
    space = kind == SPACE
    begins = np.ones(len(lead), bool)
    begins[1:] = kind[1:] != kind[:-1]
    if spaces:
        begins[1:] &= ~((points[:-1] == 0x20) & ~space[1:])
        # The last white space before a word stands apart from the rest, or belongs to the word.
        begins[:-1] |= space[:-1] & ~space[1:] & ~text_first[1:-1]
    else:
        begins |= kind == NUMBER
    begins |= text_first[:-1]
    for i in np.flatnonzero(begins & (points == ord("'"))):
        size = 0
        if not text_first[i + 1]:
            after = "".join(map(chr, points[i + 1 : i + (2 if text_first[i + 2] else 3)]))
            size = next((len(c) for c in CONTRACTIONS if after.startswith(c)), 0)
        if size:
            begins[i + 1 : i + 1 + size] = False
            if i + 1 + size < len(lead):
                begins[i + 1 + size] |= kind[i + 1 + size] == LETTER
    for a, b, _ in cuts:
        begins[np.searchsorted(lead, a) + 1 : np.searchsorted(lead, b)] = False
    starts = lead[begins]
    ends = np.append(starts[1:], offsets[-1])[: len(starts)]
    added = np.full(len(starts), -1)
    for a, _, i in cuts:
        added[np.searchsorted(starts, a)] = i
    if not spaces:
        filled = ~space[begins]
        starts, ends, added = starts[filled], ends[filled], added[filled]
    return Spans(raw, offsets, starts, ends), added
