"""Secrets in texts, also where they hide below layers of encoding.

A text is searched for assignments of passwords and keys, cloud access keys
and long hexadecimal strings.  Then its encoded parts are unwrapped (URL and
Unicode escapes, base64, compressed data), and every new layer is searched and
unwrapped in turn until nothing new appears.  A layer that has been seen is
not unwrapped again, so cycles end.  Each finding is mapped back, layer by
layer, to every stretch of the original text that holds it.

Compressed data is unfolded and searched piece by piece, so memory doesn't grow
with what it unfolds to.  Escapes that are escaped many times over
(``%252541``) are undone at once, not one layer at a time.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import re
import zlib
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.pieces import text_slices

#: Kinds of secrets in the order in which they are listed: pattern, group whose length counts, least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
#: Bytes of compressed data that are unfolded at once, and bytes that the next piece repeats.
PIECE_BYTES = 8 << 20
REPEATED_BYTES = 64 << 10

_HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_URL = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u(?:005[Cc]u)*[0-9A-Fa-f]{4}|\\x(?:5[Cc]x)*[0-9A-Fa-f]{2})+")
# What escapes the sign of another escape, as often as it is repeated.
_URL_AGAIN = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")
_UNICODE_AGAIN = re.compile(r"(\\u)(?:005[Cc]u)+(?=[0-9A-Fa-f]{4})|(\\x)(?:5[Cc]x)+(?=[0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]++={0,2}")
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
_STANDARD = str.maketrans("-_", "+/")
# The same searches for whole columns at once: texts without a match need no closer look.
_MAY_HOLD = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]|[0-9a-f]{32}"
_MAY_WRAP = r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}"


@dataclass
class Layer:
    """A text unwrapped from a part of another one, and where its characters come from.

    Data that is still compressed is a layer of bytes.  ``steps`` lists, by rising position in ``text``, where a decoded or a
    literal stretch begins: ``(position, source start, source end, literal)``.
    """

    text: str | bytes
    steps: list[tuple[int, int, int, bool]]

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The span of the outer text behind ``text[start:end]``, and whether any of it was decoded."""
        first = bisect_right(self.steps, start, key=lambda s: s[0]) - 1
        last = bisect_right(self.steps, end - 1, key=lambda s: s[0]) - 1
        decoded = any(not s[3] for s in self.steps[first : last + 1])
        at, a, _, literal = self.steps[first]
        a = a + start - at if literal else a
        at, b, until, literal = self.steps[last]
        b = b + end - at if literal else until
        return a, b, decoded


def _escapes(text: str, pattern: re.Pattern, decode: Callable[[str], str]) -> Iterator[Layer]:
    """The whole text with every escaped run replaced by what it stands for."""
    out, steps, at, done = [], [], 0, 0
    for m in pattern.finditer(text):
        plain, decoded = text[done : m.start()], decode(m[0])
        if plain:
            steps.append((at, done, m.start(), True))
        if decoded:
            steps.append((at + len(plain), m.start(), m.end(), False))
        out += plain, decoded
        at, done = at + len(plain) + len(decoded), m.end()
    if done:
        if done < len(text):
            steps.append((at, done, len(text), True))
        yield Layer("".join(out) + text[done:], steps)


def _url_escapes(run: str) -> str:
    return unquote(_URL_AGAIN.sub("%", run))


def _unicode_escapes(run: str) -> str:
    units = [int(x, 16) for x in re.findall(r"\\[ux]([0-9A-Fa-f]+)", _UNICODE_AGAIN.sub(lambda m: m[1] or m[2], run))]
    return b"".join(u.to_bytes(2, "little") for u in units).decode("utf-16-le", "replace")


def _opener(data: bytes) -> Callable | None:
    """What unfolds ``data``, judged by its first bytes, or None if it is not compressed."""
    if data.startswith(b"\x1f\x8b"):
        return lambda: zlib.decompressobj(31)
    if data.startswith(b"BZh"):
        return bz2.BZ2Decompressor
    return zlib.decompressobj if data.startswith(b"\x78") and int.from_bytes(data[:2]) % 31 == 0 else None


def _members(data: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Up to ``PIECE_BYTES`` at a time of what the compressed members at the start of ``data`` hold, and where each member lies."""
    rest = data
    while opener := _opener(rest):
        machine, start, fed = opener(), len(data) - len(rest), rest
        found = []
        try:
            while not machine.eof:
                piece = machine.decompress(fed, PIECE_BYTES)
                # A zlib object hands back what it has not read; a bz2 one keeps it.
                fed = getattr(machine, "unconsumed_tail", b"")
                if not piece:
                    break
                if found:
                    yield found.pop(), start, len(data)
                found.append(piece)
        except (zlib.error, OSError, ValueError):
            if not found:
                return
        rest = machine.unused_data if machine.eof else b""
        end = len(data) - len(rest)
        yield (found.pop() if found else b""), start, end
        # Members may be padded with zeros.
        rest = rest.lstrip(b"\0")


def _unfold(data: bytes) -> Iterator[tuple[bytes, list[tuple[int, int, int, bool]]]]:
    """What the compressed members that ``data`` begins with hold together, in pieces, with the steps in each.

    A piece repeats the end of the one before, so that what lies across the cut is found.
    """
    held, steps = b"", []
    for found, start, end in _members(data):
        if len(held) >= PIECE_BYTES:
            yield held, steps
            cut = len(held) - REPEATED_BYTES
            last = max(i for i, s in enumerate(steps) if s[0] <= cut)
            steps = [(max(0, at - cut), *source) for at, *source in steps[last:]]
            held = held[cut:]
        steps.append((len(held), start, end, False))
        held += found
    if steps:
        yield held, steps


def _members_end(data: bytes) -> int:
    """Where the compressed members that ``data`` begins with end; 0 without any."""
    return max((end for _, _, end in _members(data)), default=0)


def _decoded(run: str) -> bytes:
    """The bytes of a base64 run without padding; a last character that holds no whole byte is left out."""
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run.translate(_STANDARD) + "=" * (-len(run) % 4))


def _opened(data: bytes, steps: list[tuple[int, int, int, bool]]) -> Iterator[Layer]:
    """``data`` as text, with a mark for what is none, and as compressed data if it looks so; ``steps`` count bytes."""
    decoder, held, places, size = getincrementaldecoder("utf-8")("replace"), [], [], 0
    for (at, *source), until in zip(steps, [s[0] for s in steps[1:]] + [len(data)]):
        places.append((size, *source))
        held.append(decoder.decode(data[at:until], until == len(data)))
        size += len(held[-1])
    if size:
        yield Layer("".join(held), places)
    if _opener(data):
        yield Layer(data, steps)


def _joined(text: str, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """What base64 ``lines`` hold together.

    Words before the data may look like its first lines, so the lines are read
    from up to four starts, which together fit every line's place among the
    groups of four characters; compressed data may begin with any line.
    """
    run = "".join(text[a:b] for a, b in lines).rstrip("=")
    if len(run) < 16:
        return
    starts = list(accumulate((b - a for a, b in lines), initial=0))
    for first in {starts[k] % 4: k for k in reversed(range(len(lines) - 1))}.values():
        data = _decoded(run[starts[first] :])
        steps, begins, done = [], [], 0
        for k in range(first, len(lines)):
            size = starts[k + 1] - starts[first]
            if (starts[k] - starts[first]) % 4 == 0 and _opener(data[done : done + 3]):
                begins.append(len(steps))
            # A byte may begin in one line and end in the next.
            for until, end in ((size * 3 // 4, k), (-(-size * 3 // 4), min(k + 1, len(lines) - 1))):
                if done < min(until, len(data)):
                    steps.append((done, lines[k][0], lines[end][1], False))
                    done = until
        yield from _opened(data, steps)
        done = 0
        for k in begins:
            start = steps[k][0]
            if start >= done and (size := _members_end(data[start:])):
                done = start + size
                if start:
                    yield Layer(data[start:done], [(at - start, *source) for at, *source in steps[k:] if at < done])


def _packed(text: str) -> Iterator[Layer]:
    """What base64 runs hold, each by itself and joined over line breaks."""
    for m in _BASE64.finditer(text):
        yield from _opened(_decoded(m[0].rstrip("=")), [(0, m.start(), m.end(), False)])
    for m in _LINES.finditer(text):
        yield from _joined(text, [line.span() for line in _LINE.finditer(text, m.start(), m.end())])


def _unwrapped(text: str) -> Iterator[Layer]:
    yield from _escapes(text, _URL, _url_escapes)
    yield from _escapes(text, _UNICODE, _unicode_escapes)
    yield from _packed(text)


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, least) in KINDS.items():
        # A long run of hexadecimal digits begins where a run begins, so shorter ones need no look.
        for m in (_HEX_RUN if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                yield kind, m.start(), m.end()


def _in_compressed(data: bytes, around: frozenset[bytes]) -> set[tuple[str, int, int]]:
    """Findings in what ``data`` unfolds to, as spans of ``data``; none if it lies in itself."""
    name = hashlib.sha256(data).digest()
    found = set()
    for piece, steps in _unfold(data) if name not in around else ():
        for layer in _opened(piece, steps):
            if isinstance(layer.text, bytes):
                inside = _in_compressed(layer.text, around | {name})
            else:
                inside = set().union(*_search(layer.text, around | {name}))
            found |= {(kind, *layer.source(a, b)[:2]) for kind, a, b in inside}
    return found


def _search(text: str, around: frozenset[bytes] = frozenset()) -> tuple[set[tuple[str, int, int]], set[tuple[str, int, int]]]:
    """Findings ``(kind, start, end)`` in the text itself, and those below layers of encoding.

    ``around`` names the compressed data that the text lies in.
    """
    # Every distinct text is unwrapped once; ``places`` lists all layers that hold it, with the text around each.
    places: dict[str | bytes, list[tuple[str, Layer]]] = {text: []}
    work, fresh = [text], []
    while work:
        outer = work.pop()
        for layer in _unwrapped(outer):
            if layer.text not in places:
                places[layer.text] = []
                if isinstance(layer.text, str):
                    work.append(layer.text)
            places[layer.text].append((outer, layer))
    # What a text holds is handed on to all places of the text, up to the original.
    for inner, held_by in places.items():
        packed = isinstance(inner, bytes)
        for kind, a, b in (_in_compressed(inner, around) if packed else _matches(inner)) if held_by else ():
            for outer, layer in held_by:
                start, end, decoded = layer.source(a, b)
                if decoded:
                    fresh.append((outer, (kind, start, end)))
    below: dict[str | bytes, set[tuple[str, int, int]]] = {inner: set() for inner in places}
    while fresh:
        inner, finding = fresh.pop()
        if finding not in below[inner]:
            below[inner].add(finding)
            kind, a, b = finding
            fresh += [(outer, (kind, *layer.source(a, b)[:2])) for outer, layer in places[inner]]
    return set(_matches(text)), below[text]


def find_in_text(text: str) -> list[tuple[str, int, int, bool]]:
    """Secrets of one text as ``(kind, start, end, plain)``, by start and then kind.

    Positions are code points, end exclusive.  ``plain`` findings lie in the
    text itself; for the others the span covers the encoded stretch.
    """
    order = list(KINDS)
    plain, hidden = _search(text)
    found = [(*x, True) for x in plain] + [(*x, False) for x in hidden - plain]
    return sorted(found, key=lambda x: (x[1], order.index(x[0]), x[2]))


_SPANS = "array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>"


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets`` to ``documents``: the findings of :func:`find_in_text` in ``text``.

    Null and empty texts have none.  A column called ``secrets`` is replaced.
    """
    kept = [f for f in documents.schema.fields if f.name != "secrets"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])
        for rows in text_slices(batches, "text"):
            texts = pc.fill_null(rows.column("text"), "")
            holds = pc.or_(pc.match_substring_regex(texts, _MAY_HOLD), pc.match_substring_regex(texts, _MAY_WRAP))
            found = []
            for text, look in zip(texts.to_pylist(), holds.to_pylist()):
                spans = find_in_text(text) if look or next(_packed(text), None) else []
                found.append([dict(zip(("kind", "start", "end", "plain"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [rows.column(f.name) for f in kept] + [pa.array(found, pa.list_(span))], names=[f.name for f in kept] + ["secrets"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + f", secrets {_SPANS}"
    return documents.select([F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, schema)


def redacted(text: Column, secrets: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every finding of ``secrets`` replaced by ``mark``; findings that overlap become one."""
    # State: the text so far, and the position up to which the original is used.
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("done"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["done"]
        between = F.substring(text, (state["done"] + 1).cast("int"), (s["start"] - state["done"]).cast("int"))
        return F.struct(
            F.when(fresh, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"),
            F.greatest(state["done"], s["end"]).alias("done"),
        )

    done = F.aggregate(secrets, start, step, lambda s: F.concat(s["out"], F.substring(text, (s["done"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)
