"""Find secrets in texts, also inside nested encodings.

Patterns find assigned passwords and tokens, cloud access keys and long hexadecimal keys.  Then a worklist
unwraps every encoded stretch (URL escapes, backslash escapes, base64 also over line ends, gzip and zlib), scans
the decoded text by the same patterns and looks there for further layers, until nothing new appears.  A layer that
was seen before is not scanned again, so encodings that lead back to themselves end.  Each find is given at the
place in the original text that it was decoded from.

Decoded layers hold one character for each byte: the patterns need only ASCII, and compressed bytes stay whole.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.spans import Span, joined
from ledgerline.llm.tables import by_batch, read_table, texts_of

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

ESCAPED = re.compile(r"""%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\[\\'"/bfnrt]|&#[0-9]{1,6};""")
CONTROLS = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}

#: Base64, also broken into lines; a line on which further words follow doesn't continue it.
WRAPPED = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++(?![ \t]+[^\s]))*+={0,2}")
RUN = re.compile(r"[A-Za-z0-9+/_-]+")
#: A short beginning of base64 at the end of the line before.
LEAD = re.compile(r"[A-Za-z0-9+/_-]{1,15}(?=[ \t]*\r?\n[ \t]*\Z)")
STANDARD = str.maketrans("-_", "+/")

COMPRESSED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
#: Beyond this many nested layers, escapes within escapes are undone all at once instead of layer by layer.
DEEP = 12
LONGEST_ESCAPE = 9

#: Compressed bytes that are unpacked at once.
PIECE_BYTES = 4096
#: A large unpacked layer is scanned in windows of this size, so that a crafted text can't exhaust a task's memory.
#: Each window repeats half of the one before: what is no longer than that lies whole in one of them.
WINDOW_BYTES = 64 << 20


def pattern_spans(text: str) -> list[Span]:
    """The leftmost matches of each pattern that are long enough."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if ":" in text or "=" in text else []
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class Layer:
    """A text decoded from parts of an outer one.

    Part i begins at ``starts[i]`` and came from ``sources[i]``, the (start, end, copied) of a stretch of the outer
    text.  A character of a copied part has its own place there; any other was decoded from the whole stretch.
    """

    def __init__(self, text: str, outer: Layer | None = None, starts: list[int] = (), sources: list[tuple[int, int, bool]] = ()):
        self.text, self.outer, self.starts, self.sources = text, outer, starts, sources
        self.depth: int = outer.depth + 1 if outer else 0

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where the stretch came from in the original text."""
        layer = self
        while layer.outer:
            start, end = layer._source(start)[0], layer._source(end - 1)[1]
            layer = layer.outer
        return start, end

    def _source(self, at: int) -> tuple[int, int]:
        part = bisect_right(self.starts, at) - 1
        start, end, copied = self.sources[part]
        start += (at - self.starts[part]) * copied
        return start, start + 1 if copied else end


def _character(escape: str) -> str:
    """What an escape stands for; an escaped byte becomes the character of that number."""
    if escape[0] == "&":
        return chr(int(escape[2:-1]) % 0x110000)
    if len(escape) == 2:
        return CONTROLS.get(escape[1], escape[1])
    return chr(int(escape[1 if escape[0] == "%" else 2:], 16))


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """The whole text with its escapes decoded once; nothing without escapes."""
    text = layer.text
    if not ("%" in text or "\\" in text or "&#" in text):
        return
    parts, starts, sources, size, at = [], [], [], 0, 0
    for match in ESCAPED.finditer(text):
        start, end = match.span()
        if at < start:
            parts.append(text[at:start])
            starts.append(size)
            sources.append((at, start, True))
            size += start - at
        parts.append(_character(match[0]))
        starts.append(size)
        sources.append((start, end, False))
        size, at = size + 1, end
    if parts:
        if at < len(text):
            parts.append(text[at:])
            starts.append(size)
            sources.append((at, len(text), True))
        yield Layer("".join(parts), layer, starts, sources)


def _settled(layer: Layer) -> Iterator[Layer]:
    """The text with its escapes decoded until none is left, in one pass from the end; nothing without escapes.

    What follows a character is fully decoded when its turn comes, so an escape that earlier ones uncover is
    complete by then.  Each one decoded shortens the text, so the pass takes time in proportion to the text.
    """
    text, out, changed = layer.text, [], False  # out: (character, start, end) from the last to the first
    for at in range(len(text) - 1, -1, -1):
        character, start, end = text[at], at, at + 1
        while character in "%\\&":
            match = ESCAPED.match(character + "".join(item[0] for item in out[:-LONGEST_ESCAPE:-1]))
            if not match:
                break
            size, changed = match.end() - 1, True
            character, end = _character(match[0]), max(end, *(item[2] for item in out[-size:]))
            del out[-size:]
        out.append((character, start, end))
    if changed:
        out.reverse()
        yield Layer("".join(item[0] for item in out), layer, list(range(len(out))),
                    [(start, end, end == start + 1) for _, start, end in out])


def _readings(runs: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring lines of base64 that may belong together, and lines that may stand alone.

    Lines belong together if all but the first and the last have one width and the last isn't wider.  A line is also
    read alone where the joined reading doesn't hold its bytes, as lines of other widths than a multiple of four
    can be texts of their own.
    """
    widths = [end - start for start, end in runs]
    held = [False] * len(runs)
    for i, width in enumerate(widths):
        if held[i]:
            continue
        last = i + 1
        if last < len(runs) and (i == 0 or width != widths[i - 1]):
            full = max(width, widths[last])
            while last < len(runs) and widths[last] == full:
                last += 1
            last += last < len(runs) and widths[last] < full
            at = 0
            for j in range(i, last):
                held[j] = held[j] or at % 4 == 0 and (widths[j] % 4 == 0 or j == last - 1)
                at += widths[j]
            yield runs[i:last]
        if last == i + 1 or not held[i]:
            yield runs[i:i + 1]


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    """The bytes of the layer's base64 stretches."""
    text = layer.text
    for match in WRAPPED.finditer(text):
        runs = [m.span() for m in RUN.finditer(text, *match.span())]
        if lead := LEAD.search(text, max(0, match.start() - 40), match.start()):
            runs.insert(0, lead.span())
        for lines in _readings(runs):
            body = "".join(text[start:end] for start, end in lines).translate(STANDARD)
            body = body[:len(body) - (len(body) % 4 == 1)]
            starts, sources, size = [], [], 0
            for start, end in lines:
                starts.append(size * 3 // 4)
                sources.append((start, match.end() if end == runs[-1][1] else end, False))
                size += end - start
            yield Layer(binascii.a2b_base64(body + "=" * (-len(body) % 4)).decode("latin-1"), layer, starts, sources)


def _inflated(data: bytes, start: int) -> Iterator[tuple[bytes, int]]:
    """(unpacked bytes, end of what they came from), piece by piece, of the stream at ``start`` up to any damage."""
    engine = zlib.decompressobj(47)
    for at in range(start, len(data), PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES]
        try:
            out = engine.decompress(piece)
        except zlib.error:
            return
        yield out, at + len(piece) - len(engine.unused_data)
        if engine.eof:
            return


def _windows(pieces: Iterator[tuple[bytes, int]]) -> Iterator[bytes]:
    window, fresh = bytearray(), False
    for piece, _ in pieces:
        window += piece
        fresh = fresh or bool(piece)
        if len(window) >= WINDOW_BYTES:
            yield bytes(window)
            del window[:-(WINDOW_BYTES // 2)]
            fresh = False
    if fresh:
        yield bytes(window)


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """The contents of the layer's gzip and zlib streams."""
    data = layer.text.encode("latin-1", "replace")
    at = 0
    while match := COMPRESSED.search(data, at):
        start = end = match.start()
        for _, end in _inflated(data, start):
            pass
        if end > start:
            for window in _windows(_inflated(data, start)):
                yield Layer(window.decode("latin-1"), layer, [0], [(start, end, False)])
        at = max(end, start + 1)


def _inner(layer: Layer) -> Iterator[Layer]:
    yield from _unescaped(layer) if layer.depth < DEEP else _settled(layer)
    yield from _unwrapped(layer)
    if layer.outer:
        yield from _unpacked(layer)


def secret_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(spans found in the text itself, further spans found in its decoded layers)."""
    base = pattern_spans(text)
    more: set[Span] = set()
    seen, work = {hash(text)}, [_inner(Layer(text))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and (key := hash((layer.text, layer.place(0, len(layer.text))))) not in seen:
            seen.add(key)
            more.update((kind, *layer.place(start, end)) for kind, start, end in pattern_spans(layer.text))
            work.append(_inner(layer))
    return base, sorted(more - set(base))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): counts by kind, a digest of the spans in plain text, and all spans.

    A null text is empty; other columns are left out.
    """
    def found(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [secret_spans(text) for text in texts_of(batch)]
        return {"doc_id": batch.column(0),
                **{f"n_{kind}": [sum(s[0] == kind for s in base) for base, _ in rows] for kind in KINDS},
                "base_sha256": [hashlib.sha256(joined(base, KINDS).encode()).hexdigest() for base, _ in rows],
                "spans": [joined(base + more, KINDS) for base, more in rows]}

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        by_batch(found, names, [pa.int64()] * 4 + [pa.string()] * 2),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of ``folder``."""
    return find_secrets(read_table(spark, folder, "documents"))
