"""Secret scans that look through layers of encoding.

A text is scanned as it stands, then every encoded run in it (percent escapes,
``\\uXXXX`` escapes, base64, and compressed data inside base64) is unwrapped and
put on a worklist, scanned, and searched for further runs until nothing new
appears.  Base64 that is wrapped over several lines is one run.  A layer that the
same run already gave is dropped, which ends cycles.  A secret found in a layer is
reported at the span of the outermost run that holds it.

Every decoded layer is scanned, also one with bytes that aren't text.  Compressed
data is unpacked and scanned in overlapping pieces, so memory stays in proportion
to the document; the time grows with what the data unpacks to.
"""

from __future__ import annotations

import base64
import bisect
import codecs
import hashlib
import itertools
import re
import urllib.parse
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Runs are only tried from their first character, so a long run without escapes is read once.
_PERCENT = re.compile(r"(?<![!-~])(?=[!-~]*?%[0-9A-Fa-f]{2})[!-~]+")
_ESCAPED = re.compile(r"(?<![!-~])(?=[!-~]*?\\u[0-9A-Fa-f]{4})[!-~]+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Neighbouring lines of base64, of which the last may be short but has nothing behind it.
_WRAPPED = re.compile(r"""(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+\r?\n[\x20\t]*+)+[A-Za-z0-9+/_-]++={0,2}+(?=[^\w\s]*\s*?(?:\n|\Z))""")
_WRAPPED_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_KEYWORDS = ("passw", "secret", "token", "api")
# Bytes that compressed data is unpacked to at a time, and characters that a piece shares with the next at least.
PIECE = 1 << 24
OVERLAP = 1 << 12

Span = tuple[int, int, str]


def scan_layer(text: str) -> list[Span]:
    """Secrets that stand openly in ``text``: (start, end, kind), leftmost without overlap per kind."""
    lower = text.lower()
    found = []
    if any(word in lower for word in _KEYWORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def _open_run(text: str, longest: int) -> int:
    """Where the piece behind ``text`` starts, so that it holds the run whole that may go on there.

    Of a run over ``longest`` characters only the end is taken, from a whole group of four.
    """
    last = max(0, len(text) - OVERLAP)
    start = max(text.rfind(c, 0, last) for c in " \t\r\n") + 1
    while (line_end := text.rfind("\n", 0, start)) >= 0 and not text[line_end:start].strip():
        words = text[text.rfind("\n", 0, line_end) + 1 : line_end].split()
        if not words or not _BASE64.fullmatch(words[-1]):
            break
        start = text.rindex(words[-1], 0, line_end)
    if len(text) - start <= longest:
        return start
    line = text.rfind("\n", start, last) + 1 or start
    return line + (last - line) // 4 * 4


def _unpacked(data: bytes) -> Iterator[str]:
    """Text of compressed data in pieces, and of the data itself if it can't be unpacked."""
    unpack, decoder, rest, held = zlib.decompressobj(wbits=47), codecs.getincrementaldecoder("utf-8")("replace"), data, ""
    while not unpack.eof:
        try:
            plain = unpack.decompress(rest, PIECE)
        except zlib.error:
            yield data.decode(errors="replace")
            return
        rest = unpack.unconsumed_tail
        if not plain and not rest:
            return
        text = held + decoder.decode(plain)
        yield text
        # Packed data hardly shrinks when packed again, so a packed run inside is no longer than this.
        held = "" if unpack.eof else text[_open_run(text, max(PIECE, 2 * len(data))) :]


def _from_base64(run: str) -> Iterator[str]:
    body = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    # A single character behind the last group of four holds no whole byte.
    body = body[: len(body) - (len(body) % 4 == 1)]
    data = base64.b64decode(body + "=" * (-len(body) % 4))
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        yield from _unpacked(data)
    else:
        yield data.decode(errors="replace")


def _wrapped_runs(text: str) -> Iterator[tuple[int, int]]:
    """Spans of base64 over several lines: lines of one width with a last one that may be shorter, and all neighbouring lines."""
    for m in _WRAPPED.finditer(text):
        lines = [line.span() for line in _WRAPPED_LINE.finditer(text, *m.span())]
        widths = [end - start for start, end in lines]
        first = 0
        for k in range(1, len(lines) + 1):
            if k == len(lines) or widths[k] > widths[first] or widths[k - 1] < widths[first]:
                if 1 < k - first < len(lines):
                    yield lines[first][0], lines[k - 1][1]
                first = k
        yield m.span()


def unwrap(text: str) -> Iterator[tuple[int, int, str]]:
    """Encoded runs of ``text`` with what they hold: (start, end, plain text)."""
    if "%" in text:
        for m in _PERCENT.finditer(text):
            yield *m.span(), urllib.parse.unquote(m[0], errors="replace")
    if "\\u" in text:
        for m in _ESCAPED.finditer(text):
            plain = re.sub(r"\\u([0-9A-Fa-f]{4})", lambda u: chr(int(u[1], 16)), m[0])
            yield *m.span(), plain.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    for start, end in itertools.chain((m.span() for m in _BASE64.finditer(text)), _wrapped_runs(text)):
        for plain in _from_base64(text[start:end]):
            yield start, end, plain


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets that stand openly, and those plus the ones in encoded layers; sorted by start, then kind."""
    by_place = lambda spans: sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    plain = scan_layer(text)
    found: dict[tuple[int, int], Counter] = defaultdict(Counter)
    # A layer counts as seen only inside the same outermost run, so copies of a run are all reported.
    # Layers are unwrapped one by one, the deepest first, so few are held at a time.
    seen, work = set(), [(None, unwrap(text))]
    while work:
        outer, layers = work[-1]
        if (inner := next(layers, None)) is None:
            work.pop()
            continue
        start, end, layer = inner
        run = outer or (start, end)
        key = run, hashlib.sha256(layer.encode(errors="surrogatepass")).digest()
        if key in seen:
            continue
        seen.add(key)
        if secrets := scan_layer(layer):
            found[run].update(kind for _, _, kind in secrets)
        work.append((run, unwrap(layer)))
    return by_place(plain), by_place({*plain, *_outermost(text, found)})


def _outermost(text: str, found: dict[tuple[int, int], Counter]) -> Iterator[Span]:
    """Spans of the runs in ``found``; a wrapped run stands for its lines unless they hold more secrets by themselves."""
    wrapped = sorted((run for run in found if "\n" in text[slice(*run)]), key=lambda run: run[1] - run[0])
    starts = sorted(found) if wrapped else []
    for run in wrapped:
        low, high = bisect.bisect_left(starts, (run[0],)), bisect.bisect_left(starts, (run[1],))
        inner = [r for r in starts[low:high] if r != run and r[1] <= run[1]]
        for kind in KINDS:
            if found[run][kind] >= sum(found[r][kind] for r in inner):
                for r in inner:
                    found[r][kind] = 0
            else:
                found[run][kind] = 0
    for (start, end), kinds in found.items():
        yield from ((start, end, kind) for kind, n in kinds.items() if n)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(text or "") for text in (x.as_py() for x in batch["text"])]
        counts = [pa.array([sum(s[2] == kind for s in plain) for plain, _ in found], pa.int64()) for kind in KINDS]
        plain = [_listed(spans) for spans, _ in found]
        every = [_listed(spans) for _, spans in found]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *counts, pa.array(plain, pa.string()), pa.array(every, pa.string())],
            ["doc_id", "n_assign", "n_access", "n_hex", "open_spans", "spans"],
        )


def secret_scan(documents: DataFrame) -> DataFrame:
    """Spans of secrets in every row of ``documents`` (doc_id, text).

    Returns doc_id, the number of openly standing secrets per kind,
    ``open_spans`` and ``spans`` (with those in encoded layers), each as
    ``kind:start:end`` in code points.  Null and empty texts have none.
    Repeated rows give repeated results.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, n_assign long, n_access long, n_hex long, open_spans string, spans string"
    return documents.select("doc_id", "text").mapInArrow(_scan, columns)
