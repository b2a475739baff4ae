"""Secrets in texts: assignments, access keys, hex strings and other random strings.

Prose and identifiers are made of frequent pieces, so a token of a trained
vocabulary covers several of their characters.  Random strings break into many
short tokens.  A string with few characters per token is taken for a secret,
unless it has the form of a digest or of a known identifier.  Rare words break into
short tokens too, so the limit is stricter for strings that could be one: letters of
one case.
"""

from __future__ import annotations

import re
from collections import deque

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimlens.llm.tokens import encoder, read_vocabulary

KINDS = ("assign", "access", "hex", "random")

# Searched in lower-cased text.
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
# MD5, SHA-1 and SHA-2 digests in hex, UUIDs, and plain numbers.
KNOWN_FORM = re.compile(
    rb"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    rb"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_-]+)"
)

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def secret_spans(
    text: Column, max_chars_per_token: float = 2.0, max_for_one_case: float = 1.8, vocabulary: bytes | None = None
) -> Column:
    """All secrets of each text as (kind, start, end), in code points, ordered by start and kind.

    ``assign``: a value of six or more characters given to a password, secret,
    token or API key.  ``access``: an access key id of 20 or more characters.
    ``hex``: 24 or more hex digits.  ``random``: another string of at least 16
    characters with at most ``max_chars_per_token`` characters to a token
    (``max_for_one_case`` where its letters could be those of a word), no known
    form, and no overlap with the other kinds.
    A null or empty text has none.
    """
    vocabulary = vocabulary or read_vocabulary()

    @arrow_udf(SPANS_TYPE)
    def found(texts: pa.Array) -> pa.Array:
        encode = encoder(vocabulary).encode_ordinary
        rows = [find_secrets(t.as_py() or b"", encode, max_chars_per_token, max_for_one_case) for t in texts]
        return pa.array(
            [[dict(zip(("kind", "start", "end"), span)) for span in row] for row in rows],
            type=pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
        )

    return found(text.cast("binary"))


def find_secrets(body: bytes, encode, max_chars_per_token: float, max_for_one_case: float) -> list[tuple[str, int, int]]:
    """The spans of one UTF-8 text."""
    lower = body.lower()
    spans = []
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(lower) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(body) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(body)]
    sure = deque(sorted((start, end) for _, start, end in spans))
    taken = 0  # no span that starts before the candidate reaches further than this
    for m in CANDIDATE.finditer(body):
        start, end = m.span()
        while sure and sure[0][0] < end:
            taken = max(taken, sure.popleft()[1])
        if taken <= start and _is_random(m[0], encode, max_chars_per_token, max_for_one_case):
            spans.append(("random", start, end))
    spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return _in_code_points(body, spans)


def _is_random(string: bytes, encode, max_chars_per_token: float, max_for_one_case: float) -> bool:
    if KNOWN_FORM.fullmatch(string):
        return False
    mixed = re.search(rb"[a-z][A-Z]", string) or re.search(rb"[0-9]", string) and re.search(rb"[A-Za-z]", string)
    limit = max_chars_per_token if mixed else max_for_one_case if re.search(rb"[A-Za-z]", string) else 0
    return limit > 0 and len(string) <= limit * len(encode(string.decode("ascii")))


def _in_code_points(body: bytes, spans: list) -> list[tuple[str, int, int]]:
    """Byte positions turned into character positions; the spans are ordered and hold ASCII only."""
    at = chars = 0
    moved = []
    for kind, start, end in spans:
        chars, at = chars + len(body[at:start].decode("utf-8", "replace")), start
        moved.append((kind, chars, chars + end - start))
    return moved


def redacted(text: Column, **settings) -> Column:
    """The text with every secret replaced by its kind in brackets; null stays null."""
    spans = secret_spans(text, **settings)

    @arrow_udf("string")
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_cut(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], type=pa.string())

    return F.coalesce(replaced(text, spans), text)


def _cut(text: str | None, spans: list) -> str | None:
    """None where nothing changes; overlapping spans go together."""
    if not spans:
        return None
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
