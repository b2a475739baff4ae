"""Text quality by word counts and by how well the text compresses.

Repetitive text compresses far better than prose, random characters far worse.
How well prose compresses depends on its length, so each length has limits of
its own; a text must keep them as a whole and in its fixed-size chunks.  One
chunk that compresses too little is enough to reject a text of any length.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# (length in bytes, lowest, highest) share of its size that a text of prose keeps
# when compressed; between two lengths the limits follow the logarithm of the length.
BANDS = (
    (128, 0.480, 1.100),
    (256, 0.500, 0.900),
    (512, 0.500, 0.800),
    (1024, 0.478, 0.700),
    (2048, 0.452, 0.620),
    (4096, 0.434, 0.560),
    (8192, 0.415, 0.520),
    (16384, 0.403, 0.490),
    (32768, 0.388, 0.470),
    (65536, 0.375, 0.460),
    (262144, 0.350, 0.460),
)

WHITE_SPACE = b" \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"

QUALITY_TYPE = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,ratio:double,max_chunk_ratio:double,chunks_below:double,kept:boolean>"
)


def text_quality(
    text: Column,
    bands: tuple = BANDS,
    chunk_bytes: int = 4096,
    max_chunks_below: float = 0.2,
    level: int = 3,
) -> Column:
    """Word counts, compression ratios and verdict of each text, as a struct.

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    of their words in repeated three-word windows.  ``ratio`` is the compressed
    share of the whole text, ``max_chunk_ratio`` the largest of its chunks, and
    ``chunks_below`` the share of chunks below the band of their length (null
    and 0 for texts of at most one chunk).  Chunks overlap by half, so that
    random characters fill most of one wherever they start.
    ``kept`` is false for texts that fail any of them.  A null text counts as one
    without words: it fails, with null ratio.
    """

    @arrow_udf(QUALITY_TYPE)
    def measured(texts: pa.Array) -> pa.Array:
        import zstandard

        compress = zstandard.ZstdCompressor(level=level).compress
        rows = []
        for value in texts:
            body = value.as_py() or b""
            row = word_counts(body)
            row["ratio"] = row["max_chunk_ratio"] = row["chunks_below"] = None
            row["kept"] = False
            if not row["base_failed"]:
                row["ratio"] = len(compress(body)) / len(body)
                lowest, highest = limits(bands, chunk_bytes)
                chunks = _chunk_ratios(body, compress, chunk_bytes)
                row["max_chunk_ratio"] = max(chunks, default=None)
                row["chunks_below"] = sum(ratio < lowest for ratio in chunks) / max(1, len(chunks))
                row["kept"] = (
                    within(bands, len(body), row["ratio"])
                    and max(chunks, default=0.0) <= highest
                    and row["chunks_below"] <= max_chunks_below
                )
            rows.append(row)
        return pa.array(rows, type=_ARROW_TYPE)

    return measured(text.cast("binary"))


_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_())]
    + [(name, pa.float64()) for name in ("ratio", "max_chunk_ratio", "chunks_below")]
    + [("kept", pa.bool_())]
)


def word_counts(body: bytes) -> dict:
    """Counts over one UTF-8 text whose words are split by ASCII white space."""
    words = body.split()
    lines = [line for line in body.split(b"\n") if line.strip()]
    repeated = _repeated_words(words)
    return {
        "n_words": len(words),
        "word_chars": len(body.translate(None, WHITE_SPACE).decode("utf-8", "replace")),
        "n_symbols": len(body) - len(body.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "base_failed": len(words) < 50 or 100 * repeated > 50 * len(words),
    }


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = Counter(zip(words, words[1:], words[2:]))
    if len(windows) == max(0, len(words) - 2):
        return 0
    count = covered = 0  # covered: words up to here are counted or can't be any more
    for start, window in enumerate(zip(words, words[1:], words[2:])):
        if windows[window] > 1:
            count += start + 3 - max(covered, start)
            covered = start + 3
    return count


def limits(bands: tuple, length: int) -> tuple[float, float]:
    """The lowest and highest ratio of prose of this many bytes."""
    import numpy as np

    lengths, lowest, highest = np.array(bands, dtype=float).T
    at = np.log2(max(length, 1))
    return float(np.interp(at, np.log2(lengths), lowest)), float(np.interp(at, np.log2(lengths), highest))


def within(bands: tuple, length: int, ratio: float) -> bool:
    """Whether a text of this many bytes keeps its band."""
    lowest, highest = limits(bands, length)
    return lowest <= ratio <= highest


def _chunk_ratios(body: bytes, compress, size: int) -> list[float]:
    """Ratios of a text's chunks; the last one ends where the text ends."""
    if len(body) <= size:
        return []
    starts = [*range(0, len(body) - size, size // 2), len(body) - size]
    return [len(compress(body[at : at + size])) / size for at in starts]
