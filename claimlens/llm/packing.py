"""Token sequences of fixed capacity, packed from documents by vector best fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimlens.llm.tokens import id_encoder, read_vocabulary


def token_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 1024,
    end_id: int = 2,
    vocabulary: bytes | None = None,
) -> DataFrame:
    """(id, piece, start, length, ids): each document's token ids, ``end_id`` last, cut where too long.

    Only documents of more than ``max_tokens`` ids are cut.  Their pieces are
    full but for the first, which takes the rest.  ``ids`` holds unsigned
    32-bit little-endian numbers.  A null text is empty and has its end id.
    """
    vocabulary = vocabulary or read_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = id_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    found = np.append(ids_of(text.as_py() or ""), end_id).astype("<u4")
                    first = len(found) % max_tokens or max_tokens
                    bounds = [0, *range(min(first, len(found)), len(found) + 1, max_tokens)]
                    for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(end - start)
                        ids.append(found[start:end].tobytes())
                columns = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
                columns += [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    named = f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary"
    return docs.select(id_col, text_col).mapInArrow(cut, named)


def pack(
    pieces: DataFrame,
    n_shards: int,
    keys: tuple[str, ...] = ("doc_id", "piece"),
    max_tokens: int = 1024,
    max_pieces: int = 1024,
    max_attention: int = 1024 * 1024,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    rule: str = "norm",
) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a packed sequence.

    A sequence holds at most ``max_tokens`` tokens and ``max_pieces`` pieces,
    and the squared lengths of its pieces (what attention within documents
    costs) add up to at most ``max_attention``.  Pieces are dealt to
    ``n_shards`` shards by their keys; a shard places its pieces from the
    longest to the shortest, each in the open sequence that can take it and
    that the rule prefers: ``norm`` the one with the least weighted norm of
    what is left, ``dot`` the one whose room is most aligned with the piece.
    All columns are kept but those named like the new ones.  Each shard leaves
    at most a few sequences part-filled, so shards should hold thousands of
    pieces.
    """
    pieces = pieces.drop("sequence_id", "offset")
    limits = np.array([max_tokens, max_pieces, max_attention], float)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if rows is None or not len(rows):
            return
        # Ties go by key, so that a repeated task gives the same sequences.
        rows = rows.sort_by([("length", "descending"), *[(key, "ascending") for key in keys]])
        sequences, offsets = best_fit(rows.column("length").to_numpy(), limits, np.array(weights), rule)
        sequences += TaskContext.get().partitionId() << 40
        for name, values in (("sequence_id", sequences), ("offset", offsets)):
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        yield from rows.to_batches()

    added = [StructField(name, LongType()) for name in ("sequence_id", "offset")]
    return pieces.repartition(n_shards, *keys).mapInArrow(placed, StructType([*pieces.schema.fields, *added]))


def best_fit(lengths: np.ndarray, limits: np.ndarray, weights: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths come in falling order."""
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if (need > limits).any():
        raise ValueError("a piece is larger than a sequence may be")
    need /= limits
    smallest = need.min(axis=0, initial=1.0) - 1e-12
    room, numbers, used = np.ones((64, 3)), np.zeros(64, np.int64), np.zeros(64, np.int64)
    is_open, made = 0, 0
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for row, size in enumerate(need):
        left = room[:is_open] - size
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            if rule == "norm":
                at = fits[np.argmin((weights * left[fits] ** 2).sum(axis=1))]
            else:
                at = fits[np.argmax((weights * size * room[fits]).sum(axis=1))]
        else:
            if is_open == len(room):
                room, numbers, used = (np.concatenate([x, np.zeros_like(x)]) for x in (room, numbers, used))
            at, is_open = is_open, is_open + 1
            room[at], numbers[at], used[at], made = 1.0, made, 0, made + 1
        sequences[row], offsets[row] = numbers[at], used[at]
        room[at] -= size
        used[at] += int(lengths[row])
        if (room[at] < smallest).any():  # full: the last open one takes its place
            is_open -= 1
            for values in (room, numbers, used):
                values[at] = values[is_open]
    return sequences, offsets


def shard_count(
    docs: DataFrame, text_col: str = "text", docs_per_shard: int = 10_000, bytes_per_shard: int = 64 << 20
) -> int:
    """Shards for packing, so many that neither long nor numerous documents make one too large for a task."""
    n, size = docs.agg(F.count("*"), F.sum(F.octet_length(text_col))).first()
    return max(1, -(-n // docs_per_shard), -(-(size or 0) // bytes_per_shard))


def packed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = 1024, **settings
) -> DataFrame:
    """Documents as packed token sequences: one row per piece with its ids and place."""
    pieces = token_pieces(docs, id_col, text_col, max_tokens, **settings)
    n_shards = shard_count(docs, text_col)
    return pack(pieces, n_shards, keys=(id_col, "piece"), max_tokens=max_tokens, max_attention=max_tokens**2)


def token_checksum(ids: str = "ids"):
    """CRC-32 of a piece's ids."""
    return F.crc32(F.col(ids))
