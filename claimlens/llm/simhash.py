"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint holds the majority of each bit over the hashes
of its word shingles, so documents that share most shingles differ in few bits.
Documents are linked when their fingerprints differ in at most ``max_bits``
bits, and linked documents form groups.

The 64 bits are cut into two fields more than ``max_bits``, so close
fingerprints have at least two whole fields in common.  Every fingerprint goes to
one shard for each pair of its fields, however many fingerprints there are, and
close ones meet in a shard.  Within a shard they are searched through a
vantage-point tree: a node links its vantage value to the fingerprints near it
and parts the rest by their distance to it.  Those up to the radius go inside,
those beyond the radius less ``max_bits`` go outside, and those in between to
both, so by the triangle inequality close ones stay together.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimlens.llm.components import connected_components
from claimlens.session import materialize

_SPACED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def simhash(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """The fingerprint of each text as a 64-bit integer.

    Letters A-Z are lower-cased and words split at ASCII white space.  A text
    shorter than one shingle is one shingle; a null text or one without words
    has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py() or b"", shingle_words, seed) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text.cast("binary"))


def fingerprint(body: bytes, shingle_words: int, seed: int) -> int:
    """The unsigned fingerprint of one UTF-8 text."""
    from xxhash import xxh64_intdigest

    body = body.translate(_SPACED)
    while b"  " in body:
        body = body.replace(b"  ", b" ")
    body = body.strip(b" ")
    if not body:
        return 0
    gaps = np.flatnonzero(np.frombuffer(body, np.uint8) == 32)
    n = max(1, len(gaps) + 2 - shingle_words)
    starts = np.concatenate([[0], gaps + 1])[:n]
    ends = np.concatenate([gaps, [len(body)]])[-n:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # a long text takes no more memory than its own size
        part = slice(at, at + (1 << 16))
        hashes = np.array(
            [xxh64_intdigest(body[a:b], seed) for a, b in zip(starts[part].tolist(), ends[part].tolist())],
            dtype="<u8",
        )
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    slice_rows: int = 1 << 14,
) -> DataFrame:
    """Fingerprint and group of every document: (id, simhash, component_id).

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included.  There is one row for each input row.  Rows
    without an id link others like any row; their group is null if no member
    has an id.  Texts without words form one group.

    Shards of more than ``slice_rows`` fingerprints are cut into slices, and
    every two slices are searched together.
    """
    prints = materialize(
        docs.select(F.col(id_col), simhash(F.col(text_col), shingle_words).alias("simhash")), "simhash"
    )
    distinct = materialize(prints.groupBy("simhash").agg(F.min(id_col).alias("first_id")), "distinct")
    members = connected_components(_links(distinct.select("simhash"), max_bits, slice_rows))
    grouped = distinct.join(members, distinct.simhash == members.node).groupBy("component")
    first = grouped.agg(F.min("first_id").alias("group_first"))
    linked = members.join(first, "component").select(F.col("node").alias("simhash"), "group_first")
    groups = distinct.join(linked, "simhash", "left").select(
        "simhash", F.coalesce("group_first", "first_id").alias("component_id")
    )
    # Stored, so that Spark sees both sides as plain shuffles and can split a fingerprint that many documents share.
    return prints.join(materialize(groups, "groups"), "simhash").select(id_col, "simhash", "component_id")


def _links(distinct: DataFrame, max_bits: int, slice_rows: int, task_rows: int = 100_000) -> DataFrame:
    """(a, b) pairs of fingerprints that connect all that are within ``max_bits`` bits of each other."""
    edges = [64 * field // (max_bits + 2) for field in range(max_bits + 3)]
    fields = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    shared = [one | other for one, other in combinations(fields, 2)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [F.xxhash64(F.lit(number), F.expr(f"simhash & {signed(mask)}L")) for number, mask in enumerate(shared)]
    routed = distinct.select("simhash", F.explode(F.array(*keys)).alias("shard"))
    sizes = routed.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > slice_rows)
    crowded = materialize(sizes.select("shard", F.ceil(F.col("n") / slice_rows).alias("slices")), "crowded-shards")
    if not crowded.isEmpty():
        own = F.pmod(F.xxhash64("simhash"), "slices")
        blocks = F.transform(
            F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.xxhash64("shard", F.least(k, own), F.greatest(k, own))
        )
        cut = F.when(F.col("slices").isNull(), F.array("shard")).otherwise(blocks)
        routed = routed.join(crowded, "shard", "left").select("simhash", F.explode(cut).alias("shard"))

    def searched(rows: pa.Table) -> pa.Table:
        shards, prints = rows.column("shard").to_numpy(), rows.column("simhash").to_numpy().view(np.uint64)
        return pa.table(dict(zip("ab", (x.view(np.int64) for x in close_links(shards, prints, max_bits)))))

    # Most shards are small, so that many go to one group.
    n_groups = max(1, -(-distinct.count() * len(shared) // task_rows))
    return routed.groupBy(F.pmod("shard", F.lit(n_groups))).applyInArrow(searched, "a bigint, b bigint")


def close_links(shards: np.ndarray, prints: np.ndarray, max_bits: int, leaf_size: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints of each shard, at most one for each of its fingerprints.

    The trees of all shards grow side by side, a level at a time.  A node of
    more than ``leaf_size`` fingerprints that no distance parts is a leaf, where
    each is compared with all; smaller ones go on with one vantage value less.
    """
    prints, column = np.unique(prints, return_inverse=True)
    node, rows = np.unique(shards, return_inverse=True)[1], column
    component = np.arange(len(prints))
    while len(rows):
        order = np.argsort(node, kind="stable")
        node, rows = node[order], rows[order]
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        sizes = np.diff(np.append(starts, len(node)))
        first = np.repeat(starts, sizes)
        away = np.bitwise_count(prints[rows] ^ prints[rows[first]]).astype(np.int64)
        near = (away <= max_bits) & (away > 0)
        component = joined(component, rows[near], rows[first][near])
        # The vantage values are done; the rest is parted at the median of its distances.
        number = np.repeat(np.arange(len(starts)), sizes)
        by_distance = np.lexsort((away, number))
        radius = away[by_distance][starts + sizes // 2][number]
        rest = np.arange(len(node)) != first
        inside, outside = rest & (away <= radius), rest & (away + max_bits > radius)
        n_inside, n_outside = (np.bincount(number[side], minlength=len(sizes)) for side in (inside, outside))
        parted = np.maximum(n_inside, n_outside) <= 0.85 * sizes
        leaves = ~parted & (sizes > leaf_size)
        for start, size in zip(starts[leaves], sizes[leaves]):
            component = _compared(component, prints, rows[start : start + size], max_bits)
        inside = np.where(parted[number], inside, rest & ~leaves[number])
        outside &= parted[number]
        node = np.concatenate([2 * number[inside], 2 * number[outside] + 1])
        rows = np.concatenate([rows[inside], rows[outside]])
    linked = component != np.arange(len(prints))
    return prints[linked], prints[component[linked]]


def _compared(component: np.ndarray, prints: np.ndarray, rows: np.ndarray, max_bits: int) -> np.ndarray:
    """The components after all close ones of some rows are linked, compared block by block."""
    block = max(1, (1 << 20) // len(rows))
    for at in range(0, len(rows), block):
        some = rows[at : at + block]
        a, b = np.nonzero(np.bitwise_count(prints[some, None] ^ prints[rows]) <= max_bits)
        component = joined(component, some[a], rows[b])
    return component


def joined(component: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The components, each named by its first member, after ``a`` and ``b`` are linked."""
    while True:
        one, other = component[a], component[b]
        apart = one != other
        if not apart.any():
            return component
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        component = component.copy()
        np.minimum.at(component, np.maximum(one, other), np.minimum(one, other))
        while (component != (further := component[component])).any():
            component = further


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents without near-duplicates: one of each group stays, with all its columns.

    It is the one with the smallest id; documents without an id come last.
    Documents are told apart by id and text, so different texts under one id
    are judged each on its own, and rows with equal id and text count as one.
    """
    key = F.struct(
        F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")
    )
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    found = materialize(near_duplicates(keyed, "key", "text", **settings), "groups")
    # Stored, so that Spark knows its size and broadcasts it when it is small.
    others = materialize(found.where("key <> component_id").select("key").distinct(), "further-copies")
    # Whole rows travel as one column, so their columns may have any names.
    kept = docs.select(key.alias("key"), F.struct("*").alias("row")).join(others, "key", "left_anti")
    repeated = found.where("key = component_id").groupBy("key").count().where("count > 1").select("key")
    if not repeated.isEmpty():
        again = kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
        kept = kept.join(repeated, "key", "left_anti").unionByName(again)
    return kept.select("row.*")
