import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.simhash import _links, close_links, joined, near_duplicates, one_per_group
from tests.llm.made_up import ODD_TEXTS, documents, prose


def fingerprint_plainly(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_plainly(prints, max_bits):
    """The smallest position that each fingerprint reaches over close ones."""
    smallest = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= max_bits and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return smallest


def near_copies(seed, n):
    words = prose(400, seed).split(" ")
    return [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in range(0, 40 * n, 40)]


def test_groups_equal_brute_force(spark):
    texts = [*ODD_TEXTS, *near_copies(11, 6), prose(400, 12), prose(400, 12), *near_copies(13, 5), "x", *map(str, range(60))]
    found = near_duplicates(documents(spark, texts, simhash="clash", component_id="clash"), slice_rows=10).collect()
    found = {row.doc_id: row for row in found}
    prints = [fingerprint_plainly(t) for t in texts]
    assert [found[k].simhash & (2**64 - 1) for k in range(len(texts))] == prints
    assert [found[k].component_id for k in range(len(texts))] == groups_plainly(prints, 4)


def test_one_document_of_each_group_stays(spark):
    texts = [prose(300, 21), prose(300, 22), prose(300, 21), None, ""]
    docs = documents(spark, texts, component_id="own", key="own", row="own")
    no_id, others = F.lit(None).cast("bigint"), docs.columns[2:]
    for more in (
        docs.where("doc_id = 1"),
        docs.where("doc_id = 1").withColumn("component_id", F.lit("other")),
        docs.where("doc_id = 0").withColumn("doc_id", no_id),
        docs.where("doc_id = 0").select(F.lit(1).cast("bigint").alias("doc_id"), F.lit(prose(300, 23)).alias("text"), *others),
        docs.where("doc_id < 2").select(no_id.alias("doc_id"), F.lit(prose(300, 24)).alias("text"), *others),
    ):
        docs = docs.unionByName(more)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    found = {(row.doc_id, row.text) for row in kept.collect()}
    assert found == {(0, texts[0]), (1, texts[1]), (3, None), (1, prose(300, 23)), (None, prose(300, 24))}
    assert kept.count() == len(found)
    assert one_per_group(docs.limit(0)).count() == 0


def links_plainly(shards, prints, max_bits):
    """Each fingerprint's smallest one in its component, over close pairs that share a shard."""
    values = sorted(set(prints))
    links = [(a, b) for s, a in zip(shards, prints) for t, b in zip(shards, prints) if s == t and (a ^ b).bit_count() <= max_bits]
    place = {value: value for value in values}
    while moved := [(a, b) for a, b in links if place[a] > place[b]]:
        for a, b in moved:
            place[a] = min(place[a], place[b])
    return place


def components_of(members, firsts):
    return dict(zip(members.tolist(), firsts.tolist()))


def test_links_of_shards_equal_all_pairs():
    """Loose and crowded shards, with trees that part and leaves that don't."""
    random = np.random.default_rng(3)
    centres = random.integers(0, 2**63, 12).astype(np.uint64)
    flips = np.array([sum(1 << int(bit) for bit in random.integers(0, 64, n)) for n in random.integers(0, 6, 400)], np.uint64)
    prints = np.concatenate([centres[random.integers(0, 12, 400)] ^ flips, random.integers(0, 2**63, 100).astype(np.uint64)])
    shards = random.integers(0, 4, 500)
    expected = links_plainly(shards.tolist(), prints.tolist(), 4)
    for leaf_size in (1, 8, 64, 1000):
        found = components_of(*close_links(shards, prints, 4, leaf_size))
        assert {value: found.get(value, value) for value in expected} == expected
        assert len(found) < len(expected)


def test_any_four_bits_apart_meet_in_a_shard(spark):
    random = np.random.default_rng(4)
    prints = random.integers(-(2**63), 2**63, 500)
    masks = [sum(1 << int(bit) for bit in random.choice(64, 4, replace=False)) for _ in prints]
    close = [int(value) ^ (mask - (1 << 64) if mask >> 63 else mask) for value, mask in zip(prints, masks)]
    table = spark.createDataFrame([(int(value),) for value in [*prints, *close]], "simhash bigint")
    found = {frozenset(row) for row in _links(table, 4, 1 << 14).collect()}
    assert found == {frozenset((int(a), b)) for a, b in zip(prints, close)}


def test_crowded_shards_are_compared_in_slices(spark):
    """Near copies that fill whole shards still form one chain."""
    chain = [0]
    for bit in range(60):
        chain.append(chain[-1] | 1 << bit)
    parts = connected_components(_links(spark.createDataFrame([(value,) for value in chain], "simhash bigint"), 4, 3, 20))
    assert {row.component for row in parts.collect()} == {0}
    assert parts.count() == len(chain)


def test_joined_components_are_named_by_their_first_member():
    ends = np.array([(5, 4), (4, 3), (9, 3), (7, 8), (2, 2), (9, 1)]).T
    assert joined(np.arange(10), *ends).tolist() == [0, 1, 2, 1, 1, 1, 6, 7, 7, 1]


def test_components_of_chains_stars_and_nulls(spark):
    chain = [(k, k + 1) for k in range(1, 40)]
    star = [(100, k) for k in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (5, 4), (5, 4)], "a bigint, b bigint")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}
