"""The documents that match each query text best, ranked by the words that they share.

A rare word weighs more than a common one, and a word counts for more the more
often a document has it for its length.  The scores of many queries and many
documents are one matrix product: queries by words, times words by documents.
The words are cut into tiles so small that every sum stays below 2**53; the
products are therefore exact whole numbers, and equal scores are really equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from claimlens.operators.sums import summed
from claimlens.session import materialize

# ASCII letters and digits stay, in lower case; all other ASCII characters part words.
_SPACED = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

# A tile's sum has at most TILE_WORDS products of a digit and an impact: 2**12 * 2**20 * 2**20 < 2**53.
TILE_WORDS, DIGIT_BITS = 1 << 12, 20
TILE_QUERIES, TILE_DOCS = 256, 512


def words_of(body: bytes) -> list[bytes]:
    return body.translate(_SPACED).split()


@dataclass
class Queries:
    """The queries of one round: their ids, and a sorted (query, word, count) entry for each word that they hold."""

    ids: pa.Array
    vocabulary: dict[bytes, int]
    query: np.ndarray
    word: np.ndarray
    weight: np.ndarray


def read_queries(items: DataFrame, id_col: str, text_col: str) -> Queries:
    """Rows that share an id are one query with the words of all its different texts."""
    texts = items.select(id_col, text_col).distinct().toArrow()
    counts: dict = {}
    for number, text in zip(texts.column(0).to_pylist(), texts.column(1).to_pylist()):
        counts.setdefault(number, Counter()).update(words_of((text or "").encode()))
    vocabulary: dict[bytes, int] = {}
    entries = [
        (at, vocabulary.setdefault(word, len(vocabulary)), n)
        for at, found in enumerate(counts.values())
        for word, n in found.items()
    ]
    query, word, weight = np.array(entries, np.int64).reshape(-1, 3).T
    return Queries(pa.array(list(counts), texts.schema.field(0).type), vocabulary, query, word, weight)


def _tiles(queries: Queries) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """(first query, words, digits): dense weights of some queries for some of the words that these hold.

    ``digits`` are matrices of numbers below 2**DIGIT_BITS that make up the
    weights, the lowest digit first.
    """
    for first in range(0, len(queries.ids), TILE_QUERIES):
        low, high = np.searchsorted(queries.query, [first, first + TILE_QUERIES])
        words, column = np.unique(queries.word[low:high], return_inverse=True)
        for start in range(0, len(words), TILE_WORDS):
            inside = np.flatnonzero((column >= start) & (column < start + TILE_WORDS))
            own = words[start : start + TILE_WORDS]
            at = queries.query[low:high][inside] - first, column[inside] - start
            left, digits = queries.weight[low:high][inside], []
            while left.any():
                dense = np.zeros((min(TILE_QUERIES, len(queries.ids) - first), len(own)))
                dense[at] = left & ((1 << DIGIT_BITS) - 1)
                digits.append(dense)
                left = left >> DIGIT_BITS
            yield first, own, digits


def _word_counts(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, words, times): a document's number of words, and how often it has each of the queries' words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = shared.value.get
        for batch in batches:
            rows, sizes, words, times = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                found = words_of(text.as_py() or b"")
                if found:
                    known = np.array([x for x in map(number_of, found) if x is not None], np.int32)
                    own, n = np.unique(known, return_counts=True)
                    rows.append(row)
                    sizes.append(len(found))
                    words.append(own)
                    times.append(n.astype(np.int32))
            starts = pa.array(np.cumsum([0, *map(len, words)]), pa.int32())
            flat = [pa.array(np.concatenate([np.array([], np.int32), *x])) for x in (words, times)]
            lists = [pa.ListArray.from_arrays(starts, x) for x in flat]
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "words", "times"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType)]).add("n", LongType())
    schema = schema.add("words", ArrayType(IntegerType())).add("times", ArrayType(IntegerType()))
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(counted, schema)


def _best(found: pa.Table, k: int) -> pa.Table:
    """The k best rows of each query: the highest scores, equal ones by id."""
    found = found.sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")])
    query = found.column("query").to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < k))


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_query_bytes: int = 16 << 20,
) -> DataFrame:
    """(item id, rank, id, score): the ``k`` best documents of every item, among all documents.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A-Z are lower-cased.  An item's word weighs
    ``floor(1000 * ln((2N + 2) / (2 df + 1)))``, where df of the N documents
    with words have it.  It scores that weight times
    ``1e9 * tf div (1000 * tf + 8m)`` for every time that the item has it, with
    tf its times in the document and ``m = 25 + 75 * n * N div L`` for a
    document of n among all L words.

    Only documents with a score above 0 are ranked, so an item may have fewer
    than ``k``.  Equal scores go by id, a null id last.  A null text has no words, and
    repeated rows count and are ranked each on its own.  Items are taken in
    rounds of about ``max_query_bytes`` of text, each over all documents.
    """
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    n_rounds = max(1, -(-size // max_query_bytes))
    of_round = F.pmod(F.xxhash64(item_id), F.lit(n_rounds))
    rounds = [
        _candidates(docs, items.where(of_round == number), k, id_col, text_col, item_id, item_text)
        for number in range(n_rounds)
    ]
    found = rounds[0]
    for more in rounds[1:]:
        found = found.unionByName(more)
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_id), "rank", F.col("id").alias(id_col), "score")


def _candidates(
    docs: DataFrame, items: DataFrame, k: int, id_col: str, text_col: str, item_id: str, item_text: str
) -> DataFrame:
    """(item, id, score): the best documents of each task for each item."""
    queries = read_queries(items, item_id, item_text)
    n_words = len(queries.vocabulary)
    counts = materialize(_word_counts(docs, id_col, text_col, queries.vocabulary), "word-counts")

    def added_up(batch: pa.RecordBatch) -> np.ndarray:
        having = np.bincount(batch.column(2).flatten().to_numpy(), minlength=n_words)
        return np.concatenate([having, [len(batch), batch.column(1).to_numpy().sum()]])

    sums = summed(counts.select("id", "n", "words"), added_up, n_words + 2)
    having, (n_docs, all_words) = sums[:-2], map(int, sums[-2:])
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in having], np.int64)
    queries.weight = queries.weight * rarity[queries.word]
    queries.vocabulary = {}  # the scoring tasks know words by number
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        floor = np.ones(len(queries.ids), np.int64)  # a score that could still be among the best
        best = None
        for batch in batches:
            for at in range(0, len(batch), TILE_DOCS):
                part = batch.slice(at, TILE_DOCS)
                scores = _scores(part, queries, n_words, n_docs, all_words)
                if len(part) >= k:
                    floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
                query, row = np.nonzero(scores >= floor[:, None])
                columns = [pa.array(query), part.column(0).take(pa.array(row)), pa.array(scores[query, row])]
                new = pa.table(columns, ["query", "id", "score"])
                best = _best(pa.concat_tables([best, new]) if best else new, k)
                ends = np.cumsum(np.bincount(best.column("query").to_numpy(), minlength=len(floor)))
                full = np.diff(ends, prepend=0) == k
                floor[full] = best.column("score").to_numpy()[ends[full] - 1]
        if best:
            item = queries.ids.take(best.column("query").combine_chunks())
            yield from pa.table([item, best.column("id"), best.column("score")], ["item", "id", "score"]).to_batches()

    kinds = [StructField("item", items.schema[item_id].dataType), StructField("id", docs.schema[id_col].dataType)]
    return counts.mapInArrow(scored, StructType([*kinds, StructField("score", LongType())]))


def _scores(part: pa.RecordBatch, queries: Queries, n_words: int, n_docs: int, all_words: int) -> np.ndarray:
    """The score of every query (row) for every document (column) of a tile."""
    lengths = part.column(2).value_lengths().to_numpy()
    column = np.repeat(np.arange(len(part)), lengths)
    words = part.column(2).flatten().to_numpy()
    times = part.column(3).flatten().to_numpy().astype(np.int64)
    damping = 25 + 75 * part.column(1).to_numpy() * n_docs // all_words
    impact = 10**9 * times // (1000 * times + 8 * damping[column])
    scores = np.zeros((len(queries.ids), len(part)), np.int64)
    place = np.full(n_words, -1)
    for first, own, digits in _tiles(queries):
        place[own] = np.arange(len(own))
        row = place[words]
        inside = np.flatnonzero(row >= 0)
        place[own] = -1
        impacts = np.zeros((len(own), len(part)))
        impacts[row[inside], column[inside]] = impact[inside]
        for number, weights in enumerate(digits):
            exact = (weights @ impacts).astype(np.int64)
            scores[first : first + len(weights)] += exact << (DIGIT_BITS * number)
    return scores
