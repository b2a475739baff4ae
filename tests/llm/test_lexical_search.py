import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from claimlens.llm import lexical_search
from claimlens.llm.lexical_search import search
from tests.llm.made_up import ODD_TEXTS, documents, prose


def terms_plainly(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_plainly(docs, items, k):
    """(item, rank, id, score) by scoring every document for every item with whole numbers."""
    found = {number: Counter(terms_plainly(text)) for number, text in docs}
    sizes = {number: sum(counts.values()) for number, counts in found.items() if counts}
    n_docs, n_words = len(sizes), sum(sizes.values())
    having = Counter(term for counts in found.values() for term in counts)
    expected = []
    for item, text in items:
        scores = {}
        for number, size in sizes.items():
            damping = 100 - 75 + 75 * size * n_docs // n_words
            scores[number] = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[term] + 1)))
                * (10**9 * found[number][term] // (1000 * found[number][term] + 8 * damping))
                for term in terms_plainly(text)
            )
        best = sorted((-score, number) for number, score in scores.items() if score)[:k]
        expected += [(item, rank, number, -score) for rank, (score, number) in enumerate(best, 1)]
    return expected


def test_ranking_equals_scoring_each_pair(spark, monkeypatch):
    texts = [*ODD_TEXTS, *[prose(30 + seed % 7, seed) for seed in range(60)], *[prose(40, 3)] * 15, "Ä1 ä1 only HERE"]
    queries = [prose(25, 3), None, "", "here Ä1 here", "absent", prose(500, 70), "word " * 40, prose(12, 71)]
    expected = ranked_plainly(enumerate(texts), enumerate(queries), 10)
    docs = documents(spark, texts, score="clash", item="clash", rank="clash")
    items = spark.createDataFrame(list(enumerate(queries)), "item_id bigint, text string")
    assert sorted(map(tuple, search(docs, items.union(items.limit(1))).collect())) == sorted(expected)
    assert sorted(map(tuple, search(docs, items, max_query_bytes=2000).collect())) == sorted(expected)


def test_small_tiles_give_the_same_scores():
    random = np.random.default_rng(1)
    query, word = np.divmod(np.flatnonzero(random.random(7 * 50) < 0.4), 50)
    weight = random.integers(0, 2**45, len(query))  # several digits
    queries = lexical_search.Queries(list(range(7)), {}, query, word, weight)
    for size in (4, 1000):
        lexical_search.TILE_WORDS, before = size, lexical_search.TILE_WORDS
        try:
            whole = np.zeros((7, 50), np.int64)
            for first, own, digits in lexical_search._tiles(queries):
                for number, part in enumerate(digits):
                    whole[first : first + len(part), own] += part.astype(np.int64) << (lexical_search.DIGIT_BITS * number)
        finally:
            lexical_search.TILE_WORDS = before
        expected = np.zeros((7, 50), np.int64)
        expected[query, word] = weight
        assert (whole == expected).all()


def test_equal_scores_go_by_id_and_empty_tables_bear_it(spark):
    docs = spark.createDataFrame([(f"d{k:03}", "same words") for k in range(40)] + [(None, "same words")] * 2, "doc_id string, text string")
    items = spark.createDataFrame([("a", "words")], "item_id string, text string")
    found = search(docs.repartition(5), items).orderBy("rank").collect()
    assert [(row.rank, row.doc_id) for row in found] == [(k + 1, f"d{k:03}") for k in range(10)]
    assert [row.doc_id for row in search(docs, items, k=42).orderBy("rank").collect()][-2:] == [None, None]
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert search(docs.where(F.lit(False)), items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
