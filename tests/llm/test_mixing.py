import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from claimlens.llm.mixing import _nearest_subset, fill_budget, mixture, shared_budget
from tests.llm.made_up import ODD_TEXTS


def test_shares_by_weight_and_cap():
    assert shared_budget([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    # 10 stops at 30; of the other 320 the second gets a fifth and the third the rest.
    assert shared_budget([10, 300, 40], [3, 1, 4], 3) == [30, 200, 120]
    assert shared_budget([0, 0], [1, 2], 3) == [0, 0]
    assert shared_budget([], [], 3) == []


def test_subset_is_the_nearest_of_all():
    random = np.random.default_rng(5)
    for _ in range(200):
        sizes = np.unique(random.integers(0, 30, 4))
        counts = random.integers(0, 4, len(sizes))
        budget = int(random.integers(0, 1 + (sizes * counts).sum()))
        chosen = _nearest_subset(sizes, counts, budget)
        assert (chosen <= counts).all() and (chosen >= 0).all()
        best = min(abs(budget - int(np.dot(sizes, some))) for some in product(*[range(n + 1) for n in counts]))
        assert abs(budget - int((sizes * chosen).sum())) == best


def test_large_budgets_are_met_exactly():
    random = np.random.default_rng(6)
    sizes = np.arange(0, 20_000, 7)
    counts = random.integers(0, 2000, len(sizes))
    total = int((sizes * counts).sum())
    for budget in (7, total // 3 // 7 * 7, total - 14, total, 2 * total):
        taken = fill_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert (sizes * taken).sum() == min(budget, total)


@pytest.mark.parametrize("crowded_from", [3, 100_000])
def test_mixture_of_odd_rows(spark, crowded_from):
    random = np.random.default_rng(7)
    rows = [(k, "w " * int(random.integers(0, 30)), (None, "", "b", "é", "Z")[k % 5]) for k in range(900)]
    rows += [(1000 + k, text, "b") for k, text in enumerate(ODD_TEXTS[:6])] + [(2000, "one two", "tiny"), (2000, "one two", "tiny"), (None, "x", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixture(docs, crowded_from=crowded_from).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixture(docs.repartition(3), crowded_from=crowded_from).collect()))
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda name: (name is None, name))
    assert order == ["", "Z", "b", "tiny", "é", None]
    targets = dict(zip(order, shared_budget([sizes[name] for name in order], [1, 2, 3, 1, 2, 3], 3)))
    taken = defaultdict(int)
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        assert row.taken in [copies * row.size for copies in range(4)]
        taken[row.source] += row.taken
    assert targets["tiny"] == 12 == taken["tiny"]
    assert all(abs(taken[name] - targets[name]) <= 1 for name in order)
    assert len(found) == len(rows)
    assert mixture(docs.limit(0)).count() == 0
