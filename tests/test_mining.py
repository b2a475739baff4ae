"""Frequent sets and rules against brute-force counting over small baskets."""

import itertools
import math

import pytest

from claimlens.operators import mining

BASKETS = [["140", "401"], ["140", "401", "414"], ["401", "414"], ["401"], ["140", "414"]]


def brute_itemsets(baskets, min_support):
    threshold = math.ceil(min_support * len(baskets))
    items = sorted({i for b in baskets for i in b})
    out = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            freq = sum(1 for b in baskets if set(combo) <= set(b))
            if freq >= threshold and freq > 0:
                out[combo] = freq
    return out


def brute_rules(baskets, min_support, min_confidence, target=None):
    sets = brute_itemsets(baskets, min_support)
    rules = {}
    for union, freq in sets.items():
        for c in union:
            if target is not None and c != target:
                continue
            ante = tuple(x for x in union if x != c)
            if ante and ante in sets:
                conf = freq / sets[ante]
                if conf >= min_confidence:
                    rules[(ante, c)] = conf
    return rules


def frame(spark, baskets):
    return spark.createDataFrame([(f"p{i}", 1, sorted(b)) for i, b in enumerate(baskets)],
                                 "patient_id string, window int, items array<string>")


def test_frequent_itemsets_small_case(spark):
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(frame(spark, BASKETS), 0.4).collect()}
    assert got == {("401",): 4, ("140",): 3, ("414",): 3, ("140", "401"): 2, ("140", "414"): 2, ("401", "414"): 2}


def test_target_rules_small_case(spark):
    rules = mining.target_rules(frame(spark, BASKETS), "140", 0.4, 0.5).collect()
    got = {(tuple(r.antecedent), r.consequent): r.confidence for r in rules}
    assert got == {(("414",), "140"): pytest.approx(2 / 3), (("401",), "140"): pytest.approx(1 / 2)}


RANDOM_BASKETS = [
    sorted(set(b))
    for b in [
        ["140", "250", "401"], ["140", "401", "414", "428"], ["250", "401"], ["140", "250", "414"],
        ["401", "428"], ["140"], ["250", "401", "414", "428", "140"], ["414", "428"],
        ["140", "401", "428"], ["250"], ["140", "250", "401", "414"], ["401", "414", "428"],
    ]
]


@pytest.mark.parametrize("support", [0.05, 0.2, 0.3])
def test_rules_equal_brute_force(spark, support):
    df = frame(spark, RANDOM_BASKETS)
    expected_all = brute_rules(RANDOM_BASKETS, support, 0.4)
    got_all = {(tuple(r.antecedent), r.consequent): r.confidence
               for r in mining.association_rules(df, support, 0.4).collect()}
    assert set(got_all) == set(expected_all)
    for k, v in expected_all.items():
        assert got_all[k] == pytest.approx(v)
    expected = brute_rules(RANDOM_BASKETS, support, 0.4, target="140")
    got = {(tuple(r.antecedent), r.consequent): r.confidence
           for r in mining.target_rules(df, "140", support, 0.4).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_counts_of_candidates_whose_items_span_slices(spark):
    baskets = spark.createDataFrame([(b, i + 1) for i, b in enumerate(RANDOM_BASKETS)], "items array<string>, n bigint")
    wanted = [["140"], ["140", "401"], ["250", "414"], ["401", "414", "428"]]
    candidates = spark.createDataFrame([(w,) for w in wanted], "antecedent array<string>")
    found = mining._basket_counts(baskets, candidates, per_slice=2).collect()
    expected = {tuple(w): sum(i + 1 for i, b in enumerate(RANDOM_BASKETS) if set(w) <= set(b)) for w in wanted}
    assert {tuple(r["antecedent"]): r["antecedent_freq"] for r in found} == expected


def test_sliding_windows(spark):
    events = spark.createDataFrame(
        [("p", "20100115000000", "111"), ("p", "20100615000000", "222"), ("p", "20100715000000", "333"),
         ("p", "20101215000000", "444"), ("p", "20110115000000", "555"), ("p", None, "666")],
        "patient_id string, end_stamp string, code string",
    )
    got = {r.window: r["items"] for r in mining.code_baskets(events, 2010).collect()}
    assert got == {
        1: ["111", "222"], 2: ["222", "333"], 3: ["222", "333"], 4: ["222", "333"],
        5: ["222", "333"], 6: ["222", "333"], 7: ["333", "444"],
    }


def test_target_rules_at_sf001_match_all_rules(spark, sf001):
    from claimlens.plans import rules

    baskets = rules.baskets(spark, sf001)
    full = mining.association_rules(baskets, 0.01, 0.4).where("consequent = '140'")
    fast = mining.target_rules(baskets, "140", 0.01, 0.4)
    key = lambda df: sorted((tuple(r.antecedent), round(r.confidence, 12)) for r in df.collect())
    assert key(full) == key(fast)


def test_sample_of_baskets_does_not_depend_on_partitions(spark, sf001, monkeypatch):
    from claimlens.plans import rules

    own = rules.baskets(spark, sf001)
    results = []
    for parts in (3, 17):
        monkeypatch.setattr(rules, "baskets", lambda *_: own.repartition(parts))
        found = rules.sampled_code_rules(spark, sf001, min_support=0.01).collect()
        results.append(sorted((tuple(r.antecedent), r.confidence, r.support) for r in found))
    assert results[0] == results[1]


def test_candidates_fit_a_rule_and_lack_the_target(spark):
    from claimlens.operators.mining import rule_candidates

    baskets = [("p", 7, ["a", "b"]), ("q", 7, ["a"]), ("q", 1, ["t"]), ("r", 6, ["a"]), ("s", 7, ["b", "c"]), ("u", 7, ["c"])]
    table = spark.createDataFrame(baskets, "patient_id string, window int, items array<string>")
    rules = spark.createDataFrame([(["a", "b"], 0.6), (["b"], 0.6), (["a"], 0.5)], "antecedent array<string>, confidence double")
    found = {r.patient_id: (r.antecedent, r.confidence) for r in rule_candidates(table, rules, "t").collect()}
    assert found == {"p": (["b"], 0.6), "s": (["b"], 0.6)}
