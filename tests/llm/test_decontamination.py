import re

from pyspark.sql import functions as F

from claimlens.llm.decontamination import contamination, without_benchmarks
from tests.llm.made_up import ODD_TEXTS, documents, prose


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def found_plainly(text, items, size=10):
    words, hit, found = words_of(text), set(), set()
    for number, item in items:
        own = words_of(item)
        n = min(size, len(own))
        windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k : k + n]) in windows:
                hit |= set(range(k, k + n))
                found.add(number)
    return len(words), len(hit), sorted(found)


ITEMS = [(1, prose(40, 1)), (2, prose(25, 2)), (3, "Three short words"), (4, None), (5, "..."), (6, prose(12, 1)), (1, prose(15, 7))]


def texts_with_passages():
    one, two = (ITEMS[k][1] for k in (0, 1))
    loud = prose(9, 5) + one.upper().replace(" ", " -- ") + prose(9, 6)
    return [*ODD_TEXTS, prose(50, 3) + two + prose(20, 4), loud, " ".join(one.split()[3:12]), "three SHORT, words! x three short", two * 3, prose(15, 7)]


def contaminated(spark, texts, items, **settings):
    table = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, texts, n_hit="clash", words="clash", items="clash")
    rows = contamination(docs, table, {"doc_id": F.col("doc_id")}, **settings).orderBy("doc_id").collect()
    return [(row.n_words, row.n_hit, sorted(row["items"])) for row in rows]


def test_hits_equal_brute_force(spark):
    texts = texts_with_passages()
    assert contaminated(spark, texts, ITEMS) == [found_plainly(t, ITEMS) for t in texts]


def test_many_windows_are_searched_in_parts(spark):
    texts = texts_with_passages()
    assert contaminated(spark, texts, ITEMS, max_broadcast_bytes=2000) == [found_plainly(t, ITEMS) for t in texts]


def test_empty_tables(spark):
    assert contaminated(spark, ["some words"], []) == [(2, 0, [])]
    assert contaminated(spark, [], ITEMS) == []


def test_documents_with_passages_go_whatever_their_id(spark):
    docs = documents(spark, [*texts_with_passages()], mark_a="own").withColumn("doc_id", F.lit(None).cast("bigint"))
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    kept = without_benchmarks(docs, items)
    assert kept.columns == docs.columns
    clean = [t for t in texts_with_passages() if not found_plainly(t, ITEMS)[1]]
    assert sorted(str(row.text) for row in kept.collect()) == sorted(map(str, clean))


def test_lookup_runs_without_python_and_in_one_generated_stage(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame(ITEMS, "item_id bigint, text string")
    plan = contamination(docs, items, {"doc_id": F.col("doc_id")})._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan
