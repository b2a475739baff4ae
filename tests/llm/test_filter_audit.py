import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from claimlens.llm.filter_audit import _BLOCK, audit, measure, order_effects, transducer
from tests.llm.made_up import ODD_TEXTS, prose


def failures_plainly(rows):
    """The letters of the filters that each (id, text, part) row fails."""
    first = {}
    for number, text, _ in rows:
        if number is not None:
            first[text or ""] = min(number, first.get(text or "", number))
    found = []
    for number, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append(
            ("A" if len(words) < 200 else "")
            + ("B" if 100 * len(set(words)) < 50 * len(words) else "")
            + ("C" if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else "")
            + ("D" if re.search(r"[#$%&*|]", text) else "")
            + ("E" if number is not None and number > first.get(text, number) else "")
        )
    return found


def audit_plainly(rows, quality, toxic):
    """All expected rows, by walking every order over every document."""
    table, shapley = {}, Counter()
    failed = failures_plainly(rows)
    for order in map("".join, permutations("ABCDE")):
        for part in {part or "" for _, _, part in rows}:
            left = [(row[0], f) for row, f in zip(rows, failed) if (row[2] or "") == part]
            own = list(left)
            for step, letter in enumerate(order, 1):
                gone = [(number, f) for number, f in left if letter in f]
                left = [(number, f) for number, f in left if letter not in f]
                shapley[part, letter] += len(gone)
                table[part, order, step] = [
                    len(left),
                    len(gone),
                    sum(letter in f for _, f in own) - len(gone),
                    sum(f == letter for _, f in own),
                    sum(quality.get(number) == 1 for number, _ in gone),
                    sum(toxic.get(number) == 1 for number, _ in gone),
                ]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in table.items()}


def test_audit_equals_walking_every_order(spark):
    shout = "LOUD words " * 150
    texts = [*ODD_TEXTS, prose(300, 1), prose(300, 1), prose(300, 2) + "#", shout, shout + "|", prose(300, 1), prose(260, 4)]
    rows = [(number, text, (None, "", "web", "book")[number % 4]) for number, text in enumerate(texts)]
    rows += [(None, prose(300, 1), "web"), rows[10], (None, None, None)]
    labels = [(number, int(number % 3 > 0), int(number % 5 == 0)) for number in range(3, 18)] + [(None, 1, 1), (9, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs = docs.select("*", F.lit(1).alias("part"), F.lit(1).alias("digest"), F.lit(1).alias("is_copy"))
    found = audit(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    quality, toxic = ({number: max([x[k] or 0 for x in labels if x[0] == number], default=0) for number in range(18)} for k in (1, 2))
    expected = audit_plainly(rows, quality, toxic)
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == expected
    assert len(found) == len(expected)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


def test_other_filters_and_nulls(spark):
    rows = spark.createDataFrame([(1, True, None), (2, True, True), (3, False, True), (4, None, False)], "n int, x boolean, y boolean")
    found = order_effects(rows, {"X": F.col("x"), "Y": F.col("y")}, F.lit("all"))
    assert {tuple(row[1:]) for row in found.collect()} == {
        ("XY", 1, 2, 2, 0, 1, 3), ("XY", 2, 1, 1, 1, 1, 3), ("YX", 1, 2, 2, 0, 1, 3), ("YX", 2, 1, 1, 1, 1, 3)
    }


def test_words_over_the_edges_of_blocks():
    tables = transducer(b"#")
    for text in ("ä" * _BLOCK + " Bc " + "é" * 9, "a " * _BLOCK, " " * (_BLOCK - 1) + "xy#", "x" * _BLOCK, "x" * (_BLOCK - 1) + " y"):
        words = text.split()
        expected = (len(text), len(re.findall("[A-Z]", text)), text.count("#"), len(words), len(set(words)))
        assert measure(text.encode(), tables) == expected
