"""Made-up rows for the tests: invented prose and the odd values that every operator has to bear."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "an ber cor dal en fir gul hos ime jor ka lun mor nel oph".split()


def prose(words: int, seed: int) -> str:
    """Invented text with lines and commas, the same for the same seed."""
    pick = random.Random(seed)
    made = ["".join(pick.choices(SYLLABLES, k=pick.choice((1, 2, 2, 3)))) for _ in range(words)]
    return "".join(word + pick.choice((" ", " ", " ", ", ", ".\n")) for word in made)


ODD_TEXTS = [None, "", " \n\t ", "x", "ÄÖ ß é", "Kİ Σ", "word " * 3000, "a" * 5000, prose(4000, 1)]


def documents(spark: SparkSession, texts: list, **more) -> DataFrame:
    """(doc_id, text) and further columns with the same value in all rows."""
    names = ["doc_id bigint", "text string", *(f"{name} string" for name in more)]
    rows = [(number, text, *more.values()) for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(names))
