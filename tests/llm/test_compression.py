import random
import re
import string

import pytest
from pyspark.sql import functions as F

from claimlens.llm.compression import BANDS, limits, text_quality, within
from tests.llm.made_up import ODD_TEXTS, documents, prose


def counted_plainly(text):
    """The counts by their definitions, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:k] for k, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def measured(spark, texts):
    rows = documents(spark, texts, n_words="clash").select(text_quality(F.col("text")).alias("q")).select("q.*")
    return rows.collect()


def test_counts_equal_their_definitions(spark):
    texts = [t for t in ODD_TEXTS if len(t or "") < 9000]
    texts += ["a b c a b c d", "a a a a", "x\x0by\x85z\x1cq", "l1\nl1\n \n\nl1", prose(60, 2) * 2 + "#$%"]
    assert [tuple(row)[:6] for row in measured(spark, texts)] == [counted_plainly(t) for t in texts]


def letters(n, frequencies, seed=5):
    """A text of n words of six letters each, drawn by their frequencies."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(*zip(*frequencies.items()), k=6)) for _ in range(n))


def test_prose_is_kept_and_repetitive_or_random_text_is_not(spark):
    like_prose = letters(1000, dict(zip("etaoinshrdlu", (12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3))))
    noise = letters(1000, {chr(k): 1 for k in range(33, 127)})
    repetitive = "".join(f"{prose(12, 3)}{k} " for k in range(300))
    partly = like_prose * 1 + " " + "".join(f"{k} {prose(30, 3)}" for k in range(40))
    kept = [row.kept for row in measured(spark, [like_prose, noise, repetitive, partly, None])]
    assert kept == [True, False, False, False, False]


def test_random_end_of_a_text_shorter_than_two_chunks_is_found(spark):
    words = letters(900, dict(zip("etaoinshrdlu", (12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3)))).split()
    clean = " ".join(random.Random(5).choices(words, k=880))
    noise = letters(150, {chr(k): 1 for k in range(48, 123)})  # made up: stands for encoded data left in a page
    whole, spoilt = measured(spark, [clean, f"{clean} {noise}"])
    assert whole.kept and whole.chunks_below == 0 and whole.max_chunk_ratio < 0.5
    assert within(BANDS, len(f"{clean} {noise}"), spoilt.ratio)
    assert spoilt.max_chunk_ratio > 0.56 and not spoilt.kept


def test_a_random_block_is_found_in_texts_of_every_length(spark):
    like_prose = letters(30_000, dict(zip("etaoinshrdlu", (12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3))))
    pick = random.Random(9)
    texts = []
    for length in (10_000, 45_000, 100_000, 200_000):
        clean, at = like_prose[:length], pick.randrange(length)
        block = "".join(pick.choices(string.ascii_lowercase, k=4096))  # made up: stands for encoded data
        texts += [clean, clean[:at] + block + clean[at:]]
    found = measured(spark, texts)
    assert [row.max_chunk_ratio > limits(BANDS, 4096)[1] for row in found] == [False, True] * 4
    assert not any(row.kept for row in found[1::2])


@pytest.mark.parametrize("length, ratio, kept", [(1024, 0.5, True), (1024, 0.4, False), (65536, 0.4, True), (65536, 0.5, False)])
def test_limits_depend_on_length(length, ratio, kept):
    assert within(BANDS, length, ratio) is kept


def test_empty_table(spark):
    assert measured(spark, []) == []
