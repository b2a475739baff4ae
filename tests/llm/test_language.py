import numpy as np
from pyspark.sql import functions as F

from claimlens.llm.language import learn, ngrams, predict
from tests.llm.made_up import ODD_TEXTS, documents

# Made-up languages: each has letters that the other uses rarely.
SOUNDS = {"aa": "na ta ka ma la sa wa pa".split(), "bb": "gru brö frü drö kru trü zrö vru".split()}


def sentence(lang, seed, words=12):
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice(SOUNDS[lang], 3)) for _ in range(words))


def learnt(spark):
    rows = [(lang, sentence(lang, k)) for lang in SOUNDS for k in range(40)] + [(None, "zzz"), ("aa", None)]
    return learn(spark.createDataFrame(rows, "lang string, text string"))


def predicted(spark, texts, model):
    rows = documents(spark, texts, lang="clash").select("doc_id", predict(spark, F.col("text"), model).alias("p"))
    return [tuple(row.p) for row in rows.orderBy("doc_id").collect()]


def test_held_out_texts_are_recognised(spark):
    texts = [sentence(lang, 1000 + k, 1 + k % 5) for k in range(50) for lang in SOUNDS]
    found = predicted(spark, texts, learnt(spark))
    assert [lang for lang, _ in found] == [*SOUNDS] * 50
    assert all(0.5 <= score <= 1 for _, score in found)


def test_scores_equal_a_plain_computation(spark):
    model = learnt(spark)
    text = sentence("aa", 5, 2) + " " + sentence("bb", 6, 2)
    grams = np.concatenate([*ngrams(text, 15)])
    logs = model.buckets[grams].astype(float).sum(axis=0) + model.priors
    shares = np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum()
    (lang, score), = predicted(spark, [text], model)
    assert lang == model.languages[shares.argmax()] and abs(score - shares.max()) < 1e-9


def test_a_text_of_many_slices_is_scored_as_a_whole(spark):
    model = learnt(spark)
    found = predicted(spark, [sentence("aa", 1, 300) * 1500, sentence("bb", 2, 4)], model)
    assert [lang for lang, _ in found] == ["aa", "bb"] and found[0][1] == 1.0


def test_long_texts_give_the_same_ngrams_in_slices():
    text = sentence("bb", 1, 90_000)
    total = sum(len(part) for part in ngrams(text, 15))
    assert total == 3 * len(text) - 3


def test_odd_texts(spark):
    found = predicted(spark, [*ODD_TEXTS, "123 ² ½ !"], learnt(spark))
    assert [lang == "und" for lang, _ in found] == [True, True, True, *[False] * 6, True]
    assert predicted(spark, [], learnt(spark)) == []


def test_model_without_labelled_texts_knows_no_language(spark):
    model = learn(spark.createDataFrame([(None, "abc")], "lang string, text string"))
    assert predicted(spark, ["abc"], model) == [("und", 0.0)]
