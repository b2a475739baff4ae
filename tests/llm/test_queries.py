"""The queries' columns against plain computations, and the pipeline with a planted case for every stage."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from claimlens.llm import queries
from claimlens.llm.tokens import encoder, read_vocabulary
from tests.llm.made_up import prose

PAGES = [(1, "http://a.net/es/1?x", "<p>é</p>"), (2, None, None), (5, "HTTP://WWW.Example.com/en/", "<p>é</p>"), (3, "http://b.org", ""), (4, "x", "own")]
ITEMS = [(7, prose(30, 40)), (10, prose(4, 41)), (8, None), (9, "")]


def by_id(df):
    return {row[0]: row for row in df.collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_does_the_work_of_every_stage(spark, tmp_path):
    """The secret is made up; the sentences are drawn from words that compress like prose."""
    pick = np.random.default_rng(1)
    letters, weights = list("etaoinshrdlu"), np.array([12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3]) / 80
    sentence = lambda n: " ".join("".join(pick.choice(letters, 6, p=weights)) for _ in range(n))
    clean, copied, spoilt, secret = (sentence(200) for _ in range(4))
    item = sentence(20)
    texts = {1: clean, 2: copied, 3: copied, 4: f"{spoilt} {item}", 5: f"{secret} password=hunter2hunter2", 6: "too short", 7: None}
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts.items()],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    found = defaultdict(bytes)
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect():
        found[row.doc_id] += bytes(row.ids)
    decode = encoder(read_vocabulary()).decode
    read = {number: decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for number, ids in found.items()}
    assert read == {1: clean, 2: copied, 5: f"{secret} [assign]"}
    assert re.search("hunter2", "".join(read.values())) is None
