"""Language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 18
# ASCII letters stay, all other ASCII characters become a space.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint64)


@dataclass
class LanguageModel:
    """Log probabilities of n-gram buckets (bucket x language) and of the languages."""

    languages: list[str]
    buckets: np.ndarray
    priors: np.ndarray


def ngrams(text: str, bits: int) -> Iterator[np.ndarray]:
    """Buckets of all one-, two- and three-character sequences of a text, in slices of bounded size."""
    text = text.lower()
    for at in range(0, len(text), _SLICE):
        part = text[at : at + _SLICE + 2].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, "<u4").astype(np.uint64)
        plain = codes < 128
        codes[plain] = _ASCII[codes[plain]]
        new = min(len(codes), _SLICE)
        pairs = codes[:-1] * _MIX + codes[1:]
        triples = pairs[:-1] * _MIX + codes[2:]
        grams = np.concatenate([codes[:new], pairs[:new], triples[:new]])
        yield ((grams + np.uint64(1)) * _MIX >> np.uint64(64 - bits)).astype(np.int64)


def learn(docs: DataFrame, label_col: str = "lang", text_col: str = "text", bits: int = 15, smoothing: float = 0.5) -> LanguageModel:
    """A model of all labelled texts; rows with a null label or text teach nothing.

    Each task adds up the n-grams of its rows by language and bucket, so the
    counts that travel are bounded by 2**bits for each language and task.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                total = counts.setdefault(label.as_py(), np.zeros((1 << bits) + 1, np.int64))
                total[-1] += 1  # after the buckets: the number of texts
                for found in ngrams(text.as_py(), bits):
                    total[:-1] += np.bincount(found, minlength=1 << bits)
        for label, total in counts.items():
            rows = np.flatnonzero(total)
            columns = [pa.array([label] * len(rows)), pa.array(rows), pa.array(total[rows])]
            yield pa.RecordBatch.from_arrays(columns, ["label", "bucket", "n"])

    labelled = docs.select(F.col(label_col).alias("label"), text_col).dropna()
    counts = labelled.mapInArrow(counted, "label string, bucket bigint, n bigint")
    found = counts.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["label"].unique())
    table = np.zeros(((1 << bits) + 1, len(languages)))
    table[found["bucket"], np.searchsorted(languages, found["label"])] = found["n"]
    grams, texts = table[:-1] + smoothing, table[-1]
    return LanguageModel(
        languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(texts / max(1, texts.sum()))
    )


def predict(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """(lang, score) of each text: the likeliest language and its probability.

    A null text, one without a letter, and any text under a model without
    languages get ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("struct<lang:string,score:double>")
    def scored(texts: pa.Array) -> pa.Array:
        model = shared.value
        bits = len(model.buckets).bit_length() - 1
        langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        logs = np.zeros((len(texts), len(model.languages)))
        known, rows, grams, held = [], [], [], 0

        def add_up() -> None:
            """Adds the n-grams held to the scores of their texts, all at once."""
            starts = np.cumsum([0, *map(len, grams[:-1])])
            np.add.at(logs, rows, np.add.reduceat(model.buckets[np.concatenate(grams)], starts, axis=0, dtype=np.float64))

        for row, text in enumerate(texts):
            text = text.as_py()
            if not model.languages or not has_letter(text):
                continue
            known.append(row)
            for found in ngrams(text, bits):
                rows.append(row)
                grams.append(found)
                held += len(found)
                if held * len(model.languages) > 16 * _SLICE:
                    add_up()
                    rows, grams, held = [], [], 0
        if rows:
            add_up()
        if known:
            own = logs[known] + model.priors
            langs[known] = np.array(model.languages, object)[own.argmax(axis=1)]
            scores[known] = 1 / np.exp(own - own.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return scored(text)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(m[0].isalpha() for m in re.finditer(r"[^\W\d_]", text))
