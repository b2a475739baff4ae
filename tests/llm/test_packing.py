import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimlens.llm.packing import best_fit, pack, packed_documents, shard_count, token_checksum, token_pieces
from claimlens.llm.tokens import id_encoder, read_vocabulary
from tests.llm.made_up import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, *(prose(n, n) for n in (3, 80, 200, 350, 500, 700, 1500)), "end <|endoftext|> of text", " " * 3000, "1234567 don't\n\n  x"]


def test_ids_equal_those_of_the_full_tokenizer_and_pieces_join_to_the_text(spark):
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = token_pieces(documents(spark, TEXTS, piece="clash", ids="clash")).withColumn("sum", token_checksum()).collect()
    pieces = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        pieces[row.doc_id].append(row)
        assert row.length == len(row.ids) // 4 and row.sum == zlib.crc32(row.ids)
    for number, text in enumerate(TEXTS):
        ids = [*full.encode(text or "", add_special_tokens=False).ids, 2]
        own = pieces[number]
        assert [*struct.unpack(f"<{len(ids)}I", b"".join(row.ids for row in own))] == ids
        assert [row.start for row in own] == np.cumsum([0, *(row.length for row in own)])[:-1].tolist()
        assert all(row.length == 1024 for row in own[1:]) and own[0].length <= 1024
        assert len(own) == -(-len(ids) // 1024)


def test_very_long_white_space_has_the_ids_of_the_full_tokenizer():
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids_of = id_encoder(read_vocabulary())
    many = 2_000_000
    for text in (" " * many, "\n" * many, "é" + " \n\u3000" * (many // 3) + "x", "a" + "\n" * many + " b " + "\t" * many + "<|endoftext|>\x1c" + " " * 50_000):
        assert ids_of(text).tolist() == full.encode(text, add_special_tokens=False).ids


def test_sequences_have_no_gaps_and_no_overflow(spark):
    rows = packed_documents(documents(spark, TEXTS, sequence_id="clash")).collect()
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 1024
    total = sum(row.length for row in rows)
    assert len(sequences) <= -(-total // 1024) + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.sort(np.random.default_rng(1).integers(1, 1000, 800))[::-1]
    limits = np.array([1024, 3, 600_000.0])
    lengths = lengths[lengths**2 <= limits[2]]
    sequences, offsets = best_fit(lengths, limits, np.array([1.0, 0.5, 0.5]), rule)
    for number in np.unique(sequences):
        own = lengths[sequences == number]
        assert own.sum() <= 1024 and len(own) <= 3 and (own**2).sum() <= 600_000
    assert len(np.unique(sequences)) < 0.75 * len(lengths)


def test_pieces_larger_than_a_sequence_are_refused():
    with pytest.raises(ValueError):
        best_fit(np.array([2000]), np.array([1024, 9, 1e9]), np.ones(3), "norm")


def test_empty_table_and_kept_columns(spark):
    docs = documents(spark, [])
    assert packed_documents(docs).count() == 0
    pieces = token_pieces(documents(spark, ["a"])).withColumn("note", token_checksum())
    assert pack(pieces, 1).columns == [*pieces.columns, "sequence_id", "offset"]


def test_long_documents_get_more_shards(spark):
    docs = documents(spark, ["a" * 100, None, "b" * 100])
    assert shard_count(docs) == 1
    assert shard_count(docs, bytes_per_shard=50) == 4
    assert shard_count(docs, docs_per_shard=1) == 3
