"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from factwatch.errors import ParameterError
from factwatch.llm import bpe
from factwatch.llm.rank_queue import RankQueue
from tests.llm.corpus import make_documents


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, bpe.ID_TYPE).tolist()


def test_queue_pops_buckets_in_rank_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 300_000, 4096, 64, 63]), np.arange(6))
    popped = [queue.pop(), queue.pop()]
    queue.push(np.array([0]), np.array([6]))
    while queue:
        popped.append(queue.pop())
    expected = [(63, [5]), (64, [1, 4]), (0, [6]), (4096, [3]), (299_999, [0])]
    assert [(rank, sorted(positions)) for rank, positions in popped] == expected


def test_edge_cases_match_tiktoken_and_round_trip(docs, rows, ranks, library_encoding):
    result = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(result) == len(rows)
    for row in result:
        assert unpack_token_ids(row) == library_encoding.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(unpack_token_ids(row)),
            (row.text or "").encode(),
        )


def test_very_long_pretokens(spark, ranks, library_encoding):
    texts = [
        "".join(Random(1).choices("etaoinshr", k=60_000)),
        "=" * 30_001,
        " " * 5000 + "x",
    ]
    for row in bpe.encode(
        make_documents(spark, list(enumerate(texts))), ranks
    ).collect():
        assert unpack_token_ids(row) == library_encoding.encode_ordinary(row.text)


def test_shuffled_merge_ranks_match_tiktoken(spark):
    rng = Random(2)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(6, 60))) for _ in range(200)]
    for row in bpe.encode(
        make_documents(spark, list(enumerate(texts))), ranks, r"\S+"
    ).collect():
        assert unpack_token_ids(row) == reference.encode_ordinary(row.text)


def test_empty_table(no_docs, ranks):
    assert bpe.decode(bpe.encode(no_docs, ranks), ranks).collect() == []


@pytest.mark.parametrize("packed", [b"\x01\x00\x00", b"\xff\xff\xff\x00"])
def test_decode_rejects_invalid_token_ids(spark, ranks, packed):
    with pytest.raises(PythonException):
        bpe.decode(
            spark.range(0, 1, 1, 1).withColumn("token_ids", lit(packed)), ranks
        ).collect()


def test_vocabulary_must_cover_all_bytes(docs):
    with pytest.raises(ParameterError, match="256 bytes"):
        bpe.encode(docs, {b"a": 0})
