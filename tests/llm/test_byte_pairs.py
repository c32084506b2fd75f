import os
import random
from array import array

import pytest
import tiktoken

from vigil.llm.byte_pairs import PATTERN, decode_ids, encode_texts, merge, read_ranks

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks_path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_merges_equal_trying_every_pair(ranks_path):
    ranks, rng = read_ranks(ranks_path), random.Random(4)
    for _ in range(400):
        piece = bytes(rng.choice("abethinsé ".encode()) for _ in range(rng.randint(1, 40)))
        parts = [piece] if piece in ranks else [piece[i:i + 1] for i in range(len(piece))]
        while True:
            joined = [(ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            if not joined or min(joined)[0] == 1 << 60:
                break
            i = min(joined)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert merge(piece, ranks) == [ranks[p] for p in parts]


def test_texts_equal_the_public_encoder_and_return(spark, ranks_path):
    rng = random.Random(7)
    signs = ["the", "Don't", "été", "안녕", "日本", "123", " ", "  ", "\n", "\t", "!?", " ", "👍🏽", "<|endoftext|>", "'s", "x" * 50]
    texts = [None, "", " ", "\n\n ", "ab" * 30_000, "no " * 20_000] + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    encoder = tiktoken.Encoding("check", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
    rows = decode_ids(encode_texts(docs, ranks_path), ranks_path).collect()
    assert {r.doc_id: list(array("I", bytes(r.ids))) for r in rows} == {i: encoder.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}


def test_empty_table_and_missing_ids(spark, ranks_path):
    assert encode_texts(spark.createDataFrame([], SCHEMA), ranks_path).count() == 0
    rows = encode_texts(spark.createDataFrame([(None, "a", ""), (1, "a", ""), (1, "a", "")], SCHEMA), ranks_path).collect()
    assert len(rows) == 3 and len({bytes(r.ids) for r in rows}) == 1
