import os

import numpy as np
from tokenizers import Tokenizer

from vigil.llm.packing import fullest, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Invented texts with accents that merge, odd spaces, control strings and numbers.
TEXTS = [None, "", " \n ", "Hello, world. It's J\u030c e\u0301 \u0130stanbul\u00a0x...", "a.b,c 3.14 <|endoftext|> <|startoftext|>x",
         "\u4f60\u597d\uff0c\u4e16\u754c. \u20ac. \u03a3\u0391\u03a3", "word " * 9000, "x" * 3000] + [f"text number {i} " * (i * 7 % 90) for i in range(150)]


def test_ids_and_places(spark):
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string").repartition(2)
    rows = pack_documents(docs, PATH, window=512).collect()
    tokenizer, found, sequences = Tokenizer.from_file(PATH), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(bytes(r.ids), np.uint32).tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and len(ids) == r.length
        found[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512 and at & (at - 1) == 0
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_fullest_choice_equals_trying_all():
    pieces = {300: [0], 170: [0, 0], 90: [0], 41: [0, 0, 0]}
    chosen = fullest(sorted(pieces), pieces, 512)
    assert sum(chosen) == 300 + 170 + 41 and sorted(chosen) == [41, 170, 300]
