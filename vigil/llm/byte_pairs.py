"""Byte-level BPE: texts to token ids and back, by a file of ranked tokens.

A piece of text starts as single bytes. Again and again the two neighbours
whose joint bytes have the lowest rank become one token, the leftmost first. A
segment tree over the byte positions holds, for every position where a token
starts, the rank of joining it with the next one. Its root is the next merge,
and a merge changes three leaves, so a piece of n bytes takes O(n log n) steps
however long it is. A piece is worked out once and then looked up.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the public rank files split a text into pieces; each piece is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of up to this many characters are remembered, and up to twice this many of them.
KNOWN_LENGTH = 40
KNOWN_PIECES = 1 << 19
#: Output is handed on whenever it holds this many bytes.
FLUSH_BYTES = 1 << 22


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: lines of a token in base64 and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece. A piece that is itself a token stays whole."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size, never = 1 << (n - 1).bit_length(), sys.maxsize
    # A leaf is rank * n + position, so the least one is the leftmost pair of the lowest rank.
    tree = [never] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * n + i
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            low = min(tree[i], tree[i ^ 1])
            i >>= 1
            if tree[i] == low:
                return
            tree[i] = low

    end = list(range(1, n + 1))
    before = list(range(-1, n))

    def pair(i: int) -> int:
        rank = ranks.get(piece[i:end[end[i]]]) if end[i] < n else None
        return never if rank is None else rank * n + i

    while tree[1] != never:
        at = tree[1] % n
        gone = end[at]
        end[at] = end[gone]
        before[end[at]] = at
        put(gone, never)
        put(at, pair(at))
        if at:
            put(before[at], pair(before[at]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class _Pieces(dict):
    """Ids of text pieces as bytes, worked out when first asked for.

    Pieces in use stay: when the dictionary is full, those not asked for since
    it was last full are forgotten.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks, self.older = ranks, {}

    def __missing__(self, piece: str) -> bytes:
        data = self.older.get(piece)
        if data is None:
            data = _little_endian(array("I", merge(piece.encode(), self.ranks))).tobytes()
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = data
        return data


def _little_endian(ids: array) -> array:
    if sys.byteorder == "big":
        ids.byteswap()
    return ids


# Python workers outlive tasks, so these are made once in each.
@lru_cache(1)
def _pieces(ranks_path: str) -> _Pieces:
    return _Pieces(read_ranks(ranks_path))


@lru_cache(1)
def _tokens(ranks_path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks_path).items()}


def _mapped(df: DataFrame, prepare: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply the function that ``prepare()`` makes in each task to the second column of ``df``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert, rows, waiting = prepare(), [], 0

        def drain() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 3
            kinds = [pa.int64(), pa.binary(), pa.binary()][:len(schema.split(", "))]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                   names=[field.split()[0] for field in schema.split(", ")])

        for batch in batches:
            for doc_id, value in zip(batch.column(0), batch.column(1)):
                rows.append((doc_id.as_py(), *convert(value.as_py())))
                waiting += sum(map(len, rows[-1][1:]))
                if waiting > FLUSH_BYTES:
                    yield drain()
                    rows, waiting = [], 0
        yield drain()

    return df.mapInArrow(work, schema)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text, as little-endian unsigned 32-bit integers.

    Strings that look like special tokens are ordinary text. A null text has no
    ids, like an empty one. Repeated rows are encoded again, other columns are
    dropped, and an empty table gives no rows. Letters are those of the Unicode
    version that the ``regex`` package knows.
    """

    def prepare() -> Callable:
        pieces, split = _pieces(ranks_path), regex.compile(pattern)
        return lambda text: (b"".join([pieces[m[0]] for m in split.finditer(text)]),)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return _mapped(texts, prepare, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Rows of ``encode_texts`` with the ``decoded`` bytes. Null ids count as none; an unknown id is an error."""

    def prepare() -> Callable:
        tokens = _tokens(ranks_path)
        return lambda ids: (ids, b"".join(map(tokens.__getitem__, _little_endian(array("I", ids)))))

    ids = encoded.select(F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")))
    return _mapped(ids, prepare, "doc_id long, ids binary, decoded binary")
