"""Packing tokenized documents into windows of fixed length.

Texts longer than a window fill whole windows by themselves. The rests are
combined by minimum bin slack: for each window a subset-sum dynamic program
over the remaining lengths, held as the bits of one integer, finds the
combination that comes closest to the window, and walking its steps back
gives the pieces to take. A piece is cut only where no combination fits.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.blocks import LOWER, text_blocks

WINDOW = 2048
#: Rests that wait in a task for a window; windows are filled when so many have gathered.
POOL = 1024
#: Words whose ids a task remembers, in each of two generations.
REMEMBERED = 400_000
TOKEN_BLOCK = 4 << 20

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts, computed once per distinct word.

    The tokenizer splits at white space before it merges, so the ids of a text
    are those of its words in order. Cuts are also made before a full stop or
    comma that follows an ASCII letter or digit, where it splits as well.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(1 << 16, bool)
        for word, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = word.endswith("</w>")
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Letters make one unit each, so many are encoded at once and cut at the unit ends."""
        plain = [w for w in words if w.strip().isalpha()]
        single = [w for w in words if not w.strip().isalpha()]
        groups = [plain[i:i + 512] for i in range(0, len(plain), 512)]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(coded.ids, np.uint16)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(group):
                single += group
                continue
            start = 0
            for word, end in zip(group, ends.tolist()):
                self.young[word] = ids[start:end].tobytes()
                start = end
        for word, coded in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            self.young[word] = np.array(coded.ids, np.uint16).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and where each row begins."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        # An accent after a capital may merge with it, so such capitals stay for the tokenizer to lower.
        followed = np.append(data[1:] >= 128, False)
        data = np.where(followed, data, LOWER[data])
        white = (data == 32) | (data == 10)
        stop = (data == 44) | (data == 46)
        alnum = ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (white[1:] & ~white[:-1]) | (stop[1:] & alnum[:-1])
        cut[offsets] = True
        cut[len(data)] = True
        at = np.flatnonzero(cut).astype(np.int32)
        words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data)))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        missing = []
        for w in distinct:
            if w not in self.young:
                if w in self.old:
                    self.young[w] = self.old[w]
                else:
                    missing.append(w)
        self._learn(missing)
        parts = [self.young[w] for w in distinct]
        if len(self.young) > REMEMBERED:
            self.old, self.young = self.young, {}
        flat = np.frombuffer(b"".join(parts), np.uint16)
        size = np.fromiter(map(len, parts), np.int64, len(parts)) // 2
        begin = np.cumsum(size) - size
        which = coded.indices.to_numpy()
        length = size[which]
        ends = np.cumsum(length)
        ids = flat[np.repeat(begin[which] - (ends - length), length) + np.arange(ends[-1])].astype(np.uint32)
        return ids, np.append(0, ends)[np.searchsorted(at, offsets)]


def fullest(lengths: list[int], pieces: dict[int, list], capacity: int) -> list[int]:
    """Lengths whose sum comes closest to ``capacity`` without passing it.

    ``lengths`` are the distinct ones in rising order, ``pieces`` the pieces of
    each. The longest is always taken, so that none waits forever. Bit s of
    ``reach`` says that some choice so far sums to s.
    """
    first = lengths[-1]
    reach, steps, full = 1 << first, [], 1 << capacity
    limit = (full << 1) - 1
    for k in range(bisect_right(lengths, capacity - first) - 1, -1, -1):
        length = lengths[k]
        for _ in range(min(len(pieces[length]) - (length == first), (capacity - first) // length)):
            more = reach | (reach << length & limit)
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
            if reach & full:
                break
        if reach & full:
            break
    total, chosen = reach.bit_length() - 1, [first]
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) in numbered sequences."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.waiting: dict[int, list] = {}
        self.lengths: list[int] = []
        self.count = self.left = 0
        self.rows: list[tuple] = []

    def place(self, pieces: list) -> None:
        at = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.sequence, at))
            at += len(ids)
        self.sequence += 1

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self.place([(doc_id, start, ids[start:start + self.window], len(ids))])
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:].copy(), len(ids)))
            if self.count >= POOL:
                self.fill(POOL // 2)

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2])
        if length not in self.waiting:
            self.waiting[length] = []
            insort(self.lengths, length)
        self.waiting[length].append(piece)
        self.count += 1
        self.left += length

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length], self.lengths[bisect_left(self.lengths, length)]
        self.count -= 1
        self.left -= length
        return piece

    def _cut(self, size: int) -> tuple:
        """The first ``size`` ids of the longest waiting piece; its rest waits on."""
        doc_id, start, ids, total = self._take(self.lengths[-1])
        if size < len(ids):
            self._wait((doc_id, start + size, ids[size:], total))
        return doc_id, start, ids[:size], total

    def fill(self, leave: int) -> None:
        """Fill windows until ``leave`` pieces or too few ids for a window wait."""
        while self.count > leave and self.left >= self.window:
            pieces = [self._take(n) for n in fullest(self.lengths, self.waiting, self.window)]
            room = self.window - sum(len(p[2]) for p in pieces)
            while room:
                pieces.append(self._cut(room))
                room -= len(pieces[-1][2])
            self.place(pieces)

    def finish(self) -> None:
        """The last ids go to sequences of falling powers of two, which need no padding."""
        self.fill(0)
        while self.left:
            size = room = 1 << (self.left.bit_length() - 1)
            pieces = []
            while room:
                pieces.append(self._cut(room))
                room -= len(pieces[-1][2])
            self.place(pieces)

    def drain(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Pack every document's token ids, closed by ``end_id``, into sequences.

    One row per piece: its document, the ids of the document before it, its
    own length and ids (little-endian unsigned 32-bit), the document's total,
    and its sequence and offset there. Each id lies in exactly one piece.
    Sequences hold exactly ``window`` ids, except that each task ends with a
    few whose length is a power of two. A null or empty text is one end id; a
    repeated row is packed again; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer_path)
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, offsets, data in text_blocks(batch.column(1), TOKEN_BLOCK):
                ids, at = words.encode(data, offsets)
                for i in range(len(offsets) - 1):
                    packer.add(doc_ids[row + i], np.append(ids[at[i]:at[i + 1]], np.uint32(end_id)))
                yield packer.drain()
        packer.finish()
        yield packer.drain()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
