"""Packs tokenized documents into training sequences by sum-of-squares placement.

Each task keeps an array with the number of open windows at each fill
level.  A document goes to the level that leaves the smallest sum of
squared counts, which keeps fill levels varied, so that later documents
find a window that they complete exactly.  Documents longer than a window
first fill whole ones.  What is still open at the end is completed by
cutting the least filled windows' pieces, so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.llm.tokens import word_encoder

#: Open windows that a task holds; beyond them it completes all but one by cutting.
MAX_OPEN = 1024
#: Bytes of a token id.
ID = 4
PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Part of a document: its row, the ids before it, its ids, and the document's ids in all."""

    row: object
    start: int
    ids: bytes
    total: int

    def __len__(self) -> int:
        return len(self.ids) // ID

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return Piece(self.row, self.start, self.ids[: size * ID], self.total), Piece(self.row, self.start + size, self.ids[size * ID :], self.total)


@dataclass
class Packer:
    """Places pieces one by one; ``done`` gathers completed windows."""

    size: int
    done: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self):
        self.open: list[list[list[Piece]]] = [[] for _ in range(self.size)]
        self.count = 0
        #: Change of the sum of squares when a window leaves a level, and when one enters it.
        self.leave = np.full(self.size + 1, np.inf)
        self.enter = np.ones(self.size + 1)
        self.leave[0] = self.enter[self.size] = 0

    def moved(self, level: int) -> None:
        if 0 < level < self.size:
            n = len(self.open[level])
            self.leave[level] = 1 - 2 * n if n else np.inf
            self.enter[level] = 1 + 2 * n

    def add(self, piece: Piece) -> None:
        while len(piece) >= self.size:
            full, piece = piece.cut(self.size)
            self.done.append([full])
        n = len(piece)
        if not n:
            return
        change = self.leave[: self.size - n + 1] + self.enter[n:]
        level = self.size - n - int(np.argmin(change[::-1]))
        window = self.open[level].pop() if level else []
        window.append(piece)
        self.count += not level
        self.moved(level)
        if level + n == self.size:
            self.done.append(window)
            self.count -= 1
        else:
            self.open[level + n].append(window)
            self.moved(level + n)
        if self.count > MAX_OPEN:
            self.complete()

    def complete(self) -> None:
        """Fill the fullest windows with pieces of the emptiest, until at most one is open."""
        windows = [w for level in reversed(self.open) for w in level]
        self.__post_init__()
        spare: list[Piece] = []
        while windows or spare:
            window = windows.pop(0) if windows else []
            room = self.size - sum(map(len, window))
            while room and (spare or windows):
                spare = spare or windows.pop()
                piece = spare.pop()
                if len(piece) > room:
                    piece, rest = piece.cut(room)
                    spare.append(rest)
                window.append(piece)
                room -= len(piece)
            if room:
                self.open[self.size - room].append(window)
                self.count = 1
                self.moved(self.size - room)
            else:
                self.done.append(window)

    def finish(self) -> None:
        """Complete all windows; the last is cut into sequences whose sizes are powers of two."""
        self.complete()
        rest = [p for level in self.open for w in level for p in w]
        total = sum(map(len, rest))
        while total:
            room = 1 << total.bit_length() - 1
            total -= room
            window = []
            while room:
                piece = rest.pop(0)
                if len(piece) > room:
                    piece, after = piece.cut(room)
                    rest.insert(0, after)
                window.append(piece)
                room -= len(piece)
            self.done.append(window)
        self.__post_init__()


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences of at most ``size`` token ids, as one row for each piece of a document.

    Returns doc_id, start (ids of the document before the piece), length,
    ids (four bytes each, lowest first), doc_tokens, sequence_id and offset
    (in the sequence).  ``tokenizer`` is a tokenizer file's content;
    ``end_id`` follows each document.  Null texts count as empty, so they
    are ``end_id`` alone.  Every sequence is full or has a power of two of
    ids.  ``size`` must be a power of two.
    """
    if size < 1 or size & size - 1:
        raise ValueError("size must be a power of two")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer), Packer(size)
        sequence, id_type = TaskContext.get().partitionId() << 33, None

        def rows() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in packer.done:
                at = 0
                for p in window:
                    out.append((p.row, p.start, len(p), p.ids, p.total, sequence, at))
                    at += len(p)
                sequence += 1
            packer.done = []
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for b in batches:
            id_type = b.column(0).type
            for row, ids in zip(b.column(0).to_pylist(), encoder.encode(b.column(1))):
                ids += end
                packer.add(Piece(row, 0, ids, len(ids) // ID))
                if len(packer.done) >= size // 4:
                    yield rows()
        packer.finish()
        if packer.done:
            yield rows()

    return docs.mapInArrow(pack, f"doc_id {kind}, {PIECE}")
