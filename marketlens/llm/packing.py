"""Documents packed into fixed-length token sequences by harmonic classes.

A class k holds pieces just short of 1/k of a sequence, and exactly k of them fill one. A
task therefore packs what it reads without knowing of other tasks: it keeps one open
sequence per class and sends each off once it has its k pieces.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketlens.llm.words import Words, blocks, mixed, text_bytes, word_hashes

SEQUENCE = 2048
END_ID = 1
SLACK = 128
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
LONG_PIECE = 2000

TEXT_BLOCK = 1 << 19
FLUSH_PIECES = 1000
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


@lru_cache(2)
def _encoders(folder: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return fast, Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def _spans(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the texts can be cut without changing their tokens: before a space after a letter.

    A space starts a new token unless white space stands before it, so the byte before must
    be a visible ASCII sign or the end of an accented Latin letter.
    """
    cut = np.zeros(raw.size, bool)
    visible = (raw > 32) & (raw < 127)
    visible[1:] |= (raw[1:] >= 128) & (raw[:-1] == 0xC3)
    cut[1:] = (raw[1:] == 32) & visible[:-1]
    cut[at[:-1][at[:-1] < raw.size]] = True
    return np.flatnonzero(cut)


def token_ids(texts: pa.Array, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and where each text starts, with the total last.

    Each different span of a batch is encoded once. Texts that hold the special token's
    string, or pieces too long for the fast encoder, are left to the plain one.
    """
    raw, at = text_bytes(texts)
    if not raw.size:
        return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
    fast, plain = _encoders(folder)
    start = _spans(raw, at)
    end = np.append(start[1:], raw.size)
    hashes = mixed(word_hashes(Words(raw, start, end, start)))
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    data = raw.tobytes()
    spans = [data[a:b].decode() for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)]
    ids = [
        plain.encode(s, add_special_tokens=False).ids if len(s) > LONG_PIECE or SPECIAL in s
        else fast.encode_ordinary(s)
        for s in spans
    ]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    known = np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))
    offset = np.cumsum(sizes) - sizes
    counts = sizes[which]
    ends = np.cumsum(counts)
    out = known[np.repeat(offset[which] - (ends - counts), counts) + np.arange(ends[-1])]
    return out, np.append(0, ends)[np.searchsorted(start, at)]


def cut_lengths(n: int, capacity: int = SEQUENCE) -> Iterator[tuple[int, int]]:
    """(length, k) of the pieces of a document of n tokens: k pieces of class k fill a sequence.

    A piece that falls short of its share by less than 1/128 stays whole. Else the largest
    share it can fill is cut off and the rest goes on.
    """
    for _ in range(n // capacity):
        yield capacity, 1
    n %= capacity
    while n:
        k = capacity // n
        if (capacity // k - n) * SLACK > capacity // k:
            k += 1
        length = min(n, capacity // k)
        yield length, k
        n -= length


class _Packer:
    """Open sequences of one task, and the rows of those that are full."""

    def __init__(self, task: int, capacity: int):
        self.next_id, self.capacity = task << 33, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        for length, k in cut_lengths(len(ids), self.capacity):
            pieces = self.open[k]
            pieces.append((doc_id, start, len(ids), ids[start:start + length].tobytes()))
            start += length
            if len(pieces) == k:
                self.close(self.open.pop(k))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, total, self.next_id, offset, ids))
            offset += length
        self.next_id += 1

    def finish(self) -> None:
        """Packs what the open sequences hold end to end; the last ones are powers of two."""
        left = [piece for k in sorted(self.open) for piece in self.open[k]]
        self.open.clear()
        rest = sum(len(ids) for *_, ids in left) // 4
        pieces: list[tuple] = []
        room = size = 0
        for doc_id, start, total, ids in left:
            while ids:
                if not room:
                    room = size = self.capacity if rest >= self.capacity else 1 << (rest.bit_length() - 1)
                part, ids = ids[:4 * room], ids[4 * room:]
                pieces.append((doc_id, start, total, part))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self.close(pieces)
                    pieces, rest = [], rest - size

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        self.rows = []
        types = [pa.int64()] * 6 + [pa.binary()]
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE) -> DataFrame:
    """Pieces of all rows of `docs` (doc_id, text), packed into sequences of `capacity` tokens.

    A document is its token ids and the id 1. Each piece: doc_id, its start and length in the
    document, the document's doc_tokens, the sequence_id and offset where it lies, and its ids
    as little-endian 32-bit numbers. Pieces of a sequence follow each other without gaps;
    capacity must be a power of two. Null and empty texts are the id 1 alone; repeated rows are
    packed each; null doc_ids stay null; other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId(), capacity)
        for batch in blocks(batches, size=TEXT_BLOCK):
            ids, at = token_ids(batch.column(1), tokenizer_dir)
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                packer.add(doc_id, np.append(ids[at[i]:at[i + 1]], np.uint32(END_ID)))
                if len(packer.rows) >= FLUSH_PIECES:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
