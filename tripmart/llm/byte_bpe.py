"""Byte-level BPE encoding and decoding with a given rank file.

Texts repeat their pieces (words, numbers, runs of signs), so the merges run once
for a piece and not for each of its uses.

1. Each block of texts lists its distinct pieces. Those that most blocks share are
   encoded once for the whole corpus, into a table of bounded size.
2. Each block looks its pieces up there and merges those that it lacks, all of them
   together: every round merges one pair of each piece. Texts never leave the task
   that reads them, and a task holds one block at a time.

Rounds number as many as the longest piece has bytes. Pieces of more than ``LONG``
characters, such as a page without spaces, are merged with a heap, one by one.

A *chunk* is what lies between two spaces that stand before a non-space
character, with its leading space. The split pattern never matches across such
a space, so splitting chunks separately equals splitting the whole text.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import text_groups, written

# The characters of Unicode's White_Space property, as the split pattern's \s takes them.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_START = re.compile(rf" (?=[^{SPACE}])")

BLOCK_CHARS = 4_000_000
LONG = 64
COMMON_PIECES = 500_000  # of at most LONG characters each, so their table takes well under 200 MB
NO_MERGE = 1 << 30  # above every rank


@functools.cache
def split_pattern() -> str:
    """``PATTERN`` for Python's ``re``, with the letters and numbers that tiktoken's own tables hold.

    Those tables differ between Unicode versions. A vocabulary that joins "a" (or
    "1") to any byte shows which characters the library keeps in one piece with it.
    """
    codes = np.concatenate([np.arange(0x80, 0xD800), np.arange(0xE000, 0x40000)])  # no letters lie beyond
    classes = []
    for lead, ascii_part in (("a", "A-Za-z"), ("1", "0-9")):
        ranks = {bytes([b]): b for b in range(256)} | {lead.encode() + bytes([b]): 256 + b for b in range(0x80, 256)}
        library = tiktoken.Encoding("classes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        ids = np.array(library.encode_ordinary("".join(f"{lead}{chr(c)}\n" for c in codes)))
        members = codes[ids[(ids == ord(lead)) | (ids >= 256)] >= 256]
        runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
        classes.append(ascii_part + "".join(rf"\U{r[0]:08X}-\U{r[-1]:08X}" for r in runs))
    letters, numbers = classes
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACE}{letters}{numbers}]+"
            rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file (base64 token, space, rank on each line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Merges:
    """The token that each pair of tokens forms, if any."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        formed = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    formed[left << 32 | right] = rank
        self.pairs = np.array([*sorted(formed), np.iinfo(np.int64).max], np.int64)
        self.formed = np.array([*(formed[p] for p in self.pairs[:-1].tolist()), NO_MERGE], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.formed[at], NO_MERGE)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each piece has.

        In each piece the lowest rank merges first, and of equal ones the leftmost.
        """
        data = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        ids, piece = self.bytes[np.frombuffer(b"".join(data), np.uint8)], np.repeat(np.arange(len(data)), sizes)
        next_rank = np.full(len(ids), NO_MERGE)  # of each token with its successor in the piece
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        next_rank[inner] = self.of(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.minimum.reduceat(next_rank << 32 | np.arange(len(ids)), starts)
            open_pieces = best >> 32 < NO_MERGE
            stay = np.repeat(open_pieces, np.diff(starts, append=len(ids)))
            done.append((piece[~stay], ids[~stay]))
            at = best[open_pieces] & 0xFFFFFFFF
            ids[at] = next_rank[at]
            stay[at + 1] = False
            at = (stay.cumsum() - 1)[at]
            ids, piece, next_rank = ids[stay], piece[stay], next_rank[stay]
            for left in (at - 1, at):
                left = left[(left >= 0) & (left + 1 < len(ids))]
                left_rank = self.of(ids[left], ids[left + 1])
                next_rank[left] = np.where(piece[left] == piece[left + 1], left_rank, NO_MERGE)
            next_rank[-1:] = NO_MERGE
        if not done:
            return ids, sizes
        piece, ids = map(np.concatenate, zip(*done))
        return ids[piece.argsort(kind="stable")], np.bincount(piece, minlength=len(data))


class ByteBpe:
    """One vocabulary, as the tasks of a session share it."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self.merges = spark.sparkContext.broadcast(Merges(ranks))
        pieces = {rank: token.hex() for token, rank in ranks.items()}
        self._pieces = " ".join(pieces.get(i, "") for i in range(max(pieces) + 1))

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of token ids stands for."""
        pieces = F.split(F.lit(self._pieces), " ", -1)
        return F.unhex(_let(pieces, lambda table: F.array_join(
            F.transform(ids, lambda i: F.get(table, i)), "")))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed (and, for a literal, kept) once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def chunks_of(text: str) -> list[str]:
    first, *rest = CHUNK_START.split(text)
    return ([first] if first else []) + [" " + r for r in rest]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece of any length: the lowest rank merges first, and of equal ones the leftmost."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n))  # where the next and the last token start
    heap: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] < n:
            end = after[after[at]]
            rank = ranks.get(piece[at:end])
            if rank is not None:
                heappush(heap, (rank, at, end))

    for at in range(n):
        offer(at)
    while heap:
        _, at, end = heappop(heap)
        middle = after[at]
        if 0 < middle < n and after[middle] == end:
            after[at], after[middle], before[end] = end, 0, at
            offer(at)
            offer(before[at])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


def common_pieces(texts: DataFrame, bpe: ByteBpe, most: int = COMMON_PIECES) -> dict[str, bytes]:
    """Ids of the pieces that occur in the most blocks of texts, ``most`` pieces at most.

    Pieces of a single block gain nothing from the table and are left out.
    """
    pattern = split_pattern()

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = re.compile(pattern).findall
        for batch in batches:
            column = batch["text"].to_pylist()
            for group in text_groups(column, BLOCK_CHARS):
                chunks = set()
                for text in column[group]:
                    chunks.update(chunks_of(text))
                pieces = {p for chunk in chunks for p in split(chunk)}
                yield pa.RecordBatch.from_arrays([pa.array([p for p in pieces if len(p) <= LONG], pa.string())],
                                                 ["piece"])

    counted = written(
        texts.select("text").mapInArrow(distinct, "piece string").groupBy("piece").count()
        .filter("count > 1").withColumn("level", F.floor(4 * F.log2("count")).cast("int")), "bpe-pieces")
    least, room = 256, most
    for level, pieces in sorted(counted.groupBy("level").count().collect(), reverse=True):  # at most 256 rows
        room -= pieces
        if room < 0:
            break
        least = level
    merges = bpe.merges

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = merges.value.encode(batch["piece"].to_pylist())
            ids, ends = ids.astype("<i4").tobytes(), 4 * sizes.cumsum()
            yield pa.RecordBatch.from_arrays([batch["piece"], pa.array(
                [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())], pa.binary())], ["piece", "ids"])

    table = counted.filter(F.col("level") >= least).select("piece").mapInArrow(
        encode, "piece string, ids binary").toArrow()
    return dict(zip(table["piece"].to_pylist(), table["ids"].to_pylist()))


class _BlockIds(dict):
    """Ids of each chunk of a block, as bytes. Id -k stands for the k-th piece of ``rest``, not yet merged."""

    def __init__(self, split, common: dict[str, bytes], ranks: dict[bytes, int]):
        super().__init__()
        self.split, self.common, self.ranks = split, common, ranks
        self.rest: dict[str, int] = {}

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = ids = b"".join(map(self.piece_ids, self.split(chunk)))
        return ids

    def piece_ids(self, piece: str) -> bytes:
        if len(piece) > LONG:
            return np.array(merge_long(piece.encode(), self.ranks), "<i4").tobytes()
        known = self.common.get(piece)
        if known is None:
            known = (-self.rest.setdefault(piece, len(self.rest) + 1)).to_bytes(4, "little", signed=True)
        return known


def encode_documents(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row a document: its id and ``ids``, the token ids of its whole text.

    A null text counts as empty and has no ids; repeated rows are encoded each.
    Other columns are not read, so their names cannot clash.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_pieces(texts, bpe))
    pattern, merges = split_pattern(), bpe.merges

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = re.compile(pattern).findall
        for batch in batches:
            column = batch["text"].to_pylist()
            for group in text_groups(column, BLOCK_CHARS):
                block = _BlockIds(split, common.value, merges.value.ranks)
                rows = [b"".join(map(block.__getitem__, chunks_of(text))) for text in column[group]]
                ids, ends = np.frombuffer(b"".join(rows), "<i4"), np.cumsum([0] + [len(row) // 4 for row in rows])
                ids, ends = _filled(ids, ends, *merges.value.encode(list(block.rest)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][group], pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def _filled(ids: np.ndarray, ends: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's ids with those of its last pieces in their places, and where each document ends then."""
    piece = np.maximum(-ids, 0)
    open_ids, counts = piece > 0, np.append(0, sizes)
    widths = np.where(open_ids, counts[piece], 1)
    places = np.append(0, np.cumsum(widths))
    out = np.repeat(ids, widths)
    filled = np.flatnonzero(np.repeat(open_ids, widths))
    shift = (np.cumsum(counts) - counts)[piece] - places[:-1]  # from a place in the block to one in values
    out[filled] = values[filled + np.repeat(shift, widths)[filled]]
    return out, places[ends]
