"""Token ids in Re-Pair grammar files.

Ids are written in ascending document order, in blocks. In each block, frequent
pairs of neighbouring symbols are replaced by a new symbol until none saves space;
the block keeps these rules, the length of each symbol's expansion and the
sequence that remains. The lengths tell which symbols hold a document's ids,
so one document can be decoded without the rest of its block.

A block is a row of a Parquet table, so writing it survives lost executors and
works on any store that Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.common import LOWER, UPPER, by_id_range, text_groups

BLOCK_IDS = 1_000_000
SYMBOLS = 1 << 16  # of a block, so that each takes two bytes; a vocabulary above it takes four
SLOTS = 1 << 19  # for counting pairs, at most
LEAST_USES = 9  # a rule takes sixteen bytes with its length and saves two for each use
REMEMBERED = 1_000_000  # pieces of words, by a worker
TOGETHER = 5_000_000  # characters that are encoded at once
END_ID = 1
SPACED = bytes(0x20 if 9 <= b <= 13 else b for b in range(256))  # for bytes.translate: all white space as spaces
SPACE, LETTER, MARK = b" a."
KINDS = bytes(SPACE if b == SPACE else LETTER if chr(b) in ascii_letters else MARK if chr(b) in punctuation else 0
              for b in range(256))

FILE_SCHEMA = ("part int, block int, n_ids long, doc_ids binary, doc_ends binary, terminals int, rules binary, "
               "lengths binary, symbols binary, width int")


def exact_round(seq: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places to replace, the rule of each, and the pairs that the rules stand for.

    None are left out for want of a counting slot: where any pair saves space, at least one is found.
    Only pairs that begin at an ``open_`` place are looked at.
    """
    at, same = np.arange(len(seq) - 1), seq[:-1] == seq[1:]
    run = at - np.maximum.accumulate(np.where(same, -1, at)) - 1  # place in a run, as in "aaaa"
    at = at[open_[:-1] & (~same | (run % 2 == 0))]
    found, of, n = np.unique(seq[at].astype(np.uint64) << np.uint64(32) | seq[at + 1], return_inverse=True,
                             return_counts=True)
    often = n[of] >= LEAST_USES
    at, of = at[often], of[often]
    if not len(at):
        return at, of, found[:0]
    rank = np.zeros(len(seq) + 1, np.int64)  # of overlapping pairs the more frequent, then the first in order
    rank[at + 1] = n[of] * len(found) + of + 1
    kept = (rank[at + 1] >= rank[at]) & (rank[at + 1] >= rank[at + 2])
    chosen = np.bincount(of[kept], minlength=len(found)) >= LEAST_USES
    if not chosen.any():
        kept[:] = True
        chosen[of[n[of].argmax()]] = True
    kept &= chosen[of]
    return at[kept], (chosen.cumsum() - 1)[of[kept]], found[chosen]


def compress(ids: np.ndarray, terminals: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols, numbered from ``terminals`` on) and the remaining sequence.

    A pair that was found to be rare stays rare, as only new symbols get new neighbours. So each round
    looks at the pairs that were frequent before and at those with a new symbol, which are ``open_``.
    """
    seq, rules = ids.astype(np.uint32), []
    open_ = np.ones(len(seq), bool)
    room = (SYMBOLS if terminals < SYMBOLS else 1 << 24) - terminals
    for turn in count():
        if len(seq) < 2 or not room:
            break
        places = np.flatnonzero(open_[:-1])
        slots = min(SLOTS, 1 << len(places).bit_length() + 2)
        left, right = seq[places], seq[places + 1]
        mixed = left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA6B + 2 * turn & 0xFFFFFFFF)
        slot = ((mixed ^ mixed >> np.uint32(15)) & np.uint32(slots - 1)).astype(np.int64)
        often = np.flatnonzero((np.bincount(slot, minlength=slots) >= LEAST_USES)[slot])
        slot, pair = slot[often], left[often].astype(np.uint64) << np.uint64(32) | right[often]
        often = places[often]
        open_[:] = False
        open_[often] = True
        owner = np.zeros(slots, np.uint64)
        owner[slot] = pair  # of pairs that share a slot one is counted now, the others in a later round
        own = owner[slot] == pair
        often, slot = often[own], slot[own]
        uses, near = np.bincount(slot, minlength=slots)[slot], np.diff(often) == 1
        before, after = np.zeros((2, len(uses)), np.int64)  # uses of overlapping pairs: places go to the more frequent
        before[1:], after[:-1] = uses[:-1] * near, uses[1:] * near
        again = uses == before  # of a run, as in "aaaa", each second place is taken
        even = (often - np.maximum.accumulate(np.where(again, 0, often))) & 1 == 0
        kept = (again & even | (uses > before)) & (uses >= after)
        at, slot = often[kept], slot[kept]
        uses = np.bincount(slot, minlength=slots)
        chosen = np.flatnonzero(uses >= LEAST_USES)
        chosen = chosen[np.argsort(-uses[chosen], kind="stable")][:room]
        if not len(chosen):
            break  # what is left is counted exactly
        number = np.zeros(slots, np.uint32)
        number[chosen] = terminals + sum(map(len, rules)) + np.arange(len(chosen))
        symbol = number[slot]
        at, symbol = at[symbol > 0], symbol[symbol > 0]
        stay = np.ones(len(seq), bool)
        stay[at + 1] = False
        seq[at] = symbol
        open_[at] = open_[np.maximum(at - 1, 0)] = True
        seq, open_ = seq[stay], open_[stay]
        rules.append(np.stack([owner[chosen] >> np.uint64(32), owner[chosen] & np.uint64(0xFFFFFFFF)], axis=1))
        room -= len(chosen)
    while len(seq) > 1 and room:
        at, rule, pairs = exact_round(seq, open_)
        if not len(at):
            break
        at, rule, pairs = at[rule < room], rule[rule < room], pairs[:room]
        stay = np.ones(len(seq), bool)
        stay[at + 1] = False
        seq[at] = terminals + sum(map(len, rules)) + rule
        open_[at] = open_[np.maximum(at - 1, 0)] = True
        seq, open_ = seq[stay], open_[stay]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1))
        room -= len(pairs)
    return np.concatenate(rules).astype("<u4") if rules else np.zeros((0, 2), "<u4"), seq


class Grammar:
    """Decodes a block's sequence, whole or in part."""

    def __init__(self, terminals: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray):
        self.symbols = symbols.astype(np.int64)
        self.lengths = np.concatenate([np.ones(terminals, np.int64), lengths])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.flat = np.zeros(self.lengths.sum(), "<u4")
        self.flat[:terminals] = np.arange(terminals)
        for k, (a, b) in enumerate(rules.tolist()):  # both sides were made by earlier rules
            at, i, j = self.offsets[terminals + k], self.offsets[a], self.offsets[b]
            n, m = self.lengths[a], self.lengths[b]
            self.flat[at:at + n] = self.flat[i:i + n]
            self.flat[at + n:at + n + m] = self.flat[j:j + m]
        self.ends = np.cumsum(self.lengths[self.symbols])

    def decode(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``."""
        if start >= end:
            return self.flat[:0]
        first, last = np.searchsorted(self.ends, [start, end - 1], "right")
        own = self.symbols[first:last + 1]
        sizes = self.lengths[own]
        begin = self.ends[first] - sizes[0]
        places = np.repeat(self.offsets[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.flat[places][start - begin:end - begin]


def expansion_lengths(rules: np.ndarray, terminals: int) -> np.ndarray:
    sizes = [1] * terminals
    for a, b in rules.tolist():
        sizes.append(sizes[a] + sizes[b])
    return np.array(sizes[terminals:], "<i8")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, piece by piece.

    No token of such a vocabulary crosses a space, so each distinct piece goes
    through the tokenizer once and is remembered. A piece is a word, or its
    letters and the marks behind them if the tokenizer parts these: then "end",
    "end." and, where it lower-cases, "End" are remembered as two pieces.
    New pieces go there as one list: a result for each takes more time and memory.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lowers = normal is not None and normal.normalize_str(UPPER) == LOWER
        self.parts_marks = parts is not None and all(
            [x for x, _ in parts.pre_tokenize_str("a" + mark)] == ["a", mark] for mark in punctuation)
        keeps_letters = self.lowers and parts is not None and parts.pre_tokenize_str(LOWER) == [(LOWER, (0, len(LOWER)))]
        self.model = self.tokenizer.model if keeps_letters else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}  # places of the pieces in ``sizes`` and ``starts``
        self.ids, self.sizes, self.starts = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces. Plain letters go straight to the tokenizer's model, as its other steps keep them."""
        plain = [piece for piece in pieces if self.model and piece[:1] == b" " and piece[1:].isalpha()]
        found = [[token.id for token in self.model.tokenize(piece[1:].decode())] for piece in plain]
        self.add(plain, np.fromiter(chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int64))
        other = list(set(pieces).difference(plain))
        if other:
            found, = self.tokenizer.encode_batch([[piece.decode() for piece in other]], is_pretokenized=True,
                                                 add_special_tokens=False)
            self.add(other, np.array(found.ids, "<u4"), np.bincount(np.array(found.word_ids, np.int64), minlength=len(other)))

    def add(self, pieces: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.r_[self.starts, len(self.ids) + sizes.cumsum() - sizes]
        self.ids, self.sizes = np.r_[self.ids, ids], np.r_[self.sizes, sizes]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.forget()
        texts = [text.encode() for text in texts]
        data = b" ".join([b"", *texts, b""]).translate(SPACED)
        kinds = np.frombuffer(data.translate(KINDS), np.uint8)
        cuts = kinds == SPACE
        if self.parts_marks:
            cuts[1:] |= (kinds[1:] == MARK) & (kinds[:-1] == LETTER)
        if self.lowers:  # but no letter that an accent may follow
            own, lowered = (np.frombuffer(x, np.uint8) for x in (data, data.lower()))
            data = np.where(np.r_[own[1:], 0] < 0x80, lowered, own)
        cuts = np.flatnonzero(cuts)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [piece for piece in distinct if piece not in self.known]
        if new:
            self.learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        sizes = self.sizes[at]
        ends = np.r_[0, sizes.cumsum()]
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        begins = np.cumsum([0] + [len(text) + 1 for text in texts])  # of the texts, each after a space
        bounds = (4 * ends[np.searchsorted(cuts, begins)]).tolist()
        return [ids[start:end] for start, end in zip(bounds, bounds[1:])]


_encoders: dict[int, WordEncoder] = {}  # of this worker process, by the hash of their definition


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, end it with END_ID and write the blocks to ``path``.

    ``tokenizer_json`` is the definition of a tokenizer that drops white
    space. A null text counts as empty: its only id is the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(shared.value)
        encoder = _encoders.setdefault(name, None) or WordEncoder(shared.value)
        _encoders[name] = encoder
        terminals = max(END_ID + 1, encoder.tokenizer.get_vocab_size())
        held, size, block, part = [], 0, 0, None

        def emit() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            rules, seq = compress(ids, terminals)
            small = terminals + len(rules) <= SYMBOLS
            row = [part, block, len(ids), np.array([d for d, _ in held], "<i8").tobytes(),
                   np.cumsum([len(x) // 4 for _, x in held]).astype("<i8").tobytes(), terminals, rules.tobytes(),
                   expansion_lengths(rules, terminals).tobytes(),
                   seq.astype("<u2" if small else "<u4").tobytes(), 2 if small else 4]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary(),
                     pa.binary(), pa.binary(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              [c.split()[0] for c in FILE_SCHEMA.split(", ")])

        for batch in batches:
            rows = batch.to_pydict()
            for group in text_groups(rows["text"], TOGETHER):
                for doc_id, own, ids in zip(rows["doc_id"][group], rows["part"][group], encoder(rows["text"][group])):
                    if held and (own != part or size > BLOCK_IDS):
                        yield emit()
                        held, size, block = [], 0, block + 1
                    part = own
                    held.append((doc_id, ids + end))
                    size += len(ids) // 4 + 1
        if held:
            yield emit()

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    by_id_range(texts).mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers) of every document in the files."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "block", "n_ids").select(
        "part", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))  # one row a block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = Grammar(row["terminals"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
                                  np.frombuffer(row["lengths"], "<i8"),
                                  np.frombuffer(row["symbols"], f"<u{row['width']}"))
                ends = np.frombuffer(row["doc_ends"], "<i8")
                begins = np.r_[0, ends[:-1]]
                ids = grammar.decode(0, int(ends[-1])).tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), row["part"], np.int32)),
                    pa.array(np.full(len(ends), row["block"], np.int32)),
                    pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(begins), pa.array(ends - begins),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())],
                    ["part", "block", "doc_id", "begin", "n_tokens", "ids"])

    rows = files.mapInArrow(run, "part int, block int, doc_id long, begin long, n_tokens long, ids binary")
    return rows.join(F.broadcast(starts), ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("begin")).alias("start"), "n_tokens", "ids")
