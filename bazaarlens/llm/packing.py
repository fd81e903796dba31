"""Packing tokenized texts into fixed-length training sequences.

Texts are tokenized in their own partition and cut where they exceed a sequence.
The pieces of a pool are spread over its sequences by Karmarkar-Karp multiway
differencing: the two partial partitions with the largest imbalance are merged
largest against smallest until one is left, which gives nearly equal sequences.
Whenever one of them exceeds the capacity, the pool gets one sequence more.
Nothing is shuffled; a pool holds a bounded number of tokens.
"""

from __future__ import annotations

import gc
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POOL_SEQUENCES = 128
POOL_FILL = 0.99
SLICE_BYTES = 1 << 20
KNOWN_WORDS = 1 << 20


def spread_evenly(sizes: list[int], parts: int) -> list[list[int]]:
    """Split item numbers into ``parts`` lists with nearly equal total size."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(parts, np.int64)
        sums[0] = size
        heap.append((-size, i, sums, [[i]] + [[]] * (parts - 1)))
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        sums = sums + other[::-1]
        items = [a + b if b else a for a, b in zip(items, reversed(more))]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), number, sums, [items[i] for i in order.tolist()]))
        number += 1
    return heap[0][3] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers of each sequence; none exceeds ``capacity``, as no item does."""
    parts = -(-sum(sizes) // capacity)
    while True:
        found = spread_evenly(sizes, parts)
        if all(sum(sizes[i] for i in own) <= capacity for own in found):
            return [own for own in found if own]
        parts += 1


# How the tokenizer splits a word of Latin-1 letters, after lower-casing.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^\sa-zªµºß-öø-ÿ0-9²³¹¼½¾]+")


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies use for each byte: itself if printable, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class KnownTokens(dict):
    """Numbers texts in the order they are first asked for, and holds the token ids of each."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def __missing__(self, text: str) -> int:
        number = self[text] = len(self)
        self.fresh.append(text)
        return number

    def numbers(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, texts), np.int64, len(texts))

    def learn(self, ids: np.ndarray, ends: np.ndarray) -> None:
        """Take over the ids of the fresh texts; ``ends`` says where each text's ids end."""
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        self.fresh = []

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the numbered texts one after the other, and where each text's ids end."""
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        until = np.cumsum(lengths)
        return self.ids[np.repeat(self.ends[numbers] - until + lengths, lengths) + np.arange(until[-1])], until


def is_latin(word: str) -> bool:
    return word.isprintable() and "<|" not in word and (word.isascii() or max(word) <= "\xff")


def split_word(word: str) -> list[str]:
    """The lower-case pieces of a Latin word; any other word stays whole."""
    if not is_latin(word):
        return [word]
    low = word.lower()
    if low.isalpha():
        return [low]
    if low[:-1].isalpha() and low[-1] in ".,;:!?":
        return [low[:-1], low[-1]]
    return PIECES.findall(low)


class WordTokens:
    """Token ids of a lower-casing byte-level tokenizer, by white-space separated word.

    Such a tokenizer never joins words across white space, nor the pieces it splits
    them into, so each distinct piece is encoded once. Pieces of Latin words go to
    the merge table together, which is several times faster; any other word goes
    through the whole tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.merges.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.letters = dict(enumerate(byte_letters()))
        self.words, self.pieces = KnownTokens(), KnownTokens()

    def spell(self, piece: str) -> str:
        return piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)

    def learn_pieces(self) -> None:
        latin = [is_latin(piece) for piece in self.pieces.fresh]
        spelled = " ".join(self.spell(p) for p, plain in zip(self.pieces.fresh, latin) if plain)
        ids = np.array(self.merges.encode_batch_fast([spelled])[0].ids, np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(self.ends_piece[ids]) + 1])[np.cumsum(latin)]
        whole = [i for i, plain in enumerate(latin) if not plain]
        if whole:
            encoded = [self.tokenizer.encode(self.pieces.fresh[i], add_special_tokens=False).ids for i in whole]
            lengths = np.zeros(len(latin), np.int64)
            lengths[whole] = [len(x) for x in encoded]
            ids = np.insert(ids, np.repeat(ends, lengths), list(chain.from_iterable(encoded)))
            ends = ends + np.cumsum(lengths)
        self.pieces.learn(ids, ends)

    def learn_words(self) -> None:
        split = [split_word(word) for word in self.words.fresh]
        numbers = self.pieces.numbers(list(chain.from_iterable(split)))
        if self.pieces.fresh:
            self.learn_pieces()
        ids, ends = self.pieces.take(numbers) if len(numbers) else (self.pieces.ids[:0], numbers)
        self.words.learn(ids, np.concatenate([[0], ends])[np.cumsum([len(x) for x in split])])

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each begins."""
        if len(self.words) > KNOWN_WORDS:
            self.words, self.pieces = KnownTokens(), KnownTokens()
        # Millions of small lists are made here, none of them in a cycle.
        gc.disable()
        words = []
        for text in texts:
            for space in "\t\n\x0b\x0c\r":
                if space in text:
                    text = text.replace(space, " ")
            words.append(self.words.numbers(text.split(" ")))
        if self.words.fresh:
            self.learn_words()
        gc.enable()
        ids, until = self.words.take(np.concatenate(words))
        ends = until[np.cumsum([len(w) for w in words]) - 1]
        return np.insert(ids, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The words that this Python worker knows, kept from one task to the next."""
    return WordTokens(definition)


def pack_sequences(
    df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text: str = "text", capacity: int = 4096, end_id: int = 2
) -> DataFrame:
    """Tokenize every text and pack the ids into sequences of at most ``capacity``.

    ``tokenizer_file`` is the JSON file of a lower-casing byte-level tokenizer with
    word ends (see :class:`WordTokens`). Each text's ids end with ``end_id``. A text
    longer than a sequence fills whole ones; its rest is packed with other texts.

    Returns one row per piece: the id column, ``start`` (the text's ids before
    it), ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Other columns are left out.
    Null and empty texts are a piece of ``end_id`` alone; repeated rows are packed
    each. An empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    id_type = df.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type)]).add("start", "long").add("length", "long").add("token_ids", "binary")
    schema = schema.add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_tokens(definition)
        sequence = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []
        pooled = 0

        def emit(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for own in sequences:
                offset = 0
                for key, start, ids, total in own:
                    rows.append((key, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            columns = list(zip(*rows))
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        def settle() -> pa.RecordBatch:
            return emit([[pool[i] for i in own] for own in pack([len(p[2]) for p in pool], capacity)])

        for batch in batches:
            keys, key_type = batch.column(id_col), batch.column(id_col).type
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            group = np.cumsum(sizes) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo == hi:
                    continue
                ids, starts = known.encode([t or "" for t in batch.column(text)[lo:hi].to_pylist()], end_id)
                full = []
                for key, a, b in zip(keys[lo:hi].to_pylist(), starts.tolist(), starts[1:].tolist()):
                    rest = (b - a) // capacity * capacity
                    full += [[(key, at, ids[a + at : a + at + capacity], b - a)] for at in range(0, rest, capacity)]
                    if a + rest < b:
                        if pooled + b - a - rest > POOL_FILL * POOL_SEQUENCES * capacity:
                            yield settle()
                            pool, pooled = [], 0
                        pool.append((key, rest, ids[a + rest : b].copy(), b - a))
                        pooled += b - a - rest
                if full:
                    yield emit(full)
        if pool:
            yield settle()

    return df.select(id_col, F.col(text).cast("string").alias(text)).mapInArrow(run, schema)
