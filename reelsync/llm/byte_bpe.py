"""Byte-level BPE by replaying merges over a whole collection of words.

The texts of a batch are cut by the tokenizer's split pattern, and the words not met before are laid out
one after another as single bytes. An inverted index lists, for every rank, the places where the pair with that rank stands.
Ranks are taken from the lowest up; each merge touches only its own places and their two
neighbours, whose new pairs enter the index. The result is that of merging each word's lowest-ranked, leftmost pair
again and again. A word that is itself a token has that token's id.

Nulls, ties and odd rows: a null text counts as empty, and an empty text has no ids. Equal pairs
in one word merge from the left. Repeated rows are encoded each. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from reelsync.llm.text import utf8

#: The pattern that the multilingual rank file's vocabulary was split by.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_500_000
#: Words merged together.
MERGED = 1_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.words = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # ids of 4 bytes each: far smaller than a list of numbers
        #: The rank of what two neighbours make, by left << 32 | right.
        self.pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None:
                    self.pairs[left << 32 | right] = rank
        self.bytes = np.array([ranks[bytes([byte])] for byte in range(255)] + [-1])
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) if max(a, b) < 255 else -1 for b in range(256)] for a in range(256)])

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, little-endian in 4 bytes each, all words merged together."""
        line = np.frombuffer(b"\xff".join([b"", *words, b""]), np.uint8)  # UTF-8 never has this byte
        symbols = self.bytes[line].tolist()  # -1: between words, or merged into the symbol before
        after, before = list(range(1, len(line) + 1)), list(range(-1, len(line) - 1))
        first = self.byte_pairs[line[:-1], line[1:]]
        order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0) :]
        ranks, starts = np.unique(first[order], return_index=True)
        queue = ranks.tolist()
        index = {rank: places.tolist() for rank, places in zip(queue, np.split(order, starts[1:]), strict=False)}
        rank_of = self.pairs.get
        while queue:
            rank = heappop(queue)
            places = sorted(index.pop(rank))
            for done, at in enumerate(places, 1):
                right = after[at]
                if rank_of(symbols[at] << 32 | symbols[right]) != rank:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[right] = rank, -1
                after[at] = beyond = after[right]
                before[beyond] = at
                left = before[at]
                if (new := rank_of(symbols[left] << 32 | rank)) is not None:
                    if new not in index:
                        index[new] = []
                        heappush(queue, new)
                    index[new].append(left)
                if (new := rank_of(rank << 32 | symbols[beyond])) is not None:
                    if new not in index:
                        index[new] = []
                        heappush(queue, new)
                    index[new].append(at)
                if queue and queue[0] < rank and done < len(places):  # the new pair comes first
                    index[rank] = places[done:]
                    heappush(queue, rank)
                    break
        merged = np.array(symbols)
        ids = merged[merged >= 0].astype("<u4").tobytes()
        bounds = (4 * np.cumsum(merged >= 0)[line == 255]).tolist()
        return [ids[a:b] for a, b in pairwise(bounds)]

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        cut = [self.words(text) for text in texts]
        own = set(chain.from_iterable(cut))
        new = own.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = own
        merge = []
        for word in new:
            if (rank := self.ranks.get(word.encode())) is None:
                merge.append(word)
            else:
                self.known[word] = rank.to_bytes(4, "little")  # a word that is a token needs no merges
        for at in range(0, len(merge), MERGED):
            some = merge[at : at + MERGED]
            self.known.update(zip(some, self.replay([word.encode() for word in some]), strict=True))
        ids = {word: self.known[word] for word in own}  # far smaller than all known words, so quick to look up in
        return [np.frombuffer(b"".join(map(ids.__getitem__, words)), "<u4").tolist() for words in cut]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _encoder(path: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(path), pattern)


#: Texts encoded together.
TOGETHER = 256


def encode_documents(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True
) -> DataFrame:
    """For each document: id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, ids (little-endian, 4 bytes each).

    ids_sha256 is of the decimal ids joined by commas, decoded_sha256 of the bytes that decoding them gives.
    """
    fields = [
        StructField("id", docs.schema[id_column].dataType), StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType()), *[StructField("ids", BinaryType())] * with_ids,
    ]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(ranks_path, pattern)
        for whole in batches:
            for first in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(first, TOGETHER)
                ids = bpe.encode_batch([text.decode() for text in utf8(batch.column(1))])
                columns = [
                    batch.column(0), pa.array(map(len, ids), pa.int64()),
                    pa.array([hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]),
                    *[pa.array([b"".join(i.to_bytes(4, "little") for i in x) for x in ids], pa.binary())] * with_ids,
                ]
                yield pa.RecordBatch.from_arrays(columns, [field.name for field in fields])

    return docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(encode, StructType(fields))
