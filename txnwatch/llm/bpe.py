"""Byte-level BPE encoding and decoding of whole texts.

Instead of merging word by word, a task replays the vocabulary's merges over all distinct
words of a stretch of the corpus at once: an inverted index leads from each mergeable token
pair to its positions, pairs are taken in rank order, and a merge touches only the two
neighbours of its position.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.pieces import PieceCoder, encode_once, piece_text, spaced_pieces
from txnwatch.llm.tables import read_corpus, release_memory, releasing, tokenizer_file

# The words that are encoded separately: contractions, letters, numbers and other signs, each
# with at most one space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts encoded at once and pieces remembered, which bound a worker's memory.
RUN_CHARS = 2_000_000
MAX_PIECES = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a base64 token and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes lists of words by replaying merges in rank order over all of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.first = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.size = max(ranks.values()) + 1
        pairs = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int32)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, -1 where there is none (or an end of a word)."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def one(self, word: bytes) -> list[int]:
        """One word alone: merge the leftmost pair of lowest rank until none is left."""
        ids = self.first[list(word)].tolist()
        while True:
            ranked = [(r, i) for i in range(len(ids) - 1)
                      if (r := self.pairs.get(ids[i] * self.size + ids[i + 1])) is not None]
            if not ranked:
                return ids
            rank, i = min(ranked)
            ids[i:i + 2] = [rank]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word."""
        gone, end = -2, -1
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(sizes) - sizes
        ids = np.full(int(sizes.sum()) + 1, end, dtype=np.int32)  # every word is followed by an end
        inside = np.ones(len(ids), dtype=bool)
        inside[starts + sizes - 1] = inside[-1] = False
        ids[inside] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        after = np.minimum(np.arange(1, len(ids) + 1, dtype=np.int32), len(ids) - 1)
        before = np.arange(-1, len(ids) - 1, dtype=np.int32)
        rank_at = np.append(self.ranks_of(ids[:-1], ids[1:]), -1)  # of the pair that starts there
        mergeable = np.flatnonzero(rank_at >= 0).astype(np.int32)
        mergeable = mergeable[np.argsort(rank_at[mergeable], kind="stable")]
        present, first = np.unique(rank_at[mergeable], return_index=True)
        at_rank = dict(zip(present.tolist(), np.split(mergeable, first[1:])))
        later: dict[int, list[int]] = defaultdict(list)  # positions of the pairs that merges have made
        out_of_order, waiting = [], list(at_rank)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            found, made = at_rank.pop(rank, mergeable[:0]), later.pop(rank, None)
            if made is not None:
                found = np.unique(np.concatenate([found, np.array(made, dtype=found.dtype)]))
            elif not len(found):
                continue
            found = found[rank_at[found] == rank]
            if len(found) > 1:
                # of pairs that overlap, as in a run of one sign, every other one merges
                chained = np.concatenate([[False], after[found[:-1]] == found[1:]])
                if chained.any():
                    place = np.arange(len(found))
                    found = found[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            gap = after[found]
            right = after[gap]
            ids[found], ids[gap], rank_at[gap] = rank, gone, -1
            after[found], before[right] = right, found
            left = before[found]
            touched = np.concatenate([found, left])
            new = rank_at[touched] = self.ranks_of(ids[touched], ids[after[touched]])
            opened = new >= 0
            for at, again in zip(touched[opened].tolist(), new[opened].tolist()):
                if again < rank:
                    out_of_order.append(at)
                else:
                    if again not in later:
                        heappush(waiting, again)
                    later[again].append(at)
        return self._collected(ids[:-1], words, starts, out_of_order)

    def _collected(self, ids, words, starts, out_of_order) -> tuple[np.ndarray, np.ndarray]:
        ids = ids[ids != -2]
        ends = np.flatnonzero(ids == -1)
        lengths = np.diff(ends, prepend=-1) - 1
        ids = ids[ids >= 0]
        # A merge that opens a pair of lower rank breaks the common order: such words go alone.
        alone = np.unique(np.searchsorted(starts, out_of_order, side="right") - 1).tolist()
        if alone:
            each = np.split(ids, np.cumsum(lengths)[:-1])
            for k in alone:
                each[k] = np.array(self.one(words[k]), dtype=np.int32)
                lengths[k] = len(each[k])
            ids = np.concatenate(each)
        return ids, lengths


class TextEncoder:
    """Encodes texts piece by piece; every distinct word of a run of texts is merged once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.words_of = regex.compile(pattern).findall
        self.replay = MergeReplay(ranks)
        self.encode = PieceCoder(spaced_pieces, self._solve, max_pieces=MAX_PIECES, run_chars=RUN_CHARS).encode

    def _solve(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # a piece of letters only is one word under any pattern that keeps letters together
        cut = [[piece_text(p)] if p.isalpha() else self.words_of(piece_text(p)) for p in pieces]
        solved = encode_once(cut, lambda words: self.replay.encode([w.encode() for w in words]))
        release_memory()  # merging takes many times the memory of its result
        return solved


def _encoded(coder: TextEncoder, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch's texts in one array, and where each text's ids begin and end."""
    coded = list(coder.encode(text.as_py() or "" for text in batch))
    ids = np.concatenate([ids for ids, _ in coded] or [np.empty(0, np.int32)]).astype(np.int32)
    return ids, np.cumsum(np.concatenate([[0], *(lengths for _, lengths in coded)])).astype(np.int32)


def _decoded(ranks: dict[bytes, int]):
    """A function (ids, bounds) -> the bytes of each stretch of ids."""
    token_of = {rank: token for token, rank in ranks.items()}.__getitem__
    return lambda ids, bounds: (b"".join(map(token_of, ids[a:b].tolist())) for a, b in zip(bounds, bounds[1:]))


def encoder(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A column function text -> array of token ids, without special tokens.

    Null gives null and an empty text an empty array.  Texts of any length are encoded whole.
    """
    shared = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary file, whatever the corpus

    @F.arrow_udf("array<int>")
    @releasing
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = TextEncoder(shared.value, pattern)
        for batch in batches:
            ids, bounds = _encoded(coder, batch)
            yield pa.ListArray.from_arrays(bounds, ids, mask=batch.is_null())

    return encode


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function array of token ids -> bytes; null gives null.

    An id outside the vocabulary is an error.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    @releasing
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoded = _decoded(shared.value)
        for batch in batches:
            texts = decoded(batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy())
            yield pa.array([text if valid else None for text, valid in zip(texts, batch.is_valid().to_pylist())], pa.binary())

    return decode


def round_trip(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A column function text -> struct(ids, decoded): encoding and decoding in one step, so that a
    task needs one Python worker.  Null gives a null struct."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("ids array<int>, decoded binary")
    @releasing
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder, decoded = TextEncoder(shared.value, pattern), _decoded(shared.value)
        for batch in batches:
            ids, bounds = _encoded(coder, batch)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, ids), pa.array(decoded(ids, bounds), pa.binary())],
                                             ["ids", "decoded"], mask=batch.is_null())

    return code


def encode_text(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of its text column."""
    return df.withColumn(ids, encoder(df.sparkSession, ranks)(F.col(text)))


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the bytes its token ids stand for."""
    return df.withColumn(text, decoder(df.sparkSession, ranks)(F.col(ids)))


def ids_digest(ids: Column) -> Column:
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the multilingual byte vocabulary and decoded again: token
    count and digests of the ids and of the decoded bytes.  A null text counts as empty."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = docs.select("doc_id", round_trip(spark, ranks)("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
