"""Token ids of a corpus as compact files in document order.

A file holds blocks.  Within a block, ids are replaced by their place in the block's own
frequency ranking, so common tokens take one byte and nearly all others two.  The lengths
stand apart, four to a control byte, which lets numpy decode a block by table lookup.  Files
are Parquet with a row per block: Spark commits them as one and reads them from any store.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import WhitespaceSplit

from txnwatch.config import fresh_folder
from txnwatch.llm.pieces import encode_once, runs, take_spans
from txnwatch.llm.tables import read_corpus, tokenizer_file
from txnwatch.llm.token_count import load_tokenizer

BLOCK_IDS = 2_000_000
BLOCK_SCHEMA = ("part int, block int, doc_ids array<long>, lengths array<long>, "
                "ranking array<int>, control binary, data binary")

# Per control byte the byte lengths of its four values, two bits each, lowest bits first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """The ids' frequency ranking, control bytes and value bytes."""
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype(np.int32)
    place = np.zeros(len(counts), dtype="<u4")
    place[ranking] = np.arange(len(ranking))
    values = place[ids]
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    codes[:len(ids)] = sizes - 1
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8), axis=1)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return ranking, control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(ranking: np.ndarray, control: bytes, data: bytes, count: int) -> np.ndarray:
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(sizes, dtype=np.int64)
    raw = np.frombuffer(data + bytes(3), np.uint8)
    values = raw[ends - sizes].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        values[longer] |= raw[ends[longer] - sizes[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranking[values]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and marks the ends of words.

    Each distinct word is encoded once, many words to a call: their ids are told apart by the
    end marks.  Every word has at least one mark, so where the marks of a call are as many as
    its words, each word has one; otherwise its words are encoded one by one.
    """

    # Splitting at white space cuts at the first four signs, which the tokenizer takes as text;
    # and added tokens may hold or touch white space.  Texts with either are encoded in one go:
    # the last sign and a number stand for such a text among the words.
    WHOLE = ("\x1c", "\x1d", "\x1e", "\x1f", "\x00")
    # The tokenizer's words within lower-case ASCII text that holds no white space.
    ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
    END_MARK = "</w>"
    WORDS_PER_CALL = 64

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        # normalizing leaves lower-case ASCII words as they are, so they go straight to the merges
        self.merges = type(self.tokenizer)(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[number for token, number in vocabulary.items() if token.endswith(self.END_MARK)]] = True
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = (*self.WHOLE, *added)

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per run of texts: the ids of all its texts in one array, and the number of each."""
        for run in runs(texts):
            self.uncut = [text for text in run if any(sign in text for sign in self.whole)]
            if self.uncut:
                number = count()
                run = [f"\x00{next(number)}" if any(sign in text for sign in self.whole) else text for text in run]
            cut = pc.utf8_split_whitespace(pa.array(run, pa.large_string()))
            pieces = cut.flatten().dictionary_encode()
            ids, lengths = encode_once([self._words(piece) for piece in pieces.dictionary.to_numpy(zero_copy_only=False).tolist()], self._encode)
            order = pieces.indices.to_numpy()
            starts, of_piece = np.cumsum(lengths) - lengths, lengths[order]
            totals = np.concatenate([[0], np.cumsum(of_piece)])[cut.offsets.to_numpy()]
            yield take_spans(ids, starts[order], of_piece), np.diff(totals)

    def _words(self, piece: str) -> list[str]:
        if piece.isascii():
            if piece[:1] in ("", "\x00"):
                return [piece] if piece else []
            piece = piece.lower()  # as the tokenizer does
            return [piece] if piece.isalpha() else self.ASCII_WORDS.findall(piece)
        word = piece.rstrip(".,;:!?")
        # some letters end in a mark once normalized, which would go with the signs after it
        letters = word != piece and normalize("NFC", word).lower().isalpha()
        return [word, piece[len(word):]] if letters else [piece]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ascii_words, letters, others = [], [], []
        for k, word in enumerate(words):
            kind = letters if word.isalpha() else others
            (ascii_words if word.isascii() and word.isprintable() else kind).append(k)
        ids, lengths = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for tokenizer, kind in ((self.merges, ascii_words), (self.tokenizer, letters)):
            calls = [[words[k] for k in kind[i:i + self.WORDS_PER_CALL]] for i in range(0, len(kind), self.WORDS_PER_CALL)]
            for call, encoding in zip(calls, tokenizer.encode_batch_fast([" ".join(c) for c in calls], add_special_tokens=False)):
                found = np.array(encoding.ids, np.int32)
                stops = np.flatnonzero(self.ends[found]) + 1
                alone = len(stops) != len(call)
                ids.append(found)
                lengths.append(self._one_by_one(call)[1] if alone else np.diff(stops, prepend=0))
        for part, into in zip(self._one_by_one([words[k] for k in others]), (ids, lengths)):
            into.append(part)
        # back into the order of the words
        all_ids, all_lengths = np.concatenate(ids), np.concatenate(lengths)
        place = np.argsort(np.array(ascii_words + letters + others, dtype=np.int64))
        starts = np.cumsum(all_lengths) - all_lengths
        return take_spans(all_ids, starts[place], all_lengths[place]), all_lengths[place]

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts = [self.uncut[int(word[1:])] if word[0] == "\x00" else word for word in words]
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str, text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` by ascending document id.

    A null text counts as empty, a null id sorts first, equal ids by the hash of their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = WordEncoder(shared.value), 0
        for batch in batches:
            part, ids_of = batch.column("part"), batch.column("doc_id")
            first = 0
            for ids, lengths in encoder.encode(batch.column("text").to_pylist()):
                with_end = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
                ends = np.cumsum(lengths)
                start = 0
                while start < len(lengths):
                    before = int(ends[start - 1]) if start else 0
                    stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_IDS, side="right")))
                    ranking, control, data = pack(with_end[before:ends[stop - 1]])
                    yield pa.RecordBatch.from_pydict({
                        "part": part[:1].cast(pa.int32()), "block": pa.array([number], pa.int32()),
                        "doc_ids": pa.array([ids_of[first + start:first + stop].to_pylist()], pa.list_(pa.int64())),
                        "lengths": pa.array([lengths[start:stop]], pa.list_(pa.int64())),
                        "ranking": pa.array([ranking], pa.list_(pa.int32())),
                        "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary())})
                    start, number = stop, number + 1
                first += len(lengths)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, decoded from the files: its id, the number of ids in all documents
    before it (start), its ids' number and their crc32 as little-endian 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = lambda name: batch.column(name)[row]
                lengths = cell("lengths").values.to_numpy()
                ids = unpack(cell("ranking").values.to_numpy(), cell("control").as_py(), cell("data").as_py(), int(lengths.sum()))
                raw, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(lengths)
                starts = ends - lengths
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                here = len(lengths)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([cell("part").as_py()] * here, pa.int32()), "block": pa.array([cell("block").as_py()] * here, pa.int32()),
                    "doc_id": cell("doc_ids").values, "start": pa.array(starts), "n_tokens": pa.array(lengths), "ids_crc32": pa.array(crc, pa.int64())})

    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    decoded = files.mapInArrow(documents, "part int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # ids before a block: those in earlier parts, of which there are as many as files, and in
    # earlier blocks of its part
    size = files.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = size.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    size = size.select("part", "block", F.coalesce(F.sum("n").over(in_part), F.lit(0)).alias("block_start"))
    offsets = size.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("before"))
    return decoded.join(offsets, ["part", "block"]).select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str, end_id: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and report from the files what each holds."""
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as source:
        definition = source.read()
    path = fresh_folder(spark, "token-files")
    write_token_files(read_corpus(spark, tables_dir, "documents"), definition, end_id, path)
    return read_token_files(spark, path)
