"""Exact token counts of whole texts, without building their token ids.

Most words of a text are vocabulary strings that encode as one token.  Which strings do is
proved once, by encoding the whole vocabulary; a text's words found among them count as one
each, and only the remaining distinct words are merged by the tokenizer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.bpe import SPLIT_PATTERN
from txnwatch.llm.pieces import PieceCoder, piece_text, spaced_pieces
from txnwatch.llm.tables import read_corpus, tokenizer_file


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text, without threads of its own: Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def whole_tokens(definition: str) -> set[str]:
    """The vocabulary strings that, encoded alone, give exactly one token."""
    tokenizer = load_tokenizer(definition)
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {text for text, found in zip(texts, encoded) if len(found.ids) == 1}


class TokenCounter:
    """Counts tokens of a byte-level BPE tokenizer whose words are cut by ``SPLIT_PATTERN``."""

    def __init__(self, definition: str, whole: set[str]):
        self.tokenizer, self.whole = load_tokenizer(definition), whole
        self.added = [token["content"] for token in json.loads(definition)["added_tokens"]]
        self.any_added = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        self.words_of = regex.compile(SPLIT_PATTERN).findall
        self.pieces = PieceCoder(self._cut, self._solve)

    def _cut(self, text: str) -> list[str]:
        if self.any_added is None or not self.any_added.search(text):
            return spaced_pieces(text)
        # added tokens stand between stretches that are encoded as texts of their own
        pieces, start = [], 0
        for found in self.any_added.finditer(text):
            pieces += [*spaced_pieces(text[start:found.start()]), f" {found[0]}"]
            start = found.end()
        return pieces + spaced_pieces(text[start:])

    def _solve(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.ones(len(pieces), dtype=np.int64)
        rest: dict[str, list[int]] = {}
        for k, text in enumerate(map(piece_text, pieces)):
            if text in self.whole:
                continue
            words = [text] if text[1:].isalpha() and text[0] == " " else self.words_of(text)
            merged = [w for w in words if w not in self.whole]
            counts[k] = len(words) - len(merged)
            for word in merged:
                rest.setdefault(word, []).append(k)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(list(rest), add_special_tokens=False)):
            for k in rest[word]:
                counts[k] += len(found)
        return np.empty(0, np.int32), counts

    def count(self, texts: Iterator[str]) -> np.ndarray:
        return np.concatenate([np.empty(0, np.int64), *(lengths for _, lengths in self.pieces.encode(texts))])


def token_counter(spark: SparkSession, definition: str):
    """A column function text -> number of tokens, without begin or end tokens.

    Strings of added tokens inside a text count as that token.  Null gives null.
    """
    shared = spark.sparkContext.broadcast((definition, whole_tokens(definition)))  # of the vocabulary's size

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            yield pa.array(counter.count(t or "" for t in batch.to_pylist()), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return count


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.  A
    null text counts as empty."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as source:
        count = token_counter(spark, source.read())
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
