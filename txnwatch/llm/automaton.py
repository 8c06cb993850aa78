"""BPE encoding and decoding with a tokenization automaton.

A vocabulary's merges are compiled into a deterministic automaton over tokens that accepts
exactly the sequences BPE produces.  It starts as one state that accepts every sequence of
single signs.  Each merge (u, v) -> w then adds a gadget: wherever u and v could follow each
other, an arc w now leads past both, and v can no longer come after u.

Every beginning of a word has exactly one valid sequence of tokens, so encoding is one walk
over the word's signs: each reached place is extended by the tokens that start there and that
its state lets through.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.pieces import PieceCoder
from txnwatch.llm.tables import read_corpus, tokenizer_file
from txnwatch.llm.token_count import load_tokenizer

RUN_CHARS = 2_000_000
MAX_WORDS = 500_000
PIECES_PER_CALL = 2_000
PARTED = "\ue000"  # a sign that normalizing leaves alone


class _Shares:
    """Tokens dealt into classes of equal behaviour; a token leaves its class before it changes."""

    def __init__(self, tokens: Iterable[str], kept: int = 0):
        self.of = dict.fromkeys(tokens, 0)
        self.members = [len(self.of) + kept]

    def join(self, token: str, other: str) -> None:
        self.of[token] = self.of[other]
        self.members[self.of[other]] += 1

    def part(self, token: str) -> tuple[int, int]:
        """The token's class before and after it has one of its own."""
        old = self.of[token]
        if self.members[old] > 1:
            self.members[old] -= 1
            self.of[token] = len(self.members)
            self.members.append(1)
        return old, self.of[token]


class Automaton:
    """States, arcs and labels of a merge list.

    Tokens share the state they lead to (``state``) and the set of states that let them through
    (``kind``); ``passes`` has a bit for every state and kind.  State 0 is the start of a word.
    """

    def __init__(self, signs: Iterable[str], merges: Iterable[tuple[str, str]]):
        states, kinds = _Shares(signs, kept=1), _Shares(signs)
        gadgets = []
        for u, v in merges:
            if u + v in states.of:
                raise ValueError(f"two merges make {u + v!r}")
            states.join(u + v, v)  # what may follow v alone may follow the merged token
            gadgets.append((*states.part(u), *kinds.part(v)))
            kinds.join(u + v, u)
        passes = np.ones((len(states.members), len(kinds.members)), dtype=bool)
        for old_state, state, old_kind, kind in gadgets:
            if state != old_state:
                passes[state] = passes[old_state]
            if kind != old_kind:
                passes[:, kind] = passes[:, old_kind]
            passes[state, kind] = False
        self.state, self.kind = states.of, kinds.of
        self.passes = np.packbits(passes, axis=1, bitorder="little")

    def follows(self, left: str, right: str) -> bool:
        """Whether BPE ever puts ``right`` directly after ``left``."""
        kind = self.kind[right]
        return bool(self.passes[self.state[left], kind >> 3] >> (kind & 7) & 1)


class WordWalker:
    """Encodes words, given as sequences of signs, by walking an automaton's tables."""

    def __init__(self, automaton: Automaton, number: dict[str, int], signs_of):
        self.rows = [row.tobytes() for row in automaton.passes]
        # A tree over the tokens' signs.  A node holds its branches and, where a token ends, the
        # token's arc: its number, the state it leads to and where the bit of its kind lies.
        self.tree: list = [{}, None]
        for token, state in automaton.state.items():
            node, kind = self.tree, automaton.kind[token]
            for sign in signs_of(token):
                node = node[0].setdefault(sign, [{}, None])
            node[1] = (number[token], state, kind >> 3, 1 << (kind & 7))

    def walk(self, signs: list[str]) -> list[int]:
        size, rows, root = len(signs), self.rows, self.tree[0]
        tokens, starts, states = [0] * (size + 1), [0] * (size + 1), [0] * (size + 1)  # of the arc that leads to a place
        for start in range(size):
            row, branches = rows[states[start]], root
            for stop in range(start, size):
                node = branches.get(signs[stop])
                if node is None:
                    break
                branches, arc = node
                if arc is not None:
                    token, state, byte, bit = arc
                    if row[byte] & bit:
                        tokens[stop + 1], starts[stop + 1], states[stop + 1] = token, start, state
        ids = []
        while size:
            ids.append(tokens[size])
            size = starts[size]
        return ids[::-1]


class AutomatonCodec:
    """Encodes and decodes texts as the tokenizer of ``definition`` does, merging by automaton.

    The tokenizer's own normalizer and pre-tokenizer cut texts into words; this takes tokenizers
    that drop white space between words, and whose merges each make a token of their own.
    """

    def __init__(self, definition: str, automaton: Automaton):
        model = json.loads(definition)["model"]
        self.tokenizer, self.end = load_tokenizer(definition), model["end_of_word_suffix"] or ""
        self.walker = WordWalker(automaton, model["vocab"], self._signs)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: number for number, token in added.items()}
        self.any_added = re.compile(f"({'|'.join(map(re.escape, self.added)) or '(?!)'})")
        self.labels = {number: token for token, number in model["vocab"].items()} | {n: t for t, n in self.added.items()}
        self.known: dict[str, list[int]] = {}
        # Texts are cut at plain white space only; what else counts as white space is left to the tokenizer.
        self.encode = PieceCoder(re.compile(r"[^ \t\r\n]+").findall, self._solve, run_chars=RUN_CHARS).encode

    def _signs(self, word: str) -> list[str]:
        """The signs of a token or word; the last one of a word carries the end mark."""
        if not self.end or not word.endswith(self.end):
            return list(word)
        body = word[:-len(self.end)]
        return [*body[:-1], body[-1] + self.end]

    def _cut(self, texts: list[str]) -> list[list[str]]:
        """The words of texts without plain white space, many texts to a call of the tokenizer."""
        joined = PARTED.join(texts)
        if len(texts) > 1 and joined.count(PARTED) >= len(texts):  # a text has the sign itself
            return [words for text in texts for words in self._cut([text])]
        normal = self.tokenizer.normalizer.normalize_str(joined)
        normal = normal.split(PARTED) if len(texts) > 1 else [normal]
        starts = [0, *accumulate(len(text) + 1 for text in normal)]
        words: list[list[str]] = [[] for _ in texts]
        number = 0
        for word, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(normal)):
            while start >= starts[number + 1]:
                number += 1
            words[number].append(word)
        return words

    def _solve(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        ids, lengths, known = [], [], self.known
        for first in range(0, len(pieces), PIECES_PER_CALL):
            # added tokens part a piece into texts of their own
            parted = [self.any_added.split(piece) for piece in pieces[first:first + PIECES_PER_CALL]]
            words = iter(self._cut([text for texts in parted for text in texts[::2]]))
            for texts in parted:
                before = len(ids)
                for k, text in enumerate(texts):
                    if k % 2:
                        ids.append(self.added[text])
                        continue
                    for word in next(words):
                        found = known.get(word)
                        if found is None:
                            found = known[word] = self.walker.walk([*word[:-1], word[-1] + self.end])
                        ids += found
                lengths.append(len(ids) - before)
        return np.array(ids, np.int32), np.array(lengths, np.int64)

    def decode(self, ids: list[int]) -> str:
        """The labels of the ids, parted by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


def compile_merges(definition: str) -> Automaton:
    model = json.loads(definition)["model"]
    merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
    made = {u + v for u, v in merges}
    return Automaton([token for token in model["vocab"] if token not in made], merges)


def automaton_coder(spark: SparkSession, definition: str):
    """A column function text -> struct(ids array<int>, decoded string).

    Strings of added tokens inside a text become that token, as in the tokenizer itself.  Null
    gives a null struct and an empty text no ids.  Texts of any length are encoded whole.
    """
    shared = spark.sparkContext.broadcast((definition, compile_merges(definition)))  # of the vocabulary's size

    @F.arrow_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = AutomatonCodec(*shared.value)
        for batch in batches:
            coded = list(codec.encode(text.as_py() or "" for text in batch))
            ids = np.concatenate([ids for ids, _ in coded] or [np.empty(0, np.int32)]).astype(np.int32)
            ends = np.cumsum(np.concatenate([[0], *(lengths for _, lengths in coded)])).astype(np.int32)
            decoded = pa.array((codec.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])), pa.string())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, ids), decoded], ["ids", "decoded"], mask=batch.is_null())

    return code


def code_text(df: DataFrame, definition: str, text: str = "text", coded: str = "coded") -> DataFrame:
    """``df`` with a struct of the text's token ids and what they decode to.  A column that has
    the name ``coded`` is replaced."""
    return df.withColumn(coded, automaton_coder(df.sparkSession, definition)(F.col(text)))


def automaton_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the word vocabulary and decoded again: token count and digests
    of the ids and of the decoded text.  A null text counts as empty."""
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as source:
        definition = source.read()
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = code_text(docs, definition).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
