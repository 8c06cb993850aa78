"""Infilling, tokenizer alignment and the tokenization automaton against plain restatements, on rows
made up for the tests: null, empty and long texts, repeated rows, marks inside texts."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnwatch.llm import automaton, infill, token_count
from txnwatch.llm.tables import tokenizer_file

TEXTS = [None, "", " ", "a", "It's  1 café\n\n漢字 \x1c x  ", "a <|endoftext|>b", "holds <S> itself", "line\n  two \n", "▁ sign", "𝒳𝒴 pairs", "zz" * 3000, "one two", "one two"]


@pytest.fixture(scope="module")
def docs(spark):
    # content and cut are names the operators use themselves
    return spark.createDataFrame([(i, text, "x", i) for i, text in enumerate(TEXTS)], "doc_id long, text string, content string, cut long")


def definition(name):
    with open(tokenizer_file(name), encoding="utf-8") as source:
        return source.read()


def numbers(doc_id):
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[8 * k:8 * k + 8], 16) for k in range(4)]


@pytest.mark.parametrize("share", [90, 100])
def test_infilling_moves_the_middle_and_can_be_undone(docs, share):
    rows = docs.union(docs.where("doc_id = 4"))
    found = infill.fill_in_middle(rows, share=share).withColumn("back", infill.restored(F.col("infill.output"), F.col("infill.form")))
    assert found.columns == [*docs.columns, "infill", "back"]
    forms = Counter()
    for row in found.collect():
        text, (one, two, three, four) = row.text or "", numbers(row.doc_id)
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        plain = not text or "<S>" in text or three % 100 >= share
        form = "plain" if plain else "spm" if four % 100 < 20 else "psm"
        parts = {"<P>": text[:a], "<M>": text[a:b], "<S>": text[b:]}
        order = {"plain": [], "spm": ["<S>", "<P>", "<M>"], "psm": ["<P>", "<S>", "<M>"]}[form]
        wanted = text if plain else "".join(mark + parts[mark] for mark in order)
        lengths = (None, None) if plain else (a, b - a)
        assert tuple(row.infill) == (len(text), form, *lengths, wanted) and row.back == text
        forms[form] += 1
    assert min(forms["psm"], forms["plain"]) > 0
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_infilling_by_words_cuts_between_words(docs):
    for row in infill.fill_in_middle(docs, unit=r"\s*\S+\s*$|\s*\S+|\s+", share=100).where("infill.form = 'psm'").collect():
        before = row.text[:row.infill.prefix_chars]
        assert not before or not row.text[len(before):] or before[-1:].isspace() or row.text[len(before)].isspace()


def test_a_unit_must_cover_the_text(docs):
    with pytest.raises(Exception, match="does not cover"):
        infill.fill_in_middle(docs, unit="[a-z]").collect()


def test_a_small_automaton_accepts_only_what_merging_gives():
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("b", "ab")]
    built = automaton.Automaton("ab", merges)
    walker = automaton.WordWalker(built, {token: k for k, token in enumerate(built.state)}, list)
    names = list(built.state)
    for number in range(2, 1 << 11):
        signs = ["ab"[int(bit)] for bit in f"{number:b}"[1:]]
        merged = list(signs)
        for u, v in merges:  # each merge in turn, from the left
            k = 0
            while k < len(merged) - 1:
                if (merged[k], merged[k + 1]) == (u, v):
                    merged[k:k + 2] = [u + v]
                k += 1
        assert [names[i] for i in walker.walk(signs)] == merged
        assert all(built.follows(x, y) for x, y in zip(merged, merged[1:]))


def test_automaton_equals_the_tokenizer(spark, docs):
    rng = np.random.default_rng(7)
    signs = list("abtheAB'sS.,;!?0 \n\x00\x1c\x85éİ́Σ中　</w>") + ["<|endoftext|>"]
    made = [(100 + k, "".join(rng.choice(signs, rng.integers(1, 25)))) for k in range(3000)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    library = token_count.load_tokenizer(definition("word_bpe_49k.json"))
    for row in automaton.code_text(rows, definition("word_bpe_49k.json")).collect():
        if row.text is None:
            assert row.coded is None
            continue
        ids = library.encode(row.text, add_special_tokens=False).ids
        assert (row.coded.ids, row.coded.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert automaton.code_text(docs.limit(0), definition("word_bpe_49k.json")).count() == 0
