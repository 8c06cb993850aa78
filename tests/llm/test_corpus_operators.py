"""The corpus operators against plain restatements, on rows made up for the tests: null and empty
texts, repeated rows, ties, empty tables and columns whose names the operators use themselves."""

import itertools
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnwatch.llm import bpe, components, embedding_dedup, exact_dedup, mixing, ngram_join, quality, quotes, repeated_text, suffixes, token_count, token_files
from txnwatch.llm.tables import stored, tokenizer_file

DOCS = "doc_id long, text string, source string"
LONG = "a fairly long passage that several documents repeat word for word, again and again"
TEXTS = [None, "", " ", "one", "one two", "It's  1 café\n\n漢字 \x1c x", "a <|endoftext|> b", LONG, f"{LONG}!", f"see: {LONG}", LONG, "zz" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i else None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark, docs):
    import tiktoken
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode_ids(bpe.encode_text(docs, ranks), ranks).collect():
        if row.text is None:
            assert row.ids is None and row.decoded is None
        else:
            assert row.ids == known.encode_ordinary(row.text)
            assert bytes(row.decoded) == row.text.encode()
    assert bpe.encode_text(docs.limit(0), ranks).count() == 0


def test_token_counts_equal_the_library(spark, docs):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as source:
        definition = source.read()
    library = token_count.load_tokenizer(definition)
    for row in docs.withColumn("n", token_count.token_counter(spark, definition)("text")).collect():
        assert row.n == (None if row.text is None else len(library.encode(row.text, add_special_tokens=False).ids))


def test_token_files_hold_the_ids_in_document_order(spark, docs, tmp_path):
    import zlib
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as source:
        definition = source.read()
    library = token_count.load_tokenizer(definition)
    token_files.write_token_files(docs, definition, 1, f"{tmp_path}/tokens")
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, f"{tmp_path}/tokens").collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_encoded_together_equal_the_library():
    # texts made up of signs that normalizing, cutting and added tokens treat differently
    rng = np.random.default_rng(5)
    signs = list("aB'sSlL.,;!?0 \n\x00\x1c\x85\u00e9\u0130\u0301\u03a3\u4e2d\u3002</w>") + ["<|endoftext|>"]
    texts = ["", " ", "\u0130? \u0130", *("".join(rng.choice(signs, rng.integers(1, 15))) for _ in range(5000))]
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as source:
        encoder = token_files.WordEncoder(source.read())
    (ids, lengths), = encoder.encode(texts)
    found = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert found == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_packed_ids_of_every_length_come_back():
    ids = np.concatenate([np.arange(70_000), np.zeros(11, np.int64)])
    ranking, control, data = token_files.pack(ids)
    assert (token_files.unpack(ranking, control, data, len(ids)) == ids).all()


def test_exact_copies(docs):
    rows = docs.union(docs.where("doc_id = 3")).withColumn("size", F.lit(1)).withColumn("full", F.lit("x"))
    marks = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_exact_duplicates(rows).collect()}
    assert marks[0] == (1, 2, False) and marks[1] == (1, 2, True)
    assert marks[7] == (10, 2, False) and marks[10] == (10, 2, True)
    assert marks[8] == (8, 1, True) and marks[3] == (3, 2, True)
    left = exact_dedup.drop_exact_duplicates(rows)
    assert left.columns == rows.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11]


def test_columns_with_the_operators_own_names_survive(spark, docs):
    taken = ["kept", "quality", "bins", "of_host", "host", "path_share", "keep_id", "group_size", "of_size", "of_full", "full", "cut", "weight",
             "repeats", "mix_tokens", "mix_pass", "mix_position", "tokens", "key", "turn", "lang"]
    rows = docs.select("*", *(F.lit(name).alias(name) for name in taken))
    labels = spark.createDataFrame([(3, 1), (11, 0), (4, None)], "doc_id long, quality int")
    for result, added in ((quality.classify_quality(rows, labels), 2), (exact_dedup.mark_exact_duplicates(rows), 3),
                          (exact_dedup.drop_exact_duplicates(rows), 0), (mixing.mix_sources(rows, max_repeats=2.0), 4)):
        own = [c for c in rows.columns if c in result.columns]
        assert set(rows.columns) - set(own) <= {"text"} and len(set(result.columns)) == len(own) + added
        found = result.collect()
        assert found and all(row[name] == name for row in found for name in taken)
    marks = exact_dedup.mark_exact_duplicates(rows).where("doc_id = 7").first()
    assert (marks["_keep_id"], marks["_group_size"], marks["_kept"]) == (10, 2, False)


def test_sites_that_differ_more_get_weaker_priors(spark):
    def strengths(shares):
        rows = [(f"h{h}", "p", float(k < share * 200)) for h, share in enumerate(shares) for k in range(200)]
        scored = spark.createDataFrame(rows, "host string, path string, chance double")
        return {r.host: r.host_share for r in quality.site_posteriors(scored, 0.5).collect()}
    unlike, alike = strengths([0.1, 0.5, 0.9]), strengths([0.49, 0.5, 0.51])
    assert abs(unlike["h0"] - 0.1) < 0.02 and abs(unlike["h2"] - 0.9) < 0.02
    assert abs(alike["h0"] - 0.5) < 0.001


def brute_groups(texts, n, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("n, percent, long_list", [(3, 90, 40), (5, 80, 2)])
def test_ngram_groups_lose_no_link(spark, monkeypatch, n, percent, long_list):
    monkeypatch.setattr(ngram_join, "LONG_LIST", long_list)
    monkeypatch.setattr(ngram_join, "BLOCK_NODES", 5)
    rng = np.random.default_rng(5)
    texts = [None, "", "one", "ONE", "one two"]
    for size in (9, 14, 22, 60, 200):
        base = [f"w{k}" for k in rng.integers(0, 5000, size)]
        for edits in (0, 0, 1, 1, 2, 3, 5):
            words = list(base)
            for _ in range(edits):
                words[rng.integers(0, size)] = f"new{rng.integers(0, 10 ** 6)}"
            texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(rows, n, percent).collect()}
    assert [found[i] for i in range(len(texts))] == brute_groups(texts, n, percent)


def test_texts_that_only_share_a_passage_are_not_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SKETCH_NODES", 20)
    rng = np.random.default_rng(6)
    passage = [f"p{k}" for k in range(60)]
    texts = [" ".join(passage + [f"w{k}" for k in rng.integers(0, 10 ** 6, size)]) for size in rng.integers(60, 300, 50)]
    texts.append(texts[7] + " end")
    sets = list(ngram_join.shingle_sets(texts, 5))
    frame = spark.createDataFrame([(k, t, len(s), bytearray(ngram_join.sketch(s))) for k, (t, s) in enumerate(zip(texts, sets))],
                                  "node long, text string, size long, sketch binary")
    tables = {}

    def stored(df, label):
        tables[label] = df.localCheckpoint()
        return tables[label]

    lists = frame.selectExpr("1L AS key", "node", "node AS group")
    links = ngram_join._family_links(lists, frame, 5, 80, stored).collect()
    assert {(r.a, r.b) for r in links} == {(7, 50)}
    assert {r.node for r in tables["undecided-nodes"].collect()} == {7, 50}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901)], "a long, b long"))
    found = components.connected_components(links).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_suffixes_are_sorted():
    rng = np.random.default_rng(2)
    for top in (2, 4, 256):
        data = rng.integers(0, top, 300).astype(np.uint8)
        order = suffixes.sorted_suffixes(data, 16)
        cut = [data[i:i + 16].tobytes() for i in order]
        assert sorted(order.tolist()) == list(range(300)) and cut == sorted(cut)


def test_repeated_text_is_cut_from_later_documents(spark, docs):
    found = {r.doc_id: r for r in repeated_text.cut_repeated_text(docs).collect()}
    raw = [(text or "").encode() for text in TEXTS]
    for i, text in enumerate(raw):
        earlier = {t[p:p + 50] for t in raw[:i] for p in range(len(t) - 49)}
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if text[p:p + 50] in earlier:
                gone[p:p + 50] = b"\1" * 50
        assert bytes(found[i].kept_text) == bytes(c for c, g in zip(text, gone) if not g)
        assert (found[i].n_bytes, found[i].n_removed) == (len(text), sum(gone))


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:15] + rng.normal(scale=0.1, size=(15, 16))])
    rows = [(i, v.tolist(), i % 40 % 2) for i, v in enumerate(vectors)] + [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, base[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embedding_dedup.mark_near_duplicates(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(55) % 40 % 2
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    wanted = dict(enumerate(links.tolist())) | {i: 0 for i in range(90, 94)}
    assert all(found[i] <= wanted[i] for i in wanted) and sum(found.values()) >= 0.9 * sum(wanted.values()) > 0


def test_mix_keeps_all_rows_and_repeats_small_sources(spark):
    rows = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 800, "big").otherwise("small").alias("source"), F.lit("four words in here").alias("text"))
    mixed = mixing.mix_sources(rows, max_repeats=2.5)
    counts = {r.source: (r.n, r.ids) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert counts["big"] == (800, 800) and counts["small"][1] == 100 and 245 <= counts["small"][0] <= 250
    even = mixing.fit_exponent(spark.createDataFrame([(0.9,), (0.1,)], "p double"), target_entropy=0.6)
    share = 0.9 ** even / (0.9 ** even + 0.1 ** even)
    assert abs(-share * np.log(share) - (1 - share) * np.log(1 - share) - 0.6) < 1e-3


def test_quality_on_held_out_documents(spark):
    from tests.conftest import data_dir
    docs, labels = (spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet")) for t in ("documents", "labels"))
    judged = quality.classify_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out = judged.drop("quality").join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = held_out.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_messages_follow_what_they_quote(spark):
    # made-up chat turns
    rows = [(1, 0, "user", "How do I sort?"), (1, 1, "assistant", "Use ORDER BY."), (1, 2, "user", "> how do i  sort?\nAnd in reverse?"),
            (1, 3, None, "> > How do I sort?\n> And in reverse?\nAdd DESC."), (1, 4, "user", "> never said\nWhat?"), (1, 5, "user", "> Add DESC.\n>\n>>> print(1)\ncat > file\n> redirects"), (2, 0, "user", None)]
    found = quotes.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.conv_id, r.turn, r.reply_to, r.text) for r in found.orderBy("conv_id", "follows", "turn").collect()] == [
        (1, 0, None, "How do I sort?"), (1, 2, 0, "And in reverse?"), (1, 1, None, "Use ORDER BY."), (1, 3, 2, "Add DESC."), (1, 5, 3, ">>> print(1)\ncat > file\n> redirects"), (1, 4, None, "> never said\nWhat?"), (2, 0, None, "")]


def test_stored_tables_leave_no_shuffle_files_of_earlier_ones(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").count("shuffle_")
    store = lambda: stored(spark.range(1000).repartition(3).groupBy((F.col("id") % 7).alias("k")).count(), "test-shuffles")
    spark._jvm.System.gc()
    time.sleep(2)
    before = files()
    store()
    one = files()  # those of the last table may stay until the next
    for _ in range(4):
        store()
    until = time.time() + 20
    while files() > max(before, one) and time.time() < until:
        time.sleep(0.2)
    assert files() <= max(before, one)
