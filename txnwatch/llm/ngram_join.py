"""Groups of documents whose word n-grams overlap strongly, found without losing a pair.

Sets are joined by their size.  Small sets that are similar enough share a subset of a known
size, so each lists all its subsets of that size.  For large sets that would explode; they are
cut into blocks by the hash of their elements, one more than a similar pair has differences, so
that at least one block is equal in both and leads to a common inverted list.  The boundary is
the size at which listing subsets begins to cost more than scanning those lists.

Documents of equal sets are one node of the join.  A list's nodes are first compared with one of
them; only where that leaves a list in several groups are the remaining pairs across groups
compared: one by one in short lists.  In long ones, sketches first tell which nodes may be similar
to any of another group; the texts of these are compared by a product of incidence matrices, from
which only links come out.  So thousands of versions of a text never become millions of rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.components import connected_components
from txnwatch.llm.shingles import mix, shingle_sets
from txnwatch.llm.tables import WorkTables, read_corpus, release_memory, releasing, stored

SCAN_COST = 40  # entries read per inverted list, for each subset that could be listed instead
CLASS_RATIO = 1.25
LONG_LIST = 40  # nodes of an inverted list above which its pairs are not listed one by one
SKETCH_NODES = 4_000  # nodes of a block whose sketches are compared with another block's
BLOCK_NODES = 500  # the same for texts, which take far more memory
SHARE_KEYS = 250_000  # join keys of the documents that travel as one row
GROUP_KEYS = 2_000_000  # join keys compared by one task


class SizeAwareKeys:
    """Keys such that any two sets with 100 * intersection >= percent * union share one."""

    def __init__(self, percent: int):
        self.percent = percent
        size = 1
        while sum(math.comb(size, o) for o in self.overlaps(size, size)) <= SCAN_COST * (self.differences(size) + 1):
            size += 1
        self.boundary = size - 1
        self.plan_of = cache(self._plan)

    def differences(self, size: int) -> int:
        """Most elements that are in only one of two similar sets of at most this size."""
        return (100 - self.percent) * 2 * size // (100 + self.percent)

    def overlaps(self, size: int, largest: int) -> list[int]:
        """Least common elements of a set of this size and similar ones, up to ``largest``."""
        others = range(-(-self.percent * size // 100), min(100 * size // self.percent, max(largest, size)) + 1)
        return sorted({-(-self.percent * (size + other) // (100 + self.percent)) for other in others})

    def classes(self, size: int) -> list[int]:
        """Size classes, named by their upper ends, that the larger set of a similar pair can be in."""
        upper, found, largest = self.boundary, [], 100 * size // self.percent
        while upper < largest:
            lower, upper = upper, max(upper + 1, int(upper * CLASS_RATIO))
            if upper >= size and lower < largest:
                found.append(upper)
        return found

    def _plan(self, upper: int) -> tuple[int, int]:
        """Number of blocks of a class, and how many of them may be empty.

        Blocks empty in both sets are equal but say nothing.  With spare blocks, a set that has
        few empty ones can leave them out and still shares a filled block with its partners.
        """
        needed, spare = self.differences(upper) + 1, 0
        for _ in range(5):
            expected = (needed + spare) * math.exp(-upper * self.percent / 100 / CLASS_RATIO / (needed + spare))
            spare = math.ceil(expected + 2 * math.sqrt(expected)) if expected > 0.01 else 0
        return needed + spare, spare

    def of(self, elements: np.ndarray) -> np.ndarray:
        size, keys = len(elements), []
        if 0 < size <= self.boundary:
            for overlap in self.overlaps(size, self.boundary):
                sums = [sum(subset) & 0xFFFFFFFFFFFFFFFF for subset in combinations(elements.tolist(), overlap)]
                keys.append(mix(np.array(sums, np.uint64) + np.uint64(overlap)))
        for upper in self.classes(size) if size else []:
            blocks, spare = self.plan_of(upper)
            block = (elements >> np.uint64(20)) % np.uint64(blocks)
            order = np.argsort(block, kind="stable")
            filled, first = np.unique(block[order], return_index=True)
            sums = np.add.reduceat(mix(elements[order]), first)
            if blocks - len(filled) > spare:
                empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), filled)
                filled, sums = np.concatenate([filled, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
            keys.append(mix(sums + mix(filled + np.uint64(upper << 32))))
        return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def sketch(elements: np.ndarray) -> bytes:
    """A bit per slot: whether an odd number of elements falls into it.  Sets differ in at least as
    many elements as their sketches in bits."""
    slots = max(64, 1 << (2 * len(elements)).bit_length())
    odd = np.bincount((elements & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ; the longer one is folded to the other's length."""
    width = min(len(a), len(b))
    one, two = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, width), axis=0) for x in (a, b))
    return int(np.bitwise_count(one ^ two).sum())


def undecided(size: np.ndarray, group: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Whether each set may be similar to one of another group, as far as sketches tell.

    The sets are in order of size, and so of the lengths of their sketches.
    """
    width = np.fromiter(map(len, sketches), np.int64, len(sketches)) // 8
    found = np.zeros(len(size), bool)
    largest = np.searchsorted(size, 100 * size // percent, side="right")  # behind the last set that is small enough
    for words in np.unique(width).tolist():
        first, stop = np.searchsorted(width, [words, words + 1]).tolist()
        # longer sketches are folded; a row per 64 slots
        bits = np.array([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, words), axis=0) for s in sketches[first:largest[stop - 1]]]).T.copy()
        for a in range(first, stop, 64):
            b = min(a + 64, stop)
            end = int(largest[b - 1])
            distance = np.zeros((b - a, end - a), np.int32)
            for row in bits:
                distance += np.bitwise_count(row[a - first:b - first, None] ^ row[a - first:end - first])
            near = (100 + percent) * distance <= (100 - percent) * (size[a:b, None] + size[a:end])
            near &= group[a:b, None] != group[a:end]
            found[a:b] |= near.any(axis=1)
            found[a:end] |= near.any(axis=0)
    return found


def _sets_with_keys(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Shares of documents, one per row: their ids, text_keys, sizes (of their sets) and nodes (hashes
    of the sets); of each different set, at the place of its first document, a sketch and the join keys."""

    def share(part: int, number: int, docs: dict, first: list, keys: list) -> pa.RecordBatch:
        columns = {"doc_id": (docs["doc_id"], pa.int64()), "text_key": (docs["text_key"], pa.int64()), "n_shingles": (docs["n_shingles"], pa.int64()),
                   "node": (docs["node"], pa.int64()), "sketch": (docs["sketch"], pa.binary()), "first": (np.repeat(np.array(first, np.int32), [len(k) for k in keys]), pa.int32()),
                   "keys": (np.concatenate([np.empty(0, np.int64), *keys]), pa.int64())}
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "share": pa.array([number], pa.int32()), **{
            name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind)) for name, (values, kind) in columns.items()}})

    @releasing
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of, number, part = SizeAwareKeys(percent).of, 0, 0
        fresh = lambda: ({name: [] for name in ("doc_id", "text_key", "n_shingles", "node", "sketch")}, [], [], set(), 0)
        docs, first, keys, seen, size = fresh()
        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            sets = shingle_sets((t.as_py() or "" for t in batch.column("text")), n)
            for doc_id, text_key, found in zip(batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(), sets):
                node = int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
                docs["sketch"].append(None if node in seen else sketch(found))
                if node not in seen:
                    seen.add(node)
                    first.append(len(docs["node"]))
                    keys.append(keys_of(found).view(np.int64))
                    size += len(keys[-1])
                for name, value in (("doc_id", doc_id), ("text_key", text_key), ("n_shingles", len(found)), ("node", node)):
                    docs[name].append(value)
                if size + len(docs["node"]) >= SHARE_KEYS:
                    yield share(part, number, docs, first, keys)
                    docs, first, keys, seen, size = fresh()
                    number += 1
                    release_memory()
        if docs["node"]:
            yield share(part, number, docs, first, keys)

    return docs.withColumn("part", F.spark_partition_id()).mapInArrow(
        rows, "part int, share int, doc_id array<long>, text_key array<long>, n_shingles array<long>, node array<long>, sketch array<binary>, first array<int>, keys array<long>")


def _inverted_lists(shares: DataFrame) -> DataFrame:
    """(key, node, size) for the keys that several sets have.

    Most keys belong to one set only.  So each share deals 40 bits of its keys into groups of bounded
    size by the bits before these, each with the place of its set in the share, and gets back those
    found more than once.  The keys themselves never travel; where two agree by chance in the bits
    compared, their sets are one more pair to verify.
    """
    total = shares.agg(F.sum(F.size("keys"))).first()[0] or 0
    bits = max(1, math.ceil(math.log2(total / GROUP_KEYS + 1)))

    @releasing
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys = batch.column("keys")[row].values.to_numpy().view(np.uint64) >> np.uint64(24 - bits)
                order = np.argsort(keys)
                keys = keys[order]
                group, start = np.unique(keys >> np.uint64(40), return_index=True)
                codes = (keys >> np.uint64(8)).astype(np.uint32)
                # a share has far fewer than 2**24 sets, which leaves a byte for the last 8 bits
                places = batch.column("first")[row].values.to_numpy()[order].astype(np.uint32) | keys.astype(np.uint32) << np.uint32(24)
                cut = lambda values: pa.array([p.tobytes() for p in np.split(values, start[1:])] if len(group) else [], pa.binary())
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([batch.column("part")[row].as_py()] * len(group), pa.int32()),
                    "share": pa.array([batch.column("share")[row].as_py()] * len(group), pa.int32()),
                    "group": pa.array(group.astype(np.int64)), "codes": cut(codes), "places": cut(places)})

    def values(codes: bytes, places: bytes) -> np.ndarray:
        """The 40 bits of each key."""
        return np.frombuffer(codes, np.uint32).astype(np.uint64) << np.uint64(8) | np.frombuffer(places, np.uint32) >> np.uint32(24)

    def compare(table: pa.Table) -> pa.Table:
        release_memory()  # of the group before
        sent = list(zip(table.column("codes").to_pylist(), table.column("places").to_pylist()))
        found = np.sort(np.concatenate([values(*pair) for pair in sent]))
        repeated = np.unique(found[1:][found[1:] == found[:-1]])
        kept = [np.isin(values(*pair), repeated) for pair in sent]
        for k, name in enumerate(("codes", "places")):
            answers = [np.frombuffer(pair[k], np.uint32)[keep].tobytes() for pair, keep in zip(sent, kept)]
            table = table.set_column(table.column_names.index(name), name, pa.array(answers, pa.binary()))
        return table

    @releasing
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                node, size = (batch.column(name)[row].values.to_numpy() for name in ("node", "n_shingles"))
                for answer in batch.column("answers")[row].as_py():
                    keys = values(answer["codes"], answer["places"]) | np.uint64(answer["group"] << 40)
                    place = np.frombuffer(answer["places"], np.uint32) & np.uint32(0xFFFFFF)
                    yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "node": node[place], "size": size[place]})

    fields = "part int, share int, group long, codes binary, places binary"
    answers = shares.select("part", "share", "first", "keys").mapInArrow(send, fields).groupBy("group").applyInArrow(compare, fields)
    answers = answers.where(F.octet_length("codes") > 0).groupBy("part", "share").agg(F.collect_list(F.struct("group", "codes", "places")).alias("answers"))
    return (shares.select("part", "share", "node", "n_shingles").join(answers, ["part", "share"])
            .mapInArrow(listed, "key long, node long, size long"))


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int, stored) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose sets are similar.

    Most pairs share a passage only.  Their sketches tell this of nearly all of them, so that few
    texts have to travel.
    """

    @releasing
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()).tolist()
            sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist(), total)
            keep = pa.array([(100 + percent) * sketch_distance(a, b) <= (100 - percent) * both for a, b, both in sketches], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    @releasing
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(shingle_sets(batch.column("text_a").to_pylist(), n), shingle_sets(batch.column("text_b").to_pylist(), n))
            common = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sides]
            keep = pa.array([100 * both >= percent * (total - both) for both, total in common], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    def side(name: str, *columns: str) -> DataFrame:
        return texts.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    near = pairs.join(side("b", "size", "sketch"), "b").join(side("a", "size", "sketch"), "a")
    near = stored(near.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(likely, "a long, b long"), "likely-pairs")
    of_a, of_b = (side(name, "text").join(near.select(name).distinct(), name, "left_semi") for name in ("a", "b"))
    return stored(near.join(of_b, "b").join(of_a, "a").select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long"), "similar-sets")


def _block_pairs(nodes: DataFrame, size: int) -> DataFrame:
    """``nodes`` cut into blocks of about this size within each family, once per pair (i, j) of blocks
    that a node's own block is in."""
    blocks = nodes.groupBy("family").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    placed = nodes.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(*nodes.columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _family_links(lists: DataFrame, texts: DataFrame, n: int, percent: int, stored) -> DataFrame:
    """Links (a, b) between different groups among nodes that long lists connect.

    Lists that share nodes mostly hold the same versions of one text, so their nodes are compared
    as one family: in blocks of bounded size, every pair of blocks in a task of its own.  Most nodes
    only share a passage; their sketches tell, and their texts stay where they are.
    """
    families = connected_components(lists.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("key")).alias("b")), stored=stored)
    nodes = stored(families.join(lists.groupBy("node").agg(F.first("group").alias("group")), "node").join(texts.select("node", "size", "sketch"), "node")
                   .select("node", "group", F.col("component").alias("family"), "size", "sketch"), "families")

    def compare_sketches(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        size, group = table.column("size").to_numpy(), table.column("group").to_numpy()
        keep = undecided(size, group, table.column("sketch").to_pylist(), percent)
        return table.select(["family", "node", "group"]).filter(pa.array(keep))

    left = _block_pairs(nodes, SKETCH_NODES).groupBy("family", "i", "j").applyInArrow(compare_sketches, "family long, node long, group long")
    left = stored(left.distinct(), "undecided-nodes")
    dealt = _block_pairs(left.join(texts.select("node", "text"), "node"), BLOCK_NODES)

    def compare(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table.column("text").to_pylist(), n))
        node, group = table.column("node").to_numpy(), table.column("group").to_numpy()
        size = np.array([len(s) for s in sets])
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), size)
        shared = count[column] > 1  # other shingles are in no intersection
        _, column = np.unique(column[shared], return_inverse=True)
        row, common = row[shared], np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
        alike = 100 * common >= percent * (size[:, None] + size - common)
        one, two = np.nonzero(alike & (group[:, None] < group))
        # one link between two groups is enough
        _, first = np.unique(np.stack([group[one], group[two]]), axis=1, return_index=True)
        one, two = node[one[first]], node[two[first]]
        return pa.table({"a": np.minimum(one, two), "b": np.maximum(one, two)})

    return stored(dealt.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long"), "family-links")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (size of its set) and component_id, the smallest
    doc_id it can reach by links, itself included.

    Documents link when 100 * intersection >= ``percent`` * union of their n-word shingle sets.
    Null texts and texts without words link with nothing.  Rows with a null id link others but
    never name a group; repeated ids are rows like any other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    work = WorkTables(docs.sparkSession)
    try:
        return stored(_grouped(rows, n, percent, work.stored), "similar-documents")
    finally:
        work.remove()


def _grouped(rows: DataFrame, n: int, percent: int, stored) -> DataFrame:
    keyed = WorkTables(rows.sparkSession)
    try:
        shares = keyed.stored(_sets_with_keys(rows, n, percent), "shingle-sets")
        listed = stored(_inverted_lists(shares), "shared-keys")
        sets = stored(shares.select(F.explode(F.arrays_zip("doc_id", "text_key", "n_shingles", "node", "sketch")).alias("d")).select("d.*"), "sets")
    finally:
        keyed.remove()
    ends = listed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    lists = stored(listed.distinct().join(ends, "key"), "inverted-lists")

    wanted = lists.select("node").distinct()
    sources = (sets.join(wanted, "node").groupBy("node")
               .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("size"), F.first("sketch", ignorenulls=True).alias("sketch")))
    # a node has one text_key here; grouping by both keeps the join's partitions, so texts travel once
    texts = stored(rows.join(sources, "text_key").groupBy("text_key", "node").agg(*(F.first(c).alias(c) for c in ("text", "size", "sketch")))
                   .drop("text_key"), "candidate-texts")

    pair = lambda one, two: (F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))
    links = None
    for hub in ("low", "high"):
        pairs = lists.where(F.col("node") != F.col(hub)).select(*pair("node", hub)).distinct()
        found = _verified(pairs if links is None else pairs.join(links, ["a", "b"], "left_anti"), texts, n, percent, stored)
        links = found if links is None else links.union(found)
        groups = stored(connected_components(links, stored=stored), "groups")
        lists = (lists.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component"))
        # lists whose nodes are all in one group have nothing left to find
        split = lists.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h"), F.mode("group").alias("main")).where("g != h")
        lists = stored(lists.join(split.select("key", "main"), "key"), "split-lists")
        if hub == "low":
            lists = lists.drop("group", "main")
    long = lists.groupBy("key").agg((F.count("*") > LONG_LIST).alias("long"))
    lists = stored(lists.join(long, "key"), "sized-lists")
    # short lists: every pair across groups, with the largest group of a list on one side only
    short = lists.where("NOT long")
    one = short.where("group != main").select("key", F.col("node").alias("x"), F.col("group").alias("gx"), F.col("size").alias("sx"))
    two = short.select("key", F.col("node").alias("y"), F.col("group").alias("gy"), F.col("size").alias("sy"), "main")
    near = (F.col("sx") * 100 >= F.col("sy") * percent) & (F.col("sy") * 100 >= F.col("sx") * percent)
    rest = one.join(two, "key").where((F.col("gx") != F.col("gy")) & near & ((F.col("gy") == F.col("main")) | (F.col("x") < F.col("y"))))
    found = _verified(rest.select(*pair("x", "y")).distinct(), texts, n, percent, stored)
    found = found.union(_family_links(lists.where("long"), texts, n, percent, stored))
    if not found.isEmpty():
        groups = stored(connected_components(links.union(found), stored=stored), "groups")

    # sets without a shingle are in no group and join nothing; their own ids spread them
    filled = F.col("n_shingles") > 0
    placed = sets.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = placed.where(filled).groupBy(F.col("group").alias("of_group")).agg(F.min("doc_id").alias("first"))
    own = F.when(filled, F.col("group")).otherwise(F.xxhash64("doc_id"))
    return (placed.withColumn("own", own).join(first, F.col("own") == F.col("of_group"), "left")
            .select("doc_id", "n_shingles", F.when(filled, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their groups of near copies: 3-word shingles, similarity of 0.9."""
    return similar_documents(read_corpus(spark, tables_dir, "documents"), n=3, percent=90)
