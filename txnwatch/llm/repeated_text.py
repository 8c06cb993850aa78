"""Removal of long byte strings that an earlier document already has.

Equal strings are brought together by their content: every window of the wanted width belongs to
the group of its lowest hashed n-gram, and consecutive windows of one group travel as one string.
First only the hashes of these n-grams travel, which tells each document the groups that others
have too; then the strings of those groups follow.  A task therefore holds all copies of its
windows and can judge them by itself.  Strings that are equal as a whole are settled at once; the
others go through a suffix array of the task's share, in which equal windows are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.pieces import runs, take_spans
from txnwatch.llm.shingles import BASE, INVERSE, powers, mix
from txnwatch.llm.suffixes import first_owners
from txnwatch.llm.tables import read_corpus

ANCHOR = 24  # bytes of the n-gram that names a window's group
RUN_BYTES = 2_000_000
HASH_SHARE_BYTES = 64_000_000  # of text, for one group of n-gram hashes
SHARE_BYTES = 12_000_000  # of text, for one group of strings

_BYTE = np.random.default_rng(21).integers(0, 1 << 63, 256, dtype=np.uint64)


def _sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers(BASE, len(data)), dtype=np.uint64)])


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def window_groups(data: np.ndarray, ends: np.ndarray, width: int):
    """Strings of consecutive windows with the same lowest n-gram hash: start, end, hash, place of
    the n-gram.  ``data`` holds texts one after the other; no window crosses a text's end."""
    count = len(data) - width + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    anchor = min(ANCHOR, width)
    sums, at = _sums(data), np.arange(len(data) - anchor + 1)
    hashes = _span_hashes(sums, at, at + anchor)
    lowest, reach, span = hashes, 1, width - anchor + 1
    while reach < span:  # the minimum over twice the reach is that of two neighbours
        step = min(reach, span - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    text = np.searchsorted(ends, np.arange(count), side="right")
    inside = np.arange(count) + width <= ends[text]
    new = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])])
    starts = np.flatnonzero(new & inside)
    stops = np.append(np.flatnonzero(new), count)
    last = stops[np.searchsorted(stops, starts, side="right")] - 1
    # windows that cross the end of their text lie behind the others
    last = np.minimum(last, ends[text[starts]] - width)
    found, place = lowest[starts], np.full(len(starts), -1)
    todo = np.arange(len(starts))
    for k in range(span):
        hit = hashes[starts[todo] + k] == found[todo]
        place[todo[hit]] = k
        todo = todo[~hit]
    return starts, last + width, found, place


def _settle_equal(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether an equal string belongs to a document of a smaller number."""
    _, group = np.unique(hashes, return_inverse=True)
    lowest = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, docs)
    return docs > lowest[group]


SPAN_SCHEMA = "doc_id long, text_key int, start int, stop int"


def _runs_of_batches(batches: Iterator[pa.RecordBatch], width: int):
    """Per run of texts: the rows' place in their batch, the batch, the joined bytes, the ends of the
    texts and the strings of ``window_groups`` with the text of each."""
    for batch in batches:
        first = 0
        for run in runs(batch.column("text").to_pylist(), RUN_BYTES):
            raw = [text.encode("utf-8", "surrogatepass") for text in run]
            data, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(r) for r in raw])
            rows = slice(first, first + len(run))
            first += len(run)
            starts, stops, hashes, place = window_groups(data, ends, width)
            if len(starts):
                yield batch, rows, data, ends, starts, stops, hashes, place, np.searchsorted(ends, starts, side="right")


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper half of a hash; the lower half deals hashes to shares.  Two n-grams of a share that
    agree in it by chance only make some strings travel for nothing."""
    return hashes >> np.uint64(32)


def _packed_owners(ids: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> bytes:
    return zstandard.compress(np.stack([np.diff(ids, prepend=0), keys, counts]).astype("<i8").tobytes())


def _owned_hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, text key and number of hashes of each owner, and the hashes of all owners in order."""
    owners = [np.frombuffer(zstandard.decompress(o), "<i8").reshape(3, -1) for o in table.column("owners").to_pylist()]
    ids = np.concatenate([np.cumsum(steps) for steps, _, _ in owners])
    return ids, *np.concatenate([o[1:] for o in owners], axis=1), np.frombuffer(b"".join(table.column("hashes").to_pylist()), "<u4")


def shared_groups(docs: DataFrame, width: int, shares: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text_key) the short hashes of its groups that another doc_id has."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, _, _, _, _, hashes, _, doc in _runs_of_batches(batches, width):
            ids, keys = (batch.column(c).to_numpy()[rows] for c in ("doc_id", "text_key"))
            share = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(shares)
            # each hash once per document, ordered by share and document
            order = np.lexsort([hashes, doc, share])
            share, doc, hashes = share[order], doc[order], hashes[order]
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])])
            share, doc, short = share[new], doc[new], _short(hashes[new]).astype("<u4")
            edges = np.append(np.flatnonzero(np.diff(share.astype(np.int64), prepend=-1)), len(share))
            out = {"share": share[edges[:-1]].astype(np.int32), "owners": [], "hashes": []}
            for a, b in zip(edges, edges[1:]):
                own, counts = np.unique(doc[a:b], return_counts=True)
                out["owners"].append(_packed_owners(ids[own], keys[own], counts))
                out["hashes"].append(short[a:b].tobytes())
            yield pa.RecordBatch.from_pydict({"share": pa.array(out["share"]), "owners": pa.array(out["owners"], pa.binary()),
                                              "hashes": pa.array(out["hashes"], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        ids, keys, counts, hashes = _owned_hashes(table)
        order = np.argsort(hashes, kind="stable")
        owner = np.repeat(ids, counts)[order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
        wanted = np.zeros(len(hashes), dtype=bool)
        wanted[order] = np.repeat(several, np.diff(starts, append=len(hashes)))
        sizes = np.add.reduceat(wanted.astype(np.int64), np.cumsum(counts) - counts)
        found, begins = hashes[wanted], np.cumsum(sizes) - sizes
        # the answers travel together for many documents
        some = np.flatnonzero(sizes)
        some = some[np.argsort(ids[some] % shares, kind="stable")]
        parts = np.split(some, np.flatnonzero(np.diff(ids[some] % shares)) + 1) if len(some) else []
        return pa.table({
            "part": pa.array([ids[part[0]] % shares for part in parts], pa.int32()),
            "owners": pa.array([_packed_owners(ids[part], keys[part], sizes[part]) for part in parts], pa.binary()),
            "hashes": pa.array([take_spans(found, begins[part], sizes[part]).tobytes() for part in parts], pa.binary())})

    def by_document(table: pa.Table) -> pa.Table:
        ids, keys, counts, hashes = _owned_hashes(table)
        begins, order = np.cumsum(counts) - counts, np.lexsort([keys, ids])
        ids, keys, counts = ids[order], keys[order], counts[order]
        found = take_spans(hashes, begins[order], counts).tobytes()
        new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])]))
        edges = 4 * np.append((np.cumsum(counts) - counts)[new], counts.sum())
        return pa.table({"doc_id": ids[new], "text_key": keys[new].astype(np.int32),
                         "hashes": pa.array([found[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist())], pa.binary())})

    packed = docs.select("doc_id", "text_key", "text").where("doc_id IS NOT NULL").mapInArrow(hashed, "share int, owners binary, hashes binary")
    answers = packed.groupBy("share").applyInArrow(shared, "part int, owners binary, hashes binary")
    return answers.groupBy("part").applyInArrow(by_document, "doc_id long, text_key int, hashes binary")


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """Byte spans (doc_id, text_key, start, stop) of ``docs`` covered by windows that a document
    of a smaller doc_id also has.  ``docs`` has doc_id, text_key and text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = max(1, -(-size // SHARE_BYTES))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        with_groups = (batch.filter(batch.column("hashes").is_valid()) for batch in batches)
        for batch, rows, data, ends, starts, stops, hashes, place, doc in _runs_of_batches(with_groups, width):
            own_ids, own_keys = (batch.column(c).to_numpy()[rows] for c in ("doc_id", "text_key"))
            known = [np.frombuffer(found, "<u4") for found in batch.column("hashes")[rows].to_pylist()]
            known = np.concatenate(known) + (np.repeat(np.arange(len(known), dtype=np.uint64), [len(k) for k in known]) << np.uint64(32))
            shared = np.isin(_short(hashes) + (doc.astype(np.uint64) << np.uint64(32)), known)
            starts, stops, hashes, place, doc = (column[shared] for column in (starts, stops, hashes, place, doc))
            if not len(starts):
                continue
            at = starts - (ends[doc] - np.diff(ends, prepend=0)[doc])
            # copies within the run are settled here: only the first document's strings travel
            later = _settle_equal(_span_hashes(_sums(data), starts, stops), own_ids[doc])
            share = (hashes % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            bounds = np.searchsorted(share[order], np.arange(shares + 1))
            out = {"share": [], "found": [], "sent": []}
            for k in range(shares):
                rows = order[bounds[k]:bounds[k + 1]]
                if not len(rows):
                    continue
                sent = rows[~later[rows]]
                text = take_spans(data, starts[sent], stops[sent] - starts[sent])
                columns = [np.diff(own_ids[doc[sent]], prepend=0), own_keys[doc[sent]], at[sent], (stops - starts)[sent], place[sent]]
                done = rows[later[rows]]
                settled = [own_ids[doc[done]], own_keys[doc[done]], at[done], at[done] + (stops - starts)[done]]
                out["share"].append(k)
                out["sent"].append(pack(np.stack(columns).astype("<i8").tobytes() + text.tobytes()) + len(sent).to_bytes(4, "little"))
                out["found"].append(pack(np.stack(settled).astype("<i8").tobytes()))
            yield pa.RecordBatch.from_pydict({"share": pa.array(out["share"], pa.int32()), "sent": pa.array(out["sent"], pa.binary()),
                                              "found": pa.array(out["found"], pa.binary())})

    def judge(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        done = [np.frombuffer(unpack(found), "<i8").reshape(4, -1) for found in table.column("found").to_pylist()]
        rows, texts = [], []
        for sent in table.column("sent").to_pylist():
            count, raw = int.from_bytes(sent[-4:], "little"), unpack(sent[:-4])
            ids, keys, at, lengths, place = np.frombuffer(raw, "<i8", 5 * count).reshape(5, -1)
            data = np.frombuffer(raw, np.uint8, offset=40 * count)
            sums, ends = _sums(data), np.cumsum(lengths)
            anchors = _span_hashes(sums, ends - lengths + place, ends - lengths + place + min(ANCHOR, width))
            rows.append(np.stack([np.cumsum(ids), keys, at, lengths, anchors.view("<i8"), _span_hashes(sums, ends - lengths, ends).view("<i8")]))
            texts.append(data)
        done.append(_judged(*np.concatenate(rows, axis=1), np.concatenate(texts), width))
        doc_id, text_key, start, stop = np.concatenate(done, axis=1)
        return pa.table({"doc_id": doc_id, "text_key": text_key.astype(np.int32), "start": start.astype(np.int32), "stop": stop.astype(np.int32)})

    # Left joins here and in cut_repeated_text let both use one exchange of the texts.
    groups = shared_groups(docs, width, max(1, -(-size // HASH_SHARE_BYTES)))
    packed = docs.join(groups, ["doc_id", "text_key"], "left").mapInArrow(strings, "share int, sent binary, found binary")
    return packed.groupBy("share").applyInArrow(judge, SPAN_SCHEMA)


def _judged(ids, keys, at, lengths, anchors, hashes, data: np.ndarray, width: int) -> np.ndarray:
    """Spans that an earlier document has, among all strings of some groups of windows.

    Per string: its document and text key, its place there and length, and the hashes of its
    group's n-gram and of itself; ``data`` holds the strings one after the other."""
    starts = np.cumsum(lengths) - lengths
    # groups that only one document has say nothing
    _, group = np.unique(anchors, return_inverse=True)
    low, high = np.full(len(ids), np.iinfo(np.int64).max), np.full(len(ids), np.iinfo(np.int64).min)
    np.minimum.at(low, group, ids)
    np.maximum.at(high, group, ids)
    rows = np.flatnonzero(low[group] != high[group])
    whole = hashes[rows]
    later = _settle_equal(whole, ids[rows])
    settled, rows, whole = rows[later], rows[~later], whole[~later]
    spans = [np.stack([ids[settled], keys[settled], at[settled], at[settled] + lengths[settled]])]
    # What remains are the first documents of different strings.  One string of each kind is enough
    # for the suffix array, and only where its group has several.
    _, kind, of_kind = np.unique(whole, return_index=True, return_inverse=True)
    several = (np.bincount(group[rows[kind]], minlength=1) > 1)[group[rows[kind]]]
    chosen = rows[kind[several]]
    size = lengths[chosen]
    owner = first_owners(take_spans(data, starts[chosen], size), np.cumsum(size), ids[chosen], width)
    # runs of repeated windows, applied to every occurrence of the string in its document
    edge = np.diff(np.concatenate([[0], (owner < np.repeat(ids[chosen], size)).astype(np.int8), [0]]))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    string = np.searchsorted(np.cumsum(size), first, side="right")
    offset = (np.cumsum(size) - size)[string]
    number = np.full(len(kind), -1)
    number[several] = np.arange(len(chosen))
    occurrence = np.flatnonzero(number[of_kind] >= 0)
    runs_of = np.bincount(string, minlength=len(chosen))
    wanted = number[of_kind[occurrence]]
    each = take_spans(np.arange(len(first)), (np.cumsum(runs_of) - runs_of)[wanted], runs_of[wanted])
    row = np.repeat(rows[occurrence], runs_of[wanted])
    spans.append(np.stack([ids[row], keys[row], at[row] + (first - offset)[each], at[row] + (last - offset)[each] + width]))
    return np.concatenate(spans, axis=1)


def cut_repeated_text(df: DataFrame, width: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``df``: doc_id, n_bytes of its text, n_removed, n_spans and the bytes that stay
    (kept_text).

    A byte goes when it is covered by a string of ``width`` bytes that also starts in a row of a
    smaller doc_id, judged on the texts as they came.  Null counts as empty.  Rows without an id
    stay whole and take nothing from others; rows of equal ids do not affect each other.
    """
    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_key", F.hash("text"))
    spans = repeated_spans(rows, width).distinct()
    of_doc = spans.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    of_doc = of_doc.select("doc_id", "text_key", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_text": []}
            for row_text, starts, stops in zip(*(batch.column(c) for c in ("text", "starts", "stops"))):
                raw, kept, at, count = row_text.as_py().encode("utf-8", "surrogatepass"), [], 0, 0
                if starts.is_valid:
                    starts, stops = starts.values.to_numpy(), np.maximum.accumulate(stops.values.to_numpy())
                    new = np.concatenate([[True], starts[1:] > stops[:-1]])
                    for a, b in zip(starts[new].tolist(), stops[np.append(new[1:], True)].tolist()):
                        kept.append(raw[at:a])
                        at, count = b, count + 1
                kept = b"".join([*kept, raw[at:]])
                for name, value in zip(out, (len(raw), len(raw) - len(kept), count, kept)):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(out[c], pa.int64()) for c in list(out)[:3]), pa.array(out["kept_text"], pa.binary())],
                                             ["doc_id", *out])

    return rows.join(of_doc, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts", "stops").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what was removed from it and the digest of what stays."""
    cut = cut_repeated_text(read_corpus(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
