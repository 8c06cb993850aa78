"""Fill-in-the-middle documents: a text's middle moves to its end, behind the text around it.

A text is a run of units (signs, words, lines).  One match of the repeated unit against the whole
text keeps where every repetition ends, which gives the number of units and both cuts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.tables import read_corpus, unused

SIGN = r"(?s:.)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def cutter(unit: str):
    """A column function (text, a, b) -> struct(n, first, second): the number of units, and how
    many signs lie before the cuts at the lesser and the greater of a and b modulo n + 1."""

    @F.arrow_udf("n long, first long, second long")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        units = regex.compile(f"({unit})*")
        for texts, one, two in batches:
            found = []
            for text, a, b in zip(texts, one.to_pylist(), two.to_pylist()):
                matched = units.fullmatch(text.as_py() or "")
                if matched is None:
                    raise ValueError(f"the unit {unit!r} does not cover every text")
                ends = matched.ends(1)
                first, second = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
                found.append((len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0))
            yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 3,
                                             ["n", "first", "second"])

    return cuts


def draws(key: Column, seed: int) -> list[Column]:
    """Four reproducible numbers from 0 to 2**32 - 1 for a row."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(df: DataFrame, text: str = "text", doc_id: str = "doc_id", unit: str = SIGN, share: int = 90,
                   suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``df`` with infill, a struct per row: n (units of the text), form, prefix_chars, middle_chars
    and output.

    The cuts fall between units, each place as likely as any other.  ``share`` percent of the texts
    are rearranged: of those ``suffix_first`` percent to suffix, prefix, middle ("spm") and the others
    to prefix, suffix, middle ("psm"), each part behind its mark.  The rest, empty texts and texts
    that hold a mark themselves stay as they are ("plain") and have null lengths.

    Null texts count as empty.  The same id, text and seed always give the same result, so repeated
    rows are treated alike.  An existing column infill is replaced.
    """
    content, cut = unused(df, "content", "cut")
    one, two, three, four = draws(F.col(doc_id), seed)
    whole = df.withColumn(content, F.coalesce(F.col(text), F.lit("")))
    whole = whole.withColumn(cut, cutter(unit)(F.col(content), one, two))
    body, first, second = F.col(content), F.col(f"{cut}.first"), F.col(f"{cut}.second")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(body, F.lit(mark))
    form = (F.when((body == "") | marked | (three % 100 >= share), "plain")
            .when(four % 100 < suffix_first, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substring(body, F.lit(1), first.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring(body, (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring(body, (second + 1).cast("int"), F.lit(2**31 - 1)))
    moved = F.col("infill.form") != "plain"
    output = F.when(~moved, body).when(F.col("infill.form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    with_form = whole.withColumn("infill", F.struct(F.col(f"{cut}.n").alias("n"), form.alias("form")))
    return with_form.withColumn("infill", F.struct(
        "infill.n", "infill.form", F.when(moved, first).alias("prefix_chars"), F.when(moved, second - first).alias("middle_chars"),
        output.alias("output"))).drop(content, cut)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    part = F.split(F.substring(output, F.lit(len(PREFIX) + 1), F.lit(2**31 - 1)), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "spm", F.concat(part[1], part[2], part[0]))
            .otherwise(F.concat(part[0], part[2], part[1])))


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut at two signs and rearranged: its form, the lengths of its parts, and
    digests of the output and of the text rebuilt from it."""
    docs = fill_in_middle(read_corpus(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "infill.*")
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
