"""Mixing the sources of a corpus by temperature.

A source with token share p gets weight p ** exponent, normalised.  Exponent 1 keeps the natural
mix, 0 makes all sources equal.  The exponent is narrowed down until the mix has a wanted entropy
or repeats no source more often than allowed.  The weights are then realised as passes over each
source: every pass is a permutation of its own, the last one is cut at the token budget, and a
row's place in the mix spreads every source evenly over blocks of equal budget.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.tables import beside, read_corpus, stored, unused

SECTIONS = 32  # exponents tried per pass over the shares; four passes give six digits
CUT_BLOCKS = 1024


def _unit(*columns: Column) -> Column:
    """A reproducible number in [0, 1) for a row."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / F.lit(float(1 << 53))


def fit_exponent(shares: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The largest exponent in [0, 1] whose mix has at least the target entropy (in nats), or the
    smallest that repeats no source more than ``max_repeats`` times while the least repeated one
    is used once.  ``shares`` has a row per source with its token share p > 0."""
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    low, high = 0.0, 1.0
    for _ in range(4):
        grid = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        tried = shares.select("p", F.explode(F.array(*map(F.lit, grid))).alias("x"))
        weight = F.pow("p", "x")
        # entropy of weights w / W is log W - sum(w log w) / W
        of = tried.groupBy("x").agg(
            (F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)).alias("entropy"),
            F.pow(F.max("p") / F.min("p"), 1 - F.first("x")).alias("repeats")).collect()  # SECTIONS + 1 rows
        if target_entropy is not None:
            low = max([r.x for r in of if r.entropy >= target_entropy], default=0.0)
            high = min([x for x in grid if x > low], default=low)
        else:
            high = min([r.x for r in of if r.repeats <= max_repeats], default=1.0)
            low = max([x for x in grid if x < high], default=high)
    return low if target_entropy is not None else high


def plan_mix(docs: DataFrame, source: str, tokens: str, key: str, target_entropy: float | None = None,
             max_repeats: float | None = None, budget: int | None = None) -> DataFrame:
    """Per source its weight, how often it is repeated, its full passes and where the last,
    partial pass is cut.  Without a ``budget`` of tokens, the mix is the smallest in which every
    row appears.  ``key`` is a hash that tells rows apart."""
    rows = docs.select(F.col(source).alias("of_source"), F.col(tokens).cast("double").alias("t"), _unit(F.col(key), F.lit("last")).alias("u"))
    totals = stored(rows.groupBy("of_source").agg(F.sum("t").alias("total")).where("total > 0"), "source-tokens")
    everything = totals.agg(F.sum("total").alias("all_tokens"))
    shares = totals.crossJoin(F.broadcast(everything)).withColumn("p", F.col("total") / F.col("all_tokens"))  # one row
    exponent = fit_exponent(shares, target_entropy, max_repeats)
    weighted = shares.withColumn("w", F.pow("p", F.lit(exponent)))
    norm = weighted.agg(F.sum("w").alias("norm"), F.max(F.col("total") / F.col("w")).alias("least"))
    size = F.lit(float(budget)) if budget else F.col("least") * F.col("norm")
    plan = (weighted.crossJoin(F.broadcast(norm)).withColumn("weight", F.col("w") / F.col("norm"))
            .withColumn("mix_tokens", size)
            .withColumn("repeats", F.round(F.col("weight") * F.col("mix_tokens") / F.col("total"), 9))
            .withColumn("full", F.floor("repeats").cast("int"))
            .withColumn("rest", (F.col("repeats") - F.col("full")) * F.col("total"))
            .select("of_source", "weight", "repeats", "full", "rest", "mix_tokens"))
    # The cut lies in the block of the last pass in which the running total reaches the rest; only
    # that block's rows are put in order.
    slot = F.floor(F.col("u") * CUT_BLOCKS).alias("slot")
    before = Window.partitionBy("of_source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (rows.groupBy("of_source", slot).agg(F.sum("t").alias("t"))
             .withColumn("earlier", F.coalesce(F.sum("t").over(before), F.lit(0.0))))
    reached = (slots.withColumnRenamed("of_source", "s").join(plan, F.col("s").eqNullSafe(F.col("of_source")))
               .where((F.col("earlier") < F.col("rest")) & (F.col("earlier") + F.col("t") >= F.col("rest")))
               .select("s", F.col("slot").alias("cut_slot"), (F.col("rest") - F.col("earlier")).alias("left_over")))
    in_order = Window.partitionBy("s").orderBy("u").rangeBetween(Window.unboundedPreceding, 0)
    cut = (rows.select("of_source", "u", "t", slot)
           .join(reached, F.col("s").eqNullSafe(F.col("of_source")) & (F.col("slot") == F.col("cut_slot")))
           .withColumn("running", F.sum("t").over(in_order))
           .groupBy("s").agg(F.max(F.when(F.col("running") <= F.col("left_over"), F.col("u"))).alias("last"),
                             F.first("cut_slot").alias("cut_slot"))
           .select("s", F.coalesce("last", F.col("cut_slot") / CUT_BLOCKS - 1e-15).alias("cut")))
    return stored(plan.join(cut, F.col("s").eqNullSafe(F.col("of_source")), "left")
                  .withColumn("cut", F.coalesce("cut", F.lit(-1.0))).drop("s", "rest"), "mix-plan")


def mix_sources(df: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id", block_tokens: int = 1_000_000,
                **targets) -> DataFrame:
    """Rows of ``df`` as often as the mix asks for, with mix_tokens, mix_pass (from 0), mix_block and
    mix_position in [0, 1).  Sorting by position gives the mix; each block has about ``block_tokens``.
    These come last; one whose name ``df`` already uses gets a leading underscore.

    Tokens are words here.  A null source is a source of its own.  A source without any token
    gets no weight and its rows appear once.  Rows equal in id and text share their fate.
    """
    results = unused(df, "mix_tokens", "mix_pass", "mix_block", "mix_position")
    tokens, key, turn = unused(df, "tokens", "key", "turn")
    keyed = df.withColumns({tokens: F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")),
                            key: F.xxhash64(F.col(doc_id).cast("string"), F.lit("|"), F.col(text))})
    narrow = stored(keyed.select(F.col(source).alias("source"), F.col(tokens).alias("tokens"), F.col(key).alias("key")), "mix-rows")
    plan = plan_mix(narrow, "source", "tokens", "key", **targets)
    plan, of = beside(keyed.withColumn(turn, F.lit(0)), plan)
    planned = keyed.join(plan, F.col(source).eqNullSafe(of["of_source"]), "left")
    extra = (_unit(F.col(key), F.lit("last")) <= of["cut"]).cast("int")
    copies = F.coalesce(of["full"] + extra, F.lit(1))
    passes = F.when(copies > 0, F.sequence(F.lit(0), copies - 1)).otherwise(F.array().cast("array<int>"))
    order = F.when(F.col(turn) == of["full"], _unit(F.col(key), F.lit("last"))).otherwise(_unit(F.col(key), F.col(turn)))
    position = F.coalesce(F.least((F.col(turn) + order) / F.greatest(of["repeats"], F.lit(1e-9)), F.lit(1 - 1e-12)), order, _unit(F.col(key)))
    block = F.coalesce(F.floor(position * F.ceil(of["mix_tokens"] / block_tokens)), F.lit(0))
    return planned.withColumn(turn, F.explode(passes)).select(
        *df.columns, *(column.alias(name) for column, name in zip((F.col(tokens), F.col(turn), block, position), results)))


def mixed_documents(spark: SparkSession, tables_dir: str, max_repeats: float = 2.0) -> DataFrame:
    """The documents' mix in which small sources are repeated up to ``max_repeats`` times and no
    document is left out: per appearance its pass, block and position."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, max_repeats=max_repeats).drop("text")
