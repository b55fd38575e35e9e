"""Mixing sources to target weights by entropy balancing.

Every source gets a share of all words. Among all rates at which the documents
of a source could be taken so that it meets its share, entropy balancing picks
those closest to taking each document once. The dual of this problem is convex
with one variable a source, and its solution tilts the rate of a document
exponentially by its size, up to the most copies allowed: what a source has
too much of is saved on its longest texts first. The rates are then rounded
into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.llm.texts import packed, ranked, read_documents, saved, unpacked, words_of

#: No source is repeated more often than this.
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)

#: Newton steps end at this relative gap between expected and wanted words, or after so many steps.
GAP = 1e-6
STEPS = 80

#: Rates are kept in these parts of a copy, so that their sums are exact.
PARTS = 1_000_000

#: So many of the largest documents of a source are rounded one after the other.
LARGEST = 64

#: Starting points of the rounding that are tried for each source.
OFFSETS = 32


def targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to sources (tokens, weight): a weighted share of all tokens.

    A source gets at most ``most`` times its own tokens; what exceeds that is
    shared again by weight among the others, until none is above.
    """
    limit = F.col("tokens") * F.lit(float(most))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    level = 0.0
    while True:
        # tokens per unit of weight, given the sources that are full at the level before
        full = (F.col("weight") * level >= limit) & F.lit(level > 0) | (F.col("tokens") == 0)
        taken, weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")).otherwise(0))).first()
        if not weight:
            break
        higher = (total - taken) / weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def rate_of(size: Column, dual: Column, most: int) -> Column:
    """How often a document of a size is to be taken, as the dual variable of its source tilts it."""
    return F.least(F.lit(float(most)), F.exp(dual * size))


def tilts(sizes: DataFrame, sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``dual`` to sources (source, tokens, target): with it, the expected words of a source meet its target.

    ``sizes`` holds (source, size, docs), the number of documents of each size.
    Every Newton step is one pass over it for all sources at once. A step that
    leaves the range in which the solution must lie goes to the middle of that
    range instead. Sums are decimal, so reruns take the same steps.
    """
    least = sizes.where("size > 0").groupBy(F.col("source").alias("of")).agg(F.min("size").alias("least"))
    tight = F.log(F.col("target") / F.col("tokens")) / F.col("least")
    most_tilted = F.log(F.lit(float(most))) / F.col("least")
    # A source that is taken whole as often as allowed has its solution at the end of the range.
    whole = F.col("target") >= F.col("tokens") * most * (1 - GAP)
    state = sources.where("tokens > 0 and target > 0").join(least, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "tokens", "target", F.when(whole, most_tilted).otherwise(0.0).alias("dual"),
        F.least(F.lit(0.0), tight).alias("low"), F.when(tight > 0, most_tilted).otherwise(0.0).alias("high"),
    )
    state = saved(state, "mixing")
    for _ in range(STEPS):
        rate = rate_of(F.col("size"), F.col("dual"), most)
        words = F.col("docs") * F.col("size") * rate
        passed = sizes.where("size > 0").join(state, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "tokens", "target", "dual", "low", "high").agg(
            F.sum(words.cast("decimal(38,9)")).cast("double").alias("reached"),
            F.sum(F.when(rate < most, words * F.col("size")).otherwise(0.0).cast("decimal(38,9)")).cast("double").alias("slope"),
        )
        passed = saved(passed, "mixing")
        gap = F.abs(F.col("reached") / F.col("target") - 1)
        if (passed.agg(F.max(gap)).first()[0] or 0.0) < GAP:
            break
        short = F.col("reached") < F.col("target")
        low, high = F.when(short, F.col("dual")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("dual"))
        step = F.when(F.col("slope") > 0, F.col("dual") + F.log(F.col("target") / F.col("reached")) * F.col("reached") / F.col("slope"))
        inside = (step > low) & (step < high)
        state = passed.select("of", "tokens", "target", F.when(inside, step).otherwise((low + high) / 2).alias("dual"), low.alias("low"), high.alias("high"))
    return sources.join(state.select("of", "dual"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def rounded_largest(placed: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Sources (of, tokens, target, dual, largest, scale).

    ``largest`` are the copies of a source's largest documents, each making up
    for the error of those before it; ``scale`` spreads what is left of the
    error over the rates of the others.
    """
    top = placed.where(F.col("rank") <= LARGEST).groupBy(F.col("source").alias("of")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "size"))).alias("top")
    )
    start = F.struct(F.lit(0.0).alias("due"), F.lit(0.0).alias("expected"), F.array().cast("array<long>").alias("copies"))

    def take(state: Column, row: Column) -> Column:
        expected = rate_of(row["size"], F.col("dual"), most) * row["size"]
        due = state["due"] + expected
        n = F.when(row["size"] > 0, F.greatest(F.lit(0), F.least(F.lit(most), F.round(due / row["size"])))).otherwise(1).cast("long")
        return F.struct((due - n * row["size"]).alias("due"), (state["expected"] + expected).alias("expected"), F.concat(state["copies"], F.array(n)).alias("copies"))

    taken = sources.join(top, F.col("source").eqNullSafe(F.col("of"))).withColumn("done", F.aggregate("top", start, take))
    rest = F.col("target") - F.col("done.expected")
    scale = F.when(rest > 0, F.greatest(F.lit(0.0), 1 + F.col("done.due") / rest)).otherwise(1.0)
    return saved(taken.select("of", "tokens", "target", "dual", F.col("done.copies").alias("largest"), scale.alias("scale")), "mixing")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every row of ``docs``.

    ``size`` counts the words of a text, none for NULL; texts without words are
    taken about once. Sources weigh ``weights`` in turn, in order of code
    points, NULL last. A rate of 1.4 means that of ten documents of like size
    four are taken twice. The largest documents of a source are rounded in
    turn. The others are lined up by size, and the running sum of their rates
    is rounded from the starting point that comes nearest to the target. The
    result depends on the rows alone, so reruns agree.
    """
    sized = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.size(words_of(F.col("text"))).cast("long").alias("size"),
    ), "mixing")
    sizes = saved(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "mixing")
    tokens = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("tokens"))
    order = ranked(tokens, [], [F.col("source").isNull(), F.col("source")], "place")
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights)).cast("int"))
    sources = saved(targets(saved(order.select("source", "tokens", weight.alias("weight")), "mixing"), most), "mixing")
    sources = saved(tilts(sizes, sources, most).withColumn("dual", F.coalesce("dual", F.lit(0.0))), "mixing")
    placed = ranked(sized, ["source"], [F.col("size").desc(), F.xxhash64("doc_id"), F.col("doc_id")])

    # Documents of one size share a rate, so the running sum of rates follows from the sums over the larger sizes.
    larger = Window.partitionBy("source").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    scaled = F.least(F.lit(float(most)), rate_of(F.col("size"), F.col("dual"), most) * F.col("scale"))
    rates = sizes.join(rounded_largest(placed, sources, most), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rates = rates.withColumn("rate", F.round(scaled * PARTS).cast("long")).select(
        F.col("source").alias("of"), F.col("size").alias("like"), "tokens", "target", "largest", "rate",
        F.coalesce(F.sum(F.col("rate") * F.col("docs")).over(larger), F.lit(0)).alias("before"),
        F.coalesce(F.sum("docs").over(larger), F.lit(0)).alias("above"),
    )
    rows = placed.join(rates, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("like"))).drop("of", "like")

    def copies(offset: Column) -> Column:
        upto = F.col("before") + (F.col("rank") - F.col("above")) * F.col("rate") + offset
        passed = (F.col("rate") + F.pmod(upto - F.col("rate"), F.lit(PARTS)) - F.pmod(upto, F.lit(PARTS))) / PARTS
        return F.when(F.col("rank") > LARGEST, F.round(passed).cast("long")).otherwise(F.get("largest", (F.col("rank") - 1).cast("int")))

    tried = [PARTS * (2 * i + 1) // (2 * OFFSETS) for i in range(OFFSETS)]
    misses = rows.groupBy("source").agg(F.first("target").alias("target"), *[
        F.sum(copies(F.lit(o)) * F.col("size")).alias(f"o{i}") for i, o in enumerate(tried)
    ])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"o{i}") - F.col("target")), F.lit(o).alias("offset")) for i, o in enumerate(tried)
    ]))["offset"]
    return rows.join(misses.select(F.col("source").alias("of"), nearest.alias("offset")), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", F.col("tokens").alias("source_size"), "target", copies(F.col("offset")).alias("copies")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as the mix takes it.

    Rows that repeat an id are taken equally often.
    """
    plan = mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = packed(docs).join(plan, F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id")))
    return unpacked(rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of the ``documents`` table the mix takes."""
    return mix(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
