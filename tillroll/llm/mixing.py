"""Mixing sources to target weights by entropy balancing.

Each source gets a budget of words. Among all ways to weight a source's
documents so that their words add up to the budget, entropy balancing takes
the one closest (in relative entropy) to one copy of each: the rate of a
document is ``exp(lambda * size)``, at most two copies, with one multiplier
``lambda`` per source. The multipliers are the solution of a convex dual
problem, found by Newton steps that read only the histogram of sizes per
source. Rates are then rounded into whole copies, carrying the error from one
document to the next so that the words taken stay on budget.

Everything runs on built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, stored
from tillroll.operators.ranking import with_global_position

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the input, and the most copies of a document.
MIX_SHARE = 1.5
MAX_COPIES = 2
#: Documents among which rounding errors are carried; bounds the arrays it builds.
ROUNDING_GROUP = 500
#: Newton steps per Spark job, jobs at most, and the relative error at which a source is done.
STEPS_PER_JOB = 6
MAX_JOBS = 12
TOLERANCE = 1e-6


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   share: float = MIX_SHARE, most: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources take ``weights`` in turn, by code point of their name, null last.
    They divide ``share`` times all words by weight; a source stops at
    ``most`` times its size and the excess goes to the others by weight,
    until none is above.
    """
    placed = stored(with_global_position(
        sources, [F.col("source").isNull(), F.col("source")], "position"), "sources")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("position") - 1) % len(weights) + 1)
    table = placed.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    per_weight, capped = 0.0, None
    while True:
        full = F.col("most") <= F.col("weight") * per_weight
        left = table.agg(F.sum(F.when(full, F.col("most")).otherwise(0)),
                         F.sum(F.when(full, 0).otherwise(F.col("weight"))),
                         F.count_if(full)).first()
        if left[2] == capped or not left[1]:
            break
        capped = left[2]
        per_weight = (share * total - left[0]) / left[1]
    return table.withColumn("target", F.least(F.col("most").cast("double"),
                                              F.col("weight") * F.lit(float(per_weight))))


def _newton_step(sizes: DataFrame, state: DataFrame) -> DataFrame:
    """One safeguarded Newton step of every source's multiplier."""
    tilt = F.col("lam") * F.col("x")
    free = tilt < math.log(MAX_COPIES)
    rate = F.when(free, F.exp(tilt)).otherwise(F.lit(float(MAX_COPIES)))
    words = F.col("n") * F.col("size")
    exact = "decimal(38,6)"
    summed = (sizes.join(state, "position")
              .groupBy("position", "mean_size", "target", "lam", "low", "high")
              .agg(F.sum((words * rate).cast(exact)).cast("double").alias("taken"),
                   F.sum(F.when(free, words * rate * F.col("x")).otherwise(0.0).cast(exact))
                   .cast("double").alias("slope")))
    off = F.col("taken") - F.col("target")
    lam, low, high = F.col("lam"), F.col("low"), F.col("high")
    low = F.when(off < 0, lam).otherwise(low)
    high = F.when(off > 0, lam).otherwise(high)
    reach = 1 + F.abs(lam)
    step = F.when(F.col("slope") > 0, -off / F.col("slope")).otherwise(-F.signum(off) * reach)
    near = lam + F.greatest(-reach, F.least(reach, step))
    inside = (low.isNull() | (near > low)) & (high.isNull() | (near < high))
    done = F.abs(off) <= F.col("target") * TOLERANCE
    return summed.select(
        "position", "mean_size", "target",
        F.when(done, lam).when(inside, near).otherwise((low + high) / 2).alias("lam"),
        low.alias("low"), high.alias("high"), done.alias("done"))


def solve_multipliers(histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """The multiplier ``lam`` of every source (by ``position``) that meets its target.

    ``histogram`` has ``position``, ``size`` and the number ``n`` of documents.
    """
    sizes = histogram.join(sources.select("position", "mean_size"), "position").select(
        "position", "size", "n", (F.col("size") / F.col("mean_size")).alias("x"))
    sizes = stored(sizes, "size-histogram")
    none = F.lit(None).cast("double")
    state = sources.select("position", "mean_size", "target", F.lit(0.0).alias("lam"),
                           none.alias("low"), none.alias("high"), F.lit(False).alias("done"))
    for _ in range(MAX_JOBS):
        for _ in range(STEPS_PER_JOB):
            state = _newton_step(sizes, state)
        state = stored(state, "multipliers")
        if state.where("not done").isEmpty():
            return state.select("position", F.round("lam", 9).alias("lam"))
    raise RuntimeError(f"the mix is not within {TOLERANCE} of its targets after {MAX_JOBS * STEPS_PER_JOB} steps")


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words the mix takes from each document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (words; 0 for a
    null or blank text), ``source_size``, ``target`` (both of its source),
    ``taken`` (``copies`` times ``size``) and ``copies`` (0, 1 or 2). A null
    source is a source of its own. Reruns give the same rows.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("bigint").alias("size")), "document-sizes")
    histogram = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")),
                       "source-sizes")
    sources = source_targets(histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("source_docs")))
    sources = stored(sources.withColumn(
        "mean_size", F.greatest(F.lit(1.0), F.col("source_size") / F.col("source_docs"))),
        "source-targets")
    open_ = sources.where((F.col("target") > 0) & (F.col("target") < F.col("most")))
    placed = histogram.alias("h").join(
        open_.alias("s"), F.col("h.source").eqNullSafe(F.col("s.source"))).select(
        "position", "size", "n")
    solved = solve_multipliers(placed, open_)
    table = stored(sources.join(solved, "position", "left"), "tilted-sources")

    joined = sized.alias("d").join(table.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    limit = math.log(MAX_COPIES)
    rate = (F.when(F.col("target") >= F.col("most"), F.lit(float(MAX_COPIES)))
            .when(F.col("target") <= 0, F.lit(0.0))
            .otherwise(F.exp(F.least(F.lit(limit), F.col("lam") * F.col("size") / F.col("mean_size")))))
    groups = F.ceil(F.col("source_docs") / ROUNDING_GROUP)
    rated = joined.select(
        "position", F.pmod(F.xxhash64("doc_id", "size"), groups).alias("part"), "source_size",
        "target", F.struct((-F.col("size")).alias("order"), "doc_id", "size", rate.alias("rate"))
        .alias("d"))
    gathered = rated.groupBy("position", "part", "source_size", "target").agg(
        F.sort_array(F.collect_list("d")).alias("docs"))

    def place(acc, d):
        want = d["rate"] * d["size"] + acc["carry"]
        copies = F.when(d["size"] == 0, F.round(d["rate"])).otherwise(
            F.greatest(F.lit(0.0), F.least(F.lit(float(MAX_COPIES)), F.round(want / d["size"]))))
        return F.struct((want - copies * d["size"]).alias("carry"),
                        F.concat(acc["copies"], F.array(copies.cast("int"))).alias("copies"))

    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<int>").alias("copies"))
    copies = F.aggregate("docs", start, place, lambda acc: acc["copies"])
    return (gathered.select("source_size", "target",
                            F.explode(F.arrays_zip("docs", copies.alias("copies"))).alias("r"))
            .select("r.docs.doc_id", "r.docs.size", "source_size", "target",
                    (F.col("r.docs.size") * F.col("r.copies")).alias("taken"), "r.copies"))


def apply_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    Documents that it doesn't take are gone. Rows that share an id are taken equally often.
    """
    copies = stored(mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
                    .where("_copies > 0"), "copies")
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)
