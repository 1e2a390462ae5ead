"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Within a source, documents have
expected numbers of copies that add up to the target.  The whole part of that
number is certain; for the rest, documents are ranked by the odds of a random
number divided by the odds of their inclusion, and the first ones that fill
the target are taken; one too long for what is left is passed over.  So the
sample has a fixed size in words, although the documents' chances differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncforge.llm.storage import if_small, stored

WEIGHTS = (5, 2, 1)
# Words to take, as a share of all words, and the most copies of a document.
TOTAL_SHARE, MOST_COPIES = 1.5, 2
# Expected copies grow with this power of a document's length, so that long documents are favoured.
LENGTH_POWER = 0.25
# Steps in which ranks are summed up before the rows at a cut are looked at one by one.
STEPS = 4096
CUTS = "array<struct<first: double, last: double, longest: double>>"


@dataclass(frozen=True)
class Mix:
    """What decides how often a document is taken: few rows a source."""

    copies: DataFrame  # mix_source, length_class, expected copies
    sources: DataFrame  # mix_source, source_size, target, cuts (ranks and sizes taken), extra (a document taken besides)


def n_words(text: Column | str) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _measured(docs: DataFrame) -> DataFrame:
    """Add what a mix looks at to ``doc_id``, ``source`` and ``text``."""
    return (docs.withColumn("size", n_words("text"))
            .withColumn("mix_source", F.col("source"))
            .withColumn("length_class", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
            .withColumn("seed", F.xxhash64(F.lit("mix"), "doc_id", "text")))


def _levelled(df: DataFrame, total: str, cap: str, keys: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's part of ``total``, by ``weight``, at most ``cap``, the excess shared anew.

    Rows below their cap get a common level times their weight.  A row is at
    its cap if reaching it leaves enough of the total for all others.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(cap) / F.col("weight"), "weight", cap)
    every = Window.partitionBy(*keys)
    upto = F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.coalesce(F.sum("weight").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    at_cap = F.coalesce(F.sum(F.when(F.col("full"), F.col(cap))).over(every), F.lit(0))
    still_open = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return (df.withColumn("full", upto + F.col(cap) / F.col("weight") * after <= F.col(total))
            .withColumn(name, F.when(F.col("full"), F.col(cap)).otherwise(
                (F.col(total) - at_cap) * F.col("weight") / still_open))
            .drop("full"))


def _joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join in which nulls match each other."""
    renamed = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys]
    return left.join(if_small(renamed), on, "left").drop(*[f"right_{k}" for k in keys])


def _rank() -> Column:
    """Random odds over inclusion odds, brought into 0 to 1; null if no part of a copy is left to chance."""
    chance = F.col("expected") - F.floor("expected")
    u = (F.shiftrightunsigned("seed", 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    odds = u / (1 - u) / (chance / (1 - chance))
    return F.when(chance > 1e-9, odds / (1 + odds))


def _within(rank: Column, size: Column) -> Column:
    """Whether a rank and a document's size lie in one of the source's ``cuts``."""
    return F.coalesce(F.exists("cuts", lambda c: (rank >= c["first"]) & (rank <= c["last"]) & (size <= c["longest"])), F.lit(False))


def _fitting(chances: DataFrame, gaps: DataFrame) -> DataFrame:
    """The next cut of each source, and the words it fills.

    From the rank ``first`` on, documents no longer than ``gap`` are taken
    until one no longer fits in what is left of it.
    """
    rows = (_joined(chances, gaps.select("mix_source", "first", "gap"), "mix_source")
            .where((F.col("rank") >= F.col("first")) & (F.col("size") <= F.col("gap")))
            .withColumn("step", F.floor(F.col("rank") * STEPS)))
    steps = rows.groupBy("mix_source", "step", "first", "gap").agg(F.sum("words").alias("words"), F.max("rank").alias("top"))
    before = Window.partitionBy("mix_source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (steps.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
             .withColumn("top_before", F.max("top").over(before)).where("before <= gap"))
    # The last step that a source's gap reaches, then the rows of that step one by one.
    last = stored(steps.groupBy("mix_source").agg(F.max(F.struct("step", "before", "top_before", "first", "gap")).alias("last"))
                  .select("mix_source", "last.*"), "last_steps")
    upto = Window.partitionBy("mix_source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    ends = _joined(rows.select("mix_source", "step", "rank", "words", "gap"),
                   last.select("mix_source", F.col("step").alias("last"), "before"), "mix_source")
    ends = (ends.where("step = last").withColumn("filled", F.col("before") + F.sum("words").over(upto))
            .where("filled <= gap").groupBy("mix_source").agg(F.max("rank").alias("rank"), F.max("filled").alias("filled")))
    return _joined(last, ends, "mix_source").select(
        "mix_source", F.coalesce("filled", "before").alias("filled"),
        F.struct("first", F.coalesce("rank", "top_before").alias("last"), F.col("gap").alias("longest")).alias("cut"))


def _left_over(chances: DataFrame, sources: DataFrame) -> DataFrame:
    """Of the documents not taken: the ``first`` rank that fits a source's gap, and the document that fills it best."""
    left = _joined(chances, sources.select("mix_source", "cuts", "gap"), "mix_source").where(~_within(F.col("rank"), F.col("size")))
    misfit = F.abs(F.col("words") - F.col("gap"))
    return (left.where(misfit < F.col("gap")).groupBy("mix_source")
            .agg(F.min(F.when(F.col("words") <= F.col("gap"), F.col("rank"))).alias("first"),
                 F.min(F.struct(misfit.alias("misfit"), "seed")).alias("best"))
            .select("mix_source", "first", "best.misfit", F.col("best.seed").alias("extra")))


def _cuts(ranked: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to each source the cuts in which documents fill its target, and one document that fills the last gap.

    A document too long for what is left of a target is passed over, and later
    ones are tried, until none fits or a single one fills the gap to the word.
    """
    certain = ranked.groupBy("mix_source").agg(F.sum(F.floor("expected") * F.col("size")).alias("certain"))
    # Rows that agree in id and text have one rank, and fit only together.
    chances = stored(ranked.where("rank is not null and size > 0").groupBy("mix_source", "seed", "rank", "size")
                     .agg(F.sum("size").alias("words")), "chances")
    sources = stored(_joined(sources, certain, "mix_source").select(
        "mix_source", "source_size", "target", (F.col("target") - F.coalesce("certain", F.lit(0))).alias("gap"),
        F.lit(0.0).alias("first"), F.expr(f"cast(array() as {CUTS})").alias("cuts")), "gaps")
    unfilled = sources
    while True:
        found = _joined(sources.drop("first", "misfit", "extra"), _fitting(chances, unfilled), "mix_source")
        taken = F.col("cut.last").isNotNull()
        sources = stored(found.withColumn("cuts", F.when(taken, F.array_append("cuts", F.col("cut"))).otherwise(F.col("cuts")))
                         .withColumn("gap", F.col("gap") - F.coalesce("filled", F.lit(0))).drop("cut", "filled"), "gaps")
        sources = stored(_joined(sources, _left_over(chances, sources), "mix_source"), "cuts")
        unfilled = sources.where("first is not null and misfit >= 1")
        if unfilled.isEmpty():
            return sources.select("mix_source", "source_size", "target", "cuts", "extra")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
             most_copies: int = MOST_COPIES) -> tuple[Mix, DataFrame]:
    """The plan of a mix, and the measures of each document.

    Sources in the order of their code points, null last, weigh ``weights``,
    repeated as needed.  They share ``total_share`` times all words; a source's
    target stops at ``most_copies`` times its size.
    """
    sizes = stored(_measured(docs.select("doc_id", "source", "text")).select("doc_id", "mix_source", "length_class", "size", "seed"), "document_sizes")
    classes = stored(sizes.groupBy("mix_source", "length_class").agg(F.sum("size").alias("words")), "length_classes")
    # The window over all sources has one row for each.
    place = F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = (classes.groupBy("mix_source").agg(F.sum("words").alias("source_size"))
               .withColumn("weight", weight).withColumn("cap", F.lit(float(most_copies)) * F.col("source_size"))
               .withColumn("total", total_share * F.sum("source_size").over(Window.partitionBy())))
    sources = stored(_levelled(sources, "total", "cap", [], "target").select("mix_source", "source_size", "target"), "targets")
    classes = (_joined(classes.where("words > 0"), sources, "mix_source")
               .withColumn("weight", F.col("words") * F.pow(F.lit(2.0), LENGTH_POWER * F.col("length_class")))
               .withColumn("cap", F.lit(float(most_copies)) * F.col("words")))
    copies = stored(_levelled(classes, "target", "cap", ["mix_source"], "part").select(
        "mix_source", "length_class", (F.col("part") / F.col("words")).alias("expected")), "expected_copies")
    ranked = _joined(sizes, copies, "mix_source", "length_class").withColumn("rank", _rank())
    return Mix(copies, stored(_cuts(ranked, sources), "mix")), sizes


def with_copies(measured: DataFrame, mix: Mix) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, to rows with its measures."""
    df = _joined(_joined(measured, mix.copies, "mix_source", "length_class"), mix.sources, "mix_source")
    chosen = _within(_rank(), F.col("size")) | F.coalesce(F.col("seed") == F.col("extra"), F.lit(False))
    return df.withColumn("copies", (F.coalesce(F.floor("expected"), F.lit(0)) + chosen.cast("int")).cast("int"))


def mix_plan_table(docs: DataFrame) -> DataFrame:
    """What a mix takes of each document: ``copies`` and ``taken`` words, beside its source's target.

    Documents without words are never needed: they add nothing to a target.
    Rows that agree in id and text share one fate.
    """
    mix, sizes = plan_mix(docs)
    return with_copies(sizes, mix).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        F.col("mix_source").alias("source"), "copies")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    The decision is made where the text lies, so no text is moved.
    """
    mix, _ = plan_mix(docs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    measured = _measured(docs.select("doc_id", "source", "text", row))
    return with_copies(measured, mix).select(
        F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
