"""Mixing sources to target weights by entropy balancing, in DataFrame
functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
MOST = 2  # copies of a document in the mix
UNIT = 1 << 20  # rates are held as whole numbers of 1 / UNIT copies
SALTS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """(source_, source_size, target) from one row (source_, source_size) a source.

    The sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` of all words.  No target passes ``MOST`` times its source;
    what is over goes to the others by weight.  That ends at one level of
    words per unit of weight, below which sources are full: the first, by
    capacity per weight, whose share of what remains is no more than it has.
    """
    ranked = sizes.select(
        "*",
        F.array(*map(F.lit, weights))[
            (F.row_number().over(Window.orderBy(F.col("source_").asc_nulls_last())) - 1) % len(weights)
        ].alias("weight"),
        F.sum("source_size").over(Window.partitionBy()).alias("all_words"),
    )
    capacity = MOST * F.col("source_size")
    filling = Window.orderBy(capacity / F.col("weight"), F.col("source_").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.col("all_words") - F.coalesce(F.sum(capacity).over(before), F.lit(0))
    weight_left = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = ranked.select("*", (left / weight_left).alias("level"))
    leveled = leveled.select("*", F.when(F.col("level") * F.col("weight") <= capacity, F.col("level")).alias("holds"))
    level = F.first("holds", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return leveled.select(
        "source_", "source_size", F.least(capacity.cast("double"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target")
    )


def tilted_rates(groups: DataFrame, targets: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """(source_, size, rate): the copies of a document of each size.

    Of all rates between 0 and ``MOST`` whose words meet their source's
    target, these stay closest to one copy each in entropy: a document's odds
    are tilted by ``exp(t * size)``, with one ``t`` for each source.  The
    convex dual is solved by Newton steps, each one aggregation over
    ``groups`` (source_, size, n); a step that leaves the interval known to
    hold ``t`` halves it instead.  Repeats until every source is within
    ``tolerance`` of its target.
    """
    mean = (F.col("source_size") / F.greatest(F.col("documents"), F.lit(1))).alias("mean")
    counted = groups.groupBy("source_").agg(F.sum("n").alias("documents"))
    state = (
        targets.join(counted, targets["source_"].eqNullSafe(counted["source_"]))
        .select(targets["source_"], "source_size", "target", mean, F.lit(0.0).alias("t"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"))
        .coalesce(1)  # a row for each source, here and after each step
        .checkpoint()
    )
    full = F.col("target") >= MOST * F.col("source_size") * (1 - tolerance)

    def rates(state: DataFrame) -> DataFrame:
        each = state.withColumnRenamed("source_", "s_")
        joined = groups.join(each, groups["source_"].eqNullSafe(each["s_"])).drop("s_")
        return joined.withColumn("x", F.col("size") / F.col("mean")).withColumn(
            "rate", F.when(full | (F.col("size") == 0), F.when(F.col("size") == 0, 1.0).otherwise(float(MOST))).otherwise(MOST / (1 + F.exp(-F.col("t") * F.col("x"))))
        )

    while True:
        slope = F.col("rate") * (1 - F.col("rate") / MOST) * F.col("x") * F.col("size")
        sums = rates(state).groupBy(F.col("source_").alias("s_")).agg(
            F.sum(F.col("n") * F.col("size") * F.col("rate")).alias("words"), F.sum(F.col("n") * slope).alias("slope")
        )
        over = F.col("words") - F.col("target")
        settled = full | (F.abs(over) <= tolerance * F.col("target")) | (F.col("high") - F.col("low") <= 1e-12)
        at = state.join(sums, state["source_"].eqNullSafe(sums["s_"])).select(
            "source_", "source_size", "target", "mean", "t", settled.alias("settled"), over.alias("over"), "slope",
            F.when(over < 0, F.col("t")).otherwise(F.col("low")).alias("low"),
            F.when(over > 0, F.col("t")).otherwise(F.col("high")).alias("high"),
        )
        newton = F.col("t") - F.col("over") / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        at = at.withColumn("t", F.when(F.col("settled"), F.col("t")).otherwise(step)).coalesce(1).checkpoint()
        if at.where(~F.col("settled")).isEmpty():
            return rates(state).select("source_", "size", "rate")
        state = at.drop("settled", "over", "slope")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target, copies.

    ``size`` is the text's number of words (null: 0).  ``copies`` (0 to 2)
    rounds the rates of :func:`tilted_rates` so that each source's words stay
    within about its largest document of the target: its documents stand in
    order of size and each takes the whole copies that the running sum of
    rates passes at it.  Wordless texts get one copy.  The order within a
    size is by hash of the doc_id, so reruns agree; equal doc_ids may swap
    places.  A column already named ``mix`` is replaced; an empty table gives
    an empty result.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long")
    salt = F.pmod(F.xxhash64(docs["doc_id"]), F.lit(SALTS))
    kept = [c for c in docs.columns if c != "mix"]
    rows = docs.select(*kept, size.alias("size_"), salt.alias("salt_"), docs["source"].alias("source_"))
    # One row for each size and salt of a source: a hot source or a large
    # group of equal documents is numbered in many small parts.
    parts = rows.groupBy("source_", F.col("size_").alias("size"), "salt_").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = parts.groupBy("source_").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(sizes, weights, share).checkpoint()
    rated = tilted_rates(parts.groupBy("source_", "size").agg(F.sum("n").alias("n")).checkpoint(), targets)
    unit = F.round(F.col("rate") * UNIT).cast("long")
    rated = rated.select(F.col("source_").alias("s_"), F.col("size").alias("z_"), unit.alias("unit"))
    running = Window.partitionBy("source_").orderBy("size", "salt_").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.join(rated, parts["source_"].eqNullSafe(rated["s_"]) & (parts["size"] == rated["z_"]))
        .select("source_", "size", "salt_", "unit", F.coalesce(F.sum(F.col("n") * F.col("unit")).over(running), F.lit(0)).alias("offset"))
        .join(targets.withColumnRenamed("source_", "t_"), F.col("source_").eqNullSafe(F.col("t_")))
        .select(F.col("source_").alias("s_"), F.col("size").alias("z_"), F.col("salt_").alias("a_"), "unit", "offset", "source_size", "target")
    )
    place = F.row_number().over(Window.partitionBy("source_", "size_", "salt_").orderBy(F.xxhash64("doc_id"), "doc_id"))
    numbered = rows.withColumn("place_", place)
    joined = numbered.join(
        offsets,
        numbered["source_"].eqNullSafe(offsets["s_"]) & (numbered["size_"] == offsets["z_"]) & (numbered["salt_"] == offsets["a_"]),
    )

    def passed(places: Column) -> Column:
        return F.floor((F.col("offset") + places * F.col("unit") + UNIT // 2) / UNIT)

    copies = F.when(F.col("size_") == 0, 1).otherwise(passed(F.col("place_")) - passed(F.col("place_") - 1))
    return joined.select(
        *kept, F.struct(F.col("size_").alias("size"), "source_size", "target", copies.cast("int").alias("copies")).alias("mix")
    )
