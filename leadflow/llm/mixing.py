"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all document rates that meet the
targets, the ones closest to the prior rates (in relative entropy, weighted by words)
are exponential tilts of the priors, with one multiplier for each source. Newton
steps on the dual find the multipliers; each step is one grouped aggregate. Rates are then
rounded to whole copies so that the words taken still come near the target.

Everything here is DataFrame functions. The result is a plan with one row for each
source; what happens to a document follows from that row, its id and its size, so
applying a plan never shuffles texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.ordering import global_row_number
from leadflow.llm.small_joins import join_listed
from leadflow.sources.tables import checkpointed, new_run_dir, write_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BINS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(no, source, source_size, target) from (source, source_size).

    Sources in order of their names, NULL last, take the weights in turn and share all
    words by them. No target exceeds ``most`` times its source; the excess is shared
    again by weight among the others until no target is above.
    """
    numbered = global_row_number(sizes, [F.col("source").asc_nulls_last()], "no")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = numbered.withColumn("weight", F.get(cycle, (F.col("no") - 1) % len(weights))).transform(checkpointed)
    room = most * F.col("source_size")
    total, level, full = weighed.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        above = F.col("weight") * level > room
        now = weighed.agg(F.count_if(above), F.sum(F.when(above, room).otherwise(0)),
                          F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (total - now[1]) / now[2]
    return weighed.select("no", "source", "source_size",
                          F.least(F.col("weight") * level, room).cast("double").alias("target"))


def _rate(prior: Column, tilt: Column, most: int) -> Column:
    rate = F.least(F.lit(float(most)), prior * F.exp(tilt))
    # Rates that are whole but for the last digits would otherwise round down.
    return F.when(F.abs(rate - F.round(rate)) < 1e-9, F.round(rate)).otherwise(rate)


def balance(docs: DataFrame, targets: DataFrame, most: int = MOST_COPIES, precision: float = 1e-9) -> DataFrame:
    """``targets`` with the ``tilt`` of each source, for documents (no, size, prior).

    Newton's method on the convex dual, all sources at once. A step that leaves the
    interval known to hold the solution is replaced by its middle, so it always ends;
    where all priors of a source are equal the first guess is already exact.
    """
    cells = docs.groupBy("no", "prior").agg(F.sum("size").alias("words")).transform(checkpointed)
    guess = F.log(F.col("target") / F.col("source_size"))
    state = targets.select("*", F.coalesce(guess, F.lit(-60.0)).alias("tilt"), F.lit(-60.0).alias("low"),
                           F.lit(60.0).alias("high"), F.lit(False).alias("done")).transform(checkpointed)
    while True:
        rate = _rate(F.col("prior"), F.col("tilt"), most)
        sums = cells.join(state.where(~F.col("done")).select("no", "tilt"), "no").groupBy("no").agg(
            F.sum(F.col("words") * rate).alias("taken"),
            F.sum(F.when(rate < most, F.col("words") * rate).otherwise(0.0)).alias("slope"))
        short = F.col("target") - F.col("taken")
        low = F.when(short > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(short < 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") + short / F.when(F.col("slope") > 0, F.col("slope"))
        step = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        done = F.col("done") | F.coalesce(F.abs(short) <= precision * F.col("target"), F.lit(True)) \
            | (high - low < precision)
        state = state.join(sums, "no", "left").select(
            *targets.columns, F.when(done, F.col("tilt")).otherwise(step).alias("tilt"),
            low.alias("low"), high.alias("high"), done.alias("done")).transform(checkpointed)
        if not state.where(~F.col("done")).limit(1).count():
            return state.drop("low", "high", "done")


def _turn(part: Column) -> Column:
    """A document's place in the draw for one more copy; likelier documents come earlier.

    Only rows with the same id and text share a place.
    """
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", "digest"), 11) + 1) / F.lit(float(1 << 53))
    return F.when(part > 0, even / part)


def _passed_over(fits: DataFrame, stuck: DataFrame) -> DataFrame:
    """(no, skip): the last place before the next rows that fit together, or the last of all if none do."""
    places = (join_listed(fits, stuck, "no", "inner").groupBy("no", "left", "turn")
              .agg(F.sum("size").alias("words")).transform(checkpointed))
    next_ = places.groupBy("no").agg(F.min(F.when(F.col("words") <= F.col("left"), F.col("turn"))).alias("next"))
    return (places.join(next_, "no").where(F.col("next").isNull() | (F.col("turn") < F.col("next")))
            .groupBy("no").agg(F.max("turn").alias("skip")))


def _draw(docs: DataFrame, sources: DataFrame, tolerance: float) -> DataFrame:
    """``sources`` with ``draws``: which documents get one more copy, as (after, upto, largest).

    Documents are taken in their drawn order until the next one exceeds the words that
    are left; then the draw goes on with documents small enough, until little is left.
    Sums over bins of the order come first, so only the bin in which the words run out
    has to be sorted.
    """
    state = sources.withColumns({"draws": F.array().cast("array<struct<after:double,upto:double,largest:double>>"),
                                 "after": F.lit(0.0)}).transform(checkpointed)
    place = F.floor(BINS * F.col("turn") / (1 + F.col("turn"))).alias("bin")
    while True:
        open_ = state.where(F.col("left") > tolerance * F.col("target")).select("no", "left", "after")
        fits = join_listed(docs, open_, "no", "inner").where(
            (F.col("turn") > F.col("after")) & (F.col("size") <= F.col("left")) & (F.col("size") > 0))
        bins = fits.groupBy("no", "left", place).agg(F.sum("size").alias("words"), F.max("turn").alias("last"))
        upto = F.sum("words").over(Window.partitionBy("no").orderBy("bin"))
        bins = bins.withColumn("upto", upto).transform(checkpointed)
        if not bins.limit(1).count():
            return _nearest(docs, state.drop("after"), tolerance)
        full = bins.groupBy("no").agg(
            F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))).alias("words"),
            F.max(F.when(F.col("upto") <= F.col("left"), F.col("last"))).alias("last"),
            F.min(F.when(F.col("upto") > F.col("left"), F.col("bin"))).alias("bin")).transform(checkpointed)
        last_bin = full.select("no", "bin", F.col("words").alias("base"))
        within = (join_listed(fits.withColumn("bin", place), last_bin, ["no", "bin"], "inner")
                  .withColumn("upto", F.coalesce("base", F.lit(0))
                              + F.sum("size").over(Window.partitionBy("no", "bin").orderBy("turn")))
                  .where(F.col("upto") <= F.col("left"))
                  .groupBy("no").agg(F.max("upto").alias("more_words"), F.max("turn").alias("more_last")))
        taken = full.join(within, "no", "left").select(
            "no", F.coalesce("more_words", "words", F.lit(0)).alias("words"),
            F.coalesce("more_last", "last").alias("last")).transform(checkpointed)
        # Rows that share a place are taken together. Where the first ones exceed the words left, though each
        # row fits, the pass takes nothing and the next one starts behind them.
        stuck = taken.where(F.col("last").isNull()).select("no")
        if stuck.limit(1).count():
            taken = taken.join(_passed_over(fits, stuck), "no", "left")
        else:
            taken = taken.withColumn("skip", F.lit(None).cast("double"))
        state = state.join(taken, "no", "left").select(
            *sources.drop("left").columns, (F.col("left") - F.coalesce("words", F.lit(0))).alias("left"),
            F.when(F.col("last").isNull(), F.col("draws")).otherwise(F.array_append("draws", F.struct(
                F.col("after"), F.col("last").alias("upto"), F.col("left").alias("largest")))).alias("draws"),
            F.coalesce("last", "skip", "after").alias("after")).transform(checkpointed)


def _drawn(turn: Column, size: Column) -> Column:
    return F.exists("draws", lambda d: (turn > d["after"]) & (turn <= d["upto"]) & (size <= d["largest"]))


def _nearest(docs: DataFrame, state: DataFrame, tolerance: float) -> DataFrame:
    """Where all documents that were not drawn exceed the words left, adds the one that comes closest to them.

    Rows that share a place count together.
    """
    open_ = state.where(F.col("left") > tolerance * F.col("target")).select("no", "left", "draws")
    best = (join_listed(docs, open_, "no", "inner")
            .where((F.col("size") < 2 * F.col("left")) & (F.col("size") > 0) & ~_drawn(F.col("turn"), F.col("size")))
            .groupBy("no", "left", "turn").agg(F.sum("size").alias("words"), F.max("size").alias("size"))
            .where(F.col("words") < 2 * F.col("left"))
            .groupBy("no").agg(F.min(F.struct("words", "turn", "size")).alias("best")))
    single = F.struct((F.col("best.turn") * (1 - 1e-15)).alias("after"), F.col("best.turn").alias("upto"),
                      F.col("best.size").cast("double").alias("largest"))
    return state.join(best, "no", "left").withColumn(
        "draws", F.when(F.col("best").isNull(), F.col("draws")).otherwise(F.array_append("draws", single))).drop("best")


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES,
                tolerance: float = 1e-3) -> DataFrame:
    """One row for each source: (source, source_size, target, tilt, draws), for documents
    (doc_id, source, size, prior, digest).

    ``prior`` is a document's rate before balancing; equal priors give every document of a source the
    same rate. Reruns give the same plan. Rows with equal ids and digests (hashes of the text) are
    drawn together. Sources without any words have target 0.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    out = new_run_dir(docs.sparkSession, "mixing")
    named = targets.select("no", F.col("source").alias("named"))
    same = F.col("source").eqNullSafe(F.col("named"))
    docs = join_listed(docs, named, same, "inner").select("no", "doc_id", "size", "prior", "digest")
    tilted = balance(docs, targets, most)
    rate = _rate(F.col("prior"), F.col("tilt"), most)
    rated = write_table(join_listed(docs, tilted.select("no", "tilt"), "no", "inner").select(
        "no", "size", F.floor(rate).alias("whole"), _turn(rate - F.floor(rate)).alias("turn")),
        f"{out}/rated")
    given = rated.groupBy("no").agg(F.sum(F.col("size") * F.col("whole")).alias("given"))
    rest = tilted.join(given, "no").withColumn("left", F.col("target") - F.col("given")).drop("given")
    plan = _draw(rated.where(F.col("turn").isNotNull()), rest, tolerance)
    return write_table(plan.drop("no", "left"), f"{out}/plan")


def with_copies(docs: DataFrame, plan: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` (doc_id, source, size, prior, digest and any other columns) with source_size, target and ``copies``."""
    plan = plan.withColumnRenamed("source", "__source")
    rate = _rate(F.col("prior"), F.col("tilt"), most)
    turn = _turn(rate - F.floor(rate))
    return (join_listed(docs, plan, F.col("source").eqNullSafe(F.col("__source")), "inner")
            .withColumn("copies", (F.floor(rate) + F.coalesce(_drawn(turn, F.col("size")), F.lit(False)).cast("int")).cast("int"))
            .drop("__source", "tilt", "draws"))


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, prior, digest) of documents with a text; all priors are 1."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(1.0).alias("prior"),
                       F.xxhash64("text").alias("digest"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The documents of the mix: each row as many times as the plan says, with its own columns only."""
    out = new_run_dir(docs.sparkSession, "mixing")
    plan = mixing_plan(write_table(sized(docs), f"{out}/sizes"), weights, most)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(1.0).alias("prior"),
                       F.xxhash64("text").alias("digest"))
    return (with_copies(rows, plan, most).where(F.col("copies") > 0)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
