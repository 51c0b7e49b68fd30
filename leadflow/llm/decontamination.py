"""Finding benchmark passages in training documents with spaced seeds.

A seed hashes some words of a window and ignores the others, by a fixed mask. A passage in which
a few words were replaced still shares seeds with its source, as some windows have the
replaced words where the mask does not look. A shared seed only proposes an alignment; it counts
when enough words in a row agree along it and the alignments close to it, which a passage has where words
were added or left out.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.small_joins import MOST_BROADCAST_ROWS, join_listed
from leadflow.sources.tables import new_run_dir, write_table

# Every choice of four from five words. Where at most one word in five is replaced, some five in a row
# have at most one replaced word, so one of the masks always finds a passage of five words or more.
MASKS = ("1111", "11101", "11011", "10111")
LEAST_SHARE = 0.5
# A passage has so many words of an item in a row, or the whole item if it is shorter.
LEAST_WORDS = 20
# Alignments fewer words apart than this can belong to one passage.
REACH = 8


def word_codes(text: Column) -> Column:
    """64-bit codes of a text's words: runs of letters and digits, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def seeds(codes: str, masks: tuple[str, ...]) -> Column:
    """The seeds of every window for each mask in turn, from an array column of word codes.

    Window ``i`` of mask ``m`` is element ``m * windows + i``. There are as many windows as the shortest mask
    has; where a longer one reaches beyond the end, its seed is of the words that are left.
    """
    least = min(map(len, masks))
    return F.concat(*[_mask_seeds(F.col(codes), mask, number, least) for number, mask in enumerate(masks)])


def _mask_seeds(codes: Column, mask: str, number: int, least: int) -> Column:
    read = [i for i, c in enumerate(mask) if c == "1"]
    starts = F.when(F.size(codes) >= least, F.sequence(F.lit(0), F.size(codes) - least))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(number), *[F.get(codes, i + k) for k in read]))


def _seeded(coded: DataFrame, masks: tuple[str, ...], prefix: str) -> DataFrame:
    """One row for each seed: the id, the word where its window starts, and its hash."""
    windows = (F.size("codes") - min(map(len, masks)) + 1).alias("windows")
    rows = coded.select("id", windows, F.posexplode(seeds("codes", masks)).alias("k", "seed"))
    return rows.select(F.col("id").alias(f"{prefix}_id"), (F.col("k") % F.col("windows")).alias(f"{prefix}_at"), "seed")


def _whole_items(coded: DataFrame, items: DataFrame, below: int) -> DataFrame:
    """Items of fewer than ``below`` words wherever all their words follow each other in a document."""
    short = items.where(F.size("codes").between(1, below - 1))
    lengths = sorted(r[0] for r in short.select(F.size("codes")).distinct().collect())
    found = None
    for n in lengths:
        whole = ("1" * n,)
        listed = _seeded(short.where(F.size("codes") == n), whole, "item")
        hits = join_listed(_seeded(coded, whole, "doc"), listed, "seed", "inner")
        rows = hits.groupBy("doc_id", "item_id").agg(F.min("doc_at").alias("at")).select(
            "doc_id", "item_id", F.lit(n).alias("matches"), F.lit(n).alias("item_words"), "at")
        found = rows if found is None else found.unionByName(rows)
    return found


def _agree(at: Column, i: Column) -> Column:
    """Does word ``i`` of the item stand in the document, if the item starts at its word ``at``?"""
    word = F.get("doc_codes", F.greatest(at + i, F.lit(0)))
    return (at + i >= 0) & F.coalesce(word == F.get("item_codes", i), F.lit(False))


def _has_passage(agree: Column, least_share: float, least_words: int) -> Column:
    """Do ``least_share`` of the words agree in any stretch of ``least_words`` or more, or of all if they are fewer?

    ``agree`` has 1 or 0 for each word. A stretch is good if the sum of (agree - share) does not fall from its
    start to its end, so one pass that keeps the lowest sum at any possible start finds out.
    """
    def passed(flags: Column) -> Column:
        least = F.least(F.lit(least_words), F.size(flags))

        def step(state: Column, i: Column) -> Column:
            end = state["end"] + F.get(flags, i) - least_share
            start = state["start"] + F.when(i >= least, F.get(flags, i - least) - least_share).otherwise(0.0)
            lowest = F.least(state["lowest"], start)
            good = state["good"] | ((i + 1 >= least) & (end - lowest >= -1e-9))
            return F.struct(end.alias("end"), start.alias("start"), lowest.alias("lowest"), good.alias("good"))

        zero = F.struct(*[F.lit(0.0).alias(c) for c in ("end", "start", "lowest")], F.lit(False).alias("good"))
        return F.aggregate(F.sequence(F.lit(0), F.size(flags) - 1), zero, step, lambda state: state["good"])

    return F.exists(F.array(agree), passed)  # names the array, so that it is computed once


def find_benchmark(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
                   least_share: float = LEAST_SHARE, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, item_id, matches, item_words, at) for every benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item is found where at least
    ``least_share`` of ``least_words`` or more of its words in a row stand in the document in their order,
    however long the rest of the item is; a shorter item counts as a whole. A few words may be added or left out
    between them. ``matches`` counts the item's words at the best place, ``at`` is the document's word
    where the item starts or would start. Items with fewer words than the shortest mask are found where all their
    words follow each other. NULL and empty texts find nothing. Repeated rows of an id count as one document; rows
    without an id are left out, as nothing could name them.
    """
    out = new_run_dir(docs.sparkSession, "decontamination")
    items = write_table(benchmark.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").alias("id"), word_codes(F.col("text")).alias("codes")), f"{out}/items")
    item_seeds = write_table(_seeded(items, masks, "item"), f"{out}/item_seeds")
    texts = docs.where(F.col("doc_id").isNotNull())
    coded = texts.select(F.col("doc_id").alias("id"), word_codes(F.col("text")).alias("codes"))
    hits = join_listed(_seeded(coded, masks, "doc"), item_seeds, "seed", "inner")
    at = (F.col("doc_at") - F.col("item_at")).alias("at")
    group = F.floor(F.col("at") / REACH)
    # Each alignment is in two groups, so any two that are close enough share one.
    places = write_table(
        hits.select("doc_id", "item_id", at).distinct()
        .withColumn("group", F.explode(F.array(group, group - 1)))
        .groupBy("doc_id", "item_id", "group").agg(F.array_sort(F.collect_set("at")).alias("places"))
        .select("doc_id", "item_id", "places").distinct(), f"{out}/places")

    named = places.select("doc_id").distinct()
    found = join_listed(texts.select("doc_id", "text"), write_table(named, f"{out}/named"), "doc_id", "left_semi")
    found = found.select("doc_id", word_codes(F.col("text")).alias("doc_codes"))
    wanted = items.select(F.col("id").alias("item_id"), F.col("codes").alias("item_codes"))
    words = F.sequence(F.lit(0), F.size("item_codes") - 1)
    agree = F.transform(words, lambda i: F.exists("places", lambda at: _agree(at, i)).cast("int"))
    best = F.array_max(F.transform("places", lambda at: F.struct(
        F.size(F.filter(words, lambda i: _agree(at, i))).alias("words"), at.alias("at"))))
    long = (found.join(places, "doc_id").join(wanted, "item_id")
            .where(_has_passage(agree, least_share, least_words))
            .select("doc_id", "item_id", F.size(F.filter(agree, lambda a: a == 1)).alias("matches"),
                    F.size("item_codes").alias("item_words"), best["at"].alias("at"))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("matches", "item_words", "at")).alias("best"))
            .select("doc_id", "item_id", "best.*"))
    whole = _whole_items(coded, items, min(map(len, masks)))
    return long if whole is None else long.unionByName(whole)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
                        least_share: float = LEAST_SHARE, most: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """The documents in which no benchmark item is found.

    Rows and items are told apart by keys of their own, so those without an id count like any others.
    """
    out, key = new_run_dir(docs.sparkSession, "decontamination"), F.monotonically_increasing_id()
    keyed = write_table(docs.withColumn("__row", key), f"{out}/keyed")
    items = write_table(benchmark.select(key.alias("item_id"), "text"), f"{out}/keyed_items")
    found = find_benchmark(keyed.select(F.col("__row").alias("doc_id"), "text"), items, masks, least_share)
    found = write_table(found.select(F.col("doc_id").alias("__row")).distinct(), f"{out}/found")
    kept = join_listed(keyed, found, "__row", "left_anti", most)
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
