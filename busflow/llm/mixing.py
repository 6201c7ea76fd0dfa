"""Mixing of sources to target weights, dealt exactly over output shards.

Each source's documents are permuted and laid end to end as one stream of words.  A
source's target says how many of these words it gives; a target above the source's size
goes on into a second reading of the stream.  The words are cut into blocks, and a
splitting tree deals the blocks to the shards: a node holds a number of blocks of every
source, and its left child draws half of them without replacement, which is a
multivariate hypergeometric draw.  So shards are equally large and every block is used
exactly as often as planned.  Within a shard, pieces are ordered by a random position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busflow.llm.keys import once

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE_PERCENT = 150
MAX_REPEATS = 2
BLOCK_WORDS = 64
TREE_LEVELS = 3
BUCKETS = 1024


def count_words(text: Column) -> Column:
    """Words of a text; none in a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame) -> DataFrame:
    """``source_size`` and ``target`` of every source in rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh 5, 2, 1 and so on.  They share 150 % of
    all words by weight, but none gets more than twice its own; what a full source leaves
    over goes to the others by weight.  So a source gets the smaller of twice its size and
    its weight times a common level.  Sources fill up in the order of size / weight, and the
    first one that its share doesn't fill sets the level.  There is one row for each source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), turn % len(WEIGHTS)))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    all_sources = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = (MAX_REPEATS * F.col("source_size")).cast("double")
    budget = F.sum("source_size").over(all_sources) * (SHARE_PERCENT / 100)
    filled = F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (budget - filled) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))
    common = F.first(fits, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return levels.withColumn("common", common).select(
        "source", "source_size", F.coalesce(F.least(cap, F.col("common") * F.col("weight")), cap).alias("target"))


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 8, exact to about ten digits."""
    m = n + 8
    product = n + 1
    for k in range(2, 9):
        product = product * (n + k)
    return m * F.log(m) - m + F.log(m * (2 * math.pi)) / 2 + 1 / (12 * m) - 1 / (360 * m * m * m) - F.log(product)


def hypergeometric(good: Column, rest: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``good`` items are among ``drawn`` ones taken from ``good + rest``.

    All arguments are doubles.  ``chance`` (0 to 1) picks the outcome: probabilities are
    used up from the most likely number outwards, twelve standard deviations to each side.
    """
    choose = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)

    def outwards(mode: Column) -> Column:
        peak = F.exp(choose(good, mode) + choose(rest, drawn - mode) - choose(good + rest, drawn))
        start = F.struct((chance - peak).alias("left"), peak.alias("up"), peak.alias("down"), mode.alias("found"))

        def step(s: Column, i: Column) -> Column:
            k, j = mode + i, mode - i
            up = F.when(k > F.least(good, drawn), 0.0).otherwise(
                s["up"] * (good - k + 1) * (drawn - k + 1) / (k * (rest - drawn + k)))
            down = F.when(j < F.greatest(F.lit(0.0), drawn - rest), 0.0).otherwise(
                s["down"] * (j + 1) * (rest - drawn + j + 1) / ((good - j) * (drawn - j)))
            found = F.when(s["left"] <= 0, s["found"]).when(s["left"] <= up, k).when(s["left"] <= up + down, j).otherwise(mode)
            return F.struct((s["left"] - up - down).alias("left"), up.alias("up"), down.alias("down"), found.alias("found"))

        reach = F.least(drawn, F.ceil(6 * F.sqrt(drawn)) + 12).cast("int")
        return F.aggregate(F.sequence(F.lit(1), F.greatest(reach, F.lit(1))), start, step)["found"]

    return once(F.floor((drawn + 1) * (good + 1) / (good + rest + 2)).cast("double"), outwards)


def deal_blocks(targets: DataFrame, levels: int = TREE_LEVELS, seed: int = 0) -> DataFrame:
    """Word ranges (``start``, ``end``) of every source's planned words for each of ``2 ** levels`` shards.

    Returns one row a source with the array ``ranges``.  Equal totals and seeds give
    equal shards.
    """
    words = F.round("target").cast("bigint")
    planned = targets.select("source", "source_size", "target", words.alias("words"), F.ceil(words / BLOCK_WORDS).cast("double").alias("blocks"))
    node = planned.groupBy().agg(F.sort_array(F.collect_list(F.struct(
        F.coalesce(F.col("source"), F.lit("")).alias("name"), F.col("source").isNull().alias("no_name"), "blocks"))).alias("held"))
    node = node.select(F.lit(0).alias("shard"), "held")
    for level in range(levels):
        total = F.aggregate("held", F.lit(0.0), lambda a, h: a + h["blocks"])
        start = F.struct(F.floor(total / 2).cast("double").alias("drawn"), total.alias("open"), F.array().cast("array<double>").alias("left"))

        # A node's number and level make its draws its own.
        node = node.withColumn("turn", F.xxhash64(F.lit(seed), F.lit(level), "shard"))

        def draw(s: Column, h: Column) -> Column:
            chance = (F.pmod(F.xxhash64("turn", h["name"], h["no_name"]), F.lit(1 << 52)) + 0.5) / float(1 << 52)
            got = hypergeometric(h["blocks"], s["open"] - h["blocks"], s["drawn"], chance)
            return once(got, lambda n: F.struct(
                (s["drawn"] - n).alias("drawn"), (s["open"] - h["blocks"]).alias("open"), F.concat(s["left"], F.array(n)).alias("left")))

        def halves(left: Column) -> Column:
            part = lambda blocks: F.transform("held", lambda h, i: F.struct(h["name"].alias("name"), h["no_name"].alias("no_name"), blocks(h, F.get(left, i)).alias("blocks")))
            return F.array(F.struct((F.col("shard") * 2).alias("shard"), part(lambda h, n: n).alias("held")),
                           F.struct((F.col("shard") * 2 + 1).alias("shard"), part(lambda h, n: h["blocks"] - n).alias("held")))

        node = node.select(F.inline(once(F.aggregate("held", start, draw)["left"], halves)))
    held = node.select("shard", F.inline("held"))
    before = Window.partitionBy("name", "no_name").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = held.withColumn("end", F.sum("blocks").over(before).cast("bigint") * BLOCK_WORDS)
    ranges = ends.select(F.when(~F.col("no_name"), F.col("name")).alias("source"), F.struct(
        "shard", (F.col("end") - F.col("blocks").cast("bigint") * BLOCK_WORDS).alias("start"), "end").alias("range"))
    by_source = ranges.groupBy("source").agg(F.sort_array(F.collect_list("range")).alias("ranges")).withColumnRenamed("source", "of")
    return planned.join(by_source, F.col("source").eqNullSafe(F.col("of"))).drop("of", "blocks")


def mix_sources(documents: DataFrame, carry: list[str], source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """Plan what the mix takes of every document.

    Returns for each row ``row`` (a struct of the columns named in ``carry``), its ``size``
    in words, ``source_size``, ``target`` and ``pieces``: an array of ``shard``, ``start``
    and ``words``, the runs of words that go to each shard.  A document without words has
    no pieces.  Equal tables give equal plans whatever their partitions.
    """
    rows = documents.select(
        F.struct(*[documents[c] for c in carry]).alias("row"), documents[source].alias("source"),
        count_words(documents[text]).alias("size"), F.xxhash64(F.lit(seed), *[documents[c] for c in documents.columns if c in ("doc_id", text)]).alias("turn"))
    rows = rows.withColumn("bucket", F.pmod("turn", F.lit(BUCKETS)))
    # A source's order runs through its buckets, so no task needs a whole source.
    sizes = rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("source").alias("of"), F.col("bucket").alias("in"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    plan = deal_blocks(source_targets(sizes), seed=seed)
    guide = offsets.join(plan, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    inside = Window.partitionBy("source", "bucket").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("at", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        guide, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
    first = F.col("offset") + F.col("at")

    def pieces_of(reading: int) -> Column:
        begin = first + reading * F.col("source_size")
        start = lambda r: F.greatest(begin, r["start"])
        end = lambda r: F.least(begin + F.col("size"), r["end"], F.col("words"))
        return F.transform(F.filter("ranges", lambda r: end(r) > start(r)), lambda r: F.struct(
            r["shard"].alias("shard"), (start(r) - begin).alias("start"), (end(r) - start(r)).alias("words")))

    return placed.select("row", "size", "source_size", "target", F.concat(*map(pieces_of, range(MAX_REPEATS))).alias("pieces"))


def words_between(text: Column, start: Column, words: Column) -> Column:
    """The run of ``words`` words from word ``start`` on, with the white space that follows each."""
    # Cut where a word begins, so that the parts add up to the text again.
    parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(parts, (start + lead + 1).cast("int"), words.cast("int")), "")


def mixed_texts(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: the columns of ``documents``, a row for each piece that the mix takes.

    Pieces of a shard lie together, in random order.
    """
    taken = mix_sources(documents, documents.columns, seed=seed).select("row", "size", F.explode("pieces").alias("piece"))
    position = F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "piece.start", "piece.shard")
    text = F.when(F.col("piece.words") == F.col("size"), F.col("row.text")).otherwise(
        words_between(F.col("row.text"), F.col("piece.start"), F.col("piece.words")))
    pieces = taken.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns],
                          F.col("piece.shard").alias("_shard"), position.alias("_position"))
    # The high part of the position splits a shard over tasks and keeps its order random.
    part = F.shiftright("_position", 58)
    return pieces.repartition("_shard", part).sortWithinPartitions("_shard", "_position").drop("_shard", "_position")
