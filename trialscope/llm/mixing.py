"""Mix documents of several sources to target weights, in fixed-length blocks of words.

The documents of a source, laid end to end in the order of a hash of what they hold, are cut into
blocks; a small source has shorter ones, so that whole blocks meet its target. Every slot of the mix draws its
source, which makes the counts per output shard multinomial; a last shard settles what the draws
left above or below each source's quota. A source's slots run through a pseudorandom permutation
of its block numbers, again and again, so no block comes up once more before all others have.
Blocks then join slots by number. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.llm.text import numbered, read_table, stored, word_count

#: Most words of a block, and blocks that a source has at least while it has that many words.
BLOCK_WORDS, LEAST_BLOCKS = 256, 64
#: Shares of the mix by the rank of a source, repeating.
WEIGHTS = (5, 2, 1)
#: Most times that any text is used.
MAX_EPOCHS = 3
SHARDS = 64
SEED = 17
MOST_TASKS = 10_000
#: Rounds of the permutation; each one swaps about half of all pairs.
ROUNDS = 12
_UNIT = float(1 << 53)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per source: ``source, source_id, docs, source_size, target, block_words``.

    Sources by code point, null last, take the weights in turn and share the total of all sizes. A
    target stops at ``max_epochs`` times its source's size and the others share what is left: with
    sources in order of size per weight, the common level is the highest of those found by
    taking 0, 1, 2, ... sources as full.
    """
    per = sized.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    per = per.withColumn("source_id", rank).withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_id")
    before = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    per = per.withColumn("level", (F.sum("source_size").over(everything) - before) / open_weight)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    length = F.least(F.lit(block_words), F.greatest(F.lit(1), F.floor(F.col("source_size") / LEAST_BLOCKS))).cast("long")
    return per.withColumn("target", target).select("source", "source_id", "docs", "source_size", "target", length.alias("block_words"))


def permuted(position: Column, size: Column, key: Column, rounds: int = ROUNDS) -> Column:
    """``position`` moved by a pseudorandom permutation of 0..size-1 that ``key`` selects.

    In each round a number and its mirror image around a hashed pivot trade places, or don't, by
    a hash of the pair: a permutation for any size, without a table.
    """
    def swap(step: Column, i: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, i), size) - step, size)
        return F.when(F.xxhash64(key, i, F.greatest(step, mirror)) % 2 == 0, mirror).otherwise(step)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), position, swap)


def draw_slots(targets: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``shard, source_id, slot, epoch, block``: which block of which source fills each slot."""
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / F.col("block_words")).cast("long")
    quota = F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")
    quotas = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("quota", quota)
    quotas = stored(quotas.select("source_id", "blocks", "quota"), "mixing-quotas")
    total = quotas.agg(F.sum("quota")).first()[0] or 0

    upto = F.sum("quota").over(Window.orderBy("source_id")) / F.greatest(F.lit(total), F.lit(1))
    table = quotas.select("source_id", upto.alias("upto")).agg(F.sort_array(F.collect_list(F.struct("upto", "source_id"))).alias("cdf"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / _UNIT
    picked = F.size(F.filter("cdf", lambda c: c["upto"] <= F.col("u")))
    drawn = spark.range(total).select((F.col("id") % shards).alias("shard"), chance.alias("u")).crossJoin(F.broadcast(table))
    drawn = drawn.select("shard", F.get("cdf", picked)["source_id"].alias("source_id")).groupBy("shard", "source_id").agg(F.count(F.lit(1)).alias("n"))
    settled = quotas.select(F.lit(shards).cast("long").alias("shard"), "source_id", F.col("quota").alias("n"))
    start = F.coalesce(F.sum("n").over(Window.partitionBy("source_id").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = drawn.unionByName(settled).withColumn("start", start).join(F.broadcast(quotas), "source_id")
    counts = counts.withColumn("stop", F.least(F.col("start") + F.col("n"), "quota")).where("stop > start")

    run = 4096
    tasks = min(MOST_TASKS, 1 + total // (16 * run))
    runs = counts.withColumn("lo", F.explode(F.sequence("start", F.col("stop") - 1, F.lit(run).cast("long")))).repartition(tasks, "source_id", "lo")
    slots = runs.withColumn("slot", F.explode(F.sequence("lo", F.least(F.col("lo") + run, "stop") - 1)))
    key = F.xxhash64(F.lit(seed), "source_id")
    return slots.select(
        "shard", "source_id", "slot", (F.col("slot") / F.col("blocks")).cast("long").alias("epoch"),
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), key).alias("block"),
    )


def _pieces(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The blocks that each document has words in: ``block``, first word ``begin`` and ``words``.

    The offset of a document in its source comes from two running sums, over groups of documents and
    within each group; with about as many groups as documents in a group, neither is long. Both follow
    ``_key``, a hash of the document: only equal documents can trade places, however rows are dealt out.
    """
    group = F.shiftrightunsigned(F.xxhash64("_key"), 1) % F.ceil(F.sqrt("docs")).cast("long")
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source").withColumn("part", group)
    sums = rows.groupBy("source_id", "part").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_id", "part").orderBy("_key", "_row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0))).join(sums, ["source_id", "part"])
    block_words = F.col("block_words")
    first, last = F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)
    rows = rows.withColumn("at", F.col("base") + F.col("at")).withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    begin = F.greatest(F.col("block") * block_words - F.col("at"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("at"), F.col("size"))
    rows = rows.withColumn("begin", F.coalesce(begin, F.lit(0))).withColumn("words", F.coalesce(end - begin, F.lit(0)))
    return rows.withColumn("block", F.coalesce("block", -1 - F.col("_row")))


def _document_key(docs: DataFrame) -> Column:
    """A hash of all that a document holds."""
    return F.xxhash64(*[F.col(f"`{f.name}`") for f in docs.schema if isinstance(f.dataType, T.AtomicType)])


def _taken(rows: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """Pieces of all documents (``_row, _key, source, size``) with ``times``, how often the mix takes each."""
    targets = stored(source_targets(rows, block_words=block_words), "mixing-targets")
    times = draw_slots(targets, shards, seed).groupBy("source_id", "block").agg(F.count(F.lit(1)).alias("times"))
    pieces = _pieces(rows, targets).join(times, ["source_id", "block"], "left")
    return pieces.withColumn("times", F.coalesce("times", F.lit(0)))


def mix_counts(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
               block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target`` of its source, words ``taken``.

    Null and empty texts have size 0 and are never taken; a null source is a source of its own.
    Equal documents and seed give equal results, however the rows are ordered or dealt out.
    """
    ordered = docs.select(F.col(id_col).alias("_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _document_key(docs).alias("_key"))
    rows = numbered(ordered, "mixing")
    per = _taken(rows, block_words, shards, seed).groupBy("_row", "_id", "size", "source_size", "target")
    return per.agg(F.sum(F.col("words") * F.col("times")).alias("taken")).select(F.col("_id").alias(id_col), "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", chars: str = "n_chars",
                  block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row for each time that a text is used.

    A document that the mix takes in part keeps the words of its taken blocks, with their spacing.
    """
    rows = numbered(docs.select(F.struct("*").alias("doc"), _document_key(docs).alias("_key")), "mixing-documents")
    whole_text = F.col(f"doc.{text}")
    sized = rows.select("_row", F.col(f"doc.{source}").alias("source"), word_count(whole_text).alias("size"), "_key")
    piece = F.struct("begin", "words", "times")
    per = _taken(sized, block_words, shards, seed).groupBy("_row").agg(F.sort_array(F.collect_list(piece)).alias("_pieces"), F.max("times").alias("_most"))
    used = rows.join(per.where("_most > 0"), "_row").withColumn("_epoch", F.explode(F.sequence(F.lit(1).cast("long"), "_most")))
    words = F.regexp_extract_all(whole_text, F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), F.lit(1))
    chosen = F.filter("_pieces", lambda p: p["times"] >= F.col("_epoch"))
    cut = F.array_join(F.flatten(F.transform(chosen, lambda p: F.slice(F.col("_words"), (p["begin"] + 1).cast("int"), p["words"].cast("int")))), "")
    whole = F.size(chosen) == F.size("_pieces")
    used = used.withColumn("_words", F.when(~whole, words)).withColumn("_text", F.when(whole, whole_text).otherwise(cut))
    doc = F.col("doc").withField(text, F.col("_text"))
    if chars in docs.columns:
        doc = doc.withField(chars, F.length("_text").cast(docs.schema[chars].dataType))
    return used.select(doc.alias("doc")).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents to the default source weights takes of each."""
    return mix_counts(read_table(spark, folder, "documents"))
