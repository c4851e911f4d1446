"""Mix sources to target weights: equal-token blocks apportioned to sources by highest quotients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.llm.staging import stage
from riskflow.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source its words and how many the mix should take.

    The targets share `share` times all words by weight. None exceeds `most` times its
    source's words; what is over goes to the others by weight. With sources in the order
    in which they reach that bound, the common target per unit of weight is the highest
    that any of them would get once all before it are full.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("bound") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return (
        sources.withColumn("source_no", F.row_number().over(ranked) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("bound", F.col("source_size") * F.lit(float(most)))
        .withColumn("wanted", F.least(F.sum("source_size").over(every) * F.lit(float(share)), F.sum("bound").over(every)))
        .withColumn("full", F.coalesce(F.sum("bound").over(filling), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))
        .withColumn("level", F.max((F.col("wanted") - F.col("full")) / F.col("open")).over(every))
        .select("source", "source_no", "source_size", F.least("bound", F.col("level") * F.col("weight")).alias("target"))
    )


def apportion(wanted: DataFrame, block_words: int) -> DataFrame:
    """Whole blocks per shard and source, by Sainte-Laguë: each block goes to the highest quotient wanted / (2k - 1).

    Theory bounds every source's blocks from below and above, a shard's sources together
    to about twice their number, so only those contested blocks are ranked.
    """
    shard = Window.partitionBy("shard")
    bounds = (
        wanted.where("want > 0")
        .withColumn("total", F.sum("want").over(shard))
        .withColumn("blocks", F.round(F.col("total") / block_words))
        .withColumn("half", F.count("*").over(shard) / 2)
        .withColumn("sure", F.greatest(F.lit(0.0), F.ceil(F.col("want") * (F.col("blocks") - F.col("half")) / F.col("total") - 0.5)).cast("long"))
        .withColumn("most", F.floor(F.col("want") * (F.col("blocks") + F.col("half")) / F.col("total") + 0.5).cast("long"))
        .withColumn("open", F.col("blocks") - F.sum("sure").over(shard))
    )
    contested = bounds.withColumn("k", F.explode(F.sequence(F.col("sure") + 1, F.greatest("sure", "most") + 1)))
    best = Window.partitionBy("shard").orderBy(F.desc(F.col("want") / (2 * F.col("k") - 1)), "source_no")
    won = F.count_if(F.col("place") <= F.col("open"))
    return contested.withColumn("place", F.row_number().over(best)).groupBy("shard", "source_no").agg((F.first("sure") + won).alias("blocks"))


def source_words(sources: DataFrame, most: float, block_words: int) -> DataFrame:
    """The sources with the words each gives: whole blocks by highest quotients over the whole table.

    A target below one block, or at the bound of `most` times the source, is taken to the
    word: rounding could only lower it, down to nothing for a small source.
    """
    exact = (F.col("target") < block_words) | (F.col("target") >= F.col("source_size") * F.lit(float(most)))
    blocks = apportion(sources.where(~exact).select(F.lit(0).alias("shard"), "source_no", F.col("target").alias("want")), block_words)
    words = F.coalesce(F.col("blocks") * block_words, F.round("target"))
    return sources.join(blocks.drop("shard"), "source_no", "left").withColumn("words", F.least(words, F.floor(F.col("source_size") * F.lit(float(most)))).cast("long")).drop("blocks")


def round_by_chance(value: Column, *key: Column) -> Column:
    """A whole number next to `value`, the upper one as often as its fraction says, decided by a hash of `key`.

    Sums over many keys therefore keep the sum of the values.
    """
    return F.floor(value + F.pmod(F.xxhash64(F.lit("round"), *key), F.lit(1 << 30)) / (1 << 30))


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    shard_words: int = 1 << 17,
    seed: int = 0,
) -> DataFrame:
    """How many words of every document a mix of the sources to target weights takes.

    Every source takes its target in blocks of `block_words` words, or to the word where blocks
    can't follow it (see `source_words`). Documents are dealt at random (by `seed`) to shards of
    about `shard_words` words, and each shard takes its part of every source's words off its
    documents in seeded order, again from the first one when all are used. No window therefore
    spans more than one source within one shard, and the shards together take what the source does.

    Returns id, size, source_size, target and taken. A null or wordless text has size 0 and
    gives nothing; null sources are one source, the last; repeated rows each count; an empty
    table gives no rows. Other columns are ignored, whatever their names.
    """
    read = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sized = stage(read, "mix-sizes")
    sources = source_words(source_targets(sized, weights, share, most), most, block_words)
    shards = max(1, -(-(sized.agg(F.sum("size")).first()[0] or 0) // shard_words))
    dealt = (
        sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
        .drop("source")
        .withColumn("order", F.xxhash64(F.lit(seed), "id"))
        .withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards)))
    )
    group = Window.partitionBy("shard", "source_no")
    placed = dealt.withColumn("start", F.coalesce(F.sum("size").over(group.orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    part = F.col("held") * ((F.col("words") % F.col("source_size")) / F.col("source_size"))
    quotas = (
        dealt.groupBy("shard", "source_no", "source_size", "words")
        .agg(F.sum("size").alias("held"))
        .where("source_size > 0")
        .select("shard", "source_no", F.expr("words div source_size").alias("rounds"), round_by_chance(part, F.lit(seed), F.col("shard"), F.col("source_no")).alias("rest"))
    )
    again = F.greatest(F.lit(0), F.least(F.col("start") + F.col("size"), F.col("rest")) - F.col("start"))
    taken = F.coalesce(F.col("rounds") * F.col("size") + again, F.lit(0)).cast("long")
    return placed.join(quotas, ["shard", "source_no"], "left").select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes, at 150 % of their size and weights 3, 1, 2 over the sources."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))


def mixed_rows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 0, **options) -> DataFrame:
    """The documents as often as the mix takes them, to whole documents; the columns stay as they are.

    A document taken in part is kept whole as often as that part says, decided by a hash of its
    id, so that each source keeps about the words it should. Wordless documents carry no
    weight in a mix and stay once.
    """
    mix = mix_sources(documents, id_col=id_col, text_col=text_col, seed=seed, **options).where(F.col(id_col).isNotNull() & (F.col("size") > 0))
    parts = mix.groupBy(F.col(id_col).alias("_mix_id")).agg((F.sum("taken") / F.sum("size")).alias("_mix_part"))
    counts = parts.select("_mix_id", round_by_chance(F.col("_mix_part"), F.lit(seed), F.col("_mix_id")).cast("int").alias("_mix_copies"))
    wanted = F.when(F.col(text_col).rlike(WORD), F.coalesce("_mix_copies", F.lit(1))).otherwise(1)
    rows = documents.join(counts, F.col(id_col) == F.col("_mix_id"), "left").withColumn("_mix_copies", wanted).where("_mix_copies > 0")
    return rows.withColumn("_mix_copy", F.explode(F.expr("sequence(1, _mix_copies)"))).select(*documents.columns)
