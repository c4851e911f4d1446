"""Put documents into shards of near equal size on a consistent-hash ring with bounded loads."""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.llm.staging import stage
from riskflow.sources.tables import table_path

CELL_BITS = 12
STEP = 0x9E3779B97F4A7C15


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Every shard's virtual nodes as (position, shard), clockwise; a new shard leaves the others' nodes in place."""
    place = lambda s, v: int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big")
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def walk(units: list[tuple[int, list[int]]], shards: int, virtual_nodes: int, slack: float) -> list[list[int]]:
    """The shard of every part of each (position, part loads): the first one clockwise that has room.

    No shard takes more than `1 + slack` times the mean load, large units first. A unit goes to one
    shard whole; only if none has room for it, its parts are placed one by one. A part that fits
    nowhere, as a single huge document may, goes to the emptiest shard.
    """
    nodes = ring(shards, virtual_nodes)
    room = [(1 + slack) * sum(sum(loads) for _, loads in units) / shards] * shards

    def place(position: int, load: int) -> int | None:
        at = bisect_left(nodes, (position, -1))
        clockwise = (nodes[(at + k) % len(nodes)][1] for k in range(len(nodes)))
        return next((s for s in clockwise if room[s] >= load), None)

    owners: list[list[int]] = [[] for _ in units]
    for i in sorted(range(len(units)), key=lambda i: (-sum(units[i][1]), units[i][0], i)):
        position, loads = units[i]
        whole = place(position, sum(loads))
        for k, load in enumerate(loads):
            shard = whole if whole is not None else place((position + k * STEP) % 2**64, load)
            if shard is None:
                shard = max(range(shards), key=lambda s: (room[s], -s))
            room[shard] -= load
            owners[i].append(shard)
    return owners


def shard_documents(
    documents: DataFrame,
    shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    virtual_nodes: int = 64,
    slack: float = 0.002,
) -> DataFrame:
    """Each document's shard, and its slot there, counted without gaps from 0.

    A document's key is its text's hash, so equal texts share a position on the ring and stay
    together. The ring is cut into 4,096 cells. A text whose copies fill over 1/64 of a shard, of
    which there can't be more than 64 per shard, is a cell of its own. Cells are counted in parts
    of at most about 1/64 of a shard, divided by id. Only the parts' loads, a few thousand, are
    placed clockwise on the driver, and equal texts are divided only where no shard has room for
    all of them.

    Returns id, size (UTF-8 bytes of the text plus 1), text_crc32 (of the text; null: of
    nothing), shard and slot. Null texts are equal to each other; repeated rows get slots of
    their own; an empty table gives no rows. Other columns are ignored.
    """
    spark, text = documents.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    keyed = stage(
        documents.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        ),
        "shard-keys",
    )
    finest = max(1, (keyed.agg(F.sum("size")).first()[0] or 0) // (shards * 64))
    copied = keyed.groupBy("hash").agg(F.sum("size").alias("load"), F.count("*").alias("n")).where((F.col("load") > finest) & (F.col("n") > 1))
    own = [(r["hash"], (1 << CELL_BITS) + i) for i, r in enumerate(copied.orderBy("hash").collect())]
    own_cells = F.broadcast(spark.createDataFrame(own, "hash long, own int"))
    celled = keyed.join(own_cells, "hash", "left").withColumn("cell", F.coalesce("own", F.shiftrightunsigned("hash", 64 - CELL_BITS).cast("int")))
    cells = {r["cell"]: r["load"] for r in celled.groupBy("cell").agg(F.sum("size").alias("load")).collect()}
    splits = F.broadcast(spark.createDataFrame([(c, -(-load // finest)) for c, load in cells.items()], "cell int, parts long"))
    parted = celled.join(splits, "cell").withColumn("part", F.pmod(F.xxhash64("id", "size"), "parts"))
    parts = [tuple(r) for r in parted.groupBy("cell", "part").agg(F.sum("size"), F.count("*")).orderBy("cell", "part").collect()]

    position = {cell: hash_ % 2**64 for hash_, cell in own}
    members: dict[int, list[tuple]] = {}
    for part in parts:
        members.setdefault(part[0], []).append(part)
    units = [(position.get(cell, cell << (64 - CELL_BITS)), [load for _, _, load, _ in group]) for cell, group in members.items()]
    placed, used = [], [0] * shards
    for group, owners in zip(members.values(), walk(units, shards, virtual_nodes, slack)):
        for (cell, part, _, rows), shard in zip(group, owners):
            placed.append((cell, part, shard, used[shard]))
            used[shard] += rows
    plan = F.broadcast(spark.createDataFrame(placed, "cell int, part long, shard int, first long"))
    within = Window.partitionBy("cell", "part").orderBy("id", "size")
    return parted.join(plan, ["cell", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.row_number().over(within) - 1).alias("slot")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    sharded = shard_documents(spark.read.parquet(table_path(data_dir, "documents")))
    law = sharded.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))
    return law.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_rows(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents with their shard; rows that share an id share a shard."""
    plan = shard_documents(documents, id_col=id_col, **options).groupBy(F.col(id_col).alias("_shard_id")).agg(F.min("shard").alias("_shard"))
    joined = documents.join(plan, F.col(id_col).eqNullSafe(F.col("_shard_id")))
    return joined.select(*[c for c in documents.columns if c.lower() != "shard"], F.col("_shard").alias("shard"))
