"""Balanced shards by a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring.  A key belongs to the next shard
clockwise that still has room, so sizes stay within a small tolerance of each
other, and a change of the number of shards moves few keys.

Keys are not placed one by one.  They fall into cells, equal arcs of the ring,
and cells are placed by the bytes they hold, heaviest first.  There are as many
cells for any amount of data, so this step is small and the rest is a hash, a
broadcast join and a numbering within each cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 8192
PLACES = 64  # of each shard on the ring
TOLERANCE = 0.0005

# Walks the cells from the heaviest to the lightest and keeps the bytes of every shard.  A cell goes to the first shard
# clockwise that has room for it; where none has, to the one with the fewest bytes.
PLACE_CELLS = """
aggregate(
  transform(cells, x -> struct(x.cell, x.bytes, array_distinct(concat(
    transform(filter(ring, place -> place.at >= x.cell), place -> place.shard),
    transform(ring, place -> place.shard))) as walk)),
  named_struct('loads', array_repeat(0L, {shards}), 'placed', cast(array() as array<struct<cell:int,shard:int>>)),
  (done, x) -> transform(
    array(coalesce(
      get(filter(x.walk, s -> done.loads[s] + x.bytes <= most), 0),
      cast(array_position(done.loads, array_min(done.loads)) - 1 as int))),
    s -> named_struct(
      'loads', transform(done.loads, (n, i) -> if(i = s, n + x.bytes, n)),
      'placed', concat(done.placed, array(named_struct('cell', x.cell, 'shard', s)))))[0]
).placed
"""


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the UTF-8 length of the text plus ``overhead``; the sums of the
    shards are nearly equal.  ``slot`` numbers a shard's rows from 0 without
    gaps.  Null keys and repeated keys are spread by their texts; a null text
    is empty.  Other columns are left out.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(content) + overhead).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(key), content), F.lit(CELLS)).cast("int").alias("cell"),
    )
    loads = rows.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    places = docs.sparkSession.range(shards * PLACES).select(
        F.pmod(F.xxhash64("id"), F.lit(CELLS)).alias("at"), F.expr(f"cast(id div {PLACES} as int)").alias("shard")
    )
    gathered = loads.unionByName(places, allowMissingColumns=True).agg(
        F.expr("sort_array(collect_list(if(cell is null, null, struct(-bytes as less, cell, bytes)))) as cells"),
        F.expr("sort_array(collect_list(if(at is null, null, struct(at, shard)))) as ring"),
        F.ceil(F.sum("bytes") * (1 + TOLERANCE) / shards).alias("most"),
    )
    shard_of = gathered.select(F.explode(F.expr(PLACE_CELLS.format(shards=shards))).alias("x")).select("x.*")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = shard_of.join(loads.select("cell", "n"), "cell").select(
        "cell", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    order = Window.partitionBy("cell").orderBy("key", "text_crc32", "size")
    return (
        rows.withColumn("nth", F.row_number().over(order) - 1)
        .join(F.broadcast(placed), "cell")  # one row for each cell
        .select("key", "size", "text_crc32", "shard", (F.col("base") + F.col("nth")).alias("slot"))
    )
