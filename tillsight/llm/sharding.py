"""Balanced shards: contiguous ranges of one global order, cut at equal byte totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.ordering import in_global_order, with_row_keys
from tillsight.session import store_for_reuse

SHARDS = 16


def place_in_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Shard and slot of every document: ``doc_id, text_hash, size, text_crc32, shard, slot``, and the columns ``keep``.

    Documents are ordered by the hash of their text, then by id, which mixes
    sources and lays copies side by side.  Prefix sums of their sizes (UTF-8
    bytes plus one for the separator; a null text has no bytes) cut that order
    at equal targets.  A document belongs to the shard in which it begins.  A
    cut that falls among copies of one text moves to the nearer end of them, so
    copies stay together.  Only a text whose copies fill more than a shard is
    spread over several.

    One row per input row, repeated rows included.  ``slot`` numbers the
    documents of a shard from 0.  An empty table gives no rows.
    """
    keyed = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"),
        *keep,
    )
    placed = store_for_reuse(in_global_order(keyed, ["text_hash", "doc_id"], "size"), "placed-documents")
    cuts = _cuts(placed, placed.agg(F.sum("size")).first()[0] or 0, shards)
    sharded = placed.withColumn(
        "shard",
        F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut <= F.col("before"))),
    )
    firsts = sharded.groupBy("shard").agg(F.min("row_index").alias("_first"))
    return sharded.join(F.broadcast(firsts), "shard").select(
        "doc_id", "text_hash", "size", "text_crc32", "shard", (F.col("row_index") - F.col("_first")).alias("slot"), *keep
    )


def _cuts(placed: DataFrame, total: int, shards: int) -> list[int]:
    """Byte offsets at which shards 1, 2, ... begin; at most one row per cut reaches the driver."""
    cuts = [-(-total * k // shards) for k in range(1, shards)]
    offsets = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    split = placed.where(
        F.exists(offsets, lambda cut: (F.col("before") < cut) & (cut < F.col("before") + F.col("size")))
        | F.exists(offsets, lambda cut: F.col("before") == cut)
    ).select("text_hash").distinct()
    groups = (
        placed.join(F.broadcast(split), "text_hash")
        .groupBy("text_hash")
        .agg(F.min("before").alias("start"), F.sum("size").alias("size"))
        .collect()
    )
    moved = []
    for cut in cuts:
        start, size = next(((g["start"], g["size"]) for g in groups if g["start"] < cut < g["start"] + g["size"]), (cut, 0))
        moved.append(cut if size * shards > total else start if 2 * (cut - start) <= size else start + size)
    return moved


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, as in :func:`place_in_shards`; columns of those names are replaced.

    Repeated rows each get a place of their own.  An empty table gives no rows.
    """
    keyed = with_row_keys(docs)
    places = place_in_shards(keyed, shards, id_col, text_col, keep=["_row"]).select("_row", "shard", "slot")
    return keyed.drop("shard", "slot").join(places, "_row").select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document of the corpus goes when it is cut into 16 shards of equal bytes."""
    places = place_in_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return places.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
