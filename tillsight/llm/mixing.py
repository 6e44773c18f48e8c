"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.ordering import in_global_order, with_row_keys
from tillsight.session import store_for_reuse

WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: int = 2) -> DataFrame:
    """Token target of each source: ``source, source_size, target``.

    ``sizes`` has one row per source with its ``source_size``.  Sources in code
    point order, null last, take ``weights`` in turn.  They share ``share``
    times all tokens by weight; a target stops at ``most`` times its source,
    and what is over is shared again among the rest.  The level at which the
    targets add up is found by raising it until no further source is full.
    """
    ranked = in_global_order(sizes.withColumn("_last", F.col("source").isNull()), ["_last", "source"])
    turn = F.array(*map(F.lit, weights))
    weighted = store_for_reuse(
        ranked.select("source", "source_size", F.element_at(turn, (F.col("row_index") % len(weights) + 1).cast("int")).alias("weight")),
        "source-weights",
    )
    whole = (weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    full, level = F.lit(False), 0.0
    while True:
        kept, rest = weighted.agg(
            F.sum(F.when(full, F.col("source_size") * most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        if not rest or (whole - kept) / rest <= level:
            break
        level = (whole - kept) / rest
        full = F.col("source_size") * most <= F.col("weight") * level
    target = F.least((F.col("source_size") * most).cast("double"), F.col("weight") * F.lit(level))
    return weighted.select("source", "source_size", target.alias("target"))


def tilted_rates(size: np.ndarray, docs: np.ndarray, target: float, most: int) -> np.ndarray:
    """Copies per document of each size that meet ``target`` tokens and stay closest to one each.

    Least relative entropy to one copy each, with at most ``most`` copies,
    gives ``min(most, exp(tilt * size))``.  The dual in ``tilt`` is convex;
    Newton steps solve it, halving the bracket where a step would leave it.
    """
    if not (size * docs).any():
        return np.ones(len(size))
    scaled = size / (size @ docs / docs.sum())
    positive = scaled[scaled > 0]
    low, high = -800.0 / positive.min(), np.log(most) / positive.min()
    tilt = 0.0
    for _ in range(200):
        rate = np.minimum(most, np.exp(np.clip(tilt * scaled, -700, 700)))
        tokens = size * docs * rate
        gap = tokens.sum() - target
        if abs(gap) <= 1e-9 * max(target, 1):
            break
        low, high = (low, tilt) if gap > 0 else (tilt, high)
        slope = (tokens * scaled)[rate < most].sum()
        step = tilt - gap / slope if slope > 0 else high
        tilt = step if low < step < high else (low + high) / 2
    return np.where(size > 0, rate, 1.0)


def whole_copies(size: np.ndarray, docs: np.ndarray, rate: np.ndarray, most: int) -> np.ndarray:
    """Copies of all documents of each size, whole numbers; long texts first, later ones make up the difference."""
    copies, owed = np.zeros(len(size), dtype=np.int64), 0.0
    for i in np.argsort(-size, kind="stable"):
        wanted = docs[i] * rate[i] + (owed / size[i] if size[i] else 0.0)
        copies[i] = min(max(round(wanted), 0), most * docs[i])
        owed += size[i] * (docs[i] * rate[i] - copies[i])
    return copies


def plan_mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: int = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """Copies that the mix takes of each document: ``doc_id, size, source_size, target, copies`` and the columns ``keep``.

    A size is the number of words of the text, 0 for a null text.  Documents of
    one source and size are alike to the balance, so each source is solved over
    its counts by size: a table no longer than the longest text, however large
    the source.  Which of the alike documents get the odd copy follows from a
    hash of their ids, so reruns agree.  A null source is a source of its own.
    Texts without words are taken once.
    """
    sized = docs.select(
        *keep,
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("_draw", F.xxhash64(F.col("doc_id")))
    ordered = store_for_reuse(in_global_order(sized, ["source", "size", "_draw", "doc_id"]), "sized-documents")
    alike = ordered.groupBy("source", "size").agg(F.count("*").alias("docs"), F.min("row_index").alias("first"))
    alike = store_for_reuse(alike, "sizes-by-source")
    targets = source_targets(
        alike.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")), weights, share, most
    )

    def balance(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ignore_index=True)
        size, count = cells["size"].to_numpy(np.float64), cells["docs"].to_numpy(np.int64)
        rate = tilted_rates(size, count, float(cells["target"].iloc[0]), most)
        return cells.assign(taken=whole_copies(size, count, rate, most))

    known = alike.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    schema = "source string, size long, docs long, first long, source_size long, target double, taken long"
    plan = known.groupBy("source").applyInPandas(balance, schema).withColumnsRenamed({"source": "_source", "size": "_size"})
    place = F.col("row_index") - F.col("first")
    odd = (place < F.col("taken") % F.col("docs")).cast("long")
    return ordered.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        "doc_id", "size", "source_size", "target", (F.floor(F.col("taken") / F.col("docs")) + odd).alias("copies"), *keep
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as :func:`plan_mix` says, 0 times included."""
    keyed = with_row_keys(docs)
    plan = plan_mix(keyed, keep=["_row"], **options).select("_row", F.col("copies").alias("_copies"))
    taken = keyed.join(plan.where("_copies > 0"), "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the default mix takes of each document, beside its source's size and target."""
    plan = plan_mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
