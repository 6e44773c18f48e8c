"""Hard negatives: rows of other labels that score nearly as high as an anchor's own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.neighbours import balanced_clusters, squared_distances
from tillsight.llm.ordering import with_row_keys
from tillsight.session import store_for_reuse

POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least and at most so many hundredths of its positive.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Vector components are rounded down to multiples of 1 / SCALE, so that scores are exact.
SCALE = 256
#: Anchors that are clustered together and compared in one task.
CELL = 20_000
#: Rows that one task compares with them.
BLOCK = 20_000
#: Anchors of a cluster, about.
MEMBERS = 50
#: Rows of a shared list looked at between two checks of the bound.
STEP = 512
#: Largest whole number up to which doubles are exact.
EXACT = 2.0**53


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one, and the lengths; a zero vector stays."""
    sizes = np.sqrt((vectors**2).sum(1))
    return vectors / np.maximum(sizes, 1e-300)[:, None], sizes


def _angles(directions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centre, -1, 1))


def _group_anchors(batch: pd.DataFrame) -> pd.DataFrame:
    """The anchors of a cell with the cluster of each."""
    directions, _ = _directions(np.stack(batch["vector"].to_numpy()))
    order = np.lexsort(directions.T)  # the same clusters whatever order the rows come in
    centres = balanced_clusters(directions[order], max(len(batch) // MEMBERS, 1))
    nearest = [np.argmin(squared_distances(directions[i : i + 1000], centres), axis=1) for i in range(0, len(directions), 1000)]
    return batch.assign(cluster=np.concatenate(nearest))


def _first(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """The first ``most`` rows for each want."""
    rows = rows.iloc[np.lexsort((rows["other_row"], rows["other_id"], -rows["score"], rows["want"]))]
    return rows[rows.groupby("want").cumcount().to_numpy() < most]


def walk_list(stored: pd.DataFrame, members: pd.DataFrame, wants: pd.DataFrame, same: bool, most: int) -> pd.DataFrame:
    """For each want of a cluster's members, its first ``most`` rows of ``stored``: ``want, other_row, other_id, score``.

    A want belongs to a member (its position) and takes scores from ``low`` to
    ``high``.  No row can score more with a member than its angle to the
    cluster's centre, less that of the farthest member, allows.  The rows are
    sorted by that bound once, and all members go down the same list.  One
    stops when the bound falls below what each of its wants still takes.
    """
    vectors, own = (np.stack(x["vector"].to_numpy()) for x in (stored, members))
    directions, sizes = _directions(own)
    centre = _directions(directions.sum(0, keepdims=True))[0][0]
    widest = _angles(directions[sizes > 0], centre).max(initial=0)
    towards, lengths = _directions(vectors)
    bound = lengths * np.cos(np.maximum(_angles(towards, centre) - widest - 1e-6, 0))
    order = np.argsort(-bound)
    exact = lengths.max(initial=0) * sizes.max(initial=0) < EXACT
    if not exact:
        vectors, own = vectors.astype(np.int64), own.astype(np.int64)
    of, high, floor = (wants[c].to_numpy() for c in ("member", "high", "low"))
    floor = floor.astype(np.float64)
    rows, ids, labels = (stored[c].to_numpy() for c in ("row", "id", "label"))
    member_rows, member_labels = (members[c].to_numpy() for c in ("row", "label"))
    found = pd.DataFrame({"want": [], "other_row": [], "other_id": [], "score": []}).astype("int64")
    for at in range(0, len(order), STEP):
        reach = sizes[of] * bound[order[at]]
        open_wants = np.flatnonzero(reach + 1e-9 * np.abs(reach) + 1 >= floor)
        if not len(open_wants):
            break
        walking, position = np.unique(of[open_wants], return_inverse=True)
        part = order[at : at + STEP]
        scores = own[walking] @ vectors[part].T
        fits = (labels[part] == member_labels[walking][:, None]) == same
        fits &= rows[part] != member_rows[walking][:, None]
        scores = scores[position]
        want, row = np.nonzero(fits[position] & (scores >= floor[open_wants][:, None]) & (scores <= high[open_wants][:, None]))
        if len(want):
            row_at = part[row]
            more = {"want": open_wants[want], "other_row": rows[row_at], "other_id": ids[row_at], "score": scores[want, row].astype(np.int64)}
            found = _first(pd.concat([found, pd.DataFrame(more)]), most)
            full = found.groupby("want")["score"].agg(["size", "min"])
            full = full[full["size"] == most]
            floor[full.index.to_numpy()] = full["min"]
    return found


def _search(same: bool, most: int):
    """Best rows of a block for all anchors of a cell."""

    def search(stored: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"anchor_row": [], "place": [], "other_row": [], "other_id": [], "score": []}).astype("int64")]
        if len(stored) and len(anchors):
            for _, members in anchors.groupby("cluster"):
                counts = members["low"].map(len).to_numpy()
                wants = pd.DataFrame({
                    "member": np.repeat(np.arange(len(members)), counts),
                    "place": np.concatenate([np.arange(n) for n in counts]),
                    "low": np.concatenate(members["low"].to_numpy()),
                    "high": np.concatenate(members["high"].to_numpy()),
                })
                best = walk_list(stored, members, wants, same, most)
                want = best["want"].to_numpy()
                rows = members["row"].to_numpy()[wants["member"].to_numpy()[want]]
                out.append(best.drop(columns="want").assign(anchor_row=rows, place=wants["place"].to_numpy()[want]))
        return pd.concat(out)[["anchor_row", "place", "other_row", "other_id", "score"]]

    return search


def _compared(stored: DataFrame, anchors: DataFrame, cells: int, blocks: int, same: bool, most: int) -> DataFrame:
    """The first ``most`` rows of all blocks for each want of each anchor, with their ``rank`` from 1."""
    left = stored.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    right = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = left.groupBy("cell", "block").cogroup(right.groupBy("cell", "block")).applyInPandas(
        _search(same, most), "anchor_row long, place int, other_row long, other_id long, score long"
    )
    order = Window.partitionBy("anchor_row", "place").orderBy(F.desc("score"), "other_id", "other_row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    scale: int = SCALE,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` holds for: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the vectors after rounding their components
    down to multiples of ``1 / scale``, in units of ``1 / scale**2``.  An
    anchor's positives are the ``positives`` other rows of its label that
    score highest; for each, the ``negatives`` highest rows of other labels
    follow that score between the two percentages of it.  Ties go to the
    lesser id.  Results are exact: every row is compared or shown to score too low.

    Anchors are split into cells and all rows into blocks of bounded size; a
    task compares a cell with a block.  Rows without id, label or vector, with
    null or non-finite components, with another number of components than
    most rows or too long for whole 64-bit scores take no part.  Rows that share an id are rows of their own.
    An empty table gives no rows.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & whole).select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )
    rows = with_row_keys(rows.where(size < 2.0**63)).withColumnRenamed("_row", "row")
    usual = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "size").first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if usual is None or not usual["size"]:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == usual["size"])
    asked = rows.where("is_anchor")
    blocks, cells = -(-usual["rows"] // BLOCK), -(-max(asked.count(), 1) // CELL)
    stored = rows.select("row", "id", "label", "vector", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"))
    grouped = asked.select("row", "id", "label", "vector", F.pmod(F.xxhash64("row"), F.lit(cells)).cast("int").alias("cell"))
    grouped = store_for_reuse(
        grouped.groupBy("cell").applyInPandas(_group_anchors, "row long, id long, label long, vector array<double>, cell int, cluster int"), "anchors"
    )
    any_score = grouped.withColumns({"low": F.array(F.lit(-(1 << 63))), "high": F.array(F.lit((1 << 63) - 1))})
    own = store_for_reuse(_compared(stored, any_score, cells, blocks, True, positives), "positives")
    ranges = own.groupBy("anchor_row").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("own"))
    # Whole-number bounds of 100 * score between the percentages.
    low = lambda x: F.ceil(x["score"].cast("decimal(38,0)") * least_percent / 100).cast("long")
    high = lambda x: F.floor(x["score"].cast("decimal(38,0)") * most_percent / 100).cast("long")
    wanted = grouped.join(ranges, F.col("row") == F.col("anchor_row")).drop("anchor_row")
    wanted = wanted.withColumns({"low": F.transform("own", low), "high": F.transform("own", high)}).drop("own")
    found = _compared(stored, wanted, cells, blocks, False, negatives)
    pairs = own.select("anchor_row", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = grouped.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id"))
    return found.join(pairs, ["anchor_row", "place"]).join(names, "anchor_row").select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
