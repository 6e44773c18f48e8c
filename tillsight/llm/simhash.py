"""Near-duplicate documents by SimHash, searched in a hierarchical index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.ordering import with_row_keys
from tillsight.session import store_for_reuse

BITS = 64
SHINGLE_WORDS = 4
MOST_BITS = 4
#: Fingerprints that one task compares under one upper node; busier nodes are split over several tasks.
NODE_LIMIT = 200_000
#: One fingerprint in so many is counted to find busy nodes.
COUNTED = 64
#: Neighbours in Gray order that share a lower node.
LEAF = 64
#: Shingles hashed at a time, so that the longest text needs little memory.
PIECE = 200_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    ASCII letters are lower-cased; words are runs of anything but ASCII white
    space.  A bit is set if more than half of the shingles' XXH64 hashes have
    it.  A text with fewer words than a shingle counts as one shingle; one
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:count].tolist()
    ends = (ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]).tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, PIECE):
        hashes = [digest(joined[s:e], seed) for s, e in zip(starts[at : at + PIECE], ends[at : at + PIECE])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, fingerprint`` of every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, shingle)).astype("int64")

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("fingerprint"))


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in the Gray sequence: each bit is the parity of the code's bits from the top to it."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def upper_masks(most_bits: int) -> list[int]:
    """Masks of the upper nodes, as signed numbers.

    The code is cut into ``most_bits + 2`` blocks.  Codes within ``most_bits``
    differing bits agree on two whole blocks at least, so they share the
    masked pattern of some pair of blocks.
    """
    edges = [round(i * BITS / (most_bits + 2)) for i in range(most_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links_in_node(codes: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever codes of one upper node lie within ``most_bits`` of each other.

    ``codes`` are distinct and in Gray order.  Runs of neighbours form lower
    nodes with the bits they share; a search adds up the differences on those
    bits and skips the run as soon as they exceed the limit.  A code that is
    linked needs no second link, so a search grows one component at a time over
    the codes left: a dense group costs one link a code, not one a pair.
    """
    left = np.ones(len(codes), dtype=bool)
    heads = np.arange(0, len(codes), LEAF)
    first = codes[heads]
    varying = np.bitwise_or.reduceat(codes ^ np.repeat(first, np.diff(np.append(heads, len(codes)))), heads)
    links = []

    def near(code: np.uint64) -> np.ndarray:
        runs = np.flatnonzero(np.bitwise_count((first ^ code) & ~varying) <= most_bits)
        rows = (heads[runs][:, None] + np.arange(LEAF)).ravel()
        rows = rows[rows < len(codes)]
        rows = rows[left[rows]]
        return rows[np.bitwise_count(codes[rows] ^ code) <= most_bits]

    for seed in range(len(codes)):
        if left[seed]:
            left[seed] = False
            grown = [seed]
            while grown:
                at = grown.pop()
                found = near(codes[at])
                left[found] = False
                links += [(int(codes[at]), int(codes[i])) for i in found]
                grown += found.tolist()
    return links


def _search(most_bits: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            rows = pd.concat([carried, batch]) if carried is not None else batch
            keys = rows[["node", "pattern", "part"]].to_numpy()
            codes = rows["fingerprint"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
            carried = rows.iloc[starts[-1] :]
            yield _links(codes[: starts[-1]], starts[:-1], most_bits)
        if carried is not None:
            yield _links(carried["fingerprint"].to_numpy().view(np.uint64), np.array([0]), most_bits)

    return links


def _links(codes: np.ndarray, starts: np.ndarray, most_bits: int) -> pd.DataFrame:
    """Links within each run of ``codes``; short runs are compared by distance in the list, all at once."""
    sizes = np.diff(np.append(starts, len(codes)))
    found = [link for s, n in zip(starts[sizes > LEAF], sizes[sizes > LEAF]) for link in links_in_node(codes[s : s + n], most_bits)]
    a, b = [np.array([x[i] for x in found], dtype=np.uint64) for i in (0, 1)]
    ends = np.repeat(np.where(sizes <= LEAF, starts + sizes, 0), sizes)
    at = np.arange(len(codes))
    for step in range(1, LEAF):
        at = at[at + step < ends[at]]
        if not len(at):
            break
        close = at[np.bitwise_count(codes[at] ^ codes[at + step]) <= most_bits]
        a, b = np.append(a, codes[close]), np.append(b, codes[close + step])
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def near_links(codes: DataFrame, most_bits: int = MOST_BITS, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``most_bits`` differing bits of each other.

    ``codes`` holds distinct fingerprints.  Each goes to the upper nodes whose
    masked pattern it has, and every node is searched in Gray order by one
    task.  A node with more than ``node_limit`` fingerprints is cut into parts,
    and each pair of parts meets in a task of its own, so none is skipped.
    """
    masks = upper_masks(most_bits)
    nodes = F.array(*[F.struct(F.lit(i).alias("node"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(masks)])
    placed = codes.select("fingerprint", F.explode(nodes).alias("at")).select("fingerprint", "at.*")
    counted = placed.where(F.pmod(F.xxhash64("fingerprint"), F.lit(COUNTED)) == 0)
    busy = counted.groupBy("node", "pattern").count().where(F.col("count") * COUNTED > node_limit)
    busy = busy.select("node", "pattern", F.ceil(F.col("count") * COUNTED / node_limit).cast("int").alias("parts"))
    own = F.pmod(F.hash("fingerprint"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other),
    )
    dealt = placed.join(store_for_reuse(busy, "busy-nodes"), ["node", "pattern"], "left").withColumn(
        "part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pairs))
    )
    ordered = (
        dealt.select("node", "pattern", "part", "fingerprint")
        .repartition("node", "pattern", "part")
        .sortWithinPartitions("node", "pattern", "part", gray_rank(F.col("fingerprint")))
    )
    return ordered.mapInPandas(_search(most_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text", node_limit: int = NODE_LIMIT) -> DataFrame:
    """Near-duplicate group of every row: ``doc_id, fingerprint, component_id``.

    Rows are linked when their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the least id that such links lead to.  Equal
    fingerprints are searched once.  Null and empty texts share fingerprint 0
    and so one group.  One row per input row; null ids are kept, and a group of
    nothing but null ids has a null ``component_id``.
    """
    coded = store_for_reuse(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = store_for_reuse(coded.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), most_bits, node_limit))
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    member = store_for_reuse(member, "fingerprint-groups")
    least = member.groupBy("component").agg(F.min("least").alias("component_id"))
    return coded.join(member.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without near-duplicates: of each group one row stays, that with the least id; rows without an id come last."""
    keyed = with_row_keys(docs)
    place = F.struct(F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), "_row")
    groups = near_duplicates(keyed.withColumn("_place", place), id_col="_place", **options)
    extra = groups.where("doc_id._row != component_id._row").select("doc_id._row")
    return keyed.join(extra, "_row", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
