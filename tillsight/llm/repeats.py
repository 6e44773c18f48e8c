"""Removal of long repeated passages, wherever in the corpus they occur again."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import store_for_reuse

#: Bytes that must occur again for a passage to go.
LENGTH = 400
#: Bytes of the anchors that say which windows can be equal.
GRAM = 32
#: Bytes of text that one suffix array covers, about.
SHARD_BYTES = 4_000_000
#: Different surroundings of one anchor that stay in one shard; those of a more frequent anchor are spread.
ANCHOR_LIMIT = 20_000
#: Suffixes of groups sorted at once, about.
SORTED_AT_ONCE = 1 << 18
#: Blocks that a task hands on at once, about.
BLOCKS_AT_ONCE = 20_000
#: Longest piece of a text looked at at once; a power of two.
PIECE = 1 << 20


def anchor_blocks(raw: bytes, length: int = LENGTH) -> list[tuple[int, int, int, int, int | None, int | None]]:
    """All windows of ``length`` bytes of a text, in blocks: anchor, digest, first start, number of starts, left and right side.

    The anchor of a window is its :data:`GRAM` bytes with the least hash, the
    first if several tie, so equal windows have equal anchors at the same
    place.  Neighbouring windows with the same anchor form a block; the digest
    covers all bytes of the block.

    A window has at least half of its other bytes before its anchor or at
    least half behind it.  A side is the digest of the anchor with so many
    bytes there, or none if the block has fewer.  So blocks with equal windows
    have a side in common.
    """
    found = []
    half = (length - GRAM + 1) // 2
    sum_of = lambda start, end, seed: xxhash.xxh3_64_intdigest(raw[start:end], seed) - (1 << 63)
    for at in range(0, len(raw) - length + 1, PIECE - length + 1):
        piece = np.frombuffer(raw[at : at + PIECE], np.uint8)
        hashes = _gram_hashes(piece)
        places = np.uint64(PIECE - 1)
        least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, length - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least & places).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        counts = np.diff(np.append(starts, len(anchors)))
        names = hashes[anchors[starts]].view(np.int64)
        for name, start, count, place in zip(names.tolist(), (starts + at).tolist(), counts.tolist(), (anchors[starts] + at).tolist()):
            end = start + count + length - 1
            left = sum_of(place - half, place + GRAM, 1) if place - half >= start else None
            right = sum_of(place, place + GRAM + half, 2) if place + GRAM + half <= end else None
            found.append((name, sum_of(start, end, 0), start, count, left, right))
    return found


def _gram_hashes(piece: np.ndarray) -> np.ndarray:
    """A hash of the :data:`GRAM` bytes from each position on, by doubling."""
    hashes, width, factor = piece.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = width * 2, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def _places(size: int) -> type:
    """Integers for places in a text of ``size`` bytes: short ones where they do, as several are held for each byte."""
    return np.int32 if size < 1 << 31 else np.int64


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` (bytes) in order.

    Larsson-Sadakane refinement: suffixes are sorted by 8 bytes, then each
    group that is still equal after h bytes is sorted by its members' ranks h
    bytes on.  Suffixes that are alone in their group are not touched again.
    """
    size = len(text)
    place = _places(size)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    head = np.zeros(size, np.uint64)
    for i in range(8):
        head <<= np.uint64(8)
        head |= padded[i : i + size]
    order = np.argsort(head)
    head = head[order]
    first = np.concatenate([[True], head[1:] != head[:-1]])
    del head
    order = order.astype(place)
    rank = np.zeros(size + 1, place)  # the last one stands for the empty suffix
    reached = 8
    slots = np.arange(size, dtype=place)
    while True:
        groups = np.maximum.accumulate(np.where(first, slots, place(0)))
        rank[order[slots]] = groups + place(1)
        several = ~(first & np.append(first[1:], True))
        slots, groups = slots[several], groups[several]
        if not len(slots):
            return order
        # Groups are sorted some at a time, which bounds the memory that sorting takes.
        starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, len(slots), SORTED_AT_ONCE), side="right") - 1])
        first = np.empty(len(slots), bool)
        for start, end in zip(cuts, np.append(cuts[1:], len(slots))):
            members = order[slots[start:end]]
            keys = groups[start:end].astype(np.int64) << 32
            keys |= rank[np.minimum(members.astype(np.int64) + reached, size)]
            sorting = np.argsort(keys)
            order[slots[start:end]] = members[sorting]
            keys = keys[sorting]
            first[start] = True
            first[start + 1 : end] = keys[1:] != keys[:-1]
        reached *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix shares with the one before it in ``order``.

    Kasai's method: a suffix shares at most one byte less than the suffix that
    starts one earlier.  It runs side by side through the parts of the text that begin at ``starts``.
    """
    counts = np.diff(np.append(starts, len(text)))
    before = np.empty(len(order), order.dtype)
    before[order[0]] = -1
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(order), order.dtype)
    padded = np.concatenate([text, np.zeros(most + 1, np.uint8)])
    by_count = np.argsort(-counts, kind="stable")
    starts, counts = starts[by_count], counts[by_count]
    known = np.zeros(len(starts), np.int64)
    for step in range(int(counts.max(initial=0))):
        running = int(np.searchsorted(-counts, -step, side="left"))
        at = starts[:running] + step
        other = before[at]
        known = np.maximum(known[:running] - 1, 0)
        known[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (known < most))
        while len(going):
            same = padded[at[going] + known[going]] == padded[other[going] + known[going]]
            going = going[same]
            known[going] += 1
            going = going[known[going] < most]
        shared[at] = known
    return shared


def repeated_windows(blocks: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all blocks by content: block, start in the block, and number of the content.

    Equal windows have the same number.
    """
    text = np.frombuffer(b"".join(blocks), np.uint8)
    sizes = np.array([len(b) for b in blocks])
    starts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    order = suffix_array(text)
    shared = common_prefixes(text, order, starts, length)
    place = order.dtype
    content = np.empty(len(text), place)
    content[order] = np.cumsum(shared[order] < length, dtype=place) - 1
    del order, shared
    block = np.repeat(np.arange(len(blocks), dtype=place), counts)
    inside = np.arange(len(block), dtype=place)
    inside -= np.repeat((np.cumsum(counts) - counts).astype(place), counts)
    return block, inside, content[starts.astype(place)[block] + inside]


def _runs(block: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Neighbouring windows joined: block, first and last start."""
    if len(block):
        cut = np.flatnonzero((block[1:] != block[:-1]) | (inside[1:] != inside[:-1] + 1))
        for first, last in zip(np.append(0, cut + 1), np.append(cut, len(block) - 1)):
            yield int(block[first]), int(inside[first]), int(inside[last])


def _shard_search(length: int, shard_bytes: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if size >= shard_bytes and row[:2] != held[-1][:2]:
                    yield _spans(held, length)
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield _spans(held, length)

    return search


def _spans(rows: list[tuple], length: int) -> pd.DataFrame:
    """Repeated byte ranges in blocks that stand for one place; for spread anchors also the contents seen."""
    block, inside, content = repeated_windows([row[-1] for row in rows], length)
    single = np.array([row[6] == 1 for row in rows])
    spread = np.array([row[1] >= 0 for row in rows])
    often = np.bincount(content)[content] > 1
    found = []
    repeated = often & single[block]
    for b, first, last in _runs(block[repeated], inside[repeated]):
        start = rows[b][4]
        found.append((rows[b][2], rows[b][3], start + first, start + last + length, None))
    if spread.any():
        _, one_each = np.unique(content, return_index=True)
        for i in one_each[spread[block[one_each]]].tolist():
            row, at = rows[block[i]], int(inside[i])
            digest = xxhash.xxh3_128_digest(row[-1][at : at + length])
            found.append((row[2], row[3], row[4] + at, row[4] + at + length, digest))
    return pd.DataFrame(found, columns=["id", "text_hash", "start", "end", "content"])


def _row_keys(id_col: str, text_col: str) -> dict:
    return {"id": F.coalesce(F.col(id_col).cast("long"), F.lit(-1)), "text_hash": F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))}


def repeated_spans(texts: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES, anchor_limit: int = ANCHOR_LIMIT) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that start elsewhere too: ``id, text_hash, start, end``.

    ``texts`` has ``id``, ``text_hash`` and ``text``.  Ranges may overlap.

    1. Every window belongs to a block with an anchor that equal windows share.
       Blocks that are equal as a whole are repeated throughout, and only one
       of them goes on; blocks whose anchor has no other content are done.
    2. The other blocks that share a side meet by anchor in shards.  A suffix array and the common
       prefixes of its neighbours show which of their windows are equal.
    3. An anchor with very many contents is spread over shards; digests of the
       different windows seen there, one for each content and shard, are
       merged across shards.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["id", "text_hash", "anchor", "digest", "start", "count", "left", "right"]
        for batch in batches:
            rows = (
                (i, h, *block)
                for i, h, text in zip(batch["id"], batch["text_hash"], batch["text"])
                for block in anchor_blocks((text or "").encode("utf-8", "surrogatepass"), length)
            )
            while some := list(islice(rows, BLOCKS_AT_ONCE)):
                yield pd.DataFrame(some, columns=names, dtype=object).astype({name: "Int64" for name in names})

    blocks = store_for_reuse(
        texts.mapInPandas(cut, "id long, text_hash long, anchor long, digest long, start int, count int, left long, right long"), "text-blocks"
    )
    kinds = store_for_reuse(
        blocks.groupBy("anchor", "digest").agg(F.count("*").alias("places"), F.min(F.struct("id", "text_hash", "start", "count", "left", "right")).alias("one")),
        "block-contents",
    )
    copied = kinds.where("places > 1").select("anchor", "digest")
    whole = blocks.join(copied, ["anchor", "digest"]).select("id", "text_hash", "start", (F.col("start") + F.col("count") + length - 1).alias("end"))

    varied = kinds.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
    part = F.when(F.col("contents") > anchor_limit, F.pmod(F.col("digest"), F.ceil(F.col("contents") / anchor_limit))).otherwise(-1)
    sides = kinds.join(varied, "anchor").select("digest", F.explode(F.array("one.left", "one.right")).alias("side")).where("side is not null")
    shared = sides.groupBy("side").agg(F.count("*").alias("contents")).where("contents > 1").select("side")
    meeting = sides.join(shared, "side").select("digest").distinct()
    open_blocks = kinds.join(varied, "anchor").join(meeting, "digest", "left_semi").select("anchor", part.cast("int").alias("part"), "one.*", "places")
    asked = open_blocks.groupBy("id", "text_hash").agg(F.collect_list(F.struct("anchor", "part", "start", "count", "places")).alias("asked"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = (
                (anchor, part, i, h, start, count, places, raw[start : start + count + length - 1])
                for i, h, text, *blocks in batch.itertuples(index=False, name=None)
                for raw in [text.encode("utf-8", "surrogatepass")]
                for anchor, part, start, count, places in zip(*blocks)
            )
            while some := list(islice(rows, BLOCKS_AT_ONCE)):
                yield pd.DataFrame(some, columns=["anchor", "part", "id", "text_hash", "start", "count", "places", "content"])

    met = (
        texts.join(asked, ["id", "text_hash"])
        .select("id", "text_hash", "text", *[f"asked.{name}" for name in ("anchor", "part", "start", "count", "places")])
        .mapInPandas(fetch, "anchor long, part int, id long, text_hash long, start int, count int, places long, content binary")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
    )
    found = store_for_reuse(
        met.mapInPandas(_shard_search(length, shard_bytes), "id long, text_hash long, start int, end int, content binary"), "shard-repeats"
    )
    across = found.where("content is not null")
    again = across.groupBy("content").count().where("count > 1").select("content")
    ranges = ["id", "text_hash", "start", "end"]
    return whole.unionByName(found.where("content is null").select(*ranges)).unionByName(across.join(again, "content").select(*ranges))


def kept_pieces(text: str | None, starts: list[int], ends: list[int]) -> tuple[bytes, int, int]:
    """What is left of a text's bytes without the ranges, the bytes removed and the number of separate runs removed."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    kept, at, runs = [], 0, 0
    reached = -1
    for start, end in sorted(zip(starts, ends)):
        if start > reached:
            kept.append(raw[at:start])
            runs += 1
        reached = max(reached, end)
        at = reached
    left = b"".join([*kept, raw[at:]])
    return left, len(raw) - len(left), runs


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` of every row: its bytes without repeated passages.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere
    else too, in another text or the same one; all texts are judged as they came in, so every occurrence goes.
    Matches end at the borders of a text.  A null text has no bytes.  One row
    per input row.  ``kept`` is binary, as a cut may fall inside a character.
    """
    keys = _row_keys(id_col, text_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), keys["id"].alias("id"), keys["text_hash"].alias("text_hash"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts.drop("doc_id"), length, **options).groupBy("id", "text_hash")
    spans = spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, ["id", "text_hash"], "left").select("doc_id", "text", "spans.start", "spans.end")

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                kept_pieces(text, [] if starts is None else starts, [] if ends is None else ends)
                for text, starts, ends in zip(batch["text"], batch["start"], batch["end"])
            ]
            kept = pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])
            yield kept.assign(doc_id=batch["doc_id"].to_numpy(), n_bytes=[len(k) + n for k, n, _ in rows])

    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long"
    return joined.mapInPandas(keep, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from each document of the corpus, and a digest of what is left."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
