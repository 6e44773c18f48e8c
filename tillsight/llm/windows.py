"""Removal of word passages that an earlier document has already."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import store_for_reuse

#: Words that must occur again for a passage to go.
LENGTH = 50
#: Words of the anchors that bring windows together.
ANCHOR = 8
#: Base of the rolling hashes; odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Windows of a text hashed at a time.
PIECE = 1 << 20


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a polynomial over ``codes``, and the power that moves a difference of two to the origin."""
    down, up = (np.full(len(codes) + 1, x, np.uint64) for x in (pow(BASE, -1, 1 << 64), BASE))
    down[0] = up[0] = 1
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * np.cumprod(down)[:-1], out=sums[1:])
    return sums, np.cumprod(up)


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of every ``width`` neighbouring codes."""
    sums, up = _sums(codes)
    return _mixed((sums[width:] - sums[:-width]) * up[: len(codes) - width + 1])


def word_codes(text: str | None) -> np.ndarray:
    """A hash of each word; words are runs of anything but ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_runs(codes: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """All windows of a text in runs of neighbours: anchor, digest, first start and number of windows of each run.

    The anchor of a window is its ``anchor`` words with the least hash, the
    first if several tie, so equal windows have equal anchors.  Neighbours
    with one anchor form a run; its digest covers the hashes of its windows.
    """
    found = []
    for at in range(0, len(codes) - length + 1, PIECE):
        piece = codes[at : at + PIECE + length - 1]
        least = rolling_hashes(piece, anchor)
        place = np.arange(len(least))
        names, width, wanted = least, 1, length - anchor + 1
        while width < wanted:
            step = min(width, wanted - width)
            later = least[step:] < least[:-step]
            least = np.where(later, least[step:], least[:-step])
            place = np.where(later, place[step:], place[:-step])
            width += step
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        ends = np.append(starts[1:], len(place))
        sums, up = _sums(rolling_hashes(piece, length))
        digests = _mixed((sums[ends] - sums[starts]) * up[starts] + (ends - starts).astype(np.uint64))
        found.append((names[place[starts]].view(np.int64), digests.view(np.int64), starts + at, ends - starts))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 4


def _cut(length: int, anchor: int):
    """Runs of windows of each text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [window_runs(word_codes(text), length, anchor) for text in batch["text"]]
            columns = dict(zip(["anchor", "digest", "start", "windows"], map(np.concatenate, zip(*runs))))
            sizes = [len(run[0]) for run in runs]
            yield pd.DataFrame({k: np.repeat(batch[k].to_numpy(), sizes) for k in ("id", "text_hash")} | columns)

    return cut


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _hash_windows(length: int):
    """The hash of every window of the runs that are asked for."""

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = np.concatenate(batch["windows"].to_numpy())
            at = _ranges(np.zeros_like(sizes), sizes)
            hashes = [
                rolling_hashes(word_codes(text), length).view(np.int64)[_ranges(starts, counts)]
                for text, starts, counts in zip(batch["text"], batch["start"], batch["windows"])
            ]
            runs = {k: np.repeat(np.concatenate(batch[k].to_numpy()), sizes) for k in ("anchor", "digest", "first", "last")}
            yield pd.DataFrame(runs | {"at": at, "window": np.concatenate(hashes)})

    return hash_windows


def repeated_windows(texts: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Word ranges covered by windows that a text with a lesser id has too: ``id, text_hash, start, end``.

    ``texts`` has ``id``, ``text_hash`` and ``text``.  Ranges may overlap.

    Every window of ``length`` words is hashed.  Neighbouring windows with one
    anchor are counted as a run first: runs that are equal as a whole need no
    look at their windows.  Where an anchor stands in different runs, the
    windows of each different run are counted one by one.
    """
    runs = store_for_reuse(
        texts.mapInPandas(_cut(length, anchor), "id long, text_hash long, anchor long, digest long, start int, windows int"), "window-runs"
    )
    kinds = store_for_reuse(
        runs.groupBy("anchor", "digest").agg(F.min(F.struct("id", "text_hash", "start", "windows")).alias("one"), F.max("id").alias("last")),
        "different-runs",
    )
    met = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("one.id").alias("first_of_all"), F.max("last").alias("last_of_all"))
    met = met.where("kinds > 1 and first_of_all < last_of_all").select("anchor")
    run = F.struct("anchor", "digest", "one.start", "one.windows", F.col("one.id").alias("first"), "last")
    asked = kinds.join(met, "anchor").groupBy("one.id", "one.text_hash").agg(F.collect_list(run).alias("asked"))
    windows = store_for_reuse(
        texts.join(asked, ["id", "text_hash"]).select("text", *[f"asked.{c}" for c in ("anchor", "digest", "start", "windows", "first", "last")])
        .mapInPandas(_hash_windows(length), "anchor long, digest long, first long, last long, at int, window long"),
        "windows",
    )
    counted = windows.groupBy("anchor", "window").agg(F.min("first").alias("least"), F.max("last").alias("latest"))
    again = windows.join(counted.where("least < latest"), ["anchor", "window"]).where("least < last")
    marks = again.select("anchor", "digest", "at", (F.col("at") + length).alias("until"), "least").unionByName(
        kinds.where("one.id < last").select(
            "anchor", "digest", F.lit(0).alias("at"), (F.col("one.windows") + length - 1).alias("until"), F.col("one.id").alias("least")
        )
    )
    gone = runs.join(marks, ["anchor", "digest"]).where("least < id")
    return gone.select("id", "text_hash", (F.col("start") + F.col("at")).alias("start"), (F.col("start") + F.col("until")).alias("end"))


def kept_words(text: str | None, starts: list[int], ends: list[int]) -> tuple[str, int, int]:
    """The words outside all ranges, joined by blanks, with the number of words and of words removed."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    kept, at = [], 0
    for start, end in sorted(zip(starts, ends)):
        kept += words[at:start]
        at = max(at, end)
    kept += words[at:]
    return b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)


def _keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            kept_words(text, [] if starts is None else starts, [] if ends is None else ends)
            for text, starts, ends in zip(batch["text"], batch["start"], batch["end"])
        ]
        yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"]).assign(doc_id=batch["doc_id"].to_numpy())


def remove_known_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, kept, n_words, n_removed`` of every row: its words without passages that an earlier document has.

    A word goes if ``length`` neighbouring words that include it also stand in
    a document with a lesser id, so the first document keeps every passage.
    All texts are judged as they came in.  Passages never cross documents.
    Ids are whole numbers.  Rows that share an id are one document and take
    nothing from each other; those without an id are one that comes last.  A
    null text has no words.  One row per input row; no rows for an empty table.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
        F.col(text_col).alias("text"),
    )
    ranges = repeated_windows(texts.drop("doc_id"), length, anchor).groupBy("id", "text_hash")
    ranges = ranges.agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    joined = texts.join(ranges, ["id", "text_hash"], "left").select("doc_id", "text", "ranges.start", "ranges.end")
    return joined.mapInPandas(_keep, f"doc_id {docs.schema[id_col].dataType.simpleString()}, kept string, n_words long, n_removed long")


def known_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What passages of earlier documents take from each document of the corpus, and a digest of what is left."""
    left = remove_known_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
