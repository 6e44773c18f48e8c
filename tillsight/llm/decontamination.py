"""Benchmark decontamination with a generalised suffix automaton of the test items."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import store_for_reuse

#: Consecutive words of a test item that make a passage suspicious.
WINDOW = 13
#: Share of a document's words in such passages from which it is contaminated.
MOST_SHARE = 0.05
#: Words of test items that one automaton holds; longer benchmarks take several passes.
AUTOMATON_WORDS = 200_000

_KEEP = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c in _KEEP else 32 for c in range(256))


def normalised_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, letters and non-ASCII characters, ASCII letters lower-cased."""
    return folded_words((text or "").encode("utf-8", "surrogatepass"))


def folded_words(raw: bytes) -> list[bytes]:
    """Words of a text given as UTF-8, as :func:`normalised_words` has them."""
    return raw.translate(_FOLD).split()


class ItemAutomaton:
    """All word sequences that occur in a set of test items, followed word by word.

    ``items`` gives pairs of id and text.  Windows are ``window`` consecutive
    words of an item; an item with fewer words is one window.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, words) for item, text in items if (words := normalised_words(text))]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by state and window length: all items of which the window is part.
        self.items: list[dict[int, set]] = [{} for _ in self.next]
        for item, words in sequences:
            state, size = 0, min(window, len(words))
            for read, word in enumerate(words, 1):
                state = self.next[state][word]
                if read >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.items[at].setdefault(size, set()).add(item)
        #: Shortest match at which a state, or one that its links lead to, ends a window.
        self.alarm = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.alarm[self.link[state]] if self.link[state] else 1 << 60
            self.alarm[state] = min([above, *self.items[state]])

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return state

    def _split(self, at: int, word: bytes, state: int) -> int:
        """A state of its own for the shorter sequences of ``state`` that end a step from ``at``."""
        shorter = self._state(self.length[at] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = shorter
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges of ``words`` covered by windows, and the items that these windows are from."""
        following, link, length, alarm = self.next, self.link, self.length, self.alarm
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = matched = 0
        for i, word in enumerate(words):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = following[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            if matched >= alarm[state]:
                longest = 0
                at = state
                while at > 0:
                    for size, found in self.items[at].items():
                        if size <= matched:
                            items |= found
                            longest = max(longest, size)
                    at = link[at]
                spans.append((i + 1 - longest, i + 1))
        return merged(spans), items


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint ranges that cover the same words."""
    whole: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if whole and start <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(end, whole[-1][1]))
        else:
            whole.append((start, end))
    return whole


def _item_blocks(items: DataFrame, id_col: str, text_col: str, most_words: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """Test items in blocks of about ``most_words`` words, one at a time on the driver."""
    block, words = [], 0
    for item, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        block.append((item, text))
        words += len(normalised_words(text))
        if words >= most_words:
            yield block
            block, words = [], 0
    yield block


def _tracker(block: list, window: int, text_col: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def track(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ItemAutomaton(block, window)
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old_spans, old_items in zip(batch[text_col], batch["_spans"], batch["_items"]):
                words = normalised_words(text)
                found, of = automaton.hits(words)
                counts.append(len(words))
                if len(old_spans):
                    found = merged([*found, *zip(old_spans[::2].tolist(), old_spans[1::2].tolist())])
                spans.append([edge for span in found for edge in span])
                items.append(sorted({*old_items, *(x for x in of if x is not None)}))
            yield batch.assign(_words=counts, _spans=spans, _items=items)

    return track


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``docs`` with what they share with the test items.

    Adds ``_words`` (number of words), ``_spans`` (start and end of each hit
    range of words, in one list) and ``_items`` (ids of the items found, as
    text; an item without an id counts as a hit but is not listed).  Whole
    texts are followed word by word through an automaton of the items, without
    a shuffle.  A benchmark beyond ``automaton_words`` is followed in several
    passes.  A null text has no words.  Empty tables give no rows or no hits.
    """
    rows = docs.withColumns({
        "_words": F.lit(0).cast("long"),
        "_spans": F.array().cast("array<long>"),
        "_items": F.array().cast("array<string>"),
    })
    for number, block in enumerate(_item_blocks(items, item_id_col, item_text_col, automaton_words)):
        rows = store_for_reuse(rows, "benchmark-hits") if number else rows
        rows = rows.mapInPandas(_tracker(block, window, text_col), rows.schema)
    return rows


def _hit_words():
    return F.aggregate(
        F.sequence(F.lit(1), F.size("_spans")), F.lit(0).cast("long"),
        lambda total, i: total + F.element_at("_spans", i) * F.when(i % 2 == 0, 1).otherwise(-1),
    )


def _hit_count():
    return F.when(F.size("_spans") == 0, F.lit(0).cast("long")).otherwise(_hit_words())


def _contaminated(most_share: float):
    return (F.col("n_hit") > 0) & (F.col("n_hit") * F.lit(1 / most_share) >= F.col("_words"))


def cut_spans(text: str, spans: list[int]) -> str:
    """``text`` without the given ranges of words; a line end stands for each."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_FOLD))]
    kept, at = [], 0
    for start, end in zip(spans[::2], spans[1::2]):
        kept.append(raw[at : places[start][0]])
        at = places[end - 1][1]
    return b"\n".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, most_share: float = MOST_SHARE, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the test passages cut from every contaminated text.

    A text is contaminated when passages of test items cover ``most_share`` of
    its words or more.  Other texts stay as they are.  A document of which no
    word is left is dropped.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_spans(text, list(where)) for text, where in zip(texts, spans)], dtype=object)

    # Input columns are numbered meanwhile, as they may have any name.
    columns = [f"c{i}" for i in range(len(docs.columns))]
    text = columns[docs.columns.index(text_col)]
    found = benchmark_hits(docs.toDF(*columns), items, text_col=text, **options).withColumn("n_hit", _hit_count())
    clean = found.where(~_contaminated(most_share)).select(*columns)
    dirty = found.where(_contaminated(most_share) & (F.col("n_hit") < F.col("_words")))
    return clean.unionByName(dirty.withColumn(text, cut(text, "_spans")).select(*columns)).toDF(*docs.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document of the corpus shares with the benchmark, and whether it is contaminated."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.withColumn("n_hit", _hit_count()).select(
        "doc_id",
        F.col("_words").alias("n_words"),
        "n_hit",
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("_items"), ","), 256).alias("items_sha256"),
        _contaminated(MOST_SHARE).alias("contaminated"),
    )
