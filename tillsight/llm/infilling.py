"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: Texts of 100 that are cut, and cut texts of 100 that begin with their suffix.
CUT_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
SEED = 7
#: Bytes of text that leave a task in one batch, about.
BATCH_BYTES = 16_000_000


class CharacterIndex:
    """Converts places between bytes and characters of a UTF-8 text.

    Only the characters of several bytes are recorded, with the bytes that
    they and those before them take in excess of one; between them, a step is
    one byte and one character.
    """

    def __init__(self, raw: np.ndarray):
        self.places = np.flatnonzero(raw >= 0xC0)
        lead = raw[self.places]
        own = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(own)])
        self.characters = self.places - self.excess[:-1]

    def to_characters(self, at: int) -> int:
        """Characters before byte ``at``, which must not lie inside one."""
        return int(at - self.excess[np.searchsorted(self.places, at)])

    def to_bytes(self, at: int) -> int:
        """Bytes before character ``at``."""
        return int(at + self.excess[np.searchsorted(self.characters, at)])


def cut_in_three(raw: bytes, first: int, second: int, unit: str = "line") -> tuple[int, int, int, int, int]:
    """Number of units, the bytes at which prefix and middle end, and the characters of both.

    A line ends after its line feed.  With n units, ``first`` and ``second``
    modulo n + 1 are the cuts; the lesser comes first.
    """
    codes = np.frombuffer(raw, np.uint8)
    index = CharacterIndex(codes)
    if unit == "line":
        ends = np.flatnonzero(codes == 10) + 1
        edges = np.concatenate([[0], ends, [len(raw)] if not len(ends) or ends[-1] < len(raw) else []]).astype(np.int64)
        count = len(edges) - 1 if raw else 0
        a, b = (int(edges[x]) for x in sorted((first % (count + 1), second % (count + 1))))
    else:
        count = index.to_characters(len(raw))
        a, b = (index.to_bytes(x) for x in sorted((first % (count + 1), second % (count + 1))))
    head = index.to_characters(a)
    return count, a, b, head, index.to_characters(b) - head


def _transform(unit: str, marks: tuple[str, str, str], cut_percent: int, suffix_first_percent: int):
    before, after, last = (m.encode() for m in marks)

    def example(text: str | None, h1: int, h2: int, h3: int, h4: int) -> tuple:
        raw = (text or "").encode("utf-8", "surrogatepass")
        count, a, b, head, middle = cut_in_three(raw, h1, h2, unit)
        if not raw or any(m in raw for m in (before, after, last)) or h3 % 100 >= cut_percent:
            return "plain", raw, count, None, None
        if h4 % 100 < suffix_first_percent:
            return "spm", b"".join([after, raw[b:], before, raw[:a], last, raw[a:b]]), count, head, middle
        return "psm", b"".join([before, raw[:a], after, raw[b:], last, raw[a:b]]), count, head, middle

    def frame(rows: list[tuple]) -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=["doc_id", "form", "output", "units", "prefix_chars", "middle_chars"])
        made["output"] = [x.decode("utf-8", "surrogatepass") for x in made["output"]]
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text, *draws in batch[["doc_id", "text", "h1", "h2", "h3", "h4"]].itertuples(index=False, name=None):
                rows.append((doc_id, *example(text, *draws)))
                size += len(rows[-1][2])
                if size > BATCH_BYTES:
                    yield frame(rows)
                    rows, size = [], 0
            yield frame(rows)

    return transform


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    marks: tuple[str, str, str] = MARKS,
    cut_percent: int = CUT_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A training example from every row: ``doc_id, form, output, units, prefix_chars, middle_chars``.

    Whole texts are cut in two places between lines or, with ``unit="character"``, between characters.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: left as it is, because it is empty, holds a mark
    itself or was not drawn.  Cuts and forms depend on ``seed`` and the id
    alone, so rows that share an id are cut alike, as are those without one.
    A null text counts as empty.  One row per input row; no rows for an empty table.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit {unit!r}")
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *draws).mapInPandas(
        _transform(unit, marks, cut_percent, suffix_first_percent),
        f"doc_id {kind}, form string, output string, units long, prefix_chars long, middle_chars long",
    )


def restored_text(form: Column, output: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in marks), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document of the corpus is cut, with digests of its example and of the text read back from it."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    restored = restored_text(F.col("form"), F.col("output"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
