"""Toxicity scores from gradient-boosted trees over a few dense text features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import folded_words
from tillsight.session import store_for_reuse

#: Insults and words of contempt, in English, German, French and Spanish.
INSULTS = frozenset(
    """
    awful bastard bitch clown coward crap creep cretin cunt degenerate despicable dimwit dirtbag disgrace
    disgusting dumb dumbass fool freak garbage hate hideous idiot idiotic idiots imbecile jerk liar loser losers
    lowlife maggot moron moronic morons nasty parasite pathetic pig pigs psycho rat repulsive retard rubbish scum
    scumbag shit shitty sick sleazy slut stupid trash ugly useless vermin whore worthless
    abschaum arschloch blöd drecksack dumm dummkopf ekelhaft erbärmlich hurensohn idioten scheiße trottel wertlos
    abruti connard crétin dégoûtant débile imbécile minable ordure pathétique pourriture salaud stupide
    asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil mierda patético perdedor
    """.split()
)
#: Words that address the reader, in the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted ustedes vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = bytes.maketrans(b"013457@$!", b"oieastasi")
FEATURES = ("insult_density", "insults", "distinct_insults", "insults_near_you", "disguised_density", "capitals", "exclamations", "punctuation", "words", "learned_density", "learned")
#: Words between an insult and the person addressed that still count as near.
NEAR = 6

#: Labelled documents that the lexicon, the trees and their calibration learn from, at most.
TRAINING_ROWS = 20_000
#: Word beginnings that the learned lexicon holds, at most, and their lengths in characters.
LEARNED = 300
BEGINNINGS = range(3, 9)
#: Log-likelihood ratio from which a beginning is taken to be typical of toxic texts.
TYPICAL_FROM = 22.0
TOXIC_FROM = 0.3
TREES = 20
DEPTH = 3

_INSULTS = frozenset(w.encode() for w in INSULTS)
_SECOND_PERSON = frozenset(w.encode() for w in SECOND_PERSON)
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def begins_with(beginnings: frozenset[str]) -> Callable[[str], bool]:
    """Whether a word starts with one of ``beginnings``; frequent words are remembered."""
    lengths = sorted({len(x) for x in beginnings})

    @lru_cache(maxsize=1 << 16)
    def typical(word: str) -> bool:
        return any(word[:n] in beginnings for n in lengths)

    return typical


def text_features(text: str | None, typical: Callable[[str], bool] | None = None) -> list[float]:
    """Values of :data:`FEATURES` for one whole text; 0 throughout for a null or empty one.

    ``typical`` tells which words count beside the fixed lexicon.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = folded_words(raw)
    if not words:
        return [0.0] * len(FEATURES)
    at = [i for i, word in enumerate(words) if word in _INSULTS]
    near = sum(not _SECOND_PERSON.isdisjoint(words[max(i - NEAR, 0) : i + NEAR + 1]) for i in at)
    plain = folded_words(raw.translate(DISGUISES))
    disguised = max(sum(map(_INSULTS.__contains__, plain)) - len(at), 0)
    learned = sum(map(typical, text.lower().split())) if typical else 0
    letters = len(raw) - len(raw.translate(None, _LETTERS))
    return [
        len(at) / len(words),
        float(len(at)),
        float(len({words[i] for i in at})),
        near / len(words),
        disguised / len(words),
        (len(raw) - len(raw.translate(None, _CAPITALS))) / max(letters, 1),
        raw.count(b"!") / len(words),
        (len(raw) - len(raw.translate(None, _PUNCTUATION))) / len(words),
        float(len(words)),
        learned / len(words),
        float(learned),
    ]


def learned_lexicon(sample: DataFrame, most: int = LEARNED) -> frozenset[str]:
    """Word beginnings typical of toxic texts: those whose documents are toxic far more often than chance explains.

    ``sample`` has ``_text`` and ``label`` and is bounded; repeated texts count
    once.  Each task counts its own documents first, and at most ``most``
    beginnings come to the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kinds = {1.0: Counter(), 0.0: Counter()}
            for text, label in zip(batch["_text"], batch["label"]):
                kinds[label].update({word[:n] for word in (text or "").lower().split() for n in BEGINNINGS if n <= len(word)})
            toxic, clean = kinds[1.0], kinds[0.0]
            stems = list(toxic | clean)
            yield pd.DataFrame({"stem": stems, "toxic": [toxic[x] for x in stems], "clean": [clean[x] for x in stems]})

    texts = sample.select("_text", "label").dropDuplicates(["_text"])
    size, toxic = texts.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == size:
        return frozenset()
    share = toxic / size
    counted = texts.mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = 2 * (F.col("toxic") * F.log(rate / share) + F.col("clean") * F.log(F.greatest(1 - rate, F.lit(1e-12)) / (1 - share)))
    typical = counted.where((rate > 0.5) & (surprise >= TYPICAL_FROM)).orderBy(surprise.desc(), "stem").limit(most)
    return frozenset(row["stem"] for row in typical.select("stem").collect())


def with_features(docs: DataFrame, text_col: str, learned: frozenset[str]) -> DataFrame:
    """``docs`` with the array ``_features`` in place of the text."""

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        typical = begins_with(learned) if learned else None
        for texts in batches:
            yield texts.map(lambda text: text_features(text, typical))

    return docs.withColumn("_features", measure(F.col(text_col))).drop(text_col)


def fold(id_col: str):
    """Fold 0 to 3 of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % 4


HELD_OUT = 2


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS, keep: Sequence[str] = ()) -> DataFrame:
    """Toxicity of every row: ``doc_id, held_out, score``, the score being a probability, and the columns ``keep``.

    Trees learn from the labelled documents of folds 0 and 1; isotonic
    regression on those of fold 3 turns their output into probabilities.  Fold
    2 is held out.  At most ``training_rows`` labelled documents are used, drawn by
    a hash of their ids.  Only features of the text enter a score.  Labels other than 0 and 1
    are ignored.  Without labels of both kinds, the score is the share of
    insults among the words.  Null and empty texts score like any text without
    features.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"), *keep)
    drawn = (
        labels.where(F.col("toxic").isin(0, 1) & (fold("doc_id") != HELD_OUT))
        .select("doc_id", F.col("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    sample = store_for_reuse(texts.drop(*keep).join(F.broadcast(drawn), "doc_id"), "toxicity-sample")  # training_rows at most
    learned = learned_lexicon(sample.where(fold("doc_id") < HELD_OUT))
    sample = store_for_reuse(with_features(sample, "_text", learned), "toxicity-sample").withColumn("features", array_to_vector("_features"))
    taught, checked = (sample.where(part).coalesce(4) for part in (fold("doc_id") < HELD_OUT, fold("doc_id") > HELD_OUT))
    kinds = [part.agg(F.min("label"), F.max("label")).first() for part in (taught, checked)]
    measured = with_features(texts, "_text", learned)
    rows = measured.select("doc_id", (fold("doc_id") == HELD_OUT).alias("held_out"), "_features", *keep)
    if any((low, high) != (0.0, 1.0) for low, high in kinds):
        return rows.select("doc_id", "held_out", F.element_at("_features", 1).alias("score"), *keep)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, minInstancesPerNode=5, seed=42).fit(taught)
    raw = vector_to_array("probability")[1].alias("raw")
    steps = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(trees.transform(checked).select("label", raw))
    judged = trees.transform(rows.withColumn("features", array_to_vector("_features"))).select("doc_id", "held_out", raw, *keep)
    # Calibration is flat between steps; a trace of the trees' own output keeps the order there.
    return steps.transform(judged).select("doc_id", "held_out", (0.99 * F.col("calibrated") + 0.01 * F.col("raw")).alias("score"), *keep)


def drop_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that score ``toxic_from`` or more.

    Rows with a null or empty text stay, unless the learned trees hold such
    texts to be toxic.  An empty table stays empty.
    """
    whole = docs.withColumn("_whole", F.struct(*docs.columns))
    scored = score_toxicity(whole, labels, id_col=id_col, keep=["_whole"], **options)
    return scored.where(F.col("score") < toxic_from).select("_whole.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document of the corpus, and whether it counts as toxic."""
    scored = score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
