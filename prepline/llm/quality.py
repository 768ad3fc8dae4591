"""Quality rules by weak supervision.

Each rule looks at the counts of one document and votes good (1), bad (-1) or abstains (0).
Expectation-maximisation over the vote patterns of the whole corpus estimates how accurate
each rule is and how common good documents are, without labels.  The posterior probability
that a document is good, given all its votes, then replaces an all-rules-must-pass filter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from prepline.llm.words import split_words, window_hashes, word_hashes
from prepline.session import run_dir

MIN_WORDS = 50
REPEAT_WINDOW = 3
KEEP_PROBABILITY = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters")
# Expected share of each vote among bad and among good documents, before seeing any.
BELIEF = {-1: (0.3, 0.01), 0: (0.6, 0.7), 1: (0.1, 0.29)}
SYMBOLS = b"#*$%&|<>"


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text; NULL counts as a text without words."""
    words = split_words(text)
    joined = np.frombuffer(b"".join(words), np.uint8)
    kinds = np.bincount(joined, minlength=256)
    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    repeated = 0
    if len(windows):
        _, group, size = np.unique(windows, return_inverse=True, return_counts=True)
        again = size[group] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(REPEAT_WINDOW):
            covered[shift:shift + len(again)] |= again
        repeated = int(covered.sum())
    lines = [x for x in (text or "").encode().split(b"\n") if x.strip()]
    upper, lower = int(kinds[65:91].sum()), int(kinds[97:123].sum())
    return (len(words), int(len(joined) - kinds[128:192].sum()), int(kinds[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), repeated, upper, upper + lower)


def counts(text: Column) -> Column:
    """The counts of a text column as a struct."""

    def run(texts: pd.Series) -> pd.DataFrame:
        rows = np.array([text_counts(x) for x in texts], np.int64).reshape(-1, len(COUNTS))
        return pd.DataFrame(dict(zip(COUNTS, rows.T, strict=True)))

    return F.pandas_udf(run, StructType([StructField(x, LongType()) for x in COUNTS]))(text)


def rules() -> dict[str, Column]:
    """The voting rules over the counts: -1 bad, 1 good, 0 abstains.

    Most rules know one kind of damage and abstain where they do not find it, since the lack
    of one fault says little about others.  Rules are taken as independent given the quality,
    so words and lines that repeat, two signs of one fault, share a vote.
    """
    words, letters, chars = (F.greatest(x, F.lit(1)) for x in ("n_words", "n_letters", "word_chars"))

    def damage(found: Column) -> Column:
        return F.when(found, -1).otherwise(0)

    return {
        "symbols": damage(F.col("n_symbols") / words >= 0.15),
        "repetition": damage((F.col("n_repeat_words") / words >= 0.5) | (F.col("n_dup_lines") / words >= 0.05)),
        "capitals": damage(F.col("n_upper") / letters >= 0.4),
        "word_length": damage(~(F.col("word_chars") / words).between(2, 14)),
        "short": damage(F.col("n_words") < MIN_WORDS),
        "prose": F.when((F.col("n_words") >= 2 * MIN_WORDS) & (F.col("n_symbols") / chars <= 0.002)
                        & (F.col("n_upper") / letters <= 0.2) & (F.col("n_repeat_words") / words < 0.5), 1).otherwise(0),
    }


def fit_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Posterior probability of good per vote pattern, by expectation-maximisation.

    Rules are taken as independent given the hidden class, and have a rate of each vote for
    each class.  ``BELIEF`` counts as a tenth as many further documents: it says that votes
    are better than chance, so the two classes keep their meaning while the corpus decides
    how accurate each rule is.  One objection of a rule that errs at times does not reject a
    document for which other rules speak.
    """
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    strength = 0.1 * counts.sum() + 1
    for _ in range(steps):
        weight = np.stack([counts * (1 - good), counts * good])
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.repeat(np.log(prior)[:, None], len(patterns), axis=1)
        for vote, belief in BELIEF.items():
            cast = patterns == vote
            rate = (weight @ cast + strength * np.array(belief)[:, None]) / (weight.sum(axis=1)[:, None] + strength)
            logs += np.log(rate) @ cast.T
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return new


def posterior(counted: DataFrame) -> Column:
    """The probability that a document is good, as an expression over the columns of
    ``counted``.  The vote patterns number at most three to the power of the rules, so only
    that many rows reach the driver, whatever the size of the corpus."""
    votes = rules()
    seen = counted.select(*(v.alias(k) for k, v in votes.items())).groupBy(*votes).count().orderBy(*votes).collect()
    if not seen:
        return F.lit(None).cast("double")
    table = np.array([list(r) for r in seen], np.int64)
    chance = fit_votes(table[:, :-1], table[:, -1])
    lookup = F.create_map(*(F.lit(x) for r, p in zip(seen, chance, strict=True)
                            for x in (",".join(str(v) for v in r[:-1]), float(p))))
    return lookup[F.concat_ws(",", *(v.cast("string") for v in votes.values()))]


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def score_quality(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, probability and kept.

    ``base_failed`` marks documents under ``MIN_WORDS`` words or with more than half of the
    words in repeated three-word windows; they are never kept.  NULL and empty texts have no
    words, so they fail.  Repeated rows each get their own row; other columns are ignored.
    An empty table gives an empty result.
    """
    path = run_dir(docs.sparkSession, "quality")
    docs.select("doc_id", counts("text").alias("counts")).select("doc_id", "counts.*").write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    return (counted.withColumn("probability", posterior(counted)).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= KEEP_PROBABILITY)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, in all their columns, that ``score_quality`` keeps.

    Texts without words go, repeated rows stay or go together, and an empty table gives an
    empty result.
    """
    row = docs.select(F.struct("*").alias("row"), counts("text").alias("counts"))
    chance = posterior(docs.select(counts("text").alias("counts")).select("counts.*"))
    return (row.select("row", "counts.*").filter(~base_failed() & (chance >= KEEP_PROBABILITY)).select("row.*"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document of ``documents``."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
