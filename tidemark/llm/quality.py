"""Reject low-quality documents at cutoffs that provably spare good ones.

Labelled documents are the holdout.  A document has one score, that of its worst signal.  For each
stratum, the cutoffs of a fixed grid are tested from the mildest on, until an exact binomial bound no
longer shows that few good documents go.  Of those that passed, the one that parts bad from good
documents best is used.  Testing in a fixed order needs no correction for the number of cutoffs; the
error chance is shared out among the strata, so the limit holds for all of them together.  Without
enough labels (86 good documents if there are four strata) a stratum has no cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import shingle_hashes
from tidemark.llm.rows import SPACE, hidden_names, shown_again, stage, with_columns_from
from tidemark.sources.files import read_table

#: Most good documents of a stratum that may be rejected, and the chance that more are.
FALSE_REJECTIONS = 0.05
ERROR_CHANCE = 0.05
#: Cutoffs tried: k / STEPS for k below STEPS.
STEPS = 64
SYMBOLS = b"#*$%&|<>"
#: Higher is worse.  Each signal is divided by a share that prose hardly reaches: a tenth of the characters
#: for symbols, half for capitals and for repeated words.  Counts are those of `text_statistics`.
SCORE = ("greatest(10 * n_symbols / greatest(word_chars, 1), 2 * n_capitals / greatest(word_chars, 1), "
         "2 * n_repeat_words / greatest(n_words, 1))")
STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "n_capitals bigint")


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in STATISTICS; a null text has no words.

    Words stand between ASCII white space.  A repeated line has a word and equals an earlier one;
    repeated words lie in a run of three words that occurs twice or more.
    """
    data = (text or "").encode()
    words = data.split()
    runs = shingle_hashes(words, 3) if len(words) >= 3 else np.zeros(0, np.uint64)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[which] > 1)
    covered[starts] += 1
    covered[starts + 3] -= 1 if len(starts) else 0
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = len(text or "") - int(kinds[list(SPACE)].sum())
    return (len(words), chars, int(kinds[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
            int((np.cumsum(covered) > 0).sum()), int(kinds[65:91].sum()))


def most_rejections(documents: int, rate: float, chance: float) -> int:
    """The most of `documents` that a cutoff may reject if its true rate is still at most `rate`.

    Exact binomial (Clopper-Pearson) bound: with a true rate above `rate`, so few rejections or fewer
    have a probability below `chance`.  -1 if even none proves nothing.
    """
    # Terms 40 standard deviations below the mean add nothing that a float holds.
    total, k = 0.0, max(0, int(documents * rate - 40 * math.sqrt(documents * rate))) - 1
    while k < documents - 1:
        log = (math.lgamma(documents + 1) - math.lgamma(k + 2) - math.lgamma(documents - k)
               + (k + 1) * math.log(rate) + (documents - k - 1) * math.log1p(-rate))
        total += math.exp(log)
        if total > chance:
            return k
        k += 1
    return k


def cutoffs(holdout: DataFrame, strata: int) -> DataFrame:
    """Per stratum, the cutoff from which on scores are rejected; null if none is safe.

    `holdout` has the labelled documents with doc_id, `stratum`, `score` and whether they are `good`;
    repeated rows count once.
    """
    step = F.floor(F.least("score", F.lit(1.0)) * STEPS).cast("int").alias("step")
    counts = holdout.select("doc_id", "stratum", "good", step).distinct().groupBy("stratum", "step", "good").count()
    chance = ERROR_CHANCE / max(strata, 1)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        bad, good = (np.bincount(part["step"], part["count"], STEPS + 1)[::-1].cumsum()[::-1]
                     for part in (rows[~rows["good"]], rows[rows["good"]]))
        allowed = most_rejections(int(good[0]), FALSE_REJECTIONS, chance)
        safe = [k for k in range(1, STEPS) if good[k] <= allowed]
        best = max(safe, key=lambda k: (bad[k] / max(bad[0], 1) - good[k] / good[0], k), default=None)
        return pd.DataFrame({"stratum": rows["stratum"][:1], "cutoff": [best and best / STEPS]})

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff double")


def judge_quality(documents: DataFrame, labels: DataFrame, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `carried` columns, the STATISTICS, base_failed and kept, per row of `documents` (doc_id, text, lang).

    base_failed: under 50 words, or over half of them in repeated runs.  Others are kept unless
    their score reaches the cutoff for their language; a null language is a stratum of its own.  Labels
    without a quality count for nothing, repeated labels of a document once.
    """
    hidden = hidden_names(carried, ["doc_id", "text"])
    needed = documents.select("doc_id", "text", *[F.col(c).alias(h) for c, h in hidden.items()], F.coalesce("lang", F.lit("")).alias("stratum"))
    counted = with_columns_from(needed, ["text"], STATISTICS, text_statistics).drop(*{"text"} - set(carried))
    judged = stage(counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
                   .withColumn("score", F.expr(SCORE)))
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).where("good is not null")
    held_out = judged.where("not base_failed").join(good, "doc_id")
    strata = judged.agg(F.count_distinct("stratum")).first()[0]
    bad = F.coalesce(F.col("score") >= F.col("cutoff"), F.lit(False))
    # Written, the cutoffs are known to be a few rows, so the documents stay where they are.
    judged = judged.join(stage(cutoffs(held_out, strata)), "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~bad)
    return shown_again(judged.drop("stratum", "cutoff", "score"), hidden)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with cutoffs learnt from the labels."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
