"""Toxicity scores learned by weak supervision.

Word beginnings and short words that labelled toxic texts favour become voters,
and a few patterns of hits join them. A generative label model estimates how often each
voter fires in either class and how strongly voters repeat each other; with
the given label as one more, fallible voter, it turns the votes on each
training text into a posterior label. A linear classifier learned on the
posteriors then scores whole texts.

Only the training texts are a sample, of at most ``TRAINING_TEXTS`` labelled
rows. Labels never enter a score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.common import free_name, stored, whole_text

TRAINING_TEXTS = 20_000
MAX_VOTERS = 400
STEM_LENGTHS = (4, 12)
LEAST_EVIDENCE = 14.0  # log likelihood ratio; chance favours about one in a million stems as much
LABEL_ACCURACY = 0.95


def normalised(text: Column) -> Column:
    """Lower-case words, each between spaces."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings with the weights of the linear classifier.

    A beginning that ends in a space is a whole short word.
    """

    stems: tuple[str, ...]
    weights: tuple[float, ...]  # one per stem, then one per pattern
    bias: float


def _hits(stems: tuple[str, ...], texts: pd.Series) -> np.ndarray:
    """How often each stem begins a word of each text."""
    counts = np.zeros((len(texts), len(stems)), np.float32)
    if stems:
        automaton = _automaton(stems)
        for row, text in enumerate(texts):
            for _, stem in automaton.iter(text):
                counts[row, stem] += 1
    return counts


@lru_cache(maxsize=2)
def _automaton(stems: tuple[str, ...]):
    automaton = ahocorasick.Automaton()
    for i, stem in enumerate(stems):
        automaton.add_word(" " + stem, i)
    automaton.make_automaton()
    return automaton


def _votes(counts: np.ndarray) -> np.ndarray:
    """One column per lexicon voter, then the pattern voters: several hits, many, different ones."""
    total, different = counts.sum(axis=1), (counts > 0).sum(axis=1)
    patterns = np.stack([total >= 2, total >= 4, different >= 2, different >= 3], axis=1)
    return np.hstack([counts > 0, patterns]).astype(np.float64)


def posterior_labels(votes: np.ndarray, given: np.ndarray, texts: np.ndarray,
                     rounds: int = 20) -> np.ndarray:
    """Probability of being toxic, from all votes and the given label.

    Each row stands for as many ``texts`` with equal votes and label. Voters
    that fire together within a class share their evidence: each is divided by
    the sum of its correlations with the others.
    """
    label_odds = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2 * given - 1)
    toxic = np.where(given == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    for _ in range(rounds):
        share, fires = [], []
        for of_class in (toxic * texts, (1 - toxic) * texts):
            rate = (of_class @ votes + 0.1) / (of_class.sum() + 1)
            centred = (votes - rate) / np.sqrt(rate * (1 - rate))
            together = (centred * of_class[:, None]).T @ centred / max(of_class.sum(), 1)
            share.append(np.clip(together, 0, 1).sum(axis=1).clip(1))
            fires.append(rate)
        evidence = (votes * np.log(fires[0] / fires[1])
                    + (1 - votes) * np.log((1 - fires[0]) / (1 - fires[1]))) / np.maximum(*share)
        prior = np.log(((toxic * texts).sum() + 1) / (((1 - toxic) * texts).sum() + 1))
        toxic = _probability(prior + label_odds + evidence.sum(axis=1))
    return toxic


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(votes: np.ndarray, target: np.ndarray, texts: np.ndarray, ridge: float = 0.1,
               steps: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the bias comes last."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _probability(x @ w)
        gradient = x.T @ ((p - target) * texts) + penalty * w
        curvature = (x * ((p * (1 - p) + 1e-6) * texts)[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(curvature, gradient)
    return w


def _favoured_stems(texts: DataFrame) -> tuple[str, ...]:
    """Word beginnings found mostly in toxic training texts, each at its telling length.

    A word too short for a beginning counts as a whole, with the space after it.
    """
    shortest, longest = STEM_LENGTHS
    words = F.filter(F.array_distinct(F.split("words", " ")), lambda w: w != "")
    starts = F.array_distinct(F.flatten(F.transform(words, lambda w: F.when(
        F.length(w) < shortest, F.array(F.concat(w, F.lit(" ")))).otherwise(F.transform(
            F.sequence(F.lit(shortest), F.least(F.length(w), F.lit(longest))),
            lambda n: F.substring(w, F.lit(1), n))))))
    usual = texts.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < usual < 1:
        return ()
    rate, n = F.col("toxic") / F.col("n"), F.col("n")
    evidence = n * (rate * F.log(rate / usual)
                    + (1 - rate) * F.log(F.greatest(1 - rate, F.lit(1e-9)) / (1 - usual)))
    found = (texts.select("toxic", F.explode(starts).alias("stem")).groupBy("stem")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
             .where((F.col("toxic") * 2 > n) & (evidence >= LEAST_EVIDENCE))
             .orderBy(F.desc("toxic"), "n", "stem").limit(MAX_VOTERS * 20).collect())
    uses = {r.stem: (r.toxic, r.n) for r in found}
    longer = {s[:-1]: u for s, u in sorted(uses.items(), key=lambda x: x[1])}  # the commonest child
    telling = [s for s, (toxic, n) in uses.items()
               if longer.get(s) != (toxic, n)  # else the longer one says the same
               and not (s[:-1] in uses and uses[s[:-1]] != (toxic, n)
                        and uses[s[:-1]][0] / uses[s[:-1]][1] >= toxic / n - 0.02)]
    return tuple(telling[:MAX_VOTERS])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Without labelled toxic texts the model gives every text the same low score.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("toxic", normalised(whole_text()).alias("words")))
    stems = _favoured_stems(texts)

    @F.pandas_udf("array<float>")
    def hits(words: pd.Series) -> pd.Series:
        return pd.Series(list(_hits(stems, words)))

    if not stems:
        return ToxicityModel((), (0.0,) * 4, -5.0)
    # most texts have no hit at all; equal rows meet in Spark and travel once
    rows = texts.groupBy("toxic", hits("words").alias("hits")).count().toPandas()
    votes = _votes(np.vstack(list(rows["hits"])))
    given, n = rows["toxic"].to_numpy(), rows["count"].to_numpy(np.float64)
    w = fit_linear(votes, posterior_labels(votes, given, n), n)
    return ToxicityModel(stems, tuple(w[:-1].tolist()), float(w[-1]))


def scored(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic.

    Null and empty texts count as texts without any hit. Rows and their order
    are untouched; if ``docs`` has the column already, underscores are appended.
    """

    @F.pandas_udf("double")
    def score(words: pd.Series) -> pd.Series:
        odds = _votes(_hits(model.stems, words)) @ np.array(model.weights) + model.bias
        return pd.Series(_probability(odds))

    return docs.withColumn(free_name(docs, into), score(normalised(whole_text())))
