"""Languages of documents, each taken for a mixture, by expectation maximisation.

Labelled texts give every language a distribution over character trigrams,
which tells how likely each word is in it. A document's words come from a
mixture of languages whose proportions expectation maximisation estimates. Each
further language must raise the likelihood by more than a penalty that grows
with the document: languages are taken out, smallest proportion first, as long
as their loss stays below it.

Only the labelled texts are a sample, of at most ``TRAINING_TEXTS`` for each
language. The documents to be told apart are read as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.common import free_name, whole_text
from shelfshare.operators.ranking import top_k

TRAINING_TEXTS = 3000
BUCKETS = 1 << 16
SMOOTHING = 0.5
WORD = re.compile(r"[^\W\d_]+")
ROUNDS = 12
PENALTY = 6.0  # times the logarithm of the number of words, for each further language
FAR = 12.0  # a word that a language makes less likely by more counts as this much: any text has odd words
CHUNK_CHARS = 2_000_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the log likelihood of each trigram bucket in each."""

    languages: tuple[str, ...]
    trigrams: np.ndarray  # buckets x languages


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different words of all texts, and for every word its text and its number among them."""
    found = [WORD.findall(text.lower()) for text in texts]
    number, different = pd.factorize(np.array([w for f in found for w in f], object))
    return different, np.repeat(np.arange(len(texts)), [len(f) for f in found]), number


def trigram_buckets(different: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of words with a space on both sides: their word's number and their bucket."""
    text = np.frombuffer((" " + "  ".join(different) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.cumsum((text[1:] == 32) & (text[:-1] == 32))
    mixed = (text[:-2] * np.uint64(0x9E3779B1) ^ text[1:-1]) * np.uint64(0x85EBCA77) ^ text[2:]
    bucket = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    inside = text[1:-1] != 32  # the middle of a trigram is a letter
    return np.concatenate([[0], word])[1:-1][inside], bucket[inside].astype(np.int64)


def train(docs: DataFrame, languages: str = "lang") -> LanguageModel:
    """Learn from the ``text`` of documents whose column ``languages`` isn't null."""
    labelled = docs.where(F.col(languages).isNotNull()).select("doc_id", F.col(languages).alias("language"), "text")
    chosen = top_k(labelled.select("doc_id", "language"), ["language"], [F.xxhash64("doc_id"), F.col("doc_id")],
                   TRAINING_TEXTS).select("doc_id", "language")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for language, part in rows.groupby("language"):
                different, _, number = words(part["text"].tolist())
                if len(different):
                    word, bucket = trigram_buckets(different)
                    n = np.bincount(bucket, np.bincount(number)[word], BUCKETS)
                    used = np.flatnonzero(n)
                    yield pd.DataFrame({"language": language, "bucket": used, "n": n[used].astype(np.int64)})

    counts = (labelled.withColumn("text", whole_text()).join(chosen, ["doc_id", "language"])
              .select("language", "text").mapInPandas(count, "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("language").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("n"))
              .orderBy("language").collect())  # BUCKETS numbers for each language at most
    table = np.full((BUCKETS, len(counts)), SMOOTHING)
    for i, row in enumerate(counts):
        table[row.buckets, i] += row.n
    return LanguageModel(tuple(row.language for row in counts), np.log(table / table.sum(axis=0)).astype(np.float32))


def mixtures(like: np.ndarray, text: np.ndarray, uses: np.ndarray, n_texts: int) -> np.ndarray:
    """Proportions of the languages of each text (texts x languages), 0 for those that it doesn't need.

    Each row of ``like`` is a different word of a text: its likelihood in each
    language, relative to the best one. ``text`` grows, and each text has a word.
    """
    starts = np.searchsorted(text, np.arange(n_texts))
    n_words, ones = np.add.reduceat(uses, starts), np.ones(like.shape[1])

    def fit(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions from a start of equal ones over allowed languages, and the log likelihoods."""
        part = part / part.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            joint = like * part[text]
            joint *= (uses / (joint @ ones))[:, None]
            part = np.add.reduceat(joint, starts) / n_words[:, None]
        return part, np.add.reduceat(uses * np.log((like * part[text]) @ ones), starts)

    part, fits = fit(np.ones((n_texts, like.shape[1])))
    penalty, row = PENALTY * np.log(n_words + 1), np.arange(n_texts)
    for _ in range(like.shape[1] - 1):
        smallest = np.where(part > 0, part, np.inf).argmin(axis=1)
        fewer = part > 0
        fewer[row, smallest] = False
        several = fewer.any(axis=1)
        fewer[~several] = part[~several] > 0
        refitted, worse = fit(fewer.astype(float))
        drops = several & (fits - worse < penalty)
        if not drops.any():
            break
        part[drops], fits[drops] = refitted[drops], worse[drops]
    return part


def told(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """The language proportions of each text; all 0 for a text without words."""
    part = np.zeros((len(texts), len(model.languages)))
    different, text, number = words(texts)
    if not len(text) or not model.languages:
        return part
    word, bucket = trigram_buckets(different)
    starts = np.searchsorted(word, np.arange(len(different)))
    like = np.add.reduceat(model.trigrams[bucket], starts)
    like = np.exp(np.maximum(like - like.max(axis=1, keepdims=True), -FAR))
    pair, uses = np.unique(text * len(different) + number, return_counts=True)
    with_words, own = np.unique(pair // len(different), return_inverse=True)
    part[with_words] = mixtures(like[pair % len(different)], own, uses.astype(float), len(with_words))
    return part


def with_languages(docs: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """``docs`` with the languages of every whole text.

    The new column holds ``main`` (the language of most words), ``share`` (its
    part of the words, 0 to 1), and ``languages`` with ``shares`` for all that
    the text needs, largest first.

    * Null texts and texts without any letter are ``und`` with share 0, as is
      every text if the model has learned no language.
    * Ties go to the language that sorts first.
    * Rows are untouched; if ``docs`` has the column, underscores are appended.
    """

    @F.pandas_udf("main string, share double, languages array<string>, shares array<double>")
    def tell(column: pd.Series) -> pd.DataFrame:
        ends = np.cumsum(column.str.len().to_numpy()) // CHUNK_CHARS
        parts = np.concatenate([told(model, list(part)) for _, part in column.groupby(ends)])
        rows = []
        for part in parts:
            order = np.argsort(-part, kind="stable")[:np.count_nonzero(part)]
            names = [model.languages[i] for i in order]
            rows.append((names[0] if names else UNDETERMINED, part[order[0]] if names else 0.0, names, part[order]))
        return pd.DataFrame(rows, columns=["main", "share", "languages", "shares"])

    # what counts as a letter is decided once, by Spark
    text = F.when(F.col("text").rlike(r"\p{L}"), whole_text()).otherwise("")
    return docs.withColumn(free_name(docs, into), tell(text))
