"""Secrets in texts, told from look-alikes by a random forest.

Long runs of token characters are candidates, as are short ones that are mixed
or that something is set to. A random forest learned from labelled findings
weighs a candidate's length, how often its characters change kind, how much of
it dictionary words cover, where it was found and which words stand beside it.
The fitted trees are followed by array expressions, so texts are searched by
DataFrame operations alone.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.llm.common import stored, whole_text
from shelfshare.session import scratch_path

SHORTEST = 6
LONG = 16  # a run of this length is a candidate whatever it looks like
TOKEN = rf"[A-Za-z0-9+/_\-]{{{SHORTEST},}}={{0,2}}"
# A digit, or a capital after a small letter: prose has neither.
MIXED = r"[0-9]|[a-z][A-Z]"
# What stands before a value that something is set to.
SET_TO = r"[=:]\s*[\"'`]?$"
# A run with all that stands between it and the run before.
PIECE = rf"(?s)\G.*?{TOKEN}"
# So much of the text on either side tells what a candidate is, however long its word.
NEAR_CHARS = 100
DICTIONARY_WORDS = 5000
LEAST_USES = 20
NEIGHBOUR_BUCKETS = 128
PATH_BUCKETS = 32
DEPTH = 10
# Each tree is a list of nodes. A node leads to the node ``lower`` if its feature is no larger than
# its bound, else to ``upper``; a leaf has -1 there and the share of secrets among its findings.
TREES = "array<array<struct<feature int, bound double, lower int, upper int, share double>>>"


@dataclass(frozen=True)
class SecretModel:
    """The nodes of a fitted forest in JSON (see ``TREES``), and the dictionary behind its features."""

    trees: str
    dictionary: tuple[str, ...]

    def probability(self) -> Column:
        """The mean over all trees of the share of secrets in the leaf that ``features`` lead to."""
        trees = F.from_json(F.lit(self.trees), TREES)

        def share(features: Column, tree: Column) -> Column:
            def next_node(at: Column, _: Column) -> Column:
                node = tree[at]
                lower = F.get(features, node["feature"]) <= node["bound"]
                return F.when(node["lower"] < 0, at).otherwise(F.when(lower, node["lower"]).otherwise(node["upper"]))

            return tree[F.aggregate(F.sequence(F.lit(1), F.lit(DEPTH)), F.lit(0), next_node)]["share"]

        # a list of one, so that the features are worked out once and not at every node
        return F.transform(F.array("features"), lambda features: F.aggregate(
            trees, F.lit(0.0), lambda total, tree: total + share(features, tree)) / F.size(trees))[0]


def dictionary(docs: DataFrame) -> tuple[str, ...]:
    """The words of 4 to 12 letters that the whole corpus uses most."""
    word = F.explode(F.split(F.lower(whole_text()), r"[^a-z]+"))
    common = (docs.select(word.alias("word")).where(F.length("word").between(4, 12))
              .groupBy("word").count().where(F.col("count") >= LEAST_USES)
              .orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS))
    return tuple(r.word for r in common.collect())


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every run that may be a secret, with what stands beside it and its path.

    Columns: ``doc_id``, ``word_no`` (from 0), ``run_no`` (from 0, among the runs of
    the word), ``candidate``, ``beside`` and ``path``.
    """
    previous = F.coalesce(F.get("words", F.col("word_no") - 1), F.lit(""))
    before = [F.right(F.get("words", F.col("word_no") - i), F.lit(NEAR_CHARS)) for i in (3, 2, 1)]
    after = F.left(F.get("words", F.col("word_no") + 1), F.lit(NEAR_CHARS))

    def run(piece: Column, i: Column) -> Column:
        # the run before may be the name that this one is assigned to
        start = F.concat(F.coalesce(F.get("pieces", i - 1), F.lit("")),
                         F.regexp_extract(piece, rf"(?s)^(.*?){TOKEN}", 1))
        return F.struct(F.regexp_extract(piece, TOKEN, 0).alias("candidate"),
                        F.right(start, F.lit(NEAR_CHARS)).alias("start"))

    return (docs.select("doc_id", F.col(path).cast("string").alias("path"),
                        F.split(whole_text(), r"\s+").alias("words"))
            .select("doc_id", "path", "words", F.posexplode("words").alias("word_no", "word"))
            .where((F.length("word") >= LONG) | (F.length("word") >= SHORTEST)
                   & (F.col("word").rlike(rf"{MIXED}|[=:]") | previous.rlike(SET_TO)))
            .select("doc_id", "path", "word_no", F.concat_ws(" ", *before).alias("before"), after.alias("after"),
                    F.regexp_extract_all("word", F.lit(PIECE), 0).alias("pieces"))
            .select("doc_id", "path", "word_no", "before", "after",
                    F.posexplode(F.transform("pieces", run)).alias("run_no", "run"))
            .where((F.length("run.candidate") >= LONG) | F.col("run.candidate").rlike(MIXED)
                   | F.concat_ws(" ", "before", "run.start").rlike(SET_TO))
            .select("doc_id", "path", "word_no", "run_no", "run.candidate",
                    F.lower(F.concat_ws(" ", "before", "run.start", "after")).alias("beside")))


def _measured(found: DataFrame, known: tuple[str, ...]) -> DataFrame:
    """Candidates with ``features``, the numbers that the forest reads."""
    text, n = F.col("candidate"), F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / n

    def buckets(words: Column, number: int) -> Column:
        """1 for each bucket that one of the words falls into."""
        used = F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(number)))
        return F.transform(F.sequence(F.lit(0), F.lit(number - 1)),
                           lambda i: F.array_contains(used, i).cast("double"))

    runs = F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,}"), 0)
    covered = F.aggregate(runs, F.lit(0), lambda total, run: total + F.when(
        run.isin(*known), F.length(run)).otherwise(0)) if known else F.lit(0)
    measures = F.array(
        n.cast("double"), share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"), share("[0-9]"), share("[A-Z]"),
        F.size(F.array_distinct(F.split(text, ""))) / F.least(n, F.lit(64)),
        text.rlike("^[0-9a-fA-F]*$").cast("double"), (covered / n).cast("double"))
    signs = F.regexp_replace("beside", r"([^\p{L}\p{N}\s])", " $1 ")
    # letters only, so that what is learned of a name holds for its numbered siblings
    neighbours = F.filter(F.split(signs, r"[\s\d_]+"), lambda w: w != "")
    path_words = F.filter(F.split(F.lower(F.coalesce("path", F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    return found.select("*", F.concat(measures, buckets(neighbours, NEIGHBOUR_BUCKETS),
                                      buckets(path_words, PATH_BUCKETS)).alias("features"))


def _nodes(spark: SparkSession, forest: RandomForestClassificationModel) -> str:
    """The forest's nodes in JSON, as it stores them itself."""
    path = scratch_path(spark, "secret-forest")
    forest.write().save(path)
    trees = {}
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id")
    for n in rows.collect():  # no more than the depth and number of trees allow
        trees.setdefault(n.treeID, []).append({
            "feature": n.split.featureIndex, "bound": (n.split.leftCategoriesOrThreshold or [0.0])[0],
            "lower": n.leftChild, "upper": n.rightChild, "share": n.impurityStats[1] / sum(n.impurityStats)})
    return json.dumps(list(trees.values()))


def train(findings: DataFrame, known: tuple[str, ...], trees: int = 40, seed: int = 1) -> SecretModel:
    """Learn from candidates with a column ``is_secret`` of 0 or 1; others are left out."""
    # learning passes over the findings many times
    measured = stored(_measured(findings.where("is_secret in (0, 1)"), known))
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=DEPTH, seed=seed,
                                    featureSubsetStrategy="onethird").fit(
        measured.select("is_secret", array_to_vector("features").alias("features")))
    return SecretModel(_nodes(findings.sparkSession, forest), known)


def scored(found: DataFrame, model: SecretModel) -> DataFrame:
    """Candidates with ``probability``, that of being a secret."""
    return _measured(found, model.dictionary).select(*found.columns, model.probability().alias("probability"))


def find_secrets(docs: DataFrame, model: SecretModel, path: str = "source",
                 least: float = 0.5) -> DataFrame:
    """Secrets in every whole text: ``doc_id``, ``word_no``, ``run_no``, ``secret_sha256``,
    ``length``, ``shown`` (the first four characters) and ``probability``.

    * Null and empty texts hold none; a null path tells nothing.
    * Repeated rows and repeated secrets are reported each time.
    * A secret is never copied into the result.
    """
    return scored(candidates(docs, path), model).where(F.col("probability") >= least).select(
        "doc_id", "word_no", "run_no", F.sha2("candidate", 256).alias("secret_sha256"),
        F.length("candidate").alias("length"), F.substring("candidate", 1, 4).alias("shown"), "probability")
