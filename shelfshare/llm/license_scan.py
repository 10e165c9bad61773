"""Licence notices in texts, found by MinHash over overlapping windows.

A text is covered by windows of six words that start at every second word, so
every shingle of five words lies in exactly one window. Each window has two
shingles and one minimum hash per band. Notices are cut into windows at every
word, and a window retrieves the notices with which it shares a band. A notice
as short as one shingle fills half a window and is retrieved with probability
``1 - 2 ** -BANDS``. A match is then verified by containment: the share of the
notice's shingles that stand in the text around the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.common import whole_text

SHINGLE_WORDS = 5
WINDOW_STEP = 2
BANDS = 12
LEAST_CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle(of: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(of, at + i) for i in range(SHINGLE_WORDS)))


def _shingles(of: Column, start: Column, end: Column) -> Column:
    """Distinct shingles that start from ``start`` up to ``end``, which must not be smaller."""
    return F.array_distinct(F.transform(F.sequence(start, end), lambda i: _shingle(of, i)))


def _bands() -> Column:
    """The minimum hash of a window's two shingles, ``first`` and ``second``, in every band."""
    # hashes are uniform, so each mask orders them anew
    masks = (F.xxhash64(F.lit(i)) for i in range(BANDS))
    return F.array(*(F.least(F.col("first").bitwiseXOR(m), F.col("second").bitwiseXOR(m)) for m in masks))


def _windows(texts: DataFrame, step: int) -> DataFrame:
    """The windows of ``words`` with their two shingles; shorter texts have none."""
    last = F.size("words") - SHINGLE_WORDS
    return (texts.where(F.size("words") >= SHINGLE_WORDS)
            .withColumn("at", F.explode(F.sequence(F.lit(0), last, F.lit(step))))
            .withColumn("first", _shingle(F.col("words"), F.col("at")))
            .withColumn("second", F.when(F.col("at") < last, _shingle(F.col("words"), F.col("at") + 1))
                        .otherwise(F.col("first"))))


def notice_bands(notices: DataFrame) -> DataFrame:
    """Band values of ``license``, ``notice`` and ``wording``, with each notice's shingles."""
    n = F.size("words")
    return (_windows(notices.select("license", "notice", words(F.col("wording")).alias("words")), 1)
            .select("license", "notice", n.alias("notice_words"), F.col("at").alias("notice_at"),
                    _shingles(F.col("words"), F.lit(0), n - SHINGLE_WORDS).alias("notice_shingles"),
                    F.explode(_bands()).alias("band"))
            .dropDuplicates(["license", "notice", "band"]))


def find_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """The licence notices in every whole text.

    ``notices`` is a short list, a few hundred at most, which every executor
    holds. Returns one row per document and notice: ``doc_id``, ``license``,
    ``notice``, ``containment`` (the best in the text) and ``first_word`` (where
    that match stands, counted from 0).

    * Null texts and those with fewer than five words hold no notice.
    * Repeated rows are reported each by itself.
    * Licences borrow each other's words. Of notices found on the same words, only
      the one that explains most of them is reported.
    * A notice with fewer than five words can't be found.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id",
                        words(whole_text()).alias("words"))
    # the text that the notice covers from its first word on, and a quarter more for insertions
    start = F.greatest(F.lit(0), F.col("at") - F.col("notice_at") - F.ceil(F.col("notice_words") / 4).cast("int"))
    length = F.ceil(F.col("notice_words") * 1.5).cast("int") + SHINGLE_WORDS
    found = (_windows(texts, WINDOW_STEP).withColumn("band", F.explode(_bands()))
             .join(F.broadcast(notice_bands(notices)), "band")
             # only this part of a text leaves the generated code of the scan
             .select("row_id", "doc_id", "license", "notice", "notice_shingles",
                     F.greatest(F.lit(0), F.col("at") - F.col("notice_at")).alias("first_word"),
                     F.slice("words", start + 1, length).alias("around")))
    there = _shingles(F.col("around"), F.lit(0), F.size("around") - SHINGLE_WORDS)
    contained = F.size(F.array_intersect("notice_shingles", there)) / F.size("notice_shingles")
    fits = F.struct(contained.alias("containment"), (-F.col("first_word")).alias("at"))
    best = (found.select("row_id", "doc_id", "license", "notice", fits.alias("m"),
                         F.size("notice_shingles").alias("n"))
            .groupBy("row_id", "doc_id", "license", "notice").agg(F.max("m").alias("m"), F.first("n").alias("n"))
            .where(F.col("m.containment") >= LEAST_CONTAINMENT))
    match = F.struct((F.col("m.containment") * F.col("n")).alias("shared"), "m.containment", "license", "notice",
                     (-F.col("m.at")).alias("first_word"), (F.col("n") + SHINGLE_WORDS - 1 - F.col("m.at")).alias("end"))

    def stands(one: Column) -> Column:
        """No better match covers most of the same words."""
        def covers(other: Column) -> Column:
            common = F.least(one["end"], other["end"]) - F.greatest(one["first_word"], other["first_word"])
            return common * 2 > F.least(one["end"] - one["first_word"], other["end"] - other["first_word"])

        return ~F.exists("matches", lambda other: (other > one) & covers(other))

    # a document has as many matches as there are notices, at most
    return (best.groupBy("row_id", "doc_id").agg(F.collect_list(match).alias("matches"))
            .select("doc_id", F.explode(F.filter("matches", stands)).alias("m"))
            .select("doc_id", "m.license", "m.notice", "m.containment", "m.first_word"))


def notice_table(spark, notices: list[tuple[str, str, str]]) -> DataFrame:
    """A list of licence, notice and wording as a DataFrame."""
    rows = (F.struct(F.lit(a).alias("license"), F.lit(b).alias("notice"), F.lit(c).alias("wording"))
            for a, b, c in notices)
    return spark.range(1).select(F.inline(F.array(*rows)))
