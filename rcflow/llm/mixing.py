"""Mixing of sources to target weights, cut at each source's budget.

Every document gets a hash-random key. Inside its source the documents are
taken in the order of the keys, whole passes first, then up to the word at
which the budget is spent. Only the cut matters, not the full order: prefix
sums over ranges of keys find the range that holds the cut, and only that range
is sorted. A source of any size is thus spread over many ranges, and the texts
themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rcflow.llm.staging import staged
from rcflow.llm.words import WORD, spare_name, word_count

#: Documents in one range of keys on average: what the task that finds a source's cut has to sort.
RANGE_DOCS = 4_000
_BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to a table of (``source``, ``source_size``).

    The sources, in code-point order with null last, take ``weights`` in turn
    and divide ``share`` times the total size by them. No target exceeds
    ``max_epochs`` times its source's size; what is left over goes to the
    others by weight. Ordering sources by the level at which they are full
    makes this one pass: the common level is the greatest of the levels that
    result when all sources before a point are full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    by_level = Window.orderBy("_full_at", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(by_level.rowsBetween(*_BEFORE)), F.lit(0.0))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    return (sources.withColumn("_weight", weight)
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
            .withColumn("_level", (total - before("_cap")) / (F.sum("_weight").over(everything) - before("_weight")))
            .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
            .drop("_weight", "_cap", "_full_at", "_level"))


def _cuts(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Per source: size, target, whole passes, and the key and word at which the last pass ends."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    sources = source_targets(sources, weights, share, max_epochs)
    # Whole words first: what rounds up to a full pass is one, and leaves no rest.
    sources = (sources.withColumn("_words", F.round("target").cast("long"))
               .withColumn("passes", F.expr("_words div greatest(source_size, 1)"))
               .withColumn("_rest", F.col("_words") - F.col("passes") * F.col("source_size"))
               .withColumn("_ranges", F.ceil(F.col("_docs") / RANGE_DOCS)))
    sources = staged(sources, "mix-sources")
    where = F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * F.col("_ranges"))
    rows = (sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("d.source", "key", "size", "_rest", where.alias("_range")))
    spent = F.coalesce(F.sum("_size").over(Window.partitionBy("source").orderBy("_range").rowsBetween(*_BEFORE)), F.lit(0))
    ranges = (rows.groupBy("source", "_range", "_rest").agg(F.sum("size").alias("_size"))
              .withColumn("_spent", spent)
              .where("_spent <= _rest and _rest < _spent + _size"))
    # Documents with one key (repeated rows) are cut alike.
    keys = (rows.drop("_rest").alias("r")
            .join(ranges.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r._range") == F.col("c._range")))
            .groupBy("r.source", "key", "_rest", "_spent")
            .agg(F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_same")))
    inside = F.coalesce(F.sum("_size").over(Window.partitionBy("source").orderBy("key").rowsBetween(*_BEFORE)), F.lit(0))
    last = (keys.withColumn("_left", F.col("_rest") - F.col("_spent") - inside)
            .where("0 <= _left and _left < _size")
            .select("source", F.col("key").alias("cut_key"), F.floor(F.col("_left") / F.col("_same")).alias("cut_words")))
    return (sources.alias("s").join(last.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")), "left")
            .select("s.source", "source_size", "target", "passes", "cut_key", "cut_words"))


def _key(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with how many words of each document a mix of the sources takes.

    Adds ``size`` (words), ``source_size``, ``target`` (the source's budget in
    words), ``passes`` (whole repeats of the document) and ``taken`` (words
    taken, repeats counted). ``taken`` beyond ``passes * size`` is the part of
    one more repeat; only the last document before a source's cut has less
    than the whole there. Columns of these names are replaced.

    Sources weigh ``weights`` in turn, see :func:`source_targets`. The choice
    depends on ids and ``seed`` alone, so reruns agree. Null is a source like
    any other; null or blank texts have size 0 and take nothing; rows that
    repeat an id share its key and are taken or cut alike. An empty table gives
    an empty table.
    """
    own, mix = spare_name(docs, "_key"), spare_name(docs, "_mix")
    size = word_count(F.col(text_col))
    key = _key(id_col, seed)
    sized = staged(docs.select(F.col(source_col).alias("source"), key.alias("key"), size.alias("size")), "mix-sizes")
    # Once written, the table of sources has a known size, and is sent to the documents as long as it is small.
    cuts = staged(_cuts(sized, weights, share, max_epochs), "mix-cuts").select(F.struct("*").alias(mix))
    part = (F.when(F.col(own) < F.col(f"{mix}.cut_key"), F.col("size"))
            .when(F.col(own) == F.col(f"{mix}.cut_key"), F.least("size", f"{mix}.cut_words")).otherwise(0))
    return (docs.withColumn(own, key).withColumn("size", size)
            .join(cuts, F.col(source_col).eqNullSafe(F.col(f"{mix}.source")))
            .withColumn("source_size", F.col(f"{mix}.source_size"))
            .withColumn("target", F.col(f"{mix}.target"))
            .withColumn("passes", F.col(f"{mix}.passes"))
            .withColumn("taken", F.col("passes") * F.col("size") + part)
            .drop(mix, own))


def repeated_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each repeat of a document that :func:`mix_sources` takes, its last one cut where the budget ends.

    Documents without words, which take nothing from a budget, stay once.
    """
    copy = spare_name(mixed, "_copy")
    rest = F.col("taken") - F.col("passes") * F.col("size")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("passes") + F.when(rest > 0, 1).otherwise(0))
    start = F.concat_ws("", F.slice(F.regexp_extract_all(text_col, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1,
                                    F.greatest(rest, F.lit(1)).cast("int")))
    cut = (F.col(copy) > F.col("passes")) & (rest > 0) & (rest < F.col("size"))
    return (mixed.where(copies > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), copies.cast("long"))))
            .withColumn(text_col, F.when(cut, start).otherwise(F.col(text_col)))
            .drop(copy))
