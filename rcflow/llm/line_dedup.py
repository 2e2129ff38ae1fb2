"""Removal of lines that many documents share: navigation, licences, signatures.

The lines of every text are exploded to hashes of their normalised form, the
documents of each hash are counted with partial sums before the shuffle, and
only the positions of lines over the threshold travel back to their text,
which is put together again from the positions that stay. Texts are shuffled
once, by document, never by line, so a line that half the corpus shares is a
single counter per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rcflow.llm.words import SPACES, ascii_lower, spare_name


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hashes(text: Column, min_chars: int) -> Column:
    """Per line the hash of its normalised form, null where that is shorter than ``min_chars``."""
    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(SPACES))
        return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))

    return F.transform(_lines(ascii_lower(text)), hashed)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared with white space stripped at both ends and A-Z
    lower-cased; lines with fewer than ``min_chars`` code points after that
    always stay. Adds ``n_lines`` (lines before) and ``n_dropped``; a column
    of one of these names is replaced, all others pass through.

    Every row is a document, also when its id or whole content repeats
    another's. A null or empty text is one empty line, which stays, so null
    becomes ``""``. A text that loses all its lines becomes ``""``. An empty
    table gives an empty table.
    """
    own, gone, split = (spare_name(docs, n) for n in ("_row", "_gone", "_lines"))
    hashes = _line_hashes(F.col(text_col), min_chars)
    # Rows with one id are told apart by their text; equal rows share the same positions.
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    shared = (docs.select(F.explode(F.array_distinct(hashes)).alias("line"))
              .where("line is not null")
              .groupBy("line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_docs).select("line"))
    dropped = (docs.select(row.alias(own), F.posexplode(hashes).alias("pos", "line"))
               .where("line is not null")
               .join(shared, "line", "left_semi")
               .groupBy(own).agg(F.collect_set("pos").alias(gone)))
    lines = F.col(split)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    text = F.when(F.col(gone).isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    joined = docs.withColumn(own, row).join(dropped, own, "left").withColumn(split, _lines(F.col(text_col)))
    return (joined.withColumn("n_lines", F.size(split).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size(gone), F.lit(0)).cast("long"))
            .withColumn(text_col, text)
            .drop(own, gone, split))
