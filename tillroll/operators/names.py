"""Names that are a few typing errors apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded_name(name: Column) -> Column:
    """Lower case, without outer white space, and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def similar_names(names: DataFrame, max_edits: int) -> DataFrame:
    """name_a, name_b and edits for every pair of different names at most max_edits edits apart once folded.

    Names whose digits differ never match. A folded name is cut into one part more than
    there may be edits, so one part of it stands unchanged in any match, moved by at
    most max_edits places. Only names that share such a part, and their digits, are
    compared. names has one distinct name per row, in the column name.
    """
    text = F.col("text")
    size = F.length("text")
    rows = names.where("name is not null").select("name", folded_name(F.col("name")).alias("text"))
    rows = rows.withColumn("digits", F.regexp_replace("text", r"[^0-9]", ""))
    parts = max_edits + 1

    def cut(k: Column, length: Column) -> Column:
        return F.floor(k * length / parts).cast("int")

    def part(start: Column, k: Column, length: Column) -> Column:
        return F.substring(text, start + 1, cut(k + 1, length) - cut(k, length))

    def key(length: Column, k: Column, value: Column) -> Column:
        return F.struct(length.alias("length"), k.alias("k"), value.alias("part"))

    every = F.sequence(F.lit(0), F.lit(max_edits))
    filed = rows.withColumn("key", F.explode(F.transform(every, lambda k: key(size, k, part(cut(k, size), k, size)))))
    # The longer name of a pair, or either of two equally long ones, looks for the parts of the shorter.
    shorter = F.sequence(F.greatest(size - max_edits, F.lit(0)), size)
    places = F.sequence(F.lit(-max_edits), F.lit(max_edits))

    def parts_at(length: Column, k: Column) -> Column:
        starts = F.filter(F.transform(places, lambda moved: cut(k, length) + moved), lambda start: (start >= 0) & (start <= size))
        return F.transform(starts, lambda start: key(length, k, part(start, k, length)))

    wanted = F.flatten(F.transform(shorter, lambda length: F.flatten(F.transform(every, lambda k: parts_at(length, k)))))
    asking = rows.select(
        F.col("name").alias("other"), text.alias("other_text"), "digits", F.explode(F.array_distinct(wanted)).alias("key")
    )
    pairs = filed.join(asking, ["key", "digits"]).where("name <> other")
    near = pairs.withColumn("edits", F.levenshtein("text", "other_text", max_edits)).where("edits >= 0")
    return near.select(F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"), "edits").distinct()
