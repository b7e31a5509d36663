"""Removal of repeated passages of lines, with built-in functions only.

Every three consecutive lines form a window; a shorter text is one window of all
its lines, and so repeats only texts that equal it. A window whose lines stand
elsewhere too keeps its first occurrence, by document id and line; the lines
that later occurrences cover are merged and removed. Single lines that recur in
other surroundings, such as headings, stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """doc_id, first line and a 128-bit key for every window of three lines.

    The window of a shorter text ends with it and so begins at a negative line;
    an empty text has none.
    """
    hashed = docs.where("text <> ''").select(
        "doc_id",
        F.transform(
            F.split("text", "\n", -1),
            lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")),
        ).alias("lines"),
    )
    return hashed.select(
        "doc_id",
        F.explode(
            F.expr(
                "transform(sequence(least(0, size(lines) - 3), size(lines) - 3), i -> struct(i as line,"
                "xxhash64(get(lines, i).a, get(lines, i + 1).a, lines[i + 2].a) as a,"
                "xxhash64(get(lines, i).b, get(lines, i + 1).b, lines[i + 2].b) as b))"
            )
        ).alias("window"),
    ).select("doc_id", "window.*")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and the sorted distinct numbers of the lines that later occurrences cover."""
    windows = line_windows(docs)
    place = F.struct("doc_id", "line")
    first = (
        windows.groupBy("a", "b")
        .agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("a", "b", "first")
    )
    later = windows.join(first, ["a", "b"]).where(place > F.col("first"))
    starts = later.groupBy("doc_id").agg(F.collect_set("line").alias("starts"))
    covered = F.array_sort(
        F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(F.greatest(s, F.lit(0)), s + WINDOW_LINES - 1))))
    )
    return starts.select("doc_id", covered.alias("covered"))


def _without_covered(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows with two more columns: the numbers of their covered lines, and the text that is left."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    covered = repeated_lines(rows.where("doc_id is not null")).select(
        F.col("doc_id").alias("_covered_doc"), F.col("covered").alias("_covered")
    )
    # Bound once to a variable: in the inner expression, the text would be split again for every line.
    kept = F.transform(
        F.array(F.split(docs[text_column], "\n", -1)),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_covered")), lambda i: F.get(lines, i)
        ),
    )[0]
    left = F.when(F.col("_covered").isNull(), docs[text_column]).otherwise(F.array_join(kept, "\n"))
    return docs.join(covered, docs[id_column] == covered["_covered_doc"], "left").withColumn("_left", left)


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the lines that repeat an earlier passage of three lines or more, or an earlier shorter text.

    Returns doc_id, text, n_lines (before) and n_removed for every document.
    Lines end at line feeds and compare byte by byte, empty ones too. A null
    text stays null with 0 lines; a text of fewer than three lines goes
    if an earlier one equals it; a text that is all repeats becomes empty. Ids must be unique and not null,
    since they order occurrences; rows with a null id come back unchanged.
    Columns beside id and text are left out.
    """
    cut = _without_covered(docs, id_column, text_column)
    n_lines = F.size(F.split(docs[text_column], "\n", -1))
    return cut.select(
        docs[id_column].alias("doc_id"),
        F.col("_left").alias("text"),
        F.when(docs[text_column].isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col("_covered").isNull(), 0).otherwise(F.size("_covered")).cast("long").alias("n_removed"),
    )


def clean_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same documents and columns, with repeated passages cut from the text; see remove_repeated_lines."""
    cut = _without_covered(docs, id_column, text_column)
    return cut.select(*(F.col("_left").alias(c) if c == text_column else docs[c] for c in docs.columns))
