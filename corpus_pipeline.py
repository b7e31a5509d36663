"""From raw documents to training sequences, in five stages.

Every stage takes (spark, docs, base_dir) and returns what the next one reads:
toxic documents go, passages repeated across documents are cut, one document of
each group of near copies stays, documents that hold benchmark items go, and
the rest is packed into sequences of token ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.line_dedup import clean_lines
from tillroll.llm.packing import pack_documents
from tillroll.llm.queries import rank_file, read, without_toxic
from tillroll.llm.set_join import keep_one_each
from tillroll.llm.tables import discard, stored_alone


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the label table, doesn't call toxic."""
    return without_toxic(docs, read(spark, base_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document, without the passages of lines that an earlier one holds."""
    return clean_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_each(docs, shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, read(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of at most 1024 token ids."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of the documents table.

    Each stage's result is stored before the next stage, and removed after it. Documents
    with a null or empty text stay and become a lone end token. Repeated documents count as
    copies of one another. Without labels, no document is toxic; without documents, there
    are no sequences.
    """
    rows = read(spark, base_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        before, rows = rows, stored_alone(partial(stage, spark, rows, base_dir), name.replace(" ", "-"))
        if number:
            discard(before)
    return rows
