"""The text jobs over the corpus tables, each taking (spark, base_dir)."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import contained_items
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.main_text import extract_main_text
from tillroll.llm.near_vectors import link_vectors
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import find_personal_data
from tillroll.llm.set_join import link_similar
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.llm.token_counts import section_token_counts
from tillroll.llm.toxicity import chain_column, predict_chain, train_chain
from tillroll.llm.url_rules import judge_urls
from tillroll.workspace import shared_root

#: Categories of the label table, in chain order: what marks poor text also helps to judge toxic text.
TOXICITY_CHAIN = ("low_quality", "toxic")
#: The longest fitting rule decides on a URL; each holds for its host and all subdomains.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Kinds of personal data that a listed pattern defines.
LISTED_KINDS = ("email", "ip", "card", "phone")
#: Probability from which a document counts as toxic.
TOXIC_FROM = 0.5


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def rank_file() -> str:
    """Ranks of the 50k byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids in place of the ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            bounds = tokens.offsets.to_numpy()
            ids = tokens.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.array(sums, np.int64))], names=[*kept, "ids_crc32"])

    kept = [name for name in packed.columns if name != "tokens"]
    return packed.mapInArrow(digest, ", ".join(f"{name} long" for name in [*kept, "ids_crc32"]))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies among the training sequences."""
    return with_checksums(pack_documents(read(spark, base_dir, "documents"), rank_file()))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found."""
    return contained_items(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def lines_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one holds."""
    return remove_repeated_lines(read(spark, base_dir, "documents"))


def quality_labels(labels: DataFrame) -> DataFrame:
    """The label table with one 0/1 column per category of the chain."""
    return labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), "toxic")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it counts as toxic."""
    return toxic_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores documents with a chain trained on those of them that are labelled."""
    shared_root(docs.sparkSession)
    chain = train_chain(docs, quality_labels(labels), TOXICITY_CHAIN)
    return predict_chain(docs, chain, TOXICITY_CHAIN).withColumn("is_toxic", F.col("p_toxic") >= TOXIC_FROM)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns, that the chain doesn't call toxic."""
    shared_root(docs.sparkSession)
    chain = train_chain(docs, quality_labels(labels), TOXICITY_CHAIN)
    return docs.where(F.get(chain_column(chain, docs["text"]), F.lit(len(chain) - 1)) < TOXIC_FROM)


def tokens_per_section(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document, each counted once."""
    return section_token_counts(read(spark, base_dir, "documents"), rank_file())


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document among those that share 85 % of their four-word shingles."""
    return link_similar(read(spark, base_dir, "documents"), shingle=4, percent=85)


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every embedding among those of cosine 0.95 or more, and how many it is linked with."""
    return link_vectors(read(spark, base_dir, "embeddings"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read(spark, base_dir, "pages"), URL_RULES)


def bytes_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand elsewhere too, as a digest."""
    cut = remove_repeats(read(spark, base_dir, "documents"), least=400)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["to"] - run["from"])
    return cut.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read(spark, base_dir, "pages"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the listed patterns' spans, and all spans as text."""

    def as_text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(listed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.filter("spans", lambda s: s["listed"])
    return find_personal_data(read(spark, base_dir, "documents")).select(
        "doc_id",
        *map(count, LISTED_KINDS),
        F.sha2(as_text(listed), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
