"""Raw documents to packed training sequences, in five stages.

``run(spark, root)`` reads the documents below ``root`` and applies the stages
in order. Each one's result is written to the session's shared folder and read
again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell.llm import exact_dedup, mixing, packing, quality, queries, simhash
from brightwell.llm.store import keep_rows, written
from brightwell.llm.tokens import tokenizer_path
from brightwell.workspace import table_path

# Tells apart rows that share an id, from the first stage's result to the last duplicate filter.
ROW = "row_number"


def _order() -> Column:
    """Which row stays: smaller ids first, null last; rows of one id by their number."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts, each row with a number of its own."""
    model = queries.quality_model(spark, root)
    return docs.where(quality.quality_score(docs["text"], model) >= 0.5).withColumn(ROW, F.monotonically_increasing_id())


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each set of equal texts, with the smallest id."""
    found = exact_dedup.exact_duplicates(docs.withColumn("place", _order()), id_col="place")
    return keep_rows(docs, found.where("kept").select(f"place.{ROW}"), ROW)


def distinct_contents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, with the smallest id."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=3, id_col=ROW)
    placed = groups.join(docs.select(ROW, "doc_id"), ROW)
    first = placed.groupBy("component_id").agg(F.min(_order()).alias("place"))
    return keep_rows(docs, first.select(f"place.{ROW}"), ROW).drop(ROW)


def balanced_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of rarer languages repeated, so that languages differ less; all documents stay."""
    model = mixing.train_domains(docs, "text", "lang")
    return mixing.mixed_documents(docs, mixing.fit_mixture(docs, model, evenness=0.3, keep_all=True))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("mix of languages", balanced_languages),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
