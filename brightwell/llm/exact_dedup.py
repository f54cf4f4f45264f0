"""Exact duplicates of whole texts, found by content hash and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwell.llm.store import dealt_out, text_or_empty, written


def one_space(text: Column) -> Column:
    """Each run of spaces and control white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def content_digest(text: Column) -> Column:
    """The text's 128-bit MD5 hash."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = content_digest,
) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after ``one_space``. ``keep_id`` is the
    smallest id of the equal texts and ``kept`` marks one row that has it, also
    where rows repeat both id and text. A null text equals the empty text. Null
    ids never win against other ids.

    Hashes are counted first; the texts then travel once, to learn their
    group's size, and only those in groups of several are compared: with the
    text of the group's smallest id, and where a hash collides, among
    themselves. Joins and pre-aggregated counts carry the work, so a text with
    very many copies is spread over tasks.
    """
    body = one_space(text_or_empty(text_col))
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body")).withColumn("digest", digest(F.col("body")))
    groups = texts.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    sized = texts.join(dealt_out(groups), "digest").select(
        "id",
        F.hex("digest").alias("digest"),
        "first_id",
        "n",
        F.sha2("body", 256).alias("text_sha256"),
        F.when(F.col("n") > 1, F.col("body")).alias("body"),
        F.monotonically_increasing_id().alias("row"),
    )
    sized = written(sized, "texts-by-hash")

    several = sized.where("n > 1")
    model = (
        several.where("id <=> first_id")
        .groupBy(F.col("digest").alias("model_digest"))
        .agg(F.min("body").alias("model"))
    )
    model = dealt_out(model)
    compared = several.join(model, several["digest"] == model["model_digest"]).select(
        "id", "row", "text_sha256", "digest", F.when(F.col("body") != F.col("model"), F.col("body")).alias("other")
    )
    key = F.concat("digest", F.coalesce(F.concat(F.lit(":"), "other"), F.lit("")))
    compared = compared.select("id", "row", "text_sha256", key.alias("same_text"))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    classes = compared.groupBy("same_text").agg(F.min(place).alias("first"), F.count("*").alias("group_size"))
    repeated = compared.join(dealt_out(classes), "same_text").select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
    single = sized.where("n = 1").select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.col("n").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return single.unionAll(repeated)
