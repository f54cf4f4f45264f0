"""Each operator applied to its whole input table, with production parameters.

Every function takes the session and a folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell.llm import (
    caps,
    exact_dedup,
    fill_in_middle,
    host_reputation,
    html_text,
    language_model,
    merkle,
    mixing,
    packing,
    quality,
    simhash,
    toxicity,
    wavelet,
)
from brightwell.llm.sampling import bounded_sample, fold
from brightwell.llm.tokens import tokenizer_path
from brightwell.workspace import new_dir, table_path

# Labelled documents that a classifier is fitted to, at most.
LABELLED_ROWS = 8000


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_dedup.exact_duplicates(spark.read.parquet(table_path(root, "documents")))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word-shingle fingerprints differ in 3 bits or fewer."""
    return simhash.near_duplicates(spark.read.parquet(table_path(root, "documents")), shingle_words=3, max_distance=3)


def quality_model(spark: SparkSession, root: str) -> quality.QualityModel:
    """Fitted to up to LABELLED_ROWS labelled documents outside the held-out third."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "quality")
    sample = bounded_sample(labels.where(fold("doc_id", 3) != 1).where("quality in (0, 1)"), "doc_id", LABELLED_ROWS)
    texts = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return quality.train(texts.join(sample, "doc_id"), "text", "quality")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a third is held out from training."""
    docs = spark.read.parquet(table_path(root, "documents"))
    score = quality.quality_score(F.col("text"), quality_model(spark, root))
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_mix_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates at which to repeat or drop documents so that every language brings equally many tokens."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = mixing.train_domains(docs, "text", "lang")
    return mixing.document_rates(docs, mixing.fit_mixture(docs, model))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of up to 1024 tokens."""
    return packing.pack(spark.read.parquet(table_path(root, "documents")), tokenizer_path())


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, and each one's number of links."""
    return caps.near_duplicate_vectors(spark.read.parquet(table_path(root, "embeddings")), similarity=0.9)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a fifth is held out from training."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "toxic")
    sample = bounded_sample(labels.where(fold("doc_id", 5) != 0).where("toxic in (0, 1)"), "doc_id", LABELLED_ROWS)
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    model = toxicity.train(docs.join(sample, "doc_id"), "text", "toxic")
    scored = toxicity.toxicity(docs, model)
    scored = scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    pages = spark.read.parquet(table_path(root, "pages"))
    return pages.select("page_id", html_text.html_text(F.col("html")).alias("text"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids in wavelet matrix files, read back from them."""
    path = new_dir(spark, "token-files")
    wavelet.write_token_files(spark.read.parquet(table_path(root, "documents")), tokenizer_path(), path, end_id=0)
    return wavelet.read_documents(spark, path)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a model learned from four fifths of them."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = language_model.train(docs.where(fold("doc_id", 5) != 1))
    scored = language_model.score(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *scored.columns[1:])


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Half of all documents rearranged for infilling; digests of each output and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(spark.read.parquet(table_path(root, "documents")))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf, its language's root, the dataset's root, and whether its proof holds.

    Each seventh document is checked with a changed length, which its proof must reveal.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    changed = F.when(fold("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    rows = docs.select(
        "doc_id",
        "lang",
        merkle.row_digest(*map(F.col, fields)).alias("leaf"),
        merkle.row_digest(*[changed if f == "n_chars" else F.col(f) for f in fields]).alias("seen_leaf"),
    )
    proofs = merkle.merkle_proofs(rows, leaf_col="leaf", group_col="lang", order_col="doc_id")
    checked = proofs.withColumn("folded_root", merkle.folded(F.col("row.seen_leaf"), F.col("steps")))
    return checked.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        merkle.proof_digest(F.col("steps")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


# Which hosts to take pages from, whatever their reputation.
URL_RULES = [
    host_reputation.Rule("net", "/", host_reputation.BLOCK),
    host_reputation.Rule("example.net", "/en/", host_reputation.ALLOW),
    host_reputation.Rule("example.com", "/de/", host_reputation.BLOCK),
    host_reputation.Rule("org", "/fr/", host_reputation.ALLOW),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take each web page, by rules and by its host's share of good pages.

    A page's path ends in the number of the document it shows. Where that document
    is labelled, the page is good if the text is of good quality and not toxic.
    """
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    document = F.regexp_extract(host_reputation.url_path(F.col("url")), r"/([0-9]+)(?:\.[a-z]+)?/?$", 1).try_cast("bigint")
    labels = spark.read.parquet(table_path(root, "labels")).groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int").alias("good")
    )
    known = pages.withColumn("document", document).join(labels.withColumnRenamed("doc_id", "document"), "document", "left")
    return host_reputation.judge_urls(known, URL_RULES)
