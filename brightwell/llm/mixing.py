"""Document rates that mix a corpus to target weights of its domains."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwell.llm.store import text_bytes, text_or_empty, written
from brightwell.llm.words import SPACES, mixed, pieces

_BITS = 14
_STRENGTH = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[list(SPACES)] = 32


def trigram_buckets(text: bytes) -> np.ndarray:
    """A bucket for every run of three bytes, lower-cased."""
    found = []
    for piece in pieces(text):
        data = _LOWER[np.frombuffer(piece, np.uint8)].astype(np.uint64)
        if len(data) > 2:
            found.append(mixed(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) >> np.uint64(64 - _BITS))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


@dataclass
class DomainModel:
    """Log shares of trigram buckets in each domain, and of the domains themselves."""

    domains: list[str]
    prior: np.ndarray
    weight: np.ndarray

    def posterior(self, text: bytes) -> np.ndarray:
        """How likely each domain is. A long text counts as 64 independent trigrams."""
        found = trigram_buckets(text)
        score = self.prior.copy()
        if len(found):
            counts = np.bincount(found, minlength=1 << _BITS)
            score = score + self.weight @ counts * (min(len(found), _STRENGTH) / len(found))
        likely = np.exp(score - score.max())
        return likely / likely.sum()


def train_domains(labelled: DataFrame, text_col: str = "text", domain_col: str = "lang") -> DomainModel:
    """Naive Bayes over all labelled rows; rows whose domain is null are left out.

    Tasks count trigrams per domain, so what is shuffled and gathered depends
    on the number of domains, not of documents.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for domain, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                mine = counts.setdefault(domain, np.zeros((1 << _BITS) + 1, np.int64))
                mine[:-1] += np.bincount(trigram_buckets(text), minlength=1 << _BITS)
                mine[-1] += 1
        for domain, mine in counts.items():
            at = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays([pa.array([domain] * len(at)), pa.array(at), pa.array(mine[at])], ["domain", "bucket", "n"])

    rows = labelled.where(F.col(domain_col).isNotNull())
    rows = rows.select(F.col(domain_col).cast("string").alias("domain"), text_or_empty(text_col).alias("text"))
    sums = rows.mapInArrow(each, "domain string, bucket long, n long").groupBy("domain", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    domains = sorted(table["domain"].unique()) or ["any"]
    counts = np.zeros((len(domains), (1 << _BITS) + 1))
    np.add.at(counts, (np.searchsorted(domains, table["domain"]), table["bucket"].to_numpy(np.int64)), table["n"].to_numpy(np.int64))
    grams, docs = counts[:, :-1] + 0.5, counts[:, -1] + 1
    return DomainModel(domains, np.log(docs / docs.sum()), np.log(grams / grams.sum(axis=1, keepdims=True)))


@dataclass
class Mixture:
    """Domain model and fitted prices: a document's rate is 1 plus its posterior's price."""

    model: DomainModel
    price: np.ndarray
    lowest: float
    targets: np.ndarray
    totals: np.ndarray

    def posterior(self, text: Column) -> Column:
        model = self.model

        @F.pandas_udf("array<double>")
        def posterior(texts: pd.Series) -> pd.Series:
            return pd.Series([model.posterior((t or "").encode()) for t in texts], dtype=object)

        return posterior(F.coalesce(text.cast("string"), F.lit("")))

    def rate(self, posterior: Column) -> Column:
        return rate_of(posterior, self.price, self.lowest)


def rate_of(posterior: Column, price: np.ndarray, lowest: float) -> Column:
    """1 plus the posterior's expected price, but ``lowest`` at least."""
    prices = F.array(*(F.lit(float(p)) for p in price))
    gain = F.aggregate(F.zip_with(posterior, prices, lambda p, q: p * q), F.lit(0.0), lambda total, x: total + x)
    return F.greatest(F.lit(float(lowest)), F.lit(1.0) + gain)


def n_words(text: Column) -> Column:
    """Words in the text: the tokens that a document brings."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def copies(rate: Column, *identity: str) -> Column:
    """A whole number of copies whose mean is the rate, always the same for a document."""
    chance = F.pmod(F.xxhash64(*identity, F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(rate + chance).cast("int")


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    evenness: float = 1.0,
    keep_all: bool = False,
    text_col: str = "text",
    rounds: int = 30,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit document rates so that expected token totals per domain meet the targets.

    ``weights`` gives each domain's share; without it, shares are today's to the
    power ``1 - evenness``, so 1 makes them equal. Rates stay close to 1 and are
    never negative. The corpus keeps its number of tokens. With ``keep_all`` it
    grows instead until no domain has to shrink, and no rate is below 1.

    This is least squares by projected gradient steps over all documents: each
    round sums the tokens that the current rates give every domain, and how
    those totals answer to a change of price, over a table with one short row
    per document; the step's result is a price per domain.
    """
    lowest = 1.0 if keep_all else 0.0
    k = len(model.domains)
    start = Mixture(model, np.zeros(k), lowest, np.zeros(k), np.zeros(k))
    members = written(docs.select(n_words(F.col(text_col)).alias("n"), start.posterior(F.col(text_col)).alias("p")), "memberships")

    def totals(price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((k + 1, k))
            for batch in batches:
                if batch.num_rows:
                    n = batch.column(0).to_numpy().astype(float)
                    p = batch.column(1).flatten().to_numpy().reshape(-1, k)
                    rate = 1 + p @ price
                    found[0] += (n * np.maximum(rate, lowest)) @ p
                    found[1:] += (p * (n * (rate >= lowest))[:, None]).T @ p
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["cell", "total"])

        rows = members.mapInArrow(each, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
        found = np.zeros((k + 1) * k)
        for cell, total in rows:
            found[cell] = total
        return found[:k], found[k:].reshape(k, k)

    price = np.zeros(k)
    now, answer = totals(price)
    share = np.array([weights.get(d, 0.0) for d in model.domains]) if weights else np.maximum(now, 1e-9) ** (1 - evenness)
    share = share / max(share.sum(), 1e-12)
    size = (now[share > 0] / share[share > 0]).max(initial=0.0) if keep_all else now.sum()
    targets = share * size
    best, step = (price, now, answer), 1.0
    for _ in range(rounds):
        price, now, answer = best
        miss = targets - now
        if np.abs(miss).max() <= tolerance * max(size, 1.0) or step < 0.1:
            break
        price = price + step * np.linalg.lstsq(answer, miss, rcond=1e-9)[0]
        tried = (price, *totals(price))
        closer = np.square(targets - tried[1]).sum() < 0.99 * np.square(miss).sum()
        best, step = (tried, 1.0) if closer else (best, step / 2)
    return Mixture(model, best[0], lowest, targets, best[1])


def document_rates(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, domains, posteriors, rate, n_copies.

    A null text is empty: it brings no tokens and has the domains' prior shares.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select("id", n_words(F.col("text")).alias("n_tokens"), mixture.posterior(F.col("text")).alias("posteriors"))
    rows = rows.withColumn("rate", mixture.rate(F.col("posteriors")))
    return rows.select(
        F.col("id").alias(id_col),
        "n_tokens",
        F.array(*(F.lit(d) for d in mixture.model.domains)).alias("domains"),
        "posteriors",
        "rate",
        copies(F.col("rate"), "id").alias("n_copies"),
    )


def mixed_documents(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as its rate asks for; the columns stay."""
    names = docs.columns
    rate = mixture.rate(mixture.posterior(docs[text_col]))
    row = F.struct(*(docs[c].alias(f"c{i}") for i, c in enumerate(names)))
    repeated = docs.select(row.alias("row"), F.array_repeat(F.lit(0), copies(rate, id_col)).alias("times"))
    repeated = repeated.select("row", F.explode("times"))
    return repeated.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(names)))
