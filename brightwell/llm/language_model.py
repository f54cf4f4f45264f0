"""Text probabilities from a hierarchical Pitman-Yor model of words.

Words follow contexts. A context is the word before, and has a restaurant whose
tables are customers of one parent that all share. So a word not yet seen after
another is as likely as the parent has it. Tables are sampled by Gibbs sweeps,
and probabilities averaged over them.

Counts are kept by word. Each context's tables are sampled where its own word is
kept, and their numbers are sent back to the words that follow it. A text's score
is a sum over its words and over its pairs of neighbours, each looked up by hash,
so no task needs all words or all contexts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwell.llm.store import passing_tables, settings, sliced, text_bytes, text_or_empty, whole_runs, written
from brightwell.llm.words import mixed, pieces, word_hashes

# What every task knows of words and pairs with more than this share of all tokens.
COMMON = 1 / 256
_END = np.uint64(0)
_CHUNK_BYTES = 1 << 23
# Executors hold several copies of each batch and row between Python and disk, so both are kept small.
_BATCH_BYTES = 1 << 20
_ROW_ENTRIES = 1 << 14
_ON_THE_WAY = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES), "spark.sql.parquet.compression.codec": "zstd"}
# Texts are scored in so many shares, one after the other, as their words take more disk on the way than the texts.
_SHARES = 2
_STRENGTH = 5.0
# Gibbs sweeps before tables are used.
BURN_IN = 2
SAMPLES = 4
SUMS = ("n_tokens", "n_known", "base_score", "score")


@dataclass
class Counts:
    """Words by hash, and for each of their contexts how often they followed it.

    Entries are sorted by word, then context; ``at`` is the place of their word.
    """

    word: np.ndarray
    context: np.ndarray
    count: np.ndarray
    at: np.ndarray

    @classmethod
    def merged(cls, word: np.ndarray, context: np.ndarray, count: np.ndarray) -> "Counts":
        """From a word, context and count per entry, in any order and with repeats."""
        order = np.lexsort((context, word))
        word, context = word[order], context[order]
        first = np.ones(len(order), bool)
        first[1:] = (word[1:] != word[:-1]) | (context[1:] != context[:-1])
        entries = np.flatnonzero(first)
        total = np.add.reduceat(count[order], entries) if len(entries) else np.zeros(0, np.int64)
        return cls.of_entries(word[entries], context[entries], total)

    @classmethod
    def of_entries(cls, word: np.ndarray, context: np.ndarray, count: np.ndarray) -> "Counts":
        """From the word, context and count of each entry, sorted and without repeats."""
        first = np.ones(len(word), bool)
        first[1:] = word[1:] != word[:-1]
        return cls(word[first], context, count, first.cumsum() - 1)

    def rows(self) -> np.ndarray:
        """Bounds of rows with about _ROW_ENTRIES entries each; none parts the entries of a word."""
        starts = np.flatnonzero(np.diff(self.at, prepend=-1))
        cuts = starts[np.diff(starts // _ROW_ENTRIES, prepend=0) > 0]
        return np.concatenate([[0], cuts, [len(self.at)]])

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, values, minlength=len(self.word))


@dataclass
class Totals:
    """Sizes of the whole model."""

    tokens: int
    words: int
    discount: float
    parent_discount: float
    parent_customers: float
    parent_tables: float

    def spare(self) -> float:
        """The parent's weight of a new table with one word; all words and one unknown word are equally likely."""
        return (_STRENGTH + self.parent_discount * self.parent_tables) / (self.words + 1)

    def parent(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of words with these customers and tables there."""
        return (customers - self.parent_discount * tables + self.spare()) / (_STRENGTH + self.parent_customers)

    def new_table(self, tables: np.ndarray) -> np.ndarray:
        """The weight with which contexts of so many tables ask the parent for the next word."""
        return _STRENGTH + self.discount * tables


def seat(count: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables taken by ``count`` customers of one dish each, seated one after the other.

    ``weight`` is how much a new table with the dish attracts the next customer;
    the tables there attract with their customers, each less the discount. After
    64 customers they come in groups, each a sixteenth of those seated, who find
    the tables as they were when the group came.
    """
    count = count.astype(np.int64)
    tables = np.minimum(count, 1)
    weight = np.broadcast_to(weight, count.shape)
    active, seated = np.flatnonzero(count > 1), 1
    while len(active) and seated < 64:
        mine = weight[active]
        tables[active] += random.random(len(active)) * (mine + seated - discount * tables[active]) < mine
        seated += 1
        active = active[count[active] > seated]
    while len(active):
        group = np.minimum(max(seated // 16, 1), count[active] - seated)
        mine = weight[active]
        chance = mine / (mine + seated - discount * tables[active])
        tables[active] += random.binomial(group, chance)
        seated += max(seated // 16, 1)
        active = active[count[active] > seated]
    return tables


def context_tables(context: np.ndarray, count: np.ndarray, likely: np.ndarray, totals: Totals, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of every entry at its context, those of each context in order of contexts, and the place of every entry's context.

    Tables are sums over SAMPLES sweeps. ``likely`` is the parent's probability of the entry's word.
    """
    random = np.random.default_rng(seed)
    contexts, at = np.unique(context, return_inverse=True)
    tables = np.bincount(at, minlength=len(contexts))
    own = np.zeros(len(count), np.int64)
    for k in range(BURN_IN + SAMPLES):
        seated = seat(count, totals.new_table(tables)[at] * likely, totals.discount, random)
        tables = np.bincount(at, seated, minlength=len(contexts))
        own += seated * (k >= BURN_IN)
    return own, np.bincount(at, own, minlength=len(contexts)).astype(np.int64), at


def parent_tables(kinds: np.ndarray, spare: float, discount: float, seed: int) -> np.ndarray:
    """Mean number of tables at the parent of words with so many contexts.

    Each context sends one customer for a word; those it sends later find these tables.
    """
    random = np.random.default_rng(seed)
    return sum(seat(kinds, np.float64(spare), discount, random) for _ in range(SAMPLES)) / SAMPLES


def predictions(counts: Counts, own: np.ndarray, tables: np.ndarray, above: np.ndarray, totals: Totals) -> tuple[np.ndarray, np.ndarray]:
    """The parent's probability of each word, and by what factor each entry's context raises it.

    ``own`` are the tables of the entries, ``tables`` those of their whole
    contexts, and ``above`` those of the words at the parent. The factor is on top
    of the context's probability of asking the parent.
    """
    parent = totals.parent(counts.by_word(own), above)
    return parent, 1 + (counts.count - totals.discount * own) / (totals.new_table(tables) * parent[counts.at])


def pair_hashes(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """A 48-bit hash of each word together with the word before.

    Among a billion known pairs, four of a million others are taken for one of them.
    """
    return mixed(mixed(context + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(3) + word) >> np.uint64(16)


def packed(pairs: np.ndarray) -> bytes:
    """Sorted 48-bit hashes in few bytes once compressed.

    First their lower 32 bits, then by how much the upper 16 grow: all low bytes, then all high ones.
    """
    steps = np.diff((pairs >> np.uint64(32)).astype("<u2"), prepend=np.uint16(0)).astype("<u2")
    return pairs.astype("<u4").tobytes() + steps.view(np.uint8).reshape(-1, 2).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    size = len(data) // 6
    steps = np.frombuffer(data, np.uint8, offset=4 * size).reshape(2, size).T.copy().view("<u2").ravel()
    return steps.cumsum(dtype=np.uint16).astype(np.uint64) << np.uint64(32) | np.frombuffer(data, "<u4", size)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of whole texts: word and context of every token, the text it is in, and the texts' rows (id, whether it is null).

    Every text ends with a token of its own.
    """

    def chunk():
        data = np.frombuffer(b"\n".join(parts).lower(), np.uint8)
        begins = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
        starts, words = word_hashes(data)
        part = np.searchsorted(begins, starts, side="right") - 1
        ends = np.flatnonzero(last)
        after = np.searchsorted(part, ends, side="right")
        word = np.insert(words, after, _END)
        text = np.insert(np.array(owner)[part], after, np.array(owner)[ends])
        before = np.concatenate([[_END], word[:-1]])
        return word, before, text, np.array(rows, np.int64)

    parts, last, owner, rows, size = [], [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            rows.append((doc or 0, doc is None))
            for piece in pieces(text):
                parts.append(piece)
                last.append(False)
                owner.append(len(rows) - 1)
                size += len(piece)
            last[-1] = True
            if size >= _CHUNK_BYTES or len(rows) == 30_000:
                yield chunk()
                parts, last, owner, rows, size = [], [], [], [], 0
    if rows:
        yield chunk()


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each list of numbers, which Spark passes on as they are."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(bounds, np.int64) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))])


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)


def _by_shard(shard: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by shard, and where each shard begins and ends in it."""
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def _gathered(hashes: np.ndarray, shard: np.ndarray, text: np.ndarray, shards: int) -> list[pa.Array]:
    """By shard: distinct hashes, in how many texts each is, and these texts with how often it is there.

    A hash may be in several shards, but has one for each text.
    """
    order = np.lexsort((text, hashes, shard))
    hashes, shard, text = hashes[order], shard[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (shard[1:] != shard[:-1])
    entry = new.copy()
    entry[1:] |= text[1:] != text[:-1]
    first, entries = np.flatnonzero(new), np.flatnonzero(entry)
    texts = np.diff(np.append(np.searchsorted(entries, first), len(entries))).astype(np.int16)
    times = np.diff(np.append(entries, len(order))).astype(np.int32)
    by_hash, by_text = (np.searchsorted(shard[at], np.arange(shards + 1)) for at in (first, entries))
    columns = (hashes[first], by_hash), (texts, by_hash), (text[entries].astype(np.int16), by_text), (times, by_text)
    return [_lists(*c) for c in columns]


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """All rows of each key, from batches that have them one after the other; keys may be in any order."""
    for table in whole_runs(batches, [key]):
        keys = table.column(key).to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(bounds, bounds[1:]):
            yield int(keys[start]), table.slice(start, stop - start)


_TYPES = {c: t for t, columns in {
    np.uint64: "word context pair",
    np.int64: "count own tables",
    np.int32: "text n_tokens n_known word_times pair_times",
    np.int16: "word_texts word_text pair_texts pair_text",
    np.float32: "parent gain",
    np.float64: "likely ask base_score score",
}.items() for c in columns.split()}


def _flat(table, column: str) -> np.ndarray:
    """The numbers of all lists in a column, one after the other."""
    values, parts = table.column(column), [np.zeros(0, np.uint8)]
    for chunk in values.chunks if isinstance(values, pa.ChunkedArray) else [values]:
        if len(chunk) > chunk.null_count:
            chunk = chunk.cast(pa.large_binary())
            _, offsets, data = chunk.buffers()
            offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
            parts.append(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else parts[0])
    return np.concatenate(parts).view(_TYPES[column])


def _read_counts(table) -> Counts:
    return Counts.of_entries(*(_flat(table, c) for c in ("word", "context", "count")))


_COUNTS = "shard int, part int, word binary, context binary, count binary"
_VALUES = "shard int, word binary, count binary, likely binary, ask binary, pair binary, gain binary"


@dataclass
class LanguageModel:
    """Values of words and of pairs, by shards of their hashes; common ones are in every shard."""

    packed_values: DataFrame
    shards: int
    totals: Totals
    common_words: np.ndarray
    common_pairs: np.ndarray

    @property
    def values(self) -> DataFrame:
        """The same as arrays of numbers."""

        def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _each_row(batches):
                found = {c: _flat(row, c) for c in ("word", "count", "likely", "ask", "gain")} | {"pair": unpacked(row.column("pair")[0].as_py())}
                found = {c: v.view(np.int64) if v.dtype == np.uint64 else v for c, v in found.items()}
                yield pa.RecordBatch.from_arrays([row.column("shard"), *(pa.array([v]) for v in found.values())], ["shard", *found])

        schema = "shard int, word array<long>, count array<long>, likely array<double>, ask array<double>, gain array<float>, pair array<long>"
        return self.packed_values.mapInArrow(arrays, schema)


def _each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Count the words of all ``docs`` by context and sample the restaurants' tables."""
    with settings(docs.sparkSession, _ON_THE_WAY), passing_tables(docs.sparkSession) as passing:
        return _trained(docs, id_col, text_col, passing)


def _trained(docs: DataFrame, id_col: str, text_col: str, passing: Callable[[DataFrame, str], DataFrame]) -> LanguageModel:
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rows_of(shard: np.ndarray, part: np.ndarray, word: np.ndarray, context: np.ndarray, count: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = [pa.array(v.astype(np.int32)) for v in (shard, part)] + [_lists(v, bounds) for v in (word, context, count)]
        return sliced(pa.RecordBatch.from_arrays(columns, ["shard", "part", "word", "context", "count"]), _BATCH_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, context, _, _ in _tokens(batches):
            found = Counts.merged(word, context, np.ones(len(word), np.int64))
            order, bounds = _by_shard(_shard(found.word, shards)[found.at], shards)
            yield from rows_of(np.arange(shards), np.zeros(shards), found.word[found.at][order], found.context[order], found.count[order], bounds)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, table in _runs(batches, "shard"):
            found = Counts.merged(*(_flat(table, c) for c in ("word", "context", "count")))
            bounds = found.rows()
            part = np.arange(len(bounds) - 1)
            yield from rows_of(np.full(len(part), shard), part, found.word[found.at], found.context, found.count, bounds)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    parts = rows.mapInArrow(count, _COUNTS).repartitionById(shards, "shard").sortWithinPartitions("shard")
    counts = passing(parts.mapInArrow(merge, _COUNTS), "word-counts")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in map(_read_counts, _each_row(batches)):
            kinds = found.by_word(np.ones(len(found.at)))
            some = [found.count.sum(), len(found.word), len(found.at), *((v == n).sum() for v in (found.count, kinds) for n in (1, 2))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(7)), pa.array(np.array(some, np.int64))], ["cell", "total"])

    found = dict(counts.mapInArrow(sizes, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect())
    tokens, words, entries, once, twice, one_context, two_contexts = (found.get(k, 0) for k in range(7))
    totals = Totals(tokens, words, _discount(once, twice), _discount(one_context, two_contexts), entries, words)

    spare = totals.spare()

    def above(found: Counts, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Customers and tables of words at the parent while each context has one table for each word."""
        kinds = found.by_word(np.ones(len(found.at))).astype(np.int64)
        return kinds, parent_tables(kinds, spare, totals.parent_discount, shard)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, table in _runs(batches, "shard"):
            found = _read_counts(table)
            often = found.word[found.by_word(found.count) > tokens * COMMON]
            pair = np.flatnonzero(found.count > tokens * COMMON)
            pairs = pair_hashes(found.word[found.at[pair]], found.context[pair])
            columns = [pa.array([float(above(found, shard)[1].sum())]), *(_lists(v, np.array([0, len(v)])) for v in (often, pairs))]
            yield pa.RecordBatch.from_arrays(columns, ["tables", "word", "pair"])

    found = counts.mapInArrow(common, "tables double, word binary, pair binary").toArrow()
    common_words, common_pairs = (np.sort(_flat(found, c)) for c in ("word", "pair"))
    totals.parent_tables = float(sum(found.column("tables").to_pylist()))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every entry's count, to where its context's own word is."""
        for shard, table in _runs(batches, "shard"):
            found, part = _read_counts(table), table.column("part")[0].as_py()
            likely = totals.parent(*above(found, shard))[found.at] * (found.count > 1)
            order, bounds = _by_shard(_shard(found.context, shards), shards)
            values = found.context[order], found.count[order], likely[order].astype(np.float32)
            keys = np.arange(shards), np.full(shards, shard), np.full(shards, part)
            columns = [pa.array(k.astype(np.int32)) for k in keys] + [_lists(v, bounds) for v in values]
            yield from sliced(pa.RecordBatch.from_arrays(columns, ["shard", "asker", "part", "context", "count", "parent"]), _BATCH_BYTES)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tables of every entry asked about and of its whole context, and last those of the shard's own words as contexts."""
        for shard, table in _runs(batches, "shard"):
            own, tables, at = context_tables(_flat(table, "context"), _flat(table, "count"), _flat(table, "parent").astype(float), totals, shard)
            sizes = pc.binary_length(table.column("context")).to_numpy() // 8
            bounds = np.concatenate([[0], np.cumsum(sizes), [len(at) + len(tables)]])
            to = np.append(table.column("asker").to_numpy(), shard).astype(np.int32)
            home = np.append(np.full(len(sizes), shard), shards).astype(np.int32)
            part = np.append(table.column("part").to_numpy(), 0).astype(np.int32)
            total = np.append(np.zeros(len(sizes), np.int64), tables.sum())
            values = _lists(own, np.minimum(bounds, len(own))), _lists(np.concatenate([tables[at], tables]), bounds)
            columns = [*map(pa.array, (to, home, part, total)), *values]
            yield from sliced(pa.RecordBatch.from_arrays(columns, ["shard", "home", "part", "total", "own", "tables"]), _BATCH_BYTES)

    asks = counts.mapInArrow(asked, "shard int, asker int, part int, context binary, count binary, parent binary")
    asks = asks.repartitionById(shards, "shard").sortWithinPartitions("shard", "asker", "part")
    answers = passing(asks.mapInArrow(answered, "shard int, home int, part int, total long, own binary, tables binary"), "context-tables")
    totals.parent_customers = (answers.agg(F.sum("total")).first()[0] or 0) / SAMPLES

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def everywhere(hashes: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Places of these hashes by shard and in ascending order, with common ones in each shard."""
            hot = np.isin(hashes, often)
            some, all_over = np.flatnonzero(~hot), np.flatnonzero(hot)
            shard = np.concatenate([_shard(hashes[some], shards), np.tile(np.arange(shards), len(all_over))])
            place = np.concatenate([some, np.repeat(all_over, shards)])
            order = np.lexsort((hashes[place], shard))
            return place[order], np.searchsorted(shard[order], np.arange(shards + 1))

        for shard, table in _runs(batches, "shard"):
            found, given = _read_counts(table), _flat(table, "tables") / SAMPLES
            order, _ = _by_shard(_shard(found.context, shards), shards)
            own, tables = np.empty((2, len(order)))
            own[order], tables[order] = _flat(table, "own") / SAMPLES, given[: len(order)]
            parent, gain = predictions(found, own, tables, above(found, shard)[1], totals)
            # A word is followed as often as it occurs, as every text ends with a token that begins the next.
            total = found.by_word(found.count)
            ask = totals.new_table(given[len(order) :]) / (_STRENGTH + total)
            word, bounds = everywhere(found.word, common_words)
            values = found.word[word], total[word].astype(np.int64), np.log10(parent[word]), np.log10(ask[word])
            columns = [_lists(v, bounds) for v in values]
            pairs = pair_hashes(found.word[found.at], found.context)
            pair, bounds = everywhere(pairs, common_pairs)
            pairs = pairs[pair]
            columns.append(pa.array([packed(pairs[i:j]) for i, j in zip(bounds, bounds[1:])], pa.binary()))
            columns.append(_lists(np.log10(gain[pair]).astype(np.float32), bounds))
            columns = [pa.array(np.arange(shards, dtype=np.int32)), *columns]
            yield from sliced(pa.RecordBatch.from_arrays(columns, ["shard", "word", "count", "likely", "ask", "pair", "gain"]), _BATCH_BYTES)

    both = counts.withColumn("home", F.lit(-1)).unionByName(answers.drop("total"), allowMissingColumns=True)
    both = both.repartitionById(shards, "shard").sortWithinPartitions("shard", "home", "part")
    return LanguageModel(written(both.mapInArrow(valued, _VALUES), "word-values"), shards, totals, common_words, common_pairs)


def _discount(once: float, twice: float) -> float:
    """The discount under which counts of one and two are as frequent as they are."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def _look_up(hashes: np.ndarray, known: np.ndarray, values: list[np.ndarray], otherwise: list[float]) -> list[np.ndarray]:
    """Each column's values for these hashes, given for the sorted ``known`` ones."""
    if not len(known):
        return [np.full(len(hashes), o) for o in otherwise]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    met = known[at] == hashes
    return [np.where(met, v[at], o) for v, o in zip(values, otherwise)]


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, n_known, train_tokens, base_score, score.

    ``score`` is the model's log10 probability of the text and its end,
    ``base_score`` that of its words' smoothed frequencies alone, and ``n_known``
    counts tokens that the training texts have. A null text is empty.

    Each distinct word of a chunk of texts goes to the task that has its values,
    with the texts that hold it and how often, and so does each distinct pair;
    common ones are dealt over all tasks. The chunk's sums then meet again by its
    number. ``docs`` are read once for each share of the ids.
    """
    shards, totals = model.shards, model.totals
    common_words, common_pairs = model.common_words, model.common_pairs
    base_total = np.log10(totals.tokens + 0.5 * (totals.words + 1))

    def events(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
        task = (share << 24 | TaskContext.get().partitionId()) << 32
        for k, (word, context, text, rows) in enumerate(_tokens(batches)):
            columns = []
            for hashes, often in ((word, common_words), (pair_hashes(word, context), common_pairs)):
                hot = np.isin(hashes, often)
                shard = np.where(hot, (text + k) % shards, _shard(hashes, shards))
                columns += _gathered(hashes, shard, text, shards)
            columns[4] = pa.array([packed(np.frombuffer(pairs.as_py(), np.uint64)) for pairs in columns[4]], pa.binary())
            chunk = pa.array(np.full(shards, task + k))
            # One of the chunk's rows carries its ids.
            carrier = np.where(np.arange(shards + 1) > k % shards, len(rows), 0)
            ids = pa.ListArray.from_arrays(pa.array(carrier.astype(np.int32)), pa.array(rows[:, 0], mask=rows[:, 1].astype(bool)))
            columns = [pa.array(np.arange(shards, dtype=np.int32)), *columns, chunk, ids]
            yield from sliced(pa.RecordBatch.from_arrays(columns, names), _BATCH_BYTES)

    kinds = ("word", "pair")
    names = ["shard", *(k + part for k in kinds for part in ("", "_texts", "_text", "_times")), "chunk", "ids"]
    events_schema = f"shard int, {', '.join(f'{c} binary' for c in names[1:-2])}, chunk long, ids array<long>"
    sums_schema = "chunk long, ids array<long>, text binary, n_tokens binary, n_known binary, base_score binary, score binary"

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of every text in a row, from the values in the rows of its shard before."""
        unknown = float(np.log10(totals.parent(np.zeros(1), np.zeros(1))[0]))
        shard, learned = None, []
        for row in _each_row(batches):
            if row.column("shard")[0].as_py() != shard:
                shard, learned = row.column("shard")[0].as_py(), []
                words, pairs, values, gains = np.zeros(0, np.uint64), np.zeros(0, np.uint64), [], []
            if row.column("chunk").null_count:
                learned.append((_flat(row, "word"), _flat(row, "count"), _flat(row, "likely") + _flat(row, "ask"), unpacked(row.column("pair")[0].as_py()), _flat(row, "gain")))
                continue
            if learned:
                words, count, likely, pairs, gain = map(np.concatenate, zip(*learned))
                learned, order = [], np.argsort(words)
                words, values = words[order], [count[order], likely[order]]
                order = np.argsort(pairs)
                pairs, gains = pairs[order], [gain[order]]
            found = _look_up(_flat(row, "word"), words, values, [0, unknown]), _look_up(unpacked(row.column("pair")[0].as_py()), pairs, gains, [0.0])
            (count, likely), (gain,) = ([np.repeat(v, _flat(row, k + "_texts")) for v in f] for k, f in zip(kinds, found))
            times, pair_times = (_flat(row, k + "_times") for k in kinds)
            texts, at = np.unique(np.concatenate([_flat(row, k + "_text") for k in kinds]), return_inverse=True)
            each = times, times * (count > 0), times * (np.log10(count + 0.5) - base_total)
            sums = [np.bincount(at[: len(count)], v, minlength=len(texts)) for v in each]
            sums.append(np.bincount(at, np.concatenate([times * likely, pair_times * gain]), minlength=len(texts)))
            sums = [v.astype(t) for v, t in zip(sums, (np.int32, np.int32, float, float))]
            whole = np.array([0, len(texts)])
            columns = [row.column("chunk"), row.column("ids"), *(_lists(c, whole) for c in (texts.astype(np.int32), *sums))]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "text", *SUMS])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["chunk"]):
            chunks = table.column("chunk").to_numpy()
            for chunk in np.unique(chunks):
                mine = table.slice(int(np.searchsorted(chunks, chunk)), int((chunks == chunk).sum())).combine_chunks()
                ids, text = mine.column("ids").combine_chunks().flatten(), _flat(mine, "text")
                sums = [np.bincount(text, _flat(mine, c), minlength=len(ids)) for c in SUMS]
                columns = [ids, *(pa.array(s.astype(np.int64)) for s in sums[:2]), *map(pa.array, sums[2:])]
                yield pa.RecordBatch.from_arrays(columns, ["id", *SUMS])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))

    def share_sums(share: int) -> DataFrame:
        mine = rows.where(F.pmod(F.xxhash64("id"), F.lit(_SHARES)) == share)
        found = mine.mapInArrow(lambda batches: events(batches, share), events_schema)
        both = model.packed_values.unionByName(found, allowMissingColumns=True)
        both = both.repartitionById(shards, "shard").sortWithinPartitions("shard", F.col("chunk").asc_nulls_first())
        return written(both.mapInArrow(scored, sums_schema), "text-sums")

    with settings(docs.sparkSession, _ON_THE_WAY):
        parts = reduce(DataFrame.unionByName, map(share_sums, range(_SHARES)))
    sums = parts.repartition(shards, "chunk").sortWithinPartitions("chunk").mapInArrow(joined, "id long, n_tokens long, n_known long, base_score double, score double")
    return sums.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")
