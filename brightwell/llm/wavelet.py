"""Token ids of a corpus in compressed files that answer queries without unpacking."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightwell.llm.store import text_or_empty
from brightwell.llm.tokens import encoder

_MAGIC = b"WVLT1\n"
_WORD = 64


def _zeros_first(values: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The values where the bit is 0, then those where it is 1; places are much faster here than masks."""
    return np.concatenate([values.take(np.flatnonzero(at), mode="clip") for at in (~ones, ones)])


class WaveletMatrix:
    """A sequence of token ids as one plane of bits for each binary digit.

    Plane k holds the k-th highest bit of every id, in the order that the planes
    above leave: zeros first, then ones. Counts of ones before every 64 bits
    make ``rank`` a look-up, so reading one id, counting an id up to a position
    and finding its n-th occurrence take one step for each plane.
    """

    def __init__(self, planes: list[np.ndarray], size: int):
        self.size = size
        self._bytes = planes
        self._words = [np.concatenate([p, np.zeros(-len(p) % 8 + 8, np.uint8)]).view(np.uint64) for p in planes]
        self._before = [np.concatenate([[0], np.bitwise_count(w).cumsum(dtype=np.int64)]) for w in self._words]
        self._zeros = [size - int(b[-1]) for b in self._before]

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        bits = max(int(ids.max(initial=0)).bit_length(), 1)
        left = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for k in range(bits - 1, -1, -1):
            ones = (left >> left.dtype.type(k) & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            left = _zeros_first(left, ones)
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        found = np.zeros(self.size, np.uint32 if len(self._bytes) > 16 else np.uint16)
        for k, plane in enumerate(reversed(self._bytes)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            at = np.flatnonzero(ones)
            zeros = self.size - len(at)
            whole = np.empty_like(found)
            whole[np.flatnonzero(~ones)] = found[:zeros]
            whole[at] = found[zeros:] | found.dtype.type(1 << k)
            found = whole
        return found.astype(np.uint32)

    def _ones(self, plane: int, at: int) -> int:
        """Ones in the plane before a position."""
        word, bit = divmod(at, _WORD)
        part = int(self._words[plane][word]) & ((1 << bit) - 1)
        return int(self._before[plane][word]) + part.bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        found = 0
        for k in range(len(self._words)):
            ones = self._ones(k, at)
            bit = int(self._words[k][at // _WORD]) >> (at % _WORD) & 1
            found = found << 1 | bit
            at = self._zeros[k] + ones if bit else at - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand below the last plane."""
        start = 0
        if token < 0 or token >> len(self._words):
            return 0, 0
        for k in range(len(self._words)):
            a, b = self._ones(k, start), self._ones(k, end)
            if token >> (len(self._words) - 1 - k) & 1:
                start, end = self._zeros[k] + a, self._zeros[k] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before a position, or at all."""
        start, stop = self._range(token, self.size if end is None else min(end, self.size))
        return stop - start

    def select(self, token: int, n: int) -> int:
        """Position of the token's occurrence number n, from 0."""
        start, stop = self._range(token, self.size)
        if not 0 <= n < stop - start:
            raise IndexError(n)
        at = start + n
        for k in range(len(self._words) - 1, -1, -1):
            one = token >> (len(self._words) - 1 - k) & 1
            wanted = at - self._zeros[k] if one else at
            low, high = 0, self.size
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(k, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def to_bytes(self, **labels: list[int]) -> bytes:
        """One compressed file: a line of JSON about its parts, the labels, then the planes."""
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [pack(np.asarray(v, np.int64).tobytes()) for v in labels.values()] + [pack(p.tobytes()) for p in self._bytes]
        about = {"size": self.size, "labels": list(labels), "lengths": [len(p) for p in parts]}
        return _MAGIC + json.dumps(about).encode() + b"\n" + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple["WaveletMatrix", dict[str, np.ndarray]]:
        """The matrix and the labels of a file."""
        if not data.startswith(_MAGIC):
            raise ValueError("not a wavelet matrix file")
        at = data.index(b"\n", len(_MAGIC)) + 1
        about, parts = json.loads(data[len(_MAGIC) : at]), []
        unpack = zstandard.ZstdDecompressor().decompress
        for n in about["lengths"]:
            parts.append(unpack(data[at : at + n]))
            at += n
        labels = {k: np.frombuffer(p, np.int64) for k, p in zip(about["labels"], parts)}
        return cls([np.frombuffer(p, np.uint8) for p in parts[len(labels) :]], about["size"]), labels


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, shard_tokens: int = 500_000, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, each with an end id, and write them in ascending id order.

    ``path`` becomes a folder of Parquet files, so that any storage Spark reaches
    can hold it and a failed task leaves nothing behind. Every row has a
    complete wavelet matrix file in ``data``, of about ``shard_tokens`` tokens and of
    whole documents, with labels ``doc_id``, ``no_id`` and ``n_tokens``; ``task``, ``shard`` and
    ``earlier`` (tokens of the task's shards before it) give its place. Rows with
    a null id come first; rows that repeat an id stay together in any order.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shard, earlier = TaskContext.get().partitionId(), 0, 0
        docs, ids, held = [], [], 0

        def shard_row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), np.uint32))
            data = matrix.to_bytes(doc_id=[d or 0 for d in docs], no_id=[d is None for d in docs], n_tokens=[len(i) // 4 for i in ids])
            columns = [pa.array([task], pa.int32()), pa.array([shard], pa.int32()), pa.array([earlier]), pa.array([held]), pa.array([data], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["task", "shard", "earlier", "n_tokens", "data"])

        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            for doc, found in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(texts)):
                docs.append(doc)
                ids.append(found + end)
                held += len(found) // 4 + 1
                if held >= shard_tokens:
                    yield shard_row()
                    shard, earlier = shard + 1, earlier + held
                    docs, ids, held = [], [], 0
        if docs:
            yield shard_row()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(each, "task int, shard int, earlier long, n_tokens long, data binary").write.parquet(path)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """All files with ``first``, the number of tokens in the files before each."""
    files = spark.read.parquet(path)
    tasks = files.groupBy("task").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.join(tasks.select("task", before.alias("begin")), "task").select((F.col("begin") + F.col("earlier")).alias("first"), "data")


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document in the files: id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is over
    its ids, the end id included, as little-endian unsigned 32-bit integers.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                matrix, labels = WaveletMatrix.from_bytes(data.as_py())
                ids, sizes = matrix.ids().astype("<u4"), labels["n_tokens"]
                ends = sizes.cumsum()
                checks = [zlib.crc32(ids[e - n : e]) for n, e in zip(sizes, ends)]
                doc = pa.array(labels["doc_id"], mask=labels["no_id"].astype(bool))
                columns = [doc, pa.array(first + ends - sizes), pa.array(sizes), pa.array(checks, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32"])

    rows = _shards(spark, path).mapInArrow(each, "id long, start long, n_tokens long, ids_crc32 long")
    return rows.withColumnRenamed("id", id_col)


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """(token, n): how often each token occurs in the files, read from their ranks."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                matrix, _ = WaveletMatrix.from_bytes(data.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())], ["token", "n"])

    found = spark.read.parquet(path).select("data").mapInArrow(each, "token long, n long")
    return found.groupBy("token").agg(F.sum("n").alias("n"))
