"""Pack tokenised documents into training sequences of a fixed length.

Best-two-fit: fill a sequence greedily with the longest pieces that fit, then take out its
smallest piece and put in two unpacked ones that fill the widened gap more tightly.

How pieces are packed depends on their lengths alone, and there are at most ``capacity``
lengths. So the plan is made from the count of pieces per length: one filled sequence is a
*pattern* of lengths, repeated as often as the counts allow. Each piece then finds its place
from its rank among the pieces of equal length. Whatever the size of the corpus, the driver
sees ``capacity`` counts and tasks see the plan, never the pieces.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import staged, use_small_batches

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WORD_START = re.compile(r"(?= \S)")
KEPT_WORDS = 300_000


class Vocabulary:
    """Byte-level token ids of texts; a task keeps the ids of the words it has met.

    A token never spans the start of a blank that stands before a word, so a text's ids are
    those of its words one after the other.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._words: dict[str, bytes] = {}

    def _new_word(self, word: str) -> bytes:
        if len(self._words) >= KEPT_WORDS:
            self._words.clear()
        out = self._words[word] = np.array(self._encoding.encode_ordinary(word), "<u4").tobytes()
        return out

    def forget(self) -> None:
        """Free the kept words, so that a worker's later tasks have the memory."""
        self._words.clear()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known, new = self._words.get, self._new_word
        return b"".join([known(w) or new(w) for w in WORD_START.split(text)]) if text else b""


@lru_cache(1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def pieces(docs: DataFrame, ranks_path: str, end_id: int, capacity: int, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Token ids of each document, closed by ``end_id``, in pieces of at most ``capacity``.

    A longer document is cut so that only its first piece may be shorter. Returns doc_id,
    piece, start (ids before it), length, ids (little-endian unsigned 32-bit), and the piece's
    place among those of equal length in its partition: ``part`` and ``nth``, from 0.
    """
    use_small_batches(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name, end = os.path.basename(ranks_path), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, seen = _vocabulary(SparkFiles.get(name)), [0] * (capacity + 1)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(low, 1000), []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = vocabulary.encode(text) + end
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(row, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                row, piece, start, length, ids = zip(*rows)
                nth = []
                for n in length:
                    nth.append(seen[n])
                    seen[n] += 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(nth, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids", "nth"])
        vocabulary.forget()

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary, nth long")
            .withColumn("part", F.spark_partition_id()))


def _fill(count: np.ndarray, capacity: int) -> list[int]:
    """One sequence: greedy filling, then two pieces in place of the smallest if they fill more."""
    left = count.copy()

    def longest(room: int) -> int:
        have = np.flatnonzero(left[:room + 1])
        return int(have[-1]) if len(have) else 0

    chosen, room = [], capacity
    while n := longest(room):
        chosen.append(n)
        left[n] -= 1
        room -= n
    smallest = chosen[-1]
    gap, best = room + smallest, (smallest, 0)
    if room and len(chosen) > 1:
        for a in np.flatnonzero(left[:gap])[::-1].tolist():
            if 2 * a < sum(best):
                break
            left[a] -= 1
            b = longest(min(a, gap - a))
            left[a] += 1
            if b and a + b > sum(best):
                best = (a, b)
                if a + b == gap:
                    break
    return chosen[:-1] + [n for n in best if n]


def plan(count: np.ndarray, capacity: int) -> np.ndarray:
    """Places for all pieces, given how many have each length.

    One row per run of places: length, rank of the first piece in it, places per sequence,
    first sequence number, offset of the first place. Ordered by length and rank.
    """
    count, used, rows, sequence = count.copy(), np.zeros_like(count), [], 0
    while count.any():
        lengths, times = np.unique(_fill(count, capacity), return_counts=True)
        repeat, offset = int((count[lengths] // times).min()), 0
        for n, k in zip(lengths[::-1].tolist(), times[::-1].tolist()):
            rows.append((n, used[n], k, sequence, offset))
            used[n] += k * repeat
            count[n] -= k * repeat
            offset += k * n
        sequence += repeat
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(found: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` of 1 to ``capacity``.

    Every row gets a place of its own, also if rows are equal; places in a sequence follow
    each other without gaps. ``found`` is read twice, so it must be a written table.
    """
    lengths = found.groupBy("part", "length").count()
    by_length = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = lengths.select("part", "length", F.coalesce(F.sum("count").over(by_length), F.lit(0)).alias("before"))
    count = np.zeros(capacity + 1, np.int64)
    for row in found.groupBy("length").count().collect():
        count[row["length"]] = row["count"]
    places = plan(count, capacity)
    keys = places[:, 0] * (1 << 48) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("before").to_numpy() + batch.column("nth").to_numpy()
            _, first, times, sequence, offset = places[np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1].T
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"sequence_id": pa.array(sequence + (rank - first) // times),
                        "offset": pa.array(offset + (rank - first) % times * length)}
            yield pa.RecordBatch.from_pydict({k: v for k, v in columns.items() if k not in ("part", "nth", "before")})

    out = [f for f in found.schema.fields if f.name not in ("part", "nth")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out) + ", sequence_id long, offset long"
    return found.join(before, ["part", "length"]).select(*[f.name for f in out], "part", "nth", "before").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int = 2, capacity: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Tokenise and pack all documents: one row per piece, with its sequence and offset.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset and, unless
    ``keep_ids`` is false, ids. A null or empty text is one piece that holds the end id.
    Repeated rows are packed as often as they occur; an empty table gives an empty result;
    other columns are not read.
    """
    cut = pieces(docs, ranks_path, end_id, capacity, id_col, text_col).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    return pack(staged(cut.select(*columns, "part", "nth"), "pieces"), capacity)
