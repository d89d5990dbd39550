"""Encode and decode text with a SentencePiece merge-type (BPE) model, exactly.

Encoding by backtracking instead of a merge queue. The encoding of a text is the only
sequence of pieces in which every two neighbours are *compatible*: merging their joined
characters again gives the same two pieces. So the pieces are read from left to right:

- an Aho-Corasick automaton finds all pieces at every position, the longest is tried first;
- a piece is taken if it is compatible with the one before it, else the next shorter one;
- a position from which nothing fits is marked in a bit field and never tried again.

A piece with a blank anywhere but in front does not exist in such models, so text falls
apart at blanks. It also falls apart between characters that no piece joins, even by way of
others, such as a letter and a comma. Each task keeps the encoding of the parts it has met.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
KEPT_WORDS = 300_000


def _joined_characters(pieces: Iterable[str]) -> set[str]:
    """The largest set of characters that pieces join, directly or by way of others."""
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        letters = set(piece) - {BLANK}
        whole = max((groups[c] for c in letters if c in groups), key=len, default=set())
        for c in letters:
            group = groups.get(c, {c})
            if group is not whole:
                whole |= group
                groups.update(dict.fromkeys(group, whole))
    return max(groups.values(), key=len, default=set())


class PieceModel:
    """The pieces of one model file, with their merge order."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        surface, self.ids, self.scores, self.byte_ids = [], {}, {}, [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                surface.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                surface.append(b"" if model.is_control(i) else " ⁇ ".encode())
            else:
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                surface.append(piece.replace(BLANK, " ").encode())
        self.surfaces = pa.array(surface, pa.large_binary())
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        joined = re.escape("".join(sorted(_joined_characters(self.ids))))
        self.parts = re.compile(f"{BLANK}*[{joined}]+|{BLANK}+[^{BLANK}{joined}]*|[^{BLANK}{joined}]+" if joined
                                else f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
        self.compatible = lru_cache(200_000)(self._compatible)
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: best score first, leftmost of equals."""
        score, none = self.scores.get, -np.inf
        parts = list(text)
        gains = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > none:
            i = gains.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def pieces(self, word: str) -> list[str]:
        """Pieces of one word by backtracking; characters without a piece stand alone."""
        options: list[list[str]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            options[end - len(piece) + 1].append(piece)
        taken: list[str] = []
        tried: list[int] = []
        at, failed, choice, last, compatible = 0, 0, -1, "", self.compatible
        while at < len(word):
            here = options[at] or [word[at]]
            for k in range(choice, -len(here) - 1, -1):
                piece = here[k]
                if not failed >> (at + len(piece)) & 1 and (not last or compatible(last, piece)):
                    taken.append(piece)
                    tried.append(k)
                    at, choice, last = at + len(piece), -1, piece
                    break
            else:
                failed |= 1 << at
                at -= len(taken.pop())
                choice, last = tried.pop() - 1, taken[-1] if taken else ""
        return taken

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as 32-bit integers, kept for the next time."""
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        if len(self.words) >= KEPT_WORDS:
            self.words.clear()
        out = self.words[word] = array("i", ids).tobytes()
        return out

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        known, encode = self.words.get, self.encode_word
        return b"".join([known(w) or encode(w) for w in self.parts.findall(BLANK + text.replace(" ", BLANK))])

    def decode(self, ids: Iterable[int]) -> str:
        ids = np.asarray(ids, np.int32)
        return self.decode_all(ids, [0, len(ids)])[0]

    def decode_all(self, ids: np.ndarray, bounds: Iterable[int]) -> list[str]:
        """Texts of consecutive runs of ids; run i lies between ``bounds`` i and i + 1."""
        joined = self.surfaces.take(pa.array(ids))
        _, offsets, data = joined.buffers()
        edges = np.frombuffer(offsets, np.int64)[bounds].tolist() if len(ids) else [0] * len(bounds)
        data = memoryview(data or b"")
        return [str(data[a + (data[a:a + 1] == b" "):b] if a < b else b"", "utf-8", "replace")
                for a, b in zip(edges, edges[1:])]


@lru_cache(1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _shared_file(spark: SparkSession, path: str) -> str:
    """Send the model file to the executors; the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text: (doc_id, ids), without begin and end ids.

    A null or empty text has no ids. Rows are independent: repeated rows give repeated
    results, and other columns are not read.
    """
    name = _shared_file(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(SparkFiles.get(name))
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                found = [model.encode(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(f) // 4 for f in found])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], names=["doc_id", "ids"])
        model.words.clear()

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {kind}, ids array<int>"))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``text``, the text that the ids stand for, to (doc_id, ids)."""
    name = _shared_file(encoded.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(SparkFiles.get(name))
        for batch in batches:
            ids = batch.column("ids")
            flat, at = ids.flatten().to_numpy(), np.cumsum([0] + [n or 0 for n in ids.value_lengths().to_pylist()])
            texts = model.decode_all(flat, at)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
