"""Count the tokens of texts with a compiled transducer, without forming the tokens.

A merge-type (BPE) SentencePiece model is compiled into a deterministic transducer. Its state
says which begun pieces the text's end may still belong to, and which token stood before each;
every transition carries the change in the number of tokens, which may be negative when
characters join. States are compiled when a text first needs them and kept in a hash table of
bounded size.

Texts are joined and cut into chunks of equal length that advance together, one character a
step. What a chunk does to the count is a map from the state at its entry to the state at its
exit. Each map is first worked out for the start state. Then the chunks' exits become the next
chunks' entries: where an entry differs, the map is worked out for it too, up to the point where
both runs meet in one state, which takes a few characters. This repeats until all maps compose,
however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.piece_encoding import BLANK, PieceModel
from gridlens.llm.tables import use_small_batches

CHUNK = 256
BLOCK = 1 << 19
# The table is emptied between blocks once a quarter is full; a block fills at most another half.
# A slot of the table holds a transition: its key, then the next state, then the change plus 32.
TABLE_BITS, STATE_BITS, CHANGE_BITS = 21, 21, 6
VALUE_BITS = STATE_BITS + CHANGE_BITS
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - TABLE_BITS)

# A begun piece: its characters so far, the token before it, tokens up to there less tokens so far.
Begun = tuple[str, str | None, int]


class Transducer:
    """Counts tokens of a piece model, character by character."""

    def __init__(self, path: str):
        model = PieceModel(path)
        self.pieces, self.compatible = model.ids, model.compatible
        self.beginnings = {p[:i] for p in self.pieces for i in range(1, len(p))}
        self.letters = sorted(set("".join(self.pieces)))
        n = len(self.letters)
        # characters without a piece become as many tokens as they have bytes: classes n to n + 3
        self.classes = np.full(0x110000, n + 3, np.uint16)
        self.classes[:0x10000], self.classes[:0x800], self.classes[:0x80] = n + 2, n + 1, n
        self.classes[list(map(ord, self.letters))] = np.arange(n)
        self.classes[ord(" ")] = self.blank = self.letters.index(BLANK)
        number = {c: i for i, c in enumerate(self.letters)}
        self.width = n + 4
        self.joined = np.zeros(self.width * self.width, bool)
        for piece in self.pieces:
            for a, b in zip(piece, piece[1:]):
                self.joined[number[a] * self.width + number[b]] = True
        self.clear()

    def clear(self, keep: int = 0) -> int:
        """Forget all compiled states but one; its new number."""
        kept = self.states[keep] if keep else ()
        self.states: list[tuple[Begun, ...]] = [()]
        self.numbers = {(): 0}
        self.slots = np.full(1 << TABLE_BITS, -1, np.int64)
        self.size = 0
        return self.number(kept)

    def number(self, state: tuple[Begun, ...]) -> int:
        found = self.numbers.get(state)
        if found is None:
            found = self.numbers[state] = len(self.states)
            self.states.append(state)
        return found

    def compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The state after one more character and the change in the number of tokens.

        Of the pieces that end with this character, exactly one can follow the token before it.
        """
        if symbol >= len(self.letters):
            return 0, symbol - len(self.letters) + 1
        letter = self.letters[symbol]
        begun = self.states[state] or (("", None, 0),)
        ending = [(start + letter, before, tokens) for start, before, tokens in begun if start + letter in self.pieces]
        for piece, before, tokens in ending[:-1]:
            if before is None or self.compatible(before, piece):
                break
        else:
            piece, before, tokens = ending[-1]
        change = tokens + 1
        longer = [(start + letter, b, t - change) for start, b, t in begun if start + letter in self.beginnings]
        return self.number((*longer, ("", piece, 0))), change

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes in tokens; unknown transitions are compiled first."""
        keys = states * self.width + symbols
        at = ((keys.view(np.uint64) * _MIX) >> _SHIFT).view(np.int64)
        found = self.slots[at]
        wrong = np.flatnonzero(found >> VALUE_BITS != keys)
        for probe in range(1, 4):
            found[wrong] = self.slots[at[wrong] + probe & (1 << TABLE_BITS) - 1]
            wrong = wrong[found[wrong] >> VALUE_BITS != keys[wrong]]
        if len(wrong):
            different, back = np.unique(keys[wrong], return_inverse=True)
            found[wrong] = np.array([self.transition(k) for k in different.tolist()])[back]
        return found >> CHANGE_BITS & (1 << STATE_BITS) - 1, (found & (1 << CHANGE_BITS) - 1) - (1 << CHANGE_BITS - 1)

    def transition(self, key: int) -> int:
        """The slot of a transition, found by probing, or else compiled and put into the table."""
        at = (key * int(_MIX) & (1 << 64) - 1) >> int(_SHIFT)
        while (slot := self.slots.item(at)) != -1:
            if slot >> VALUE_BITS == key:
                return slot
            at = at + 1 & (1 << TABLE_BITS) - 1
        state, change = self.compile(*divmod(key, self.width))
        self.slots[at] = slot = (key << STATE_BITS | state) << CHANGE_BITS | change + (1 << CHANGE_BITS - 1)
        self.size += 1
        return slot

    def run(self, symbols: np.ndarray, linked: np.ndarray, entry: int) -> tuple[np.ndarray, int]:
        """Change in tokens at each symbol of a block, and the state after it.

        ``linked`` says whether a piece can hold a symbol together with the one before it; where
        none can, the state starts afresh.
        """
        n = -(-len(symbols) // CHUNK)
        pad = n * CHUNK - len(symbols)
        steps = np.ascontiguousarray(np.pad(symbols, (0, pad)).reshape(n, CHUNK).T)
        links = np.ascontiguousarray(np.pad(linked, (0, pad)).reshape(n, CHUNK).T)
        after, change = np.empty((CHUNK, n), np.int64), np.empty((CHUNK, n), np.int8)
        state = np.zeros(n, np.int64)
        for k in range(CHUNK):
            state, change[k] = self.advance(state * links[k], steps[k])
            after[k] = state
        entries = np.zeros(n, np.int64)
        while True:
            wanted = np.append(entry, after[-1, :-1])
            chunk = np.flatnonzero(wanted != entries)
            if not len(chunk):
                break
            entries[chunk] = state = wanted[chunk]
            for k in range(CHUNK):
                state, change[k, chunk] = self.advance(state * links[k, chunk], steps[k, chunk])
                apart = state != after[k, chunk]
                after[k, chunk] = state
                chunk, state = chunk[apart], state[apart]
                if not len(chunk):
                    break
        last = len(symbols) - 1
        return change.T.ravel()[:len(symbols)], int(after[last % CHUNK, last // CHUNK])

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        found = np.zeros(len(texts), np.int64)
        filled = np.array([i for i, t in enumerate(texts) if t], np.int64)
        if not len(filled):
            return found
        points = np.frombuffer((" " + " ".join(filter(None, texts))).encode("utf-32-le"), np.uint32)
        symbols = self.classes[points].astype(np.int64)
        lengths = np.array([len(texts[i]) + 1 for i in filled])
        starts = np.cumsum(lengths) - lengths
        linked = np.append(False, self.joined[symbols[:-1] * self.width + symbols[1:]])
        linked[starts] = False
        changes, state = [], 0
        for low in range(0, len(symbols), BLOCK):
            part, state = self.run(symbols[low:low + BLOCK], linked[low:low + BLOCK], state)
            changes.append(part)
            if self.size > 1 << TABLE_BITS - 2:
                state = self.clear(state)
        found[filled] = np.add.reduceat(np.concatenate(changes), starts, dtype=np.int64)
        return found


@lru_cache(1)
def _transducer(path: str) -> Transducer:
    return Transducer(path)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every whole text: (doc_id, n_bytes, n_tokens), without begin and end tokens.

    A null or empty text has 0 bytes and tokens. Rows are independent: repeated rows and ids give
    repeated results, an empty table gives none, and other columns are not read. A long text is
    counted a block at a time, so memory doesn't grow with it beyond the text itself.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    spark.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(SparkFiles.get(name))
        for batch in batches:
            texts = batch.column("text")
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(transducer.count(texts.to_pylist()))],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint"))
