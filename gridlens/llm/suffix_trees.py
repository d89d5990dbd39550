"""Remove passages of words that already stand earlier in a corpus.

Prefix-partitioned suffix trees. A suffix is a run of ``length`` words; a passage repeats
where two suffixes agree to their full depth, below a deep internal node of the tree.

1. Each text yields sampled suffixes (``sampling.reaches``): the first words at a sampled
   position name the partition that all suffixes around it belong to. Copies inside one
   batch are settled there, so no key arrives more often than there are batches.
2. Partitions named once hold no repeat and end there. In the others, suffix ranges with
   equal words are settled by their earliest place.
3. Partitions with several different ranges become subtrees: their suffixes are sorted by
   word, and neighbours that agree on all ``length`` words share a deep node, whose earliest
   suffix stays. A partition with more than ``crowded`` ranges is divided by its suffixes'
   whole prefixes instead, and each node finds its earliest suffix by an aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.rolling import Rolling
from gridlens.llm.sampling import reaches
from gridlens.llm.tables import bodies, body, in_blocks, row_key, staged, word_spans

GRAM_SHARE = 0.3
SUFFIXES = "row long, doc_id {id}, name long, span long, start int, width int, at int, gone boolean"


def partition_names(length: int, gram: int):
    """Names of a partition's sampled suffixes and how often each occurs in a batch.

    Copies inside a batch count too, so the sums don't depend on where batches end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, n = np.unique(_batch_reaches(bodies(batch), length, gram)["name"], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(n)], names=["name", "n"])
    return run


def _batch_reaches(texts: list[bytes], length: int, gram: int) -> dict[str, np.ndarray]:
    parts = []
    for low, high in in_blocks(texts):
        data, starts, ends, upto = word_spans(texts[low:high])
        words = Rolling(data).spans(starts, ends)
        r = reaches(words, upto, length, gram)
        parts.append((r.text + low, r.first, r.last - r.first, r.at - r.first, r.name, r.span))
    columns = [np.concatenate(p) for p in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 6
    return dict(zip(("text", "start", "width", "at", "name", "span"), columns))


def _later(found: dict[str, np.ndarray], rank: np.ndarray) -> np.ndarray:
    """Whether an equal range stands earlier in the batch; the same id and start is no earlier."""
    ids = rank[found["text"]] if len(found["text"]) else found["text"]
    order = np.lexsort((found["start"], ids, found["span"]))
    span, place = found["span"][order], ids[order] * (1 << 32) + found["start"][order]
    new = np.diff(span, prepend=~span[:1]) != 0
    first = place[np.flatnonzero(new)][np.cumsum(new) - 1] if len(span) else place
    later = np.zeros(len(span), bool)
    later[order] = place != first
    return later


def suffixes(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _batch_reaches(bodies(batch), length, gram)
            rank = pc.rank(batch.column("doc_id"), null_placement="at_start", tiebreaker="dense").to_numpy()
            gone = _later(found, rank)
            at = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(at), batch.column("doc_id").take(at),
                 pa.array(np.where(gone, found["span"] + found["start"], found["name"])), pa.array(found["span"]),
                 *(pa.array(found[k], pa.int32()) for k in ("start", "width", "at")), pa.array(gone)],
                names=["row", "doc_id", "name", "span", "start", "width", "at", "gone"])
    return run


def segments(length: int):
    """The words of each range, cut from the texts; one text may serve many ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(bodies(batch), batch.column("ranges").to_pylist()):
                words = text.split()
                out += [r | {"words": b" ".join(words[r["start"]:r["start"] + r["width"] + length])} for r in ranges]
            fields = [*batch.schema.field("ranges").type.value_type, pa.field("words", pa.binary())]
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(fields))
    return run


def _subtrees(batch: pa.Table, length: int) -> pa.RecordBatch:
    """Suffixes that share a deep node with an earlier one, in every partition of the batch."""
    words, sizes = [], []
    for text in batch.column("words").to_pylist():
        words += (own := text.split())
        sizes.append(len(own))
    codes = np.unique(np.array(words, dtype=object), return_inverse=True)[1] if words else np.zeros(0, np.int64)
    width = batch.column("width").to_numpy()
    segment = np.repeat(np.arange(len(sizes)), width + 1)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(width + 1) - width - 1, width + 1)
    begin = (np.cumsum(sizes) - sizes)[segment] + offset
    rank = pc.rank(batch.column("doc_id").combine_chunks(), null_placement="at_start", tiebreaker="dense").to_numpy()
    place = rank[segment] * (1 << 32) + batch.column("start").to_numpy()[segment] + offset
    depth = [codes[begin + k] for k in range(length)]
    order = np.lexsort((place, *reversed(depth)))
    node = np.zeros(len(order), bool)
    node[:1] = True
    for column in depth:
        node[1:] |= np.diff(column[order]) != 0
    earliest = place[order][np.flatnonzero(node)][np.cumsum(node) - 1] if len(order) else place
    late = order[place[order] != earliest]
    return pa.RecordBatch.from_arrays(
        [batch.column("row").combine_chunks().take(pa.array(segment[late])),
         pa.array(batch.column("start").to_numpy()[segment[late]] + offset[late], pa.int32())], names=["row", "start"])


def subtrees(length: int):
    """Build the subtrees of name-sorted ranges, a few thousand ranges at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
                names = held.column("name").to_numpy()
                whole = int(np.searchsorted(names, names[-1]))
                if whole >= 2_000:
                    yield _subtrees(held.slice(0, whole), length)
                    held = held.slice(whole)
        if held is not None:
            yield _subtrees(held, length)
    return run


def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the word ranges ``gone`` of each body and join the rest by single spaces."""
    for batch in batches:
        total, removed, kept = [], [], []
        for text, ranges in zip(bodies(batch), batch.column("gone").to_pylist()):
            words = text.split()
            drop = np.zeros(len(words) + 1, np.int32)
            for r in ranges or ():
                drop[r["low"]] += 1
                drop[r["high"]] -= 1
            stay = np.cumsum(drop)[:-1] == 0
            total.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join([w for w, s in zip(words, stay) if s] if removed[-1] else words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()),
                                          pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20,
                             crowded: int = 20_000) -> DataFrame:
    """Remove every word covered by a run of ``length`` words that also starts earlier.

    Earlier is a smaller id, or the same id and an earlier start. Returns doc_id, n_words,
    n_removed and kept (the remaining words joined by single spaces), one row per input row.
    A null text has no words; a null id comes before all others; rows that repeat an id with
    the same text count as one document, so neither removes the other; an empty table gives
    an empty result; other columns are not read.
    """
    gram = max(1, int(length * GRAM_SHARE))
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("doc_id"), body(text_col).alias("body"))
    kind = docs.schema[id_col].dataType.simpleString()
    names = (texts.select("body").mapInArrow(partition_names(length, gram), "name long, n long")
             .groupBy("name").agg(F.sum("n").alias("n")).filter("n > 1"))
    shared = staged(texts.mapInArrow(suffixes(length, gram), SUFFIXES.format(id=kind)).join(names, "name", "left")
                    .filter("gone or n is not null"), "suffixes")
    known = shared.filter("gone").select("row", "start", "width")
    ranges = shared.filter("not gone")
    firsts = ranges.groupBy("name", "span").agg(
        F.min(F.struct("doc_id", "start", "row", "width", "n")).alias("one"))
    later = (ranges.join(firsts.select("span", F.col("one.doc_id").alias("first_id"), F.col("one.start").alias("first")), "span")
             .filter("not (doc_id <=> first_id and start = first)").select("row", "start", "width"))

    several = firsts.groupBy("name").count().filter("count > 1")
    pieces = (firsts.join(several, "name").select("name", "count", "one.*").groupBy("row")
              .agg(F.collect_list(F.struct("row", "doc_id", "name", "start", "width",
                                           (F.col("count") > crowded).alias("crowded"))).alias("ranges")))
    layout = f"row long, doc_id {kind}, name long, start int, width int, crowded boolean, words binary"
    parts = texts.join(pieces, "row").select("doc_id", "body", "ranges").mapInArrow(segments(length), layout)
    trees = (parts.filter("not crowded").repartition("name").sortWithinPartitions("name")
             .mapInArrow(subtrees(length), "row long, start int"))
    words = F.split(F.decode("words", "UTF-8"), " ")
    nodes = (parts.filter("crowded").select("row", "doc_id", "start", words.alias("words"),
                                            F.explode(F.sequence(F.lit(0), "width")).alias("offset"))
             .select("row", "doc_id", (F.col("start") + F.col("offset")).alias("start"),
                     F.sha2(F.concat_ws(" ", F.slice("words", F.col("offset") + 1, length)), 256).alias("node")))
    earliest = nodes.groupBy("node").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    divided = (nodes.join(earliest, "node").filter("not (doc_id <=> first.doc_id and start = first.start)")
               .select("row", "start"))
    gone = (known.unionByName(later)
            .unionByName(trees.unionByName(divided).withColumn("width", F.lit(0)))
            .groupBy("row").agg(F.collect_list(F.struct(
                F.col("start").alias("low"), (F.col("start") + F.col("width") + length).alias("high"))).alias("gone")))
    return (texts.join(gone, "row", "left").select("doc_id", "body", "gone")
            .mapInArrow(keep_words, f"doc_id {kind}, n_words long, n_removed long, kept string"))
