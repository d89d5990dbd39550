"""Remove long byte strings that occur more than once in a corpus.

External induced sorting, shared out over Spark. Sorting every suffix of a corpus is not
affordable, and not needed: a sample of suffixes decides for the others.

1. Each text yields *sampled suffixes*, at least one inside every window of ``length``
   bytes, picked by content. A suffix tuple carries the hash of its first bytes (its name)
   and the reach of window starts that depend on it.
2. Tuples meet by name through Spark's disk-backed shuffle. A name that occurs once ends
   there. If all tuples of a name cover equal bytes, every window of theirs repeats.
3. Only names with differing surroundings need an order. Spark's external sort puts their
   suffixes in byte order; common-prefix lengths of neighbours then give the groups that
   agree on the right, and the windows that start further left are induced from those one
   byte at a time: (next byte to the left, class of the suffix after it).

No text is held by more than one task at a time, and no group of equal suffixes is
collected: copies are counted before they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.sampling import reaches
from gridlens.llm.tables import bodies, body, in_blocks, row_key, staged, use_small_batches

CROWDED = 20_000
TUPLES = "row long, name long, span long, width int, at int, starts array<int>"


def suffix_tuples(length: int, gram: int):
    """Tuples of a partition's texts; a span that recurs inside one text is one tuple."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = bodies(batch), batch.column("row").to_numpy()
            for low, high in in_blocks(texts):
                data = np.frombuffer(b"".join(texts[low:high]), np.uint8)
                r = reaches(data, np.cumsum([len(t) for t in texts[low:high]]), length, gram)
                order = np.lexsort((r.first, r.span, r.text))
                text, span = r.text[order], r.span[order]
                new = np.flatnonzero(np.diff(text, prepend=-1) | (np.diff(span, prepend=0) != 0))
                if not len(new):
                    continue
                one = order[new]
                starts = pa.ListArray.from_arrays(pa.array(np.append(new, len(order)), pa.int32()),
                                                  pa.array(r.first[order], pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[low:high][text[new]]), pa.array(r.name[one]), pa.array(span[new]),
                     pa.array(r.last[one] - r.first[one], pa.int32()), pa.array(r.at[one] - r.first[one], pa.int32()),
                     starts], names=["row", "name", "span", "width", "at", "starts"])
    return run


def _common_prefixes(tails: list[bytes], names: np.ndarray, limit: int) -> np.ndarray:
    """Common-prefix length of each sorted suffix with the one before it; 0 across names."""
    out = np.zeros(len(tails), np.int64)
    padded = np.zeros((2, limit), np.uint8)
    for i, tail in enumerate(tails):
        row = padded[i % 2]
        row[:len(tail)] = np.frombuffer(tail, np.uint8)
        if i and names[i] == names[i - 1]:
            n = min(len(tail), len(tails[i - 1]))
            differ = np.flatnonzero(row[:n] != padded[1 - i % 2][:n])
            out[i] = differ[0] if len(differ) else n
    return out


def _induce(batch: pa.Table, length: int) -> pa.RecordBatch:
    """Window starts of each segment that repeat in another segment of the same name.

    Rows come sorted by name and by the bytes from the sampled position on. For a start
    ``d`` bytes to the left, two segments agree if their right parts share ``length - d``
    bytes (one run of the common-prefix array) and their left parts share ``d``.
    """
    names, at = batch.column("name").to_numpy(), batch.column("at").to_numpy()
    width = batch.column("width").to_numpy()
    heads, tails = batch.column("head").to_pylist(), batch.column("tail").to_pylist()
    prefix = _common_prefixes(tails, names, length)
    group = np.cumsum(np.diff(names, prepend=names[0]) != 0)
    deepest = int(at.max())
    left = np.zeros((len(names), deepest), np.int64)
    for i, head in enumerate(heads):
        left[i, :len(head)] = np.frombuffer(head, np.uint8)[::-1]
    same_left, found = group, np.zeros((len(names), int(width.max()) + 1), bool)
    for d in range(deepest + 1):
        if d:
            same_left = np.unique(same_left * 256 + left[:, d - 1], return_inverse=True)[1]
        here = np.flatnonzero((at >= d) & (at - width <= d))
        same_right = np.cumsum(prefix < length - d)
        _, kind, many = np.unique(same_left[here] * (len(names) + 1) + same_right[here],
                                  return_inverse=True, return_counts=True)
        again = here[many[kind] > 1]
        found[again, at[again] - d] = True
    hit, offset = np.nonzero(found)
    return pa.RecordBatch.from_arrays([pa.array(batch.column("span").to_numpy()[hit]), pa.array(offset, pa.int32())],
                                      names=["span", "offset"])


def induced(length: int):
    """Stream name-sorted segments, one batch of whole names at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            names = held.column("name").to_numpy()
            whole = int(np.searchsorted(names, names[-1]))
            if whole >= 2_000:
                yield _induce(held.slice(0, whole), length)
                held = held.slice(whole)
        if held is not None:
            yield _induce(held, length)
    return run


def cut(whole_characters: bool):
    """Drop the byte ranges ``gone`` of each body, and if asked the rest of characters they cut into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            ranges = batch.column("gone")
            lows, highs = (ranges.flatten().field(k).to_numpy() for k in (0, 1))
            ends = np.cumsum([n or 0 for n in ranges.value_lengths().to_pylist()])
            for i, text in enumerate(bodies(batch)):
                part = slice(ends[i - 1] if i else 0, ends[i])
                edges = np.zeros(len(text) + 1, np.int32)
                np.add.at(edges, lows[part], 1)
                np.add.at(edges, highs[part], -1)
                gone = np.cumsum(edges)[:-1] > 0
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                if whole_characters and removed[-1]:
                    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, dtype=np.int32)
                    touched = np.zeros(character[-1] + 1, bool)
                    touched[character[gone]] = True
                    gone = touched[character]
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            carried = [c for c in batch.schema.names if c not in ("body", "gone")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=[*carried, "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def as_text(kept: Column) -> Column:
    """The kept bytes as text, without characters that a cut has left incomplete.

    U+FFFD goes too, also where the input held it; ``whole_characters`` below keeps it.
    """
    return F.replace(F.make_valid_utf8(kept.cast("string")), F.lit("\ufffd"), F.lit(""))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                          crowded: int = CROWDED, carry: tuple[str, ...] = (), whole_characters: bool = False,
                          gram: int | None = None) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the
    remaining bytes), one row per input row. A null text counts as empty; texts shorter
    than ``length`` stay whole; a repeated row counts as a second occurrence; an empty table
    gives an empty result. Of the other columns only those in ``carry`` are read and returned,
    after doc_id. With ``whole_characters``, kept also lacks the other bytes of characters that a
    removed run begins or ends in, so it is valid UTF-8; the counts stay the same.

    Suffixes are named by their first ``gram`` bytes, three eighths of ``length`` unless given: fewer
    bytes mean fewer sampled suffixes, more mean fewer names shared by chance. Names with more than
    ``crowded`` different surroundings are settled by counting hashed
    windows instead of by one task's sort, with the same result.
    """
    use_small_batches(docs.sparkSession)
    gram = gram or max(1, length * 3 // 8)
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("doc_id"),
                        *[F.col(c) for c in carry], body(text_col).alias("body"))
    tuples = staged(texts.select("row", "body").mapInArrow(suffix_tuples(length, gram), TUPLES), "suffixes")

    names = (tuples.groupBy("name")
             .agg(F.sum(F.size("starts")).alias("n"), F.min("span").alias("least"), F.max("span").alias("most"))
             .filter("n > 1").select("name", (F.col("least") != F.col("most")).alias("differ")))
    shared = staged(tuples.join(names, "name"), "shared")
    everywhere = shared.filter("not differ").select("row", "starts", F.lit(0).alias("from"), F.col("width").alias("to"))

    differing = shared.filter("differ")
    spans = differing.groupBy("name", "span").agg(
        F.sum(F.size("starts")).alias("copies"),
        F.min(F.struct("row", F.col("starts")[0].alias("start"), "width", "at")).alias("one"))
    crowds = spans.groupBy("name").agg((F.count("*") > crowded).alias("crowded"))
    segments = (spans.join(crowds, "name").select("name", "span", "crowded", "one.*").join(texts, "row")
                .select("doc_id", *carry, "name", "span", "crowded", "width", "at",
                        F.substring("body", F.col("start") + 1, F.col("at")).alias("head"),
                        F.substring("body", F.col("start") + F.col("at") + 1, F.col("width") - F.col("at") + length)
                        .alias("tail")))
    sorted_segments = (segments.filter("not crowded").drop("crowded").repartition("name")
                       .sortWithinPartitions("name", "tail"))
    ordered = sorted_segments.mapInArrow(induced(length), "span long, offset int")
    windows = (segments.filter("crowded").select("name", "span", F.explode(F.sequence(F.lit(0), "width")).alias("offset"),
                                                 F.concat("head", "tail").alias("bytes"))
               .select("span", "offset", F.sha2(F.substring("bytes", F.col("offset") + 1, F.lit(length)), 256).alias("w")))
    counted = windows.join(windows.groupBy("w").count().filter("count > 1"), "w").select("span", "offset")
    partly = (ordered.unionByName(counted).groupBy("span").agg(F.sort_array(F.collect_list("offset")).alias("offsets")))
    hits = spans.select("span", "copies").join(partly, "span", "left").filter("copies > 1 or offsets is not null")
    partial = differing.join(hits, "span").select("row", "starts", F.explode(
        F.when(F.col("copies") > 1, F.array(F.struct(F.lit(0).alias("from"), F.col("width").alias("to"))))
        .otherwise(F.transform("offsets", lambda o: F.struct(o.alias("from"), o.alias("to"))))).alias("o")).select(
        "row", "starts", "o.from", "o.to")
    gone = (everywhere.unionByName(partial)
            .select("row", F.explode("starts").alias("start"), "from", "to").groupBy("row")
            .agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("low"),
                                         (F.col("start") + F.col("to") + length).alias("high"))).alias("gone")))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.select("doc_id", *carry).schema)
    return (texts.join(gone, "row", "left").select("doc_id", *carry, "body", "gone")
            .mapInArrow(cut(whole_characters), f"{kept}n_bytes long, n_removed long, n_spans long, kept binary"))
