"""Link documents whose sets of word n-grams have a Jaccard similarity above a bound.

A blocked sparse matrix product. Row i of the incidence matrix M holds the n-grams of
document i; the overlap of two documents is their entry in M times M transposed. The product
is formed only where an entry can reach the bound:

1. *Size bound.* Two sets with similarity t share at least t times the larger one, so they
   meet within their first n - t*n + 1 n-grams under any common order. Rare n-grams come
   first, so boilerplate that many documents share brings no pairs.
2. *Blocks.* For each n-gram in those prefixes the document with the least key leads; all
   that it leads form a block, which holds every pair that could link through that n-gram.
   A document whose size fits no other in the block leaves it. Large blocks are divided, and each pair of parts is multiplied on its own.
3. *Sketches.* Most members share little beyond that n-gram. Each set has a sketch of one or two bits an
   n-gram, and each n-gram flips one of them: two sketches differ in no more bits than their sets differ in n-grams. Only
   members that could still link with another one of their block send their n-grams.
4. *Counts.* A task multiplies its block by columns, compares the counts with the bound that
   follows from both sizes, and returns one link per document instead of all pairs.

Documents with equal sets are one row of the matrix, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.rolling import Rolling, mix
from gridlens.llm.tables import bodies, body, components, in_blocks, row_key, staged, use_small_batches, word_spans

COMMON = 2_000_000
PART = 256
COLUMNS = 4096
HASH_BYTES = 5
SLICE = 2000
COUNTED = 1 << 22


def gram_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, n-gram hash) of every distinct n-gram, sorted by both.

    A-Z count as lower case. A text of fewer than n words has one gram, its whole sequence.
    """
    rows, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, high in in_blocks(texts):
        data, starts, ends, upto = word_spans([t.lower() for t in texts[low:high]])
        words = Rolling(Rolling(data).spans(starts, ends))
        count = np.diff(upto, prepend=0)
        first = np.arange(len(starts))
        row = np.searchsorted(upto, first, side="right")
        short = np.flatnonzero((count > 0) & (count < n))
        first = first[first + n <= upto[row]]
        row = np.concatenate([row[first], short])
        gram = np.concatenate([words.spans(first, first + n), words.spans(upto[short] - count[short], upto[short])]).view(np.int64)
        order = np.lexsort((gram, row))
        row, gram = row[order], gram[order]
        new = (np.diff(row, prepend=-1) != 0) | (np.diff(gram, prepend=0) != 0)
        rows.append(row[new] + low)
        grams.append(gram[new])
    return np.concatenate(rows), np.concatenate(grams)


def _set_keys(row: np.ndarray, gram: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, size and end of each text's set among the sorted n-grams."""
    size = np.bincount(row, minlength=texts)
    ends = np.cumsum(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(gram.view(np.uint64)))])
    return mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64), size, ends


def sketch(gram: np.ndarray) -> bytes:
    """Parity of the number of a set's n-grams that fall on each bit.

    The width is a power of two, so a wide sketch folds into the narrower one of a smaller set.
    """
    width = max(64, 1 << (len(gram) - 1).bit_length())
    bits = (mix(gram.view(np.uint64)) % np.uint64(width)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=width).astype(np.uint8) & 1).tobytes()


def frequent(n: int):
    """N-grams that several different sets of a partition hold, with their number of sets.

    A task counts about ``COUNTED`` n-grams at a time, so some spread widely are missed.
    """
    def several(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, count = np.unique(np.concatenate(held), return_counts=True)
        many = count > 1
        return pa.RecordBatch.from_arrays([pa.array(grams[many]), pa.array(count[many])], names=["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, met = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
        for batch in batches:
            row, gram = gram_sets(bodies(batch), n)
            keys, first = np.unique(_set_keys(row, gram, batch.num_rows)[0], return_index=True)
            once = np.zeros(batch.num_rows, bool)
            once[first[~np.isin(keys, met)]] = True
            held.append(gram[once[row]])
            met = np.union1d(met, keys)
            if sum(map(len, held)) >= COUNTED:
                yield several(held)
                held, met = held[:1], met[:0]
        yield several(held)
    return run


def prefixes(n: int, percent: int, common: np.ndarray):
    """Per text its set's size and key, and the first n-grams that a partner must share.

    ``common`` holds frequent n-grams, the rarest first; they come after all others. Equal
    sets that a task meets soon after each other need one prefix and sketch. ``hot`` counts the frequent n-grams in a prefix.
    """
    by_value = np.argsort(common)
    sorted_common = common[by_value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in (whole.slice(low, SLICE) for whole in batches for low in range(0, whole.num_rows, SLICE)):
            texts, out = bodies(batch), []
            if len(seen) > 10 * SLICE:
                seen.clear()
            row, gram = gram_sets(texts, n)
            at = np.searchsorted(sorted_common, gram)
            at[at == len(common)] = 0
            level = np.where(sorted_common[at] == gram, by_value[at] + 1, 0) if len(common) else np.zeros(len(gram), np.int64)
            keys, size, ends = _set_keys(row, gram, len(texts))
            order = np.lexsort((gram, level, row))
            gram, level = gram[order], level[order]
            for key, m, end in zip(keys.tolist(), size.tolist(), ends.tolist()):
                need = 0 if key in seen or not m else m - -(-percent * m // 100) + 1
                seen.add(key)
                part = slice(end - m, end - m + need)
                out.append((gram[part], int(np.count_nonzero(level[part])), sketch(gram[end - m:end]) if need else None))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(g) for g, _, _ in out]), pa.int32()),
                                             pa.array(np.concatenate([g for g, _, _ in out]) if out else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(keys), pa.array(size, pa.int64()), lists,
                 pa.array([h for _, h, _ in out], pa.int32()), pa.array([bits for _, _, bits in out], pa.binary())],
                names=["row", "doc_id", "key", "n_shingles", "grams", "hot", "sketch"])
    return run


def block_members(n: int):
    """The n-gram set of each text, once for every block that it belongs to.

    Sets travel as 5 bytes a hash: among sets of a thousand n-grams one pair in a million
    counts one n-gram too many.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, gram = gram_sets(bodies(batch), n)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)) * HASH_BYTES
            packed = np.ascontiguousarray(gram.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()
            sets = pa.array([packed[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
            blocks = batch.column("blocks")
            for low in range(0, batch.num_rows, 500):
                part = blocks.slice(low, 500)
                owner = pa.array(np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False)) + low)
                yield pa.RecordBatch.from_arrays([part.flatten(), batch.column("key").take(owner), sets.take(owner)],
                                                 names=["block", "key", "grams"])
    return run


def _linked(sizes: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block, the index of the first set it is joined to by links."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(grams, kind="stable")
    owner, grams = owner[order], grams[order]
    column = np.cumsum(np.diff(grams, prepend=grams[:1]) != 0)
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    overlap = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        block = np.zeros((len(sizes), min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        overlap += block @ block.T
    union = sizes[:, None] + sizes[None, :] - overlap.astype(np.int64)
    link = 100 * overlap.astype(np.int64) >= percent * union
    np.fill_diagonal(link, True)
    label = np.arange(len(sizes))
    while True:
        least = np.where(link, label, len(sizes)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks, with the edges of each block, from a partition sorted by block."""
    def cut(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        block = table.column("block").to_numpy()
        return table.combine_chunks(), np.append(np.flatnonzero(np.diff(block, prepend=~block[:1])), len(block))

    held = None
    for batch in batches:
        if batch.num_rows:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            block = held.column("block").to_numpy()
            whole = int(np.searchsorted(block, block[-1]))
            if whole:
                yield cut(held.slice(0, whole))
                held = held.slice(whole)
    if held is not None:
        yield cut(held)


def could_link(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Whether each set could link with another one, judged by the bits in which their sketches differ."""
    widths = np.array([len(s) for s in sketches])
    near = np.zeros(len(sizes), bool)
    for width in np.unique(widths):
        at = np.flatnonzero(widths >= width)
        folded = np.array([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint8).reshape(-1, width)) for i in at])
        agree = np.zeros((len(at), len(at)), np.int64)
        for low in range(0, width, COLUMNS // 8):
            signs = np.unpackbits(folded[:, low:low + COLUMNS // 8], axis=1).astype(np.float32) * 2 - 1
            agree += (signs @ signs.T).astype(np.int64)
        one, other = sizes[at][:, None], sizes[at][None, :]
        differ = np.maximum((8 * width - agree) // 2, abs(one - other))
        link = 100 * (one + other - differ) >= percent * (one + other + differ)
        link &= (widths[at] == width)[:, None] | (widths[at] == width)
        np.fill_diagonal(link, False)
        near[at] |= link.any(axis=1)
    return near


def candidates(percent: int):
    """Members (block, key) that could link with another member of their block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_blocks(batches):
            sizes = table.column("n_shingles").to_numpy()
            sketches = table.column("sketch").to_pylist()
            near = np.concatenate([could_link(sizes[low:high], sketches[low:high], percent) for low, high in zip(edges, edges[1:])])
            yield from table.select(["block", "key"]).filter(pa.array(near)).to_batches()
    return run


def multiply(percent: int):
    """Multiply each block of a partition sorted by block; return links (a, b) of set keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_blocks(batches):
            yield _multiply(table, edges, percent)
    return run


def _multiply(table: pa.Table, edges: np.ndarray, percent: int) -> pa.RecordBatch:
    keys = table.column("key").to_numpy()
    sets = table.column("grams").to_pylist()
    sizes = np.array([len(s) // HASH_BYTES for s in sets])
    wide = np.zeros((int(sizes.sum()), 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(b"".join(sets), np.uint8).reshape(-1, HASH_BYTES)
    grams = wide.view(np.int64).ravel()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    a, b = [], []
    for low, high in zip(edges.tolist(), edges[1:].tolist()):
        if high - low > 1:
            label = _linked(sizes[low:high], grams[ends[low]:ends[high]], percent) + low
            joined = np.flatnonzero(label != np.arange(low, high)) + low
            a.append(keys[joined])
            b.append(keys[label[joined - low]])
    empty = [np.zeros(0, np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a or empty)), pa.array(np.concatenate(b or empty))], names=["a", "b"])


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      percent: int = 80) -> DataFrame:
    """Groups of documents joined by links: doc_id, n_shingles, component_id.

    Two documents link when 100 * intersection >= percent * union of their n-gram sets;
    component_id is the smallest id reachable by links, the document's own included. A text
    that is null or has no words has an empty set and links with nothing. Repeated rows are
    copies of each other; a null id is no candidate for the smallest; an empty table gives an
    empty result; other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("doc_id"), body(text_col).alias("body"))
    kind = docs.schema[id_col].dataType.simpleString()
    counted = (texts.select("body").mapInArrow(frequent(n), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n")).limit(COMMON).select("gram").toArrow())
    common = counted.column("gram").to_numpy()[::-1].copy()
    rows = staged(texts.mapInArrow(prefixes(n, percent, common),
                                   f"row long, doc_id {kind}, key long, n_shingles long, grams array<long>, hot int, sketch binary"), "prefixes")

    grams = rows.select("key", F.posexplode("grams").alias("at", "gram"), (F.size("grams") - F.col("hot")).alias("rare"))
    rare = grams.filter("at < rare").select("gram", "key")
    hot = grams.filter("at >= rare").select("gram", "key")
    led = rare.withColumn("leader", F.min("key").over(Window.partitionBy("gram")))
    led_hot = hot.join(hot.groupBy("gram").agg(F.min("key").alias("leader")), "gram")
    followers = staged(led.unionByName(led_hot).filter("key <> leader").select("leader", "key").distinct(), "followers")
    classes = rows.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.min("row").alias("row"),
                                                               F.first("n_shingles").alias("n"))
    by_size = Window.partitionBy("leader").orderBy("n", "key")
    fits = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    members = staged(followers.unionByName(followers.select("leader", F.col("leader").alias("key")).distinct())
                     .join(classes.select("key", "n"), "key").withColumn("fits", fits).filter("fits").select("leader", "key"), "members")
    sizes = members.groupBy("leader").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    members = members.join(sizes, "leader").withColumn("part", F.pmod("key", "parts").cast("int"))
    blocks = members.select("key", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("leader", F.least("part", other), F.greatest("part", other)))).alias("block"))

    sketches = rows.filter("sketch IS NOT NULL").select("key", "n_shingles", "sketch").dropDuplicates(["key"])
    near = (blocks.join(sketches, "key").select("block", "key", "n_shingles", "sketch").repartition("block")
            .sortWithinPartitions("block").mapInArrow(candidates(percent), "block long, key long"))
    needed = near.groupBy("key").agg(F.collect_list("block").alias("blocks")).join(classes, "key").select("key", "row", "blocks")
    # merged at every size: what is needed outgrows a broadcast long before the texts do
    links = (texts.select("row", "body").join(needed.hint("merge"), "row").select("key", "body", "blocks")
             .mapInArrow(block_members(n), "block long, key long, grams binary")
             .repartition("block").sortWithinPartitions("block").mapInArrow(multiply(percent), "a long, b long"))
    named = classes.select(F.col("key"), F.col("first"))
    edges = (links.join(named.toDF("a", "first_a"), "a").join(named.toDF("b", "first_b"), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    joined = components(edges)
    of_class = classes.join(joined, classes["first"] == joined["id"], "left").select(
        "key", F.coalesce("component", "first").alias("component_id"))
    return rows.join(of_class, "key", "left").select("doc_id", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
