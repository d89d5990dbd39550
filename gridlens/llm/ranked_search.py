"""Rank all documents of a corpus for a set of query texts, exactly.

Scores add up per shared term: rare terms weigh more, repeats saturate, and long documents are
discounted. Statistics cover the whole corpus.

Documents are kept as sparse vectors of term scores. A term's posting list is divided into blocks
of similar documents, and each block has a summary: the greatest score of every term among its
members. What a query could at most score there follows from the summary, so a block is opened
only if that bound reaches the lowest score among the query's best documents so far. A query's
terms are visited from the rarest to the most common. Documents met under a rarer term are
settled, so the bound only counts the terms still to come, and most long lists stay closed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import staged, use_small_batches
from gridlens.llm.terms import LETTERS_AND_DIGITS, find_terms

# Distinct terms that one pass over the documents looks up; more queries take more passes.
TERMS_PER_PASS = 8192
# Term scores held at once: documents times terms.
ROOM = 6_000_000
BLOCK = 32
SKETCH = 16
# Documents searched first, to learn which scores ten documents reach.
FIRST = 4000


class Best:
    """The best documents of each query so far, and the score that ``top`` documents reach."""

    def __init__(self, top: int, reached: np.ndarray):
        self.top, self.reached = top, reached.copy()
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.concatenate(pair) for pair in ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort([doc, -score, query])
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        self.query, self.doc, self.score = (a[order[place < self.top]] for a in (query, doc, score))
        full = place == self.top - 1
        last = order[full]
        self.reached[query[last]] = np.maximum(self.reached[query[last]], score[last])


def _blocks(members: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a posting list ordered by the pivot nearest to them, and where blocks begin."""
    pivots = members[::BLOCK]
    nearest = np.argmax(sketches[members] @ sketches[pivots].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    begins = np.flatnonzero(np.diff(nearest[order], prepend=-1))
    return members[order], begins


def search_lot(scores: np.ndarray, ids: np.ndarray, holds: np.ndarray, best: Best) -> int:
    """Search some documents for all queries; the number of pairs that were scored.

    ``scores`` and ``holds`` have a column per term, the rarest first: each document's score for
    it, and whether a query holds it.
    """
    greatest = scores.max(axis=0)
    # what documents can score from each term on, for every query
    ahead = np.cumsum((holds * greatest)[:, ::-1], axis=1)[:, ::-1]
    term, query = np.nonzero(((ahead >= best.reached[:, None]) & holds & (greatest > 0)).T)
    if not len(term):
        return 0
    mix = np.random.default_rng(0).standard_normal((scores.shape[1], SKETCH), np.float32)
    sketches = scores.astype(np.float32) @ mix
    sketches /= np.linalg.norm(sketches, axis=1, keepdims=True) + 1e-9
    seen = np.zeros((len(scores), len(holds)), bool)
    found, weights = [], holds.astype(np.float64)
    begins = np.flatnonzero(np.diff(term, prepend=-1))
    for low, high in zip(begins, np.append(begins[1:], len(term))):
        t, asking = term[low], query[low:high]
        columns = t + np.flatnonzero(holds[asking, t:].any(axis=0))
        wanted = weights[np.ix_(asking, columns)]
        members, starts = _blocks(np.flatnonzero(scores[:, t]), sketches)
        summaries = np.maximum.reduceat(scores[np.ix_(members, columns)], starts, axis=0)
        block, at = np.nonzero(summaries @ wanted.T >= best.reached[asking])
        sizes = np.diff(np.append(starts, len(members)))
        opened = np.repeat(starts[block], sizes[block]) + np.arange(sizes[block].sum()) - np.repeat(
            np.cumsum(sizes[block]) - sizes[block], sizes[block])
        doc, q = members[opened], np.repeat(asking[at], sizes[block])
        new = ~seen[doc, q]
        seen[doc[new], q[new]] = True
        found.append((doc[new], q[new]))
    doc, q = map(np.concatenate, zip(*found))
    order = np.argsort(q, kind="stable")
    doc, q = doc[order], q[order]
    total = np.zeros(len(doc))
    for one in np.unique(q):
        rows = slice(*np.searchsorted(q, [one, one + 1]))
        total[rows] = scores[np.ix_(doc[rows], np.flatnonzero(holds[one]))].sum(axis=1)
    good = (total > 0) & (total >= best.reached[q])
    best.add(q[good], ids[doc[good]], total[good].astype(np.int64))
    return len(doc)


def _postings(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document with terms: their number n, and which of ``terms`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.large_string())
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                found, ends = find_terms(part.column("text"), LETTERS_AND_DIGITS)
                coded = found.dictionary_encode()
                known = pc.fill_null(pc.index_in(coded.dictionary, wanted), -1).to_numpy()
                sizes = np.diff(ends, prepend=0)
                term = known[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.int64)
                doc = np.repeat(np.arange(part.num_rows), sizes)[term >= 0]
                pairs, times = np.unique(doc * len(terms) + term[term >= 0], return_counts=True)
                bounds = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(pairs % len(terms), pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))], names=["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, times array<int>").filter("n > 0")


def _search(postings: DataFrame, holds: np.ndarray, place: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int,
            top: int, reached: np.ndarray) -> DataFrame:
    """The best documents of each query among those of every task: (query, doc_id, score)."""
    lot = max(16, ROOM // len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(top, reached)
        for batch in batches:
            for low in range(0, batch.num_rows, lot):
                part = batch.slice(low, lot)
                lists, times = part.column("terms"), part.column("times").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
                column = place[lists.flatten().to_numpy()]
                length = 10 + 90 * part.column("n").to_numpy() * n_docs // n_terms
                scores = np.zeros((part.num_rows, len(weights)))
                scores[row, column] = weights[column] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
                search_lot(scores, part.column("doc_id").to_numpy(), holds, best)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in (best.query, best.doc, best.score)],
                                         names=["query", "doc_id", "score"])

    return postings.mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def _passes(queries: DataFrame) -> Iterator[list[tuple[object, list[str]]]]:
    """Queries with their terms, in groups of bounded size."""
    group: list[tuple[object, list[str]]] = []
    terms: set[str] = set()
    for row in queries.toLocalIterator():
        if group and len(terms.union(row["terms"])) > TERMS_PER_PASS:
            yield group
            group, terms = [], set()
        group.append((row["item_id"], row["terms"]))
        terms.update(row["terms"])
    if group:
        yield group


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` best documents of every query: (item_id, rank, doc_id, score).

    Terms are runs of letters and digits, A to Z in lower case. With N documents that have terms,
    L terms in all and df documents holding a term, the term weighs
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms that holds it tf times gets that
    weight times 10^9 tf div (1000 tf + 8m), where m = 10 + 90 n N div L.

    Only scores above 0 are returned, equal ones by rising ``doc_id`` (an integer). Null and empty
    texts have no terms: such documents are never found, such queries have no rows. Rows that
    repeat a query id are one query with the terms of all; repeated documents each get a rank.
    Queries are taken in groups of bounded size, with one pass over the documents for each.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends = find_terms(batch.column("text"), LETTERS_AND_DIGITS)
            owner = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(ends, prepend=0)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(owner), found.cast(pa.string())],
                                             names=["item_id", "term"])

    kind = queries.schema[query_id_col].dataType.simpleString()
    asked = (queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text"))
             .mapInArrow(split, f"item_id {kind}, term string")
             .groupBy("item_id").agg(F.collect_set("term").alias("terms")))
    results = []
    for group in _passes(asked):
        terms = sorted({t for _, found in group for t in found})
        postings = staged(_postings(texts, terms), "postings")
        n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            break
        held = np.zeros(len(terms), np.int64)
        for code, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[code] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        order = np.argsort(-weights, kind="stable")
        place = np.empty(len(terms), np.int64)
        place[order] = np.arange(len(terms))
        number = {t: p for t, p in zip(terms, place.tolist())}
        holds = np.zeros((len(group), len(terms)), bool)
        for i, (_, found) in enumerate(group):
            holds[i, [number[t] for t in found]] = True
        reached = np.zeros(len(group), np.int64)
        args = (holds, place, weights[order], n_docs, n_terms, top)
        # enough to know a score that `top` documents reach; all documents are searched below
        first = _search(postings.limit(FIRST), *args, reached).groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least"))
        for query, least in first.filter(F.col("n") == top).select("query", "least").collect():
            reached[query] = least
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], f"query bigint, item_id {kind}")
        results.append(_search(postings, *args, reached).join(names, "query"))
    if not results:
        return asked.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
