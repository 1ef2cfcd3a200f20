"""Ranked search for texts: the best documents for each query by the weight of the terms they share.

Each task holds the term counts of its own documents and goes through a query's terms one at a time,
the rarest first, adding to one accumulator per document. Once the terms that are left could not lift
a new document to the best ``k``, no more accumulators are made and those that exist are completed
exactly. The best documents of all tasks are then merged, so only they are ever moved.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.llm.text import read_table, slices, stored

#: A term is a run of ASCII letters, digits and any other characters outside ASCII.
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BEST = 50
#: Queries answered at once; their terms are sent to every task.
BLOCK_QUERIES = 2000


def text_terms(text: str | None) -> list[str]:
    """Terms of a text in order, with A-Z lower-cased and all else kept."""
    return TERMS.findall((text or "").encode("utf-8", "replace").lower().decode("utf-8"))


def term_counts(docs: DataFrame, numbers: dict[str, int], id_col: str, text: str) -> DataFrame:
    """``id, length, terms, counts`` of each document: how many terms it has, and which of ``numbers``."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        known = sent.value
        for part in slices(batches):
            rows = []
            for doc_id, body in zip(part["id"], part["text"]):
                found = Counter(text_terms(body))
                held = sorted((known[t], n) for t, n in found.items() if t in known)
                rows.append((doc_id, found.total(), [t for t, _ in held], [n for _, n in held]))
            yield pd.DataFrame(rows, columns=["id", "length", "terms", "counts"])

    # Ids travel as text: pandas turns whole numbers into fractions where one of them is null.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(count, "id string, length long, terms array<int>, counts array<int>")


class Postings:
    """Documents of a batch by term: who holds it, and the term's worth there before its weight."""

    def __init__(self, batch: pd.DataFrame, documents: int, total: int):
        held = batch["terms"].map(len).to_numpy()
        terms = np.concatenate([*batch["terms"], np.zeros(0, np.int64)]).astype(np.int64)
        tf = np.concatenate([*batch["counts"], np.zeros(0, np.int64)]).astype(np.int64)
        longness = 50 + np.array([50 * int(n) * documents // total for n in batch["length"]], np.int64)
        owner = np.repeat(np.arange(len(batch)), held)
        order = np.argsort(terms, kind="stable")
        self.owner, tf = owner[order], tf[order]
        self.worth = 1_000_000_000 * tf // (1000 * tf + 20 * longness[self.owner])
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.bounds = np.append(starts, len(order))
        self.most = np.maximum.reduceat(self.worth, starts) if len(starts) else self.worth

    def of(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, int]]:
        """``(position, weight, most that it can add)`` of those terms that the batch holds."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        return [(int(a), int(w), int(w * self.most[a])) for a, t, w in zip(at, terms, weights) if len(self.terms) and self.terms[a] == t and w > 0]


def best_of_batch(postings: Postings, query: list[tuple[int, int, int]], sums: np.ndarray, k: int, known: int) -> np.ndarray:
    """Documents of the batch that may be among the best ``k``; ``sums`` then holds their scores.

    ``query`` lists its terms with the rarest first. ``known`` is a score that ``k`` other documents
    reach. ``sums`` has a zero for each document.
    """
    left = sum(most for *_, most in query)
    for done, (at, weight, most) in enumerate(query):
        if left < known:
            break
        part = slice(postings.bounds[at], postings.bounds[at + 1])
        sums[postings.owner[part]] += weight * postings.worth[part]
        left -= most
        if left and len(sums) > k and left < sums.max():
            known = max(known, int(np.partition(sums, -k)[-k]))
    else:
        done = len(query)
    held = sums > 0
    for at, weight, _ in query[done:]:
        part = slice(postings.bounds[at], postings.bounds[at + 1])
        owner = postings.owner[part]
        kept = held[owner]
        sums[owner[kept]] += weight * postings.worth[part][kept]
    return np.flatnonzero(held & (sums >= known))


def _search_block(docs: DataFrame, queries: pd.DataFrame, k: int, id_col: str, text: str) -> DataFrame:
    """``query, id, score`` of candidates for the best ``k`` documents of each row of ``queries``."""
    spark = docs.sparkSession
    asked = [sorted(set(text_terms(q))) for q in queries["text"]]
    numbers = {t: i for i, t in enumerate(sorted({t for terms in asked for t in terms}))}
    counted = stored(term_counts(docs, numbers, id_col, text), "search-terms")
    documents, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
    plans = []
    for terms in asked:
        own = np.array([numbers[t] for t in terms], np.int64)
        own = own[np.argsort(-weights[own], kind="stable")]
        plans.append((own, weights[own]))
    sent = spark.sparkContext.broadcast(plans)

    whole = isinstance(docs.schema[id_col].dataType, T.IntegralType)

    def search(batches):
        known = [[] for _ in sent.value]
        for batch in batches:
            postings = Postings(batch, documents, total)
            ids, found = batch["id"].to_numpy(), []
            place = np.empty(len(batch), np.int64)
            place[sorted(range(len(ids)), key=lambda i: (ids[i] is not None, int(ids[i] or 0) if whole else ids[i] or ""))] = np.arange(len(batch))
            for q, (terms, weight) in enumerate(sent.value):
                sums = np.zeros(len(batch), np.int64)
                floor = known[q][-1] if len(known[q]) == k else 0
                best = best_of_batch(postings, postings.of(terms, weight), sums, k, floor)
                best = best[np.lexsort((place[best], -sums[best]))][:k]
                known[q] = sorted([*known[q], *sums[best].tolist()], reverse=True)[:k]
                found.append(pd.DataFrame({"query": np.int32(q), "id": ids[best], "score": sums[best]}))
            yield pd.concat(found)

    return counted.where(F.size("terms") > 0).select("id", "length", "terms", "counts").mapInPandas(search, "query int, id string, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_id, rank, id, score``: each query's ``k`` best documents with a score above 0.

    Equal scores go by ascending id, null first; ids are whole numbers or texts. Null and empty texts match nothing. Rows with an equal
    id are documents, or queries, of their own. Queries are answered in blocks, each against all documents.
    """
    spark = docs.sparkSession
    asked = stored(queries.select(F.col(query_id).alias("_query"), F.col(query_text).alias("text")).withColumn("_at", F.monotonically_increasing_id()), "search-queries")
    out, after = None, -1
    for _ in range(max(1, ceil(asked.count() / BLOCK_QUERIES))):
        block = asked.where(F.col("_at") > after).orderBy("_at").limit(BLOCK_QUERIES).collect()
        after = block[-1]["_at"] if block else after
        found = _search_block(docs, pd.DataFrame({"text": [r["text"] for r in block]}), k, id_col, text)
        keys = spark.createDataFrame([(i, r["_at"]) for i, r in enumerate(block)], "query int, _at long")
        found = found.join(F.broadcast(keys), "query").select("_at", F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "score")
        out = found if out is None else out.unionByName(found)
    place = F.row_number().over(Window.partitionBy("_at").orderBy(F.desc("score"), id_col))
    best = out.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(asked.select("_at", "_query"), "_at").select(F.col("_query").alias(query_id), "rank", id_col, "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
