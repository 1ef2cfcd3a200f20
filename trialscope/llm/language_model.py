"""Score texts by a hierarchical Pitman-Yor language model.

Every distinct word is a context with a restaurant of its own, whose customers are the words seen
right after it and whose tables each serve one word; a text begins in the context of an end. Opening
a table sends a customer to the parent restaurant, which all contexts share; the parent's tables draw
from a uniform choice of all known words and one unknown.

Seating is sampled by Gibbs: given everything else, the number of tables of a word in a restaurant is
drawn anew. Words are dealt out by hash, with the counts of what they follow. Whole restaurants are
seated elsewhere, dealt out by the hash of their context: a word that came once has one table, so only
repeated pairs travel, with the word's chance in the parent. Then the parent is seated by word.
Probabilities are linear in the seating, so the mean seating of several samples gives the mean
predictive probability, and sums over all words stay at one.

Texts are read once, in chunks: a chunk lists each of its distinct words once, with the documents that
use it, which is what gets shuffled, and never one row per token.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.text import ascii_words, fold, read_table, stored

FOLDS = 10
STRENGTH = 1.0
BURN_IN, SAMPLES = 2, 4
#: Tokens after which a chunk ends, and documents that one holds at most.
CHUNK_TOKENS, CHUNK_DOCS = 3_000_000, 30_000
#: Customers up to which table counts are drawn from their exact conditional.
EXACT = 48
#: The end of a text, a token that no word can equal.
END = b""
_HELD = 1 << 15


class _Ids(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _pack(**columns) -> dict:
    return {k: np.ascontiguousarray(v).tobytes() for k, v in columns.items()}


def _encode(chunk: int, ids: list, held: list, docs: list[np.ndarray], known: _Ids, buckets: int):
    """One row for the documents of a chunk, then one per bucket of its distinct words."""
    lengths = np.array([len(d) for d in docs])
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in known), dtype=np.uint64, count=len(known))
    order = np.argsort(hashes)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    tokens = np.concatenate(docs)
    # every text ends with END, so what comes before a text's first word is an END too
    pair = rank[tokens] * len(known) + rank[np.roll(tokens, 1)]
    number = np.repeat(np.arange(len(docs)) | np.where(held, _HELD, 0), lengths).astype("<u2")
    by_pair = np.argsort(pair, kind="stable")
    pair, number = pair[by_pair], number[by_pair]
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    sizes = np.diff(first, append=len(pair))
    trained = np.add.reduceat((number < _HELD).astype(np.int64), first)
    word, context, hashes = pair[first] // len(known), pair[first] % len(known), hashes[order]
    edges = np.searchsorted(hashes, np.arange(buckets + 1, dtype=object) * ((1 << 64) // buckets), side="left") if buckets > 1 else [0, len(hashes)]
    edges[-1] = len(hashes)
    at_pair, at_token = np.searchsorted(word, edges), np.append(first, len(pair))
    yield {"chunk": chunk, "bucket": -1, "ids": ids, **_pack(users=lengths.astype("<u4"), words=np.array(held, dtype=np.uint8), width=[], context=[], trained=[], used=[])}
    for b in range(buckets):
        lo, hi = at_pair[b], at_pair[b + 1]
        if lo < hi:
            width = np.bincount(word[lo:hi] - edges[b], minlength=edges[b + 1] - edges[b]).astype("<u4")
            yield {"chunk": chunk, "bucket": b, "ids": None, **_pack(
                words=hashes[edges[b] : edges[b + 1]], width=width, context=hashes[context[lo:hi]],
                trained=trained[lo:hi].astype("<u4"), used=sizes[lo:hi].astype("<u4"), users=number[at_token[lo] : at_token[hi]])}


def _chunks(docs: DataFrame, buckets: int, id_type: str) -> DataFrame:
    blobs = ["words", "width", "context", "trained", "used", "users"]

    def scan(batches):
        chunk, ids, held, found, known, size = int(TaskContext.get().partitionId()) << 32, [], [], [], _Ids(), 0
        for batch in batches:
            for key, text, out in zip(batch["id"], batch["text"], batch["held"]):
                tokens = [*ascii_words(text), END]
                found.append(np.fromiter(map(known.__getitem__, tokens), dtype=np.int32, count=len(tokens)))
                ids.append(key)
                held.append(out)
                size += len(tokens)
                if size >= CHUNK_TOKENS or len(ids) >= CHUNK_DOCS:
                    yield from ship(_encode(chunk, ids, held, found, known, buckets))
                    chunk, ids, held, found, known, size = chunk + 1, [], [], [], _Ids(), 0
        if ids:
            yield from ship(_encode(chunk, ids, held, found, known, buckets))

    def ship(rows):
        for row in rows:
            yield pd.DataFrame([row], columns=["chunk", "bucket", "ids", *blobs])

    return docs.mapInPandas(scan, f"chunk long, bucket int, ids array<{id_type}>, " + ", ".join(f"{b} binary" for b in blobs))


def _merged(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """Training counts of a bucket's words by context, and all contexts that its words are looked up in."""
    join = lambda name, kind: np.frombuffer(b"".join(rows[name]), dtype=kind)
    known, place = np.unique(join("words", "<u8"), return_inverse=True)
    contexts, spot = np.unique(join("context", "<u8"), return_inverse=True)
    n = join("trained", "<u4")
    key = np.repeat(place.astype(np.int64), join("width", "<u4")) * len(contexts) + spot
    pairs, at = np.unique(key[n > 0], return_inverse=True)
    count = np.bincount(at, weights=n[n > 0], minlength=len(pairs)).astype(np.int64)
    used, word = np.unique(pairs // len(contexts), return_inverse=True)
    context = pairs % len(contexts)
    return {
        "words": known[used], "contexts": contexts, "word": word, "context": context, "count": count,
        "lone": np.bincount(word[count == 1], minlength=len(used)), "party": word[_parties(context, count)],
    }


def _parties(context: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Pairs with several customers, by context: those whose tables have to be drawn."""
    many = np.flatnonzero(count > 1)
    return many[np.argsort(context[many], kind="stable")]


def _stirling(discount: float) -> np.ndarray:
    """Logarithms of how many ways, by weight, n customers sit at t tables."""
    table = np.full((EXACT + 1, EXACT + 1), -np.inf)
    table[0, 0] = 0
    for n in range(EXACT):
        with np.errstate(divide="ignore", invalid="ignore"):
            stay = np.where(np.arange(EXACT + 1) <= n, table[n] + np.log(np.maximum(n - discount * np.arange(EXACT + 1), 1e-300)), -np.inf)
        table[n + 1] = np.logaddexp(stay, np.append(-np.inf, table[n, :-1]))
    return table


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, ways: np.ndarray, rng) -> np.ndarray:
    """Number of tables for each dish, given its customers and the weight of opening a table.

    Up to EXACT customers it comes from the exact conditional; larger parties are seated one growing
    group after another, each group by the chances that its first member has.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    small = (customers > 1) & (customers <= EXACT)
    for n in np.unique(customers[small]):
        at = np.flatnonzero(customers == n)
        t = np.arange(1, n + 1)
        weight = ways[n, 1 : n + 1] + t * np.log(opening[at])[:, None]
        tables[at] = t[(weight + rng.gumbel(size=weight.shape)).argmax(axis=1)]
    big = np.flatnonzero(customers > EXACT)
    seated, open_tables = np.ones(len(big)), np.ones(len(big))
    while len(big) and (seated < customers[big]).any():
        group = np.minimum(np.ceil(seated / 16), customers[big] - seated)
        chance = opening[big] / (opening[big] + seated - discount * open_tables)
        open_tables += rng.binomial(group.astype(np.int64), np.clip(chance, 0, 1))
        seated += group
    tables[big] = open_tables
    return tables


def _totals(words: DataFrame, step) -> np.ndarray:
    """Sum over all buckets of the vector that ``step`` makes of one bucket's counts."""

    def measure(batches):
        for batch in batches:
            for row in batch.itertuples():
                v = step(_opened(row))
                yield pd.DataFrame({"i": np.arange(len(v)), "x": v})

    rows = words.mapInPandas(measure, "i int, x double").groupBy("i").agg(F.sum("x")).collect()
    return np.array([x for _, x in sorted(map(tuple, rows))])


#: Of a bucket's words: hashes, contexts, pairs of both, words' lone customers, and the words of _parties.
_COUNTS = {"words": "<u8", "contexts": "<u8", "word": "<u4", "context": "<u4", "count": "<u4", "lone": "<u4", "party": "<u4"}
#: Sums over all samples: tables of each context, of each of _parties, and of each word in the parent.
_SEATING = {"customers": "<u4", "seated": "<u8", "tables": "<u8", "parent_tables": "<u8"}
_KINDS = _COUNTS | _SEATING


def _opened(row) -> dict[str, np.ndarray]:
    v = {k: np.frombuffer(getattr(row, k), dtype=kind) for k, kind in _KINDS.items() if k in row._fields}
    return {k: x if k in ("words", "contexts") else x.astype(np.int64) for k, x in v.items()}


def _columns(kinds: dict) -> str:
    return ", ".join(f"{k} binary" for k in kinds)


def _seat_contexts(words: DataFrame, totals: dict, buckets: int) -> DataFrame:
    """``bucket, part, customers, seated, tables``: restaurants seated whole, told to each bucket that asks."""
    inner, outer = totals["discounts"]
    fresh = (STRENGTH + outer * totals["parent_tables"]) / totals["types"]

    def ask(batches):
        for batch in batches:
            for row in batch.itertuples():
                v = _opened(row)
                size = len(v["contexts"])
                parent = (np.bincount(v["word"], minlength=len(v["words"])) - outer + fresh) / (STRENGTH + totals["tables"])
                alone = np.bincount(v["context"][v["count"] == 1], minlength=size)
                order = _parties(v["context"], v["count"])
                context = v["context"][order]
                part = (v["contexts"] >> np.uint64(32)).astype(np.int64) * buckets >> 32
                edges = np.searchsorted(part, np.arange(buckets + 1))
                at = np.searchsorted(context, edges)
                for k in np.unique(part):
                    lo, hi, pairs = edges[k], edges[k + 1], slice(at[k], at[k + 1])
                    yield pd.DataFrame([{"part": k, "bucket": row.bucket, **_pack(
                        contexts=v["contexts"][lo:hi], alone=alone[lo:hi].astype("<u4"), context=(context[pairs] - lo).astype("<u4"),
                        count=v["count"][order[pairs]].astype("<u4"), parent=parent[v["word"][order[pairs]]].astype("<f4"))}])

    def seat(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        rng, ways = np.random.default_rng(int(rows["part"].iloc[0]) + 1), _stirling(inner)
        join = lambda name, kind: np.frombuffer(b"".join(rows[name]), dtype=kind)
        ends, pair_ends = (np.cumsum([0, *(len(x) // width for x in rows[name])]) for name, width in (("contexts", 8), ("context", 4)))
        contexts, spot = np.unique(join("contexts", "<u8"), return_inverse=True)
        at = spot[join("context", "<u4") + np.repeat(ends[:-1], np.diff(pair_ends))]
        count, parent = join("count", "<u4").astype(np.int64), join("parent", "<f4").astype(float)
        alone = np.bincount(spot, weights=join("alone", "<u4"), minlength=len(contexts))
        now, tables = np.ones(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
        for sweep in range(BURN_IN + SAMPLES):
            total = alone + np.bincount(at, weights=now, minlength=len(contexts))
            now = draw_tables(count, (STRENGTH + inner * total[at]) * parent, inner, ways, rng)
            if sweep >= BURN_IN:
                tables += now
        customers = (alone + np.bincount(at, weights=count, minlength=len(contexts))).astype("<u4")
        seated = (SAMPLES * alone + np.bincount(at, weights=tables, minlength=len(contexts))).astype("<u8")
        return pd.DataFrame([
            {"bucket": bucket, "part": rows["part"].iloc[0], **_pack(customers=customers[spot[a:b]], seated=seated[spot[a:b]], tables=tables[c:d].astype("<u8"))}
            for bucket, a, b, c, d in zip(rows["bucket"], ends, ends[1:], pair_ends, pair_ends[1:])
        ])

    asked = words.select("bucket", "words", "contexts", "word", "context", "count")
    asked = asked.mapInPandas(ask, "part int, bucket int, " + _columns(dict.fromkeys(["contexts", "alone", "context", "count", "parent"])))
    return asked.groupBy("part").applyInPandas(seat, "bucket int, part int, customers binary, seated binary, tables binary")


def train(chunks: DataFrame, buckets: int) -> tuple[DataFrame, dict]:
    """Counts and seating by bucket, and the totals and discounts that all words share."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        v = _merged(rows)
        return pd.DataFrame([{"bucket": rows["bucket"].iloc[0], **_pack(**{k: v[k].astype(kind) for k, kind in _COUNTS.items()})}])

    words = chunks.where("bucket >= 0").select("bucket", "words", "width", "context", "trained")
    words = stored(words.groupBy("bucket").applyInPandas(merge, "bucket int, " + _columns(_COUNTS)), "language-model-counts")

    def survey(v):
        spread = np.bincount(v["word"], minlength=len(v["words"]))
        return np.array([len(v["words"]), (v["count"] == 1).sum(), (v["count"] == 2).sum(), (spread == 1).sum(), (spread == 2).sum(), len(v["count"]), v["count"].sum()])

    seen = _totals(words.select("words", "word", "count"), survey)
    seen = seen if len(seen) else np.zeros(7)
    discount = lambda once, twice: float(np.clip((once + 0.5) / (once + 2 * twice + 1), 0.05, 0.95))
    totals = {
        "types": seen[0] + 1, "discounts": (discount(*seen[1:3]), discount(*seen[3:5])),
        "parent_tables": seen[0], "tables": seen[5], "customers": seen[6],
    }

    def seat_parent(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        row, right = next(left.itertuples()), right.sort_values("part")
        v, outer = _opened(row), totals["discounts"][1]
        told = {k: b"".join(right[k]) for k in ("customers", "seated", "tables")}
        tables = np.frombuffer(told["tables"], "<u8")
        customers = SAMPLES * v["lone"] + np.bincount(v["party"], weights=tables, minlength=len(v["lone"])).astype(np.int64)
        fresh = np.full(len(customers), (STRENGTH + outer * totals["parent_tables"]) / totals["types"])
        rng, ways, drawn = np.random.default_rng(row.bucket + 1), _stirling(outer), np.zeros(len(customers), dtype=np.int64)
        for sample in range(SAMPLES):  # whole customers whose mean is that of the samples
            drawn += draw_tables((customers + sample) // SAMPLES, fresh, outer, ways, rng)
        return pd.DataFrame([{"bucket": row.bucket, **told, **_pack(parent_tables=drawn.astype("<u8"))}])

    seating = words.select("bucket", "lone", "party").groupBy("bucket").cogroup(_seat_contexts(words, totals, buckets).groupBy("bucket"))
    seating = stored(seating.applyInPandas(seat_parent, "bucket int, " + _columns(_SEATING)), "language-model-seating")
    lone = _totals(words.select("lone"), lambda v: np.array([v["lone"].sum()]))
    seen = _totals(seating.select("tables", "parent_tables"), lambda v: np.array([v["tables"].sum(), v["parent_tables"].sum()]) / SAMPLES)
    seated = (lone[0] + seen[0], seen[1]) if len(seen) else (0.0, 0.0)
    return words.drop("lone", "party").join(seating, "bucket"), {**totals, "seated": seated}


def probabilities(v: dict, totals: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Predictive probabilities: of known pairs; of words in the parent, the unknown last; and each context's share for the parent."""
    (inner, outer), (all_tables, parent_tables) = totals["discounts"], totals["seated"]
    tables = np.ones(len(v["count"]))
    tables[_parties(v["context"], v["count"])] = v["tables"] / SAMPLES
    customers = np.bincount(v["word"], weights=tables, minlength=len(v["words"]))
    parent = np.append(customers - outer * v["parent_tables"] / SAMPLES, 0) + (STRENGTH + outer * parent_tables) / totals["types"]
    parent /= STRENGTH + all_tables
    back = (STRENGTH + inner * v["seated"] / SAMPLES) / (STRENGTH + v["customers"])
    own = (v["count"] - inner * tables) / (STRENGTH + v["customers"][v["context"]])
    return own + back[v["context"]] * parent[v["word"]], parent, back


def score_texts(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, token counts, ``base_score`` and ``score``.

    The model learns from documents outside fold 0. ``score`` is the log10 probability of the whole
    text with its end, ``base_score`` that of smoothed word frequencies. Null texts are empty: their
    one token is the end. Repeated rows are scored one by one, and rows with a null id keep it.
    """
    # as text, since pandas turns whole numbers beside a null into doubles
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text).alias("text"), (fold(F.col(id_col), FOLDS) == 0).alias("held"))
    buckets = max(64, rows.count() // 4000)
    chunks = stored(_chunks(rows, buckets, "string"), "language-model-chunks")
    words, totals = train(chunks, buckets)
    n, types = float(totals["customers"]), totals["types"]

    # a bucket with very frequent words is looked up in several groups, each of a share of the chunks
    sizes = chunks.where("bucket >= 0").groupBy("bucket").agg(F.sum(F.length("users")).alias("size"))
    mean = sizes.agg(F.avg("size")).first()[0] or 1.0
    sizes = sizes.select("bucket", F.ceil(F.col("size") / (2 * mean)).alias("shares"))
    asked = chunks.where("bucket >= 0").drop("ids", "trained").join(F.broadcast(sizes), "bucket")
    asked = asked.withColumn("share", F.pmod(F.xxhash64("chunk"), "shares")).drop("shares")
    model = words.join(F.broadcast(sizes), "bucket").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")

    def look_up(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left):
            return pd.DataFrame({"chunk": [], "docs": [], "sums": []})
        v = _opened(next(right.itertuples()))
        own, parent, back = probabilities(v, totals)
        keys = v["word"] * len(v["contexts"]) + v["context"]
        counts = np.append(np.bincount(v["word"], weights=v["count"], minlength=len(v["words"])), 0)
        base = np.log10((counts + 0.1) / (n + 0.1 * (types)))
        out = []
        for row in left.itertuples():
            hashes, width = np.frombuffer(row.words, "<u8"), np.frombuffer(row.width, "<u4")
            context = np.searchsorted(v["contexts"], np.frombuffer(row.context, "<u8"))
            at = np.searchsorted(v["words"], hashes)
            at[(at == len(v["words"])) | (np.append(v["words"], 0)[at] != hashes)] = len(v["words"])
            word = np.repeat(at, width)
            key = word * len(v["contexts"]) + context
            spot = np.searchsorted(keys, key)
            hit = np.append(keys, -1)[spot] == key
            p = np.where(hit, np.append(own, 1)[np.where(hit, spot, len(own))], back[context] * parent[word])
            used, users = np.frombuffer(row.used, "<u4"), np.frombuffer(row.users, "<u2") & (_HELD - 1)
            known = np.repeat(word < len(v["words"]), used)
            sums = [np.bincount(users, weights=w) for w in (known, np.repeat(base[word], used), np.repeat(np.log10(p), used))]
            some = np.flatnonzero(np.bincount(users))
            out.append({"chunk": row.chunk, **_pack(docs=some.astype("<u2"), sums=np.array(sums)[:, some].astype("<f8" if len(some) < 64 else "<f4"))})
        return pd.DataFrame(out)

    found = asked.groupBy("bucket", "share").cogroup(model.groupBy("bucket", "share")).applyInPandas(look_up, "chunk long, docs binary, sums binary")
    texts = chunks.where("bucket = -1").select("chunk", "ids", "words", "users")

    def add_up(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        row = next(left.itertuples())
        lengths, held = np.frombuffer(row.users, "<u4"), np.frombuffer(row.words, "u1")
        total = np.zeros((3, len(lengths)))
        for part in right.itertuples():
            at = np.frombuffer(part.docs, "<u2")
            total[:, at] += np.frombuffer(part.sums, f"<f{len(part.sums) // 3 // len(at)}").reshape(3, -1)
        return pd.DataFrame({"id": row.ids, "held_out": held > 0, "n_tokens": lengths.astype(np.int64), "n_known": np.rint(total[0]).astype(np.int64), "train_tokens": int(n), "base_score": total[1], "score": total[2]})

    schema = "id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInPandas(add_up, schema)
    return scores.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents."""
    return score_texts(read_table(spark, folder, "documents"))
