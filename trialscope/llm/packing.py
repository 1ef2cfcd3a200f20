"""Pack tokenised documents into fixed-length training sequences, neighbours side by side.

Each document becomes a hashed vector of its character runs, projected to three dimensions; a
Hilbert curve through that space puts similar documents next to each other. Documents are
range-partitioned along the curve, tokenised there, laid end to end and cut into sequences, so only
the very last sequence has padding.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.text import read_table, slices, stored

SEQUENCE = 2048
#: The id that ends every document.
END_ID = 1
DIMENSIONS, AXIS_BITS, BUCKETS = 3, 10, 4096
#: How the vocabulary's texts are split before merging: contractions, then letters, digits or signs
#: with a leading space, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Two spaces in one stretch of white space: only then does a split at spaces change the ids.
_WIDE = re.compile(r" \s* ")
CACHED_WORDS = 200_000


class Encoder(dict):
    """Text to token ids as packed bytes; remembers the ids of up to CACHED_WORDS words.

    ``added`` tokens stand for themselves wherever a text has them, and split it before all else.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        import tiktoken

        super().__init__()
        self.kind = "H" if max(*ranks.values(), *added.values()) < 1 << 16 else "I"
        self.added = list(added)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def __missing__(self, word: str) -> bytes:
        ids = self.pack(" " + word)
        if len(self) < CACHED_WORDS and len(word) < 40:
            self[word] = ids
        return ids

    def pack(self, text: str) -> bytes:
        return array(self.kind, self.encoding.encode_ordinary(text)).tobytes()

    def document(self, text: str | None) -> bytes:
        """Ids of the whole text and the end id; null is an empty text."""
        text, end = text or "", array(self.kind, [END_ID]).tobytes()
        if any(token in text for token in self.added):
            return array(self.kind, self.encoding.encode(text, allowed_special="all")).tobytes() + end
        if _WIDE.search(text):
            return self.pack(text) + end
        first, *rest = text.split(" ")
        return b"".join([self.pack(first), *map(self.__getitem__, rest), end])


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-level vocabulary: one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_added(path: str) -> dict[str, int]:
    """Tokens outside the merges, such as the end of a text, from the ``.json`` form beside the vocabulary."""
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as form:
        return {token["content"]: token["id"] for token in json.load(form)["added_tokens"]}


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below 2**bits."""
    x = [axes[:, i].astype(np.int64) for i in range(axes.shape[1])]
    for level in range(bits - 1, 0, -1):  # undo the turns of each level of the curve
        low = (1 << level) - 1
        for i in range(len(x)):
            turned = (x[i] >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x = [a ^ flip for a in x]
    out = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for a in x:
            out = out << 1 | (a >> level & 1)
    return out


def _directions() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))


def document_vector(text: str | None) -> np.ndarray:
    """Unit vector of the hashed four-byte runs of a text, by the square root of their shares."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, max(0, len(raw) - 3), 1 << 20):
        a = raw[at : at + (1 << 20) + 3].astype(np.uint32)
        runs = a[:-3] | a[1:-2] << 8 | a[2:-1] << 16 | a[3:] << 24
        counts += np.bincount(runs * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum()))


def _with_place(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) with ``place``: the curve position, then a hash that spreads equal texts."""
    directions = _directions()

    @F.pandas_udf("long")
    def place(texts: pd.Series) -> pd.Series:
        spots = np.array([document_vector(t) @ directions for t in texts]).reshape(-1, DIMENSIONS)
        cells = np.clip((spots + 4) / 8 * (1 << AXIS_BITS), 0, (1 << AXIS_BITS) - 1).astype(np.int64)
        return pd.Series(hilbert_index(cells, AXIS_BITS))

    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 32))
    return docs.withColumn("place", F.shiftleft(place("text"), 32) + spread)


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text", length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids the piece holds,
    ``sequence_id`` and ``offset`` where it lies, ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit integers, and ``ids`` (on request) the ids. Every document, null or empty
    ones too, ends with END_ID and so has at least one piece. ``vocabulary``, a ``.tiktoken`` file with
    its ``.json`` form beside it, is read on the driver.
    """
    spark = docs.sparkSession
    tokens = spark.sparkContext.broadcast((read_ranks(vocabulary), read_added(vocabulary)))
    ordered = _with_place(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(partitions, "place").sortWithinPartitions("place", "id").withColumn("part", F.spark_partition_id())

    def tokenise(batches):
        encoder, at = Encoder(*tokens.value), 0
        width = array(encoder.kind).itemsize
        for batch in slices(batches):
            ids = [encoder.document(t) for t in batch["text"]]
            sizes = np.array([len(i) // width for i in ids], dtype=np.int64)
            before = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pd.DataFrame({"id": batch["id"], "part": batch["part"], "at": before, "n": sizes, "ids": ids})

    id_type = docs.schema[id_col].dataType.simpleString()
    laid = stored(ordered.select("id", "text", "part").mapInPandas(tokenise, f"id {id_type}, part int, at long, n long, ids binary"), "packing")
    sums = laid.groupBy("part").agg(F.sum("n").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = laid.join(F.broadcast(sums), "part").select("id", (F.col("base") + F.col("at")).alias("at"), "n", "ids")

    def cut(batches):
        for batch in slices(batches):
            rows = []
            for doc, at, n, ids in zip(batch["id"], batch["at"], batch["n"], batch["ids"]):
                ids = np.frombuffer(ids, dtype=f"<u{len(ids) // n}").astype("<u4")
                begin = 0
                while begin < n:
                    offset = (at + begin) % length
                    end = min(n, begin + length - offset)
                    piece = ids[begin:end]
                    row = (doc, begin, end - begin, zlib.crc32(piece.tobytes()), n, (at + begin) // length, offset)
                    rows.append((*row, piece.astype(np.int32)) if with_ids else row)
                    begin = end
            yield pd.DataFrame(rows, columns=names).astype({"id": batch["id"].dtype})

    schema = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    names = [c.split()[0] for c in schema.split(", ")] + ["ids"] * with_ids
    return placed.mapInPandas(cut, schema + ", ids array<int>" * with_ids).withColumnRenamed("id", id_col)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), vocabulary or default_vocabulary())
