"""Document operators against brute force, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trialscope.llm import language_model, licenses, mixing, packing, quality, simhash, toxicity
from trialscope.llm.text import labelled_sample, read_table, stored

SCHEMA = "doc_id long, text string, source string, n_chars long, size string, fp string, _row string, _fp string, label string"
CLASHING = ("clash",) * 5


def table(spark, texts, sources=("a", "b", None)):
    """Documents with columns named like those that the operators use inside."""
    rows = [(i, t, sources[i % len(sources)], None if t is None else len(t), *CLASHING) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random texts, near and exact copies, odd ones, and a very long one."""
    rng = random.Random(1)
    out = []
    for _ in range(25):
        base = words(rng, 150)
        out.append(" ".join(base))
        near = list(base)
        near[70] = "changed"
        out.append("\t".join(near))
    return [*out, out[0], out[0].upper(), None, "", " \n\t", "one", "One two", "é É x y", " ".join(words(rng, 60_000))]


def fingerprint_by_bits(text):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(codes):
    root = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= 3 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_simhash_matches_brute_force(spark, texts):
    docs = table(spark, texts)
    codes = [fingerprint_by_bits(t) for t in texts]
    roots = components(codes)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{codes[i]:016x}", roots[i]) for i in range(len(texts))}
    kept = simhash.deduplicate(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(set(roots))
    assert {tuple(r)[4:] for r in rows} == {CLASHING}


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, rng.randrange(1, 900))) for _ in range(240)] + [None, "", "x"]
    docs = table(spark, texts, ["a", "a", "a", "b", None, "a"])
    rows = mixing.mix_counts(docs, block_words=32).collect()
    sizes = {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    per = {r["source_size"]: r["target"] for r in rows}
    assert sum(per.values()) == pytest.approx(sum(sizes.values()))
    for source_size, target in per.items():
        assert target <= 3 * source_size
        taken = sum(r["taken"] for r in rows if r["source_size"] == source_size)
        assert taken == pytest.approx(target, rel=0.02)
    assert sorted(rows) == sorted(mixing.mix_counts(docs, block_words=32).collect())

    mixed = mixing.mix_documents(docs, block_words=32)
    assert mixed.columns == docs.columns
    got = Counter()
    for r in mixed.collect():
        assert r["n_chars"] == len(r["text"]) and tuple(r)[4:] == CLASHING
        got[r["doc_id"]] += len(r["text"].split())
    assert got == Counter({r["doc_id"]: r["taken"] for r in rows if r["taken"]})


def test_mix_is_the_same_however_rows_are_dealt_out(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, n)) for n in [20, 30, 50] * 3 + [rng.randrange(1, 900) for _ in range(90)]]
    docs = spark.createDataFrame([(i, t, "abc"[i % 3] if i < 9 else "d") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    one, other = (sorted(mixing.mix_counts(d).collect()) for d in (docs.coalesce(1), docs.orderBy(F.rand(1)).repartition(7)))
    assert one == other
    assert sorted(mixing.mix_documents(docs.coalesce(1)).collect()) == sorted(mixing.mix_documents(docs.repartition(5)).collect())
    for source_size, target in {(r["source_size"], r["target"]) for r in one if r["doc_id"] < 9}:
        assert source_size < 200
        taken = {r["doc_id"]: r["taken"] for r in one if r["source_size"] == source_size and r["target"] == target}
        assert sum(taken.values()) == pytest.approx(target, rel=0.1)


def test_every_token_is_packed_once(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = [*texts, "a  b\n\n c", "don't STOP 12345 ...!", "日本語 текст 🙂", " x"]
    # made up: scraped texts that hold the vocabulary's own end marker
    odd += ["a<|endoftext|>b", "one\n <|endoftext|> two <|endoftext|>", "<|endoftext|><|endoftext|>  x <|endoftext|", "it's\n\n<|endoftext|>"]
    pieces = packing.pack(table(spark, odd), packing.default_vocabulary(), with_ids=True).collect()
    ids, used = {}, {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        have = ids.setdefault(r["doc_id"], [])
        assert r["start"] == len(have) and r["length"] == len(r["ids"]) > 0
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
        have.extend(r["ids"])
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {i: [*exact.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(odd)}
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(used) == -(-sum(map(len, ids.values())) // 2048)


def test_language_model_is_a_distribution_over_words(spark, texts):
    docs = table(spark, texts)
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.lit(False).alias("held"))
    counts, totals = language_model.train(stored(language_model._chunks(rows, 8, "bigint"), "test-chunks"), 8)
    mass, share, parents = Counter(), {}, 0.0
    for row in counts.toPandas().itertuples():
        v = language_model._opened(row)
        own, parent, back = language_model.probabilities(v, totals)
        for context, p in zip(v["contexts"][v["context"]], own - back[v["context"]] * parent[v["word"]]):
            mass[context] += p
        for context, p in zip(v["contexts"], back):
            assert share.setdefault(context, p) == p
        parents += parent[:-1].sum()
    assert set(share) == {xxhash.xxh64_intdigest(w) for t in texts for w in [*(t or "").encode().lower().split(), b""]}
    assert [mass[c] + share[c] * (parents + parent[-1]) for c in share] == pytest.approx([1.0] * len(share))


def test_language_model_learns_what_follows_each_long_word(spark):
    """Made up: in every other text each word has one successor; the rest hold the same words shuffled."""
    rng = random.Random(6)
    chain = [f"longword{i}" for i in range(50)]
    texts = [" ".join(chain if i % 2 else rng.sample(chain, len(chain))) for i in range(200)]
    rows = [r for r in language_model.score_texts(table(spark, texts)).collect() if r["held_out"]]
    ordered, shuffled = ([r["score"] / r["n_tokens"] for r in rows if r["doc_id"] % 2 == odd] for odd in (1, 0))
    assert min(ordered) > max(shuffled) + 0.5


def test_language_model_keeps_large_ids_beside_a_null(spark):
    docs = spark.createDataFrame([(2**60 + 1, "a b"), (None, "a b"), (-3, None), (-3, None)], "doc_id long, text string").coalesce(1)
    scores = language_model.score_texts(docs)
    assert scores.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert sorted((r["doc_id"] for r in scores.collect()), key=str) == [-3, -3, 2**60 + 1, None]


def test_language_model_counts_and_base_score(spark, texts):
    tokens = {i: [w.encode().lower() for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w] + [b""] for i, t in enumerate(texts)}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    count = Counter(w for i, found in tokens.items() if i not in held for w in found)
    n, size = sum(count.values()), len(count)
    rows = language_model.score_texts(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] in held, len(found), n)
        assert r["n_known"] == sum(w in count for w in found)
        assert r["base_score"] == pytest.approx(sum(log10((count[w] + 0.1) / (n + 0.1 * (size + 1))) for w in found), rel=1e-5)
        assert r["score"] < 0


def test_licence_lines_are_looked_up_where_they_are_read(spark, texts):
    plan = licenses.find_licenses(table(spark, texts), licenses.known_licenses(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_toxicity_catches_pairs_of_terms_in_held_out_texts(spark):
    """Made up: "vexil" is only toxic beside "norbs", and each occurs alone in clean texts."""
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(800):
        extra = [["vexil", "norbs"], ["vexil"], ["norbs"], []][i % 4]
        found = words(rng, 20, 60) + extra
        rng.shuffle(found)
        texts.append(" ".join(found))
        labels.append((i, int(i % 4 == 0)))
    docs = table(spark, [*texts, None, ""])
    marked = spark.createDataFrame([*labels, (5, None)], "doc_id long, toxic int")
    rows = docs.select("doc_id", toxicity.toxicity_score(docs, marked).alias("score")).collect()
    assert len(rows) == 802 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["doc_id"] < 800 and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in held)
    assert right >= 0.95 * len(held)


def test_toxicity_finds_terms_that_tell_nothing_alone(spark):
    """Made up: a text is toxic if it holds just one of "vexil" and "norbs", among 3,000 words as good as any."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(3000):
        found = words(rng, 60, 3000) + [["vexil", "norbs"], ["vexil"], ["norbs"], []][i % 4]
        rng.shuffle(found)
        texts.append(" ".join(found))
        labels.append((i, int(i % 4 in (1, 2))))
    docs, marked = table(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = docs.select("doc_id", toxicity.toxicity_score(docs, marked).alias("score")).collect()
    held = [r for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 in (1, 2)) for r in held) >= 0.95 * len(held)


def test_labelled_sample_holds_one_text_of_a_repeated_id(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None), (None, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 1), (4, None), (None, 1)], "doc_id long, toxic int")
    rows = labelled_sample(docs, labels, "doc_id", "text", "toxic", 1 << 32, 10).collect()
    assert sorted(map(tuple, rows), key=str) == [("a", 1.0), (None, 0.0)]


@pytest.mark.parametrize("query, level", [(toxicity.document_toxicity, 0.5), (quality.document_quality, 0.3)])
def test_classified_documents_say_what_was_held_out_and_predicted(spark, query, level):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    rows = query(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in read_table(spark, folder, "documents").select("doc_id").collect())
    for r in rows:
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= level)
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)


def test_quality_votes_on_held_out_texts(spark):
    """Made up: good texts are prose, bad ones are signs, numbers and repeats."""
    rng = random.Random(5)
    good = lambda: " ".join(words(rng, 60)).replace("w1", "river").replace("w2", "stone")
    bad = lambda: " ".join(rng.choice(["$$$", "CLICK", "1234", "!!", "BUY"]) for _ in range(60))
    texts = [good() if i % 2 else bad() for i in range(300)]
    docs = table(spark, [*texts, None, "", "x " * 100_000])
    marked = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    rows = docs.select("doc_id", quality.quality_score(docs, marked).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["doc_id"] < 300 and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert all((r["score"] >= 0.3) == bool(r["doc_id"] % 2) for r in held)


def test_licenses_survive_case_punctuation_and_spelling(spark):
    texts = [
        "Copyright (c) 2020 Someone\nRELEASED UNDER THE MIT LICENCE!!", "some prose\r\nLicensed under the Apache License, Version 2.0.\nmore",
        licenses.TEXTS["MIT"].replace("\n", " ").replace(",", " ,"), "the MIT license is short and popular", None, "", "...",
    ]
    found = licenses.find_licenses(table(spark, texts), licenses.known_licenses(spark)).collect()
    assert {(r["doc_id"], r["license"], r["line"]) for r in found} == {(0, "MIT", 0), (0, "MIT", 2), (1, "Apache-2.0", 2), (2, "MIT", 0)}


def test_whole_licenses_are_found_at_any_line_width(spark):
    """Texts keep their paragraphs, and lines that name a holder stay lines of their own."""
    holder = re.compile(r"(?im)^(.*copyright (?:\(c\)|©|\[yyyy\]).*)$")
    texts, expected = [], []
    for key, text in licenses.whole_texts():
        texts.append(text)
        for width in (50, 66, 72, 80, 100):
            parts = re.split(r"\n\s*\n", holder.sub(r"\n\n\1\n\n", text))
            texts.append("\n\n".join(p if holder.search(p) else textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in parts))
        expected += [key] * 6
    found = licenses.find_licenses(table(spark, texts), licenses.known_licenses(spark)).where("line = 0").collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == list(enumerate(expected))
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "CC0-1.0", "CC-BY-SA-4.0"} == set(expected)


def test_license_headers_and_titles_are_found(spark):
    texts = [
        '# Copyright 2020 Someone\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file',
        "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + licenses.TEXTS["MIT"],
    ]
    found = licenses.find_licenses(table(spark, texts), licenses.known_licenses(spark)).collect()
    assert {(r["doc_id"], r["license"], r["line"]) for r in found} == {(0, "Apache-2.0", 2), (1, "MIT", 0), (1, "MIT", 1)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = {
        "components": simhash.near_duplicates(docs), "kept": simhash.deduplicate(docs),
        "mix": mixing.mix_counts(docs), "mixed": mixing.mix_documents(docs),
        "packed": packing.pack(docs, packing.default_vocabulary()), "scored": language_model.score_texts(docs),
        "toxic": docs.select(toxicity.toxicity_score(docs, labels)), "good": docs.select(quality.quality_score(docs, labels)),
        "licenses": licenses.find_licenses(docs, licenses.known_licenses(spark)),
    }
    assert {k: v.count() for k, v in results.items()} == dict.fromkeys(results, 0)
