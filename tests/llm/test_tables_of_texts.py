"""Phrases, manifests and benchmark overlaps against plain Python versions.

The texts in here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clearfee.llm import benchmark_overlap, dataset_manifest, licence_scan, main_text, phrase_mining

# Columns named like results and helpers must not disturb the operators.
SCHEMA = ("doc_id long, source string, lang string, n_chars long, text string, "
          "words int, rank int, row int, tree string, items int, path int")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, count: int, letters: str = "abcÉß") -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 2))) for _ in range(count)]
    return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " \r\n"]) for w in words)


TEXTS = [None, "", " \n\t ", "One", "One", "two, WORDS", prose(1, 900), prose(1, 900), prose(2, 900).upper(),
         "again and Again " * 40, "中文 🙂\x1c!x\x0by", prose(3, 6000)]


def documents(spark, texts=TEXTS):
    langs = [None, "en", "en", "é", "und"]
    rows = [(i // 2 * 3 if i != 5 else None, None if i % 4 else f"s{i}", langs[i % 5], i, t, 1, 2, 3, "4", 5, 6)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def area(spark, scratch):
    def write(**tables):
        for name, rows in tables.items():
            rows.write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


# ---------------------------------------------------------------- manifest

def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def combine(nodes):
    """The root of the nodes, and each node's siblings up to it."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[at:at + 8] for at in range(0, len(nodes), 8)]
        for r, run in enumerate(runs):
            for at in range(len(run)):
                for leaf in members[8 * r + at]:
                    paths[leaf].append(("".join(run[:at]), "".join(run[at + 1:])))
        members = [sum(members[at:at + 8], []) for at in range(0, len(nodes), 8)]
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def all_proofs(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[(row.lang is not None, (row.lang or "").encode())].append(row)
    names = sorted(trees)
    for name in names:
        trees[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text)))
    built = [combine([leaf_of(r, r.text) for r in trees[name]]) for name in names]
    root, tops = combine([subroot for subroot, _ in built])
    for name, (subroot, paths), top in zip(names, built, tops):
        for row, path in zip(trees[name], paths):
            text = row.text
            if text is not None and row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0:
                text = text.translate(SMALL)
            node = leaf_of(row, text)
            for left, right in path + top:
                node = digest(left + node + right)
            yield (row.doc_id, leaf_of(row, row.text), subroot, root,
                   digest("".join(a + b for a, b in path + top)), node, node == root)


def by_text(rows):
    return sorted(map(repr, map(tuple, rows)))


def test_every_proof_leads_to_the_root(spark, area):
    rows = documents(spark, TEXTS + [f"Text {i % 70}" for i in range(150)])
    found = dataset_manifest.document_proofs(spark, area(documents=rows)).collect()
    assert by_text(found) == by_text(all_proofs(rows.collect()))
    assert {r.verified for r in found} == {True, False}


@pytest.mark.parametrize("count", [0, 1])
def test_manifest_of_hardly_any_rows(spark, area, count):
    rows = documents(spark, TEXTS[:count])
    found = dataset_manifest.document_proofs(spark, area(documents=rows)).collect()
    assert by_text(found) == (by_text(all_proofs(rows.collect())) if count else [])


def test_single_leaves_can_be_proven(spark):
    leaves = spark.range(600).select(F.lit("t").alias("tree"), F.col("id").alias("rank"), F.lit(600).alias("nodes"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    manifest = dataset_manifest.build_manifest(leaves)
    asked = leaves.where("rank in (0, 63, 599)").drop("nodes")
    proofs = dataset_manifest.prove(manifest, asked).withColumn(
        "root", dataset_manifest.fold(F.col("digest"), F.col("path"))).collect()
    root = combine([digest(str(i)) for i in range(600)])[0]
    assert sorted(p["rank"] for p in proofs) == [0, 63, 599]
    assert {p["root"] for p in proofs} == {root}


# ---------------------------------------------------------------- benchmark overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def overlap(documents, items, window=10):
    windows = defaultdict(set)
    for item in items:
        words = WORD.findall((item.text or "").translate(SMALL))
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[at:at + size])] |= {str(item.item_id)} - {"None"}
    for row in documents:
        words = WORD.findall((row.text or "").translate(SMALL))
        hit, found = set(), set()
        for size in set(map(len, windows)):
            for at in range(len(words) - size + 1):
                held = windows.get(tuple(words[at:at + size]))
                if held is not None:
                    hit.update(range(at, at + size))
                    found |= held
        yield (row.doc_id, len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))


def test_windows_of_all_sizes_are_found(spark, area):
    passage = " ".join(f"w{i}" for i in range(30))
    texts = TEXTS + [f"Before {passage} after", passage.upper(), passage[4:40], "w3, w4: w5! w6", f"{passage} {passage}",
                     "solo", "x solo x", "a b c d e f g h i j"]
    items = [(1, passage), (1, passage), (20, f"other words first {passage}"), (3, None), (4, ""), (5, "SOLO"),
             (6, "w3 w4 w5"), (7, prose(3, 40)), (None, "a b c d e f"), (8, "never seen in any document at all")]
    rows, bench = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap.document_contamination(spark, area(documents=rows, benchmark=bench)).collect()
    assert by_text(found) == by_text(overlap(rows.collect(), bench.collect()))
    assert sum(r.contaminated for r in found) >= 8


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_overlap_with_an_empty_table(spark, area, empty):
    tables = {"documents": documents(spark), "benchmark": spark.createDataFrame([(1, "one")], "item_id long, text string")}
    tables[empty] = tables[empty].limit(0)
    found = benchmark_overlap.document_contamination(spark, area(**tables)).collect()
    assert by_text(found) == by_text(overlap(tables["documents"].collect(), tables["benchmark"].collect()))


# ---------------------------------------------------------------- phrases

def phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[a:a + n]) for n in range(1, 5) for a in range(len(words) - n + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[a:b] for p in often for a in range(len(p)) for b in range(a + 2, len(p) + 1)
                  if (a, b) != (0, len(p)) and 100 * often[p] >= 80 * f[p[a:b]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


def test_phrases_match_plain_counts(spark):
    rows = documents(spark)
    for least, top in ((3, 40), (30, 2000)):
        found = phrase_mining.mine_phrases(rows, least=least, top=top).collect()
        assert by_text(found) == by_text(phrases(rows.collect(), least, top))
    assert phrase_mining.mine_phrases(rows.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [3, 16, 17, 30])
def test_filters_lose_nothing(bits):
    """Keys of one and two integers, over several quotients, come back as they went in."""
    import pyarrow as pa

    rng = np.random.default_rng(bits)
    vocabulary = rng.integers(1, 1 << bits, 6)
    blocks, expected = [], Counter()
    for _ in range(3):
        ids = np.where(rng.random(4000) < 0.05, 0, rng.choice(vocabulary, 4000))
        for size in (2, 3, 4):
            runs = np.stack([ids[a:len(ids) - size + a + 1] for a in range(size)], 1)
            expected.update(map(tuple, runs[(runs > 0).all(1)].tolist()))
        known, places = np.unique(ids[ids > 0], return_inverse=True)
        sequence = np.zeros(len(ids), np.uint64)
        sequence[ids > 0] = places + 1
        listed = pa.array([[{"place": i + 1, "id": int(x)} for i, x in enumerate(known)]],
                          pa.list_(pa.struct([("place", pa.int32()), ("id", pa.int32())])))
        blocks.append(pa.RecordBatch.from_arrays(
            [pa.array(["en"]), pa.array([4], pa.int32()), pa.array([phrase_mining.pack(sequence)]), listed],
            ["lang", "quotients", "sequence", "ids"]))
    filters = defaultdict(list)
    for batch in phrase_mining.fill_filters(bits, range(1, 5))(iter(blocks)):
        filters[batch["size"][0].as_py(), batch["quotient"][0].as_py()].append(batch)
    found = Counter()
    for parts in filters.values():
        merged = phrase_mining.merge_filters(bits, 2)(pa.Table.from_batches(parts))
        found.update({tuple(r["words"]): r["count"] for r in merged.to_pylist()})
    assert found == Counter({p: n for p, n in expected.items() if n >= 2})


# ---------------------------------------------------------------- pages and licences

LONG, SHORT = "This sentence tells the story at some length. " * 12, "One more short remark of the story."


@pytest.mark.parametrize("page, expected", [
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG[:230]}</p></div>", f"{LONG} {LONG} {LONG[:230]}"),
    (f"<article><p>{LONG}</p></article><article><p>{SHORT}</p></article>", f"{LONG} {SHORT}"),
    (f"<article><p>{LONG}</p><div class='share-price'>{SHORT}</div><p class='related-work'>{SHORT}</p></article>",
     f"{LONG} {SHORT} {SHORT}"),
    (f"<div><h1>Headline</h1><div class='text'><p>{LONG}</p><p>{LONG}</p></div></div>", f"Headline {LONG} {LONG}"),
    (f"<article><p>{LONG}</p><div class='share-buttons'>{SHORT}</div></article><ul class='menu'><li>Home</ul>"
     f"<div class='comment-list'><p>{LONG}</p></div>", LONG),
])
def test_whole_article_is_kept(page, expected):
    found = main_text.extract(f"<html><body><nav><a href='/'>Home</a></nav>{page}<footer>Legal</footer></body></html>")
    assert found == " ".join(expected.split())


def test_main_text_of_odd_pages(spark, area):
    pages = [(1, "a", None, 1), (2, None, "", 1), (3, "c", f"<p>{LONG}</p>", 1), (3, "c", f"<p>{LONG}</p>", 1)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, text int")
    found = main_text.page_main_text(spark, area(pages=rows)).collect()
    text = LONG.strip()
    assert by_text(found) == by_text([(1, "a", "", 0), (2, None, "", 0), *[(3, "c", text, len(text))] * 2])
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


def test_licence_after_many_copyright_holders(spark):
    holders = ", ".join(f"2{i:03} Nobody Number {i}" for i in range(200))
    texts = [f"Copyright {holders}. Licensed under the MIT License.", f"Copyright {holders}, and no licence follows.",
             "copyright 2020 " * 40_000]
    rows = documents(spark, texts).withColumn("doc_id", F.col("n_chars"))
    found = licence_scan.scan_licences(rows, licence_scan.known_digests(spark)).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {0: ["MIT"], 1: [], 2: []}
