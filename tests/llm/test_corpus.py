"""Text corpus operators against plain Python versions, on small rows.

The texts, addresses and numbers in here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from clearfee.llm import (
    byte_bpe,
    licence_scan,
    main_text,
    near_duplicates,
    personal_data,
    repeated_passages,
    repetition_quality,
    source_mixing,
    token_files,
    vector_search,
)
from clearfee.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# The split pattern published with the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Columns named like results must not disturb them.
SCHEMA = "doc_id long, text string, source string, id int, n_words int, start string, chars int, kept int"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(count))


BASE = words(1, 300)
TEXTS = [
    None, "", " \n\t ", "one", "Two words", BASE, BASE, BASE.replace(" a", " b", 2), words(2, 120) + BASE[300:900],
    "line that repeats\n" * 60, "x" * 3000, "it's  here,\n\n 12345 中文🙂 \x1c " + words(3, 80), words(4, 20_000),
]


def rows(spark, texts=TEXTS):
    data = [(i, t, f"s{i % 3}" if i else None, 1, 2, "3", 4, 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, SCHEMA)


def collected(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_bpe_matches_the_library_and_decodes_to_the_text(spark):
    ranks = byte_bpe.read_rank_file()
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.read_ranks(ranks))
    encoded = byte_bpe.encode_texts(rows(spark), ranks)
    got = collected(byte_bpe.decode_tokens(encoded, ranks, ["doc_id", "token_ids"]))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert got[i].decoded == (text or "")


def test_streaming_decoder_joins_characters_cut_in_two():
    data = "é中🙂a".encode()
    assert "".join(byte_bpe.stream_text(data[i:i + 1] for i in range(len(data)))) == "é中🙂a"


def test_token_files_read_back_as_written(spark):
    folder = "file://" + tempfile.mkdtemp(prefix="tokens-")
    definition = token_files.read_tokenizer()
    token_files.write_token_files(rows(spark).orderBy(F.rand(3)), definition, folder)
    library = token_files.Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    start, got = 0, collected(token_files.read_token_files(spark, folder))
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i].start, zlib.crc32(got[i].token_ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_odd_characters_are_cut_as_the_library_does():
    """Texts made up of letters, numbers, marks and white space of many kinds."""
    rng = random.Random(11)
    signs = [*"abZéß'stl.,_-09²½Ⅷ٣ひ漢e\u0301\u200d😀\x00\x1c\x85\xa0\u3000\t\r\n", " ", " ", " "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(5_000)]
    texts += ["".join(chr(rng.randrange(0xD800)) for _ in range(40)) for _ in range(1_000)]
    encoder = token_files.Encoder(token_files.read_tokenizer())
    assert encoder.cuts
    assert list(encoder.encode(texts)) == [ids.tobytes() for ids in encoder.whole(texts)]


def repeated(texts, length):
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = {k for i in range(len(text) - length + 1) if count[text[i:i + length]] > 1
                for k in range(i, i + length)}
        spans = sum(k - 1 not in gone for k in gone)
        yield len(text), len(gone), spans, bytes(b for k, b in enumerate(text) if k not in gone)


@pytest.mark.parametrize("crowd", [repeated_passages.CORE_PHRASES, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CORE_PHRASES", crowd)
    texts = [*TEXTS[:-1], "y" + BASE[100:500] + "z", "q" + BASE[100:450] + "r"]
    got = collected(repeated_passages.remove_repeated_passages(rows(spark, texts)))
    wanted = repeated([(t or "").encode() for t in texts], repeated_passages.PASSAGE_BYTES)
    for i, want in enumerate(wanted):
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == want


def test_near_duplicates_match_all_pairs(spark):
    copies = [BASE.replace(w, "edited", 1) for w in BASE.split()[::23]]
    texts = [*TEXTS, *copies, *(c + " " + words(9, 8) for c in copies)]
    sets = []
    for text in texts:
        found = WORDS.findall((text or "").lower())
        sets.append({tuple(found[i:i + 3]) for i in range(max(len(found) - 2, 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = collected(near_duplicates.group_near_duplicates(rows(spark, texts), percent=85, size=3))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [
        (len(s), g) for s, g in zip(sets, group)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = collected(connected_components(spark.createDataFrame(links, "a long, b long")), "id")
    assert {r.component for i, r in got.items() if 100 <= i <= 140} == {100}
    assert {r.component for i, r in got.items() if i >= 200} == {7}


def test_repetition_counts_and_verdicts(spark):
    got = collected(repetition_quality.score_repetition(rows(spark)))
    assert got[9].n_dup_lines == 59 and got[9].base_failed and not got[9].kept
    assert (got[9].n_words, got[9].n_repeat_words, got[9].word_chars) == (180, 180, 60 * 15)
    assert got[12].kept and got[12].n_repeat_words == 0
    assert got[0].n_words == 0 and not got[0].kept


def luhn(number: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


STRICT = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) < 256),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19
     and luhn(re.sub("[^0-9]", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
)


def test_remembered_word_hashes_stay_small():
    tracemalloc.start()
    hashes = near_duplicates.WordHashes()
    for number in range(300_000):
        assert hashes[b"%d" % number] == near_duplicates.xxhash.xxh3_64_intdigest(b"%d" % number)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 25_000_000


def test_personal_data_is_found_and_redacted(spark):
    texts = [*TEXTS, "a@b.c_x@d.e @x.y a..b@c-d.e.f.@g", "1.2.3.4.5.6.7.8 300.1.1.1 1.1.1.0255",
             "🙂 4111 1111 1111 1111 5, 4111-1111-1111-1112", "+1 (234) 555-7777. +49-30-12345678901234567",
             "5" * 3000, "1 " * 5000, "a" * 50_000 + "@b.c"]
    frame = rows(spark, texts)
    strict = personal_data.strict_spans(F.coalesce("text", F.lit("")))
    got = collected(frame.select("doc_id", personal_data.listed(strict).alias("spans"),
                                 personal_data.redact(F.col("text"), strict).alias("clean")))
    for i, text in enumerate(texts):
        want = [(kind, m.start(), m.end()) for kind, pattern, holds in STRICT
                for m in re.finditer(pattern, text or "") if holds(m[0])]
        assert got[i].spans == ",".join(f"{k}:{a}:{b}" for k, a, b in want)
    assert got[len(TEXTS) + 3].clean == "<PHONE>. +49-30-12345678901234567"
    assert got[0].clean is None


def test_spans_are_counted_by_kind(spark, scratch):
    # Made-up values of every kind, in different numbers.
    text = ("a@b.c, 1.2.3.4, 5.6.7.8, 4111 1111 1111 1111, 4111-1111-1111-1111, 4111111111111111, "
            "+1 (234) 555-7777, +1 (234) 555-7778, +1 (234) 555-7779, +1 (234) 555-7770")
    rows(spark, [text, None]).write.parquet(f"{scratch}/documents.parquet")
    got = collected(personal_data.personal_data_spans(spark, scratch))
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in (got[0], got[1])] == [(1, 2, 3, 4), (0, 0, 0, 0)]


def test_trees_are_fitted_to_confirmed_proposals(spark):
    rng = random.Random(5)
    texts = [f"phone +1 (234) 555-{rng.randint(1000, 9999)} or order {rng.randint(10**7, 10**8)}" for _ in range(300)]
    strict, every = personal_data.find_personal_data(rows(spark, texts))
    got = rows(spark, texts).select(F.size(strict).alias("s"), F.size(every).alias("e")).collect()
    assert {(r.s, r.e) for r in got} == {(1, 1)}


def test_trees_find_loose_forms_and_leave_look_alikes(spark):
    rng = random.Random(6)
    known = [f"{words(i, 4)} +1 (234) 555-{rng.randint(1000, 9999)} or a{i}@b{i % 7}.example.org" for i in range(300)]
    loose = ["ask (555) 123-4567 now", "ask 555.123.4567 now", "ask jane (at) example (dot) com", "ask jo [at] example.com"]
    others = ["on 2024-05-17 10:30", "order 12345678", "version 10.20.3045", "3 @ 12.50 each", "from 1914-1918"]
    # Loose forms are not learnt as something else where they are common.
    frame = rows(spark, known + loose * 100 + others)
    _, every = personal_data.find_personal_data(frame)
    got = collected(frame.select("doc_id", personal_data.redact(F.col("text"), every).alias("clean")))
    clean = [got[i].clean for i in range(len(known), len(got))]
    assert clean == ["ask <PHONE> now", "ask <PHONE> now", "ask <EMAIL>", "ask <EMAIL>"] * 100 + others


def test_mix_keeps_every_source_within_a_block_of_its_share(spark):
    shares = source_mixing.whole_shares({"a": 5, "b": 3, "c": 1, "d": 0.01}, 97)
    seen = Counter()
    for source, _, _, slot in source_mixing.plan_period(shares):
        seen[source] += 1
        assert all(abs(seen[s] - n * (slot + 1) / 97) < 1 for s, n in shares.items())
    texts = [words(i, 30) for i in range(300)]
    got = source_mixing.mix_sources(rows(spark, texts), block_chars=500).collect()
    assert sorted(r.doc_id for r in got) == list(range(300))
    for source in {r.source for r in got}:
        own = sorted((r.start, r.chars, r.slot) for r in got if r.source == source)
        assert all(a[0] + a[1] == b[0] and a[2] <= b[2] for a, b in zip(own, own[1:]))


def test_token_rows_tell_their_place_in_the_mix(spark, scratch):
    # Later files are larger, and larger files are read first.
    texts = [words(i, 5 + i * i) for i in range(60)]
    path = f"{scratch}/mixed"
    (rows(spark, texts).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
     .write.option("maxRecordsPerFile", 4).parquet(path))
    got = corpus_pipeline.encode_as_tokens(spark, spark.read.parquet(path), scratch).collect()
    assert [r.doc_id for r in got] != list(range(60))
    assert [r.doc_id for r in sorted(got, key=lambda r: r.mix_place)] == list(range(60))


def test_licences_in_other_spellings(spark):
    texts = [*TEXTS, "The MIT Licence (MIT)\nCopyright (c) 2020 A. Nobody\n\n" + licence_scan.known_texts()[0][1].upper(),
             "text\n  released under the MIT licence.\nmore"]
    got = collected(licence_scan.scan_licences(rows(spark, texts), licence_scan.known_digests(spark)))
    assert (got[len(TEXTS)].licences, got[len(TEXTS)].is_licence) == (["MIT"], True)
    assert (got[len(TEXTS) + 1].licences, got[len(TEXTS) + 1].is_licence) == (["MIT"], False)
    assert len(got) == len(texts) and got[5].licences == []


def test_notices_after_a_copyright_statement_and_standard_headers(spark):
    grant = " ".join(licence_scan.known_texts()[0][1].split())
    gnu = ("# Some tool\n#\n# This program is free software: you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n"
           "# (at your option) any later version.\n#\nimport os")
    texts = ["Copyright 2020 X. Licensed under the MIT License.", f"Copyright (c) 2020 A. Nobody {grant}",
             f"MIT License Copyright (c) 2020 A. Nobody, Inc. All rights reserved. {grant}",
             '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use', gnu]
    got = collected(licence_scan.scan_licences(rows(spark, texts), licence_scan.known_digests(spark)))
    assert [got[i].licences for i in range(5)] == [["MIT"], ["MIT"], ["MIT"], ["Apache-2.0"], ["GPL-3.0"]]


def test_full_texts_of_long_licences(spark):
    folder = os.path.join(os.path.dirname(licence_scan.__file__), "licences")
    names = sorted(os.listdir(folder))
    texts = [open(os.path.join(folder, name), encoding="utf-8").read() for name in names]
    # The holder is made up.
    texts.append(texts[names.index("Apache-2.0.txt")].replace("[yyyy] [name of copyright owner]", "2020 A. Nobody"))
    got = collected(licence_scan.scan_licences(rows(spark, texts), licence_scan.known_digests(spark)))
    assert len(names) == 8 and all(got[i].is_licence for i in range(9))
    assert [got[i].licences for i in range(9)] == [[n.removesuffix(".txt")] for n in [*names, "Apache-2.0.txt"]]


@pytest.mark.parametrize("relax, recall", [(1.0, 1.0), (vector_search.RELAX, 0.9)])
def test_nearest_vectors_against_all_products(spark, relax, recall):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 12)).astype("f4").astype(float)
    vectors[40:60] = vectors[3]
    data = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    data += [(2000, None, 0), (2020, [0.0] * 12, 0), (2040, [float("nan")] * 12, 0), (2060, [None] * 12, 0), data[20]]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, rank int")
    found = vector_search.nearest_vectors(frame, F.col("id") % 20 == 0, relax=relax, shard_rows=600, block_rows=40)
    got = Counter()
    for row in found.collect():
        got[row.query_id, row.vec_id] += 1
    hits = 0
    for query in range(0, 1500, 20):
        score = sum(vectors[:, c] * vectors[query, c] for c in range(12))
        score[query] = -np.inf
        hits += sum(got[query, int(i)] for i in np.lexsort((np.arange(1500), -score))[:20])
    assert sum(got.values()) == 75 * 20 and hits >= recall * 75 * 20


PAGE = """<html><head><title>t</title><script>var t="</p>";</script></head><body><header>Site</header>
<nav><a href="/">Home</a></nav><div class="ad">Buy this now, it is very good and also cheap.</div>{}
<div id="comments"><p>I liked this article a lot, thank you for it.</p></div><footer>&copy; us</footer>"""
STORY = "<h1>A &amp; B</h1><p>One <b>bold</b> and\n long line of the story that goes on.<p>Short.<br>End"


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<div id=story>{}</div>", "<main>{}</main>"])
def test_main_text_without_the_rest(wrap):
    assert main_text.extract(PAGE.format(wrap.format(STORY))) == (
        "A & B One bold and long line of the story that goes on. Short. End")
    assert main_text.extract("") == main_text.extract("<p></b><script>x") == ""


def test_dense_text_chooses_the_region_and_articles_only_its_borders():
    story = "".join(f"<p>{words(i, 60)}</p>" for i in range(5))
    text = " ".join(words(i, 60) for i in range(5))
    cards = "<article><a href=/a>Other news</a></article><article><a href=/b>More</a></article>" * 3
    assert main_text.extract(f"<div><h1>Title</h1>{story}</div><div>{cards}</div>") == f"Title {text}"
    assert main_text.extract(f"<main><h1>Title</h1><div>{story}</div>{cards}</main>") == f"Title {text}"
    assert main_text.extract(f"<article>{story}</article><article>{story}</article>{cards}") == f"{text} {text}"


@pytest.mark.parametrize("wrap", [
    "<div class='content has-sidebar'><article>{}</article></div>", "<div class=no-sidebar><div>{}</div></div>",
    "<form id=search><div class='page no-comments'><main>{}</main></div></form>",
    "<div class=has-sidebar><article>{}</article><div class=related><article>Another story</article></div></div>"])
def test_marked_wrappers_around_the_article_are_kept(wrap):
    story = f"<p>{words(1, 60)}</p><p>{words(2, 60)}</p>"
    assert main_text.extract(PAGE.format(wrap.format(story))) == f"{words(1, 60)} {words(2, 60)}"


def test_empty_tables(spark):
    none = rows(spark, [])
    results = (
        byte_bpe.encode_texts(none, byte_bpe.read_rank_file()), repetition_quality.score_repetition(none),
        near_duplicates.group_near_duplicates(none), source_mixing.mix_sources(none),
        repeated_passages.remove_repeated_passages(none),
        licence_scan.scan_licences(none, licence_scan.known_digests(spark)),
        none.select(*personal_data.find_personal_data(none)),
    )
    assert [frame.count() for frame in results] == [0] * len(results)
    folder = "file://" + tempfile.mkdtemp(prefix="tokens-")
    token_files.write_token_files(none, token_files.read_tokenizer(), folder)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_whole_rows_survive_the_filters_once(spark):
    frame = rows(spark).unionAll(rows(spark))
    kept = near_duplicates.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(TEXTS)) if i not in (6, 7)]
    mixed = source_mixing.sort_by_mix(frame)
    assert mixed.columns == frame.columns and mixed.count() == frame.count()
    assert repetition_quality.drop_repetitive(frame).columns == frame.columns


def test_digest_of_the_library_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = byte_bpe.token_round_trip(spark, root).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in got)
