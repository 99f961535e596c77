"""Training-data operators on small rows, odd ones included, against brute force and round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcredit.llm import (
    circulant_minhash,
    compression_quality,
    flat_graph,
    licence_rules,
    paragraph_sketch,
    secret_scan,
    sentence_spans,
    source_mixing,
    token_offsets,
    url_language,
)

DOCS = "doc_id long, text string, lang string, source string, score double"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


def frame(spark, texts):
    """Documents with an extra column whose name some operators also use."""
    return spark.createDataFrame([(i, t, "en", "src0", 0.5) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "one", "é😀 ﬁ", "x" * 50_000]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_token_ids_match_the_library_and_spans_cover_the_text(spark):
    model = token_offsets.model_bytes()
    library = token_offsets.OffsetEncoder(model).library
    texts = [*ODD, "  two  spaces ", "a▁b", "line\nbreak", words(1, 300)]
    for row in token_offsets.encode_documents(frame(spark, texts), model).collect():
        text = row.text or ""
        assert row.encoding.ids == library.encode(text, add_bos=True, add_eos=True)
        assert row.encoding.ends[-1] == len(text.encode())
        assert row.encoding.starts[2:] == row.encoding.ends[1:-1] or not text


def test_character_map_takes_the_longest_prefix():
    # A trie made for the test with the rules "a" -> "1" and "ab" -> "2".
    units = [0] * 1024
    units[0] = 256 << 10
    a = 256 ^ ord("a")
    units[a] = ord("a") | 1 << 8 | (512 ^ a) << 10 if (512 ^ a) < 1 << 21 else 0
    base = 512
    units[base] = 1 << 31
    b = base ^ ord("b")
    units[b] = ord("b") | 1 << 8 | (768 ^ b) << 10
    units[768] = 1 << 31 | 2
    blob = np.array(units, "<u4").tobytes()
    rules = token_offsets.CharacterMap(len(blob).to_bytes(4, "little") + blob + b"1\x002\x00")
    assert rules.longest(b"abc", 0) == (2, b"2")
    assert rules.longest(b"acb", 0) == (1, b"1")
    assert rules.longest(b"cab", 0) is None


def test_near_duplicates_match_brute_force(spark):
    base = words(2, 120)
    near = [" ".join(w if i != 7 * k + 9 else "changed" for i, w in enumerate(base.split())) for k in range(12)]
    texts = [*ODD, base, *near, base.upper(), words(3, 80), "a b c", "A b\tc"]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    groups = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    groups[i] = min(groups[i], groups[j])
    rows = {r.doc_id: r for r in circulant_minhash.near_duplicates(frame(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == groups
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert circulant_minhash.near_duplicates(frame(spark, [])).count() == 0


def test_secrets_by_pattern_and_by_model(spark):
    # Credentials here are made up for the test.
    pick = random.Random(4)
    keys = ["".join(pick.choices("0123456789abcdefABCDEFGHJKLMNPQRSTUVWXYZ", k=32)) for _ in range(60)]
    texts = [f"configuration_parameter {words(i, 5)} password = {k} authentication_handler" for i, k in enumerate(keys)]
    texts += [*ODD, "token=secret: abcdefghij", f"see {keys[0][::-1]} here", "é AKIA" + "Q" * 16]
    found = secret_scan.find_secrets(frame(spark, texts))
    rows = {r.doc.doc_id: r for r in found.collect()}
    pattern = re.compile(secret_scan.ASSIGN_PATTERN)
    for i, text in enumerate(texts):
        want = [(m.start(), m.end()) for m in pattern.finditer(text or "") if len(m[2]) >= 8]
        assert [(x.start, x.end) for x in rows[i].assign] == want
    assert [(x.kind, x.start, x.end) for x in rows[len(texts) - 2].spans] == [("random", 4, 36)]
    assert [(x.kind, x.start) for x in rows[len(texts) - 1].spans] == [("access", 2)]
    clean = found.select("doc.doc_id", secret_scan.redact(found.text, found.spans).alias("text")).collect()
    assert not any(k in r.text for r in clean for k in keys)


def test_random_strings_stand_out_from_ordinary_names(spark):
    # Neither the strings nor the names are among the training samples; all are made up for the test.
    pick = random.Random(77)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = [letters, letters + "0123456789", letters[:26] + "0123456789", letters[26:] + "0123456789"]
    strings = ["".join(pick.choices(a, k=20)) for a in alphabets for _ in range(50)]
    names = """2023-04-15T10-22-33Z_backup src/main/java/com/example/App getElementsByTagName IMG_20230415_102233
    home/user/works/thesis MAX_CONNECTIONS_PER_HOST backup-2024-01-31-final abstractSingletonProxyFactoryBean
    utm_campaign=spring_sale_2024 section-12-subsection-4 internationalization HTTP_INTERNAL_SERVER_ERROR
    123e4567-e89b-12d3-a456-426614174000 id=123e4567-e89b-12d3-a456-426614174000 ====================
    aaaaaaaaaaaaaaaaaaaaaaaa node_modules/lodash/fp""".split()
    rows = secret_scan.find_secrets(frame(spark, [*strings, *names])).collect()
    found = {r.doc.doc_id for r in rows if r.spans}
    assert len(found & set(range(len(strings)))) >= 0.9 * len(strings)
    assert [n for i, n in enumerate(names, len(strings)) if i in found] == []


@pytest.mark.parametrize("width", [16, 24, 40, 80, 10_000])
def test_licences_are_found_at_every_line_width_and_for_every_holder(spark, width):
    known = licence_rules.SENTENCES
    terms = " ".join(known[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = {f"{known['mit-grant']} {known['mit-condition']}": "MIT", f"{terms} The end.": "BSD-2-Clause"}
    texts |= {f"{terms} {known['bsd-names'].replace('*', n)}": "BSD-3-Clause" for n in ("Google Inc.", "the University of Q., R. and S.")}
    wrapped = ["\n".join(textwrap.wrap(t, width, break_long_words=False, break_on_hyphens=False)) for t in texts]
    rows = {r.doc_id: r.licences for r in licence_rules.scan_licences(frame(spark, wrapped)).collect()}
    assert [rows[i] for i in range(len(texts))] == [[x] for x in texts.values()]


def test_a_shrinking_source_changes_the_mix_smoothly():
    shares = [source_mixing.largest_share(np.array([a, 1 - a]), [np.array([0.3, 0.7])]) for a in np.arange(0.04, 0.02, -0.0005)]
    assert max(abs(a - b) for a, b in zip(shares, shares[1:])) < 0.03


def test_missed_targets_are_reported_and_callers_pass_their_own(spark):
    docs = frame(spark, [words(i, 20) for i in range(1_000)]).withColumn("source", F.when(F.col("doc_id") < 20, "rare").otherwise("web"))
    targets = {"source_group": {"rare": 0.3, "other": 0.7}, "lang_group": {"other": 1.0}, "topic": {"other": 1.0}}
    rows = source_mixing.mixing_decisions(docs, targets=targets).collect()
    assert {r.missed is not None for r in rows if r.source_group == "rare"} == {True}
    assert {r.missed for r in rows if r.source_group == "other"} == {None}
    assert "rare" in next(r.missed for r in rows if r.source_group == "rare")
    met = source_mixing.mixing_decisions(docs, targets=targets | {"source_group": {"rare": 0.02, "other": 0.98}}).collect()
    assert {r.missed for r in met} == {None}


def test_mix_meets_its_targets():
    totals = np.array([[[50.0, 5.0]], [[20.0, 25.0]]])
    fitted = source_mixing.rake(totals, [np.array([0.3, 0.7]), np.array([1.0]), np.array([0.6, 0.4])])
    assert np.allclose(fitted.sum(axis=(1, 2)), [0.3, 0.7]) and np.allclose(fitted.sum(axis=(0, 1)), [0.6, 0.4])


def test_mix_decides_on_every_document(spark):
    rows = source_mixing.mixing_decisions(frame(spark, [*ODD, words(5, 40)])).collect()
    assert len(rows) == len(ODD) + 1
    assert not any(r.sampled for r in rows if r.tokens == 0)
    assert source_mixing.mixing_decisions(frame(spark, [])).count() == 0


def test_one_document_of_a_rare_language_does_not_shrink_the_mix(spark):
    languages = F.split(F.lit("en en en de fr es"), " ")
    docs = frame(spark, [words(i, 20) for i in range(2_000)]).withColumns({
        "lang": F.when(F.col("doc_id") > 0, F.get(languages, (F.col("doc_id") % 6).cast("int"))),
        "source": F.when(F.col("doc_id") % 7 < 3, "src0").otherwise("src1"),
    })
    rows = source_mixing.mixing_decisions(docs).collect()
    assert next(r for r in rows if r.doc.doc_id == 0).probability == 1
    kept = [r for r in rows if r.sampled]
    assert len(kept) > 0.5 * len(rows)
    assert sum(r.source_group == "src0" for r in kept) == pytest.approx(0.3 * len(kept), rel=0.1)


def test_few_documents_of_a_wanted_language_do_not_shrink_the_mix():
    languages = [np.array([1.0]), np.array([0.7, 0.3])]
    assert source_mixing.largest_share(np.array([[70_000.0, 30.0]]), languages) > 0.99
    assert source_mixing.largest_share(np.array([[70_000.0, 15_000.0]]), languages) == pytest.approx(50 / 85, abs=0.01)


def test_quality_tells_unseen_texts_apart(spark):
    texts = [words(i, 60) if i % 2 else " ".join(f"{w}***" for w in words(i, 60).split()) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    model = compression_quality.train_quality_model(frame(spark, texts), labels)
    docs = frame(spark, [*texts, None, ""])
    scored = docs.select(
        "doc_id", compression_quality.quality_score(docs.text, model).alias("p"),
        compression_quality.held_out(docs.doc_id).alias("held_out"),
    ).collect()
    unseen = [r for r in scored if r.held_out and r.doc_id < 400]
    assert sum((r.p >= 0.3) == r.doc_id % 2 for r in unseen) >= 0.95 * len(unseen)
    assert all(0 <= r.p <= 1 for r in scored)
    for few, known in ((docs.limit(0), labels), (docs, labels.limit(0)), (docs, labels.where("quality = 1"))):
        model = compression_quality.train_quality_model(few, known)
        assert {r.p for r in docs.select(compression_quality.quality_score(docs.text, model).alias("p")).collect()} == {0.5}


def test_licences_need_all_sentences_in_order(spark):
    known = licence_rules.SENTENCES
    mit = known["mit-grant"].replace(" to deal", "\nto deal") + "\n\n" + known["mit-condition"]
    texts = [*ODD, mit, known["mit-condition"] + " " + known["mit-grant"], "x y.\nReleased under the MIT License. More"]
    rows = {r.doc_id: r for r in licence_rules.scan_licences(frame(spark, texts)).collect()}
    assert [rows[i].licences for i in range(len(texts))] == [[]] * len(ODD) + [["MIT"], [], ["MIT"]]
    assert texts[-1][rows[len(texts) - 1].matches[0].start :].startswith("Released")


def test_repeated_passage_stays_in_one_document(spark):
    passage = ". ".join(words(i, 9) for i in range(20, 27)) + ". "
    texts = [f"{words(6, 9)}. {passage}{words(7, 9)}.", *ODD, f"{words(8, 30)}. {passage}{words(9, 30)}."]
    rows = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(frame(spark, texts)).collect()}
    assert rows[0].text == texts[0]
    assert rows[len(texts) - 1].text == f"{words(8, 30)}. {words(9, 30)}."
    assert [rows[i + 1].text for i in range(len(ODD))] == [t or "" for t in ODD]


def test_common_licences_and_those_of_the_caller_are_known(spark):
    terms = "is free software; you can redistribute it and/or modify\nit under the terms of the GNU"
    by = "as published by\nthe Free Software Foundation; either version"
    later = "of the License, or\n(at your option) any later version."
    title = "    GNU GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n\n Copyright (C) 2007\n"
    texts = {
        f"This program {terms} General Public License {by} 2 {later}": "GPL-2.0-or-later",
        f"This program {terms} General Public License {by} 3 {later}": "GPL-3.0-or-later",
        f"This library {terms} Lesser General Public\nLicense {by} 2.1 {later}": "LGPL-2.1-or-later",
        f"This program {terms} Affero General Public License {by} 3 {later}": "AGPL-3.0-or-later",
        title: "GPL-3.0-only",
        f"{title}Terms.\n  This program {terms} General Public License {by} 3 {later}\n": "GPL-3.0-only",
        licence_rules.SENTENCES["isc-grant"]: "ISC",
        "This is free and unencumbered software released into the public domain.\n": "Unlicense",
    }
    rows = {r.doc_id: r.licences for r in licence_rules.scan_licences(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == [[x] for x in texts.values()]
    own = licence_rules.scan_licences(frame(spark, ["Only for friends."]), {"own": "Only for friends."}, [("Own", ["own"])])
    assert own.first().licences == ["Own"]


@pytest.mark.parametrize("marks", [(), (17, 34), range(1, 50)])
def test_repeated_passage_of_few_or_many_sentences_stays_in_one_document(spark, marks):
    passage = " ".join(w + "," * (i in marks) for i, w in enumerate(words(10, 50).split()))
    texts = [f"{words(11, 40)} {passage} {words(12, 40)}", f"{words(13, 30)} {passage} {words(14, 30)}"]
    rows = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(frame(spark, texts)).collect()}
    assert rows[0] == texts[0]
    left = rows[1].split()
    assert len(left) < 60 + 30
    assert [w for w in left if w not in passage.split()] == [*words(13, 30).split(), *words(14, 30).split()]


def test_url_rules_win_and_models_judge_the_rest(spark):
    urls = [f"https://a{i}.example.org/en/{2 + i % 7}" for i in range(60)]
    urls += [f"http://bets{i}.example.com/de/{i}" for i in range(60)]
    urls += ["http://X.Example.ORG/es/1?q", "nothing", None, "", "http://bets7.example.net/de/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_language.judge_urls(pages).collect()}
    assert (rows[120].host, rows[120].path, rows[120].rule) == ("x.example.org", "/es/1", "example.org/es/")
    assert [rows[i].verdict for i in (0, 60, 120, 124)] == ["allow", "block", "block", "block"]
    assert (rows[122].host, rows[122].path) == ("", "") and len(rows) == len(urls)
    assert url_language.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_language.judge_urls(pages, {"absent.example/": "block"}).collect()} == {"allow"}


def test_url_models_match_plain_counting(spark):
    seen = [("abcab", "allow"), ("abd", "allow"), ("xbcx", "block"), ("é/b", "block")]
    asked = ["abcx", "b", "qqq", "é/b"]

    def log_chance(text: str, verdict: str) -> float:
        grams = Counter(
            p[i - k : i + 1]
            for u, v in seen if v == verdict
            for p in ["\n" + u] for i in range(1, len(p)) for k in range(min(url_language.ORDER, i) + 1)
        )
        total, padded = 0.0, "\n" + text
        for i in range(1, len(padded)):
            chance = 1 / url_language.ALPHABET
            for k in range(min(url_language.ORDER, i) + 1):
                after = [n for g, n in grams.items() if g[:-1] == padded[i - k : i]]
                if after:
                    chance = (grams[padded[i - k : i + 1]] + len(after) * chance) / (sum(after) + len(after))
            total += math.log(chance)
        return total

    models = url_language.train_models(spark.createDataFrame(seen, "url string, verdict string"))
    urls = spark.createDataFrame([(u,) for u in [*asked, asked[0], "", None]], "url string")
    found = {r.url: r.difference for r in url_language.url_differences(urls, models).collect()}
    assert found == pytest.approx({u: (log_chance(u, "allow") - log_chance(u, "block")) / len(u) for u in asked}, abs=1e-7)


def test_vector_links_match_brute_force(spark):
    pick = np.random.default_rng(8)
    x = pick.normal(size=(300, 16))
    x[200:260] = x[0] + 0.05 * pick.normal(size=(60, 16))
    x[260:] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(300, None), (301, [0.0] * 16), (302, [float("nan")] + [1.0] * 15), (303, [None] * 16), (304, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = flat_graph.unit_rows(x)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r for r in flat_graph.near_duplicate_vectors(vectors).collect()}
    assert [found[i].n_links for i in range(305)] == [*links, 0, 0, 0, 0, 0]
    assert found[299].component_id == 5 and found[230].component_id == 0 and found[303].kept
    assert flat_graph.near_duplicate_vectors(vectors.where("vec_id > 299")).where("n_links > 0").count() == 0
    twice = vectors.where("vec_id in (7, 301)")
    assert flat_graph.near_duplicate_vectors(twice.union(twice)).count() == 4


def test_vectors_of_every_length_are_linked(spark):
    pick = np.random.default_rng(9)
    rows = [(i, pick.normal(size=16).tolist()) for i in range(40)]
    rare = pick.normal(size=8)
    rows += [(40, rare.tolist()), (41, rare.tolist()), (42, (2 * rare).tolist()), (43, (-rare).tolist()), (44, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in flat_graph.near_duplicate_vectors(vectors).collect()}
    assert [found[i] for i in range(40, 45)] == [(2, 40), (2, 40), (2, 40), (0, 43), (0, 44)]
    assert len(found) == len(rows)


def test_sketches_recover_what_differs(spark):
    lines = [words(i, 6) for i in range(30, 70)]
    texts = ["\n".join(lines), "\n".join([*lines[:-1], "new"]), *ODD, "one"]
    rows = {r.doc_id: r for r in paragraph_sketch.compare_with_edits(frame(spark, texts)).collect()}
    ordered = [(i, texts[i] or "") for i in reversed(range(len(texts)))]
    for k, (i, text) in enumerate(ordered):
        after, half = ordered[(k + 1) % len(ordered)][1], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[1].near_next == pytest.approx(39 / 41)
    assert rows[5].fingerprint == rows[6].fingerprint != rows[0].fingerprint
    assert paragraph_sketch.compare_with_edits(frame(spark, [])).count() == 0


def test_long_texts_of_one_line_are_compared_by_sentences(spark):
    sentences = [words(i, 6) for i in range(80, 380)]
    texts = [". ".join(sentences), ". ".join(["new", *sentences[1:]])]
    rows = {r.doc_id: r for r in paragraph_sketch.compare_with_edits(frame(spark, texts)).collect()}
    assert rows[0].near_next == rows[1].near_next == pytest.approx(299 / 301)
    assert rows[0].near_edited == pytest.approx(0.5, abs=0.01)
