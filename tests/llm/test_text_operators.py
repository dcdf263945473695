"""Language, licences, quality, personal data, URL lists and source mixing."""

from __future__ import annotations

import datetime as dt
import os
import random

import regex
from pyspark.sql import functions as F

from orderlens.llm import language, licenses, mixing, pii, quality, url_lists
from orderlens.llm.storage import read_table


def test_language_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = language.document_languages(spark, folder).join(read_table(spark, folder, "documents"), "doc_id")
    tested = got.filter("held_out and text is not null")
    assert tested.filter("lang_pred = lang").count() >= 0.98 * tested.count()


def test_language_of_odd_texts(corpus):
    docs = corpus(["the house and the garden", "das haus und der garten", None, "123 !", "", "haus"], ["en", "de", *[None] * 4])
    got = {r.doc_id: r for r in language.predict(docs, language.train(docs)).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "de"]
    untrained = language.train(docs.filter("lang is null"))
    assert {r.lang_pred for r in language.predict(docs, untrained).collect()} == {"und"}


def test_licences_are_found_despite_punctuation(corpus, prose):
    texts = [f"{prose(1, 50)}\n* released under the MIT license\n{prose(2, 9)}", None, "", prose(3, 500),
             "Redistribution and use in source\nand binary forms, with or without modification,\nare permitted provided that the following conditions are met:"]
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(corpus(texts)).collect()}
    assert got == {(0, "MIT"), (4, "BSD")}


def test_licences_are_found_within_paragraphs(corpus, prose):
    texts = [f"{prose(1, 60)}. Released under the MIT License. {prose(2, 30)}", f"{prose(3, 60)} licensed under\nCC BY 4.0, {prose(4, 9)}",
             " ".join(notice for name, notice in licenses.TEMPLATES if name in ("ISC", "BSD") or notice.startswith("Permission is hereby")), f"{prose(5, 9)} licensed under the Apache License, Version 1.1 {prose(6, 9)}",
             f"Released under the MIT License.\nReleased under the MIT License. {prose(7, 9)} released under the MIT license"]
    got = {(r.doc_id, r.license, r.mentions) for r in licenses.scan_licenses(corpus(texts)).collect()}
    assert got == {(0, "MIT", 1), (1, "CC-BY-4.0", 1), (2, "MIT", 1), (2, "ISC", 1), (2, "BSD", 1), (4, "MIT", 3)}


def test_related_licences_are_told_apart(corpus, prose):
    texts = [f"{prose(k, 20)}\n{notice}\n{prose(k + 99, 20)}" for k, (_, notice) in enumerate(licenses.TEMPLATES)]
    more = {
        "licensed under the GNU General Public License version 2": None, "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "This work is licensed under the GNU Library General Public License, version 3.": None,
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 International License.": None,
        "This work is licensed under the GNU General Public License, version 2.0.": "GPL-2.0",
    }
    got = {r.doc_id: r.license for r in licenses.scan_licenses(corpus([*texts, *more, "license " * 200_000])).collect()}
    want = dict(enumerate([name for name, _ in licenses.TEMPLATES] + list(more.values())))
    assert {i: got.get(i) for i in want if i != len(texts)} == {i: name for i, name in want.items() if i != len(texts)}
    assert got.get(len(texts)) in (None, "GPL-2.0") and len(texts) + len(more) not in got
    assert licenses.scan_licenses(corpus(["x"]).filter("doc_id < 0")).count() == 0


def test_votes_of_good_labellers_outweigh_a_bad_one():
    patterns = [((1, 1, 0), 450), ((1, 1, 1), 450), ((0, 0, 1), 50), ((0, 0, 0), 50)]
    good = quality.fit_label_model(patterns)
    assert good[1, 1, 0] > 0.9 and good[0, 0, 1] < 0.1


def test_quality_keeps_labelled_good_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    got = quality.document_quality(spark, folder).join(labels, "doc_id").withColumn("right", F.col("good") == (F.col("label") == 1))
    assert got.filter("right").count() >= 0.95 * got.count()


def test_surrogates_keep_identity_and_look(corpus):
    # Names, numbers and addresses are made up for the test.
    texts = ["Mr. John Smith, +1 (076) 555-8046, jo.s@mail.com", "Call +1 076 555 8046 or Mrs Smith", None, "", "10.1.2.3 JO.S@mail.com", "plain 12"]
    got = {r.doc_id: r for r in pii.replace_personal_data(corpus(texts), "key").collect()}
    assert [got[i].replaced for i in range(6)] == [3, 2, 0, 0, 2, 0]
    digits = lambda text: "".join(c for c in text if c.isdigit())
    assert digits(got[0].text) == digits(got[1].text) != "10765558046"
    assert got[0].text.startswith("Mr. ") and "+" in got[0].text and "Smith" not in got[0].text + got[1].text
    assert got[0].text.split(", ")[2] == got[4].text.split(" ")[1] and got[5].text == "plain 12"


def test_common_phone_and_token_formats_are_replaced(corpus):
    # Numbers, keys and tokens are made up for the test.
    values = ["+33 1 23 45 67 89", "+33 (0)1 23 45 67 89", "06 12 34 56 78", "0612345678", "030 1234567", "(030) 123 45 67", "0171/2345678", "555.123.4567",
              "555 123 4567", "612 345 678", "91 123 45 67", "8 (495) 123-45-67", "020 7946 0958", "AKIA" + "ABCDEFGH" * 2, "ghp_" + "aB3d" * 9,
              "glpat-" + "x-Y_" * 5, "sk_live_" + "aB3d" * 6, "eyJhbGciOiJIUzI1NiJ9." + "eyJzdWIiOiIxMjM0In0." + "aB-d_" * 9]
    got = {r.doc_id: r for r in pii.replace_personal_data(corpus([f"see {v}, ok" for v in values]), "key").collect()}
    for i, value in enumerate(values):
        new = got[i].text.removeprefix("see ").removesuffix(", ok")
        assert (got[i].replaced, len(new)) == (1, len(value)) and new != value, value
    assert got[13].text.startswith("see AKIA") and got[14].text.startswith("see ghp_")
    plain = ["in 2024 and 2025", "01.02.2024", "1.234.567 of 12 345", "version 3.11.2", "risk-free task-oriented-programming"]
    assert {r.replaced for r in pii.replace_personal_data(corpus(plain), "key").collect()} == {0}


def test_a_person_or_number_keeps_its_surrogate_in_every_spelling(corpus):
    # Names and numbers are made up for the test.
    texts = ["Mr. John Smith met Mr. Smith, Mr John Smith-Jones and Mrs. Smith", "+1 212 555 1234 or (212) 555-1234 or 1-212-555-1234",
             "+33 1 23 45 67 89, 01 23 45 67 89", "Tel 030 12 3456789", "+12345 and +1234", "٣٤٥-٦٧٨-٩٠١٢"]
    got = [r.text for r in pii.replace_personal_data(corpus(texts), "key").orderBy("doc_id").collect()]
    words = got[0].replace(",", "").split()
    assert words[2] == words[5] == words[-1]
    assert words[7] == words[1] and words[8] != words[2] and "Jones" not in got[0] and "Smith" not in got[0]
    digits = lambda text: "".join(c for c in text if c.isdigit())
    assert len({digits(n)[-10:] for n in got[1].split(" or ")[:2]}) == 1 and "555" not in got[1][:20]
    assert digits(got[2].split(", ")[0])[-9:] == digits(got[2].split(", ")[1])[-9:] != "123456789"
    assert got[3] != texts[3] and got[4:] == texts[4:]


def test_random_signs_and_digits_end_and_only_values_change(corpus):
    draw = random.Random(6)
    texts = ["".join(draw.choice("0123456789 .-+()@ax/") for _ in range(draw.randint(0, 60))) for _ in range(1500)]
    # Long texts that a careless pattern would follow too deep.
    texts += ["x@a" + ".a" * 500_000, "sk-" + ("b" * 16 + ".") * 60_000, "Mr. A" + "-Ab" * 300_000, "1 " * 500_000, None, ""]
    pattern = regex.compile(pii.ANY.replace("(?U)", "").replace(r"\p{IsCyrillic}", r"\p{Cyrillic}"))
    for row in pii.replace_personal_data(corpus(texts), "key").collect():
        old = texts[row.doc_id]
        if old is None or len(old) > 60:
            assert (row.text is None) == (old is None)
            continue
        found = [m.span() for m in pattern.finditer(old)]
        assert row.replaced == len(found), old
        edges = [0, *(at for span in found for at in span), len(old)]
        kept = [regex.escape(old[a:b]) for a, b in zip(edges[::2], edges[1::2])]
        assert regex.fullmatch(".*?".join(kept), row.text), old


def test_numbers_are_permuted(spark):
    got = spark.range(1000).select(pii.permuted("key", F.lpad(F.col("id").cast("string"), 3, "0")).alias("new"))
    assert sorted(r.new for r in got.collect()) == [f"{n:03d}" for n in range(1000)]


def test_surrogates_are_distinct(spark):
    names = spark.range(20_000).select(F.lit(pii.MAN).alias("kind"), F.concat(F.lit("name"), "id").alias("identity"))
    got = pii.surrogates(names, "key")
    assert got.count() == got.select("core").distinct().count() == 20_000


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    changes = [("bad.org", day(10), True), ("bad.org", day(50), False), ("x.bad.org", day(60), True), (None, day(1), True)]
    pages = [("http://x.bad.org/a", 9), ("http://x.bad.org/a", 10), ("https://X.BAD.org:80", 49), ("http://bad.org", 50),
             ("http://x.bad.org", 400), (None, 20), ("no host", 20), ("http://notbad.org", 20)]
    captures = spark.createDataFrame([(i, u, day(n)) for i, (u, n) in enumerate(pages)], "page_id int, url string, fetched_at timestamp")
    listed = spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")
    got = {r.page_id: r.entry for r in url_lists.judge_captures(captures, listed).collect()}
    assert got == {0: None, 1: "bad.org", 2: "bad.org", 3: None, 4: "x.bad.org", 5: None, 6: None, 7: None}


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens bigint")
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1}
    got = {r.leaf: r.budget for r in mixing.leaf_budgets(leaves, ["top", "leaf"], 200, weights, 2).collect()}
    assert got == {"x": 20, "y": 80, "z": 100}


def test_a_mix_meets_its_budget(corpus, prose):
    texts = [prose(i, 20) for i in range(300)] + [None, ""]
    docs = corpus(texts, sources=["hot"] * 250 + ["cold"] * 51 + [None])
    weights = {("hot",): 1, ("cold",): 1}
    rows = mixing.mix_documents(docs, {"source": F.col("source")}, 0.5, weights).collect()
    used = {s: sum(r.tokens * r.copies for r in rows if r.source == s) for s in ("hot", "cold")}
    assert abs(used["hot"] - 1500) <= 20 and abs(used["cold"] - 1500) <= 20 and len(rows) == 302


def test_a_small_language_keeps_its_words(corpus, prose, monkeypatch):
    monkeypatch.setattr(language, "MAX_UNITS", 4000)
    own = [f"{word}ß" for word in prose(70, 40).split()]
    texts = [prose(k, 300) for k in range(60)] + [" ".join(own), "", None]
    docs = corpus(texts, ["big"] * 60 + ["small", "small", "big"])
    model = language.train(docs)
    got = {r.doc_id: r.lang_pred for r in language.predict(corpus([own[3], prose(3, 50), "x" * 1_000_000]), model).collect()}
    assert (got[0], got[1]) == ("small", "big") and len(model["units"]) <= 4000


def test_models_without_letters_or_documents(corpus):
    letterless = corpus(["123", "!", "", None], ["en", "de", "en", "en"])
    for docs in (letterless, letterless.filter("doc_id < 0")):
        model = language.train(docs)
        assert {r.lang_pred for r in language.predict(corpus(["some words", None]), model).collect()} == {"und"}
        assert language.predict(docs, model).count() == docs.count()


def test_copies_do_not_fill_a_sample(corpus, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 20)
    docs = corpus(["copied words"] * 2000 + [f"own {k}" for k in range(2000)])
    sampled = []
    count = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, *args, **more: sampled.append(self.count()) or count(self, *args, **more))
    language.train(docs)
    assert 5 <= sampled[0] <= 45


def test_quality_of_odd_tables(corpus, prose):
    texts = [f"{prose(k, 60).capitalize()}." for k in range(30)] + ["$$ ## !!" * 30] * 10 + [None, "", "word " * 100_000]
    docs = corpus(texts)
    got = {r.doc_id: r for r in quality.score(docs.unionByName(docs), quality.train(docs)).collect()}
    assert len(got) == len(texts) and got[40].quality == got[41].quality == 0 and not got[41].good
    empty = docs.filter("doc_id < 0")
    assert quality.score(empty, quality.train(empty)).count() == 0


def test_a_weight_of_zero_leaves_a_source_out(spark):
    rows = [("a", "x", 1000), ("a", "y", 1000), ("b", "z", 1000), ("c", "w", 100_000)]
    leaves = spark.createDataFrame(rows, "top string, leaf string, tokens bigint")
    budget = lambda weights, total=300: {r.leaf: round(r.budget) for r in mixing.leaf_budgets(leaves, ["top", "leaf"], total, weights, 2).collect()}
    assert budget({("a",): 0.5, ("b",): 0.5, ("c",): 0, ("a", "x"): 0}) == {"x": 0, "y": 150, "z": 150, "w": 0}
    # What a closed branch can't take goes to the others, up to their room.
    assert budget({("a",): 0.5, ("b",): 0.5, ("c",): 0, ("a", "x"): 0, ("a", "y"): 0}) == {"x": 0, "y": 0, "z": 300, "w": 0}
    assert budget({("a",): 0, ("b",): 0, ("c",): 0}) == {"x": 0, "y": 0, "z": 0, "w": 0}
    # A listed share is kept whatever the size of the others.
    assert budget({("a",): 0.3, ("b",): 0.3})["w"] == 120


def test_budget_plans_grow_with_the_levels_only(spark, monkeypatch):
    levels = ["a", "b", "c", "d"]
    leaves = spark.createDataFrame([("p", "q", "r", "s", 100), ("p", "q", "r", "t", 300)], "a string, b string, c string, d string, tokens long")
    read, store = [], mixing.store
    tables = lambda df: df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    monkeypatch.setattr(mixing, "store", lambda df, label: read.append(tables(df)) or store(df, label))
    budgets = mixing.leaf_budgets(leaves, levels, 100, {("p", "q", "r", "s"): 0.5}, 2)
    assert {r.d: round(r.budget) for r in budgets.collect()} == {"s": 50, "t": 50}
    assert max(*read, tables(budgets)) <= len(levels) + 1


def test_mixing_odd_tables(corpus):
    docs = corpus(["some words here", None, ""], sources=[None, "s", "s"])
    levels = {"source": F.col("source")}
    assert mixing.mix_documents(docs.filter("doc_id < 0"), levels).count() == 0
    twice = mixing.mix_documents(docs.unionByName(docs), levels, weights={("s",): 0}).collect()
    assert len(twice) == 6 and len({(r.doc_id, r.copies) for r in twice}) == 3
