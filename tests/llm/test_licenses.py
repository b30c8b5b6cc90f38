"""Licence scans against a plain search over made-up texts."""

import random
import re

from projectlens.llm import licenses
from projectlens.llm.license_texts import NOTICES, SHORT_NAMES

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, licenses string, votes int, piece long"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "l", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    rows = licenses.find_licenses(docs, keep_text=False).select("others.doc_id", "n_words", "licenses").collect()
    return {r.doc_id: r for r in rows}


def test_all_places_of_names_are_found(spark, monkeypatch):
    monkeypatch.setattr(licenses, "PIECE", 50)
    rng = random.Random(5)
    words = ["GNU", "general", "public", "license", "apache", "cc", "BY", "mit", "é"]
    texts = [None, "", "cc-by", "CC BY cc by-cc by", "MIT License " * 200, "version 3 " * 9] + [
        " ".join(rng.choices(words, k=300)) for _ in range(20)]
    rows = found(spark, texts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        told = plain_words(text)
        places = {(label, start) for label, name in SHORT_NAMES for size in [len(plain_words(name))]
                  for start in range(len(told) - size + 1) if told[start:start + size] == plain_words(name)}
        assert rows[i].n_words == len(told)
        assert {(p.label, p.start) for p in rows[i].licenses if p.template < len(SHORT_NAMES)} == places


def test_long_texts_are_found_though_words_differ(spark):
    grant = next(text for label, text in NOTICES if label == "mit")
    told = plain_words(grant)
    changed = told[:10] + ["hereby", "gladly"] + told[10:30] + ["item"] + told[31:50] + told[52:]
    texts = ["a b " + " ".join(changed) + " c", " ".join(told[:len(told) // 2]), "see gnu general public license version 4",
             "See GNU General Public License version 2", grant + " x " + grant]
    rows = found(spark, texts)
    (near,) = rows[0].licenses
    assert (near.label, near.start, near.end) == ("mit", 2, 2 + len(changed)) and 0.9 < near.coverage < 1
    assert rows[1].licenses == []
    assert [p.label for p in rows[2].licenses] == ["gpl"]
    assert {p.label for p in rows[3].licenses} == {"gpl", "gpl-2.0"}
    assert [(p.label, p.start, p.coverage) for p in rows[4].licenses] == [("mit", 0, 1.0), ("mit", len(told) + 1, 1.0)]


def test_rows_of_one_key_are_judged_apart(spark):
    docs = spark.createDataFrame([(7, "mit license"), (7, "nothing"), (None, "cc by"), (None, None), (7, "mit license")],
                                 "doc_id long, text string")
    rows = licenses.find_licenses(docs).collect()
    assert sorted((r.text or "", len(r.licenses)) for r in rows) == [
        ("", 0), ("cc by", 1), ("mit license", 1), ("mit license", 1), ("nothing", 0)]
    assert licenses.find_licenses(docs.limit(0)).count() == 0
