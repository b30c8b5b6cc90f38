"""Corpus operators on small made-up rows, against brute force, round trips or held-out labels."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from projectlens.llm import (chat, decontamination, exact_dedup, language, language_model, mixing, near_dedup,
                             quality, secrets, toxicity)

SCHEMA = "doc_id long, text string, source string, size long, row string, kept string"


def docs(spark, texts, source="s"):
    """Documents whose extra columns carry names the operators use themselves."""
    return spark.createDataFrame([(i, t, source, 5, "r", "k") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]


ODD = [None, "", " \n ", "A b", "a B", "ß É", "x" * 70000, "X" * 70000, "x" * 70001, "same", "same"]


def test_exact_groups_equal_grouping_by_lowered_text(spark):
    table = docs(spark, ODD).union(spark.createDataFrame([(10, "same", None, None, None, None), (None, "alone", None, None, None, None)], SCHEMA))
    rows = exact_dedup.exact_groups(table).select("others.doc_id", "text", "kept", "keep_order", "group_size").collect()
    assert len(rows) == len(ODD) + 2
    sizes = {r.doc_id: r.group_size for r in rows}
    assert (sizes[0], sizes[1], sizes[2], sizes[3], sizes[6], sizes[8], sizes[9], sizes[None]) == (2, 2, 1, 2, 2, 1, 3, 1)
    kept = exact_dedup.drop_exact_copies(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 2, 4, 5, 7, 8, 10]
    assert exact_dedup.drop_exact_copies(table.limit(0)).count() == 0


def test_near_groups_equal_brute_force(spark, words):
    rng = random.Random(5)
    base = [rng.choices(words, k=60) for _ in range(4)]
    texts = list(ODD)
    for body in base:
        for _ in range(14):
            copy = list(body)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        n = min(4, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            parent[max(root(i), root(j))] = min(root(i), root(j))
    rows = near_dedup.near_groups(docs(spark, texts), words=4).select("others.doc_id", "n_shingles", "group", "kept").collect()
    assert {r.doc_id: (r.n_shingles, r.group, r.kept) for r in rows} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in range(len(texts))}
    assert near_dedup.drop_near_copies(docs(spark, texts).limit(0)).count() == 0


def test_benchmark_hits_cover_every_shared_window(spark, words):
    item, short = words[:25], words[30:33]
    texts = [None, "", " ".join(words[40:80]), " ".join(words[50:60] + item[3:15] + words[60:70]).upper(),
             " ".join(item[:9] + words[90:99]), "x " + ", ".join(short) + " y"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (1, " ".join(item))],
                                  "item_id long, text string")
    table = docs(spark, texts)
    found = {r.doc_id: r.benchmark_hits for r in decontamination.benchmark_hits(table, items).collect()}
    assert [(sorted(found[i].places), found[i]["items"]) for i in range(6)] == [
        ([], []), ([], []), ([], []), (list(range(10, 22)), ["1"]), ([], []), ([1, 2, 3], ["2"])]
    clean = decontamination.drop_contaminated(table, items)
    assert clean.columns == table.columns and clean.count() == 4
    assert decontamination.drop_contaminated(table, items.limit(0)).count() == 6


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randint(1, 80)), s, 1, "r", "k")
            for s, n in (("a", 300), ("b", 500), (None, 200)) for i in range(n)] + [(7, None, "a", None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    taken = mixing.mix_sources(table).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
        F.max("copies").alias("most"), F.first("source_size").alias("size")).collect()
    assert len(taken) == 3
    for r in taken:
        assert abs(r.taken - r.target) <= 2 * 80 and r.most <= 2 and r.target <= 2 * r.size + 1e-6
    assert mixing.mixed_corpus(table).columns == table.columns
    assert mixing.mix_sources(table.limit(0)).count() == 0
    assert mixing.fill_targets([10, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([20, 590 / 3, 295 / 3])


def test_chat_events_fold_and_read_back(spark):
    signs = "\\### user: </turn>\n\\\\ # <</turn> é"  # made-up text full of template signs
    events = spark.createDataFrame([
        (1, 0, 0, "message", "user", signs), (1, 1, 1, "message", "assistant", "Hel"), (1, 1, 2, "delta", None, "lo"),
        (1, 1, 3, "regenerate", None, "B"), (1, 1, 4, "delta", None, "ye"), (1, 0, 5, "edit", "user", signs + "!"),
        (2, None, 0, "message", None, None), (2, 0, 0, "message", "a:b", ""), (2, 0, 0, "message", "a:b", "")],
        "conv_id long, turn long, seq long, event string, role string, text string")
    told = {r.conv_id: r for r in chat.read_back(chat.render(chat.fold_events(events))).collect()}
    assert [tuple(t) for t in told[1].turns] == [("user", signs + "!"), ("assistant", "Bye")]
    assert told[1].learned == ["Bye"]
    assert [tuple(t) for t in told[2].turns] == [("", ""), ("a:b", ""), ("a:b", "")]


def test_secrets_have_exact_places(spark):
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choices(secrets.SIGNS[:62], k=n))  # made-up credentials
    samples = spark.createDataFrame([(noise(40), True) for _ in range(300)] + [(w, False) for w in (
        "customer_requirement_identifier", "project_delivery_report", "employee_timeliness_summary") * 50],
        "value string, random boolean")
    texts = ["é token: 'abc12345' secret=x token=token=abcdefgh", "AKIA" + "A1" * 9 + " " + "0f" * 13, None,
             "see " + noise(45) + "1a now", "the customer_requirement_identifier_2 here"]
    found = secrets.find_secrets(docs(spark, texts), secrets.train_ratios(samples))
    spans = {r.doc_id: [(s.name, s.start, s.end) for s in r.secrets] for r in found.select("others.doc_id", "secrets").collect()}
    assert spans == {0: [("assign", 2, 18), ("assign", 29, 49)], 1: [("access", 0, 22), ("hex", 23, 49)], 2: [],
                     3: [("random", 4, 51)], 4: []}


def test_language_is_recognised(spark, words):
    rng = random.Random(2)
    tongues = {"x": "abcde", "y": "defgh"}
    text = lambda t: " ".join("".join(rng.choices(tongues[t], k=4)) for _ in range(60))
    learned = spark.createDataFrame([(i, text(t), t) for i in range(40) for t in tongues], "doc_id long, text string, lang string")
    model = language.train_languages(learned.withColumn("doc_id", F.monotonically_increasing_id()))
    asked = docs(spark, [text("x"), text("y"), None, "12 !?"])
    got = {r.doc_id: r.language for r in language.identify_languages(asked, model).select("others.doc_id", "language").collect()}
    assert got == {0: "x", 1: "y", 2: "und", 3: "und"}
    assert language.train_languages(learned.limit(0)) is None


def test_language_is_learned_past_a_foreign_opening(spark):
    rng = random.Random(8)
    tongues = {"x": "abcde", "y": "defgh"}
    text = lambda t, n: " ".join("".join(rng.choices(tongues[t], k=4)) for _ in range(n))
    opening = text("y", 200)
    learned = spark.createDataFrame([(i, opening + " " + text("x", 2000), "x") for i in range(64)]
                                    + [(i, text("x", 200) + " " + text("y", 2000), "y") for i in range(64, 128)],
                                    "doc_id long, text string, lang string")
    found = language.identify_languages(docs(spark, [text(t, 60) for t in "xyxy"]), language.train_languages(learned))
    assert [r.language for r in found.orderBy("others.doc_id").collect()] == ["x", "y", "x", "y"]


def test_automaton_spreads_all_probability(spark, words):
    rng = random.Random(4)
    table = docs(spark, [" ".join(rng.choices(words[:50], k=40)) for _ in range(60)] + [None, "", "never seen"])
    rows = {r.doc_id: r for r in language_model.score_texts(table, F.col("doc_id") < 40).select(
        "others.doc_id", "n_tokens", "n_known", "train_tokens", "score", "base_score").collect()}
    assert len(rows) == 63 and rows[0].train_tokens == 40 * 41
    assert (rows[60].n_tokens, rows[61].n_known, rows[62].n_tokens, rows[62].n_known) == (1, 1, 3, 1)
    assert rows[45].score > rows[45].base_score - 1 and rows[60].score == rows[61].score < 0
    assert language_model.score_texts(table, F.lit(False)).count() == 63


def test_random_strings_are_less_likely_than_prose(spark, words):
    rng = random.Random(6)
    coined = lambda: "".join(rng.choices(("ta", "ri", "mo", "sen"), k=6))
    prose = lambda: " ".join(rng.choices(words[:50], k=30) + [coined() for _ in range(10)])
    noise = lambda: " ".join("".join(rng.choices("qwxzkvjpyu", k=12)) for _ in range(40))  # made-up random strings
    table = docs(spark, [prose() for _ in range(70)] + [noise() for _ in range(10)])
    scores = {r.doc_id: r.score for r in language_model.score_texts(table, F.col("doc_id") < 60).select(
        "others.doc_id", "score").collect()}
    assert max(scores[i] for i in range(70, 80)) < min(scores[i] for i in range(60, 70))


def test_word_order_counts(spark, words):
    rng = random.Random(7)
    follows = {w: rng.sample(words, 2) for w in words}
    def prose():
        told = [rng.choice(words)]
        while len(told) < 60:
            told.append(rng.choice(follows[told[-1]]))
        return told
    plain = [prose() for _ in range(120)]
    mixed = [rng.sample(t, len(t)) for t in plain[100:]]
    scores = {r.doc_id: r.score for r in language_model.score_texts(
        docs(spark, [" ".join(t) for t in plain + mixed]), F.col("doc_id") < 100).select("others.doc_id", "score").collect()}
    assert all(scores[i] > scores[i + 20] + 20 for i in range(100, 120))


def test_toxic_words_are_learned(spark, words):
    rng = random.Random(6)
    insults = ["zzurk", "zzurkel", "zzorpus"]  # made up for the test
    make = lambda bad: " ".join(rng.choices(words, k=50) + rng.choices(insults, k=3) * bad)
    table = docs(spark, [make(i % 2) for i in range(200)] + [None, ""])
    labels = table.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.train_toxicity(table, labels)
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, model).select("others.doc_id", "score").collect()}
    assert sum((score[i] >= 0.5) == (i % 2) for i in range(120, 200)) >= 76
    assert 0 <= score[200] == score[201] < 0.5
    assert toxicity.train_toxicity(table, labels.limit(0)) is None


def test_grades_are_ordered(spark, words):
    rng = random.Random(8)
    make = lambda g: " ".join(w + "!!" * (rng.random() > g / 2) for w in rng.choices(words, k=60))
    table = docs(spark, [make(i % 3) for i in range(240)] + [None, ""])
    ratings = table.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    model = quality.train_quality(table, ratings)
    assert list(model.grades) == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    rows = {r.doc_id: r for r in quality.quality_scores(table, model, 2).select("others.doc_id", "expected", "reaches").collect()}
    assert sum(round(rows[i].expected) == i % 3 for i in range(150, 240)) >= 80
    assert len(rows) == 242 and all(0 <= r.reaches <= 1 for r in rows.values())
    assert quality.drop_poor(table, model).columns == table.columns
