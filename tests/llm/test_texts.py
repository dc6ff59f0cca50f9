"""Tokens, fingerprints and the trained models, against the library, brute force and held-out rows."""

import random
from string import ascii_letters, digits

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opsdeck.llm import language, neighbours, piecewise_hash, quality, secrets, url_filter
from opsdeck.llm import sentencepiece_bpe as bpe

from .conftest import ODD_ROWS


def test_ids_equal_those_of_the_library(bpe_model):
    table, rng = bpe.PrefixTable(bpe_model), random.Random(1)
    texts = ["".join(rng.choices("aabbt he  in\n\t▁éß日🎉0019==--__.,’“²  ", k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["x" * 5000 + " " * 900 + "a" * 999, "<s> </s> <0x0A> <unk>", "\x00", *(r[1] or "" for r in ODD_ROWS)]
    for text in texts:
        assert table.encode(text).tolist() == table.model.encode(text), text[:80]


def test_round_trip_of_odd_rows(odd_docs, bpe_model):
    ids = odd_docs.select("text", bpe.token_ids("text", bpe_model).alias("ids"))
    for row in ids.select("text", "ids", bpe.text_of_ids("ids", bpe_model).alias("back")).collect():
        assert row.back == (row.text or "") and (row.ids or []) == bpe.table(bpe_model).model.encode(row.text or "")


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_last_stage_gives_ids_and_their_text(spark, odd_docs, bpe_model):
    for row in corpus_pipeline.tokenize(spark, odd_docs, "").collect():
        assert row.text == bpe.table(bpe_model).model.decode(row.ids or [])


def test_edit_distance():
    rng = random.Random(3)
    for _ in range(500):
        a, b = ("".join(rng.choices("abcd", k=rng.randint(0, 70))) for _ in "ab")
        assert piecewise_hash.edit_distance(a, b) == slow_distance(a, b)


def test_fingerprints_stay_alike_after_an_edit():
    rng = random.Random(4)
    for size in (300, 5_000, 600_000):
        text, other = ("".join(rng.choices("abcdefgh \n", k=size)) for _ in "ab")
        mark = piecewise_hash.piecewise_hash
        assert piecewise_hash.likeness(mark(text), mark(text)) == 1
        assert piecewise_hash.likeness(mark(text), mark("new start " + text)) > 0.7
        assert piecewise_hash.likeness(mark(text), mark(other)) < 0.3


def test_next_row_in_order(odd_docs, spark):
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    rows = sorted(((r[0], r[1] or "") for r in ODD_ROWS), key=key)
    expected = [(i, text, after) for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True)]
    assert sorted(map(tuple, neighbours.with_next(odd_docs).collect()), key=key) == expected
    ids = spark.range(1000).selectExpr("id * id AS doc_id", "string(id) AS text")
    assert all(int(r.next_text) == (int(r.text) + 1) % 1000 for r in neighbours.with_next(ids).collect())
    assert neighbours.with_next(odd_docs.limit(0)).count() == 0


LANGUAGES = {"aa": "ba da ga ka", "bb": "ori ulo ente", "cc": "strk plomp"}  # made-up languages and their syllables


def made_up_text(rng, syllables, words=60):
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(words))


def test_language_of_held_out_texts(spark, odd_docs):
    rng = random.Random(5)
    rows = [(made_up_text(rng, LANGUAGES[x]), x) for x in LANGUAGES for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit(docs.where("xxhash64(text) % 3 = 0"))
    found = docs.select("lang", language.detect("text", model).alias("found")).collect()
    assert np.mean([r.found.language == r.lang for r in found]) > 0.98
    odd = odd_docs.select("text", language.detect("text", model).alias("found")).collect()
    assert all((r.found.language == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)
    nothing = language.fit(docs.limit(0))
    assert {r[0].language for r in docs.select(language.detect("text", nothing)).collect()} == {"und"}


@pytest.mark.parametrize("languages", [1, 2, 4, 6, 30])
def test_codewords_differ(languages):
    code = language.codewords(languages)
    assert code.shape[0] == languages and len({tuple(row) for row in code}) == languages


def test_gradients():
    rng = np.random.default_rng(0)
    passages, starts, labels = rng.normal(size=(6, 5)), np.array([0, 1, 4]), np.array([0, 1.0, 1])
    windows, marks = rng.integers(0, secrets.SYMBOLS, (5, secrets.WIDTH)), np.array([0, 1, 1, 0, 1.0])
    judge, finder = quality.new_model(passages, 5, 4), secrets.new_model(6, 3)

    def loss(chance, wanted):
        return -np.log(np.where(wanted == 1, chance, 1 - chance)).mean()

    for model, slopes, value in (
            (judge, judge.slopes(passages, starts, labels), lambda: loss(judge.forward(passages, starts)["score"], labels)),
            (finder, finder.slopes(windows, marks), lambda: loss(1 / (1 + np.exp(-finder.forward(windows)["output"])), marks))):
        for name, layer in model.layers.items():
            at = tuple(int(rng.integers(0, n)) for n in layer.shape)
            layer[at] += 1e-5
            above = value()
            layer[at] -= 2e-5
            slope = (above - value()) / 2e-5
            layer[at] += 1e-5
            assert abs(slope - slopes[name][at]) < 1e-6, name


def test_quality_of_held_out_texts(spark, odd_docs):
    rng = random.Random(6)
    good = [made_up_text(rng, LANGUAGES["bb"], rng.randint(20, 600)) for _ in range(150)]
    texts = good[:75] + [t + " $$$ ###" * 40 for t in good[75:]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 75) AS quality")
    model = quality.fit(docs, labels.where("doc_id % 3 != 1"))
    held = docs.where("doc_id % 3 = 1").select("doc_id", quality.quality_score("text", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id < 75) for r in held]) > 0.95
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(quality.quality_score("text", model)).collect())
    nothing = quality.fit(docs.limit(0), labels.limit(0))
    assert docs.select(quality.quality_score("text", nothing)).count() == len(texts)


#: Credentials made up for this test.
KEY, ACCESS, DIGITS = "Zx9" * 6, "AKIA" + "Q7" * 8, "0123456789abcdef" * 2


def test_secret_patterns():
    text = f'é PASSWORD = "{KEY}" and api-key: no, token: short1, {ACCESS}; AKIASHORT {DIGITS} ſecret: {KEY}'
    found = secrets.pattern_spans(text)
    assert [text[a:b] for a, b in found["assign"]] == [f'PASSWORD = "{KEY}']
    assert [text[a:b] for a, b in found["access"]] == [ACCESS]
    assert [text[a:b] for a, b in found["hex"]] == [DIGITS]


def test_secrets_the_patterns_miss(spark, odd_docs):
    rng = random.Random(7)
    signs = "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    secret = lambda: "".join(rng.choices(signs, k=32)) + "7"
    words = lambda: made_up_text(rng, LANGUAGES["bb"], 15)
    texts = [f"{words()} token = {secret()} {words()} chapter-and-verse-{i}" for i in range(300)]
    model = secrets.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    fresh = spark.createDataFrame([(f"{words()} {secret()} {words()} chapter-and-verse-12",) for _ in range(60)], "text string")
    rows = fresh.select("text", secrets.find_secrets("text", model).alias("spans")).collect()
    found = [r.text[s.start:s.end] for r in rows for s in r.spans if s.kind == secrets.LEARNED_KIND]
    assert sum(len(x) == 33 for x in found) > 45 and not any(x.startswith("chapter") for x in found)
    assert odd_docs.select(F.explode(secrets.find_secrets("text", model))).count() == 0
    nothing = secrets.fit(odd_docs.limit(0))
    assert {len(r[0]) for r in fresh.select(secrets.find_secrets("text", nothing)).collect()} == {0}


def key_finder(rng):
    """A network that has learned from made-up keys among made-up words."""
    signs = ascii_letters + digits
    word = lambda: "".join(rng.choices(LANGUAGES["bb"].split(), k=rng.randint(4, 7)))
    texts = [f"{word()} {word()} token = {''.join(rng.choices(signs, k=24))} and /{word()}/{word()}/{i}" for i in range(400)]
    windows, labels = zip(*(example for text in texts for example in secrets._examples(text)), strict=True)
    return secrets.train(np.array(windows), np.array(labels, dtype=float))


def test_keys_without_digits():
    rng = random.Random(9)
    model, found, others = key_finder(rng), 0, 0
    for _ in range(100):
        key, word = "".join(rng.choices(ascii_letters, k=20)), "".join(rng.choices(LANGUAGES["bb"].split(), k=5))
        text = f"made up {key} and then {word}"
        spans = secrets.candidates(text, secrets.pattern_spans(text))
        assert [text[a:b] for a, b in spans] == [key, word]
        scores = secrets.highest_scores(text, spans, model)
        found, others = found + (scores[0] >= model.threshold), others + (scores[1] >= model.threshold)
    assert found > 85 and others < 5


def test_keys_in_the_middle_of_long_tokens():
    rng = random.Random(10)
    model, found = key_finder(rng), 0
    start, end = "/oriulo/enteori/uloente/oriente", "/uloori/enteulo/oriulo/enteente"
    for _ in range(100):
        text = f"{start}/{''.join(rng.choices(ascii_letters + digits, k=20))}{end}"
        found += secrets.highest_scores(text, [(0, len(text))], model)[0] >= model.threshold
    assert found > 85
    assert secrets.highest_scores(start + end, [(0, len(start + end))], model)[0] < model.threshold


def test_urls(spark):
    assert url_filter.split_words("freebets", {"free": 50, "bets": 20, "be": 40}, 1000) == ["free", "bets"]
    rows = [(1, "HTTPS://News.Example.ORG/es/1?x#y"), (2, "http://example.org/en/12"), (3, "http://a.com/de/"), (4, None),
            (5, "no url"), (6, "x://badexample.org?//en/1"), (7, "http://freebets.net/a"), (8, "http://gardens.net/a"), (9, "://")]
    rows += [(100 + i, f"http://{'free-bets' if i % 4 == 0 else 'gardens'}.net/{i}") for i in range(80)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string").withColumn("html", F.lit(None).cast("string"))
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(rows)
    assert got[1] == ("news.example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[3] == ("a.com", "/de/", "com/de/", "block")
    assert got[4] == got[5] == got[9] == ("", "", None, "allow")
    assert got[6] == ("badexample.org", "", None, "allow")
    assert got[7][3] == "block" and got[8][3] == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_site_names_are_split_whatever_the_number_of_their_pages(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("bdfgklmnprstvaeiou", k=rng.randint(5, 9))) for _ in range(40_000)]
    titles = [" ".join(vocabulary[i:i + 20]) + " free" * (i % 3 == 0) + " bets" * (i % 200 == 0) for i in range(0, 40_000, 20)]
    rows = [(i, f"http://site.net/{i}", f"<title>{t}</title>") for i, t in enumerate(titles)]
    rows += [(10_000 + i, f"http://freebets.net/freebets/{i}", "<title>Freebets</title>") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    counts = url_filter.word_counts(pages)
    assert counts.count() > 30_000
    names = spark.createDataFrame([("freebets",)], "name string")
    assert url_filter.name_words(names, counts).first().words == ["free", "bets"]
    assert {r.verdict for r in url_filter.judge_urls(pages, {}).where("page_id >= 10000").collect()} == {"block"}


def test_words_of_blocked_sites_block_others(spark):
    """Made-up sites: the listed words never stand in the ones that are asked for."""
    rng = random.Random(5)
    lucky, plain = ["lucky", "jackpot", "spins", "bonus", "payout"], ["garden", "recipe", "travel", "school", "music", "weather"]
    rows = []
    for i in range(400):
        words, name = (lucky, "casino") if i % 5 == 0 else (plain, "daily")
        rows.append((i, f"http://{name}-{rng.choice(words)}.net/{rng.choice(words)}/{''.join(rng.sample(words, 2))}"))
    new = [(1000 + i, f"http://{''.join(rng.sample(lucky if i % 2 else plain, 2))}.net/{rng.choice(lucky if i % 2 else plain)}") for i in range(100)]
    long = "casino" + "zyxwv" * 7_000
    pages = spark.createDataFrame([*rows, *new, (2000, f"http://{long}.net/")], "page_id bigint, url string").withColumn(
        "html", F.lit(None).cast("string"))
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, {}).select("page_id", "verdict").collect()}
    wrong = sum((found[i] == "block") != bool(i % 2) for i, _ in new)
    assert wrong <= 2, wrong
    assert found[2000] == "block"
