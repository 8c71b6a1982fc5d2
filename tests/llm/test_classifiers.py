"""Language, toxicity and URL verdicts on held-out or worked cases. All texts are made up for the tests."""

import random
import zlib

import numpy as np

from lakeload.llm import language, toxicity, urls

SYLLABLES = {"en": "the ing and tion er wh ly st", "de": "sch ung der ein ich keit ver ü", "fr": "eau que les oi ment é tre aux"}


def _word(random_, lang):
    return "".join(random_.choices(SYLLABLES[lang].split(), k=random_.choice([1, 2, 3])))


def _texts(n, seed=5):
    r = random.Random(seed)
    for k in range(n):
        lang = r.choice(sorted(SYLLABLES))
        yield k, " ".join(_word(r, lang) for _ in range(r.randrange(5, 60))), lang


def test_held_out_languages_are_found(spark):
    rows = [*_texts(300), (300, None, "en"), (301, "", "de"), (302, "12 34 !?", "en"), (303, "thetionand " * 150_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(docs).collect()}
    tested = [k for k, _, _ in rows[:300] if zlib.crc32(str(k).encode()) % 3 == 1]
    assert all(found[k]["held_out"] for k in tested)
    assert np.mean([found[k]["lang_pred"] == rows[k][2] for k in tested]) > 0.95
    assert all((found[k]["lang_pred"], found[k]["score"]) == ("und", 0.0) for k in (300, 301, 302))
    assert found[303]["lang_pred"] == "en"
    assert {r["lang_pred"] for r in language.identify(docs.selectExpr("doc_id", "text", "cast(null as string) lang")).collect()} == {"und"}


def test_messages_equal_a_plain_forward_backward():
    r = np.random.default_rng(1)
    counts = np.array([3, 0, 300, 1, 129])
    fit, moves = r.uniform(0.1, 1, (counts.sum(), 3)), r.uniform(0.1, 1, (3, 3))
    forward, backward = language.messages(fit, counts, moves)
    found, at = language._scaled(forward * backward), 0
    for n in counts:
        x = fit[at:at + n]
        a, b = np.zeros((n, 3)), np.ones((n, 3)) / 3
        for t in range(n):
            a[t] = language._scaled(((a[t - 1] if t else np.ones(3) / 3) @ moves) * x[t])
        for t in range(n - 2, -1, -1):
            b[t] = language._scaled(moves @ (x[t + 1] * b[t + 1]))
        assert np.allclose(found[at:at + n], language._scaled(a * b))
        at += n


def test_held_out_toxic_texts_are_found(spark):
    r, rows, labels = random.Random(2), [], []
    for k, text, lang in _texts(900):
        toxic = int(r.random() < 0.2)
        words = text.split()
        for _ in range(2 * toxic):
            words.insert(r.randrange(len(words)), r.choice(["dummkopf", "moron", "loser", "cretin"]) + r.choice(["", "s", "!"]))
        rows.append((k, " ".join(words)))
        labels.append((k, toxic))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    found = {x["doc_id"]: x for x in toxicity.score(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    tested = [k for k in range(900) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert all(found[k]["held_out"] for k in tested)
    assert np.mean([found[k]["predicted"] == labels[k][1] for k in tested]) > 0.97
    assert found[900]["predicted"] == found[901]["predicted"] == 0
    none = toxicity.score(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {x["score"] for x in none.collect()} == {0.0}


def test_url_parts_rules_and_model(spark):
    cases = {
        "https://Www.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://x.net/es/?q=://b": ("x.net", "/es/", "net/es/", "block"),
        "http://x.com": ("x.com", "", None, None),
        "no scheme/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(k, u) for k, u in enumerate(cases)]
    rows += [(100 + k, f"http://shop{k}.com/item/{k}") for k in range(60)]
    rows += [(200 + k, f"http://casino{k}.net/es/win/{k}") for k in range(60)]
    rows += [(300 + k, f"http://shop{k}.org/item/{k}") for k in range(9)] + [(400 + k, f"http://casino{k}.org/es/win/{k}") for k in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r["page_id"]: r for r in urls.judge(pages).collect()}
    assert len(found) == len(rows)
    for k, (host, path, rule, verdict) in enumerate(cases.values()):
        assert tuple(found[k][c] for c in ("host", "path", "rule")) == (host, path, rule)
        assert found[k]["verdict"] == verdict if verdict else found[k]["verdict"] in ("allow", "block")
    assert {found[300 + k]["verdict"] for k in range(9)} == {"allow"}
    assert {found[400 + k]["verdict"] for k in range(9)} == {"block"}
    assert urls.judge(pages.limit(0)).count() == 0
    assert {r["verdict"] for r in urls.judge(pages.where("page_id >= 300")).collect()} == {"allow"}


def test_every_gram_of_the_model_counts(spark):
    r = random.Random(7)
    addresses = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz0123456789/-", k=40)) for _ in range(500)]
    ratios = {a[max(0, k - 4):k]: r.uniform(-1, 1) for a in addresses for k in range(1, 41)}
    table = spark.createDataFrame(list(ratios.items()), "gram string, ratio double")
    found = urls.scored(spark.createDataFrame(list(enumerate([*addresses, ""])), "id long, address string"), table)
    for row in found.collect():
        a = row["address"]
        assert np.isclose(row["score"], np.mean([ratios[a[max(0, k - 4):k]] for k in range(1, 41)]) if a else 0)


def test_the_whole_url_is_scored(spark):
    texts = [f"http://a{k}.com/?item={k}" for k in range(40)] + [f"http://a{k}.net/es/?casino={k}" for k in range(40)]
    texts += ["http://a.org/?item=5", "http://a.org/?casino=5", "?item=7", "?casino=7"]
    found = {x["page_id"]: x["verdict"] for x in urls.judge(spark.createDataFrame(list(enumerate(texts)), "page_id long, url string")).collect()}
    assert [found[k] for k in range(80, 84)] == ["allow", "block", "allow", "block"]
