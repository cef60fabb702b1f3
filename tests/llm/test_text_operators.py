"""Text operators on small tables made for the tests, odd rows included."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardflow.llm import decontaminate, draws, identifiers, language, mixing, nearest, pages, sharding, toxicity, urls

DOCS = "doc_id long, text string, source string, shard int, mix int, language int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(f"w{(i * 7 + j) % 90}" for j in range(i % 40)), f"s{i % 5 if i % 3 else 0}", 1, 2, 3) for i in range(300)]
    rows += [(300, None, None, None, None, None), (301, "", "s1", 1, 1, 1), (302, "é " * 30000, None, 1, 1, 1), (5, *rows[5][1:]), (None, "a b", "s2", 1, 1, 1)]
    return spark.createDataFrame(rows, DOCS)


def test_passages_match_a_plain_search(spark, docs):
    text = " ".join(f"w{i}" for i in range(20, 45))
    items = [(1, text), (2, "W3, w4; w5"), (3, None), (4, "..."), (5, text), (None, "w70 w71 w72 w73"), (6, "nowhere at all")]
    windows = {}
    for item, t in items:
        w = words(t)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    want = []
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        want.append((r.doc_id, len(w), len(hit), len(found)))
    out = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert out.columns == [*docs.columns, "passages"]
    got = [(r.doc_id, r.passages.n_words, r.passages.n_hit, len(r.passages["items"])) for r in out.collect()]
    assert Counter(got) == Counter(want) and any(x[2] for x in want)


def test_passages_in_several_blocks_add_up(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, f"w{i} w{i + 1} w{i + 2}") for i in range(40)], "item_id long, text string")
    whole = decontaminate.find_passages(docs, items).select("doc_id", "passages").collect()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 200)
    assert Counter(map(str, decontaminate.find_passages(docs, items).select("doc_id", "passages").collect())) == Counter(map(str, whole))


def test_mix_meets_targets(docs):
    rows = mixing.plan_mix(docs).select("source", "mix.*").collect()
    assert len(rows) == docs.count()
    by = {r.source: r for r in rows}
    for source, r in by.items():
        own = [x for x in rows if x.source == source]
        assert sum(x["size"] for x in own) == r.source_size
        assert abs(sum(x.taken for x in own) - r.target) <= 0.5 and r.target <= 3 * r.source_size
    assert all(x.taken <= 3 * x["size"] for x in rows)
    assert sum(r.target for r in by.values()) == pytest.approx(sum(r.source_size for r in by.values()))
    again = mixing.plan_mix(docs.repartition(7)).select("source", "mix.*").collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))
    assert mixing.mix_documents(docs).columns == docs.columns


def test_shares_are_passed_on_until_no_source_is_over():
    assert mixing.share_out([100, 1, 10], [1, 1, 1], 3) == [78.0, 3.0, 30.0]


def test_split_tables_keep_their_sums():
    rng = np.random.default_rng(1)
    table = np.array(draws.split_table(rng, [5, 0, 7000, 13], draws.even_parts(7018, 6)))
    assert table.sum(axis=1).tolist() == [5, 0, 7000, 13] and table.sum(axis=0).tolist() == draws.even_parts(7018, 6)
    assert abs(draws.hypergeometric(rng, 10**12, 10**12, 10**9) - 5 * 10**8) < 10**6


def test_shards_are_even_and_repeatable(docs):
    rows = sharding.shuffle_into_shards(docs, shards=8).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(8) for i in range(sizes[s])]
    again = sharding.shuffle_into_shards(docs.repartition(5), shards=8).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert sharding.shuffle_into_shards(none).count() == mixing.plan_mix(none).count() == mixing.mix_documents(none).count() == 0
    assert identifiers.find_identifiers(none).count() == 0
    model = language.train_languages(none.withColumn("lang", F.lit("en")))
    assert model is None and {r.language.name for r in language.identify_language(docs, model).collect()} == {"und"}
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(docs, bench).where("passages.n_hit > 0").count() == 0


FORMATS = {  # the formats as plain expressions
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(d) for d in re.sub("[^0-9]", "", text)][::-1]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in text.split(".")), "card": 13 <= len(digits) <= 19 and luhn,
            "phone": 9 <= len(digits) <= 15}[kind]


def test_identifiers_match_plain_expressions(spark):
    # addresses and numbers are made up for the test
    texts = [None, "", "é a@b.c_d@e.f 300.1.2.3.4 1.2.3.4.5.6.7.8", "4111 1111 1111 1111  5 -4111-1111-1111-1111 +1 (234) 555-1234",
             "a" * 100000 + "@x", "1" * 50000, "a@" + "b." * 9000 + "c", "1 " * 9000, "+1" + "(" * 9000, "😀 a.b@c.d é+", "%@a.b..c@d.e 0001.2.3.004 1..2 +12345678 9", "code " + "12 " * 50000, "ab (1) " * 9000]
    got = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "context"] for r in got}
    for i, text in enumerate(texts):
        assert found[i] == [(k, m.start(), m.end()) for k, p in FORMATS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_contexts_of_known_identifiers_find_others(spark):
    # made up for the test: most customers are named by an address, a few by another code
    texts = [f"well customer: user{i}@mail.example.com left" for i in range(20)] + ["so customer: QX-77-1234 left", "in version: 2024.1b of it"]
    got = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    extra = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "context"] for r in got}
    assert {k: v for k, v in extra.items() if v} == {20: ["QX-77-1234"]}


@pytest.mark.parametrize("known, others", [
    ("+1 (017) 555-77{:02}", ["(017) 555-7713", "017 555 7713", "1 (017) 555-7713"]),
    ("4111 1111 1111 1111", ["DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"]),
    ("{}@mail.example.com", ["QX-77-1234", "12 34 567890"]),
])
def test_contexts_of_identifiers_with_blanks_or_without_digits(spark, known, others):
    # made up for the test
    codes = [known.format(i if "{:" in known else "abcdefghijklmnopqrst"[i] * 3) for i in range(20)]
    if known[0] == "4":  # other card numbers, each with its check digit
        numbers = [f"4111 1111 1111 1{i:02}" for i in range(20)]
        codes = [next(f"{n}{d}" for d in range(10) if valid("card", f"{n}{d}")) for n in numbers]
    texts = [f"well, reach: {x} left" for x in codes] + [f"so reach: {x}, left" for x in others] + ["in version: 2024 12 311 of it", "reach: 1 2 of them"]
    got = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    extra = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "context"] for r in got}
    assert {k: v for k, v in extra.items() if v} == {20 + i: [x] for i, x in enumerate(others)}


def test_numbers_that_fail_a_known_format_are_not_found_by_context(spark):
    # addresses and numbers are made up for the test
    failed = ["1234 5678 9012 3456", "1234567890123456", "300.1.2.3"]
    assert not any(valid("card", x) for x in failed[:2])
    texts = [f"well, reach: user{i}@example.org now" for i in range(20)] + [f"so reach: {x} now" for x in [*failed, "AB12-CD34-EF56"]]
    got = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if any(s.kind == "context" for s in r.spans)} == {23}


def test_languages_of_held_out_texts():
    sentences = {
        "en": "the house of the old man was near the river and he went there with his dog",
        "de": "das haus des alten mannes war nahe am fluss und er ging dort mit seinem hund hin",
        "fr": "la maison du vieil homme était près de la rivière et il y allait avec son chien",
    }
    pieces = language.Pieces(sorted({w[i:j] for s in sentences.values() for w in ("▁" + x for x in s.split()) for i in range(len(w)) for j in range(i + 1, min(i + 5, len(w)) + 1)}))
    chance = np.stack([language.fit_language(pieces, Counter(s.split())) for s in sentences.values()], axis=1)
    model = language.LanguageModel(list(sentences), pieces, chance)
    names, scores = model.score(pa.array(["The dog was there", "der hund war dort", "le chien était là", None, "12 !", "½ ³", "x" * 5000]))
    assert names[:6] == ["en", "de", "fr", "und", "und", "und"] and all(0 <= s <= 1 for s in scores)


def test_languages_are_learned_from_a_table(spark):
    rows = [("the house and the garden are near the river", "en"), ("das Haus und der Garten sind nahe am Fluss", "de")] * 5
    labelled = spark.createDataFrame([*rows, ("12 34", "zxx"), (None, "en"), ("no language", None)], "text string, lang string")
    model = language.train_languages(labelled)
    assert model.languages == ["de", "en", "zxx"]
    docs = spark.createDataFrame([(1, "the garden", 7), (2, "der Garten und das Haus", 7), (3, "1 2", 7), (4, None, None)], "doc_id long, text string, language int")
    found = {r.doc_id: (r.language.name, r.language.score) for r in language.identify_language(docs, model).collect()}
    assert (found[1][0], found[2][0]) == ("en", "de")
    assert found[3] == found[4] == ("und", 0.0)
    assert language.train_languages(labelled.where("lang is null")) is None


def test_segmentations_are_summed():
    pieces = language.Pieces(["a", "aa", "b", "▁"])
    flat = np.full((pieces.count, 1), 0.25)
    # ▁ a a: three pieces, or two with "aa"
    assert language._forward(pieces, flat, ["aa"])[0, 0] == pytest.approx(np.log(0.25**3 + 0.25**2))


def test_toxic_words_are_learned_from_whole_texts():
    rng = np.random.default_rng(3)
    plain = lambda: " ".join(f"w{i}" for i in rng.integers(0, 300, 80))
    texts = [plain() + (" nastyword " + plain() if i % 3 == 0 else "") for i in range(240)]
    model = toxicity.fit_toxicity(texts, [int(i % 3 == 0) for i in range(240)])
    scores = model.score(pa.array([plain() + " nastyword " + plain(), plain(), None, "", plain() + " nastywords"]))
    assert scores[0] > 0.5 > 0.3 > scores[1] and scores[2:4] == [0, 0] and scores[4] > scores[1]


def test_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(1500)] + [(i, [0.5] * 8) for i in range(1500, 3000)]
    rows += [(3000, None), (3050, [None] * 8), (3100, [float("nan")] * 8), (3150, [0.25] * 3), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", nearest.whole_components(F.col("embedding")).alias("vector"))
    held = {r.vec_id: np.array([*r.vector, *[0] * (8 - len(r.vector))]) for r in table.collect() if r.vector is not None and r.vec_id is not None}
    ids, matrix = np.array(list(held)), np.array(list(held.values()))
    want = []
    for q in ids[ids % 50 == 0]:
        scores = matrix @ held[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        want += [(q, rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    got = nearest.nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert nearest.nearest_vectors(table.where("false"), table.where("false")).count() == 0


def test_many_trees_answer_many_queries_without_broadcasts(spark, monkeypatch, capsys):
    monkeypatch.setattr(nearest, "TREE_ROWS", 100)
    monkeypatch.setattr(nearest, "QUERY_VALUES", 1000)
    matrix = np.random.default_rng(5).integers(-3, 4, (700, 6)).astype(float)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(matrix)], "vec_id long, vector array<double>")
    want = []
    for q, row in enumerate(matrix):
        scores = matrix @ row
        want += [(q, rank, i, scores[i]) for rank, i in enumerate([i for i in np.argsort(-scores, kind="stable") if i != q][:5], 1)]
    found = nearest.nearest_vectors(table, table)
    assert sorted(map(tuple, found.collect())) == want
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_longest_rule_decides(spark):
    rules = [urls.Rule("net/", "block"), urls.Rule("example.net/en/", "allow"), urls.Rule("*/ads/*", "block")]
    rows = ["http://a.example.NET/en/1", "http://example.net/de", "http://example.net?x", "http://notexample.net/en/", "x.net/", None, "https://b.org/ads/1#x", "http://b.network/"]
    got = urls.judge_urls(spark.createDataFrame([(u, "x") for u in rows], "url string, host string"), rules).collect()
    assert [r.rule for r in got] == ["example.net/en/", "net/", None, "net/", None, None, "*/ads/*", None]
    assert [r.host for r in got][:3] == ["a.example.net", "example.net", "example.net"] and got[5].path == ""


def test_main_text_of_a_page():
    prose = "The river was wide and the boat of the old man lay on the other side of it, as it always did. "
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header><a href=/>Home</a></header>
    <nav><ul><li><a href=/a>A</a></ul></nav><div class="cookie notice">{prose}</div><article><h1>A&amp;B  story</h1><p>{prose}<br>More.
    <p>Short end.</p></article><section id=comments><p>{prose}</p></section><form>{prose}</form><footer>&copy; us</footer>"""
    assert pages.main_text(page) == f"A&B story\n\n{prose}More.\n\nShort end."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p></p>") == ""
    assert pages.main_text("<p>Only a line") == "Only a line"


@pytest.mark.parametrize("prose", [
    "Река была широкой, и лодка старика стояла на другом берегу, как и всегда, когда он уходил в город.",
    "Rzeka była szeroka, więc łódka starego rybaka stała przy drugim brzegu, jak zawsze, kiedy szedł do miasta.",
    "河面很宽，老人的小船像往常一样停在对岸，他每次进城的时候都把它留在那里。",
])
def test_main_text_in_languages_without_known_stop_words(prose):
    page = f"<h1>1</h1><p>{prose}</p><p><a href=/a>{prose}</a></p><p>{prose}</p><ul><li><a href=/b>{prose[:9]}</a></ul>"
    assert pages.main_text(page) == f"1\n\n{prose}\n\n{prose}"
    english = "The river was wide and the boat of the old man lay on the other side of it, as it always did."
    assert pages.main_text(f"{page}<p>{english}").count(prose) == 2


def test_main_text_inside_forms_and_elements_named_after_their_surroundings():
    prose = "The river was wide and the boat of the old man lay on the other side of it, as it always did."
    more = "It was the dog that saw the man first, and it ran along the river to be with him on the way to the town."
    article, side = f"<h1>Boat</h1><p>{prose}</p><p>{prose}</p>", f"<div class=sidebar><p>{more}</p></div>"
    comments = f"<div id=comments><article><p>{more}</p><p>{more}</p><p>{more}</p></article></div>"
    want = f"Boat\n\n{prose}\n\n{prose}"
    for page in (
        f'<div class="content has-sidebar">{article}{side}</div>',
        f'<div class="content has-sidebar"><article>{article}</article>{side}</div>{comments}',
        f'<form id=aspnetForm><nav><a href=/>Home</a></nav><div>{article}</div>{side}</form>',
        f'<form><main class="social menu">{article}{side}</main></form><div class="cookie-notice"><p>{more * 9}</p></div>',
        f'<article class="post comments-open"><div class="text share">{article}</div>{side}{comments}</article>',
        f'<div class="notice"><main>{article}</main></div><form><p>{more}</p></form>',
        f'<div class="page no-sidebar"><div class="post">{article}</div></div>{comments}',
    ):
        assert pages.main_text(page) == want, page
    teaser = f"<div class=sidebar><article><p>{more}</p></article></div>"
    assert pages.main_text(f'<div class="has-menu">{article * 2}</div>{teaser}') == f"{want}\n\n{want}"
    assert want in pages.main_text(f'<div class="has-menu">{article}</div>{teaser}')
