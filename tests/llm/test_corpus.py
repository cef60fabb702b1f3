"""The whole corpus pipeline on a small made-up folder of tables."""

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_text(rng, lang):
    words = {"en": "the of and to in is that it was for on are as with his they at be this from", "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als"}
    return " ".join(rng.choice(words[lang].split()) + rng.choice(["", "", f" w{rng.randrange(5000)}"]) for _ in range(80))


def test_documents_to_shards(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, lang := rng.choice(["en", "de"])), lang, rng.choice(["web", "books", None]), 0) for i in range(120)]
    near = rows[5][1].split()
    near[40] = "changed"
    item = made_up_text(rng, "en")
    gone = {
        200: "12345 67890 -- 11", 201: None, 202: "",  # no language
        203: " ".join(near), 204: rows[7][1],  # copies of 5 and 7
        205: f"{made_up_text(rng, 'en')} {item} the end",  # a benchmark item
    }
    rows += [(i, text, "en", "web", 0) for i, text in gone.items()] + [rows[9]]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r[0]: r[1] for r in rows}
    assert all(r.text == texts[r.doc_id] for r in found)
    assert not {r.doc_id for r in found} & set(gone)
    assert len({r.doc_id for r in found}) > 60  # the mix leaves some out
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
