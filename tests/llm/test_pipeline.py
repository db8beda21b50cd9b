import corpus_pipeline
from tests.llm.common import EXTRA, ODD, documents


def test_every_stage_takes_odd_and_empty_documents(spark, sf):
    for texts in (ODD, []):
        docs = documents(spark, texts)
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, sf)
            rows = out.collect()
            assert len(rows) <= len(texts)
            assert all(r[name] == own for r in rows for name, own in EXTRA.items())
            assert out.columns == (docs.columns if stage is not corpus_pipeline.tokens
                                   else [c for c in docs.columns if c != "text"] + ["token_ids"])


def test_documents_stay_if_none_has_a_language_label(spark, sf):
    docs = documents(spark, ["a text of words", "Ünïcödé", "你好", "123 ...", "", None])
    assert docs.where("lang is not null").count() == 0
    kept = corpus_pipeline.known_language(spark, docs, sf).collect()
    assert [r["text"] for r in kept] == ["a text of words", "Ünïcödé", "你好"]


def test_only_documents_in_unfamiliar_languages_go(spark, sf):
    foreign = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
        "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
        "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
        "qzx vjwk pfq xzzj kqwv gbxj wqpz vkkx jzqh fxwq zvbk qjjx wzkp xvqf hjqz kxwb",
    ]
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    added = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(foreign)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, docs.unionByName(added, allowMissingColumns=True), sf)
    own = docs.where(r"text rlike '\\p{L}'")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == own.count()


def test_few_labels_drop_no_document_with_letters(spark, sf):
    docs = spark.createDataFrame([(1, "one short text", "en"), (2, "quite different words", None), (3, "Grüße", None)],
                                 "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, sf).count() == 3


def test_contaminated_documents_go_whatever_their_id(spark, sf):
    item = spark.read.parquet(f"{sf}/benchmark.parquet").where("length(text) > 100").first()["text"]
    docs = spark.createDataFrame([(None, item), (None, "a clean text"), (1, item), (1, "another clean text"), (2, None)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.without_benchmark(spark, docs, sf).collect()
    assert sorted((r["text"] or "" for r in kept)) == ["", "a clean text", "another clean text"]


def test_clean_documents_reach_the_end(spark, sf):
    out = corpus_pipeline.run(spark, sf)
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    assert 0.85 * docs.count() < out.count() < docs.count()
    assert out.where("size(token_ids) = 0").count() <= 1
