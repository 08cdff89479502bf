"""The corpus pipeline from end to end, on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_out_its_own_cases(spark, scratch):
    rng = random.Random(12)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))

    passage, question = f"{words(30)}. {words(30)}.", words(20)
    texts = {i: f"{words(60)}." for i in range(200)}
    toxic = {i for i in range(200) if i % 4 == 1}
    for i in toxic:
        texts[i] += " you vile worthless scum"
    texts |= {300: f"{words(60)}.\n{passage}\n{words(60)}.", 301: f"{words(60)}.\n{passage}\n{words(60)}."}
    texts[2] = f"{words(30)}."  # too short a copy to be a repeated passage
    texts |= {302: texts[2], 303: f"{words(50)}. {question}. {words(50)}.", 304: None, 305: ""}
    docs = [(i, text, "en", "made", len(text or "")) for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, found = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.store_parquet(stage(spark, kept, scratch), f"{scratch}/{name}")
        assert kept.columns == schema.replace(",", "").split()[::2]
        found[name] = {row.doc_id: row.text for row in kept.collect()}
    toxicity, passages, copies, benchmark = found.values()
    assert texts.keys() - toxicity.keys() == toxic
    assert passage in passages[300] and passage not in passages[301] and len(passages) == len(toxicity)
    assert passages.keys() - copies.keys() == {302, 305}
    assert copies.keys() - benchmark.keys() == {303}
    packed = corpus_pipeline.pack(spark, kept, scratch).collect()
    assert {row.doc_id for row in packed} == benchmark.keys()
