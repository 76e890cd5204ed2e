"""All stages of the corpus pipeline, over documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(2, 10))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    item = prose(60)
    good = {i: prose(120) for i in range(60)}
    junk = {100 + i: "".join(rng.choice("#%&$@!~ 0123456789") for _ in range(400)) for i in range(60)}
    special = {200: good[0] + " end", 201: prose(40) + " " + item + " " + prose(40), 202: prose(120) + " born 1980-12-25, ssn 667-01-0001"}
    docs = good | junk | special
    columns = "doc_id long, text string, quality_score string, n_replaced string, notes array<string>"
    tables = {
        "documents": spark.createDataFrame([(i, t, f"q{i}", f"n{i}", None) for i, t in docs.items()], columns),
        "labels": spark.createDataFrame([(i, int(i < 100)) for i in (*good, *junk)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows, kept = tables["documents"], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path)).checkpoint()
        assert rows.columns == tables["documents"].columns
        kept.append({r.doc_id: r for r in rows.collect()})
    assert set(kept[0]) == {*good, *special}
    assert set(kept[1]) == set(kept[0]) - {200}
    assert set(kept[2]) == set(kept[1]) - {201}
    assert set(kept[3]) == set(kept[2])
    assert {i for i, r in kept[3].items() if r.text != docs[i]} == {202} and "1980-12-25" not in kept[3][202].text
    assert all((r.quality_score, r.n_replaced) == (f"q{i}", f"n{i}") for i, r in kept[3].items())
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == set(kept[3])
