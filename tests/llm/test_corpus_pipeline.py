"""The whole pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline
from strata.llm import tokens


@pytest.fixture
def tables(spark, tmp_path):
    rng = random.Random(9)
    # Invented words and addresses.
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage, base = text(12), text(200)
    rows = [(i, text(100), "xx") for i in range(20)]
    rows += [(30, base, "xx"), (31, base, "xx"), (32, f"{text(50)} {passage} {text(50)}", "xx"), (33, None, None), (34, "12 34", None)]
    rows += [(35, f"{text(60)} ann@example.com {text(60)}", "xx"), (36, text(3000), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'s' AS source", "CAST(length(text) AS BIGINT) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), passage


def test_documents_become_clean_sequences(spark, tables):
    folder, passage = tables
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == {*range(20), 30, 32, 35, 36}
    decode = tokens.WordEncoder(tokens.tokenizer_text()).tokenizer.decode
    words = {}
    for row in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        words[row["doc_id"]] = words.get(row["doc_id"], "") + decode(row["ids"]).replace("!", "")
    squeezed = {i: "".join(t.split()) for i, t in words.items()}
    assert "".join(passage.split()) not in squeezed[32] and "ann@example.com" not in squeezed[35]
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{folder}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{folder}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
