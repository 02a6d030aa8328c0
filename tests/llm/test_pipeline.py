"""End-to-end tests of the pipeline from raw documents to packed sequences."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_documents_df, edge_case_rows, random_text, words
from tests.support import create_df, to_sorted_rows
from waymark.llm.queries import PACKING_TOKENIZER
from waymark.llm.vocabulary import tokenizer_path

TWO_LINE_TEXT = f"{random_text('question', 20)}\n{random_text('answer', 20)}"


def write_inputs(spark, input_dir, rows):
    docs = create_documents_df(spark, rows)
    benchmark_rows = [(1, random_text("item", 30)), (2, None), (3, TWO_LINE_TEXT)]
    docs.write.parquet(str(input_dir / "documents.parquet"))
    create_df(
        spark, {"item_id": "bigint", "text": "string"}, benchmark_rows
    ).write.parquet(str(input_dir / "benchmark.parquet"))
    return docs


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {
        1: f"Shared header\n{random_text(1, 100)}",
        2: f"Shared header\n{random_text(2, 100)}",
        3: "1234 5678",
        4: random_text(1, 100),
        5: " ".join([*words(2, 100), "and", "more"]),
        6: f"{random_text(6, 50)} {random_text('item', 30)}",
        7: f"{random_text(7, 50)} {TWO_LINE_TEXT}",
        8: f"{random_text(8, 50)} {TWO_LINE_TEXT}",
    }
    docs = write_inputs(
        spark,
        tmp_path,
        [*((doc_id, text, "xx") for doc_id, text in texts.items()), *edge_case_rows()],
    )
    sequences_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    input_dtypes, dropped_by_stage = docs.dtypes, {}
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, spark.read.parquet(
            str(tmp_path / "stages" / stage_name)
        )
        dropped_by_stage[stage_name] = {
            doc_id
            for (doc_id,) in previous_docs.select("doc_id")
            .subtract(docs.select("doc_id"))
            .collect()
        }
        assert docs.dtypes == input_dtypes
    assert dropped_by_stage == {
        "language_id": {3, -1, -2, -3, -4},
        "line_dedup": {4, 2**62},
        "near_dedup": {5},
        "decontamination": {6, 7, 8},
    }
    assert docs.filter("doc_id = 2").first().text == random_text(2, 100)
    assert to_sorted_rows(
        sequences_df.selectExpr("explode(doc_ids)").distinct()
    ) == to_sorted_rows(docs.select("doc_id"))
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    packed_ids = np.frombuffer(
        b"".join(row.ids for row in sequences_df.collect()), "<u2"
    )
    assert sorted(packed_ids) == sorted(
        token
        for doc in docs.collect()
        for token in [*tokenizer.encode(doc.text).ids, 0]
    )


def test_cli_handles_empty_table(spark, tmp_path, capsys):
    write_inputs(spark, tmp_path, [])
    corpus_pipeline.main(
        ["--inputs", str(tmp_path), "--output", str(tmp_path / "stages")]
    )
    assert capsys.readouterr().out == f"0 sequences in {tmp_path}/stages/packing\n"
