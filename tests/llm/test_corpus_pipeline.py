import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from freguesia.llm.queries import read_table
from freguesia.llm.tokenizing import TOKEN_DTYPE
from freguesia.llm.vocabularies import BYTE_BPE_FILE, get_vocabulary_path
from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, small, tmp_path):
    # The email address is fake.
    injected_texts = {
        9001: generate_text(1, 300),
        9002: generate_text(2, 300).replace(" ", "%%% "),
        9003: None,
        9004: f"{generate_text(3, 60)} {generate_text(4, 150)} {generate_text(3, 60)}",
        9005: generate_text(1, 300) + " and more",
        9006: f"{generate_text(5, 100)} someone@example.com",
        9007: generate_text(6, 20_000),
    }
    injected_df = documents(
        spark, [*injected_texts.values(), injected_texts[9001]], [*injected_texts, 9001]
    )
    input_df = read_table(spark, small, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    docs, ids_by_stage = with_conflicting_columns(input_df), []
    for name, stage in corpus_pipeline.STAGES:
        stage_input_df = docs
        stage(spark, docs, small).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "packing" or docs.dtypes == stage_input_df.dtypes
        ids_by_stage.append(
            {
                doc_id - 9000
                for (doc_id,) in collect_rows(
                    docs.filter("doc_id > 9000").select("doc_id")
                )
            }
        )
    assert ids_by_stage == [
        {1, 4, 5, 6, 7},
        {1, 5, 6, 7},
        {1, 6, 7},
        {1, 6, 7},
        {1, 6, 7},
    ]
    assert stage_input_df.filter(F.col("n_chars") != F.length("text")).isEmpty()

    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(BYTE_BPE_FILE)))
    tokens_by_doc = {}
    for doc_id, _, chunk in sorted(collect_rows(docs.select("doc_id", "piece", "ids"))):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, TOKEN_DTYPE).tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts == dict(collect_rows(stage_input_df.select("doc_id", "text")))
    assert (
        texts[9006] == f"{generate_text(5, 100)} [EMAIL]"
        and texts[9007] == injected_texts[9007]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
