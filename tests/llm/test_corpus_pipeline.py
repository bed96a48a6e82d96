import hashlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from parcelscope.llm import quality
from parcelscope.sources import files, scratch
from tests.llm.corpus import create_documents_df, replace_random_words, prose, table
from tests.support import rows


def store(spark, output_dir, docs: list[tuple], trusted_ids: range) -> str:
    docs_df = create_documents_df(spark, docs).withColumn("n_chars", F.length("text"))
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = table(spark, "doc_id long, quality int", [(n, 1) for n in trusted_ids])
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [(n, prose(n), "en", "ab"[n % 2]) for n in range(60)]
    edge_cases = [
        (60, prose(60), None, None),
        (61, prose(61, 30_000), "en", "c"),
        clean_docs[7],
    ]
    # Synthetic, deliberately corrupted text.
    noisy_docs = [
        (70, " | ".join(prose(70).split()), "en", "a"),
        (71, None, "en", "a"),
        (72, ""),
    ]
    duplicates = [
        (80, prose(1), "en", "b"),
        (81, replace_random_words(prose(2), 1, 0), "en", "a"),
    ]
    corpus_dir = store(
        spark,
        tmp_path,
        [*clean_docs, *edge_cases, *noisy_docs, *duplicates, (None, prose(9))],
        range(40),
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        ids_by_stage[name] = Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id"))
        assert name == "bpe" or docs_df.columns == corpus_pipeline.COLUMNS

    assert ids_by_stage["quality"] == Counter([*range(62), 7, 80, 81])
    assert ids_by_stage["exact_dedup"] == ids_by_stage["quality"] - Counter([1, 7])
    assert ids_by_stage["near_dedup"] == ids_by_stage["exact_dedup"] - Counter([81])
    assert (
        ids_by_stage["mix"]
        == ids_by_stage["bpe"]
        == {n: 1 if n == 61 else 2 for n in ids_by_stage["near_dedup"]}
    )
    assert (
        rows(docs_df.filter("doc_id = 60"), "decoded_sha256")
        == [(hashlib.sha256(prose(60).encode()).hexdigest(),)] * 2
    )


def test_quality_stage_scratch_usage_stays_close_to_text_size(
    spark, tmp_path, monkeypatch
):
    texts = [prose(n, 1000) for n in range(300)]
    original_perplexities = quality.perplexities
    scratch_sizes = []
    corpus_dir = store(spark, tmp_path, list(enumerate(texts)), range(100))
    scratch_root = scratch.create_scratch_folder(spark).rpartition("/")[0]
    baseline_bytes = files.stored_bytes(spark, scratch_root)

    def perplexities_spy(encoded_df, model):
        scores_df = original_perplexities(encoded_df, model)
        scratch_sizes.append(files.stored_bytes(spark, scratch_root) - baseline_bytes)
        return scores_df

    monkeypatch.setattr(quality, "perplexities", perplexities_spy)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.filter_quality(spark, docs_df, corpus_dir).count() == len(
        texts
    )
    assert max(scratch_sizes) < 1.5 * sum(map(len, texts))


def test_intermediate_stage_outputs_are_deleted(spark, tmp_path, monkeypatch):
    corpus_dir = store(spark, tmp_path, [(n, prose(n)) for n in range(20)], range(5))
    input_files = []

    def passthrough_stage(spark, docs_df, sf_dir):
        input_files.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("keep_all", passthrough_stage)] * 3
    )
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert sorted(rows(result_df, "doc_id", "text")) == [
        (n, prose(n)) for n in range(20)
    ]
    assert [file.exists() for file in input_files] == [True, False, False]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, store(spark, tmp_path, [], range(0)))) == []
