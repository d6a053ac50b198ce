"""End-to-end tests for the corpus jobs and pipeline on typical, empty and edge-case tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np

import corpus_pipeline
from tests.builders import create_df, values
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.llm.test_minhash import brute_force_near_duplicates
from walletlens.cli import main
from walletlens.llm import queries
from walletlens.llm.bpe import TOKEN_ID_DTYPE
from walletlens.session import spool
from walletlens.sources.store import Store


def pipeline_pieces(spark, source):
    return corpus_pipeline.run(spark, source).selectExpr("explode(doc_ids)", "*")


ROW_LEVEL_JOBS = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.repeated_passages,
    queries.texts_without_repeats,
    queries.document_fingerprints,
    queries.page_texts,
    queries.chat_dialogues,
    queries.token_round_trip,
    queries.document_token_counts,
    queries.packed_documents,
    pipeline_pieces,
]
JOBS = [*ROW_LEVEL_JOBS, queries.word_variants, queries.training_triples]
CONFLICTING_COLUMNS = "score held_out predicted ids length offset piece node digest kept component_id fingerprint n_tokens".split()


def write_corpus(spark, output_dir, id_text_pairs):
    """Write all five corpus tables, each with extra columns whose names collide with job output columns."""
    labels = [
        (row_id, 1, None if row_id == 2 else int(row_id == 4))
        for row_id, _ in id_text_pairs
    ]
    vectors = [
        (row_id, [len(text), 1] if text else None, len(text or "") % 2)
        for row_id, text in id_text_pairs
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            id_text_pairs,
        ),
        "labels": ("doc_id long, quality int, toxic int", labels),
        "pages": ("page_id long, html string, url string", id_text_pairs),
        "embeddings": ("vec_id long, embedding array<float>, label int", vectors),
        "conversations": (
            "conv_id long, text string, turn long, role string",
            id_text_pairs,
        ),
    }
    for name, (schema_ddl, rows) in tables.items():
        df = create_df(spark, schema_ddl, rows).selectExpr(
            "*", *(f"'clash' AS {column}" for column in CONFLICTING_COLUMNS)
        )
        df.coalesce(1).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def reference_token_ids(tokenizer, text, *suffix_ids):
    return np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, *suffix_ids],
        TOKEN_ID_DTYPE,
    )


def run_all_jobs(spark, source):
    """Run the jobs in a thread pool, since a single small job leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(JOBS, pool.map(lambda job: job(spark, source).collect(), JOBS)))


def test_empty_tables_give_empty_results(spark, tmp_path):
    assert not any(run_all_jobs(spark, write_corpus(spark, tmp_path, [])).values())


def test_jobs_preserve_edge_case_rows_with_non_null_ids(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")] * 2
    for job, result in run_all_jobs(spark, write_corpus(spark, tmp_path, rows)).items():
        assert job not in ROW_LEVEL_JOBS or {row[0] for row in result} >= set(
            range(len(EDGE_CASE_TEXTS))
        ), job.__name__
        assert not any("clash" in tuple(row) for row in result), job.__name__


def test_job_runs_from_cli(spark, small_tables, tmp_path):
    main(
        ["page_texts", "--source", small_tables, "--save", str(tmp_path), "--show=0"],
        modules=[queries],
    )
    assert (
        Store(spark, tmp_path).read("page_texts").count()
        == queries.Corpus(spark, small_tables)["pages"].count()
    )


def test_digests_and_token_counts_match_reference_tokenizer(
    spark, small_tables, library
):
    docs = values(queries.Corpus(spark, small_tables)["documents"], "doc_id", "text")
    encoded_docs = [
        (doc_id, text.encode(), reference_token_ids(library, text))
        for doc_id, text in docs
    ]
    assert values(queries.token_round_trip(spark, small_tables)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text, ids in encoded_docs
    ]
    assert values(queries.document_token_counts(spark, small_tables)) == [
        (doc_id, len(text), len(ids), len(ids) > 512)
        for doc_id, text, ids in encoded_docs
    ]

    tokens_by_doc = {
        doc_id: reference_token_ids(library, text, 2) for doc_id, text in docs
    }
    chunks = queries.packed_documents(spark, small_tables).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    assert all(
        c.ids_crc32 == zlib.crc32(tokens_by_doc[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tables, library):
    stage_dfs = [queries.Corpus(spark, tables)["documents"]]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(spool(stage(spark, stage_dfs[-1], tables)))
    raw_df, non_toxic_df, high_quality_df, deduped_df, packed_df = stage_dfs
    assert (
        raw_df.dtypes
        == non_toxic_df.dtypes
        == high_quality_df.dtypes
        == deduped_df.dtypes
    )
    assert (
        raw_df.count()
        > non_toxic_df.count()
        > high_quality_df.count()
        > deduped_df.count()
        > raw_df.count() / 2
    )

    assert values(non_toxic_df, "doc_id") == values(
        queries.toxicity_scores(spark, tables).filter("predicted = 0"), "doc_id"
    )
    accepted_df = queries.quality_scores(spark, tables).filter("predicted = 1")
    assert values(high_quality_df, "doc_id") == values(
        non_toxic_df.join(accepted_df, "doc_id"), "doc_id"
    )

    ids, texts = zip(*values(high_quality_df, "doc_id", "text"))
    expected_docs = {
        ids[i]: texts[i]
        for i, *_, is_kept in brute_force_near_duplicates(texts, 5)
        if is_kept
    }
    assert values(deduped_df, "doc_id") == list(expected_docs)

    sequences = packed_df.collect()
    chunks = []
    reassembled = dict.fromkeys(expected_docs, b"")
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for _, doc_ids, starts, lengths, ids in sequences:
        assert sum(lengths) == len(ids) // TOKEN_ID_DTYPE.itemsize <= 1024
        chunks += zip(
            doc_ids,
            starts,
            map(
                bytes, np.split(np.frombuffer(ids, TOKEN_ID_DTYPE), np.cumsum(lengths))
            ),
        )
    for doc_id, start, ids in sorted(chunks):
        assert start * TOKEN_ID_DTYPE.itemsize == len(reassembled[doc_id])
        reassembled[doc_id] += ids
    assert reassembled == {
        n: reference_token_ids(library, text, 2).tobytes()
        for n, text in expected_docs.items()
    }
    assert (
        len(sequences)
        <= 1.02 * sum(map(len, reassembled.values())) / TOKEN_ID_DTYPE.itemsize / 1024
    )
