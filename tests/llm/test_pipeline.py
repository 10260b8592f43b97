from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ratebreaker.llm.__main__ import main
from ratebreaker.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    reference_token_ids,
    generate_prose,
    read_stored_rows,
    with_clashing_columns,
)


def write_corpus(corpus_dir, rows, labels):
    pq.write_table(make_document_table(rows), corpus_dir / "documents.parquet")
    columns = [
        pa.array(list(labels), pa.int64()),
        pa.array(list(labels.values()), pa.int32()),
    ]
    pq.write_table(
        pa.table(columns, ["doc_id", "quality"]), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    langs = ["aa", "bb", "aa"]
    sources = ["hot", "hot", "other", None]
    clean = [
        (n, generate_prose(70, n, langs[n % 3]), langs[n % 3], sources[n % 4])
        for n in range(300)
    ]
    clean += [
        (300, generate_prose(70, "unlabelled"), None, "hot"),
        (301, generate_prose(3000, 1, "bb"), "bb", "hot"),
    ]
    # Synthetic test data: low-quality documents and a text in a script no corpus language uses.
    low_quality = [
        (400 + n, generate_prose(70, -n).replace(" ", " $$ "), "aa", "hot")
        for n in range(20)
    ]
    edge_cases = [(500 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    unknown_lang = [
        (
            600,
            generate_prose(70, "far").translate(str.maketrans("katinu", "κατινυ")),
            None,
            "hot",
        )
    ]
    duplicates = [
        (700, *clean[0][1:]),
        (701, clean[-1][1] + " lem", "bb", "other"),
        clean[5],
    ]
    labels = {**dict.fromkeys(range(300), 1), **dict.fromkeys(range(400, 410), 0)}
    corpus_dir = write_corpus(
        tmp_path,
        [*clean, *low_quality, *edge_cases, *unknown_lang, *duplicates],
        labels,
    )

    docs_df = with_clashing_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    columns, stage_counts = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.columns == columns
        stage_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    expected_by_stage = [
        [*clean, *unknown_lang, *duplicates],
        [*clean, *duplicates],
        clean,
    ]
    assert stage_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert stage_counts[3].keys() < stage_counts[2].keys() and set(
        stage_counts[3].values()
    ) == {1, 2}

    token_bytes = Counter()
    for chunk in corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect():
        ids = np.frombuffer(chunk.ids, "<u2").astype("<u4").tobytes()
        assert zlib.crc32(ids) == chunk.ids_crc32
        token_bytes[chunk.doc_id] += len(ids)
    assert token_bytes == Counter(
        {
            row[0]: stage_counts[3][row[0]] * len(reference_token_ids(row[1], 2))
            for row in clean
        }
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).isEmpty()


def test_cli_runs_query(spark, tmp_path, tiny_dir):
    main(["html_extraction", tiny_dir, str(tmp_path / "texts")])
    assert pq.read_table(tmp_path / "texts").num_rows == len(
        read_stored_rows(tiny_dir, "pages")
    )
