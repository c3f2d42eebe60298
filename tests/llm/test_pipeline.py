import corpus_pipeline
from coldtrail.llm.queries import read_table, training_pieces
from coldtrail.storage.scratch import materialize
from tests.llm.corpus import random_prose, write_tables
from tests.support import to_dict


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    clean = {doc_id: random_prose(doc_id, 60) for doc_id in range(30)} | {
        30: random_prose(30, 3000)
    }
    passage = f"0{random_prose('passage', 60)}0"
    # Synthetic low-quality documents, half of which are labelled.
    low_quality = {
        doc_id: random_prose(doc_id, 60).replace(" ", "$$$ ")
        for doc_id in range(100, 120)
    } | {120: None, 121: "short"}
    texts = (
        clean
        | low_quality
        | {doc_id: f"{clean[doc_id]}\nAccept cookies" for doc_id in range(12)}
    )
    texts |= {200: clean[20], 201: f"{clean[30]} end"}
    texts |= {
        300: f"{passage}1{random_prose(300, 60)}",
        301: f"{random_prose(301, 60)}{passage}",
    }
    rows = [
        {"doc_id": n, "text": text, "source": f"site {n}", "n_chars": len(text or "")}
        for n, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in clean)}
        for doc_id in (*clean, *range(100, 110))
    ]
    folder = write_tables(tmp_path, documents=rows, labels=labels)

    quality_filtered = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in low_quality
    }
    deduplicated = clean | {300: texts[300], 301: texts[301]}
    expected_by_stage = [
        quality_filtered,
        quality_filtered | clean,
        deduplicated,
        deduplicated | {301: random_prose(301, 60)},
    ]
    docs_df = raw_df = read_table(spark, folder, "documents")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert (
            docs_df.dtypes == raw_df.dtypes
            and to_dict(docs_df, "doc_id", "text") == expected
        )
        assert docs_df.filter("n_chars <> length(text)").isEmpty()
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == set(
        deduplicated
    )


def test_text_duplicated_across_sources_is_packed_once(spark, tmp_path):
    duplicate_text = f"{random_prose('first', 40)}\n\n{random_prose('second', 40)}"
    texts = {0: random_prose(0, 60)} | dict.fromkeys(range(12, 0, -1), duplicate_text)
    rows = [
        {"doc_id": n, "text": text, "source": f"site {n}", "n_chars": len(text)}
        for n, text in texts.items()
    ]
    folder = write_tables(tmp_path, documents=rows)

    packed_df = corpus_pipeline.run(spark, folder)
    assert sorted(row.doc_id for row in packed_df.collect()) == [0, 1]
    expected_df = training_pieces(
        read_table(spark, folder, "documents").filter("doc_id <= 1")
    )
    assert to_dict(packed_df, "doc_id", "ids") == to_dict(expected_df, "doc_id", "ids")


def test_each_stage_handles_edge_case_rows(spark, sample_folder):
    raw_df = read_table(spark, sample_folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, raw_df, sample_folder)
        assert (
            result_df.dtypes == raw_df.dtypes
            and 100 < len(result_df.collect()) <= raw_df.count()
        )
