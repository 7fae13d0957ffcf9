"""Tests that every pipeline stage is applied and that clean documents are preserved intact."""

import pyarrow as pa

import corpus_pipeline
from placetally.llm.corpus import DOCUMENT_COLUMNS
from placetally.llm.queries import standard_vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    write_corpus_folder,
    make_documents_df,
    generate_language_text,
)


def test_drops_injected_bad_records_and_keeps_clean_documents(spark, tmp_path):
    languages = ["north", "south"] * 15
    clean_texts = {
        n: generate_language_text(language, 120, n)
        for n, language in enumerate(languages)
    }
    benchmark_text = generate_language_text("north", 20, "item")
    rows = [
        (n, f"kra menu\n{text}", languages[n], f"site{n % 12}")
        for n, text in clean_texts.items()
    ]
    rows += [
        (100, "1234 !!!", "north"),
        (
            101,
            f"{generate_language_text('north', 50, 'half')} {generate_language_text('south', 50, 'half')}",
            None,
        ),
        (102, "kra menu", "north", "site0"),
        (103, clean_texts[0], "north"),
        (104, f"{clean_texts[1]} la", None),
        (
            105,
            f"{generate_language_text('north', 80, 'host')} {benchmark_text}",
            "north",
        ),
        (106, None),
        (None, generate_language_text("north", 30, "no id"), "north"),
        rows[2],
    ]
    syndicated_text = generate_language_text("south", 120, "article")
    rows += [
        (200 + n, f"{syndicated_text}\nla{n}", None, f"site{n}") for n in range(12)
    ]
    tokenized = collect_sorted_rows(
        corpus_pipeline.run(
            spark, write_corpus_folder(tmp_path, rows, [(1, benchmark_text)])
        )
    )
    expected = [(n, languages[n], f"site{n % 12}") for n in clean_texts] + [
        (200, "south", "site0")
    ]
    assert [row[:3] for row in tokenized] == expected
    decoded = standard_vocabulary().decode(pa.array([row[3] for row in tokenized]))
    assert decoded == [*clean_texts.values(), f"{syndicated_text}\nla0"]
    assert all(
        lossless and len(ids) == n_tokens for *_, ids, lossless, n_tokens in tokenized
    )


def test_pages_dominated_by_shared_footer_keep_their_unique_text(spark, tmp_path):
    footer = generate_language_text("north", 300, "footer")
    unique_texts = {n: generate_language_text("north", 20, n) for n in range(12)}
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{text}\n{footer}", "north", f"site{n}")
            for n, text in unique_texts.items()
        ],
    )
    for stage in (
        corpus_pipeline.strip_shared_lines,
        corpus_pipeline.keep_one_of_each_group,
    ):
        docs_df = stage(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(docs_df.select("doc_id", "text")) == list(
        unique_texts.items()
    )


def test_each_stage_handles_nulls_and_extra_columns_in_isolation(spark, tmp_path):
    rows = [
        (1, None),
        (2, "", "north"),
        (3, "kra tor", "north"),
        (3, "kra tor", "north"),
        (None, "vek"),
    ]
    docs_df = make_documents_df(spark, rows)
    input_dir = write_corpus_folder(tmp_path, [], [(None, None)])
    result_dfs = [
        stage(spark, docs_df, input_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(
        df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes for df in result_dfs[:-1]
    )
    assert [
        [doc_id for doc_id, in collect_sorted_rows(df.select("doc_id"))]
        for df in result_dfs
    ] == [
        [None, 3, 3],
        [None, 3, 3],
        [1, 2, 3],
        [None, 1, 2, 3, 3],
        [None, 1, 2, 3, 3],
    ]


def test_empty_corpus_returns_no_tokens_and_rerun_skips_completed_stages(
    spark, tmp_path, target, monkeypatch
):
    input_dir = write_corpus_folder(tmp_path, [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, input_dir, target)) == []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, input_dir, target)) == []
