"""End-to-end tests for the corpus pipeline, using a synthetic corpus with one targeted case per stage."""

import pytest

import corpus_pipeline
from tests.llm import plain

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"
CONFLICTING_COLUMNS = ["score", "kept", "row", "n_words", "kept_text"]


def text(*segments):
    return " ".join(
        word for seed, count in segments for word in plain.random_words(seed, count)
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: text((doc_id, 100)) for doc_id in range(60)}
    texts |= {
        doc_id: text((doc_id, 100)).upper().replace(" ", "!! ")
        for doc_id in range(60, 80)
    }
    texts |= {
        100: texts[1],
        101: f"{texts[2]} w1",
        102: text((102, 70), (3, 60), (-102, 5)),
        103: text((103, 50), ("item", 15), (104, 50)),
        104: text((4, 30)),
        105: None,
        None: text((106, 40)),
    }
    rows = [
        (doc_id, doc_text, None, doc_text and len(doc_text))
        for doc_id, doc_text in texts.items()
    ]
    tables = {
        "documents": plain.with_conflicting_columns(
            plain.create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[5]]),
            *CONFLICTING_COLUMNS,
        ),
        "labels": plain.create_df(
            spark,
            "doc_id bigint, quality int, toxic int",
            [(n, int(n < 60), 0) for n in range(76)],
        ),
        "benchmark": plain.create_df(
            spark, "item_id bigint, text string", [(1, text(("item", 25)))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_each_stage_removes_only_its_targeted_case(spark, corpus_dir, tmp_path):
    rows = (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
        .filter("text != ''")
        .collect()
    )
    expected = {doc_id: text((doc_id, 100)) for doc_id in range(60)}
    expected |= {
        102: text((102, 70), (-102, 5)),
        103: text((103, 50), (104, 50)),
        None: text((106, 40)),
    }
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    for row in rows:
        assert row.n_chars == len(row.text) and row.n_tokens == len(row.token_ids) > 0
        assert {row[name] for name in [*CONFLICTING_COLUMNS, "odd.name"]} == {"mine"}
    schema = spark.read.parquet(f"{corpus_dir}/documents.parquet").schema
    assert all(
        spark.read.parquet(f"{tmp_path}/{name}").schema == schema
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_null_or_empty_text(
    spark, corpus_dir, name, stage
):
    assert (
        stage(spark, plain.create_df(spark, DOCUMENTS_SCHEMA, []), corpus_dir).collect()
        == []
    )
    blank_rows = [(1, None, None, None), (2, "", "xx", 0), (None, None, None, None)]
    output_rows = stage(
        spark, plain.create_df(spark, DOCUMENTS_SCHEMA, blank_rows), corpus_dir
    ).collect()
    assert len(output_rows) in ((0, 3) if name == "quality_classifier" else (3,))
