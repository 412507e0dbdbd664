"""Test the corpus pipeline stages end to end and on edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tarn.llm import bpe
from tarn.llm.pieces import tokenizer_path
from tarn.llm.queries import RANKS_FILE
from tarn.llm.tables import SCHEMAS
from tarn.llm.tasks import arrow_schema
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    collect_sorted,
)

FOOTER = "\n".join(generate_text(seed, 6) for seed in (901, 902, 903))
BENCHMARK_ITEM = generate_text(904, 25)
TWO_LINE_BENCHMARK_ITEM = f"{generate_text(905, 20)}\n{generate_text(906, 30)}"
PARAGRAPHS = "\n".join(generate_text(seed, 25) for seed in range(910, 918))
JUNK_DOC_IDS = range(100, 130)
TEXTS = {
    **{i: generate_text(i, 80) for i in range(60)},
    **{i: generate_text(i, 80).upper().replace(" ", "!! ") for i in JUNK_DOC_IDS},
    200: f"{generate_text(200, 50)}\n{FOOTER}",
    201: f"{generate_text(201, 50)}\n{FOOTER}",
    202: FOOTER,
    300: replace_words(generate_text(3, 80), 40),
    301: generate_text(4, 80),
    302: generate_text(5, 80).replace(" ", "\n", 1),
    400: f"{generate_text(400, 50)} {BENCHMARK_ITEM} {generate_text(401, 50)}",
    310: PARAGRAPHS,
    311: replace_words(PARAGRAPHS, 10, 110),
    410: f"{generate_text(410, 50)}\n{generate_text(905, 20)}",
    411: f"{generate_text(411, 50)}\n{TWO_LINE_BENCHMARK_ITEM}",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            dict(doc_id=i, text=text, n_chars=len(text)) for i, text in TEXTS.items()
        ],
        "labels": [
            dict(doc_id=i, quality=int(i not in JUNK_DOC_IDS)) for i in range(10, 125)
        ],
        "benchmark": [
            dict(item_id=1, text=BENCHMARK_ITEM),
            dict(item_id=2, text=TWO_LINE_BENCHMARK_ITEM),
        ],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[name]))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, data_dir, tmp_path):
    tokens = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    remaining_ids = set(TEXTS)
    dropped_ids_by_stage = [JUNK_DOC_IDS, [202, 301], [300, 302, 311], [400, 411]]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        remaining_ids -= set(dropped_ids)
        stage_output = pq.read_table(tmp_path / name)
        assert stage_output.schema.equals(arrow_schema(SCHEMAS["documents"]))
        assert sorted(stage_output["doc_id"].to_pylist()) == sorted(remaining_ids)
        assert stage_output["n_chars"].to_pylist() == list(
            map(len, stage_output["text"].to_pylist())
        )
    expected_texts = TEXTS | {201: generate_text(201, 50)}
    decoded = bpe.decode(tokens.filter("round_trip"), tokenizer_path(RANKS_FILE))
    assert dict(collect_sorted(decoded, "doc_id", "decoded")) == {
        i: expected_texts[i].encode() for i in remaining_ids
    }


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(0, 30_000)]], ids=["empty", "odd"]
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, data_dir, texts):
    docs = make_documents_df(
        spark, [(-i or None, text) for i, text in enumerate(texts)] * 2
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.dtypes == input_dtypes
        assert docs.filter(
            "score != 'extra' OR removed != 'extra' OR row != 'extra'"
        ).isEmpty()
    n_blank_texts = sum(not (text or "").strip() for text in texts)
    tokens = corpus_pipeline.tokenize(spark, docs, data_dir)
    assert tokens.filter("round_trip").count() == len(texts) + n_blank_texts
