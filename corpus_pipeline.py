"""Five-stage pipeline from raw documents to clean, deduplicated, decontaminated token ids.

Each stage takes the session, the previous stage's output, and the data directory containing
`labels` and `benchmark`. All stages but the last preserve their input columns. Every stage
processes full texts without truncation and returns no rows for an empty input.

Line dedup removes exactly the lines that a near-duplicate shares with its original, and may remove
part of a benchmark item. The next two stages therefore also check the original text of each
shortened document.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tarn.llm import bpe, decontamination, jaccard, line_dedup, quality, queries
from tarn.llm.expressions import checkpoint_compact
from tarn.llm.pieces import tokenizer_path
from tarn.llm.tables import read_corpus_table
from tarn.operators.frames import broadcast_if_small
from tarn.session import build_session, make_run_dir_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    Duplicate rows get the same prediction, and a document scoring exactly 0.5 is kept.
    """
    return quality.filter_by_quality(
        docs, queries.train_quality_classifier(spark, docs, data_dir)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove later duplicates of passages and boilerplate lines, and drop documents left blank.

    `n_chars` is recomputed when the text changes. Unchanged documents are kept, including null and
    empty ones. Identical rows are not deduplicated against each other, and null ids sort first.
    """
    wrapped_df = docs.selectExpr("struct(*) AS row", "doc_id", "text")
    cleaned_df = line_dedup.remove_repeated_lines(wrapped_df)
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = "IF(n_lines_removed > 0, length(text), row.n_chars)"
        row = row.withField("n_chars", expr(n_chars))
    retained_df = cleaned_df.filter(r"n_lines_removed = 0 OR text RLIKE r'\S'")
    return retained_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Exact copies and duplicate rows also form clusters. Documents with no words or a null id are
    kept. Clustering runs first on the texts from before line dedup, then on the remaining cleaned
    texts. A single join would match each shortened document against its own original.
    """
    originals_df, shortened_ids = _load_original_texts(spark, docs, data_dir)
    pre_dedup_df = (
        _exclude_ids(docs, shortened_ids).select("doc_id", "text").union(originals_df)
    )
    clusters_df = jaccard.find_similar_documents(
        pre_dedup_df, shingle_words=5, threshold=0.8
    )
    docs = _exclude_ids(
        docs, _checkpoint_ids(clusters_df.filter("component_id < doc_id"))
    )
    return jaccard.remove_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    Duplicate rows are kept or dropped together. Items of one or two words are ignored.
    """
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    originals_df, _ = _load_original_texts(spark, docs, data_dir)
    return decontamination.remove_contaminated(
        docs, benchmark_df, former_texts=originals_df
    )


def _load_original_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> tuple[DataFrame, ...]:
    """Return the original texts and the ids of documents that lost lines, detected by line hash."""
    source_df = read_corpus_table(spark, data_dir, "documents")
    line_hashes = r"transform(split(text, '\n'), line -> xxhash64(line))"
    joined_df = docs.selectExpr("doc_id", f"{line_hashes} AS kept").join(
        source_df.selectExpr("doc_id", f"{line_hashes} AS whole"), "doc_id"
    )
    shortened_ids = _checkpoint_ids(
        joined_df.filter("kept != whole AND size(array_except(kept, whole)) = 0")
    )
    return (
        source_df.join(shortened_ids, "doc_id", "left_semi").select("doc_id", "text"),
        shortened_ids,
    )


def _checkpoint_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_small(*checkpoint_compact(df.select("doc_id"), "true"))


def _exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, packed `token_ids` and a round-trip check for each row.

    Null text is treated as empty and has no tokens. Duplicate rows are preserved.
    """
    encoded_df = bpe.encode(docs, tokenizer_path(queries.RANKS_FILE), with_decoded=True)
    round_trip = "decoded = binary(coalesce(text, '')) AS round_trip"
    return encoded_df.selectExpr(
        "doc_id", queries.N_TOKENS_EXPR, "token_ids", round_trip
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the final result.

    Each result is written as Parquet to `out_dir/STAGE`, which must not exist yet, and read back
    for the next stage. `out_dir` defaults to a path under the shared checkpoint directory.
    """
    run_dir = out_dir or make_run_dir_path(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, data_dir)
        result_df.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("out_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
