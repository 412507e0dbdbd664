"""Jobs that run the corpus operators on full stored tables with production settings.

Each job takes a Spark session and the data directory. Large outputs, such as token ids, are
summarized as counts and digests, which can be used to compare two runs or two copies of a corpus.
"""

from pyspark.sql import DataFrame, SparkSession

from tarn.llm import (
    bpe,
    collocations,
    conversations,
    decontamination,
    html_text,
    jaccard,
    line_dedup,
    minhash_dedup,
    nearest,
    quality,
    substring_dedup,
    token_files,
    toxicity,
)
from tarn.llm.pieces import tokenizer_path
from tarn.llm.tables import read_corpus_table
from tarn.operators.frames import derive
from tarn.session import make_run_dir_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
N_TOKENS_EXPR = "length(token_ids) DIV 4 AS n_tokens"

# Holdout splits: these documents' labels are excluded from training and reserved for evaluation.
QUALITY_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"
TOXICITY_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination: one row per document and matched item, with its position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return decontamination.find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, each terminated by id 0, then read back and summarize."""
    token_dir = out_dir or make_run_dir_path(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(docs, token_dir, tokenizer_file, end_id=0)
    tokens_df = token_files.read_token_files(spark, token_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", N_TOKENS_EXPR, "crc32(token_ids) AS ids_crc32"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        docs, tokenizer_path(RANKS_FILE, tokenizer_dir), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        N_TOKENS_EXPR,
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vector, quantized to 1/256."""
    quantize_expr = "x -> IF(abs(x) < double('infinity'), floor(256 * double(x)), NULL)"
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors = derive(embeddings_df, embedding=f"transform(embedding, {quantize_expr})")
    return nearest.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every fetched page, with its length in characters."""
    pages = html_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the labelled rows of `docs`, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {QUALITY_HOLDOUT_CONDITION}"
    )
    return quality.train_quality_model(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of high quality, holding a third out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, train_quality_classifier(spark, docs, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{QUALITY_HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, holding a fifth out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {TOXICITY_HOLDOUT_CONDITION}"
    )
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    return scored.selectExpr(
        "doc_id", f"{TOXICITY_HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages and boilerplate lines removed."""
    cleaned = line_dedup.remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.selectExpr(
        "doc_id", "text", "n_lines_removed", "size(removed) AS n_runs"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; report bytes removed and a digest of each remaining text."""
    cleaned = substring_dedup.remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.find_similar_documents(docs, shingle_words=3, threshold=0.9).drop(
        "digest"
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates with min-max hashing at a threshold of 0.85 over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash_dedup.find_near_duplicate_groups(
        docs, shingle_words=3, threshold=0.85
    )


def frequent_phrases(spark: SparkSession, data_dir: str, top: int = 2000) -> DataFrame:
    """Return the top collocations per language among phrases with at least 100 occurrences.

    `a` is the phrase count and `n` the total word count. `l` and `r` are the counts of the left and
    right parts at the phrase's lowest-scoring split.
    """
    phrases_df = collocations.find_collocations(
        read_corpus_table(spark, data_dir, "documents")
    )
    return collocations.top_collocations(phrases_df, top).selectExpr(
        "lang",
        "bigint(rank_no) AS rank",
        "phrase",
        "n_phrase AS a",
        "n_left AS l",
        "n_right AS r",
        "n_total AS n",
        "score",
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all turns after the minimum-cost edits that make each conversation well-formed."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return conversations.repair_conversations(turns).turns()


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        quality_scores,
        toxicity_scores,
        texts_without_repeated_lines,
        repeated_bytes,
        jaccard_components,
        minhash_components,
        frequent_phrases,
        repaired_conversations,
        benchmark_leaks,
        nearest_embeddings,
        bpe_round_trip,
        stored_tokens,
    )
}
