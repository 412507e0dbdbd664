"""Read and write a corpus as flat binary token files that a training loop can memory-map.

A directory holds shards of three files each, all little-endian and without headers:

    NAME.tokens    concatenated token ids: uint16, or uint32 for a large vocabulary
    NAME.offsets   int64, each document's start offset in NAME.tokens, plus the final end offset
    NAME.doc_ids   int64, one per document

The Parquet table `manifest` lists the shards in order. A shard's `base` is the number of tokens in
all preceding shards, so `base + offset` is a global position in the corpus.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tarn.llm.arrays import unflatten_bytes, flatten_bytes, objects, lengths_to_offsets
from tarn.llm.pieces import TOKEN_ID_DTYPE, PieceEncoder
from tarn.llm.tasks import MAX_BATCH_BYTES, map_partitions, cache_per_worker
from tarn.operators.frames import derive, repartition_across_cores
from tarn.sources.files import FileSystem

MANIFEST_SCHEMA = (
    "shard int, name string, dtype string, n_documents bigint, n_tokens bigint"
)
INT64 = np.dtype("<i8")
NULL_ID = np.iinfo(INT64).min
PIECES_PER_CALL = 256
CACHE_BYTES = 160 << 20


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize `docs`, write them to a new `output_dir` in `doc_id` order and return the manifest.

    `tokenizer_file` is a Hugging Face tokenizers JSON file. No special tokens are added, and any in
    the input are encoded as ordinary text. `end_id` is appended to every document, so a null or
    empty text produces only that token. Rows are neither truncated nor deduplicated, and rows with
    the same id are ordered by text. Null ids sort first and are stored as the minimum int64. Other
    columns are ignored. Empty input produces an empty manifest, which reads back as no rows.

    Each task attempt writes to unique file names and the manifest lists only successful attempts,
    so a lost executor at worst leaves orphan files that are never read.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, output_dir)
    if filesystem.exists(f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    uri = filesystem.uri(output_dir)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    get_encoder = cache_per_worker(spark, lambda: _build_text_encoder(tokenizer_json))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_shard(
                chain([first_batch], batches), uri, get_encoder(), end_id, dtype
            )

    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sorted_docs = rows.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    # The prefix sum runs in a single partition, but on one row per task rather than the documents.
    shards = derive(
        map_partitions(sorted_docs, write_partition, MANIFEST_SCHEMA),
        base="sum(n_tokens) OVER (ORDER BY shard) - n_tokens",
    )
    shards.write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the token file manifest in `input_dir`, which has one row per shard."""
    return spark.read.schema(f"{MANIFEST_SCHEMA}, base bigint").parquet(
        f"{input_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` offset in the corpus and its `token_ids`.

    Token ids include the end-of-document id and are packed as little-endian uint32. Local files are
    memory-mapped, while remote files are fetched with range reads.
    """
    uri = FileSystem(spark, input_dir).uri(input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard)

    shards = repartition_across_cores(read_manifest(spark, input_dir), [])
    return map_partitions(
        shards, read_partition, "doc_id bigint, start bigint, token_ids binary"
    )


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as packed ids, word by word if the tokenizer allows it."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(t or "", add_special_tokens=False) for t in objects(texts)
        )
        return pa.array(
            (np.array(e.ids, TOKEN_ID_DTYPE).tobytes() for e in encodings),
            pa.large_binary(),
        )

    if not _is_plain_byte_level_bpe(tokenizer):
        return encode_texts

    # A byte-level vocabulary represents each byte as one character.
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_pieces(pieces: list[bytes]) -> Iterator[bytes]:
        """Encode pieces in batches, then split the token ids back into pieces by byte length."""
        for batch in batched(pieces, PIECES_PER_CALL):
            (encoding,) = tokenizer.encode_batch_fast(
                [list(map(bytes.decode, batch))],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
            bounds = np.searchsorted(
                lengths_to_offsets(token_lengths[ids]),
                lengths_to_offsets(list(map(len, batch))),
            )
            yield from objects(unflatten_bytes(ids, bounds))

    return PieceEncoder(encode_pieces, CACHE_BYTES)


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check whether `tokenizer` is plain byte-level BPE, for which `pieces` can safely split text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encode: Callable[[pa.Array], pa.Array],
    end_id: int,
    dtype: str,
) -> dict:
    """Stream a partition to its three shard files and return its manifest row."""
    filesystem, output_dir = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(output_dir)
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{output_dir}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{output_dir}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{output_dir}/{name}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, INT64))
        for batch in batches:
            packed, byte_offsets = flatten_bytes(encode(batch["text"]))
            ends = byte_offsets[1:] // TOKEN_ID_DTYPE.itemsize
            ids = np.insert(packed.view(TOKEN_ID_DTYPE).astype(dtype), ends, end_id)
            tokens_file.write(ids)
            offsets_file.write(
                (n_tokens + ends + np.arange(1, len(ends) + 1)).astype(INT64)
            )
            doc_ids_file.write(
                batch["doc_id"].fill_null(NULL_ID).to_numpy().astype(INT64)
            )
            n_documents += len(ends)
            n_tokens += len(ids)
    row = dict(
        shard=shard, name=name, dtype=dtype, n_documents=n_documents, n_tokens=n_tokens
    )
    return {column: [value] for column, value in row.items()}


def _read_shard(uri: str, shard: dict) -> Iterator[dict]:
    """Yield a shard's documents in batches bounded by token count."""
    filesystem, input_dir = fs.FileSystem.from_uri(uri)
    open_file = (
        pa.memory_map if filesystem.type_name == "local" else filesystem.open_input_file
    )
    path = f"{input_dir}/{shard['name']}"
    dtype = np.dtype(shard["dtype"])
    with (
        open_file(f"{path}.offsets") as offsets_file,
        open_file(f"{path}.doc_ids") as doc_ids_file,
    ):
        offsets, doc_ids = (
            np.frombuffer(file.read_buffer(), INT64)
            for file in (offsets_file, doc_ids_file)
        )
    with open_file(f"{path}.tokens") as tokens_file:
        actual_sizes = (
            len(doc_ids),
            len(offsets) - 1,
            tokens_file.size() / dtype.itemsize,
        )
        if actual_sizes != (
            shard["n_documents"],
            shard["n_documents"],
            shard["n_tokens"],
        ):
            raise OSError(f"the files of {path} do not have the sizes in the manifest")
        start = 0
        while start < len(doc_ids):
            target_offset = offsets[start] + MAX_BATCH_BYTES // TOKEN_ID_DTYPE.itemsize
            end = min(np.searchsorted(offsets, target_offset), len(doc_ids))
            batch_offsets = offsets[start : end + 1] - offsets[start]
            ids = np.frombuffer(
                tokens_file.read_buffer(batch_offsets[-1] * dtype.itemsize), dtype
            )
            yield {
                "doc_id": pa.array(
                    doc_ids[start:end], mask=doc_ids[start:end] == NULL_ID
                ),
                "start": shard["base"] + offsets[start:end],
                "token_ids": unflatten_bytes(ids.astype(TOKEN_ID_DTYPE), batch_offsets),
            }
            start = end
