"""Count n-grams with the stripes pattern: each prefix maps to the counts of its next words.

Tasks build stripes from their texts, and a single shuffle sums them element-wise. There is one pass
per prefix length. An n-gram is never more frequent than its sub-n-grams, so each pass prunes what
the previous pass found to be infrequent. Pruning uses a fixed-size `PrefixSketch`, whose false
positives only cause extra n-grams to be counted. Counts are keyed by the words, so they are exact.

Pruning is less effective on larger corpora. Stripes are therefore shuffled as packed text, many per
row, which keeps a pass within a few times the corpus size even if nothing can be pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.llm.arrays import (
    combine_hashes,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
    hash_strings,
)
from tarn.llm.expressions import checkpoint_compact
from tarn.llm.tasks import map_batches, map_partitions
from tarn.operators.frames import aggregate, union_all
from tarn.session import get_parallelism

CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
# Stripe key for the count of the prefix itself. Words are never empty, so it cannot collide.
TOTAL_KEY = ""

MIN_BUCKETS = 256

_PACKED_SCHEMA = (
    "bucket bigint, lang string, prefixes string, words string, counts binary"
)
_MERGED_SCHEMA = "lang string, prefix string, words array<string>, counts array<bigint>"
_LETTER, _WORD_END, _PIECE_END = range(3)
_BYTE_CLASSES = bytes(
    _PIECE_END * (b in CLAUSE_DELIMITERS) + _WORD_END * (b in WORD_DELIMITERS)
    for b in range(256)
)
_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class CountingConfig:
    """Tuning parameters for n-gram counting. Neither affects the resulting counts.

    `sketch_cells` is the size in bytes of the frequent-prefix sketch. Each stripe is split by next
    word into slices of at most roughly `slice_size` occurrences. A task merges one bucket of slices
    at a time, and a bucket holds about four times that many occurrences.
    """

    sketch_cells: int = 1 << 23
    slice_size: int = 250_000


def count_stripes(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    config: CountingConfig = CountingConfig(),
) -> DataFrame:
    """Build stripes for all n-grams of up to `max_words` words with at least `min_count` occurrences.

    `texts` has the columns `lang` and `text`. Each output row is one slice of a stripe: `lang`,
    `prefix` and `followers`, a map from next word to count. One slice per prefix also holds the
    prefix's own count under `TOTAL_KEY`. For the empty prefix, this is the total word count.
    """
    spark = texts.sparkSession
    n_buckets, pass_results = max(MIN_BUCKETS, 4 * get_parallelism(spark)), []
    sketch = PrefixSketch.uniform(n_buckets)
    for prefix_length in range(max_words):
        if prefix_length == 1:
            (n_words,) = (
                pass_results[0].selectExpr(f"sum(followers['{TOTAL_KEY}'])").first()
            )
            n_buckets = max(n_buckets, math.ceil(n_words / (4 * config.slice_size)))
        if prefix_length:
            sketch = PrefixSketch.of(
                explode_stripes(pass_results[-1]), prefix_length, config
            )
        sketch_bc = spark.sparkContext.broadcast(sketch)

        def build_stripes(
            batch: pa.RecordBatch,
            settings=(prefix_length, n_buckets),
            sketch_bc=sketch_bc,
        ) -> dict:
            return _pack_stripes(
                _build_batch_stripes(_Pieces.split(batch), sketch_bc.value, *settings)
            )

        shuffled = map_batches(texts, build_stripes, _PACKED_SCHEMA).repartition(
            "bucket"
        )
        merge = partial(_merge_sorted, min_count=min_count)
        merged = map_partitions(
            shuffled.sortWithinPartitions("bucket"), merge, _MERGED_SCHEMA
        )
        stripes, n_extended = checkpoint_compact(
            merged.selectExpr(
                "lang", "prefix", "map_from_arrays(words, counts) AS followers"
            ),
            f"array_max(map_keys(followers)) != '{TOTAL_KEY}'",
        )
        sketch_bc.unpersist()
        pass_results.append(stripes)
        if not n_extended:
            break
    return union_all(pass_results)


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Explode stripes into one (`lang`, `phrase`, `count`) row per prefix and next word."""
    entries = stripes.selectExpr(
        "lang", "prefix", "explode(followers) AS (word, count)"
    )
    return entries.filter(f"word != '{TOTAL_KEY}'").selectExpr(
        "lang", "concat_ws(' ', nullif(prefix, ''), word) AS phrase", "count"
    )


@dataclass(frozen=True)
class PrefixSketch:
    """Sketch that estimates how many slices a prefix's stripe needs, or zero if it is infrequent.

    Each prefix hashes to two `cells`, and each cell stores the maximum level of its prefixes. Level
    k means 2 ** (k - 1) slices. Estimates may be too high, but are consistent across tasks.
    """

    cells: np.ndarray

    @classmethod
    def uniform(cls, n_slices: int) -> "PrefixSketch":
        """Create a sketch that assigns at least `n_slices` slices to every prefix."""
        return cls(np.array([(n_slices - 1).bit_length() + 1], np.int8))

    @classmethod
    def of(
        cls, phrases: DataFrame, length: int, config: CountingConfig
    ) -> "PrefixSketch":
        """Build a sketch from the `length`-word phrases returned by `explode_stripes`.

        Collects at most one row per cell to the driver.
        """

        def compute_levels(batch: pa.RecordBatch) -> dict:
            hashes = _Pieces.split(batch).phrase_hashes(length)[::length]
            n_slices = np.ceil(batch["count"].to_numpy() / config.slice_size)
            levels = np.ceil(np.log2(n_slices)).astype(np.int8) + 1
            cells = np.concatenate(_sketch_indices(hashes, config.sketch_cells))
            return {"cell": cells, "level": np.tile(levels, 2)}

        texts = phrases.withColumnRenamed("phrase", "text")
        cell_levels = map_batches(texts, compute_levels, "cell int, level tinyint")
        max_levels = aggregate(cell_levels, ["cell"], level="max(level)").toArrow()
        cells = np.zeros(config.sketch_cells, np.int8)
        cells[max_levels["cell"].to_numpy()] = max_levels["level"].to_numpy()
        return cls(cells)

    def n_slices(self, hashes: np.ndarray) -> np.ndarray:
        first, second = _sketch_indices(hashes, len(self.cells))
        return (
            1
            << np.minimum(self.cells[first], self.cells[second]).astype(np.uint64)
            >> 1
        )


def _sketch_indices(hashes: np.ndarray, n_cells: int) -> list[np.ndarray]:
    return [
        (half * n_cells >> 32).view(np.int64)
        for half in (hashes >> 32, hashes & 0xFFFFFFFF)
    ]


@dataclass(frozen=True)
class _Pieces:
    """A tokenized batch, with a dictionary code, hash and language for each word.

    `left` is the number of words remaining in the clause, including the current word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    hashes: np.ndarray
    languages: pa.Array
    language: np.ndarray
    left: np.ndarray

    @classmethod
    def split(cls, batch: pa.RecordBatch) -> "_Pieces":
        # Append a delimiter to each text so that clauses never span texts.
        texts = batch["text"].fill_null("").cast(pa.string())
        data, offsets = flatten_bytes(pc.binary_join_element_wise(texts, "", "."))
        data = data.tobytes()
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        word_bytes = np.frombuffer(
            data.translate(_LOWERCASE_TABLE, CLAUSE_DELIMITERS + WORD_DELIMITERS),
            np.uint8,
        )
        starts, ends = (
            np.flatnonzero(np.diff(byte_classes == _LETTER, prepend=False))
            .reshape(-1, 2)
            .T
        )
        words = unflatten_bytes(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        codes = words.indices.to_numpy()
        languages = batch["lang"].dictionary_encode()

        words_per_text = np.diff(np.searchsorted(starts, offsets))
        clause_ends = np.searchsorted(
            starts, np.flatnonzero(byte_classes == _PIECE_END)
        )
        return cls(
            vocabulary=words.dictionary.cast(pa.string()),
            codes=codes,
            hashes=hash_strings(words.dictionary)[codes],
            languages=languages.dictionary,
            language=np.repeat(languages.indices.to_numpy(), words_per_text),
            left=np.repeat(clause_ends, np.diff(clause_ends, prepend=0))
            - np.arange(len(codes)),
        )

    def phrase_hashes(self, length: int) -> np.ndarray:
        """Hash the `length`-word n-gram starting at each word, together with its language."""
        hashes = hash_strings(self.languages)[self.language]
        for i in range(length):
            hashes = combine_hashes(hashes, np.roll(self.hashes, -i))
        return hashes


def _build_batch_stripes(
    tokens: _Pieces, sketch: PrefixSketch, prefix_length: int, n_buckets: int
) -> pa.Table:
    """Build one batch's partial stripe slices for frequent prefixes of `prefix_length` words."""
    hashes = tokens.phrase_hashes(prefix_length)
    n_slices = sketch.n_slices(hashes) * (tokens.left >= prefix_length)
    prefix_starts = np.flatnonzero(n_slices)
    ngram_starts = prefix_starts[tokens.left[prefix_starts] > prefix_length]
    if prefix_length:
        ngram_starts = ngram_starts[n_slices[ngram_starts + 1] > 0]
    slice_ids = tokens.hashes[ngram_starts + prefix_length] % n_slices[ngram_starts]

    starts = np.append(prefix_starts, ngram_starts)
    total_codes = np.full(len(prefix_starts), len(tokens.vocabulary))
    keys = {
        "bucket": np.append(hashes[prefix_starts], hashes[ngram_starts] + slice_ids)
        % np.uint64(n_buckets),
        "lang": tokens.language[starts],
        **{f"word{i}": tokens.codes[starts + i] for i in range(prefix_length)},
    }
    entries = pa.table(
        keys
        | {"word": np.append(total_codes, tokens.codes[ngram_starts + prefix_length])}
    )
    stripes = _sum_word_counts(
        entries.append_column("count", [np.ones(len(starts), np.int64)]), [*keys]
    )
    stripes = stripes.sort_by([("bucket", "ascending"), ("lang", "ascending")])
    words = [tokens.vocabulary.take(stripes[f"word{i}"]) for i in range(prefix_length)]
    columns = {
        "bucket": stripes["bucket"],
        "lang": tokens.languages.take(stripes["lang"]),
        "prefix": pc.binary_join_element_wise(
            *words or [pa.repeat("", len(stripes))], " "
        ),
        "words": _decode_words(
            stripes, pa.concat_arrays([tokens.vocabulary, pa.array([TOTAL_KEY])])
        ),
        "counts": stripes["counts"],
    }
    return pa.table(columns)


def _pack_stripes(stripes: pa.Table) -> dict:
    """Pack consecutive stripes with the same bucket and language into one row.

    Spaces and newlines are safe delimiters because words never contain them.
    """
    bucket, lang, prefix, words, counts = (
        column.combine_chunks() for column in stripes.columns
    )
    lang_codes = lang.dictionary_encode().indices.to_numpy()
    group_starts = np.flatnonzero(run_starts(bucket.to_numpy(), lang_codes))
    bounds = np.append(group_starts, len(stripes))
    flat_counts = counts.flatten().to_numpy().astype(np.uint32)
    return {
        "bucket": bucket.take(group_starts),
        "lang": lang.take(group_starts),
        "prefixes": pc.binary_join(pa.ListArray.from_arrays(bounds, prefix), "\n"),
        "words": pc.binary_join(
            pa.ListArray.from_arrays(bounds, pc.binary_join(words, " ")), "\n"
        ),
        "counts": unflatten_bytes(
            flat_counts, lengths_to_offsets(counts.value_lengths())[bounds]
        ),
    }


def _unpack_stripes(batch: pa.RecordBatch) -> pa.Table:
    prefixes = pc.split_pattern(batch["prefixes"], "\n")
    words = pc.split_pattern(pc.split_pattern(batch["words"], "\n").flatten(), " ")
    flat_counts = flatten_bytes(batch["counts"])[0].view(np.uint32).astype(np.int64)
    keys = batch.select(["bucket", "lang"]).take(prefixes.value_parent_indices())
    columns = [
        prefixes.flatten(),
        words,
        pa.ListArray.from_arrays(words.offsets, flat_counts),
    ]
    return pa.table(
        [*keys.columns, *columns], [*keys.column_names, "prefix", "words", "counts"]
    )


def _merge_sorted(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.Table]:
    """Merge slices sorted by `bucket`, buffering only the last bucket of each batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, _unpack_stripes(batch)])
        n_complete = pc.index(rows["bucket"], batch["bucket"][-1]).as_py()
        if n_complete:
            yield _merge(rows[:n_complete], min_count)
        pending = [rows[n_complete:] if n_complete else _merge(rows, 1)]
    for rows in pending:
        yield _merge(rows, min_count)


def _merge(rows: pa.Table, min_count: int) -> pa.Table:
    """Sum slices with the same key element-wise and drop entries below `min_count`."""
    keys = ["bucket", "lang", "prefix"]
    indexed = rows.select(keys).append_column("row", [np.arange(len(rows))])
    groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
    group_rows = groups["row_list"].combine_chunks()
    slice_ids = np.empty(len(rows), np.int32)
    slice_ids[group_rows.flatten().to_numpy()] = group_rows.value_parent_indices()

    word_lists = rows["words"].combine_chunks()
    words = word_lists.flatten().dictionary_encode()
    entries = {
        "slice": slice_ids[word_lists.value_parent_indices().to_numpy()],
        "word": words.indices,
        "count": rows["counts"].combine_chunks().flatten(),
    }
    sums = _sum_word_counts(pa.table(entries), ["slice"], min_count)
    columns = [
        *groups.select(keys).take(sums["slice"]).columns,
        _decode_words(sums, words.dictionary),
    ]
    return pa.table([*columns, sums["counts"]], schema=rows.schema)


def _sum_word_counts(
    entries: pa.Table, keys: list[str], min_count: int = 1
) -> pa.Table:
    """Sum word counts per key into `words` and `counts` lists, dropping sums below `min_count`."""
    sums = entries.group_by([*keys, "word"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    frequent = sums.filter(pc.greater_equal(sums["count_sum"], min_count))
    grouped = frequent.group_by(keys, use_threads=False).aggregate(
        [("word", "list"), ("count_sum", "list")]
    )
    return grouped.rename_columns({"word_list": "words", "count_sum_list": "counts"})


def _decode_words(stripes: pa.Table, vocabulary: pa.Array) -> pa.Array:
    codes = stripes["words"].combine_chunks()
    return pa.ListArray.from_arrays(codes.offsets, vocabulary.take(codes.values))
