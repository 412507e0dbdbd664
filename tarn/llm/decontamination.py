"""Detect benchmark contamination in documents using only Spark SQL.

Each document window, with the same word count as an item, is treated as a bag of shingles. Shingles
are weighted by inverse item frequency, so benchmark boilerplate counts for little. Windows and
items get a 64-bit SimHash, a multi-index join finds all pairs within a Hamming radius, and exact
weighted Jaccard similarity verifies each pair. Windows start at every word; fingerprinting is
skipped only where an upper bound on the similarity rules out every item.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarn.functions.numbers import literal
from tarn.llm.expressions import DOCUMENT_KEY_EXPR, bloom_filtered_join, let
from tarn.llm.hamming import join_within_radius
from tarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    derive,
    repartition_across_cores,
)
from tarn.session import checkpoint, checkpoint_with_counts

WORDS_EXPR = r"array_remove(split(lower(text), r'[^\p{L}\p{N}\p{M}]+'), '')"


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A window matches an item if their shingle similarity reaches `threshold`.

    A verbatim item has Hamming distance 0. At a similarity of 0.8 the distance is about 10, plus or
    minus 3, so about one such window in a thousand falls outside the `radius`. `beyond_radius`
    recovers those with a second join on each item's highest-weight shingles.

    One changed word alters `shingle_words` shingles, so by default an item under 49 words matches
    only if it is verbatim apart from its ends; shorter shingles lower that limit. Items under
    `min_item_words` are skipped because they are common in ordinary text; see `find_short_items`.

    Two settings affect only performance: `n_blocks` trades index size against candidate count,
    and `skip_hopeless` avoids fingerprinting windows that cannot match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 19
    beyond_radius: bool = False
    min_item_words: int = 3
    n_blocks: int = 5
    skip_hopeless: bool = True

    def __post_init__(self):
        if (
            min(self.shingle_words, self.min_item_words) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the numbers of words must be positive, and the threshold in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the most similar window per document and matched item; ties go to the earliest.

    The columns are `doc_id`, `item_id`, the window's `start` (0-based word offset) and `n_words`,
    the Hamming `distance` and the weighted `similarity`.

    The full `text` is tokenized into lowercase runs of letters and digits. An item shorter than
    `shingle_words` is a single shingle. Null and wordless texts match nothing, and empty input
    returns no rows. Duplicate rows count once, and items with identical words are deduplicated to
    the smallest id. Null ids are preserved, and other columns are ignored.
    """
    matches = _find_best_windows(docs, benchmark, config)
    return matches.select(
        "document.doc_id", "item_id", "start", "n_words", "distance", "similarity"
    )


def find_short_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `item_id`, `text` and `n_words` for items that are too short to search for."""
    word_counts = benchmark.selectExpr(
        "item_id", "text", f"nvl(array_size({WORDS_EXPR}), 0) AS n_words"
    )
    return word_counts.filter(f"n_words < {config.min_item_words}")


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    former_texts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no item, unchanged.

    `former_texts` holds the `doc_id` and `text` of documents before content was removed from them.
    When given, all rows for an id are dropped if any of its current or former texts has an item.
    """
    texts = docs.select("doc_id", "text")
    if former_texts is not None:
        texts = texts.union(former_texts.select("doc_id", "text"))
    matches = _find_best_windows(texts, benchmark, config)
    matched_keys, n_matches = checkpoint_with_counts(
        matches.select("document", "document.doc_id"), "true"
    )
    rows = docs.selectExpr("struct(*) AS row", DOCUMENT_KEY_EXPR, "doc_id")
    for key in ["document"] if former_texts is None else ["document", "doc_id"]:
        rows = rows.join(
            broadcast_if_small(matched_keys.select(key), n_matches), key, "left_anti"
        )
    return rows.select("row.*")


def _find_best_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = _BenchmarkIndex(benchmark, config.shingle_words, config.min_item_words)
    windows = checkpoint(
        items.sketch(_build_windows(docs, items, config), ["document", "start"])
    )
    sketches = checkpoint(items.sketch(items.rows, ["item", "item_id"]))
    index = sketches.selectExpr("item", "n_words", "fingerprint AS indexed_fingerprint")
    within_radius = join_within_radius(
        windows, index, items.count, config.radius, config.n_blocks, on=["n_words"]
    )
    candidates = within_radius.drop("indexed_fingerprint")
    if config.beyond_radius:
        outside_radius = _join_beyond_radius(windows, sketches, items.n_words, config)
        candidates = candidates.unionByName(outside_radius)

    item_bags = sketches.selectExpr(
        "item", "item_id", "bag AS item_bag", "weight AS item_weight"
    )
    intersection = "map_zip_with(bag, item_bag, (shingle, a, b) -> least(coalesce(a, 0), coalesce(b, 0)))"
    scored = derive(
        candidates.join(broadcast_if_small(item_bags, items.n_words), "item"),
        similarity=let(
            "shared",
            f"aggregate(map_values({intersection}), 0L, (total, part) -> total + part)",
            "shared / (weight + item_weight - shared)",
        ),
    )
    best_windows = aggregate(
        scored.filter(f"similarity >= {config.threshold}D"),
        ["document", "item", "item_id", "n_words"],
        window="max_by(struct(start, distance, similarity), struct(similarity, -start))",
    )
    return best_windows.select("document", "item_id", "n_words", "window.*")


def _join_beyond_radius(
    windows: DataFrame, sketches: DataFrame, n_shingles: int, config: MatchConfig
) -> DataFrame:
    """Pair windows with each candidate `item` whose Hamming `distance` exceeds the radius.

    Uses prefix filtering: an item is indexed by its highest-weight shingles until the rest are less
    than `threshold` of its weight. A window with none of the indexed shingles cannot match.
    """
    entries = (
        "transform(map_entries(bag), e -> struct(e.value AS part, e.key AS shingle))"
    )
    prefix_length = f"""aggregate(ranked.part, struct(0 AS n, weight AS rest), (state, part) -> IF(
        state.rest / weight >= {config.threshold}D,
        struct(state.n + 1 AS n, state.rest - part AS rest), state)).n"""
    prefix = let(
        "ranked",
        f"sort_array({entries}, false)",
        f"slice(ranked.shingle, 1, {prefix_length})",
    )
    index = sketches.selectExpr(
        "item",
        "n_words",
        "fingerprint AS indexed_fingerprint",
        f"explode({prefix}) AS shingle",
    )
    keys = ["document", "start", "n_words"]
    shingles = windows.selectExpr(
        *keys, "fingerprint", "explode(map_keys(bag)) AS shingle"
    )
    pairs = shingles.join(
        broadcast_if_small(index, n_shingles), ["n_words", "shingle"]
    ).selectExpr(
        *keys, "item", "bit_count(fingerprint ^ indexed_fingerprint) AS distance"
    )
    return windows.join(pairs.filter(f"distance > {config.radius}").distinct(), keys)


class _BenchmarkIndex:
    """Deduplicated benchmark items and the shingle weights derived from them."""

    def __init__(self, benchmark: DataFrame, shingle_words: int, min_words: int):
        self.shingle_words = shingle_words
        tokenized = benchmark.selectExpr("item_id", f"{WORDS_EXPR} AS words")
        tokenized = tokenized.filter(f"size(words) >= {min_words}")
        deduplicated = aggregate(tokenized, ["words"], item_id="min(item_id)")
        self.rows = checkpoint(derive(deduplicated, item="xxhash64(words)"))
        self.count, self.n_words, self.sizes = self.rows.selectExpr(
            "greatest(count(*), 1)",
            "coalesce(sum(size(words)), 0)",
            "sort_array(collect_set(size(words)))",
        ).first()
        shingles = aggregate(
            self._shingles(self.rows, ["item"]),
            ["shingle"],
            rarity=self._rarity("count(DISTINCT item)"),
            sizes="sort_array(collect_set(n_words))",
        )
        self.shingles = checkpoint(shingles)

    def sketch(self, passages: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute `n_words`, shingle `bag`, total `weight` and SimHash per passage of `words`."""
        keys = [*keys, "n_words"]
        idf_weights = broadcast_if_small(self.shingles, self.n_words)
        shingles = self._shingles(passages, keys[:-1]).join(
            idf_weights, "shingle", "left"
        )
        weight_expr = f"sum(coalesce(rarity, {self._rarity('1')}))"
        bit_exprs = (
            f"shiftleft(bigint(2 * sum(weight * getbit(shingle, {bit})) > sum(weight)), {bit})"
            for bit in range(64)
        )
        return aggregate(
            aggregate(shingles, [*keys, "shingle"], weight=weight_expr),
            keys,
            bag="map_from_entries(collect_list(struct(shingle, weight)))",
            fingerprint=f"aggregate(array({', '.join(bit_exprs)}), 0L, (low, bit) -> low | bit)",
            weight="sum(weight)",
        )

    def _rarity(self, n_items: str) -> str:
        """Build the IDF expression for a shingle in `n_items` items; unseen shingles use 1 item."""
        return f"length(bin({self.count} DIV {n_items}))"

    def _shingles(self, passages: DataFrame, keys: Sequence[str]) -> DataFrame:
        starts = f"sequence(1, greatest(size(words) - {self.shingle_words} + 1, 1))"
        hashes = (
            f"transform({starts}, i -> xxhash64(slice(words, i, {self.shingle_words})))"
        )
        with_sizes = passages.selectExpr(*keys, "size(words) AS n_words", "words")
        return with_sizes.selectExpr(*keys, "n_words", f"explode({hashes}) AS shingle")


def _build_windows(
    docs: DataFrame, items: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Extract the `words` of the window for each item length and candidate `start`."""
    texts = docs.selectExpr(DOCUMENT_KEY_EXPR, "text")
    if config.skip_hopeless:
        starts = _candidate_window_starts(texts, items, config.threshold)
    else:
        starts = _all_window_starts(texts, items)
    starts, n_starts = checkpoint_with_counts(starts, "true")
    candidate_docs = texts.join(
        broadcast_if_small(starts, n_starts), "document", "left_semi"
    )
    window_bounds = aggregate(
        starts, ["document"], windows="collect_list(struct(start, n_words))"
    )
    slices_expr = let(
        "words",
        WORDS_EXPR,
        """transform(filter(windows, w -> w.start + w.n_words <= size(words)),
            w -> struct(w.start AS start, slice(words, w.start + 1, w.n_words) AS words))""",
    )
    windows = candidate_docs.join(window_bounds, "document").selectExpr(
        "document", f"inline({slices_expr})"
    )
    return repartition_across_cores(windows, ["document", "start"]).distinct()


def _all_window_starts(texts: DataFrame, items: _BenchmarkIndex) -> DataFrame:
    positions = texts.selectExpr(
        "document", f"posexplode({WORDS_EXPR}) AS (start, word)"
    )
    sizes_expr = f"explode(CAST({literal(items.sizes)} AS array<int>)) AS n_words"
    return positions.selectExpr("document", sizes_expr, "start")


def _candidate_window_starts(
    texts: DataFrame, items: _BenchmarkIndex, threshold: float
) -> DataFrame:
    """Return `document`, `n_words` and `start` for each window that could reach `threshold`.

    Shingles absent from the benchmark have the maximum weight, so the fraction of a window's
    shingles found in the benchmark is an upper bound on its similarity to any item. Pruning on that
    bound loses no matches and avoids fingerprinting clean text.
    """
    widths = literal({min(size, items.shingle_words) for size in items.sizes or [1]})
    tokenized = texts.selectExpr(
        "document", f"{WORDS_EXPR} AS words", f"explode({widths}) AS width"
    )
    # An inner explode would make Spark filter on non-empty words first, tokenizing each text twice.
    positions = tokenized.selectExpr("*", "posexplode_outer(words) AS (place, word)")
    shingles = positions.selectExpr(
        "document", "place", "xxhash64(slice(words, place + 1, width)) AS shingle"
    )
    shingle_hits = aggregate(
        bloom_filtered_join(shingles, items.shingles, "shingle", items.n_words),
        ["document"],
        places="sort_array(collect_set(place))",
        sizes="array_distinct(flatten(collect_set(sizes)))",
    )
    candidates = shingle_hits.selectExpr(
        "document", "places", "explode(sizes) AS n_words"
    )
    candidates = derive(
        candidates, n_shingles=f"greatest(n_words - {items.shingle_words} + 1, 1)"
    )
    candidates = derive(
        candidates, needed=f"greatest(int(ceil({threshold}D * n_shingles - 1e-9)), 1)"
    )
    # For each shingle hit, find the windows where it is the first hit and enough others follow.
    starts_per_hit = let(
        "earliest",
        "greatest(get(places, i - 1) + 1, get(places, i + needed - 1) - n_shingles + 1, 0)",
        "IF(i + needed <= size(places) AND earliest <= place, sequence(earliest, place), array())",
    )
    start_expr = f"explode(flatten(transform(places, (place, i) -> {starts_per_hit})))"
    return candidates.selectExpr("document", "n_words", f"{start_expr} AS start")
