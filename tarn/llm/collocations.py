"""Find collocations: phrases whose words co-occur far more often than expected by chance.

All counts come from the merged `stripes`. Stripe entries are the candidate phrases, stripe totals
give the subphrase counts, and each stripe's maximum entry determines whether a candidate is
subsumed by a longer phrase.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from tarn.llm.expressions import N_SALTS, with_group_totals
from tarn.llm.stripes import TOTAL_KEY, CountingConfig, count_stripes, explode_stripes
from tarn.operators.frames import aggregate, derive, rank_within

UNKNOWN_LANGUAGE = "und"
RANK_ORDER = "score DESC, n_phrase DESC, phrase"


def find_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumption_ratio: float = 1.0,
    config: CountingConfig = CountingConfig(),
) -> DataFrame:
    """Score each `phrase` of 2 to `max_words` words seen at least `min_count` times per `lang`.

    The full `text` is ASCII-lowercased, split into segments on `.,;:!?` and line breaks, and then
    into words on spaces and tabs. Phrases never cross segments, and overlapping occurrences all
    count. `n_phrase` is the phrase count and `n_total` is the word count of its language. Splitting
    a phrase after `cut` words gives subphrase counts `n_left` and `n_right`, and the exact `score`
    floor(1000 * n_phrase * n_total / (n_left * n_right)). The lowest-scoring split is reported,
    taking the first on ties. A phrase is dropped if it is contained in a longer one whose count is
    at least `min_count` and at least `subsumption_ratio` times the shorter phrase's count.

    Null text is treated as empty and a null language as "und". Duplicate rows are each counted.
    An empty input returns no rows. Ids and all other columns are ignored.
    """
    if min_count < 1 or max_words < 2 or subsumption_ratio <= 0:
        raise ValueError(
            "min_count and subsumed_at must be positive, and max_words at least 2"
        )
    texts_df = docs.selectExpr(f"coalesce(lang, '{UNKNOWN_LANGUAGE}') AS lang", "text")
    phrases_df = _with_subphrase_counts(
        count_stripes(texts_df, max_words, min_count, config)
    )
    p, q = Fraction(subsumption_ratio).limit_denominator(10_000).as_integer_ratio()
    retained_df = phrases_df.filter(
        f"n_longer IS NULL OR {q} * n_longer < {p} * n_phrase"
    )
    score = exact_score("n_phrase", "heads[0]", "heads[cut]", "tails[cut - 1]")
    min_score_split = f"""array_min(transform(sequence(1, size(tails)), cut -> struct(
        {score} AS score, cut AS cut, heads[cut] AS n_left, tails[cut - 1] AS n_right)))"""
    return derive(retained_df, weakest=min_score_split).selectExpr(
        "lang", "phrase", "n_phrase", "heads[0] AS n_total", "weakest.*"
    )


def top_collocations(collocations_df: DataFrame, top: int) -> DataFrame:
    """Return the `top` rows per language by score, count and phrase, with a 1-based `rank_no`.

    Rows are first ranked within salted buckets, so only each bucket's top rows go to a single task.
    """
    salted_df = derive(collocations_df, _part=f"pmod(hash(phrase), {N_SALTS})")
    candidates_df = rank_within(salted_df, ["lang", "_part"], RANK_ORDER, top)
    return rank_within(candidates_df.drop("_part"), ["lang"], RANK_ORDER, top)


def exact_score(n_phrase: str, n_total: str, n_left: str, n_right: str) -> str:
    """Return SQL for floor(1000 * observed / expected count) in 38-digit decimal arithmetic."""
    numerator = f"1000 * CAST({n_phrase} AS decimal(19, 0)) * {n_total}"
    return f"({numerator}) DIV (CAST({n_left} AS decimal(19, 0)) * {n_right})"


def _with_subphrase_counts(stripes_df: DataFrame) -> DataFrame:
    """Return multi-word phrases with the counts of their subphrases and most frequent extension.

    `heads[k]` is the count of the first k words and `tails[k]` of all but the first k + 1.
    `n_longer` is the highest count of a one-word extension, an upper bound for all longer phrases.
    The lookup is salted to handle skew: many phrases share a subphrase, and all phrases in a
    language share the empty prefix.
    """
    phrases_df = derive(
        explode_stripes(stripes_df.filter("prefix != ''")), words="split(phrase, ' ')"
    )
    prefixes = "transform(sequence(0, size(words)), k -> slice(words, 1, k))"
    suffixes = "transform(sequence(2, size(words)), k -> slice(words, k, size(words)))"
    subphrases_df = phrases_df.selectExpr(
        "*", f"posexplode({prefixes} || {suffixes}) AS (place, part)"
    ).selectExpr(
        "named_struct('lang', lang, 'words', array_join(part, ' ')) AS part",
        "phrase",
        "count AS n_phrase",
        "place - size(words) AS place",
        "IF(place = size(words) + 1, count, NULL) AS extension",
    )
    counts_df = stripes_df.selectExpr(
        "named_struct('lang', lang, 'words', prefix) AS part",
        f"followers['{TOTAL_KEY}'] AS total",
        f"array_max(map_values(map_filter(followers, (w, n) -> w != '{TOTAL_KEY}'))) AS extension",
    )
    enriched_df = with_group_totals(
        subphrases_df.unionByName(counts_df, allowMissingColumns=True),
        "part",
        salt_by="phrase",
        n_part="max(total)",
        n_longer="max(extension)",
    )
    sorted_counts_template = (
        "sort_array(collect_list(IF({}, struct(place, n_part), NULL))).n_part"
    )
    return aggregate(
        enriched_df.filter("phrase IS NOT NULL"),
        ["part.lang AS lang", "phrase", "n_phrase"],
        heads=sorted_counts_template.format("place < 0"),
        tails=sorted_counts_template.format("place > 0"),
        n_longer="max(IF(place = 0, n_longer, NULL))",
    )
