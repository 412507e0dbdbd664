"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each word within a small edit distance of a term adds that term's weight to the text's features.
Context scales the weight: down inside quotation marks or after reporting words such as "called",
and up near "you". Training on labelled documents adds terms and word stems to the lexicon,
identifies fuzzy matches that are false positives, and fits a logistic regression on the features.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.functions.numbers import literal
from tarn.llm.arrays import Words, objects, lengths_to_offsets
from tarn.llm.examples import sample_labelled_documents
from tarn.llm.fuzzy import TermTrie
from tarn.llm.tasks import add_columns, map_batches, cache_per_worker
from tarn.operators.frames import aggregate, derive, latest_per_key
from tarn.session import checkpoint, checkpoint_with_counts

# Common English insults that seed the lexicon.
INSULTS = tuple(
    """asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron pathetic scum
    scumbag stupid worthless""".split()
)
# Harmless English words within the allowed edit distance of those insults.
NEAR_MISSES = frozenset(
    """aesthetic apathetic batch birch botch butch closer ditch empathetic hitch idiom itch laser
    loner looser lose loses lover lower maroon mormon pitch poser scam scrum slum sum swum witch
    wordless""".split()
)
# Words that signal reported speech, and words that address the reader.
REPORTED_SPEECH_WORDS = (
    "called calling calls insult quote quoted said says slur term word wrote".split()
)
SECOND_PERSON_PRONOUNS = "you you're your yours yourself yourselves".split()

OPENING_QUOTE_PATTERN = r"""^[(\[]*["'‘“„«]"""
CLOSING_QUOTE_PATTERN = r"""["'’”“»][.,;:!?)\]]*$"""
# Punctuation that joins two words. An exclamation mark inside a word may stand for a letter.
JOINED_WORDS_PATTERN = r"([,;:/?.—-])(\pL)|(!)(\p{Lu}\p{Ll})"
STRIP_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~‘’“”„«»…—¡¿"

# Window size in words and weight multiplier for each type of context.
QUOTE_REACH, QUOTED = 12, 0.1
REPORT_REACH, REPORTED = 4, 0.4
ADDRESS_REACH, ADDRESSED = 4, 3.0

EDIT_DECAY = 0.8
# Allowed stem lengths, and the minimum number of distinct abusive words that must share a stem.
STEM_LETTERS, MIN_FAMILY = range(3, 11), 4
# Smoothing added to every word count, so a single match does not inflate a short text's density.
PADDING_WORDS = 20

# Logistic regression prior: the intercept, then one coefficient per column of `Lexicon.evidence`.
PRIOR_COEFFICIENTS = (-3.0, 3.0, 1.5, 0.2)


@dataclass(frozen=True)
class Lexicon:
    """Seed `terms` of weight 1, weighted `learned` terms, and an allowlist of `harmless` words.

    `families` maps stems to weights, for words with too many inflections to observe every form.
    """

    terms: tuple[str, ...] = INSULTS
    learned: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = NEAR_MISSES
    families: Mapping[str, float] = field(default_factory=dict)

    @cached_property
    def _weights(self) -> dict[str, float]:
        seeds = dict.fromkeys(self.terms, 1.0)
        return seeds | {
            term: w for term, w in self.learned.items() if term not in seeds
        }

    @cached_property
    def trie(self) -> TermTrie:
        """Fuzzy-match trie. Terms of 4+ letters allow one edit, and seed terms of 8+ allow two."""

        def get_max_edits(term: str) -> int:
            return (len(term) >= 4) + (len(term) >= 8 and term in self.terms)

        return TermTrie(
            {term: get_max_edits(term) for term in self._weights}, list(self.families)
        )

    def is_inexact(self, term_idx: np.ndarray, edits: np.ndarray) -> np.ndarray:
        """Return a mask of the `trie` matches that are fuzzy or stem matches."""
        return (edits > 0) | (term_idx >= len(self._weights))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return three log1p-transformed features per text.

        These are the total weight of confident matches, and the weights of confident and uncertain
        matches per 100 words. Fuzzy matches of learned terms are uncertain because they are often
        unrelated words.
        """
        words, normalized = _split(texts)
        term_idx, edits = self.trie.nearest(normalized)
        term_idx[
            self.is_inexact(term_idx, edits) & _is_in(normalized, self.harmless)
        ] = -1
        term_weights = np.array([*self._weights.values(), *self.families.values(), 0])
        word_weights = term_weights[term_idx] * EDIT_DECAY**edits
        is_uncertain = (edits > 0) & (term_idx >= len(set(self.terms)))

        hits = np.flatnonzero((term_idx >= 0)[words.codes])
        hit_weights = word_weights[words.codes[hits]] * _context_factors(
            words, normalized, hits
        )
        sums = np.zeros((len(texts), 2))
        np.add.at(
            sums,
            (words.text_of[hits], is_uncertain[words.codes[hits]].astype(int)),
            hit_weights,
        )
        densities = 100 * sums / (words.counts[:, None] + PADDING_WORDS)
        return np.log1p(np.column_stack([sums[:, 0], densities]))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over lexicon features. The defaults work without training."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _predict_probability(
            self.lexicon.evidence(texts), np.array(self.coefficients)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    lexicon: Lexicon = Lexicon(),
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Extend `lexicon` and fit a model to column `label` (0 or 1) of `labels`, joined on `doc_id`.

    Training uses the full text of at most `max_examples` rows from `sample_labelled_documents`, and
    learns every predictive word in them. If either class has no examples, the model is untrained.
    """
    sample = sample_labelled_documents(docs, labels, label, max_examples)
    sample = sample.selectExpr("text", "label > 0 AS toxic", "xxhash64(text) AS key")
    sample, n_toxic, n_clean = checkpoint_with_counts(sample, "toxic", "NOT toxic")
    if not (n_toxic and n_clean):
        return ToxicityModel(lexicon)
    counts = checkpoint(_count_documents_per_word(sample))
    toxic_rate = n_toxic / (n_toxic + n_clean)
    lexicon = replace(
        lexicon,
        learned={**lexicon.learned, **_select_toxic_terms(counts, toxic_rate)},
        families={
            **lexicon.families,
            **_select_toxic_terms(_count_documents_per_stem(counts), toxic_rate),
        },
    )
    harmless = _find_harmless_near_misses(counts, lexicon)
    lexicon = replace(lexicon, harmless=lexicon.harmless | harmless)

    def extract_features(texts: pa.Array) -> dict:
        return {"evidence": lexicon.evidence(texts).tolist()}

    features = add_columns(sample, "text", extract_features, "evidence array<double>")
    rows = features.drop("text").toArrow().sort_by("key")
    coefficients = _fit_logistic_regression(
        np.stack(objects(rows["evidence"])), objects(rows["toxic"])
    )
    return ToxicityModel(lexicon, tuple(coefficients.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that the whole `text` is toxic, and `predicted`.

    `predicted` is 1 for scores of at least 0.5. A null or empty text has no matches and gets the
    model's base rate. Rows are scored independently without a shuffle. Duplicate rows and other
    columns are preserved, and empty input produces empty output.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    scored = add_columns(
        docs,
        "text",
        lambda texts: {"score": get_model().probabilities(texts)},
        "score double",
    )
    return derive(scored, predicted="int(score >= 0.5)")


def _split(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Return the raw words, and the distinct words lowercased and trimmed of punctuation."""
    words = Words.split(
        pc.replace_substring_regex(texts, JOINED_WORDS_PATTERN, r"\1\3 \2\4")
    )
    return words, pc.utf8_lower(pc.utf8_trim(words.distinct, STRIP_CHARS))


def _is_in(words: pa.Array, vocabulary) -> np.ndarray:
    return objects(pc.is_in(words, pa.array(list(vocabulary), pa.string())))


def _context_factors(
    words: Words, normalized: pa.Array, hits: np.ndarray
) -> np.ndarray:
    """Return the context weight multiplier for each word position in `hits`."""
    offsets = lengths_to_offsets(words.counts)
    start = offsets[words.text_of[hits]]
    end = offsets[words.text_of[hits] + 1]

    def distance_to(mask: np.ndarray, steps: range) -> np.ndarray:
        """Return the distance to the first `mask` match along `steps` in the same text, or inf."""
        distances = np.full(len(hits), np.inf)
        for step in reversed(steps):
            positions = hits + step
            is_match = mask[words.codes.take(positions, mode="clip")]
            distances[is_match & (start <= positions) & (positions < end)] = abs(step)
        return distances

    opens_quote = objects(
        pc.match_substring_regex(words.distinct, OPENING_QUOTE_PATTERN)
    )
    closes_quote = objects(
        pc.match_substring_regex(words.distinct, CLOSING_QUOTE_PATTERN)
    )
    opening_dist = distance_to(opens_quote, range(0, -QUOTE_REACH - 1, -1))
    is_open = opening_dist < distance_to(closes_quote, range(-1, -QUOTE_REACH - 1, -1))
    is_quoted = is_open & np.isfinite(
        opening_dist + distance_to(closes_quote, range(QUOTE_REACH + 1))
    )
    reporting_dist = distance_to(
        _is_in(normalized, REPORTED_SPEECH_WORDS), range(-REPORT_REACH, 0)
    )
    pronoun_dist = distance_to(
        _is_in(normalized, SECOND_PERSON_PRONOUNS),
        range(-ADDRESS_REACH, ADDRESS_REACH + 1),
    )
    contexts = [is_quoted, np.isfinite(reporting_dist), np.isfinite(pronoun_dist)]
    return np.select(contexts, [QUOTED, REPORTED, ADDRESSED], 1.0)


def _count_documents_per_word(sample: DataFrame) -> DataFrame:
    """Count `toxic` and `clean` documents per word, with an XOR `signature` of the toxic ones."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words, normalized = _split(batch["text"])
        terms = normalized.dictionary_encode()
        codes = terms.indices.to_numpy().astype(np.int64)[words.codes]
        term_idx, text_idx = np.divmod(
            np.unique(codes * len(batch) + words.text_of), len(batch)
        )
        is_toxic = objects(batch["toxic"])[text_idx]
        n_terms = len(terms.dictionary)
        signature = np.zeros(n_terms, np.int64)
        np.bitwise_xor.at(
            signature, term_idx[is_toxic], batch["key"].to_numpy()[text_idx[is_toxic]]
        )
        return {
            "term": terms.dictionary,
            "toxic": np.bincount(term_idx[is_toxic], minlength=n_terms),
            "clean": np.bincount(term_idx[~is_toxic], minlength=n_terms),
            "signature": signature,
        }

    batch_counts = map_batches(
        sample, count_batch, "term string, toxic bigint, clean bigint, signature bigint"
    )
    batch_counts = batch_counts.filter("term != ''")
    return aggregate(
        batch_counts,
        ["term"],
        toxic="sum(toxic)",
        clean="sum(clean)",
        signature="bit_xor(signature)",
    )


def _count_documents_per_stem(counts: DataFrame) -> DataFrame:
    """Aggregate word counts by stem, keeping the longest of the stems with the same toxic words.

    Each stem's largest toxic count is excluded, so that a single insult does not flag every word
    with the same prefix.
    """
    lengths = f"filter({literal(STEM_LETTERS)}, n -> n <= length(term))"
    prefixes = derive(counts, term=f"explode(transform({lengths}, n -> left(term, n)))")
    stem_counts = aggregate(
        prefixes,
        ["term"],
        n_abusive="count_if(toxic > clean)",
        toxic="sum(toxic) - max(toxic)",
        clean="sum(clean)",
        signature="bit_xor(signature)",
    ).filter(f"n_abusive >= {MIN_FAMILY}")
    return latest_per_key(
        stem_counts, ["signature", "n_abusive"], ["length(term)", "term"]
    )


def _select_toxic_terms(counts: DataFrame, toxic_rate: float) -> dict[str, float]:
    """Return weights for terms that occur mostly in toxic examples and pass a significance test."""
    log_likelihood_ratio = " + ".join(
        f"IF({column} > 0, {column} * ln({column} / ((toxic + clean) * {rate}D)), 0)"
        for column, rate in (("toxic", toxic_rate), ("clean", 1 - toxic_rate))
    )
    # In a large vocabulary some words, mostly rare ones, pass by chance, so discount two examples.
    scored = derive(
        counts,
        surprise=log_likelihood_ratio,
        weight="greatest(toxic - 2, 0) / (toxic + clean)",
    )
    significant = scored.filter(
        f"toxic / (toxic + clean) > {(1 + toxic_rate) / 2}D AND surprise > 6"
    )
    # Many words sharing exactly the same examples indicate near-duplicate texts, not toxicity.
    significant = derive(
        significant, alike="count(*) OVER (PARTITION BY signature)"
    ).filter("alike <= 2")
    rows = sorted(significant.selectExpr("-surprise", "term", "weight").collect())
    return {term: weight for _, term, weight in rows}


def _find_harmless_near_misses(counts: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Return the words that match a term inexactly but occur mostly in clean examples."""

    def flag_inexact_matches(words: pa.Array) -> dict:
        return {"is_near": lexicon.is_inexact(*lexicon.trie.nearest(words))}

    clean_words = counts.filter("clean > greatest(toxic, 1)")
    clean_words = add_columns(
        clean_words, "term", flag_inexact_matches, "is_near boolean"
    )
    return frozenset(
        row.term for row in clean_words.filter("is_near").select("term").collect()
    )


def _predict_probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -coefficients[0] - features @ coefficients[1:]))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards the prior for small or separable samples.

    Each step uses an upper bound on the Hessian of the loss, so it cannot overshoot.
    """
    prior = coefficients = np.array(PRIOR_COEFFICIENTS)
    design = np.column_stack([np.ones(len(features)), features])
    inv_hessian = np.linalg.inv(design.T @ design / 4 + l2_penalty * np.eye(len(prior)))
    for _ in range(1000):
        errors = _predict_probability(features, coefficients) - labels
        coefficients = coefficients - inv_hessian @ (
            errors @ design + l2_penalty * (coefficients - prior)
        )
    return coefficients
