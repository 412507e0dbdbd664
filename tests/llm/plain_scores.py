"""Pure-Python reference scorers for the classifiers, using only the fitted parameters."""

import math
import string
from functools import cache, reduce
from itertools import pairwise

import regex
import xxhash

REPORTING_WORDS = (
    "called calling calls insult quote quoted said says slur term word wrote".split()
)
SECOND_PERSON_WORDS = "you you're your yours yourself yourselves".split()


def tokenize(text):
    return [word.decode() for word in (text or "").encode().split()]


def mixed(left, right):
    def multiplicative_hash(value):
        return value * 0x9E3779B97F4A7C15 % 2**64

    value = multiplicative_hash(left)
    value = (multiplicative_hash(value ^ value >> 32) + right) % 2**64
    return multiplicative_hash(value ^ value >> 29)


def reference_quality_score(model, text):
    raw_tokens = tokenize(text)
    words = [
        string.whitespace if a == b else b
        for a, b in zip([None, *raw_tokens], raw_tokens)
    ]
    hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    hashes += [mixed(a, b) for a, b in pairwise(hashes)]
    for word in words:
        codepoints = [ord(char) for char in f"<{word}>"]
        for n in (3, 4):
            hashes += [
                reduce(mixed, codepoints[i : i + n])
                for i in range(len(codepoints) - n + 1)
            ]
    buckets = [0, *(value % (len(model.embeddings) - 1) + 1 for value in hashes)]
    bad_logit, good_logit = (
        model.embeddings[buckets].astype(float).mean(axis=0) @ model.output + model.bias
    )
    return 1 / (1 + math.exp(bad_logit - good_logit))


@cache
def edit_distance(a, b):
    """Return the edit distance: insertions, deletions, substitutions and adjacent transpositions."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a):
        row = [i + 1]
        for j, y in enumerate(b):
            row.append(min(rows[i][j] + (x != y), rows[i][j + 1] + 1, row[j] + 1))
            if i and j and (x, a[i - 1]) == (b[j - 1], y):
                row[-1] = min(row[-1], rows[i - 1][j - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


def compute_context_factor(raw_tokens, words, position):
    def has_closing_quote(i):
        return regex.search(r"""["'’”“»][.,;:!?)\]]*\Z""", raw_tokens[i])

    lookback = range(position, max(position - 13, -1), -1)
    quote_start = next(
        (i for i in lookback if regex.match(r"""[(\[]*["'‘“„«]""", raw_tokens[i])), None
    )
    if quote_start is not None and not any(
        map(has_closing_quote, range(quote_start, position))
    ):
        if any(map(has_closing_quote, range(position, min(position + 13, len(words))))):
            return 0.1
    if set(REPORTING_WORDS) & set(words[max(position - 4, 0) : position]):
        return 0.4
    return (
        3
        if set(SECOND_PERSON_WORDS) & set(words[max(position - 4, 0) : position + 5])
        else 1
    )


def reference_toxicity_score(model, text):
    seed_terms = model.lexicon.terms
    learned_weights = model.lexicon.learned
    terms = [*seed_terms, *(term for term in learned_weights if term not in seed_terms)]
    raw_tokens = tokenize(
        regex.sub(r"[,;:/?.—-](?=\pL)|!(?=\p{Lu}\p{Ll})", r"\g<0> ", text or "")
    )
    words = [
        word.strip(string.punctuation + "‘’“”„«»…—¡¿").lower() for word in raw_tokens
    ]
    confident_weight = uncertain_weight = 0
    for position, word in enumerate(words):
        candidates = [
            (edit_distance(word, term), term_index, term)
            for term_index, term in enumerate(terms)
            for max_edits in [
                (len(term) >= 4) + (len(term) >= 8 and term in seed_terms)
            ]
            if abs(len(word) - len(term)) <= max_edits
            and edit_distance(word, term) <= max_edits
        ]
        edits, _, term = min(candidates, default=(0, 0, None))
        stem_weights = [
            w for stem, w in model.lexicon.families.items() if word.startswith(stem)
        ]
        if word != term and word in model.lexicon.harmless:
            continue
        if word != term and stem_weights:
            confident_weight += stem_weights[0] * compute_context_factor(
                raw_tokens, words, position
            )
        elif term:
            weight = 0.8**edits * compute_context_factor(raw_tokens, words, position)
            if term in seed_terms:
                confident_weight += weight
            elif edits:
                uncertain_weight += weight * learned_weights[term]
            else:
                confident_weight += weight * learned_weights[term]
    features = [
        confident_weight,
        100 * confident_weight / (len(words) + 20),
        100 * uncertain_weight / (len(words) + 20),
    ]
    intercept, *slopes = model.coefficients
    return 1 / (
        1
        + math.exp(
            -intercept - sum(s * math.log1p(x) for s, x in zip(slopes, features))
        )
    )
