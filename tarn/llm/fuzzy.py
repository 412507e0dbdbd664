"""Find misspelled terms by intersecting Levenshtein automata with a trie of the terms."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarn.llm.arrays import objects, lengths_to_offsets, concat_ranges, run_starts

MAX_EDITS = 2
# A word's automaton uses one bit per prefix. Longer words need arbitrary-precision Python integers.
MAX_BIT_PARALLEL_LENGTH = 62
WORD_BATCH_SIZE = 512


class TermTrie:
    """A trie of terms for fuzzy matching, each with its own maximum edit distance.

    An edit is an insertion, deletion, substitution or adjacent transposition. The `stems` are
    indexed after the terms and match any word that has them as an exact prefix.

    A word's automaton has one bitmask per edit count e, where bit i is set if the letters read so
    far are within e edits of the word's first i letters. The automata for a batch of words traverse
    the trie together, breadth-first, and each prunes a branch once its masks are empty.
    """

    def __init__(self, allowed_edits: Mapping[str, int], stems: Sequence[str] = ()):
        entries = [*allowed_edits.items(), *((stem, 0) for stem in stems)]
        for term, edits in entries:
            if not (term and 0 <= edits <= MAX_EDITS):
                raise ValueError(f"cannot search for {term!r} with {edits} edits")
        prefixes = {
            term[:end] for term, _ in entries for end in range(len(term) + 1)
        } | {""}
        # Breadth-first order puts the root first and keeps each node's children contiguous.
        nodes = {
            prefix: idx for idx, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], int)
        self._n_children = np.bincount(parents, minlength=len(nodes))
        self._first_child = lengths_to_offsets(self._n_children)[:-1] + 1
        last_letters = [ord(prefix[-1]) if prefix else -1 for prefix in nodes]
        self._alphabet, self._letter = np.unique(last_letters, return_inverse=True)
        self._term, self._stem = np.full((2, len(nodes)), -1)
        self._allowed = np.array(list(allowed_edits.values()), int)
        self._most_allowed = np.zeros(len(nodes), int)
        # Bit n is set if a word of length n could match a term in the node's subtree. The highest
        # bit also covers all longer words.
        self._lengths = np.zeros(len(nodes), np.int64)
        for term_idx, (term, edits) in enumerate(entries):
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            is_stem = term_idx >= len(allowed_edits)
            (self._stem if is_stem else self._term)[path[-1]] = term_idx
            self._most_allowed[path] = np.maximum(self._most_allowed[path], edits)
            upper_bound = MAX_BIT_PARALLEL_LENGTH if is_stem else len(term) + edits
            min_len, max_len = np.clip(
                [len(term) - edits, upper_bound], 0, MAX_BIT_PARALLEL_LENGTH
            )
            self._lengths[path] |= (2 << int(max_len)) - (1 << int(min_len))

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (lowest on ties, -1 if none) and edit distance."""
        encoded = words.dictionary_encode()
        words = encoded.dictionary
        codes = encoded.indices.to_numpy()
        terms = np.full(len(words), -1)
        edits = np.zeros(len(words), int)
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(
            self._lengths[0] >> np.minimum(lengths, MAX_BIT_PARALLEL_LENGTH) & 1
        )
        candidates = candidates[
            np.argsort(lengths[candidates] > MAX_BIT_PARALLEL_LENGTH, kind="stable")
        ]
        for start in range(0, len(candidates), WORD_BATCH_SIZE):
            batch = candidates[start : start + WORD_BATCH_SIZE]
            word, term, distance = self._walk(words.take(batch))
            order = np.lexsort((term, distance, word))
            best = order[run_starts(word[order])]
            terms[batch[word[best]]], edits[batch[word[best]]] = (
                term[best],
                distance[best],
            )
        return terms[codes], edits[codes]

    def _walk(self, words: pa.Array) -> list[np.ndarray]:
        """Return word indices, term indices and distances for pairs within the term's edit limit."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        letter_masks = self._letter_places(words, lengths)
        capped_lengths = np.minimum(lengths, MAX_BIT_PARALLEL_LENGTH)
        word = np.arange(len(words))
        node = np.zeros(len(words), int)
        masks = np.tile((2 << np.arange(MAX_EDITS + 1)[:, None]) - 1, len(words))
        # Bit i of `swaps` marks a pending transposition: the word's i-th letter was just read, one
        # position early.
        masks, swaps, results = (
            masks.astype(letter_masks.dtype),
            np.zeros_like(masks[1:], letter_masks.dtype),
            [],
        )
        while len(word):
            parent, node, matches = self._moves(
                letter_masks, capped_lengths[word], word, node, masks
            )
            prev_masks = masks.take(parent, axis=1)
            masks = (prev_masks << 1) & matches
            masks[1:] |= swaps.take(parent, axis=1) & matches << 1
            for edits in range(1, MAX_EDITS + 1):
                masks[edits] |= (
                    prev_masks[edits - 1]
                    | (prev_masks[edits - 1] | masks[edits - 1]) << 1
                )
            active = np.flatnonzero(
                masks[self._most_allowed[node], np.arange(len(node))]
            )
            word = word[parent[active]]
            node = node[active]
            masks = masks.take(active, axis=1)
            swaps = prev_masks[:-1].take(active, axis=1) << 2 & matches[active]
            terminals = np.flatnonzero(self._term[node] >= 0)
            term = self._term[node[terminals]]
            distance = (
                (~masks[:, terminals] >> lengths[word[terminals]] & 1)
                .sum(axis=0)
                .astype(int)
            )
            is_match = distance <= self._allowed[term]
            results.append(
                (word[terminals][is_match], term[is_match], distance[is_match])
            )
            terminals = np.flatnonzero((self._stem[node] >= 0) & (masks[0] != 0))
            results.append(
                (word[terminals], self._stem[node[terminals]], np.zeros_like(terminals))
            )
        return [np.concatenate(column) for column in zip(*results)]

    def _moves(
        self,
        letter_masks: np.ndarray,
        length: np.ndarray,
        word: np.ndarray,
        node: np.ndarray,
        masks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the automaton index, child node and letter mask for each viable transition.

        The child must lead to a term compatible with the word's `length`. An automaton with no
        edits left can only follow a letter that comes next in its word.
        """
        max_edits = self._most_allowed[node]
        indices = np.arange(len(node))
        has_edits_left = (max_edits > 0) & (masks[max_edits - 1, indices] != 0)
        fan_out = self._n_children[node]
        parent = np.repeat(indices, fan_out)
        child = concat_ranges(self._first_child[node], fan_out)
        length_compatible = np.flatnonzero(self._lengths[child] >> length[parent] & 1)
        parent = parent[length_compatible]
        child = child[length_compatible]
        matches = letter_masks.take(
            (word * letter_masks.shape[1])[parent] + self._letter[child]
        )
        is_next_letter = (masks[max_edits, indices] << 1)[parent] & matches != 0
        viable = np.flatnonzero(has_edits_left[parent] | is_next_letter)
        return parent[viable], child[viable], matches[viable]

    def _letter_places(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per word and trie letter, with bit i set if it is the word's i-th letter."""
        letters = np.frombuffer("".join(objects(words)).encode("utf-32-le"), "<i4")
        column = np.searchsorted(self._alphabet[:-1], letters)
        in_alphabet = self._alphabet[column] == letters
        word = np.repeat(np.arange(len(words)), lengths)
        dtype = np.int64 if lengths.max() <= MAX_BIT_PARALLEL_LENGTH else object
        bits = 1 << concat_ranges(np.ones_like(lengths), lengths).astype(dtype)
        letter_masks = np.zeros((len(words), len(self._alphabet)), dtype)
        np.add.at(
            letter_masks.reshape(-1),
            (word * len(self._alphabet) + column)[in_alphabet],
            bits[in_alphabet],
        )
        return letter_masks
