"""Linear-time byte-pair encoding (BPE) using dynamic programming over word prefixes.

Removing the last token of a valid encoding leaves the encoding of a shorter prefix. A token
sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that the two
tokens stay separate when encoded together. So exactly one of the tokens that end a prefix is
compatible with the last token of the preceding text. An automaton enumerates the candidates, the
compatible one is stored for each prefix, and the encoding is recovered by backtracking.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from tillhouse.llm.batches import BoundedCache, sizes_to_offsets

CACHE_ENTRIES = 1 << 19

# Words of up to this many symbols are encoded as a vectorised batch, one position at a time.
SHORT_WORD_THRESHOLD = 128


class PrefixEncoder:
    """BPE encoder for a symbol-to-id `alphabet` and (left, right, merged) ids in rank order."""

    def __init__(self, alphabet: Mapping[int, int], merges: Sequence[Sequence[int]]):
        self._rank_of_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origin = {token: (-1, token, token) for token in alphabet.values()}
        vocab = {token: (symbol,) for symbol, token in alphabet.items()}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip unreachable tokens, which an earlier merge always prevents from forming.
            if left in vocab and right in vocab and self._stay_apart(left, right, rank):
                self._origin[merged] = (rank, left, right)
                vocab[merged] = vocab[left] + vocab[right]
        self._ranks = len(merges)
        self._ids = max(vocab) + 1
        self._length = np.array(
            [len(vocab.get(token, ())) for token in range(self._ids)]
        )
        self._automaton = _SuffixAutomaton(vocab)

    def encode(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words of the given `sizes` into token ids and per-word token counts.

        The result is the same as applying the merges in rank order, leftmost first.
        """
        offsets = sizes_to_offsets(sizes)
        starts = offsets[:-1]
        ends = offsets[1:]
        is_short = sizes <= SHORT_WORD_THRESHOLD
        last_tokens = np.zeros(len(symbols), np.int64)
        self._fill_together(last_tokens, symbols, starts[is_short], sizes[is_short])
        for start, end in zip(starts[~is_short], ends[~is_short]):
            last_tokens[start:end] = self._last_tokens(symbols[start:end].tolist())

        is_token_end = np.zeros(len(symbols), bool)
        while (active := ends > starts).any():
            starts, ends = starts[active], ends[active]
            is_token_end[ends - 1] = True
            ends = ends - self._length[last_tokens[ends - 1]]
        return last_tokens[is_token_end], np.diff(
            sizes_to_offsets(is_token_end)[offsets]
        )

    def _last_tokens(self, word: list[int]) -> list[int]:
        """Return the last token in the encoding of each prefix of `word`."""
        automaton = self._automaton
        last_tokens = []
        state = 0
        for end, symbol in enumerate(word, 1):
            state = automaton.steps[state * automaton.symbols + symbol]
            token = automaton.longest.item(state)
            while (length := self._length.item(token)) < end:
                if self._fits[last_tokens[-length] * self._ids + token]:
                    break
                token = automaton.shorter.item(token)
            last_tokens.append(token)
        return last_tokens

    def _fill_together(
        self,
        last_tokens: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Run a vectorised `_last_tokens` over a batch of words, filling `last_tokens` in place."""
        automaton, states = self._automaton, np.zeros(len(sizes), np.int64)
        for end in range(1, sizes.max(initial=0) + 1):
            starts, states, sizes = (
                values[sizes >= end] for values in (starts, states, sizes)
            )
            indices = starts + end - 1
            states = _lookup_values(
                automaton.steps, states * automaton.symbols + symbols[indices]
            )
            last_tokens[indices] = automaton.longest[states]
            while len(indices := indices[self._length[last_tokens[indices]] < end]):
                tokens = last_tokens[indices]
                pairs = last_tokens[indices - self._length[tokens]] * self._ids + tokens
                indices = indices[_lookup_values(self._fits, pairs) == 0]
                last_tokens[indices] = automaton.shorter[last_tokens[indices]]

    @cached_property
    def _fits(self) -> Mapping[int, bool]:
        """Cache of whether two tokens are compatible, keyed by the pair packed into one integer."""
        return BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, self._ids), self._ranks),
            CACHE_ENTRIES,
        )

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked below `rank_limit` crosses the token boundary.

        Undoes the merges that built the two tokens, latest first. At each step, the two subtokens
        at the boundary must not have a merge that takes priority over the one just undone.
        """
        while self._rank_of_pair.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # At equal rank, the merge across the boundary applies first as it is further left.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class _SuffixAutomaton:
    """Aho-Corasick automaton whose state is the longest input suffix that is a token prefix.

    To list the tokens that match in a state, start at `longest` and follow the `shorter` links.
    """

    def __init__(self, vocab: Mapping[int, tuple[int, ...]]):
        token_ids = {seq: token for token, seq in vocab.items()}
        prefixes = sorted(
            {seq[:end] for seq in token_ids for end in range(len(seq) + 1)}, key=len
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self.symbols = max(map(max, token_ids)) + 1
        self.longest = np.zeros(len(prefixes), np.int64)
        self.shorter = np.zeros(max(vocab) + 1, np.int64)
        self._edges = {}
        self._fallback = [0] * len(prefixes)
        for state, prefix in enumerate(prefixes[1:], 1):
            parent = state_by_prefix[prefix[:-1]]
            symbol = prefix[-1]
            self._edges[parent * self.symbols + symbol] = state
            if parent:
                self._fallback[state] = self._step(
                    self._fallback[parent] * self.symbols + symbol
                )
            fallback_token = self.longest[self._fallback[state]]
            self.longest[state] = token_ids.get(prefix, fallback_token)
            if prefix in token_ids:
                self.shorter[token_ids[prefix]] = fallback_token

    @cached_property
    def steps(self) -> Mapping[int, int]:
        """Cache of state transitions, keyed by a state and a symbol packed into one integer."""
        return BoundedCache(self._step, CACHE_ENTRIES)

    def _step(self, edge_key: int) -> int:
        while edge_key not in self._edges:
            state, symbol = divmod(edge_key, self.symbols)
            edge_key = self._fallback[state] * self.symbols + symbol
        return self._edges[edge_key]


def _lookup_values(table: Mapping[int, int], keys: np.ndarray) -> np.ndarray:
    """Return the value in `table` for each key, looking up each distinct key only once."""
    codes, uniques = pd.factorize(keys)
    return np.fromiter(
        map(table.__getitem__, uniques.tolist()), np.int64, len(uniques)
    )[codes]
