"""Batch byte-pair encoding of words using a depth-first trie traversal.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text alone yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). A prefix's encoding is therefore determined by its last token: the only token that ends there
and is compatible with the last token of the preceding text. The traversal computes this state once per prefix,
regardless of how many words share it.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterable

from tokenizers.pre_tokenizers import ByteLevel

# Code point offset that moves a word's last symbol out of the byte-level alphabet if there is an end-of-word suffix.
_WORD_END_SHIFT = 0x200
# Key under which a terminal trie node stores its word.
_WORD = ""
_BASE = -1
_PAIR_CACHE_SIZE = 2**17


class TrieEncoder:
    """Encodes words in the byte-level alphabet using the `model` section of a tokenizer file."""

    def __init__(self, model: dict) -> None:
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(
                f"Only BPE models without {', '.join(unsupported_options)} are supported"
            )
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._end_shift = _WORD_END_SHIFT if suffix else 0
        self._ranks: dict[tuple[int, int], int] = {}
        token_texts = {}
        for symbol in ByteLevel.alphabet():
            if symbol not in vocabulary or symbol + suffix not in vocabulary:
                raise ValueError("The vocabulary lacks a token for some byte")
            token_texts |= {
                vocabulary[symbol]: symbol,
                vocabulary[symbol + suffix]: self._symbols(symbol),
            }
        # Map each token to the merge that produces it: (rank, left token, right token).
        self._origins = {token: (_BASE, token, token) for token in token_texts}
        for rank, merge in enumerate(model["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            if (
                token in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError("Each merge must make a new token out of earlier ones")
            # Skip unreachable tokens, which are always preempted by earlier merges.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, until=rank)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
            self._ranks[left, right] = rank
            self._origins[token] = (rank, left, right)
        self._tokens = {text: token for token, text in token_texts.items()}
        self._lengths = {token: len(text) for token, text in token_texts.items()}
        self._may_follow = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each distinct word. Words must be non-empty."""
        root: dict = {}
        for word in words:
            _insert(root, self._symbols(word))[_WORD] = word
        lookup_token = self._tokens.get
        is_compatible = self._may_follow
        ids_by_word = {}
        # The last token of each prefix on the path to the current node, indexed by prefix length.
        last_tokens = [_BASE]
        stack = [("", 0, root)]
        while stack:
            prefix, parent_length, node = stack.pop()
            del last_tokens[parent_length + 1 :]
            for end in range(parent_length + 1, len(prefix) + 1):
                for start in range(end - 1, -1, -1):
                    token = lookup_token(prefix[start:end])
                    if token is not None and (
                        not start or is_compatible(last_tokens[start], token)
                    ):
                        last_tokens.append(token)
                        break
            if word := node.pop(_WORD, None):
                ids_by_word[word] = self._trace_back(last_tokens)
            stack += [
                (prefix + label, len(prefix), child) for label, child in node.values()
            ]
        return ids_by_word

    def _symbols(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._end_shift)

    def _trace_back(self, last_tokens: list[int]) -> list[int]:
        ids, length = [], len(last_tokens) - 1
        while length:
            ids.append(last_tokens[length])
            length -= self._lengths[ids[-1]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked before `until` crosses the boundary while the two tokens are built.

        Undoes their merges in reverse order to visit every pair that was adjacent at the boundary.
        If the same merge applies at two positions, the leftmost takes precedence.
        """
        left_rank_limit = right_rank_limit = until
        while True:
            rank = self._ranks.get((left, right))
            if rank is not None and rank < left_rank_limit and rank <= right_rank_limit:
                return False
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, left_rank_limit = left_end, left_rank
            elif right_rank != _BASE:
                right, right_rank_limit = right_start, right_rank
            else:
                return True


def _insert(node: dict, symbols: str) -> dict:
    """Insert `symbols` and return its trie node. A node maps each edge's first symbol to its label and child.

    Non-branching paths are compressed into one edge (a radix trie), so even a very long word uses no more
    memory than its text.
    """
    while symbols:
        label, child = node.get(symbols[0]) or (symbols, {})
        if not symbols.startswith(label):
            common_length = len(os.path.commonprefix([label, symbols]))
            label, child = label[:common_length], {
                label[common_length]: (label[common_length:], child)
            }
        node[symbols[0]] = (label, child)
        node, symbols = child, symbols[len(label) :]
    return node
