"""Streaming Viterbi segmentation with a SentencePiece vocabulary.

A unigram model selects the path of pieces with the highest total score. A BPE model's scores only define
merge priority, so summing them would produce id sequences that the model never saw. Its encoding is instead
the unique path on which each adjacent pair of pieces is the BPE encoding of their concatenation (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). The same search finds that path by disallowing all
other transitions.
"""

import functools
import math
from collections.abc import Iterable, Iterator

_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18

# Field indices of a node, the best path to one boundary. Nodes are plain lists because one is created per character.
_SCORE, _PIECE, _BACK, _END = range(4)
# Nodes from which a piece can still be completed, each paired with the prefix read since that node. Newest last.
SurvivorPaths = list[tuple[list, str]]


def _find_common_ancestor(nodes: list[list]) -> list:
    """Return the last node shared by the paths to all ``nodes``."""
    nodes_by_end = {node[_END]: node for node in nodes}
    while len(nodes_by_end) > 1:
        parent = nodes_by_end.pop(max(nodes_by_end))[_BACK]
        nodes_by_end[parent[_END]] = parent
    return nodes_by_end.popitem()[1]


def _backtrack(node: list, committed_offset: int) -> list[str]:
    """Return the pieces on the path from character position ``committed_offset`` to ``node``."""
    pieces = []
    while node[_END] > committed_offset:
        pieces.append(node[_PIECE])
        node = node[_BACK]
    return pieces[::-1]


def _initial_survivors() -> SurvivorPaths:
    return [([0.0, "", None, 0], "")]


class StreamingViterbi:
    """Segments normalized text into the pieces in ``scores`` and single unknown characters."""

    def __init__(self, scores: dict[str, float], by_merges: bool):
        self._scores = scores
        self._window = max(map(len, scores))
        self._beginnings = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._best_step = 0.0 if by_merges else max(scores.values())
        self._step_score = (
            functools.lru_cache(_PAIR_CACHE_SIZE)(self._merge_step)
            if by_merges
            else self._unigram_step
        )

    def _unigram_step(self, _: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, prev_piece: str, piece: str) -> float:
        symbols = list(prev_piece + piece)
        get_score = self._scores.get
        merge_scores = [
            get_score(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            merge_idx = merge_scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
            del merge_scores[merge_idx]
            for i in range(
                max(merge_idx - 1, 0), min(merge_idx + 1, len(merge_scores))
            ):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return (
            0.0
            if symbols == ([prev_piece, piece] if prev_piece else [piece])
            else -math.inf
        )

    def _advance(
        self, survivors: SurvivorPaths, character: str, end: int
    ) -> SurvivorPaths:
        """Advance the survivor paths by one character, breaking ties in favor of the longest final piece."""
        best_score, next_survivors = -math.inf, []
        for node, prefix in survivors:
            piece = prefix + character
            if node[_SCORE] + self._best_step > best_score and (
                piece in self._scores or not prefix
            ):
                score = node[_SCORE] + self._step_score(node[_PIECE], piece)
                if score > best_score:
                    best_score = score
                    best_node = [score, piece, node, end]
            if piece in self._beginnings:
                next_survivors.append((node, piece))
        next_survivors.append((best_node, ""))
        return next_survivors

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path while consuming ``characters``, which may be unbounded.

        Survivor paths end within a window the size of the longest piece. Once per window, their common
        prefix is committed and its backpointers are released.
        """
        return self._resume([_initial_survivors()], characters)

    def _resume(
        self, history: list[SurvivorPaths], characters: Iterable[str]
    ) -> Iterator[str]:
        """Resume from the last entry of ``history`` (survivors per position), extending it until the first commit."""
        survivors, committed_offset = history[-1], 0
        for end, character in enumerate(characters, len(history)):
            survivors = self._advance(survivors, character, end)
            if end < self._window:
                history.append(survivors)
            elif end % self._window == 0:
                ancestor = _find_common_ancestor([node for node, _ in survivors])
                yield from _backtrack(ancestor, committed_offset)
                committed_offset = ancestor[_END]
                if committed_offset >= len(history):
                    ancestor[_BACK] = None
        yield from _backtrack(survivors[-1][0], committed_offset)

    def segment_each(self, texts: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield each text with its pieces, in sorted order to reuse state for the prefix shared with the previous text."""
        history, prev_text = [_initial_survivors()], ""
        for text in sorted(texts):
            while not text.startswith(prev_text[: len(history) - 1]):
                history.pop()
            yield text, list(self._resume(history, text[len(history) - 1 :]))
            prev_text = text
