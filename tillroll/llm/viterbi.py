"""Split a stream of characters into vocabulary pieces with a streaming Viterbi search.

Each character boundary stores a backpointer to the start of the last piece on its best path. A
later piece can only start within the maximum piece length of the current position, so only those
boundaries have survivor paths. When all survivor paths converge on one boundary, the pieces before
it are final, and are emitted and evicted once the window is full. The result is identical to
decoding the whole text at once.

For a unigram model, the best path maximises the sum of scores. BPE scores are merge ranks, which
cannot be meaningfully summed. The BPE path is the unique one where every adjacent pair of pieces
re-encodes to the same pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

# (piece ending at a boundary, path score). The piece's length serves as the backpointer.
Step = tuple[str, float]

# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class StreamingViterbi:
    """Base class for streaming Viterbi decoders. Subclasses implement ``best_step``."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self._longest = max(map(len, scores), default=1)
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        # Map each piece prefix to its suffixes that are candidate pieces, longest first.
        self._endings = {
            prefix: [
                *(prefix[i:] for i in range(len(prefix) - 1) if prefix[i:] in scores),
                prefix[-1],
            ]
            for prefix in prefixes
        }

    def best_step(self, window: Sequence[Step], candidates: Sequence[str]) -> Step:
        """Select the best piece ending one character after the last boundary in ``window``."""
        raise NotImplementedError

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally as the input is consumed.

        An out-of-vocabulary character is emitted as its own piece.
        """
        suffixes = self._endings
        best_step = self.best_step
        max_piece_length = self._longest
        window: list[Step] = [("", 0.0)]
        prefix = ""
        for character in characters:
            prefix += character
            while prefix and prefix not in suffixes:
                prefix = prefix[1:]
            window.append(
                best_step(window, suffixes[prefix] if prefix else [character])
            )
            if len(window) > max_piece_length + 1:
                convergence_point = _find_convergence_point(window, len(prefix) + 1)
                yield from _backtrack(window, convergence_point)
                del window[:convergence_point]
        yield from _backtrack(window, len(window) - 1)


def _find_convergence_point(window: Sequence[Step], num_survivors: int) -> int:
    """Return the latest boundary shared by the paths to the last ``num_survivors`` boundaries."""
    heads = set(range(max(len(window) - num_survivors, 0), len(window)))
    while len(heads) > 1:
        heads.remove(latest := max(heads))
        heads.add(latest - len(window[latest][0]))
    return heads.pop()


def _backtrack(window: Sequence[Step], boundary: int) -> Iterable[str]:
    pieces = []
    while boundary:
        pieces.append(piece := window[boundary][0])
        boundary -= len(piece)
    return reversed(pieces)


class UnigramViterbi(StreamingViterbi):
    """Decoder for unigram models, scored by log probability. Ties go to the longer piece."""

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def best_step(self, window: Sequence[Step], candidates: Sequence[str]) -> Step:
        """Select the candidate with the highest path score."""
        path_scores = [
            window[-len(piece)][1] + self.scores.get(piece, self._unknown)
            for piece in candidates
        ]
        return max(zip(candidates, path_scores), key=lambda step: step[1])


class BpeViterbi(StreamingViterbi):
    """Decoder for BPE models, which merge the highest-scoring pair first (leftmost on ties)."""

    def __init__(self, scores: Mapping[str, float], remembered_pairs: int = 500_000):
        super().__init__(scores)
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._remembered_pairs = remembered_pairs

    def best_step(self, window: Sequence[Step], candidates: Sequence[str]) -> Step:
        """Select the only candidate that is compatible with its preceding piece."""
        for piece in candidates:
            pair = window[-len(piece)][0], piece
            is_compatible = len(piece) == 1 or self._verdicts.get(pair)
            if is_compatible is None:
                if len(self._verdicts) >= self._remembered_pairs:
                    self._verdicts.clear()
                is_compatible = self._verdicts[pair] = self._stay_apart(*pair)
            if is_compatible:
                break
        return piece, 0.0

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step on ``piece``."""
        if piece not in self._histories:
            symbols, history = list(piece), []
            while True:
                merge_scores = [
                    self.scores.get(a + b, -math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(merge_scores, default=-math.inf)
                history.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                i = merge_scores.index(best_score)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[piece] = history
        return self._histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE produces both pieces without merging across their boundary."""
        right_history = self._history(right)
        if right_history[-1][0] != right or not left:
            return right_history[-1][0] == right
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            cross_score = self.scores.get(tail + head, -math.inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
