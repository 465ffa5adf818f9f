"""A character-level bidirectional LSTM with CRF transitions, in numpy.

It tags every character as part of an e-mail address, an IP address, a card number, a phone number or of none. Characters
enter by class (``char_classes``); both directions run side by side in stacked arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

TAGS = ("none", "email", "ip", "card", "phone")
WINDOW = 64
HIDDEN = 16

_SIGNS = "@.-+()_%/:\"=, "
_CLASS = np.zeros(129, np.int64)  # 0: other signs and control characters
_CLASS[48:58] = 1
_CLASS[97:123] = 2
_CLASS[65:91] = 3
_CLASS[128] = 4  # beyond ASCII
_CLASS[[ord(c) for c in _SIGNS]] = 5 + np.arange(len(_SIGNS))
N_CLASSES = 5 + len(_SIGNS)


def char_classes(points: np.ndarray) -> np.ndarray:
    """Classes of Unicode code points."""
    return _CLASS[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Weights of the network; ``fit`` trains them and ``decode`` tags windows."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        k = len(TAGS)
        gates = rng.normal(0, 0.3, (2, N_CLASSES, 4 * HIDDEN))
        gates[:, :, HIDDEN:2 * HIDDEN] += 1  # keep memory at first
        self.weights = [gates, rng.normal(0, 0.25, (2, HIDDEN, 4 * HIDDEN)), rng.normal(0, 0.2, (2 * HIDDEN, k)),
                        np.zeros(k), np.zeros((k, k))]

    def _run(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores ``(window, position, tag)`` and the states of every step."""
        into, around, out, bias, _ = self.weights
        both = np.stack([windows, windows[:, ::-1]])
        n, length = windows.shape
        hidden, cell = np.zeros((2, n, HIDDEN)), np.zeros((2, n, HIDDEN))
        steps, states = [], np.empty((2, n, length, HIDDEN))
        for t in range(length):
            z = np.stack([into[0, both[0, :, t]], into[1, both[1, :, t]]]) + hidden @ around
            gate = _sigmoid(z[..., :3 * HIDDEN])
            new = np.tanh(z[..., 3 * HIDDEN:])
            past, last = cell, hidden
            cell = gate[..., HIDDEN:2 * HIDDEN] * past + gate[..., :HIDDEN] * new
            shown = np.tanh(cell)
            hidden = gate[..., 2 * HIDDEN:] * shown
            states[:, :, t] = hidden
            steps.append((gate, new, past, last, shown))
        joined = np.concatenate([states[0], states[1][:, ::-1]], -1)
        return joined @ out + bias, [both, steps, joined]

    def _slopes(self, kept: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of all but the transitions, from the tag scores' gradient."""
        into, around, out, _, _ = self.weights
        both, steps, joined = kept
        n, length = both.shape[1:]
        to_states = slope @ out.T
        to_states = np.stack([to_states[..., :HIDDEN], to_states[:, ::-1, HIDDEN:]])
        to_into, to_around = np.zeros_like(into), np.zeros_like(around)
        to_hidden, to_cell = np.zeros((2, n, HIDDEN)), np.zeros((2, n, HIDDEN))
        for t in reversed(range(length)):
            gate, new, past, last, shown = steps[t]
            enter, keep, show = gate[..., :HIDDEN], gate[..., HIDDEN:2 * HIDDEN], gate[..., 2 * HIDDEN:]
            up = to_states[:, :, t] + to_hidden
            to_cell = to_cell + up * show * (1 - shown ** 2)
            z = np.concatenate([to_cell * new * enter * (1 - enter), to_cell * past * keep * (1 - keep),
                                up * shown * show * (1 - show), to_cell * enter * (1 - new ** 2)], -1)
            for side in (0, 1):
                np.add.at(to_into[side], both[side, :, t], z[side])
            to_around += last.transpose(0, 2, 1) @ z
            to_hidden, to_cell = z @ around.transpose(0, 2, 1), to_cell * keep
        return [to_into, to_around, np.einsum("ntj,ntk->jk", joined, slope), slope.sum((0, 1))]

    def _crf_slopes(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the tag paths' log-probability for the tag scores and the transitions."""
        moves = self.weights[4]
        n, length, k = scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = np.logaddexp.reduce(moves + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = np.logaddexp.reduce(ahead[:, -1], 1)
        slope = np.eye(k)[tags] - np.exp(ahead + back - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None] - total[:, None, None, None])
        seen = np.bincount((tags[:, :-1] * k + tags[:, 1:]).ravel(), minlength=k * k).reshape(k, k)
        return slope, seen - pairs.sum((0, 1))

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02,
            seed: int = 2) -> Tagger:
        """Raise the log-probability of labelled windows with Adam steps."""
        rng = np.random.default_rng(seed)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            scores, kept = self._run(windows[rows])
            slope, to_moves = self._crf_slopes(scores, tags[rows])
            for weight, up, one, two in zip(self.weights, [*self._slopes(kept, slope), to_moves], first, second):
                up = np.clip(up / batch, -5, 5)
                one += 0.1 * (up - one)
                two += 0.01 * (up ** 2 - two)
                weight += rate * (1 - step / (steps + 1)) * one / (1 - 0.9 ** step) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8)
        return self

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most probable tag path of each window."""
        scores, moves = self._run(windows)[0], self.weights[4]
        n, length, _ = scores.shape
        best, origin = scores[:, 0], np.zeros(scores.shape, np.int64)
        for t in range(1, length):
            ways = best[:, :, None] + moves
            origin[:, t] = ways.argmax(1)
            best = ways.max(1) + scores[:, t]
        path = np.empty((n, length), np.int64)
        path[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = origin[np.arange(n), t, path[:, t]]
        return path


def _fill(rng: np.random.Generator, pattern: str, words: Sequence[str]) -> str:
    """``#`` becomes a digit, ``~`` a word's letters, ``^`` a number up to 255, ``?`` a hexadecimal digit."""
    make = {"#": lambda: str(rng.integers(10)), "^": lambda: str(rng.integers(256)), "?": lambda: "0123456789abcdef"[rng.integers(16)],
            "~": lambda: "".join(c for c in words[rng.integers(len(words))].lower() if c.isascii() and c.isalnum()) or "info"}
    return "".join(make[c]() if c in make else c for c in pattern)


# Ways to write personal data, and numbers that are none; the values put in are invented.
PATTERNS = {
    "email": ["~@~.com", "~.~@~.example.org", "~##@~-~.net", "~_~+~@~.co.uk"],
    "ip": ["^.^.^.^"],
    "card": ["################", "#### #### #### ####", "####-####-####-####", "#### ###### #####"],
    "phone": ["+# (###) ###-####", "+## ### #######", "+### ## ### ## ##", "(###) ###-####", "###-###-####", "### ### ####", "+#.###.###.####"],
    "none": ["20##-0#-1#", "#.##", "##%", "#,###.##", "????????????????????????????????", "1#:##", "v#.#.#", "~@", "#####", "№ ####/##", "~ ~ ~"],
}


def labelled_windows(words: Sequence[str], n: int = 3_000, seed: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the given words around filled patterns, with the tag of every character."""
    rng = np.random.default_rng(seed)
    words = [w for w in words if w] or ["text"]
    kinds = list(PATTERNS)
    windows, tags = [], []
    for _ in range(n):
        text, tag = "", []
        while len(text) < 2 * WINDOW:
            kind = kinds[rng.integers(len(kinds))] if rng.random() < 0.35 else None
            piece = _fill(rng, PATTERNS[kind][rng.integers(len(PATTERNS[kind]))], words) if kind else words[rng.integers(len(words))]
            after = "\n" if rng.random() < 0.05 else ". " if kind and rng.random() < 0.1 else " "
            tag += [TAGS.index(kind or "none")] * len(piece) + [0] * len(after)
            text += piece + after
        start = rng.integers(0, len(text) - WINDOW + 1)
        points = np.frombuffer(text[start:start + WINDOW].encode("utf-32-le"), np.uint32)
        windows.append(char_classes(points))
        tags.append(tag[start:start + WINDOW])
    return np.array(windows), np.array(tags)
