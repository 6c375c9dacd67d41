"""A small gated recurrent network over word numbers, with a class-factored output.

The output is a softmax over classes of words, then one over the words of the
class, so a word costs about twice the square root of the vocabulary.  The last
class stands for all words outside the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

HIDDEN = 32
CLASSES = 64
TRAIN_WINDOW = 32
TRAIN_TEXTS = 128
# Longer texts are cut for training, so that their parts are learnt side by side.
TRAIN_STRETCH = 1024
SCORE_TEXTS = 1024
# Words scored at once; the fewer texts are left, the longer their windows.
SCORE_WORDS = 1 << 14
RATE = 5e-3
# So many weights are moved at once.
CACHED = 1 << 14


def _sigmoid(x: np.ndarray) -> None:
    """In place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    np.reciprocal(x, out=x)


def _with_ones(states: np.ndarray) -> np.ndarray:
    """States with a one behind each, which a bias is multiplied with."""
    out = np.ones((len(states), states.shape[1] + 1), np.float32)
    out[:, :-1] = states
    return out


def _softmax(score: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the share of each row's place ``own``; the scores become all shares, not yet divided by their sum,
    which is returned too."""
    score -= score.max(axis=1, keepdims=True)
    row = np.arange(len(own))
    log = score[row, own]
    np.exp(score, out=score)
    total = score @ np.ones(score.shape[1], np.float32)
    log -= np.log(total)
    return log, total


def _slopes(share: np.ndarray, total: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Slopes of the scores that ``_softmax`` has gone over."""
    share /= total[:, None]
    share[np.arange(len(own)), own] -= 1
    return share


def _add_rows(to: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the one of ``to`` that ``at`` names."""
    order = np.argsort(at.astype(np.int16), kind="stable")
    at = at[order]
    begin = np.flatnonzero(np.diff(at, prepend=-1))
    to[at[begin]] += np.add.reduceat(rows.take(order, axis=0), begin)


class Adam:
    """Steps against the slopes, each weight at its own pace; all weights are one array."""

    def __init__(self, size: int):
        self.mean, self.spread = np.zeros(size, np.float32), np.zeros(size, np.float32)
        self.steps = 0

    def step(self, weights: np.ndarray, slopes: np.ndarray, share: float, rate: float) -> None:
        """Move the weights by ``share`` of the slopes, and clear those."""
        self.steps += 1
        room = np.sqrt(1 - 0.99 ** self.steps)
        pace = rate * room / (1 - 0.9 ** self.steps)
        for at in range(0, len(weights), CACHED):  # stays in the processor's cache from line to line
            part = slice(at, at + CACHED)
            slope, mean, spread = slopes[part], self.mean[part], self.spread[part]
            mean *= 0.9
            move = slope * np.float32(0.1 * share)
            mean += move
            slope *= slope
            slope *= np.float32(0.01 * share * share)
            spread *= 0.99
            spread += slope
            np.sqrt(spread, out=move)
            move += np.float32(1e-6 * room)
            np.divide(mean, move, out=move)
            move *= np.float32(pace)
            weights[part] -= move
            slope.fill(0)


class Network:
    """Numbers 0 to ``words - 1`` are the vocabulary, most frequent first; ``words`` is any other."""

    def __init__(self, counts: np.ndarray, rare: float, seed: int = 1):
        """Start from the words' counts, so that without training each has its share."""
        pick = np.random.default_rng(seed)
        n = len(counts)
        share = np.cumsum(np.sqrt(counts))
        of = np.minimum((share / share[-1] * CLASSES).astype(int), CLASSES - 1)
        _, self.word_class = np.unique(of, return_inverse=True)
        self.begin = np.append(np.flatnonzero(np.diff(self.word_class, prepend=-1)), n)
        classes = len(self.begin) - 1
        mass = np.append(np.add.reduceat(counts, self.begin[:-1]), max(rare, 1.0))

        def small(*shape):
            return (pick.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {
            "enter": small(n + 2, 3 * HIDDEN), "again": small(HIDDEN, 3 * HIDDEN),
            "class": np.zeros((HIDDEN, classes + 1), np.float32),
            "class_bias": np.log(mass / mass.sum()).astype(np.float32),
            "word": np.zeros((n, HIDDEN), np.float32), "word_bias": np.log(counts).astype(np.float32)}
        self.start = n + 1
        self.word_class = np.append(self.word_class, classes)

    def packed(self) -> bytes:
        """All weights, one after the other."""
        return b"".join(w.tobytes() for w in self.weights.values())

    def unpack(self, flat: np.ndarray) -> None:
        """Take over weights in the order of ``packed``."""
        self.weights = self._parts(flat.copy())

    def _parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of one array as weights, in the order of ``packed``."""
        ends = np.cumsum([w.size for w in self.weights.values()])[:-1]
        return {k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), np.split(flat, ends))}

    def states(self, before: np.ndarray, state: np.ndarray, keep: bool = False):
        """States around the words ``before`` (texts, steps), from the state carried so far: the first
        is that one.  Also what each step made of its word and, with ``keep``, of the state before it."""
        w, h = self.weights, HIDDEN
        made = w["enter"].take(before.T, axis=0)
        turns = np.empty((len(made) if keep else 1, len(state), 3 * h), np.float32)
        out = np.empty((len(made) + 1, len(state), h), np.float32)
        out[0] = state
        for t, x in enumerate(made):
            turn = np.matmul(out[t], w["again"], out=turns[t if keep else 0])
            gates, new, after = x[:, :2 * h], x[:, 2 * h:], out[t + 1]
            gates += turn[:, :2 * h]
            _sigmoid(gates)
            new += gates[:, h:] * turn[:, 2 * h:]
            np.tanh(new, out=new)
            np.subtract(out[t], new, out=after)
            after *= gates[:, :h]
            after += new
        return out, made, turns

    def log_probabilities(self, states: np.ndarray, words: np.ndarray, slopes: dict | None = None):
        """Natural logarithm of each word's probability (for a rare one, its class's), given a state for each.

        With ``slopes``, also adds the slopes of their negative sum, and returns that of the states."""
        w, h = self.weights, HIDDEN
        order = np.argsort(self.word_class[words].astype(np.int16), kind="stable")  # words of a class side by side
        words, states = words[order], _with_ones(states.take(order, axis=0))
        of = self.word_class[words]
        score = states @ np.concatenate([w["class"], w["class_bias"][None]])
        log, total = _softmax(score, of)
        back = None
        if slopes is not None:
            share = _slopes(score, total, of)
            slope = states.T @ share
            slopes["class"] += slope[:h]
            slopes["class_bias"] += slope[h]
            back = share @ w["class"].T
        inner = np.concatenate([w["word"], w["word_bias"][:, None]], axis=1)
        bounds = np.searchsorted(of, np.arange(len(self.begin)))
        for c in np.flatnonzero(np.diff(bounds)):
            rows, mine = slice(bounds[c], bounds[c + 1]), slice(self.begin[c], self.begin[c + 1])
            if mine.stop - mine.start < 2:
                continue
            state, own = states[rows], words[rows] - mine.start
            score = state @ inner[mine].T
            more, total = _softmax(score, own)
            log[rows] += more
            if slopes is not None:
                share = _slopes(score, total, own)
                slope = share.T @ state
                slopes["word"][mine] += slope[:, :h]
                slopes["word_bias"][mine] += slope[:, h]
                back[rows] += share @ w["word"][mine]
        place = np.argsort(order)
        return log[place], None if back is None else back.take(place, axis=0)

    def add_slopes(self, before: np.ndarray, words: np.ndarray, real: np.ndarray, state: np.ndarray, slopes: dict) -> np.ndarray:
        """Add the slopes of the loss over one window, going back through its steps only; returns the last state."""
        w, h = self.weights, HIDDEN
        out, made, turns = self.states(before, state, keep=True)
        real = real.T
        above = np.zeros(out[1:].shape, np.float32)
        _, above[real] = self.log_probabilities(out[1:][real], words.T[real], slopes)
        stay, use, new = (made[:, :, i * h:(i + 1) * h] for i in range(3))
        # how each part of a step changes with the state behind it
        to_new = (1 - stay) * (1 - new * new)
        change = np.empty((*out[1:].shape[:2], 3, h), np.float32)
        np.multiply((out[:-1] - new) * stay, 1 - stay, out=change[:, :, 0])
        np.multiply(to_new * turns[:, :, 2 * h:], use * (1 - use), out=change[:, :, 1])
        np.multiply(to_new, use, out=change[:, :, 2])
        back, carried = np.ascontiguousarray(w["again"].T), 0
        for t in range(len(made) - 1, -1, -1):
            d = above[t]
            d += carried
            change[t] *= d[:, None]
            carried = change[t].reshape(len(d), 3 * h) @ back
            carried += d * stay[t]
        flat = change.reshape(-1, 3 * h)
        slopes["again"] += out[:-1].reshape(-1, h).T @ flat
        np.multiply(above, to_new, out=change[:, :, 2])
        _add_rows(slopes["enter"], before.T.ravel(), flat)
        return out[-1]

    @staticmethod
    def windows(texts: list[np.ndarray], together: int, length: Callable[[int], int]):
        """Texts of like length side by side, window after window: the texts' numbers, whether they
        begin, the words before each place, the words, and which of them are real.

        The first word of each text only stands before the others; ``length`` tells
        how long the windows of so many texts are."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for first in range(0, len(order), together):
            group = order[first:first + together]
            sizes = np.array([len(texts[i]) - 1 for i in group])
            begin = 0
            while begin < sizes[0]:
                group = group[:np.searchsorted(-sizes, -begin, "left")]
                steps = min(length(len(group)), sizes[0] - begin)
                words = np.zeros((len(group), steps + 1), np.int32)
                for row, i in enumerate(group):
                    part = texts[i][begin:begin + steps + 1]
                    words[row, :len(part)] = part
                real = begin + np.arange(steps) < sizes[:len(group), None]
                yield group, begin == 0, words[:, :-1], words[:, 1:], real
                begin += steps

    def _begun(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        return [np.append(np.int32(self.start), text) for text in texts]

    def train(self, texts: list[np.ndarray], rounds: int, only: int | None = None) -> None:
        """Truncated backpropagation: states are carried from window to window, slopes aren't.

        ``only`` is the number of the one round to do, at the rates it has among all."""
        flat = np.frombuffer(self.packed(), np.float32).copy()
        self.weights = self._parts(flat)
        sums, adam = np.zeros_like(flat), Adam(len(flat))
        slopes = self._parts(sums)
        # each part begins with the last word of the one before
        parts = [text[at:at + TRAIN_STRETCH + 1] for text in self._begun(texts)
                 for at in range(0, len(text) - 1, TRAIN_STRETCH)]
        steps = sum(1 for _ in self.windows(parts, TRAIN_TEXTS, lambda n: TRAIN_WINDOW))
        step, before_it = 0, steps * (only or 0)
        for _ in range(rounds if only is None else 1):
            for group, begins, before, words, real in self.windows(parts, TRAIN_TEXTS, lambda n: TRAIN_WINDOW):
                state = np.zeros((len(group), HIDDEN), np.float32) if begins else state[:len(group)]
                state = self.add_slopes(before, words, real, state, slopes)
                step += 1
                adam.step(flat, sums, 1 / max(real.sum(), 1), RATE * (1 - (before_it + step) / (rounds * steps + 1)))

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Logarithm (base 10) of each whole text's probability."""
        out = np.zeros(len(texts))
        for group, begins, before, words, real in self.windows(self._begun(texts), SCORE_TEXTS, lambda n: SCORE_WORDS // n):
            state = np.zeros((len(group), HIDDEN), np.float32) if begins else state[:len(group)]
            states = self.states(before, state)[0]
            state, found = states[-1], np.zeros(real.T.shape)
            found[real.T], _ = self.log_probabilities(states[1:][real.T], words.T[real.T])
            out[group] += found.sum(axis=0)
        return out / np.log(10)
