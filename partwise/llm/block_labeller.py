"""A bidirectional LSTM that tells the main text of a page from everything around it.

Each block of a page is a vector: hashed tags, classes and ids around it, hashed
words, and its size and share of links. The network reads a page's blocks in both
directions, so each is judged in the context of the whole page.
"""

from __future__ import annotations

import functools
import zlib
from dataclasses import dataclass

import numpy as np

from partwise.llm.html_blocks import Block, Element

TAG_SIZE, WORD_SIZE, HIDDEN = 48, 8, 24
INPUT = TAG_SIZE + WORD_SIZE + 4
#: Blocks of pages that are read together, counted with the padding to the longest page.
BATCH_BLOCKS = 1 << 14

_random = np.random.default_rng(5)
_TAGS = _random.choice([-1.0, 1.0], (1 << 14, TAG_SIZE)).astype(np.float32) / TAG_SIZE**0.5
_WORDS = _random.choice([-1.0, 1.0], (1 << 12, WORD_SIZE)).astype(np.float32) / WORD_SIZE**0.5


@functools.lru_cache(1 << 16)
def _tag_row(name: str) -> np.ndarray:
    return _TAGS[zlib.crc32(name.encode("utf-8", "replace")) % len(_TAGS)]


def _place_vector(inside: Element) -> np.ndarray:
    """Sum of the hashed names around a block; the inner element counts once more by itself."""
    missing, at = [], inside
    while at.marks is None and at.outer:
        missing.append(at)
        at = at.outer
    known = np.zeros(TAG_SIZE, np.float32) if at.marks is None else at.marks
    for element in reversed(missing):
        for name in element.added:
            if name not in ("html", "body"):
                known = known + _tag_row(name)
        element.marks = known
    return sum((_tag_row(f"in {name}") for name in sorted(set(inside.names))), known)


def vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUT), np.float32)
    for i, block in enumerate(blocks):
        words = block.text.split()
        out[i, :TAG_SIZE] = _place_vector(block.inside)
        rows = np.fromiter((hash_word(w) for w in words), np.int64, len(words))
        out[i, TAG_SIZE : TAG_SIZE + WORD_SIZE] = _WORDS[rows].mean(0)
        out[i, -4:] = np.log1p(len(words)) / 5, block.linked, sum(map(block.text.count, ".,!?")) / len(words), 1.0
    return out


@functools.lru_cache(1 << 16)
def hash_word(word: str) -> int:
    return zlib.crc32(word.lower().encode("utf-8", "replace")) % len(_WORDS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights: for each direction those of the gates, then those of the label from states and input."""

    gates: list[np.ndarray]
    label: np.ndarray

    @staticmethod
    def fresh(seed: int = 1) -> Labeller:
        random = np.random.default_rng(seed)
        return Labeller([random.normal(0, 0.1, (INPUT + HIDDEN, 4 * HIDDEN)) for _ in range(2)], random.normal(0, 0.1, 2 * HIDDEN + INPUT))

    def _read(self, x: np.ndarray, mask: np.ndarray, way: int, learning: bool = False) -> tuple[np.ndarray, list]:
        """States after each block in one direction; blocks that pad a page keep the state as it is.

        What backpropagation needs is kept only when ``learning``.
        """
        n, steps, _ = x.shape
        state, cell = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN))
        states, memory = np.zeros((n, steps, HIDDEN)), []
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            seen = np.concatenate([x[:, t], state], 1)
            raw = seen @ self.gates[way]
            take, keep, show = (_sigmoid(raw[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            new = np.tanh(raw[:, 3 * HIDDEN :])
            on = mask[:, t, None]
            before = cell
            cell = on * (keep * cell + take * new) + (1 - on) * cell
            squashed = np.tanh(cell)
            state = on * show * squashed + (1 - on) * state
            states[:, t] = state
            if learning:
                memory.append((t, seen, take, keep, show, new, before, squashed, on))
        return states, memory

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For every block of every page, how likely it is main text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            # the longest pages first, as many as fit
            n = max(1, min(len(order), BATCH_BLOCKS // len(pages[order[-1]])))
            some, order = order[-n:], order[:-n]
            x, mask = _padded([pages[i] for i in some])
            features = np.concatenate([self._read(x, mask, 0)[0], self._read(x, mask, 1)[0], x], 2)
            for i, p in zip(some, _sigmoid(features @ self.label)):
                out[i] = p[: len(pages[i])]
        return out

    def learn(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, rate: float = 0.01) -> None:
        """Fit to labelled pages by backpropagation through time with Adam."""
        random = np.random.default_rng(3)
        weights = [*self.gates, self.label]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(rounds):
            order = random.permutation(len(pages))
            for at in range(0, len(order), 32):
                some = order[at : at + 32]
                gradients = self._gradients(*_padded([pages[i] for i in some]), _padded([labels[i][:, None] for i in some])[0][:, :, 0])
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    g = np.clip(g, -1, 1)
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        read = [self._read(x, mask, way, learning=True) for way in range(2)]
        features = np.concatenate([read[0][0], read[1][0], x], 2)
        error = (_sigmoid(features @ self.label) - wanted) * mask / mask.sum()
        out = []
        for way in range(2):
            total = np.zeros_like(self.gates[way])
            to_state = error[:, :, None] * self.label[way * HIDDEN : (way + 1) * HIDDEN]
            state, cell = np.zeros((len(x), HIDDEN)), np.zeros((len(x), HIDDEN))
            for t, seen, take, keep, show, new, before, squashed, on in reversed(read[way][1]):
                state = state + to_state[:, t]
                inner = cell + on * state * show * (1 - squashed**2)
                raw = on * np.concatenate([
                    inner * new * take * (1 - take), inner * before * keep * (1 - keep), state * squashed * show * (1 - show), inner * take * (1 - new**2)], 1)
                total += seen.T @ raw
                state = (1 - on) * state + (raw @ self.gates[way].T)[:, INPUT:]
                cell = on * inner * keep + (1 - on) * inner
            out.append(total)
        return [*out, np.einsum("bt,btf->f", error, features)]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((len(pages), longest, pages[0].shape[1])), np.zeros((len(pages), longest))
    for i, page in enumerate(pages):
        x[i, : len(page)], mask[i, : len(page)] = page, 1
    return x, mask
