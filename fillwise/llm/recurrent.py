"""A small recurrent text classifier in numpy, trained by back-propagation through time.

Each word is read twice: as a word of its own and as the four-character strings in it, both
through hashed embeddings.  Gated recurrent units pass over a window of words in either
direction, attention weighs their states, and a logistic output scores the window.
"""

from __future__ import annotations

import numpy as np

WINDOW = 32
STRIDE = 24
CHAR_BUCKETS = 1 << 15
WORD_BUCKETS = 1 << 16
EMBED = 8
HIDDEN = 8

#: Bytes as the model reads them: letters in lower case, digits and all beyond ASCII; others end a word.
READ = np.zeros(256, np.uint8)
for _b in range(256):
    READ[_b] = _b + 32 if 65 <= _b <= 90 else _b if 97 <= _b <= 122 or 48 <= _b <= 57 or _b > 127 else 0

Params = dict[str, np.ndarray]


def new_params(seed: int = 7) -> Params:
    rng = np.random.default_rng(seed)
    make = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    both = {f"{k}_{way}": v for way in ("on", "back") for k, v in {"w": make(0.3, 2 * EMBED, 3 * HIDDEN), "u": make(0.3, HIDDEN, 3 * HIDDEN), "b": make(0, 3 * HIDDEN)}.items()}
    return both | {"chars": make(0.1, CHAR_BUCKETS, EMBED), "words": make(0.1, WORD_BUCKETS, EMBED), "look": make(0.3, 2 * HIDDEN), "out": make(0.3, 2 * HIDDEN), "bias": make(0, 1)}


class Words:
    """The words of some texts: their character strings' buckets (``chars``, those of word
    ``i`` from ``first[i]``), their own buckets, and the words that each text has."""

    def __init__(self, texts: list[bytes]):
        data = READ[np.frombuffer(b"\0\0" + b"\0".join(texts) + b"\0\0\0", np.uint8)].astype(np.uint32)
        at = np.flatnonzero(data)
        before, here, after = data[at - 1], data[at], data[at + 1]
        grams = before << 24 | here << 16 | after << 8 | np.where(after > 0, data[at + 2], 0)
        mixed = grams * np.uint32(2654435761)
        mixed ^= mixed >> np.uint32(15)
        self.chars = (mixed * np.uint32(2246822519)) >> np.uint32(32 - 15)
        self.first = np.flatnonzero(before == 0)
        whole = np.add.reduceat(mixed, self.first, dtype=np.uint32) if len(self.first) else np.empty(0, np.uint32)
        self.words = (whole * np.uint32(3266489917)) >> np.uint32(32 - 16)
        self.length = np.diff(np.append(self.first, len(at))).astype(np.float32)[:, None]
        ends = np.cumsum([len(t) + 1 for t in texts]) + 2
        self.ends = np.searchsorted(at[self.first], ends)
        self.starts = np.append(0, self.ends[:-1])

    def embed(self, p: Params) -> np.ndarray:
        if not len(self.first):
            return np.zeros((0, 2 * EMBED), np.float32)
        return np.concatenate([np.add.reduceat(p["chars"][self.chars], self.first) / np.sqrt(self.length), p["words"][self.words]], 1)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end and text of overlapping windows that cover every word."""
        count = np.where(self.ends > self.starts, np.maximum(1, -(-(self.ends - self.starts - WINDOW + STRIDE) // STRIDE)), 0)
        text = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        first = self.starts[text] + nth * STRIDE
        return first, np.minimum(first + WINDOW, self.ends[text]), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _pass(x: np.ndarray, take: np.ndarray, there: np.ndarray, u: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction; ``x`` is the projected input of all words, ``take`` the word
    read at each step (steps first) and ``there`` whether there is one."""
    h, states, steps = np.zeros((take.shape[1], HIDDEN), np.float32), [], []
    for words, real in zip(take, there):
        own, past = x[words], h @ u
        gates = _sigmoid(own[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(own[:, 2 * HIDDEN :] + r * past[:, 2 * HIDDEN :])
        after = np.where(real[:, None], new + z * (h - new), h)
        if keep:
            steps.append((h, z, r, new, past[:, 2 * HIDDEN :]))
        h = after
        states.append(h)
    return np.stack(states), steps


def _pass_back(grad: np.ndarray, take: np.ndarray, there: np.ndarray, u: np.ndarray, steps: list, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected input and of ``u``, from those of the states."""
    dx, du, dh = np.zeros((n_words, 3 * HIDDEN), np.float32), np.zeros_like(u), np.zeros_like(grad[0])
    for t in range(len(take) - 1, -1, -1):
        h, z, r, new, past = steps[t]
        real = there[t][:, None]
        dh = dh + grad[t]
        inner = np.where(real, dh, 0)
        dn = inner * (1 - z) * (1 - new * new)
        dz, dr = inner * (h - new) * z * (1 - z), dn * past * r * (1 - r)
        dpast = np.concatenate([dz, dr, dn * r], 1)
        np.add.at(dx, take[t], np.concatenate([dz, dr, dn], 1))
        du += h.T @ dpast
        dh = np.where(real, inner * z, dh) + dpast @ u.T
    return dx, du


def _steps(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    take = first + np.arange(int((end - first).max()))[:, None]
    there = take < end
    return np.where(there, take, first), there


def _forward(p: Params, x: np.ndarray, first: np.ndarray, end: np.ndarray, keep: bool = False):
    take, there = _steps(first, end)
    on, on_steps = _pass(x @ p["w_on"] + p["b_on"], take, there, p["u_on"], keep)
    back, back_steps = _pass(x @ p["w_back"] + p["b_back"], take[::-1], there[::-1], p["u_back"], keep)
    h = np.concatenate([on, back[::-1]], 2)
    weight = np.where(there, h @ p["look"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * h).sum(0)
    return pooled @ p["out"] + p["bias"][0], (take, there, on_steps, back_steps, h, weight, pooled)


def window_logits(p: Params, words: Words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _forward(p, words.embed(p), first, end)[0]


def text_logits(p: Params, texts: list[bytes]) -> np.ndarray:
    """The highest score of any window of each text; -30 for texts without words."""
    words = Words(texts)
    first, end, text = words.windows()
    found = np.full(len(texts), -30, np.float32)
    if len(first):
        np.maximum.at(found, text, window_logits(p, words, first, end))
    return found


def gradients(p: Params, words: Words, first: np.ndarray, end: np.ndarray, label: np.ndarray) -> tuple[float, Params]:
    """Mean logistic loss of some windows and its gradient for every parameter."""
    x = words.embed(p)
    logit, (take, there, on_steps, back_steps, h, weight, pooled) = _forward(p, x, first, end, keep=True)
    loss = float(np.mean(np.logaddexp(0, logit) - label * logit))
    d = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
    g = {"out": pooled.T @ d, "bias": np.array([d.sum()], np.float32)}
    dpooled = d[:, None] * p["out"]
    dweight = (h * dpooled).sum(2)
    dlook = weight * (dweight - (weight * dweight).sum(0))
    g["look"] = (h * dlook[:, :, None]).sum((0, 1))
    dh = weight[:, :, None] * dpooled + dlook[:, :, None] * p["look"]
    dx = np.zeros_like(x)
    for way, turn, part, steps in (("on", slice(None), slice(None, HIDDEN), on_steps), ("back", slice(None, None, -1), slice(HIDDEN, None), back_steps)):
        dproj, g[f"u_{way}"] = _pass_back(dh[turn, :, part], take[turn], there[turn], p[f"u_{way}"], steps, len(x))
        g[f"w_{way}"], g[f"b_{way}"] = x.T @ dproj, dproj.sum(0)
        dx += dproj @ p[f"w_{way}"].T
    g["chars"], g["words"] = np.zeros_like(p["chars"]), np.zeros_like(p["words"])
    np.add.at(g["chars"], words.chars, np.repeat(dx[:, :EMBED] / np.sqrt(words.length), words.length[:, 0].astype(int), 0))
    np.add.at(g["words"], words.words, dx[:, EMBED:])
    return loss, g


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7, most_windows: int = 12) -> Params:
    """Fit by Adam on windows of labelled texts.

    A label is about a whole text, but only some windows of a positive text show why.  After
    a first pass over all windows, a positive text therefore teaches by its highest-scored
    window alone, while every window of a negative text stays a negative example.  Up to
    ``most_windows`` windows of a text, chosen at random, are used in each pass.
    """
    rng, p = np.random.default_rng(seed), new_params(seed)
    moment, spread, step = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            words = Words([texts[i] for i in some])
            first, end, text = words.windows()
            if not len(first):
                continue
            rank = rng.random(len(first))
            by = np.lexsort((rank, text))
            nth = np.arange(len(by)) - np.searchsorted(text[by], text[by])
            chosen = by[nth < most_windows]
            label = labels[some][text].astype(np.float32)
            if epoch:
                logit = window_logits(p, words, first, end)
                by = np.lexsort((-logit, text))
                best = by[np.searchsorted(text[by], np.unique(text))]
                chosen = np.concatenate([best[label[best] == 1], chosen[label[chosen] == 0]])
            step += 1
            _, g = gradients(p, words, first[chosen], end[chosen], label[chosen])
            for k, v in g.items():
                moment[k] += 0.1 * (v - moment[k])
                spread[k] += 0.01 * (v * v - spread[k])
                p[k] -= rate * (moment[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
    return p
