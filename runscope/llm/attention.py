"""A small causal self-attention language model in numpy.

One attention layer over windows of subword ids. The next id is predicted as
four digits, each given the hidden state and the digits before it, so a token
costs sixty outputs instead of one for each id of the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW, OVERLAP = 32, 8
WIDTH, DIGITS = 16, 4
_WINDOWS_AT_ONCE = 512
# Unless told otherwise, training takes so many steps at most, of larger batches on more text.
_STEPS, _BATCH = 300, 64
_PAST = np.tri(WINDOW, dtype=np.float32)


def cut_windows(texts: list[np.ndarray], end_id: int, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over each text's ids with an end on both sides:
    inputs, next ids, which of them count here, and the text of each window.
    Each id, and the final end, counts once; except at a text's start it is
    seen with at least `overlap` ids before it."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    step = WINDOW - overlap
    per = 1 + np.maximum(0, -(-(sizes - WINDOW) // step))
    text = np.repeat(np.arange(len(texts)), per)
    within = (np.arange(len(text)) - np.repeat(np.cumsum(per) - per, per)) * step
    end = np.array([end_id], np.int64)
    joined = np.concatenate([end, *(part for t in texts for part in (t, end)), np.full(WINDOW, end_id)]).astype(np.int64)
    # A text's first input is the end of the one before it.
    first = (np.cumsum(sizes) - sizes)[text] + within
    places = first[:, None] + np.arange(WINDOW)
    places = np.minimum(places, len(joined) - 2)
    counts = within[:, None] + np.arange(WINDOW) < sizes[text][:, None]
    counts[within > 0, :overlap] = False
    return joined[places], joined[places + 1], counts, text


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x -= x.max(axis, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis, keepdims=True)
    return x


def _row_sums(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places in `at`, and the sum of the rows of `values` at each."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    return at[starts], np.add.reduceat(values[order], starts) if len(at) else values


@dataclass
class AttentionModel:
    """Weights by name. Digit k of an id has outputs `out{k}` and, for each
    choice of the digits before it, biases `bias{k}`."""

    base: int
    end_id: int
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, vocabulary: int, end_id: int, counts: np.ndarray | None = None, seed: int = 3) -> AttentionModel:
        """An untrained model, which predicts ids by their `counts`."""
        rng, base = np.random.default_rng(seed), int(np.ceil(vocabulary ** (1 / DIGITS)))
        seen = np.full(base**DIGITS, 1e-6)
        seen[:vocabulary] += 0.1
        if counts is not None:
            seen[: len(counts)] += counts
        w = {f"out{k}": np.zeros((base, WIDTH)) for k in range(DIGITS)}
        for k in range(DIGITS):
            table = seen.reshape(base**k, base, -1).sum(2).T
            w[f"bias{k}"] = np.log(table / table.sum(0))
        w |= {name: rng.normal(0, WIDTH**-0.5, (WIDTH, WIDTH)) for name in ("query", "key", "value")}
        w |= {"token": rng.normal(0, 0.3, (vocabulary, WIDTH)), "place": rng.normal(0, 0.3, (WINDOW, WIDTH))}
        return cls(base, end_id, {name: x.astype(np.float32) for name, x in w.items()})

    def _hidden(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["token"][inputs] + w["place"]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        p = (q * np.float32(WIDTH**-0.5)) @ np.ascontiguousarray(k.transpose(0, 2, 1))
        p -= p.max(-1, keepdims=True)
        np.exp(p, out=p)
        p *= _PAST
        p /= p.sum(-1, keepdims=True) + np.float32(1e-30)
        return x + p @ v, x, q, k, v, p

    def _digits(self, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per digit: its value, and the number that the digits before it form."""
        heads = [ids // self.base**k for k in range(DIGITS, -1, -1)]
        return [(head - before * self.base, before) for before, head in zip(heads, heads[1:])]

    def log10_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text with its end."""
        inputs, nexts, counts, text = cut_windows(texts, self.end_id)
        total = np.zeros(len(texts))
        for a in range(0, len(inputs), _WINDOWS_AT_ONCE):
            part = slice(a, a + _WINDOWS_AT_ONCE)
            use = counts[part]
            h, ids = np.ascontiguousarray(self._hidden(inputs[part])[0][use].T), nexts[part][use]
            found, row = np.zeros(len(ids), np.float32), np.arange(len(ids))
            for k, (digit, before) in enumerate(self._digits(ids)):
                logits = self.weights[f"out{k}"] @ h
                logits += self.weights[f"bias{k}"].take(before, 1)
                logits -= logits.max(0)
                found += logits[digit, row]
                found -= np.log(np.exp(logits, out=logits).sum(0))
            np.add.at(total, np.repeat(text[part], use.sum(1)), found.astype(np.float64))
        return total / np.log(10)

    def gradients(self, inputs: np.ndarray, nexts: np.ndarray, use: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean natural log loss over the ids that count."""
        out = {}
        for name, (rows, g) in self._touched(inputs, nexts, use).items():
            out[name] = np.zeros_like(self.weights[name])
            out[name][rows] = g
        return out

    def _touched(self, inputs: np.ndarray, nexts: np.ndarray, use: np.ndarray) -> dict[str, tuple[slice | np.ndarray, np.ndarray]]:
        """The rows of each weight that the gradient changes, and its values there."""
        w, n = self.weights, max(1, int(use.sum()))
        h, x, q, k, v, p = self._hidden(inputs)
        out, flat, back, row = {}, h[use], np.zeros_like(h), np.arange(n)
        dh = np.zeros_like(flat)
        for d, (digit, before) in enumerate(self._digits(nexts[use])):
            error = _softmax(w[f"out{d}"] @ flat.T + w[f"bias{d}"][:, before], 0)
            error[digit, row[: len(digit)]] -= 1
            error /= n
            out[f"out{d}"] = error @ flat
            out[f"bias{d}"] = np.zeros_like(w[f"bias{d}"])
            seen, sums = _row_sums(before, error.T)
            out[f"bias{d}"][:, seen] = sums.T
            dh += error.T @ w[f"out{d}"]
        back[use] = dh
        dv = p.transpose(0, 2, 1) @ back
        dp = back @ v.transpose(0, 2, 1)
        ds = p * (dp - (dp * p).sum(-1, keepdims=True)) * WIDTH**-0.5
        dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
        dx = back.copy()
        for name, g in (("query", dq), ("key", dk), ("value", dv)):
            out[name] = np.tensordot(x, g, ((0, 1), (0, 1)))
            dx += g @ w[name].T
        out["place"] = dx.sum(0)
        return {name: (slice(None), g) for name, g in out.items()} | {"token": _row_sums(inputs.ravel(), dx.reshape(-1, WIDTH))}

    def fit(self, texts: list[np.ndarray], steps: int | None = None, passes: int = 1, rate: float = 0.01, seed: int = 3) -> AttentionModel:
        """Trains on texts given as ids, by Adam: for `steps` small batches, or
        else until every window was used `passes` times. A step moves only the
        vectors of subwords that its batch holds."""
        if not texts:
            return self
        # Here windows needn't overlap: all ids count, after contexts of every length.
        inputs, nexts, counts, _ = cut_windows(texts, self.end_id, overlap=0)
        rng, n = np.random.default_rng(seed), len(inputs)
        batch = _BATCH if steps else max(_BATCH, -(-n * passes // _STEPS))
        steps = steps or -(-n * passes // batch)
        order = np.concatenate([rng.permutation(n) for _ in range(-(-steps * batch // n))])
        mean = {name: np.zeros_like(x) for name, x in self.weights.items()}
        spread = {name: np.zeros_like(x) for name, x in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = order[(step - 1) * batch : step * batch]
            for name, (rows, g) in self._touched(inputs[chosen], nexts[chosen], counts[chosen]).items():
                m = mean[name][rows] * np.float32(0.9) + g * np.float32(0.1)
                s = spread[name][rows] * np.float32(0.99) + g * g * np.float32(0.01)
                mean[name][rows], spread[name][rows] = m, s
                self.weights[name][rows] -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self
