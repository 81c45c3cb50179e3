"""A small causal self-attention model of id sequences, trained and applied with numpy.

Each position sees itself and the positions before it in a window. The next id is predicted in two
steps, its class and its place in the class, so a prediction costs the square root of the vocabulary.
Ids that begin a word have classes of their own, so the chance that a word ends is a sum over classes.
Of both kinds, ids outside the most frequent ones share one place and are told apart by how often they
occur.

A model is first trained on some sequences. Many tasks may then each go on from its weights with
sequences of their own, and the mean of what they return becomes the new weights.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

LENGTH = 32
STRIDE = 24
SIDE = 32  # classes, and places in each
WIDTH = 16
BATCH = 128  # windows in a training step


def places_of(counts: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Place of each id, the number of classes of ids that begin a word, and each id's share of its place.

    Classes are dealt out by how many of the most frequent ids begin a word.
    """
    frequent = np.argsort(-counts, kind="stable")
    groups = SIDE if begins.all() else int(np.clip(round(SIDE * begins[frequent[:SIDE * SIDE]].mean()), 1, SIDE - 1))
    place = np.empty(len(counts), np.int64)
    for kind, first, end in ((True, 0, groups * SIDE), (False, groups * SIDE, SIDE * SIDE)):
        ids = frequent[begins[frequent] == kind]
        place[ids] = np.minimum(first + np.arange(len(ids)), end - 1)
    return place, groups, counts / np.bincount(place, counts)[place]


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of the chosen column's share in each row's exponentials."""
    total = np.exp(scores) @ np.ones(scores.shape[1], np.float32)
    return scores[np.arange(len(scores)), chosen] - np.log(total)


class AttentionModel:
    """Weights of a model; ids are below `size` and sequences end with `end`."""

    def __init__(self, sequences: list[np.ndarray], size: int, end: int, steps: int = 1500, seed: int = 0,
                 begins: np.ndarray | None = None, counts: np.ndarray | None = None):
        """Train on sequences of ids that each finish with the end id.

        begins tells for each id whether it begins a word, as the end id does; by default all do.
        counts tells how often each id occurs, if that is known from more than these sequences.
        """
        data = np.concatenate([np.array([end]), *sequences]).astype(np.int64)
        counts = (np.bincount(data[1:], minlength=size) if counts is None else counts) + 0.5
        self.end = end
        self.token, self.beginning, share = places_of(counts, np.ones(size, bool) if begins is None else begins)
        self.rare = np.log(share).astype(np.float32)
        random = np.random.default_rng(seed)
        shapes = {"embed": (SIDE * SIDE, WIDTH), "place": (LENGTH, WIDTH), "mix": (WIDTH, 4 * WIDTH), "out": (WIDTH, WIDTH),
                  "bias": (WIDTH,), "group": (WIDTH, SIDE), "group_bias": (SIDE,), "member": (SIDE, WIDTH, SIDE), "member_bias": (SIDE, SIDE)}
        self.w = {k: (random.normal(0, 0 if "bias" in k else 0.3 if k == "embed" else 0.2, s)).astype(np.float32)
                  for k, s in shapes.items()}
        share = np.bincount(self.token, counts, SIDE * SIDE).reshape(SIDE, SIDE) + 0.5
        self.w["group_bias"] = np.log(share.sum(axis=1) / share.sum()).astype(np.float32)
        self.w["member_bias"] = np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)
        tokens = self.token[data]
        steps = steps if len(tokens) > LENGTH + 1 else 0
        self._descend((tokens[random.integers(0, len(tokens) - LENGTH, BATCH)[:, None] + np.arange(LENGTH + 1)] for _ in range(steps)),
                      (0.01 * min(1.0, 2 * (1 - step / (steps + 1))) for step in range(1, steps + 1)))
        self._mix()

    def _mix(self) -> None:
        self.mixed = self.w["embed"] @ self.w["mix"], self.w["place"] @ self.w["mix"]

    def _descend(self, batches: Iterable[np.ndarray], rates: Iterable[float]) -> None:
        """Change the weights in place, one step for each batch of windows."""
        moment = {k: np.zeros_like(v) for k, v in self.w.items()}
        speed = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step, (windows, rate) in enumerate(zip(batches, rates), 1):
            for k, slope in self._slopes(windows[:, :-1], windows[:, 1:]).items():
                moment[k] += 0.1 * (slope - moment[k])
                speed[k] += 0.01 * (slope * slope - speed[k])
                self.w[k] -= rate * (moment[k] / (1 - 0.9 ** step)) / (np.sqrt(speed[k] / (1 - 0.99 ** step)) + 1e-6)

    def learned(self, ids: np.ndarray, rate: float) -> tuple[np.ndarray, int]:
        """All weights in one array after going on from this model with ids, and the number of windows in them.

        Every id is predicted once, in windows of mixed order. The model itself stays as it is.
        """
        count = max(len(ids) - 1, 0) // LENGTH
        tokens = self.token[ids].astype(np.int16)
        windows = tokens[np.random.default_rng(0).permutation(count)[:, None] * LENGTH + np.arange(LENGTH + 1)]
        other = object.__new__(AttentionModel)
        other.w = {k: v.copy() for k, v in self.w.items()}
        steps = -(-count // BATCH)
        other._descend((windows[i::steps] for i in range(steps)), (rate * (1 - i / steps) for i in range(steps)))
        return np.concatenate([v.ravel() for v in other.w.values()]), count

    def use(self, weights: np.ndarray) -> None:
        """Take over weights in the order that `learned` returns."""
        cuts = np.cumsum([v.size for v in self.w.values()])[:-1]
        self.w = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.w.items(), np.split(weights, cuts))}
        self._mix()

    @staticmethod
    def _attend(query: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Attention of each position over itself and earlier ones, for a batch of windows.

        Queries belong to the last positions of the keys.
        """
        n, of = query.shape[1], key.shape[1]
        weight = np.ascontiguousarray(query) @ np.ascontiguousarray(key.transpose(0, 2, 1))
        weight *= WIDTH ** -0.5
        np.clip(weight, -40, 40, out=weight)
        np.exp(weight, out=weight)
        weight *= np.tri(n, of, of - n, dtype=np.float32)
        weight /= weight @ np.ones((of, 1), np.float32)
        return weight

    def _slopes(self, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean loss, by hand, for one batch of windows."""
        w, n = self.w, inputs.size
        x = w["embed"][inputs] + w["place"]
        query, key, value, own = np.split(x @ w["mix"], 4, axis=2)
        weight = self._attend(query, key)
        seen = weight @ value
        hidden = np.tanh(own + seen @ w["out"] + w["bias"])
        flat, group, member = hidden.reshape(n, WIDTH), targets.ravel() // SIDE, targets.ravel() % SIDE
        slope = {k: np.zeros_like(v) for k, v in w.items()}

        def softmax_error(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(p)), right] -= 1
            return p / n

        error = softmax_error(flat @ w["group"] + w["group_bias"], group)
        slope["group"], slope["group_bias"] = flat.T @ error, error.sum(axis=0)
        to_hidden = error @ w["group"].T
        for g in np.unique(group):
            rows = np.flatnonzero(group == g)
            error = softmax_error(flat[rows] @ w["member"][g] + w["member_bias"][g], member[rows])
            slope["member"][g], slope["member_bias"][g] = flat[rows].T @ error, error.sum(axis=0)
            to_hidden[rows] += error @ w["member"][g].T
        back = to_hidden.reshape(hidden.shape) * (1 - hidden * hidden)
        slope["bias"] = back.sum(axis=(0, 1))
        slope["out"] = seen.reshape(n, WIDTH).T @ back.reshape(n, WIDTH)
        to_seen = back @ w["out"].T
        to_weight = to_seen @ value.transpose(0, 2, 1)
        to_score = weight * (to_weight - (to_weight * weight).sum(axis=2, keepdims=True)) * WIDTH ** -0.5
        to_mixed = np.concatenate([to_score @ key, to_score.transpose(0, 2, 1) @ query,
                                   weight.transpose(0, 2, 1) @ to_seen, back], axis=2)
        slope["mix"] = x.reshape(n, WIDTH).T @ to_mixed.reshape(n, 4 * WIDTH)
        to_x = to_mixed @ w["mix"].T
        slope["place"] = to_x.sum(axis=0)
        for i in range(WIDTH):
            slope["embed"][:, i] = np.bincount(inputs.ravel(), to_x[:, :, i].ravel(), SIDE * SIDE)
        return slope

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural logarithm of each id's probability after those before it in its sequence."""
        return self._scores(ids, lengths)[0]

    def word_log_probabilities(self, ids: np.ndarray, lengths: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability after the words before it.

        word holds the number of each id's word, ascending; the end of a sequence is a word too. A word
        is there if its ids follow and the next id begins another one. Since that is certain where a
        word begins, the probabilities of all next words add up to one.
        """
        chance, begin = self._scores(ids, lengths)
        result = np.bincount(word, chance)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        result[word[first]] -= begin[first]
        inner = np.flatnonzero(~np.isin(first, lengths.cumsum() - 1))
        result[word[first[inner]]] += begin[first[inner + 1]]
        return result

    def _scores(self, ids: np.ndarray, lengths: np.ndarray, windows: int = 512) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of each id's probability, and of that of any id that begins a word in its place.

        ids holds sequences one after the other, each finished by the end id. Windows overlap by
        LENGTH - STRIDE ids, which only give context the second time: every id is scored once.
        """
        tokens = self.token[ids]
        before = np.concatenate([self.token[[self.end]], tokens[:-1]])
        count = 1 + -(-np.maximum(lengths - LENGTH, 0) // STRIDE)
        sequence = np.repeat(np.arange(len(lengths)), count)
        number = np.arange(len(sequence)) - np.repeat(count.cumsum() - count, count)
        ends = lengths.cumsum()
        start, end = (ends - lengths)[sequence] + number * STRIDE, ends[sequence]
        result, begin, place = self.rare[ids], np.zeros(len(ids), np.float32), np.arange(LENGTH)
        by_id, by_place = self.mixed
        classes = np.arange(SIDE)
        chosen = [(skip, rows[lo:lo + windows])
                  for skip, rows in ((0, np.flatnonzero(number == 0)), (LENGTH - STRIDE, np.flatnonzero(number)))
                  for lo in range(0, len(rows), windows)]
        for skip, which in chosen:
            at = start[which, None] + place
            mixed = by_id[before[np.minimum(at, len(ids) - 1)]]
            mixed += by_place
            at, own = at[:, skip:], mixed[:, skip:]  # the positions before only give context
            scored = at < end[which, None]
            weight = self._attend(own[:, :, :WIDTH], mixed[:, :, WIDTH:2 * WIDTH])
            seen = weight @ mixed[:, :, 2 * WIDTH:3 * WIDTH]
            hidden = np.tanh((own[:, :, 3 * WIDTH:] + seen @ self.w["out"] + self.w["bias"])[scored])
            at = at[scored]
            order = np.argsort((tokens[at] // SIDE).astype(np.uint8), kind="stable")  # by class
            at, hidden = at[order], hidden[order]
            group, member = np.divmod(tokens[at], SIDE)
            cuts = np.searchsorted(group, np.arange(SIDE + 1))
            score = np.empty((len(at), SIDE), np.float32)
            for g in np.flatnonzero(np.diff(cuts)):
                score[cuts[g]:cuts[g + 1]] = hidden[cuts[g]:cuts[g + 1]] @ self.w["member"][g] + self.w["member_bias"][g]
            groups = hidden @ self.w["group"] + self.w["group_bias"]
            # Both sums of each row: over classes that begin a word, and over all.
            some, every = np.log(np.exp(groups) @ np.stack([classes < self.beginning, classes >= 0], axis=1).astype(np.float32)).T
            begin[at] = some - every
            result[at] += groups[np.arange(len(at)), group] - every + _log_share(score, member)
        return result, begin


__all__ = ["AttentionModel"]
