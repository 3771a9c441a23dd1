"""Trailing statistics of many columns at once, over rows that arrive in trajectory order.

Rows come in batches; a trajectory may go on from one batch to the next, so
the last rows, the first values and the exponential means so far are kept.
Inside a batch every trajectory is preceded by missing values. A frame that
reaches back beyond the first row then finds nothing there, and each
statistic is a few operations on whole arrays.
Arrays hold one column in each row; NaN stands for a missing value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows worked on at once, so that the arrays stay in the processor's cache.
PIECE_ROWS = 2048
#: Readings an exponential mean looks back on: a power of two at which the weight is below 1e-19.
EWM_ROWS = 128

Masked = tuple[np.ndarray, np.ndarray | None]


class Windows:
    """Sums over the last rows of any number, for every column and row.

    What holds for a window is put together from its newer and its older part,
    so a window of 40 rows takes a few steps, and windows of other sizes share
    most of them. Means and sums of powers of the deviations from them are
    combined as such: nothing large cancels out, and a constant window has
    deviations of exactly 0. Arrays for ``w`` rows lack the first ``w`` - 1 places.
    """

    def __init__(self, x: np.ndarray):
        self.x = x
        self.valid = ~np.isnan(x)
        self.filled = np.where(self.valid, x, 0.0)
        same = (self.valid == self.valid[:1]).all()  # then one row of counts is right for every column
        self._one = {"count": (self.valid[:1] if same else self.valid).astype(float), "low": x, "high": x, "mean": self.filled, "swing": self.filled}
        self._made: dict[tuple[str, int], np.ndarray] = {}

    def get(self, name: str, w: int) -> np.ndarray:
        """One of: count, low, high, mean, square, cube (sums of powers of the deviations from the mean),
        tilt (deviations times their distance in rows; without missing values) and swing (values with
        alternating signs; for an even number of values)."""
        if w == 1:
            return self._one[name] if name in self._one else np.zeros(self.x.shape)
        if (name, w) not in self._made:
            newer = 1 << (w - 1).bit_length() - 1
            self._made[name, w] = getattr(self, f"_{name}")(w, newer, w - newer)
        return self._made[name, w]

    def _parts(self, name: str, newer: int, older: int) -> tuple[np.ndarray, np.ndarray]:
        return self.get(name, newer)[:, older:], self.get(name, older)[:, :-newer]

    def _count(self, w: int, newer: int, older: int) -> np.ndarray:
        return np.add(*self._parts("count", newer, older))

    def _low(self, w: int, newer: int, older: int) -> np.ndarray:
        return np.fmin(*self._parts("low", newer, older))

    def _high(self, w: int, newer: int, older: int) -> np.ndarray:
        return np.fmax(*self._parts("high", newer, older))

    def _swing(self, w: int, newer: int, older: int) -> np.ndarray:
        return (np.subtract if newer == 1 else np.add)(*self._parts("swing", newer, older))

    def _apart(self, w: int, newer: int, older: int) -> np.ndarray:
        """How far the older part's mean is above the newer one's."""
        new, old = self._parts("mean", newer, older)
        return old - new

    def _share(self, w: int, newer: int, older: int) -> np.ndarray:
        """The older part's share of the values."""
        return self._parts("count", newer, older)[1] / np.maximum(self.get("count", w), 1.0)

    def _mean(self, w: int, newer: int, older: int) -> np.ndarray:
        return self._parts("mean", newer, older)[0] + self.get("apart", w) * self.get("share", w)

    def _square(self, w: int, newer: int, older: int) -> np.ndarray:
        apart = self.get("apart", w)
        out = apart * apart
        out *= self._parts("count", newer, older)[0] * self.get("share", w)
        if newer > 1:
            new, old = self._parts("square", newer, older)
            out += new
            out += old
        return out

    def _cube(self, w: int, newer: int, older: int) -> np.ndarray:
        apart, share = self.get("apart", w), self.get("share", w)
        count = self._parts("count", newer, older)[0]
        out = apart * apart
        out *= count * share * (1.0 - 2.0 * share)
        if newer > 1:
            new, old = self._parts("square", newer, older)
            out += old * (3.0 * (1.0 - share))
            out -= new * (3.0 * share)
        out *= apart
        if newer > 1:
            new, old = self._parts("cube", newer, older)
            out += new
            out += old
        return out

    def _tilt(self, w: int, newer: int, older: int) -> np.ndarray:
        share = self.get("share", w)
        new, old = self._parts("count", newer, older)
        lever = (1.0 - share) * old * ((old - 1.0) / 2.0 + newer) - share * new * (new - 1.0) / 2.0
        out = self.get("apart", w) * lever
        if newer > 1:
            new, old = self._parts("tilt", newer, older)
            out += new
            out += old
        return out

    def median(self, w: int) -> np.ndarray:
        """The middle value, or the mean of the middle two."""
        count = self.get("count", w).astype(np.intp)
        ordered = np.sort(np.lib.stride_tricks.sliding_window_view(self.x, w, axis=1), axis=2)
        middle = [np.take_along_axis(ordered, np.broadcast_to(np.maximum(at, 0), ordered.shape[:2])[..., None], 2)[..., 0]
                  for at in ((count - 1) // 2, count // 2)]
        return np.where(count % 2 == 1, middle[0], middle[0] * 0.5 + middle[1] * 0.5)


def windowed(windows: Windows, base: str, w: int, n_rows: np.ndarray) -> Masked:
    """One statistic of the last ``w`` rows and where it is missing; ``n_rows`` is the number of rows in each frame."""
    count = windows.get("count", w)
    if base == "rm":
        return windows.get("mean", w), count == 0
    if base == "med":
        return windows.median(w), count == 0
    if base == "r_range":
        return np.where(count == 0, 0.0, windows.get("high", w) - windows.get("low", w)), None
    if base == "rs":
        return np.sqrt(windows.get("square", w) / np.maximum(count - 1, 1)), None
    whole = count == n_rows
    if base == "skew":
        square = windows.get("square", w)
        constant = square == 0
        value = np.sqrt(np.maximum(n_rows, 1)) * windows.get("cube", w) / np.where(constant, 1.0, square * np.sqrt(square))
        return value, ~whole | (constant & (n_rows != 1))
    n = n_rows.astype(float)
    if base == "slope":
        return windows.get("tilt", w) * np.where(whole & (n_rows >= 2), -12.0 / np.maximum(n * (n * n - 1), 1.0), 0.0), None
    if base == "fft":
        swing = windows.get("swing", w)
        energy = n * windows.get("square", w) + swing * swing * (n_rows % 2 == 0)
        return energy * np.where(whole & (n_rows >= 3), 0.5, 0.0), None
    raise ValueError(f"unknown statistic {base}")


class TrailingFeatures:
    """Features of ``kinds`` for rows in trajectory order, batch after batch.

    ``kinds`` maps a name to (statistic, rows): a statistic of ``windowed``,
    or ``change`` (since the row before), ``trend`` (change of the mean of at
    least 5 values), ``since_first`` or ``ewm``. A statistic of ``windowed``
    that ``leading`` names is computed for so many columns only, from the first on.
    """

    def __init__(self, kinds: dict[str, tuple[str, int]], columns: int, decay: float, leading: dict[str, int] | None = None):
        self.kinds, self.decay = kinds, decay
        self.wanted = {name: (leading or {}).get(name, columns) for name in kinds}
        self.gap = max([1, *(w if base == "trend" else w - 1 for base, w in kinds.values())])
        self.kept = max(self.gap, EWM_ROWS) if any(base == "ewm" for base, _ in kinds.values()) else self.gap
        self.before = np.full((columns, self.kept), np.nan)
        self.first = self.mean = np.full(columns, np.nan)

    def add(self, rows: np.ndarray, position: np.ndarray) -> dict[str, Masked]:
        """The features of the next rows; ``position`` counts from 1 in each trajectory."""
        starts = position == 1
        at = self.kept + np.arange(len(position)) + self.gap * np.cumsum(starts)
        x = np.full((len(rows), at[-1] + 1), np.nan)
        goes_on = np.cumsum(starts) == 0
        if goes_on[0]:
            x[:, :self.kept] = self.before
        x[:, at] = rows
        place = np.zeros(x.shape[1], np.int64)
        place[:self.kept] = np.maximum(position[0] - np.arange(self.kept, 0, -1), 0) if goes_on[0] else 0
        place[at] = position
        few = {n: Windows(x[:n]) for n in {len(x), *self.wanted.values()}}
        made = {}
        for name, (base, w) in self.kinds.items():
            windows = few[self.wanted[name]]
            if base == "change":
                value = rows - x[:, at - 1]
                made[name] = np.where(np.isnan(rows) | np.isnan(x[:, at - 1]), 0.0, value), None
            elif base == "since_first":
                first = np.where(goes_on, self.first[:, None], x[:, np.where(goes_on, at, at - position + 1)])
                made[name] = rows - first, np.isnan(rows) | np.isnan(first)
            elif base == "ewm":
                mean = self._exponential(x, place, at, position, goes_on)
                made[name] = mean, np.isnan(mean)
                self.mean = mean[:, -1]
            else:
                if base == "trend":
                    count = windows.get("count", w)
                    mean = np.where(count >= 5, windows.get("mean", w), np.nan)
                    trend = mean[:, at - w + 1] - mean[:, at - w]
                    made[name] = trend, np.isnan(trend)
                else:
                    value, missing = windowed(windows, base, w, np.minimum(place, w)[w - 1:])
                    made[name] = value[:, at - w + 1], None if missing is None else np.broadcast_to(missing, value.shape)[:, at - w + 1]
        if not goes_on[-1]:
            self.first = x[:, at[-1] - position[-1] + 1]
        last = x[:, -self.kept:].copy()
        last[:, : max(self.kept - int(position[-1]), 0)] = np.nan
        self.before = last
        return made

    def _exponential(self, x, place, at, position, goes_on) -> np.ndarray:
        """Exponential means; a row without a value keeps the mean of the last row with one."""
        valid = ~np.isnan(x)
        sums = np.stack([np.where(valid, x, 0.0), valid.astype(float)])
        back = 1
        while back < EWM_ROWS:  # each pass doubles the rows that the sums reach back
            older = sums[:, :, :-back] * self.decay ** back
            older[:, :, place[back:] <= back] = 0.0
            sums[:, :, back:] += older
            back *= 2
        mean = np.divide(sums[0], sums[1], where=valid, out=np.full(x.shape, np.nan))[:, at]
        index = np.arange(len(at))
        held = np.maximum.accumulate(np.where(valid[:, at], index, -1), axis=1)
        own = held >= np.maximum(index - position + 1, 0)
        return np.where(own, np.take_along_axis(mean, np.maximum(held, 0), 1),
                        np.where(goes_on, self.mean[:, None], np.nan))


def _codes(column: pa.Array) -> np.ndarray:
    """Equal numbers for equal values, NULL being a value of its own."""
    return column.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)


def trailing_features(batches: Iterator[pa.RecordBatch], keys: list[str], columns: list[str],
                      kinds: dict[str, tuple[str, int]], decay: float, leading: dict[str, int] | None = None) -> Iterator[pa.RecordBatch]:
    """Append the features of ``columns`` (kind after kind) to rows sorted by ``keys`` and time."""
    features, last, count = TrailingFeatures(kinds, len(columns), decay, leading), None, 0
    for whole in batches:
        for offset in range(0, whole.num_rows, PIECE_ROWS):
            batch = whole.slice(offset, PIECE_ROWS)
            held = [batch.column(k) for k in keys]
            new = np.zeros(batch.num_rows, bool)
            for column in held:
                codes = _codes(column)
                new[1:] |= codes[1:] != codes[:-1]
            new[0] = [c[0].as_py() for c in held] != last
            last = [c[-1].as_py() for c in held]
            index = np.arange(batch.num_rows)
            start = np.maximum.accumulate(np.where(new, index, -count))
            position = index - start + 1
            count = int(position[-1])
            rows = np.stack([batch.column(c).cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) for c in columns])
            with np.errstate(all="ignore"):
                made = features.add(rows, position)
            arrays = [pa.array(value[i], pa.float64(), mask=None if missing is None else missing[i])
                      for value, missing in made.values() for i in range(len(value))]
            names = [f"{c}_{kind}" for kind, (value, _) in made.items() for c in columns[:len(value)]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *names])
