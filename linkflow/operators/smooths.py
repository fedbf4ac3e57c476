"""Smooth terms of several variables, and one smooth for each level of a factor.

Their bases are worked out by numpy in one step for a whole batch of rows, and the model's columns
pick from the result. So a tensor product with hundreds of columns adds no long SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.operators.models import Term, difference_penalty


class Margin(NamedTuple):
    """A cubic spline basis of ``k`` columns for one variable between ``low`` and ``high``."""

    variable: str
    low: float
    high: float
    k: int = 5

    def basis(self, x: np.ndarray) -> np.ndarray:
        """The basis at ``x``, a column for each spline; values outside count as the nearest limit."""
        step = (self.high - self.low) / (self.k - 3) if self.high > self.low else 1.0
        u = (np.clip(x, self.low, self.high)[:, None] - self.low) / step - np.arange(self.k) + 3
        cubed = lambda shift: np.maximum(u - shift, 0) ** 3
        return np.where(u <= 4, (cubed(0) - 4 * cubed(1) + 6 * cubed(2) - 4 * cubed(3)) / 6, 0.0)


def _rowwise(parts: list[np.ndarray]) -> np.ndarray:
    return reduce(lambda a, b: (a[:, :, None] * b[:, None, :]).reshape(len(a), -1), parts)


def _columns(inputs: Sequence[str], n: int, basis: Callable[..., np.ndarray]) -> list[Column]:
    """The ``n`` columns of ``basis`` of the inputs; null where an input is null."""

    def values(*columns: pa.Array) -> pa.Array:
        missing = np.logical_or.reduce([c.is_null().to_numpy(zero_copy_only=False) for c in columns])
        matrix = basis(*(c.fill_null(0).to_numpy(zero_copy_only=False) if pa.types.is_floating(c.type) else c.to_numpy(zero_copy_only=False) for c in columns))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(missing) + 1, dtype=np.int32) * n), pa.array(matrix.ravel()), mask=pa.array(missing))

    # Spark passes as many columns as the function names, so it gets a signature of the right length
    one, two, three = (lambda a: values(a)), (lambda a, b: values(a, b)), (lambda a, b, c: values(a, b, c))
    made = F.arrow_udf({1: one, 2: two, 3: three}[len(inputs)], "array<double>")(*inputs)
    return [F.get(made, F.lit(i)) for i in range(n)]


def _each_margin(penalties: list[np.ndarray]) -> list[np.ndarray]:
    """For a product of margins, the penalty of each margin alone."""
    return [reduce(np.kron, [s if i == j else np.eye(len(s)) for j, s in enumerate(penalties)]) for i in range(len(penalties))]


def _inputs(margins: Sequence[Margin]) -> list[Column]:
    return [F.col(f"`{m.variable}`").cast("double") for m in margins]


def tensor(*margins: Margin) -> Term:
    """Smooth te(...) of up to three variables with a penalty for each: main effects and interaction together."""
    n = int(np.prod([m.k for m in margins]))
    name = f"te({','.join(m.variable for m in margins)})"
    columns = _columns(_inputs(margins), n, lambda *xs: _rowwise([m.basis(x) for m, x in zip(margins, xs)]))
    return Term(name, "smooth", [f"{name}.{i + 1}" for i in range(n)], columns, _each_margin([difference_penalty(m.k) for m in margins]), center=True, k=n)


def interaction(rows: DataFrame, *margins: Margin) -> Term:
    """Pure interaction ti(...) of up to three variables, to stand beside their main smooths.

    Each margin is centred over ``rows`` before the product, so that no sum of smooths of single
    variables is left in it."""
    known = rows.where(reduce(lambda a, b: a & b, [F.col(f"`{m.variable}`").isNotNull() for m in margins]))
    sums = [F.avg(c) for m in margins for c in _columns(_inputs([m]), m.k, m.basis)]
    means = np.array([v or 0.0 for v in known.agg(*sums).first()])
    bounds = np.cumsum([0, *(m.k for m in margins)])
    centred = [np.linalg.qr(means[a:b, None], mode="complete")[0][:, 1:] for a, b in zip(bounds[:-1], bounds[1:])]
    n = int(np.prod([m.k - 1 for m in margins]))
    name = f"ti({','.join(m.variable for m in margins)})"
    columns = _columns(_inputs(margins), n, lambda *xs: _rowwise([m.basis(x) @ z for m, x, z in zip(margins, xs, centred)]))
    penalties = _each_margin([z.T @ difference_penalty(m.k) @ z for m, z in zip(margins, centred)])
    return Term(name, "smooth", [f"{name}.{i + 1}" for i in range(n)], columns, penalties, k=n)


def factor_smooth(margin: Margin, by: str, levels: Sequence) -> Term:
    """A curve of one variable for each level of ``by``: fs(x,by).

    All curves share one smoothness. A second weight shrinks what smoothness leaves free, each curve's
    level and slope, so levels with few rows stay close to the common curve beside this term."""
    places = {v: i for i, v in enumerate(levels)}
    name, n = f"fs({margin.variable},{by})", margin.k * len(places)

    def basis(x: np.ndarray, level: np.ndarray) -> np.ndarray:
        chosen = np.array([places.get(v, -1) for v in level])[:, None] == np.arange(len(places))
        return _rowwise([chosen.astype(float), margin.basis(x)])

    bend = difference_penalty(margin.k)
    values, vectors = np.linalg.eigh(bend)
    free = vectors[:, values < 1e-9 * values.max()]
    penalties = [np.kron(np.eye(len(places)), s) for s in (bend, free @ free.T)]
    return Term(name, "smooth", [f"{name}.{i + 1}" for i in range(n)], _columns([*_inputs([margin]), F.col(f"`{by}`")], n, basis), penalties, k=n, shrunk=True)
