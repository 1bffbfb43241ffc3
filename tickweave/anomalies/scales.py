"""Track the scale factors of consecutive series segments as injections repeatedly rescale the tail."""

from __future__ import annotations

import numpy as np

FAN_OUT_BITS = 10


class ScaleTree:
    """An array of scale factors, initialized to 1 and stored as a segment tree with a high fan-out.

    Each value is the product of the factors on its root-to-leaf path. Multiplying a suffix updates only the
    siblings along one path, so it takes logarithmic time. No division is used, so factors may be zero.
    """

    def __init__(self, size: int, fan_out_bits: int = FAN_OUT_BITS) -> None:
        self._size, self._bits = size, fan_out_bits
        shifts = range(0, size.bit_length(), fan_out_bits)
        self._levels = {
            shift: np.ones((size >> shift) + 1) for shift in reversed(shifts)
        }

    def __getitem__(self, position: int) -> float:
        product = 1.0
        for shift, factors in self._levels.items():
            product *= factors[position >> shift]
        return product

    def multiply_from(self, position: int, factor: float) -> None:
        """Multiply all values from `position` onward by `factor`."""
        for shift, factors in self._levels.items():
            node = position >> shift
            factors[
                node + (shift > 0) : self._children(node >> self._bits).stop
            ] *= factor

    def overwrite(self, start: int, stop: int, value: float) -> None:
        """Set all values in the half-open range [`start`, `stop`) to `value`."""
        for shift, factors in self._levels.items():
            if shift:
                # The two boundary nodes extend beyond the range, so push their factors down before resetting them.
                for node in {start >> shift, stop >> shift}:
                    self._levels[shift - self._bits][self._children(node)] *= factors[
                        node
                    ]
                factors[start >> shift : (stop >> shift) + 1] = 1.0
        self._levels[0][start:stop] = value

    def to_array(self) -> np.ndarray:
        """Return all values as a NumPy array."""
        positions = np.arange(self._size)
        return np.prod(
            [factors[positions >> shift] for shift, factors in self._levels.items()],
            axis=0,
        )

    def _children(self, node: int) -> slice:
        return slice(node << self._bits, (node + 1) << self._bits)
