"""Anomaly shapes, defined as Column expressions.

The base price of a shape is the price at its start. A shape overwrites the prices on [start, stop)
with multiples of the base price, and may then rescale all later prices so that the price at `stop`
equals a target level. To add a shape, subclass `Shape` and pass it in the `shapes` of `apply_scenario`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

from tickweave.functions.evaluation import bind
from tickweave.functions.prices import linspace_value


class Spec:
    """Expose the fields of a spec struct as Columns: `pos`, the series length `n` and every parameter.

    Within `Shape.price`, the resolved `start` and `stop` are also available.
    """

    def __init__(self, struct: Column) -> None:
        self._struct = struct

    def __getattr__(self, name: str) -> Column:
        if name.startswith("_"):
            raise AttributeError(name)
        return vars(self).setdefault(name, self._struct[name])


class Shape:
    """Base class for an anomaly kind. By default it spans `duration` rows, truncated at the end of the series.

    `defaults` maps each of the shape's parameters to the value used when a spec omits it.
    """

    label_type: str
    defaults: Mapping[str, float] = {}

    def last_position(self, spec: Spec) -> Column:
        """Return the maximum valid `pos`."""
        return spec.n - 1

    def fits(self, spec: Spec) -> Column | bool:
        """Return whether the series is long enough for the part of the shape that cannot be truncated."""
        return True

    def start(self, spec: Spec) -> Column:
        """Return the position of the base price, where the shape, its volume change and its label begin."""
        return spec.pos

    def stop(self, spec: Spec) -> Column:
        """Return the exclusive end of the overwritten prices, at most `n`."""
        return least(spec.pos + spec.duration, spec.n)

    def price(self, spec: Spec, step: Column) -> Column | float:
        """Return the price `step` rows after the start, as a multiple of the base price."""
        return 1.0

    def level(self, spec: Spec) -> Column | float | None:
        """Return the base price multiple at which the series resumes, or None to leave later prices unchanged."""
        return None

    def volume_factor(self, spec: Spec) -> Column | float:
        """Return the multiplier applied to volumes on [start, volume_stop)."""
        return 1.0

    def volume_stop(self, spec: Spec) -> Column:
        """Return the exclusive end of the scaled volumes."""
        return self.label_stop(spec)

    def label_stop(self, spec: Spec) -> Column:
        """Return the exclusive end of the label."""
        return self.stop(spec)


# Built-in shapes. Each defines its label type, default parameters and volume factor.


class Gap(Shape):
    """A permanent price jump of `pct`."""

    label_type = "gap_spike"
    defaults = {"pct": 0.5}

    def stop(self, spec):
        return spec.pos

    def level(self, spec):
        return 1 + spec.pct

    def volume_factor(self, spec):
        return 8.0

    def label_stop(self, spec):
        return spec.pos + 1


class FatFinger(Shape):
    """A single tick mispriced by `pct`: too low at an even position, too high at an odd one."""

    label_type = "fat finger"
    defaults = {"pct": 0.15}

    def stop(self, spec):
        return spec.pos + 1

    def price(self, spec, step):
        return 1 + _alternating_sign(spec.pos) * spec.pct

    def level(self, spec):
        return 1.0

    def volume_factor(self, spec):
        return 15.0


class LiquidityHalt(Shape):
    """A constant price with near-zero volume. The label is not truncated at the end of the series."""

    label_type = "liquidity_halt"
    defaults = {"duration": 15}

    def volume_factor(self, spec):
        return 0.02

    def label_stop(self, spec):
        return spec.pos + spec.duration


class SpoofingOscillation(Shape):
    """Prices that alternate below and above the base price."""

    label_type = "spoofing_oscillation"
    defaults = {"duration": 10, "amplitude_pct": 0.05, "vol_mult": 5.0}

    def price(self, spec, step):
        return 1 + _alternating_sign(step) * spec.amplitude_pct

    def level(self, spec):
        return 1.0

    def volume_factor(self, spec):
        return spec.vol_mult


class ClosingImbalance(Shape):
    """A permanent run-up of `magnitude` that ends just before `pos`."""

    label_type = "closing_balance"
    defaults = {"duration": 10, "magnitude": 0.05, "vol_mult": 5.0}

    def last_position(self, spec):
        return spec.n

    def start(self, spec):
        return greatest(spec.pos - spec.duration, lit(0))

    def stop(self, spec):
        return spec.pos

    def price(self, spec, step):
        return linspace_value(1.0, self.level(spec), step, spec.stop - spec.start)

    def level(self, spec):
        return 1 + spec.magnitude

    def volume_factor(self, spec):
        return spec.vol_mult


class Swing(Shape):
    """A linear price move over `duration` rows, followed by a partial linear reversal.

    Near the end of the series, the reversal is compressed into the remaining rows.
    """

    shortest_way_back = 1

    def turn(self, spec: Spec) -> Column:
        """Return the price at the turning point, as a multiple of the base price."""
        raise NotImplementedError

    def undone(self, spec: Spec) -> Column:
        """Return the fraction of the initial move that is reversed."""
        raise NotImplementedError

    def fits(self, spec):
        return spec.duration <= spec.n - spec.pos

    def stop(self, spec):
        reversal_rows = greatest(spec.duration, lit(self.shortest_way_back))
        return least(spec.pos + spec.duration + reversal_rows, spec.n)

    def price(self, spec, step):
        turn_price = self.turn(spec)
        move_rows = spec.duration
        reversal = linspace_value(
            turn_price,
            self.level(spec),
            step - move_rows,
            spec.stop - spec.start - move_rows,
        )
        return when(
            step < move_rows, linspace_value(1.0, turn_price, step, move_rows)
        ).otherwise(reversal)

    def level(self, spec):
        turn_price = self.turn(spec)
        return turn_price + (1 - turn_price) * self.undone(spec)


class MomentumIgnition(Swing):
    """A run-up on high volume, followed by a partial reversal on normal volume."""

    label_type = "momentum_ignition"
    defaults = {"duration": 10, "magnitude": 0.05, "reversal_fac": 0.75}

    def turn(self, spec):
        return 1 + spec.magnitude

    def undone(self, spec):
        return spec.reversal_fac

    def volume_factor(self, spec):
        return 4.0

    def volume_stop(self, spec):
        return spec.pos + spec.duration


class Flash(Swing):
    """A sharp price swing with high volume throughout."""

    shortest_way_back = 3

    def undone(self, spec):
        return spec.recover_by

    def volume_factor(self, spec):
        return 6.0


class FlashCrash(Flash):
    """A price drop of `drop_pct`, followed by a partial recovery."""

    label_type = "flash_crash"
    defaults = {"duration": 50, "drop_pct": 0.45, "recover_by": 0.75}

    def turn(self, spec):
        return 1 - spec.drop_pct


class FlashSpike(Flash):
    """A price rise of `spike_pct`, followed by a partial reversal."""

    label_type = "flash_spike"
    defaults = {"duration": 50, "spike_pct": 0.45, "recover_by": 0.75}

    def turn(self, spec):
        return 1 + spec.spike_pct


Shapes = Mapping[str, Shape]

SHAPES: Shapes = {
    "flash_crash": FlashCrash(),
    "flash_spike": FlashSpike(),
    "gap": Gap(),
    "liquidity_halt": LiquidityHalt(),
    "momentum_ignition": MomentumIgnition(),
    "spoofing_oscillation": SpoofingOscillation(),
    "fat_finger": FatFinger(),
    "closing_imbalance": ClosingImbalance(),
}


def only(*kinds: str) -> Shapes:
    """Return the built-in shapes for the given kinds."""
    return {kind: SHAPES[kind] for kind in kinds}


def dispatch_by_kind(
    shapes: Shapes, spec_struct: Column, build_expr: Callable[[Shape, Spec], object]
) -> Column:
    """Evaluate `build_expr(shape, spec)` for the shape matching a spec's `kind`; null for an unknown kind or null spec.

    The dispatch runs inside a lambda. Inlining every shape would make the enclosing generated
    method too large for the JVM to compile, which slows down every row.
    """

    def build_case_expr(bound_struct: Column) -> Column:
        spec = Spec(bound_struct)
        case_expr = when(lit(False), None)
        for kind, shape in shapes.items():
            case_expr = case_expr.when(spec.kind == kind, build_expr(shape, spec))
        return case_expr

    return when(spec_struct.isNotNull(), bind(spec_struct, build_case_expr))


def relative_price(shapes: Shapes, struct: Column, position: Column) -> Column:
    """Return a spec's price at `position` as a multiple of its base price, or null for a null spec."""
    return dispatch_by_kind(
        shapes, struct, lambda shape, spec: shape.price(spec, position - spec.start)
    ).cast("double")


def _alternating_sign(number: Column) -> Column:
    return 2 * (number % 2) - 1
