"""Logistic mixing of bit predictions from multiple contexts (based on Mahoney, 2005), vectorised over events.

An *event* is a target byte and its preceding bytes packed into one integer, with the target most significant. Its
eight bits are predicted sequentially. Each context order looks up the bit counts for its context. A mixer sums
their log-odds using weights gated by evidence level, and an adaptive probability map (APM) refines the result.
"""

from dataclasses import dataclass

import numpy as np

from windrow.llm.texts import LOW_BYTE_MASKS

_EVIDENCE_LEVELS = 16
_PSEUDO_COUNT = 0.3
# For each bit prefix of the target byte, the APM has a knot at every integer log-odds value up to this magnitude.
_MAP_RANGE = 12
_KNOTS = 2 * _MAP_RANGE + 2
_MIXER_RATE, _MAP_RATE = 0.05, 0.02
_BIT_SHIFTS = np.arange(7, -1, -1, dtype=np.int32)


@dataclass(frozen=True)
class Contexts:
    """Context orders 0 to `max_order`. Keys encode the order, context bytes and bit prefix, so they never collide."""

    max_order: int

    def locate(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return target bits and their prefixes, indexed by (event, bit), and context keys by (order, event, bit)."""
        with_sentinel = (events >> 8 * self.max_order).astype(np.int32)[:, None] | 256
        bits = with_sentinel >> _BIT_SHIFTS & 1
        prefixes = with_sentinel >> _BIT_SHIFTS + 1
        orders = np.arange(self.max_order + 1, dtype=np.uint64)[:, None]
        contexts = events >> 8 * (self.max_order - orders) & LOW_BYTE_MASKS[orders]
        base_keys = ((contexts | 1 << 8 * orders) << 8).astype(np.int64)
        return bits, prefixes, base_keys[:, :, None] | prefixes


def log_odds_and_evidence(
    zeros: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert bit counts to the smoothed log-odds of a 1 bit and an evidence level (the log2-bucketed total count)."""
    evidence = np.minimum(np.frexp(zeros + ones)[1], _EVIDENCE_LEVELS - 1).astype(
        np.uint8
    )
    return (
        np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)).astype(np.float32),
        evidence,
    )


class Mixer:
    """Gated logistic mixer. The `parameters` vector holds the mixer weights followed by the APM knot values."""

    def __init__(self, n_inputs: int):
        self._map_start = n_inputs * _EVIDENCE_LEVELS**2
        self.parameters = np.zeros(self._map_start + 256 * _KNOTS, np.float32)
        self.parameters[: self._map_start] = 1 / n_inputs
        self.uses = np.zeros(len(self.parameters))
        self._squared_gradients = np.ones(len(self.parameters))

    def costs(
        self,
        bits: np.ndarray,
        prefixes: np.ndarray,
        log_odds: np.ndarray,
        evidence: np.ndarray,
    ) -> np.ndarray:
        """Return the code length, in bits, of each event's target byte."""
        refined = self._refine(self._mix(log_odds, evidence)[1], prefixes)[2]
        neg_margin = np.where(bits, -refined, refined)
        return (np.maximum(neg_margin, 0) + np.log1p(np.exp(-np.abs(neg_margin)))).sum(
            axis=1, dtype=np.float64
        ) / np.log(2)

    def learn(
        self,
        bits: np.ndarray,
        prefixes: np.ndarray,
        log_odds: np.ndarray,
        evidence: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Take one AdaGrad step on a batch of events, weighted by `counts`."""
        gates, mixed = self._mix(log_odds, evidence)
        knots, upper_weight, refined = self._refine(mixed, prefixes)
        counts = np.broadcast_to(counts[:, None], bits.shape)
        mixer_error, map_error = (
            (bits - (1 + np.tanh(logit / 2)) / 2) * counts for logit in (mixed, refined)
        )

        indices = np.concatenate([gates, [knots, knots + 1]])
        partials = np.concatenate(
            [
                mixer_error * log_odds,
                [map_error * (1 - upper_weight), map_error * upper_weight],
            ]
        )
        gradient = np.bincount(indices.ravel(), partials.ravel(), len(self.parameters))
        self._squared_gradients += gradient**2
        learning_rates = np.where(
            np.arange(len(gradient)) < self._map_start, _MIXER_RATE, _MAP_RATE
        )
        self.parameters += learning_rates * gradient / np.sqrt(self._squared_gradients)
        self.uses += np.bincount(indices.ravel(), minlength=len(self.parameters))

    def _mix(
        self, log_odds: np.ndarray, evidence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mix the log-odds, selecting each order's weight by its own evidence level and that of the highest order."""
        offsets = np.arange(0, self._map_start, _EVIDENCE_LEVELS**2)[:, None, None]
        gates = offsets + (evidence[-1] * _EVIDENCE_LEVELS + evidence)
        return gates, (self.parameters[gates] * log_odds).sum(axis=0)

    def _refine(
        self, mixed: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pos = np.clip(mixed, -_MAP_RANGE, _MAP_RANGE) + _MAP_RANGE
        knots = self._map_start + prefixes * _KNOTS + pos.astype(np.int64)
        upper_weight = pos - np.floor(pos)
        correction = (
            self.parameters[knots] * (1 - upper_weight)
            + self.parameters[knots + 1] * upper_weight
        )
        return knots, upper_weight, mixed + correction
