"""Column-expression helpers: clamps, bands, weighted means and premium loads."""

from tarifa.functions.columns import (
    apply_load,
    band,
    clamp,
    differs,
    floor_at,
    in_domain,
    keyed_digest,
    nan_to_null,
    premium_load,
    range_band,
    ratio,
    truncate_to_long,
    weighted_mean,
)

__all__ = [
    "apply_load",
    "band",
    "clamp",
    "differs",
    "floor_at",
    "in_domain",
    "keyed_digest",
    "nan_to_null",
    "premium_load",
    "range_band",
    "ratio",
    "truncate_to_long",
    "weighted_mean",
]
