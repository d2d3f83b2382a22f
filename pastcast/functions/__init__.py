from pastcast.functions.series import (
    array_sum,
    array_sum_sq,
    deviation_norm,
    dot,
    minmax_scaled,
    pearson_from_parts,
    truncate6,
    yyyymmdd,
)

__all__ = [
    "array_sum",
    "array_sum_sq",
    "deviation_norm",
    "dot",
    "minmax_scaled",
    "pearson_from_parts",
    "truncate6",
    "yyyymmdd",
]
