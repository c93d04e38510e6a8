"""Column expressions used by the operators (no Python UDFs)."""

from armature.functions.columns import (
    clean_label,
    encode_flag,
    hash_uniform,
    poisson1_draw,
    ratio_half_up,
    safe_div,
    seconds_between,
    utc_date,
)
from armature.functions.stats import chi2_sf, erfc, norm_cdf, norm_ppf, norm_sf, two_sided_p

__all__ = [
    "chi2_sf",
    "clean_label",
    "encode_flag",
    "erfc",
    "hash_uniform",
    "norm_cdf",
    "norm_ppf",
    "norm_sf",
    "poisson1_draw",
    "ratio_half_up",
    "safe_div",
    "seconds_between",
    "two_sided_p",
    "utc_date",
]
