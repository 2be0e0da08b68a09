"""Column expressions shared by the operators."""

from sigmawatch.functions.hashing import hash_parts
from sigmawatch.functions.numeric import round_half_up, sample_sd

__all__ = ["hash_parts", "round_half_up", "sample_sd"]
