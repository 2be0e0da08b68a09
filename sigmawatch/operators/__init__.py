"""Building blocks of the sliding-window sigma detector and data-quality views."""
