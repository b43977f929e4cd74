"""Models for demand, customer segmentation and retention, recommendations and expected salary.

Floating-point sums vary in their last digits depending on row order. Fitted parameters are
therefore rounded to :data:`PARAMETER_DECIMALS` before use, so that results are reproducible.
"""

PARAMETER_DECIMALS = 5
