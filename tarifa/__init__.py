"""tarifa: motor-insurance pricing on Spark.

From raw policy and claim extracts it builds cleaned, banded model points in
two preparation profiles, reports on data quality, fits Poisson, Gamma and
Tweedie GLMs as distributed jobs, scores every policy, and publishes rating
factors, segment and lift reports, scenario premiums and batch quotes.
"""

__version__ = "0.1.0"
