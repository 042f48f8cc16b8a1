"""Building energy and emissions planning on Apache Spark, for many studies at once."""

from hearthcast.assumptions import DEFAULTS, Assumptions

__all__ = ["DEFAULTS", "Assumptions"]
