"""Planning assumptions shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Valid year range for column headers and revisions.
MIN_YEAR = 1900
MAX_YEAR = 2100

ELECTRICITY = "Electricity"
MMBTU_PER_KWH = 0.003412


@dataclass(frozen=True)
class Assumptions:
    """Model parameters not supplied by the input tables. Defaults to the standard household study.

    Attributes:
        first_year: Start of the horizon.
        last_year: End of the horizon, inclusive.
        base_year: The year in which initial saturations apply and adoption begins.
        stock_name: The stock type to model.
        excluded_demand: A demand excluded from the baseline because it is given in kWh.
        emission_factors: Emissions per MMBtu by fuel. Unlisted fuels contribute no emissions.
        adoption_rates: Market share gained each year by technology, for workbook runs.
        share_tolerance: Maximum deviation from 1 for the sum of a service's fuel shares.
    """

    first_year: int = 2025
    last_year: int = 2030
    base_year: int = 2025
    stock_name: str = "Residential Households"
    excluded_demand: str = "Residential Lighting"
    emission_factors: Mapping[str, float] = field(
        default_factory=lambda: {"Electricity": 3.5, "Natural Gas": 5.0}
    )
    adoption_rates: Mapping[str, float] = field(
        default_factory=lambda: {"Heat Pump Water Heater (50 gal)": 0.01}
    )
    share_tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not MIN_YEAR <= self.first_year <= self.last_year <= MAX_YEAR:
            raise ValueError(
                f"The horizon {self.first_year}-{self.last_year} must run forward "
                f"within {MIN_YEAR}-{MAX_YEAR}"
            )

    @property
    def years(self) -> range:
        """The years of the horizon."""
        return range(self.first_year, self.last_year + 1)

    @property
    def later_years(self) -> range:
        """The years of the horizon after the base year, for results that measure change."""
        if self.last_year <= self.base_year:
            raise ValueError(
                f"The horizon has no year after the base year {self.base_year}"
            )
        return range(max(self.base_year + 1, self.first_year), self.last_year + 1)

    def last_year_only(self) -> Assumptions:
        """Return a copy restricted to the last year, so that scans skip the other years."""
        return replace(self, first_year=self.last_year)


DEFAULTS = Assumptions()
