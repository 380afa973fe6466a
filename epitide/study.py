"""Study period and parameters shared by all surveillance analyses."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Study:
    """The time range and parameters of an analysis.

    Attributes:
        first_year: The first valid year. Earlier cases are invalid.
        last_year: The current year, used for model testing, rankings and alert zones. Later
            cases are invalid.
        outbreak_years: Outlier years that are excluded from baselines.
        baseline_length: Number of non-outbreak years in the baseline of an endemic channel.
        backtest_length: Number of years in a backtest, ending with the current year.
        leading_regions: Number of most affected regions used as a proxy for national climate.
        baseline_before: Exclusive end year of the current baseline. Defaults to the current year.
    """

    first_year: int = 2000
    last_year: int = 2024
    outbreak_years: tuple[int, ...] = (2017, 2023)
    baseline_length: int = 7
    backtest_length: int = 6
    leading_regions: int = 5
    baseline_before: int | None = None

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} is after last_year {self.last_year}"
            )
        if min(self.baseline_length, self.backtest_length, self.leading_regions) < 1:
            raise ValueError(
                "baseline_length, backtest_length and leading_regions must be >= 1"
            )

    @property
    def years(self) -> range:
        """All valid years."""
        return range(self.first_year, self.last_year + 1)

    @property
    def recent_years(self) -> list[int]:
        """The previous year and the current year."""
        return [self.last_year - 1, self.last_year]

    @property
    def backtest_start(self) -> int:
        """The first year that a backtest predicts."""
        return self.last_year - self.backtest_length + 1

    def baseline_years(self, year: int | None = None) -> list[int]:
        """Return the latest non-outbreak years before ``year``, ascending. Defaults to the current baseline."""
        year = year or self.baseline_before or self.last_year
        candidate_years = range(
            year - self.baseline_length - len(self.outbreak_years), year
        )
        return [y for y in candidate_years if y not in self.outbreak_years][
            -self.baseline_length :
        ]

    def moved_to(self, year: int) -> Study:
        """Return a copy with ``year`` as the current year and the baseline unchanged."""
        return replace(
            self, last_year=year, baseline_before=self.baseline_before or self.last_year
        )

    def next_season(self) -> Study:
        """Return a copy extended to the next year, whose reports are still arriving."""
        return replace(self, last_year=self.last_year + 1)


DEFAULT_STUDY = Study()
