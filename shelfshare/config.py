"""Report parameters.

The reports have no hidden clock: one ``as_of`` date per run drives every
window and label, so a refresh is reproducible and can be re-run for a past
week.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by every report of one refresh.

    as_of       run date; closed months end before its month, year-to-date
                windows cover months 1 .. month(as_of) - 1.
    years       calendar years compared by the share reports.
    start       first day of the detail report.
    country     marketplace country whose sales form the denominators.
    portfolios  manufacturer/category/country keys of the brand side.
    channels    sales channels of the published channel-share reports.
    """

    as_of: date
    years: tuple[int, ...]
    start: date
    country: str
    portfolios: tuple[str, ...]
    channels: tuple[str, ...] = ("GROCERY", "CONVENIENCE")
    categories: tuple[str, ...] = field(
        default=("Bars", "Cereal", "Fruit Snacks", "Yogurt"))

    def with_as_of(self, as_of: date, years: tuple[int, ...] | None = None) -> "ReportConfig":
        return replace(self, as_of=as_of, years=years if years is not None else self.years)

    @property
    def prev_year(self) -> int:
        return min(self.years)

    @property
    def curr_year(self) -> int:
        return max(self.years)


# Parameters of the published weekly report set.
PUBLISHED = ReportConfig(
    as_of=date(2025, 9, 17),
    years=(2024, 2025),
    start=date(2024, 1, 1),
    country="Northland",
    portfolios=("FOODSNACKS_NL",),
)
