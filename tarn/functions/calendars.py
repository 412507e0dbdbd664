"""Date expressions for months, three-month seasons and winters that cross the year boundary."""

from dataclasses import dataclass

from tarn.functions.numbers import literal

SEASON_NAMES = ("wint", "spr", "summ", "aut")


@dataclass(frozen=True)
class Calendar:
    """A division of the year into periods of `months` months, one of which ends in `end_month`."""

    months: int
    end_month: int = 12

    def period_end(self, day: str) -> str:
        """Return the last day of the period containing `day`."""
        if self.months == 1:
            return f"last_day({day})"
        months_left = f"pmod({self.end_month} - month({day}), {self.months})"
        return f"last_day(add_months({day}, {months_left}))"


MONTHS = Calendar(1)
QUARTERS = Calendar(3, end_month=3)
# Seasons that split the sampling year into early (May-July) and late (August-October) summer.
LAKE_SEASONS = Calendar(3, end_month=1)


def season_name(day: str, winter_start: int) -> str:
    """Return the three-month season name for `day`, with winter starting in month `winter_start`."""
    return (
        f"{literal(SEASON_NAMES)}[int(pmod(month({day}) - {winter_start}, 12) div 3)]"
    )


def in_months(day: str, first_month: int, last_month: int) -> str:
    """Check whether `day` is in the inclusive month range, which may cross the year boundary."""
    return (
        f"(pmod(month({day}) - {first_month}, 12) <= {(last_month - first_month) % 12})"
    )


def winter_year(day: str, first_month: int) -> str:
    """Return the end year of the 12-month period that starts in `first_month` and contains `day`."""
    return f"(year({day}) + int(month({day}) >= {first_month}))"


def month_index(day: str) -> str:
    """Return a sequential month index for computing differences in calendar months."""
    return f"(year({day}) * 12 + month({day}))"
