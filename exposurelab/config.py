"""Study settings: the calendar, the horizon and the exclusion rules of one experiment."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc


def _utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@dataclass(frozen=True)
class StudyConfig:
    """Frozen settings of one study.

    The four instants split the study into a baseline period [baseline_start, experiment_start)
    and the experiment [experiment_start, experiment_end]; items published between
    experiment_start and enrolment_end are enrolled and observed for `horizon_days` days.
    """

    # Calendar of the study (UTC, microsecond precision as stored in the application database).
    baseline_start: dt.datetime = _utc("2020-03-17 20:37:53.449468")
    experiment_start: dt.datetime = _utc("2020-04-21 20:37:53.449468")
    enrolment_end: dt.datetime = _utc("2020-05-11 20:37:53.449468")
    experiment_end: dt.datetime = _utc("2020-05-26 20:37:53.449468")
    horizon_days: int = 14
    # Hosting service left out of the study, and the spam code that disqualifies an item.
    excluded_provider: int = 7
    spam_code: int = 2
    # Object types in the public-id registry.
    item_type: int = 47
    account_type: int = 18
    # Account public ids removed from the exposures (for example the study team).
    denylist: tuple[str, ...] = field(default_factory=tuple)
    # Divisor applied to the running download total before centring it.
    covariate_scale: float = 100.0

    def with_denylist(self, ids) -> "StudyConfig":
        return replace(self, denylist=tuple(ids or ()))

    def year_earlier(self) -> "StudyConfig":
        """The same calendar one year earlier, for year-over-year comparisons."""

        def back(t: dt.datetime) -> dt.datetime:
            return t.replace(year=t.year - 1)

        return replace(
            self,
            baseline_start=back(self.baseline_start),
            experiment_start=back(self.experiment_start),
            enrolment_end=back(self.enrolment_end),
            experiment_end=back(self.experiment_end),
        )

    @property
    def year(self) -> int:
        return self.experiment_start.year

    @property
    def window_seconds(self) -> int:
        """Length of an item's observation window in seconds."""
        return self.horizon_days * 86400


DEFAULT = StudyConfig()
