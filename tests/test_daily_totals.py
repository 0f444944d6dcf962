"""State of the daily totals: one update for a station's month, days as they change."""

from __future__ import annotations

from datetime import date

import pandas as pd

from velocast.streaming import daily_totals


class State:
    """Holds what an update stores, as Spark does between batches."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def records(*rows):
    return pd.DataFrame(rows, columns=["hour", "loaded_at", "rec_id", "count"]).assign(
        system_id=3, loaded_at=lambda df: pd.to_datetime(df["loaded_at"]))


def test_a_month_is_updated_at_once_and_emits_changed_days():
    state = State()

    def update(*rows):
        got = pd.concat(daily_totals._update((7, date(2024, 2, 1)), iter([records(*rows)]), state))
        return [tuple(r) for r in got[["day", "hours", "rentals"]].itertuples(index=False)]

    assert update((0, "2024-02-01 03:00", 1, 5), (1, "2024-02-01 04:00", 2, 6), (25, "2024-02-02 04:00", 3, 9)) == [
        (date(2024, 2, 1), 2, 11), (date(2024, 2, 2), 1, 9)]
    # A correction of the first hour, and an older record that changes nothing.
    assert update((0, "2024-02-03 03:00", 8, 50), (1, "2024-02-01 03:30", 9, 60)) == [(date(2024, 2, 1), 2, 56)]
