"""Parameters of one scheduled run.

The clock, run id and run date are inputs rather than calls to the system clock, so that a replayed
run writes exactly what the first attempt wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc


@dataclass(frozen=True)
class RunParams:
    """What a run needs to know about itself.

    ``now`` stamps ``creation_datetime``; ``wall_clock`` (HHmmss) stamps ``datahub_ts``; ``today``
    is the last landing day discovery may look at.
    """

    run_id: str = "run-0001"
    now: dt.datetime = field(default_factory=lambda: dt.datetime(2024, 7, 1, tzinfo=UTC))
    wall_clock: str = "120000"
    today: dt.date = dt.date(2024, 6, 30)
    hwm_type: str = "datahub"

    def __post_init__(self):
        if self.now.tzinfo is None:
            raise ValueError("RunParams.now must carry a time zone")
        if len(self.wall_clock) != 6 or not self.wall_clock.isdigit():
            raise ValueError("RunParams.wall_clock must be HHmmss")


DEFAULT_RUN = RunParams()
