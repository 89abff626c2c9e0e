"""Custom stateful processing of the marker stream, as an example of ``KeyedLogic``."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import Any

from weirline.plans.markers.parse import END, START
from weirline.streaming.keyed import KeyContext, KeyedLogic

LEASE_DURATION = timedelta(minutes=30)


class LeasedAttemptTracker(KeyedLogic):
    """Tracks each task attempt from its START to its outcome.

    A START acquires a lease, and other markers for the key, such as PING, renew it. The attempt is
    ``finished`` by an END, ``restarted`` by another START, or ``lost`` when its lease expires.
    """

    output_schema = "key STRING, start_seq BIGINT, start_ts TIMESTAMP_NTZ, renewals BIGINT, end_ts TIMESTAMP_NTZ, outcome STRING"
    restarts_when = f"marker IN ('{START}', '{END}')"

    def __init__(self, lease: timedelta = LEASE_DURATION):
        self.lease = lease

    def on_row(self, row: Any, context: KeyContext) -> Iterator[tuple]:
        if context.state and row.marker in (START, END):
            yield self._close(
                context, row.ts, "finished" if row.marker == END else "restarted"
            )
        if row.marker == START:
            context.state = (row.seq, row.ts, 0)
        elif context.state:
            start_seq, start_ts, renewals = context.state
            context.state = (start_seq, start_ts, renewals + 1)
        context.timers = {row.ts + self.lease} if context.state else set()

    def on_timer(self, timestamp: datetime, context: KeyContext) -> Iterator[tuple]:
        yield self._close(context, timestamp, "lost")

    @staticmethod
    def _close(context: KeyContext, end_ts: datetime, outcome: str) -> tuple:
        attempt, context.state = context.state, None
        return (*context.key, *attempt, end_ts, outcome)
