"""Sessions of events that may arrive in any order, however late.

A session is a longest run of one user's events in which each comes less than
a given gap after the one before. No watermark can close a session, since a
late event may still start, extend or join some. So the state keeps each user's
sessions, not their events, and every micro-batch merges its events into them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SESSIONS = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, event_count long"
Session = tuple[int, int, int]


def merged(sessions: Iterable[Session], times: Iterable[int], gap: int) -> list[Session]:
    """Sessions (start, end, events) after events at ``times`` have joined them, in order."""
    found: list[Session] = []
    for start, end, events in sorted([*sessions, *((time, time, 1) for time in times)]):
        if found and start - found[-1][1] < gap:
            first, last, before = found.pop()
            start, end, events = first, max(last, end), before + events
        found.append((start, end, events))
    return found


def changed_sessions(events: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Stateful: the sessions that changed in a micro-batch, from a stream of (event_id, user_id, ts).

    A session that got an earlier start or joined another is taken back by a row
    with its old start and no events. Copies of an event count once; their ids
    are remembered for good. Rows without a user or time are left out.
    """
    width = gap // dt.timedelta(microseconds=1)

    def update(user: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = list(zip(*state.get, strict=True)) if state.exists else []
        times = pd.concat([batch["ts"] for batch in batches]).astype("datetime64[us]").astype("int64")
        after = merged(before, times.tolist(), width)
        state.update(tuple([list(column) for column in zip(*after, strict=True)]))
        starts = {session[0] for session in after}
        rows = sorted(set(after) - set(before)) + [(start, start, 0) for start, _, _ in before if start not in starts]
        changed = pd.DataFrame(rows, columns=["session_start", "session_end", "event_count"])
        for column in ("session_start", "session_end"):
            changed[column] = pd.to_datetime(changed[column], unit="us")
        changed.insert(0, "user_id", user[0])
        yield changed

    once = events.dropna(subset=["user_id", "ts"]).dropDuplicates(["event_id", "user_id", "ts"])
    return once.select("user_id", "ts").groupBy("user_id").applyInPandasWithState(
        update, SESSIONS, "starts array<long>, ends array<long>, events array<long>", "update", GroupStateTimeout.NoTimeout
    )
