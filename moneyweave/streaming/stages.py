"""The stateful stages of the live enrichment, as Spark stateful processors.

Rows of one wide shape (``EVENT``) pass through four keyed stages. Times are plain
numbers and carry no watermark column, so Spark never drops a late row; a stage reads
the watermark itself. Zero means that some topic has sent nothing yet: nothing is late
then, and nothing is due.

The state each stage keeps, by variable name:

``handled``  ranges of offsets already handled, per topic partition and block of offsets
``recent``   when each money event was last delivered, for the time of the dedup
``starts``   session starts until they expire
``waiting``  money whose event time the watermark has not reached
``pending``  money that no session start serves yet
``patches``  profile changes the watermark has not reached
``profile``  each user's profile, with the place in time of each value
``seen``     the money types each user has had
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

EVENT = (
    "kind string, topic string, kafka_partition int, kafka_offset bigint, arrived_us bigint, event_ms bigint, "
    "id string, user_id string, session_id string, amount decimal(38,9), currency string, "
    "closing_balance decimal(38,9), money_type string, is_old_money_event boolean, country string, birth_year string, "
    "route string, late_at_ms bigint"
)
PROFILED = EVENT + ", resident_country_code string, has_profile boolean, first_occurrence boolean"
FIELDS = [field.split()[0] for field in EVENT.split(", ")]
EVENT_ROW = Row(*FIELDS)
MONEY, START, PATCH = "money", "start", "patch"


def changed(row: Row, **values) -> Row:
    return Row(**{**row.asDict(), **values})


def arrival(row: Row) -> tuple:
    return row.arrived_us, row.kafka_partition, row.kafka_offset


def stored(state) -> list[tuple]:
    return [tuple(values) for values in state.get()]


def stored_events(state) -> list[Row]:
    return [EVENT_ROW(*values) for values in state.get()]


def store(state, rows: list, before: list) -> None:
    """Replaces a list that has changed, or forgets it when it has become empty."""
    if rows == before:
        return
    if rows:
        state.put([tuple(row) for row in rows])
    else:
        state.clear()


class Stage(StatefulProcessor):
    """A processor that handles new rows, and rows whose time has come, in the same way.

    A key with new rows handles what is due along with them, so its timers need no second visit.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.visited: set[tuple] = set()  # in this micro-batch

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        self.visited.add(tuple(key))
        yield from self.advance(key, list(rows), timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if tuple(key) not in self.visited:
            self.visited.add(tuple(key))
            yield from self.advance(key, [], timerValues.getCurrentWatermarkInMs())

    def wake(self, times: list[int], watermark: int) -> None:
        """Asks to be called again once the watermark reaches the first of these times after it."""
        later = [time for time in times if time > watermark]
        if later:
            self.handle.registerTimer(min(later))

    def advance(self, key, rows: list[Row], watermark: int) -> Iterator[Row]:
        raise NotImplementedError

    def close(self) -> None:
        pass


class HandleOnce(Stage):
    """Lets each offset of a topic partition through once, however often it is read.

    With ``kinds``, only rows of these kinds go on; the others' offsets are remembered too.
    """

    def __init__(self, kinds: tuple[str, ...] | None = None) -> None:
        self.kinds = kinds

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.handled = handle.getListState("handled", "first bigint, last bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        """Rows go on as they come: a long history read at once is never held, only its offsets are."""
        before = stored(self.handled)
        fresh: set[int] = set()
        for row in rows:
            offset = row.kafka_offset
            if offset in fresh or any(first <= offset <= last for first, last in before):
                continue
            fresh.add(offset)
            if self.kinds is None or row.kind in self.kinds:
                yield row
        spans: list[tuple[int, int]] = []
        for first, last in sorted(before + [(o, o) for o in fresh]):
            if spans and first <= spans[-1][1] + 1:
                spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
            else:
                spans.append((first, last))
        store(self.handled, spans, before)


class DropRepeats(Stage):
    """Drops money delivered again within ``ttl_ms`` of its last delivery, and marks money behind the watermark as late.

    Events are dealt to shards; a shard remembers the deliveries of the last ``ttl_ms`` only.
    """

    def __init__(self, ttl_ms: int) -> None:
        self.ttl_us = ttl_ms * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.recent = handle.getListState("recent", "user_id string, id string, arrived_us bigint")

    def advance(self, key, rows: list[Row], watermark: int) -> Iterator[Row]:
        yield from (row for row in rows if row.kind != MONEY)
        money = sorted((row for row in rows if row.kind == MONEY), key=arrival)
        if not money:
            return
        before = stored(self.recent)
        last = {(user_id, event_id): at for user_id, event_id, at in before}
        for row in money:
            previous = last.get((row.user_id, row.id))
            last[row.user_id, row.id] = row.arrived_us
            if previous is None or row.arrived_us >= previous + self.ttl_us:
                yield changed(row, late_at_ms=watermark if row.event_ms < watermark else None)
        newest = max(last.values())
        store(self.recent, [(*event, at) for event, at in last.items() if at > newest - self.ttl_us], before)


class JoinSessions(Stage):
    """Gives money the country of the session start in force once the watermark reaches it.

    Late and old money goes to the lookup, and money without a session passes. Money that no start
    serves stays pending until one arrives. A start leaves the state ``ttl_ms`` after it, when it has
    served all money it can.
    """

    def __init__(self, ttl_ms: int) -> None:
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.starts = handle.getListState(
            "starts", "started_ms bigint, arrived_us bigint, kafka_partition int, kafka_offset bigint, user_id string, country string"
        )
        self.waiting, self.pending = handle.getListState("waiting", EVENT), handle.getListState("pending", EVENT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if not key[0].startswith("#"):
            yield from super().handleInputRows(key, rows, timerValues)
            return
        for row in rows:  # not held by a session
            lookup = row.late_at_ms is not None or row.is_old_money_event
            yield row if row.kind != MONEY else changed(row, route="lookup" if lookup else "no_session")

    def in_force(self, starts: list[tuple], time: int) -> tuple[str, str] | None:
        """How a start serves money of this time, and its country. ``starts`` are sorted by time and arrival."""
        before = [start for start in starts if start[0] <= time]
        if before and time <= before[-1][0] + self.ttl_ms:
            return "matched", before[-1][-1]
        after = [start for start in starts if start[0] > time]
        if after:
            return "starts_later", [start for start in after if start[0] == after[0][0]][-1][-1]
        return None

    def advance(self, key, rows: list[Row], watermark: int) -> Iterator[Row]:
        new_starts = [(r.event_ms, *arrival(r), r.user_id, r.country) for r in rows if r.kind == START]
        old_starts, old_waiting, pending = stored(self.starts), stored_events(self.waiting), stored_events(self.pending)
        starts = sorted({*old_starts, *new_starts})
        waiting = old_waiting + [row for row in rows if row.kind == MONEY]
        due = [row for row in waiting if row.event_ms <= watermark]
        unserved = [] if new_starts else list(pending)
        for row in due + (pending if new_starts else []):
            found = self.in_force(starts, row.event_ms)
            if found:
                yield changed(row, route=found[0], country=found[1])
            else:
                unserved.append(row)
        alive = [start for start in starts if start[0] + self.ttl_ms > watermark]
        held = [row for row in waiting if row.event_ms > watermark]
        store(self.starts, alive, old_starts)
        store(self.waiting, held, old_waiting)
        store(self.pending, unserved, pending)
        self.wake([row.event_ms for row in held] + [start[0] + self.ttl_ms for start in alive], watermark)


class JoinProfiles(Stage):
    """Gives money its user's profile and tells the first money of each type.

    On-time money and profile changes are handled in event-time order as the watermark reaches them,
    money first at equal times. Late money takes the profile known from earlier micro-batches up to the
    watermark, at once. Emitted money is never corrected.

    Users are dealt to shards. What waits for the watermark is read a shard at a time, a profile only
    when its user has something to handle.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        values = "birth_ms bigint, birth_id string, birth_year string, country_ms bigint, country_id string, country string"
        self.profile = handle.getMapState("profile", "user_id string", values)
        self.seen = handle.getMapState("seen", "user_id string", "money_types array<string>")
        self.patches = handle.getListState("patches", EVENT)
        self.waiting = handle.getListState("waiting", EVENT)

    @staticmethod
    def folded(profile: tuple, patch: Row) -> tuple:
        """The profile after a change; per attribute the value with the greatest (time, id) stays."""
        birth, country = profile[:3], profile[3:]
        place = (patch.event_ms, patch.id)
        if patch.birth_year is not None and (birth[0] is None or place >= birth[:2]):
            birth = (*place, patch.birth_year)
        if patch.country is not None and (country[0] is None or place >= country[:2]):
            country = (*place, patch.country)
        return birth + country

    def advance(self, key, rows: list[Row], watermark: int) -> Iterator[Row]:
        earlier, old_waiting = stored_events(self.patches), stored_events(self.waiting)
        known, late, due = defaultdict(list), defaultdict(list), defaultdict(list)
        for patch in earlier:
            if patch.event_ms <= watermark:
                known[patch.user_id].append(patch)
        held, left = [], []
        for row in earlier + old_waiting + rows:
            if row.late_at_ms is not None:
                late[row.user_id].append(row)
            elif row.event_ms <= watermark:
                due[row.user_id].append(row)
            else:
                (left if row.kind == PATCH else held).append(row)
        for user_id in {**due, **late}:
            yield from self.serve(user_id, known[user_id], late[user_id], due[user_id])
        store(self.waiting, held, old_waiting)
        store(self.patches, left, earlier)
        self.wake([row.event_ms for row in held + left], watermark)

    def serve(self, user_id: str, known: list[Row], late: list[Row], due: list[Row]) -> Iterator[Row]:
        """One user's late money, with the changes ``known`` from earlier micro-batches, and all that is due."""
        profile = at_watermark = tuple(self.profile.getValue((user_id,)) or (None,) * 6)
        for patch in known:
            at_watermark = self.folded(at_watermark, patch)
        served = [(row, at_watermark) for row in late]
        for row in sorted(due, key=lambda r: (r.event_ms, r.kind == PATCH, r.id, arrival(r))):
            if row.kind == PATCH:
                profile = self.folded(profile, row)
            else:
                served.append((row, profile))
        if served:
            before = set((self.seen.getValue((user_id,)) or ([],))[0])
            seen = set(before)
            for row, has in sorted(served, key=lambda s: (s[0].event_ms, s[0].id, arrival(s[0]))):
                first = row.money_type not in seen
                seen.add(row.money_type)
                yield changed(
                    row, birth_year=has[2], resident_country_code=has[5],
                    has_profile=has[2] is not None or has[5] is not None, first_occurrence=first,
                )
            if seen != before:
                self.seen.updateValue((user_id,), (list(seen),))
        if any(row.kind == PATCH for row in due):
            self.profile.updateValue((user_id,), profile)
