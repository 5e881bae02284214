"""Keyed state shared by the transaction and changelog streams.

Redelivered copies are dropped by transaction_id first. Transactions and
changes then meet in one operator that keeps state for each customer_id: a
change takes effect at its updated_at, a transaction at its arrival, a change
first at equal instants. Changes emit nothing; each transaction emits one row
with its exact rolling activity and the demographics in effect at its arrival.

Nothing in the state expires, since a transaction may arrive any number of days
late and still needs its full frame. So results don't depend on where
micro-batches begin and end, as long as both streams deliver in order of
arrival. The state lives on disk in entries of bounded size, of which a customer's
new rows touch a bounded number however many the customer has. Keys are dealt to
groups, so that one call handles the rows of many keys with numpy.
"""

from __future__ import annotations

import bisect
import itertools
import json
import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from payguard.config import DAY_US, DEMOGRAPHIC_FIELDS, HOUR_US, WINDOWS

#: State store that the customer state needs, and the setting that names it.
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Lengths of the nested spans of time that activity is kept by, in microseconds. The first holds all of a customer
#: with few transactions, who so takes a single entry.
SPANS = (1 << 62, 32 * DAY_US, DAY_US, HOUR_US, 60_000_000, 1_000_000, 1)
#: Instants that an entry of the activity state lists before it is split into parts.
LISTED = 1024
#: Changes that an entry of the demographic state holds.
CHANGES = 256
#: So many entries are looked for among all of their group's, which come hundreds at a time, before any is asked for alone.
MANY = 16
#: Groups that keys are dealt to.
SPREAD = 1024
#: Consecutive transaction_ids are remembered together, two to the power of this many.
ID_BITS = 10
#: Stands for a missing transaction_id.
NO_ID = -(1 << 63)
#: Stands for a missing arrival time, which sorts before all others.
NO_TIME = -(1 << 62)

# Nullable numbers travel as text: pandas would turn them into floats, and nulls into NaN.
TRANSACTION = "transaction_id string, customer_id string, effect_us long, sequence_number string, event_us string, transaction_value string, channel_type string"
CHANGE = ", ".join(f"{field} string" for field in DEMOGRAPHIC_FIELDS) + ", seq string"
ACTIVITY = ", ".join(f"tx_count_{w} string, tx_sum_{w} double, tx_avg_{w} double" for w, _ in WINDOWS)
OUTPUT = f"{TRANSACTION}, {ACTIVITY}, {CHANGE}"
_CHANGE_FIELDS = [*DEMOGRAPHIC_FIELDS, "seq"]
_TRANSACTION_FIELDS = [field.split()[0] for field in TRANSACTION.split(", ")]
_OUTPUT_FIELDS = [field.split()[0] for field in OUTPUT.split(", ")]


def in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """Transactions in order of arrival."""
    order = rows["sequence_number"].fillna("")
    return rows.assign(size=order.str.len(), order=order).sort_values(["effect_us", "size", "order"], kind="stable")


def entries(stored, keys: list[tuple]) -> dict[tuple, tuple | None]:
    """The entries of a map state at these keys; none where there is no entry.

    A long list is first looked for among the group's entries, of which no more than a few for each key are read.
    """
    found, left = {}, True
    if len(keys) >= MANY:
        wanted, every = set(keys), stored.iterator()
        for key, value in itertools.islice(every, 4 * len(keys)):
            if key in wanted:
                found[key] = value
        left = len(found) < len(wanted) and next(every, None) is not None
    return {key: found[key] if key in found else stored.getValue(key) if left else None for key in keys}


class FirstCopies(StatefulProcessor):
    """Passes on the first copy of each transaction, unless its id was known from the start."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "block long", "ids binary")

    def new(self, ids: pd.Series) -> np.ndarray:
        """Whether each of these distinct ids is new. They are remembered."""
        numbers = np.array([NO_ID if i is None or i != i else int(i) for i in ids], np.int64)
        blocks, places = numbers >> ID_BITS, (numbers & ((1 << ID_BITS) - 1)).astype(np.uint16)
        result = np.ones(len(numbers), bool)
        order = np.argsort(blocks, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            block = (int(blocks[rows[0]]),)
            found = self.seen.getValue(block)
            known = np.frombuffer(found[0], np.uint16) if found else places[:0]
            result[rows] = ~np.isin(places[rows], known)
            if result[rows].any():
                self.seen.updateValue(block, (np.union1d(known, places[rows]).tobytes(),))
        return result

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        self.new(initialState["transaction_id"].drop_duplicates())

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        copies = in_order(pd.concat(list(rows), ignore_index=True)).drop_duplicates("transaction_id")
        yield copies.loc[self.new(copies["transaction_id"]), _TRANSACTION_FIELDS]

    def close(self) -> None:
        pass


def first_copies(transactions: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """The first copy of each transaction_id to arrive, however late the others come; none of the ids in `seen`."""
    block = F.shiftright(F.coalesce(F.col("transaction_id").cast("long"), F.lit(NO_ID)), ID_BITS)
    part = dealt(block).alias("part")
    effect = F.coalesce(F.unix_micros("ingested_at"), F.lit(NO_TIME)).alias("effect_us")
    text = lambda column, name: column.cast("string").alias(name)
    rows = transactions.select(
        text(F.col("transaction_id"), "transaction_id"), "customer_id", effect, "sequence_number",
        text(F.unix_micros("event_created_at_ts"), "event_us"), text(F.col("transaction_value"), "transaction_value"), "channel_type", part,
    )
    known = seen.select(text(F.col("transaction_id"), "transaction_id"), part).groupBy("part") if seen is not None else None
    return rows.groupBy("part").transformWithStateInPandas(FirstCopies(), TRANSACTION, "Append", "None", known)


def dealt(key: Column) -> Column:
    """The group that a key is dealt to."""
    return F.pmod(F.xxhash64(key), F.lit(SPREAD))


def totals(rows: list) -> np.ndarray:
    """Rows of time, number, number with a value, sum in millionths, and numbers of values that are plus and minus infinity.

    Sums are exact in any order: where 64 bits may not hold them, they are Python's integers.
    """
    table = np.array(rows, object).reshape(-1, 6)
    return table if sum(map(abs, table[:, 3])) >= 1 << 62 else table.astype(np.int64)


def payment(time: int, value: str | None) -> tuple:
    """The row of totals of a single transaction."""
    number = math.nan if value is None else float(value)
    if math.isfinite(number):
        return time, 1, 1, int(Decimal(repr(number)).scaleb(6).to_integral_value(ROUND_HALF_UP)), 0, 0
    return time, 1, int(not math.isnan(number)), 0, int(number == math.inf), int(number == -math.inf)


def summed(rows: np.ndarray, part: int = 1) -> np.ndarray:
    """One row for each span of `part` microseconds, by time."""
    times = rows[:, 0].astype(np.int64) // part * part
    order = np.argsort(times, kind="stable")
    times = times[order]
    starts = np.flatnonzero(np.append(True, times[1:] != times[:-1]))
    return totals(np.column_stack([times[starts].astype(object), np.add.reduceat(rows[order, 1:].astype(object), starts, axis=0)]))


def running(rows: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... rows."""
    return np.concatenate([np.zeros((1, 5), rows.dtype), np.cumsum(rows[:, 1:], axis=0)])


def arrived(rows: np.ndarray, bounds: list[np.ndarray]) -> list[np.ndarray]:
    """For each array of bounds and each row, the sums of the rows up to it in order of arrival with a time up to its bound.

    The rows before each are cut into blocks of a power of two, which are sorted by time.
    """
    times, n = rows[:, 0].astype(np.int64), len(rows)
    distinct, ranks = np.unique(times, return_inverse=True)
    limits = [np.searchsorted(distinct, bound, "right") for bound in bounds]
    results, before, size = [np.zeros((n, 5), rows.dtype) for _ in bounds], np.arange(1, n + 1), 1
    while size <= n:
        keys = np.arange(n) // size * (len(distinct) + 1) + ranks
        order = np.argsort(keys, kind="stable")
        keys, sums = keys[order], running(rows[order])
        asking = np.flatnonzero(before // size % 2)
        block = before[asking] // size - 1
        for result, limit in zip(results, limits):
            result[asking] += sums[np.searchsorted(keys, block * (len(distinct) + 1) + limit[asking])] - sums[block * size]
        size *= 2
    return results


def trailing(past: np.ndarray, new: np.ndarray) -> list[np.ndarray]:
    """For each trailing window the totals of each new row's frame; the new rows are given in order of arrival."""
    times = new[:, 0].astype(np.int64)
    bounds = [times, *(times - width for _, width in WINDOWS)]
    past = past[np.argsort(past[:, 0].astype(np.int64), kind="stable")]
    at, sums = past[:, 0].astype(np.int64), running(past)
    upto = [sums[np.searchsorted(at, bound, "right")] + more for bound, more in zip(bounds, arrived(new, bounds))]
    return [upto[0] - lower for lower in upto[1:]]


class Activity:
    """A customer's transactions by event time.

    An entry covers one span of time and lists its instants. One with many is split: it then holds the totals of
    its parts, which are entries of the next length.
    """

    def __init__(self, stored, customer: str):
        self.stored, self.customer, self.entries, self.changed = stored, customer, {}, set()

    def entry(self, level: int, at: int) -> tuple[bool, np.ndarray]:
        """Whether the entry is split, and its rows."""
        if (level, at) not in self.entries:
            found = self.stored.getValue((self.customer, level, at))
            split, rows = json.loads(found[0]) if found else (False, [])
            self.entries[level, at] = split, totals(rows)
        return self.entries[level, at]

    def add(self, rows: np.ndarray, level: int = 0) -> None:
        spans = rows[:, 0].astype(np.int64) // SPANS[level]
        for at in np.unique(spans).tolist():
            new = rows[spans == at]
            split, old = self.entry(level, at)
            part = SPANS[level + 1]
            if split:
                self.add(new, level + 1)
            merged = summed(np.concatenate([old, new]), part if split else 1)
            if not split and len(merged) > LISTED and part > 1:
                for inner in np.unique(merged[:, 0].astype(np.int64) // part).tolist():
                    self.entries[level + 1, inner] = False, totals([])
                self.add(merged, level + 1)
                split, merged = True, summed(merged, part)
            self.entries[level, at] = split, merged
            self.changed.add((level, at))

    def around(self, bounds: np.ndarray, level: int, at: int) -> list[np.ndarray]:
        """The rows of an entry. Parts are totalled unless one of the sorted bounds lies inside."""
        split, rows = self.entry(level, at)
        if not split:
            return [rows]
        starts = rows[:, 0].astype(np.int64)
        inside = np.searchsorted(bounds, starts) < np.searchsorted(bounds, starts + SPANS[level + 1])
        deeper = [self.around(bounds, level + 1, start // SPANS[level + 1]) for start in starts[inside].tolist()]
        return [rows[~inside], *(found for part in deeper for found in part)]

    def frames(self, new: np.ndarray) -> list[np.ndarray]:
        """For each trailing window the totals of each new transaction's frame; they are given in order of arrival, and kept."""
        times = new[:, 0].astype(np.int64)
        bounds = [times, *(times - width for _, width in WINDOWS)]
        every = np.unique(np.concatenate(bounds))
        spans = np.unique(np.concatenate([bounds[0] // SPANS[0], bounds[-1] // SPANS[0]])).tolist()
        past = np.concatenate([rows for at in spans for rows in self.around(every, 0, at)])
        found = trailing(past, new)
        self.add(summed(new))
        return found

    def save(self) -> None:
        for level, at in self.changed:
            split, rows = self.entries[level, at]
            self.stored.updateValue((self.customer, level, at), (json.dumps([split, rows.tolist()]),))


def shown(frame: list) -> list:
    """Count, sum and average of a frame's totals."""
    rows, known, amount, plus, minus = frame
    value = math.nan if plus and minus else math.inf if plus else -math.inf if minus else amount / 10**6
    return [str(rows), value, value / known if known else None]


class CustomerState(StatefulProcessor):
    """Keeps each customer's changes and activity, and answers each transaction from them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.changes = handle.getMapState("changes", "customer_id string, at int", "rows string")
        self.activity = handle.getMapState("activity", "customer_id string, level int, at long", "totals string")

    def known_changes(self, customer: str, found: tuple | None, new: list[list], all_: bool) -> list[list]:
        """A customer's changes with the new ones, which are kept. Entry 0, given as `found`, names the number of full entries and holds the rest."""
        full, rest = json.loads(found[0]) if found else (0, [])
        older = [row for at in range(1, full + 1) for row in json.loads(self.changes.getValue((customer, at))[0])] if all_ else []
        rows = rest + new
        if new:
            kept = rows
            while len(kept) > CHANGES:
                full += 1
                self.changes.updateValue((customer, full), (json.dumps(kept[:CHANGES]),))
                kept = kept[CHANGES:]
            self.changes.updateValue((customer, 0), (json.dumps([full, kept]),))
        return older + rows

    def take(self, timed: dict[str, list[tuple]], answer: bool = False) -> dict[str, list]:
        """Keep each customer's new payments, given in order of arrival; if asked to answer, return the frames of each."""
        frames, listed = {}, {}
        stored = entries(self.activity, [(customer, 0, 0) for customer in timed])
        for customer, new in timed.items():
            found = stored[customer, 0, 0]
            split, old = json.loads(found[0]) if found else (False, [])
            times = [row[0] for row in new]
            if not split and len(old) + len(new) <= LISTED and min(times) >= WINDOWS[-1][1] and max(times) < SPANS[0]:
                listed[customer] = old
                continue
            activity, rows = Activity(self.activity, customer), totals(new)
            if answer:
                frames[customer] = list(zip(*(frame.tolist() for frame in activity.frames(rows))))
            else:
                activity.add(summed(rows))
            activity.save()
        return frames | self.take_listed({customer: timed[customer] for customer in listed}, listed, answer)

    def take_listed(self, timed: dict[str, list[tuple]], listed: dict[str, list], answer: bool) -> dict[str, list]:
        """The same for customers whose payments are a single list each, all at once.

        Their times are moved so far apart that no frame of one customer begins among the payments of another.
        """
        frames: dict = {}
        times = [row[0] for rows in (*timed.values(), *listed.values()) for row in rows]
        first = min(times, default=0)
        width = max(times, default=0) - first + WINDOWS[-1][1] + 1
        customers, most = list(timed), (1 << 62) // width
        for start in range(0, len(customers), most):
            some = customers[start:start + most]
            old, new = (totals([(row[0] - first + i * width, *row[1:]) for i, c in enumerate(some) for row in rows[c]]) for rows in (listed, timed))
            if answer:
                found = zip(*(frame.tolist() for frame in trailing(old, new)))
                frames |= {customer: list(itertools.islice(found, len(timed[customer]))) for customer in some}
            kept = summed(np.concatenate([old, new])).tolist()
            for i, own in itertools.groupby(kept, lambda row: row[0] // width):
                rows = [[row[0] + first - i * width, *row[1:]] for row in own]
                self.activity.updateValue((some[i], 0, 0), (json.dumps([False, rows]),))
        return frames

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        """Takes over the rows of a state table (see ``replay``)."""
        paid = initialState["event_us"].notna()
        payments = initialState.loc[paid, ["customer_id", "event_us", "transaction_value"]].astype(object)
        payments = payments.where(payments.notna(), None)
        timed: dict = {}
        for customer, time, value in payments.itertuples(index=False, name=None):
            timed.setdefault(customer, []).append(payment(int(time), value))
        self.take(timed)
        changes = initialState.loc[~paid, ["customer_id", "effect_us", *_CHANGE_FIELDS]].astype(object)
        new: dict = {}
        for customer, time, *change in changes.where(changes.notna(), None).itertuples(index=False, name=None):
            new.setdefault(customer, []).append([int(time), *change])
        stored = entries(self.changes, [(customer, 0) for customer in new])
        for customer, own in new.items():
            self.known_changes(customer, stored[customer, 0], own, False)

    def answers(self, customer: str, found: tuple | None, new: list[list], rows: list[tuple], frames: list) -> Iterator[list]:
        """Output rows of a customer's transactions, given in order of arrival, after taking over the new changes.

        ``found`` is the first entry of the customer's changes; ``frames`` has the totals of those with an event time.
        """
        changes = sorted(self.known_changes(customer, found, new, bool(rows)), key=lambda row: (row[0], int(row[-1] or 0)))
        instants = [change[0] for change in changes]
        event, left = _TRANSACTION_FIELDS.index("event_us"), iter(frames)
        for row in rows:
            activity = [cell for frame in next(left) for cell in shown(frame)] if row[event] is not None else [None] * 3 * len(WINDOWS)
            at = bisect.bisect_right(instants, row[_TRANSACTION_FIELDS.index("effect_us")])
            yield [*row, *activity, *(changes[at - 1][1:] if at else [None] * len(_CHANGE_FIELDS))]

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        events = in_order(pd.concat(list(rows), ignore_index=True)).astype(object)
        events = events.where(events.notna(), None)
        customers: dict = {}
        for is_change, change, row in zip(
            events["is_change"], events[["effect_us", *_CHANGE_FIELDS]].itertuples(index=False, name=None), events[_TRANSACTION_FIELDS].itertuples(index=False, name=None),
        ):
            changes, arrived_ = customers.setdefault(row[1], ([], []))
            changes.append([int(change[0]), *change[1:]]) if is_change else arrived_.append(row)
        none = [None] * (3 * len(WINDOWS) + len(_CHANGE_FIELDS))
        out = [[*row, *none] for row in customers.pop(None, ([], []))[1]]
        event, value = _TRANSACTION_FIELDS.index("event_us"), _TRANSACTION_FIELDS.index("transaction_value")
        timed = {customer: [payment(int(row[event]), row[value]) for row in own if row[event] is not None] for customer, (_, own) in customers.items()}
        frames = self.take({customer: rows for customer, rows in timed.items() if rows}, True)
        stored = entries(self.changes, [(customer, 0) for customer in customers])
        for customer, (new, own) in customers.items():
            out += self.answers(customer, stored[customer, 0], new, own, frames.get(customer, []))
        if out:
            yield pd.DataFrame(out, columns=_OUTPUT_FIELDS)

    def close(self) -> None:
        pass


def keyed_activity_and_demographics(transactions: DataFrame, changes: DataFrame, history: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row per distinct transaction_id with its rolling activity and demographics at arrival.

    ``history`` holds the transaction_ids already processed and a state table (see ``replay``), which the
    first micro-batch loads.
    """
    seen, state = history or (None, None)
    empty = lambda fields: [F.lit(None).cast("string").alias(field) for field in fields]
    # Rows without a customer share no state, so they are dealt by transaction.
    part = dealt(F.coalesce("customer_id", "transaction_id")).alias("part")
    tx = first_copies(transactions, seen).select("*", *empty(_CHANGE_FIELDS), F.lit(False).alias("is_change"), part)
    ch = changes.where("customer_id is not null and updated_at is not null").select(
        "customer_id", F.unix_micros("updated_at").alias("effect_us"), *DEMOGRAPHIC_FIELDS, F.col("seq").cast("string").alias("seq"),
        *empty(["transaction_id", "sequence_number", "event_us", "transaction_value", "channel_type"]),
        F.lit(True).alias("is_change"), dealt(F.col("customer_id")).alias("part"),
    )
    initial = state.withColumn("part", dealt(F.col("customer_id"))).groupBy("part") if state is not None else None
    keyed = tx.unionByName(ch).groupBy("part").transformWithStateInPandas(CustomerState(), OUTPUT, "Append", "None", initial)
    return keyed.select(
        F.col("transaction_id").cast("long").alias("transaction_id"),
        "customer_id",
        F.timestamp_micros(F.col("event_us").cast("long")).alias("event_created_at_ts"),
        F.col("transaction_value").cast("double").alias("transaction_value"),
        "channel_type",
        F.timestamp_micros(F.nullif("effect_us", F.lit(NO_TIME))).alias("ingested_at"),
        *[F.col(f"tx_{m}_{w}").cast("long" if m == "count" else "double").alias(f"tx_{m}_{w}") for w, _ in WINDOWS for m in ("count", "sum", "avg")],
        *DEMOGRAPHIC_FIELDS,
        F.col("seq").cast("long").alias("profile_seq"),
    )
