"""The keyed stream equals the batch jobs when arrival follows event order."""

import datetime as dt
import json
import os
import random
import tempfile
from fractions import Fraction

import pandas as pd

from payguard.plans import activity
from payguard.sources.tables import PAYMENT_EVENTS, PROFILE_CHANGES

T0 = dt.datetime(2026, 3, 10, 8, 0, 0)
SEC = dt.timedelta(seconds=1)


def _tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = []
    seq = 10**55
    k = 0
    # Made-up payments: ties, a redelivered copy, a null value, NaN, a null
    # time and a null customer; arrival follows (event time, id).
    plan = [
        (1, "a", T0, 10.0), (2, "a", T0 + 3600 * SEC, 20.0), (3, "a", T0 + 3600 * SEC, None),
        (4, "a", T0 + dt.timedelta(days=1), float("nan")), (5, "b", T0 + 60 * SEC, 7.0),
        (6, "a", T0 + dt.timedelta(days=2), 5.0), (7, None, T0 + 90 * SEC, 1.0), (8, "b", None, 2.0),
    ]
    for tid, c, t, v in plan:
        arrive = (t or T0 + 100 * SEC) + 2 * SEC
        k += 1
        events.append((tid, c, t, v, "ONLINE", 1, str(seq + k), arrive))
    events.append((2, "a", T0 + 3600 * SEC, 20.0, "ONLINE", 1, str(seq + 99), T0 + dt.timedelta(days=3)))
    changes = [
        ("a", "30", "male", "1", "FREE", "5", "LOW", T0 - dt.timedelta(days=1), 1),
        ("a", "31", None, "2", "PREMIUM", "6", "MED", T0 + 1800 * SEC, 2),
        ("b", "40", "female", "3", "STANDARD", "7", "HIGH", T0 - dt.timedelta(days=1), 3),
    ]
    spark.createDataFrame(events, PAYMENT_EVENTS).coalesce(1).write.parquet(os.path.join(folder, "payment_events.parquet"))
    spark.createDataFrame(changes, PROFILE_CHANGES).coalesce(1).write.parquet(os.path.join(folder, "profile_changes.parquet"))
    return folder


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_results_do_not_depend_on_batches(spark):
    """Made-up payments: rows 40 days late, a copy redelivered after 31 days, and changes between arrivals."""
    from payguard.streaming.scoring import start_keyed_stream

    day = dt.timedelta(days=1)
    seq = 10**55
    # (id, event time, arrival, value), in order of arrival
    plan = [
        (1, 0, 0, 1.0), (2, 1, 1, 2.0), (3, 29, 29, 4.0), (1, 0, 32, 1.0), (4, 45, 45, 8.0),
        (5, 5, 46, 16.0), (6, 1, 46.5, 32.0), (7, 46, 47, 64.0), (8, 30, 48, 128.0),
    ]
    events = [(i, "a", T0 + t * day, v, "ONLINE", 1, str(seq + k), T0 + a * day) for k, (i, t, a, v) in enumerate(plan)]
    changes = [("a", str(20 + k), "male", "1", "FREE", "5", "LOW", T0 + t * day, k) for k, t in enumerate([0.5, 29, 46.2, 60])]
    # Frames of 30 days hold the ids that arrived by then; the changes' ages follow arrival.
    ids = {1: [1], 2: [1, 2], 3: [1, 2, 3], 4: [3, 4], 5: [1, 2, 5], 6: [1, 2, 6], 7: [3, 4, 7], 8: [2, 6, 3, 5, 8]}
    value = {i: v for i, _, _, v in plan}
    age = {1: None, 2: "20", 3: "21", 4: "21", 5: "21", 6: "22", 7: "22", 8: "22"}
    expected = sorted((i, len(f), sum(value[j] for j in f), age[i]) for i, f in ids.items())
    for cuts in ([100], [30, 46.1, 100]):
        base, before = tempfile.mkdtemp(prefix="run-", dir="/tmp"), -1
        for k, cut in enumerate(cuts):
            inside = lambda time: T0 + before * day < time <= T0 + cut * day
            for name, rows, at, schema in (("tx", events, 7, PAYMENT_EVENTS), ("ch", changes, 7, PROFILE_CHANGES)):
                spark.createDataFrame([r for r in rows if inside(r[at])], schema).coalesce(1).write.parquet(f"{base}/{name}/{k}")
            tx, ch = (spark.readStream.schema(s).option("recursiveFileLookup", True).parquet(f"{base}/{n}") for n, s in (("tx", PAYMENT_EVENTS), ("ch", PROFILE_CHANGES)))
            start_keyed_stream(spark, tx, ch, f"{base}/out", f"{base}/checkpoint", {"availableNow": True}).awaitTermination()
            before = cut
        assert _rows(spark.read.parquet(f"{base}/out/keyed"), ["transaction_id", "tx_count_30d", "tx_sum_30d", "age"]) == expected


class Stored(dict):
    """A map state in memory that counts how often it is asked."""

    asked = 0

    def getValue(self, key):
        self.asked += 1
        return self.get(key)

    def updateValue(self, key, value):
        self[key] = value


def test_activity_of_many_payments_needs_few_reads():
    """Made-up payments of one customer: many close together, some late, equal times, and missing, huge and infinite values."""
    from payguard.config import WINDOWS
    from payguard.streaming.state import Activity, payment, shown, totals

    draw, day = random.Random(3), 86_400_000_000
    times = [draw.choice([k * day // 60, k * day // 60 - draw.randrange(40 * day), 50 * day + k % 7]) for k in range(3000)]
    values = [draw.choice(["0.015", "7.5", "-2.25", None, "nan"]) for _ in times]
    values[2000], values[2500] = "1e33", "inf"
    stored, found = Stored(), []
    for first in range(0, 3000, 1000):
        activity = Activity(stored, "a")
        new = totals([payment(t, v) for t, v in zip(times[first:first + 1000], values[first:first + 1000])])
        found += [[cell for frame in frames for cell in shown(frame)] for frames in zip(*(f.tolist() for f in activity.frames(new)))]
        activity.save()
    assert stored.asked < 3000 and any(json.loads(entry[0])[0] for entry in stored.values())
    for i in range(0, 3000, 7):
        expected = []
        for _, width in WINDOWS:
            frame = [values[j] for j in range(i + 1) if times[i] - width < times[j] <= times[i]]
            known = [Fraction(round(Fraction(v) * 10**6)) for v in frame if v not in (None, "nan", "inf")]
            value = float("inf") if "inf" in frame else int(sum(known)) / 10**6
            known = len(known) + frame.count("inf")
            expected += [str(len(frame)), value, value / known if known else None]
        assert found[i] == expected


def test_customer_with_few_payments_takes_one_entry():
    """Made-up payments over half a year: one read and one write, not one for each month."""
    from payguard.streaming.state import Activity, payment, totals

    stored = Stored()
    activity = Activity(stored, "a")
    frames = activity.frames(totals([payment((60 + k * 10) * 86_400_000_000, "1.5") for k in range(18)]))
    activity.save()
    assert frames[-1][:, 0].tolist() == [1, 2] + [3] * 16
    assert stored.asked == len(stored) == 1


def test_copies_are_known_by_blocks_of_ids():
    """One read and one write serve all ids of a block, so that a batch isn't taken id by id."""
    from payguard.streaming.state import FirstCopies

    copies = FirstCopies()
    copies.seen = Stored()
    assert copies.new(pd.Series([str(i) for i in range(500)] + [None, "-5"])).all()
    assert copies.seen.asked == 3
    assert copies.new(pd.Series(["3", "-5", "600", None, "-6"])).tolist() == [False, False, True, False, True]


def test_customers_answered_together_equal_each_alone():
    """Made-up payments: few and many, before 1970, far apart, and with missing, huge and infinite values."""
    from payguard.streaming.state import Activity, CustomerState, payment, totals

    draw, day = random.Random(5), 86_400_000_000
    state, alone = CustomerState(), Stored()
    state.activity = Stored()
    for _ in range(3):
        timed = {}
        for customer, (size, first, last) in {"a": (5, 40, 90), "b": (900, 40, 90), "c": (4, -50, 50), "d": (3, 40, 40_000_000), "e": (7, 60, 61)}.items():
            values = draw.choices(["0.015", "7.5", "-2.25", None, "nan", "1e33", "inf"], [9, 9, 9, 2, 2, 1, 1], k=size)
            timed[customer] = [payment(draw.randrange(first * day, last * day + 1), value) for value in values]
        found = state.take(timed, True)
        for customer, rows in timed.items():
            activity = Activity(alone, customer)
            assert found[customer] == list(zip(*(frame.tolist() for frame in activity.frames(totals(rows)))))
            activity.save()
        assert {key: json.loads(entry[0]) for key, entry in state.activity.items()} == {key: json.loads(entry[0]) for key, entry in alone.items()}


def test_many_entries_are_read_in_bulk():
    """Entries of most customers of a group aren't asked for one by one; of a much larger group only some are read."""
    from payguard.streaming.state import entries

    class Group(Stored):
        read = 0

        def iterator(self):
            for pair in self.items():
                self.read += 1
                yield pair

    for size, asked in ((0, 0), (60, 0), (5000, 1)):
        group = Group({(f"c{i}", 0): (str(i),) for i in range(size)})
        keys = [(f"c{i * 2}", 0) for i in range(40)] + [("none", 0)]
        assert entries(group, keys) == {key: group.get(key) for key in keys}
        assert group.asked == asked and group.read <= 4 * len(keys) + 1
    group = Group({("a", 0): ("1",)})
    assert entries(group, [("a", 0), ("b", 0)]) == {("a", 0): ("1",), ("b", 0): None} and group.read == 0
