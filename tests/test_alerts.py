"""Alert triage outcomes, field formatting and delivery outcomes."""

import datetime
import json
import random
import tempfile

import pytest

from payguard.operators import alarms

QUEUE = "message_id string, body string, sent_at timestamp, received_at timestamp, receive_count int"


def _queue(spark, bodies):
    return spark.createDataFrame([(f"m{i}" if i else None, b, None, None, 1) for i, b in enumerate(bodies)], QUEUE)


@pytest.fixture
def log():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_dead_letter_runs_equal_a_count_of_every_instant(spark):
    draw, second, start = random.Random(3), datetime.timedelta(seconds=1), datetime.datetime(2024, 1, 1)
    for _ in range(4):
        # Made-up last attempts, many at whole minutes, so that messages leave just as others enter.
        entered = [start + second * (draw.choice([0, 86400]) * draw.randint(0, 3) + 60 * draw.randint(0, 40) + draw.choice([0, 0, 7, 30])) for _ in range(draw.randint(1, 25))]
        stay = datetime.timedelta(days=1)
        changes = sorted({*entered, *(t + stay for t in entered)})
        want = []
        for t, following in zip(changes, changes[1:]):
            depth = sum(e <= t < e + stay for e in entered)
            if depth:
                first, last = t.replace(second=0), (following - second / 10**6).replace(second=0, microsecond=0) + 60 * second
                if want and first <= want[-1][1]:
                    want[-1] = want[-1][0], last, max(depth, want[-1][2])
                else:
                    want.append((first, last, depth))
        routed = spark.createDataFrame([("dead_letter", t) for t in entered] + [("retry", start)], "status string, last_attempt_at timestamp")
        assert sorted(map(tuple, alarms.dead_letter_alarm(routed, retention_days=1).collect())) == want
    assert alarms.dead_letter_alarm(routed.limit(0)).count() == 0
