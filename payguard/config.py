"""Fixed settings of the scoring domain and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Model features in the fixed order the trees index them.
FEATURES = [
    "age",
    "gender_code",
    "location",
    "subscription_type_code",
    "tenure_months",
    "income_bracket_code",
    "event_created_at_ts",
    "transaction_value",
    "channel_code",
]

# Fields of a scoring request, in request order.
REQUEST_FIELDS = [
    "customer_id",
    "age",
    "gender",
    "location",
    "subscription_type",
    "tenure_months",
    "income_bracket",
    "event_created_at_ts",
    "transaction_value",
    "channel_type",
]

# The six demographic fields carried by every changelog row.
DEMOGRAPHIC_FIELDS = [
    "age",
    "gender",
    "location",
    "subscription_type",
    "tenure_months",
    "income_bracket",
]

# Allowed enumeration values of a request.
SUBSCRIPTION_CODES = {"FREE": 0, "STANDARD": 1, "PREMIUM": 2}
INCOME_CODES = {"LOW": 0, "MED": 1, "HIGH": 2}
CHANNEL_CODES = {"ONLINE": 0, "IN-STORE": 1}
GENDER_CODES = {"male": 1, "female": 2}

# Rolling activity horizons, as (suffix, length in microseconds).
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
WINDOWS = [("24h", DAY_US), ("7d", 7 * DAY_US), ("30d", 30 * DAY_US)]

DEFAULT_FLAG_THRESHOLD = 0.5
DEFAULT_ALERT_THRESHOLD = 0.7
DEFAULT_BASELINE_DAYS = 14


def work_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder where a job writes its tables and stream checkpoints.

    The root is ``spark.payguard.work.dir`` when set, else the cluster's
    ``spark.checkpoint.dir``. Only on a single machine may both be missing;
    the SQL warehouse folder serves then. A job reading a
    given source gets a stable sub-folder, so reruns overwrite their own
    output and a stream resumes from its own checkpoint.
    """
    conf = spark.conf
    root = conf.get("spark.payguard.work.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.payguard.work.dir or spark.checkpoint.dir to a folder that all executors share.")
        root = conf.get("spark.sql.warehouse.dir")
    root = root.rstrip("/")
    if source is None:
        return f"{root}/payguard/{job}"
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{root}/payguard/{job}/{tag}"
