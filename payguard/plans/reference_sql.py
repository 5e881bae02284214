"""DuckDB reference SQL for queries whose result plain SQL can state.

Each statement runs over views named as the raw tables and is used by the
tests to check the Spark jobs on small inputs. They are written the slow,
obvious way (self-joins, full sorts), which is what makes them references.
"""

from __future__ import annotations

from payguard.functions.text import DECIMAL_PATTERN, GROUPED_INTEGER_PATTERN, PLAIN_INTEGER_PATTERN, WHITESPACE_CLASS

def _strip(x: str) -> str:
    """SQL removing surrounding white space (the library's whitespace class) from ``x``."""
    return f"regexp_replace(regexp_replace({x}, '^{WHITESPACE_CLASS}+', ''), '{WHITESPACE_CLASS}+$', '')"


# One row per transaction: the first-arriving copy.
CLEAN_TRANSACTIONS = """
select transaction_id, r.customer_id as customer_id, r.event_created_at_ts as event_created_at_ts,
  r.transaction_value as transaction_value, r.channel_type as channel_type, r.ingested_at as ingested_at
from (select transaction_id,
        min_by(struct_pack(customer_id, event_created_at_ts, transaction_value, channel_type, ingested_at),
               (ingested_at, length(sequence_number), sequence_number)) as r
      from payment_events group by transaction_id)
"""

INGEST_TRANSACTIONS = CLEAN_TRANSACTIONS


def _int_field(name: str) -> str:
    s = _strip(name)
    return (
        f"case when regexp_matches({s}, '{GROUPED_INTEGER_PATTERN}') "
        f"then try_cast(replace({s}, '_', '') as integer) end"
    )


def _int_bad(name: str) -> str:
    s = _strip(name)
    return f"({name} is not null and {s} <> '' and ({_int_field(name)}) is null)"


INGEST_PROFILE_CHANGES = f"""
select customer_id, {_int_field('age')} as age, gender, location, subscription_type,
  {_int_field('tenure_months')} as tenure_months, income_bracket, updated_at, seq,
  list_filter([case when {_int_bad('age')} then 'age' end,
               case when {_int_bad('tenure_months')} then 'tenure_months' end], lambda x: x is not null) as bad_fields
from (select distinct * from profile_changes)
"""

ENCODE_GENDER = f"""
select gender, cast(case when gender is null then null
  when lower({_strip('gender')}) = 'male' then 1 when lower({_strip('gender')}) = 'female' then 2 else 0 end as float) as gender_code
from (select distinct gender from profile_changes)
"""


def _enum(column: str, code_name: str, table: str, mapping: dict[str, int]) -> str:
    key = f"upper({_strip(column)})"
    cases = " ".join(f"when {key} = '{k}' then {v}" for k, v in mapping.items())
    code = f"cast(case {cases} end as float)"
    return (
        f"select {column}, {code} as {code_name}, ({column} is null or {code} is not null) as known "
        f"from (select distinct {column} from {table})"
    )


ENCODE_SUBSCRIPTION = _enum("subscription_type", "subscription_type_code", "profile_changes", {"FREE": 0, "STANDARD": 1, "PREMIUM": 2})
ENCODE_INCOME = _enum("income_bracket", "income_bracket_code", "profile_changes", {"LOW": 0, "MED": 1, "HIGH": 2})
ENCODE_CHANNEL = _enum("channel_type", "channel_type_code", "payment_events", {"ONLINE": 0, "IN-STORE": 1})

ENCODE_LOCATION = f"""
select location, case when regexp_matches({_strip('location')}, '{GROUPED_INTEGER_PATTERN}')
  then cast(replace({_strip('location')}, '_', '') as float) end as location_code
from (select distinct location from profile_changes)
"""

ENCODE_EVENT_TIME = f"""
select transaction_id, epoch_us(event_created_at_ts) / 1e6 as event_seconds from ({CLEAN_TRANSACTIONS})
"""

ENCODE_NUMERIC = """
select capture_id, cast(age as float) as age, cast(tenure_months as float) as tenure_months,
  cast(case when isnan(transaction_value) then null else transaction_value end as float) as transaction_value
from score_captures
"""

LATEST_DEMOGRAPHICS = """
select customer_id, r.age as age, r.gender as gender, r.location as location, r.subscription_type as subscription_type,
  r.tenure_months as tenure_months, r.income_bracket as income_bracket, r.updated_at as updated_at, r.seq as seq
from (select customer_id, max_by(struct_pack(age, gender, location, subscription_type, tenure_months, income_bracket,
        updated_at, seq), (updated_at, seq)) as r
      from profile_changes group by customer_id)
"""

ENRICH_SNAPSHOT = f"""
with t as ({CLEAN_TRANSACTIONS}),
d as (select customer_id, max_by(struct_pack(age, gender, location, subscription_type, tenure_months, income_bracket), (updated_at, seq)) as r
      from profile_changes group by customer_id)
select t.transaction_id, t.customer_id, t.event_created_at_ts, t.transaction_value, t.channel_type,
  d.r.age as age, d.r.gender as gender, d.r.location as location, d.r.subscription_type as subscription_type,
  d.r.tenure_months as tenure_months, d.r.income_bracket as income_bracket, d.customer_id is not null as matched
from t left join d on t.customer_id = d.customer_id
"""

ENRICH_AS_OF = f"""
with t as ({CLEAN_TRANSACTIONS}),
c as (select distinct * from profile_changes),
m as (select t.transaction_id,
        max_by(struct_pack(c.age, c.gender, c.location, c.subscription_type, c.tenure_months, c.income_bracket, c.seq),
               (c.updated_at, c.seq)) as r
      from t join c on t.customer_id = c.customer_id and c.updated_at <= t.event_created_at_ts
      group by t.transaction_id)
select t.transaction_id, t.customer_id, t.event_created_at_ts, t.transaction_value, t.channel_type,
  m.r.age as age, m.r.gender as gender, m.r.location as location, m.r.subscription_type as subscription_type,
  m.r.tenure_months as tenure_months, m.r.income_bracket as income_bracket, m.r.seq as profile_seq
from t left join m on t.transaction_id = m.transaction_id
"""

BUILD_REQUESTS = f"""
select transaction_id, customer_id, age, gender, location, subscription_type, tenure_months, income_bracket,
  event_created_at_ts, transaction_value, channel_type from ({ENRICH_AS_OF})
"""


def _int_fails(name: str, low: int, high: int | None) -> str:
    s = _strip(name)
    v = f"(case when regexp_matches({s}, '{PLAIN_INTEGER_PATTERN}') then try_cast({s} as integer) end)"
    upper = f" and {v} <= {high}" if high is not None else ""
    return f"({name} is not null and not coalesce({v} >= {low}{upper}, false))"


VALIDATE_REQUESTS = f"""
with r as ({BUILD_REQUESTS})
select transaction_id, len(errors) = 0 as valid, errors from (
  select transaction_id, list_filter([
    case when customer_id is null then 'customer_id' end,
    case when {_int_fails('age', 0, 120)} then 'age' end,
    case when subscription_type is not null and subscription_type not in ('FREE', 'STANDARD', 'PREMIUM') then 'subscription_type' end,
    case when {_int_fails('tenure_months', 0, None)} then 'tenure_months' end,
    case when income_bracket is not null and income_bracket not in ('LOW', 'MED', 'HIGH') then 'income_bracket' end,
    case when transaction_value is not null and (isnan(transaction_value) or transaction_value < 0) then 'transaction_value' end,
    case when channel_type is not null and channel_type not in ('ONLINE', 'IN-STORE') then 'channel_type' end
  ], lambda x: x is not null) as errors from r)
"""


def _frame(w: str, hours: int) -> str:
    return (
        f"count(b.transaction_id) filter (where b.event_created_at_ts > a.event_created_at_ts - interval {hours} hour) as tx_count_{w}, "
        f"coalesce(sum(b.transaction_value) filter (where b.event_created_at_ts > a.event_created_at_ts - interval {hours} hour and not isnan(b.transaction_value)), 0) as tx_sum_{w}, "
        f"avg(b.transaction_value) filter (where b.event_created_at_ts > a.event_created_at_ts - interval {hours} hour and not isnan(b.transaction_value)) as tx_avg_{w}"
    )


ROLLING_ACTIVITY = f"""
with t as ({CLEAN_TRANSACTIONS})
select a.transaction_id, a.customer_id,
  case when a.customer_id is null or a.event_created_at_ts is null then null else tx_count_24h end as tx_count_24h,
  case when a.customer_id is null or a.event_created_at_ts is null then null else tx_sum_24h end as tx_sum_24h,
  tx_avg_24h,
  case when a.customer_id is null or a.event_created_at_ts is null then null else tx_count_7d end as tx_count_7d,
  case when a.customer_id is null or a.event_created_at_ts is null then null else tx_sum_7d end as tx_sum_7d,
  tx_avg_7d,
  case when a.customer_id is null or a.event_created_at_ts is null then null else tx_count_30d end as tx_count_30d,
  case when a.customer_id is null or a.event_created_at_ts is null then null else tx_sum_30d end as tx_sum_30d,
  tx_avg_30d
from t a left join lateral (
  select {_frame('24h', 24)}, {_frame('7d', 24 * 7)}, {_frame('30d', 24 * 30)}
  from t b where b.customer_id = a.customer_id
    and b.event_created_at_ts > a.event_created_at_ts - interval 720 hour
    and (b.event_created_at_ts < a.event_created_at_ts
         or (b.event_created_at_ts = a.event_created_at_ts and b.transaction_id <= a.transaction_id))
) on true
"""

ACTIVITY_BUCKETS = f"""
with t as ({CLEAN_TRANSACTIONS}),
x as (select epoch_us(max(event_created_at_ts)) as ref_time from t where customer_id is not null)
select customer_id, make_timestamp(epoch_us(event_created_at_ts) - epoch_us(event_created_at_ts) % 3600000000) as bucket_start,
  count(*) as tx_count,
  count(*) filter (where transaction_value is not null and not isnan(transaction_value)) as value_count,
  coalesce(sum(transaction_value) filter (where not isnan(transaction_value)), 0) as tx_sum
from t, x
where customer_id is not null and event_created_at_ts is not null
  and epoch_us(event_created_at_ts) > ref_time - 30 * 86400000000 and epoch_us(event_created_at_ts) <= ref_time
group by all
"""

FILTER_FLAGGED = """
select capture_id, transaction_id, customer_id, fraud_probability, model_version from score_captures where fraud_flag
"""

FILTER_ALERTS = f"""
select * from ({FILTER_FLAGGED}) where fraud_probability >= 0.7 and not isnan(fraud_probability)
"""

AUDIT_LINES = """
select capture_id, 'customer_id=' || customer_id || ' fraud_probability=' || printf('%.4f', fraud_probability)
  || ' fraud_flag=' || case when fraud_flag then 'True' else 'False' end as line
from score_captures
"""

CAPTURE_RETENTION = """
with x as (select max(captured_at) as ref_time from score_captures)
select cast(captured_at at time zone 'UTC' as date) as capture_date,
  count(*) filter (where captured_at >= ref_time - interval 90 day) as kept_rows,
  count(*) filter (where captured_at < ref_time - interval 90 day) as expired_rows
from score_captures, x group by 1
"""

JOIN_GROUND_TRUTH = """
with l as (select transaction_id, max_by(is_fraud, (confirmed_at, label_id)) as is_fraud, max(confirmed_at) as confirmed_at
           from fraud_confirmations group by transaction_id)
select c.capture_id, c.transaction_id, c.captured_at, c.fraud_probability, c.fraud_flag, c.model_version, l.is_fraud, l.confirmed_at
from score_captures c left join l on c.transaction_id = l.transaction_id
"""

LABEL_COVERAGE = f"""
select cast(captured_at at time zone 'UTC' as date) as capture_date, count(*) as captures, count(is_fraud) as labelled,
  count(*) filter (where is_fraud) as positives, count(is_fraud) / count(*) as coverage
from ({JOIN_GROUND_TRUTH}) group by 1
"""

CLASS_BALANCE = f"""
with t as (select transaction_id, any_value(is_fraud) as is_fraud from ({JOIN_GROUND_TRUTH})
           where is_fraud is not null and transaction_id is not null group by 1)
select is_fraud, count(*) as rows, round(count(*) / (select count(*) from t), 3) as share from t group by 1
"""

ROC_AUC = f"""
with j as (select * from ({JOIN_GROUND_TRUTH}) where is_fraud is not null),
p as (select model_version, fraud_probability from j where is_fraud),
n as (select model_version, fraud_probability from j where not is_fraud),
w as (select p.model_version, sum(case when p.fraud_probability > n.fraud_probability then 1.0
                                     when p.fraud_probability = n.fraud_probability then 0.5 else 0 end) as wins
      from p join n on p.model_version = n.model_version group by 1),
c as (select model_version, count(*) filter (where is_fraud) as positives, count(*) filter (where not is_fraud) as negatives
      from j group by 1)
select c.model_version, c.positives, c.negatives,
  case when c.positives > 0 and c.negatives > 0 then coalesce(w.wins, 0) / (c.positives * c.negatives) end as auc
from c left join w on c.model_version = w.model_version
"""

CALIBRATION = f"""
select cast(least(floor(fraud_probability * 10), 9) as integer) as bucket, count(*) as labelled,
  avg(fraud_probability) as mean_probability, avg(cast(is_fraud as double)) as fraud_rate,
  avg(cast(is_fraud as double)) - avg(fraud_probability) as gap,
  abs(avg(cast(is_fraud as double)) - avg(fraud_probability)) > 0.1 as violated
from ({JOIN_GROUND_TRUTH}) where is_fraud is not null group by 1
"""

ALERT_THRESHOLD_SWEEP = f"""
with j as (select c.*, g.is_fraud from score_captures c join ({JOIN_GROUND_TRUTH}) g using (capture_id)
           qualify row_number() over (partition by c.transaction_id, case when c.transaction_id is null then capture_id end
                                      order by c.captured_at, capture_id) = 1),
t as (select k / 100 as threshold from range(50, 100, 5) r(k))
select threshold, count(capture_id) as alerts, count(is_fraud) as labelled, count(*) filter (where is_fraud) as frauds,
  count(*) filter (where is_fraud) / nullif(count(is_fraud), 0) as precision,
  count(*) filter (where is_fraud) / nullif((select count(*) from j where is_fraud), 0) as recall,
  coalesce(sum(transaction_value) filter (where is_fraud and not isnan(transaction_value)), 0) as fraud_value
from t left join j on fraud_flag and fraud_probability >= threshold group by threshold
"""

FLAG_RATE_MONITOR = """
select make_timestamp(epoch_us(captured_at) - epoch_us(captured_at) % 86400000000) as period_start,
  count(*) as captures, count(*) filter (where fraud_flag) as flagged,
  count(*) filter (where fraud_flag) / count(*) as flag_rate,
  case when count(*) filter (where fraud_flag) / count(*) < 0.005 then 'low'
       when count(*) filter (where fraud_flag) / count(*) > 0.05 then 'high' else 'ok' end as status
from score_captures group by 1
"""

_GROUP = f"""case when gender is null then 'missing' when lower({_strip('gender')}) = 'male' then 'male'
  when lower({_strip('gender')}) = 'female' then 'female' else 'other' end"""

GROUP_IMBALANCE = f"""
with g as (select {_GROUP} as grp, count(*) as n_d from score_captures group by 1),
t as (select sum(n_d) as n from g)
select grp as "group", n_d, n - n_d as n_a, (n - n_d - n_d) / n as ci from g, t
"""

PREDICTION_BIAS = f"""
with g as (select {_GROUP} as grp, count(*) as n_d, count(*) filter (where fraud_flag) as f_d from score_captures group by 1),
t as (select sum(n_d) as n, sum(f_d) as f from g),
q as (select grp, f_d / n_d as q_d, case when n - n_d > 0 then (f - f_d) / (n - n_d) end as q_a from g, t)
select grp as "group", q_d, q_a, q_a - q_d as dppl, case when q_a <> 0 then q_d / q_a end as di, abs(q_a - q_d) as tvd,
  case when q_a is null then false else coalesce(q_a - q_d <= -0.1 or q_a - q_d >= 0.1 or q_d / nullif(q_a, 0) < 0.8, false) end as alarm
from q
"""

ERROR_ALARM = """
select make_timestamp(epoch_us(requested_at) - epoch_us(requested_at) % 60000000) as minute_start, count(*) as errors,
  count(*) > 5 as alarm
from endpoint_requests where status_code between 500 and 599 group by 1
"""

LATENCY_ALARM = """
with m as (select make_timestamp(epoch_us(requested_at) - epoch_us(requested_at) % 60000000) as minute_start,
             count(*) as requests, quantile_disc(latency_ms, 0.99) as p99_ms
           from endpoint_requests where latency_ms is not null group by 1),
b as (select *, p99_ms > 500 as breach from m)
select b.minute_start, b.requests, b.p99_ms, b.breach,
  b.breach and coalesce(b1.breach, false) and coalesce(b2.breach, false) as alarm
from b left join b b1 on b1.minute_start = b.minute_start - interval 1 minute
       left join b b2 on b2.minute_start = b.minute_start - interval 2 minute
"""

ROUTE_DEAD_LETTERS = """
with d as (select distinct * from alert_deliveries where message_id <> 'unknown'),
x as (select max(attempted_at) as ref_time from alert_deliveries),
m as (select message_id, cast(count(distinct attempt) as integer) as attempts, bool_or(http_status = 200) as ok,
        min(attempted_at) as first_attempt_at, max(attempted_at) as last_attempt_at from d group by 1),
s as (select *, case when ok then 'delivered' when attempts >= 3 then 'dead_letter' else 'retry' end as status from m)
select message_id, attempts, status, first_attempt_at, last_attempt_at,
  (status = 'retry' and first_attempt_at < ref_time - interval 1 day) or (status = 'dead_letter' and last_attempt_at < ref_time - interval 14 day) as expired
from s, x
"""

TRIAGE_ALERT_MESSAGES = """
with p as (select message_id, receive_count, try_cast(body as json) as j from alert_queue),
k as (select *, json_type(j) as t, json_type(j, '$.fraud_probability') as pt, json_type(j, '$.transaction_value') as vt from p)
select coalesce(message_id, 'unknown') as message_id, receive_count,
  case when j is null or t <> 'OBJECT' then 'fail'
       when pt is not null and pt not in ('DOUBLE', 'UBIGINT', 'BIGINT', 'BOOLEAN') then 'fail'
       when coalesce(cast(json_extract(j, '$.fraud_probability') as double), 0.0) < 0.7 then 'skip'
       when vt in ('VARCHAR', 'OBJECT', 'ARRAY') then 'fail'
       else 'send' end as outcome
from k
"""

def _enum_code(column: str, mapping: dict[str, int]) -> str:
    key = f"upper({_strip(column)})"
    return "cast(case " + " ".join(f"when {key} = '{k}' then {v}" for k, v in mapping.items()) + " end as float)"


ENCODE_FEATURES = f"""
select capture_id,
  cast(age as float) as age,
  cast(case when gender is null then null when lower({_strip('gender')}) = 'male' then 1
            when lower({_strip('gender')}) = 'female' then 2 else 0 end as float) as gender_code,
  case when regexp_matches({_strip('location')}, '{GROUPED_INTEGER_PATTERN}')
       then cast(replace({_strip('location')}, '_', '') as float) end as location,
  {_enum_code('subscription_type', {"FREE": 0, "STANDARD": 1, "PREMIUM": 2})} as subscription_type_code,
  cast(tenure_months as float) as tenure_months,
  {_enum_code('income_bracket', {"LOW": 0, "MED": 1, "HIGH": 2})} as income_bracket_code,
  cast(event_created_at_ts as float) as event_created_at_ts,
  cast(case when isnan(transaction_value) then null else transaction_value end as float) as transaction_value,
  {_enum_code('channel_type', {"ONLINE": 0, "IN-STORE": 1})} as channel_code
from score_captures
"""

ACTIVE_VERSION = "(select model_version from model_versions where status = 'active' order by deployed_at desc, model_version desc limit 1)"

# Walks every tree of the active version node by node with a recursive CTE.
SCORE_TRANSACTIONS = f"""
with recursive
f as ({ENCODE_FEATURES}),
n as (select distinct * from model_nodes where model_version = {ACTIVE_VERSION}),
walk(capture_id, tree_id, node_id) as (
  select f.capture_id, n.tree_id, n.node_id from f cross join n where n.node_id = 0
  union all
  select w.capture_id, w.tree_id,
    case when v.x is null then v.missing_node
         when v.threshold is not null then case when v.x < v.threshold then v.yes_node else v.no_node end
         when v.x = floor(v.x) and list_contains(v.categories, cast(v.x as integer)) then v.yes_node
         else v.no_node end
  from walk w join (
    select f.capture_id, n.tree_id, n.node_id, n.threshold, n.categories, n.yes_node, n.no_node, n.missing_node,
      case n.feature when 'age' then f.age when 'gender_code' then f.gender_code when 'location' then f.location
        when 'subscription_type_code' then f.subscription_type_code when 'tenure_months' then f.tenure_months
        when 'income_bracket_code' then f.income_bracket_code when 'event_created_at_ts' then f.event_created_at_ts
        when 'transaction_value' then f.transaction_value when 'channel_code' then f.channel_code end as x
    from n join f on true where n.feature is not null
  ) v on v.capture_id = w.capture_id and v.tree_id = w.tree_id and v.node_id = w.node_id
),
leaves as (select w.capture_id, sum(n.leaf_value) as s from walk w join n on n.tree_id = w.tree_id and n.node_id = w.node_id
           where n.feature is null group by 1),
b as (select coalesce((select base_margin from model_versions where model_version = {ACTIVE_VERSION}), 0) as base)
select f.capture_id, {ACTIVE_VERSION} as model_version, b.base + coalesce(l.s, 0) as margin,
  1 / (1 + exp(-(b.base + coalesce(l.s, 0)))) as fraud_probability
from f cross join b left join leaves l on l.capture_id = f.capture_id
"""

FLAG_SCORES = f"""
select capture_id, fraud_probability,
  fraud_probability >= coalesce((select flag_threshold from model_versions where model_version = {ACTIVE_VERSION}), 0.5) as fraud_flag,
  model_version
from ({SCORE_TRANSACTIONS})
"""


ORACLES: dict[str, str] = {
    "ingest_transactions": INGEST_TRANSACTIONS,
    "ingest_profile_changes": INGEST_PROFILE_CHANGES,
    "encode_gender": ENCODE_GENDER,
    "encode_subscription": ENCODE_SUBSCRIPTION,
    "encode_income": ENCODE_INCOME,
    "encode_channel": ENCODE_CHANNEL,
    "encode_location": ENCODE_LOCATION,
    "encode_event_time": ENCODE_EVENT_TIME,
    "encode_numeric": ENCODE_NUMERIC,
    "rolling_activity": ROLLING_ACTIVITY,
    "activity_buckets": ACTIVITY_BUCKETS,
    "filter_flagged": FILTER_FLAGGED,
    "filter_alerts": FILTER_ALERTS,
    "join_ground_truth": JOIN_GROUND_TRUTH,
    "alert_threshold_sweep": ALERT_THRESHOLD_SWEEP,
    "label_coverage": LABEL_COVERAGE,
    "class_balance": CLASS_BALANCE,
    "roc_auc": ROC_AUC,
    "calibration": CALIBRATION,
    "flag_rate_monitor": FLAG_RATE_MONITOR,
    "group_imbalance": GROUP_IMBALANCE,
    "prediction_bias": PREDICTION_BIAS,
    "error_alarm": ERROR_ALARM,
    "latency_alarm": LATENCY_ALARM,
    "route_dead_letters": ROUTE_DEAD_LETTERS,
    "triage_alert_messages": TRIAGE_ALERT_MESSAGES,
    "encode_features": ENCODE_FEATURES,
    "score_transactions": SCORE_TRANSACTIONS,
    "flag_scores": FLAG_SCORES,
}

# Keep the pattern constants referenced together for readers of the SQL.
PATTERNS = {"decimal": DECIMAL_PATTERN, "grouped_integer": GROUPED_INTEGER_PATTERN, "plain_integer": PLAIN_INTEGER_PATTERN}
