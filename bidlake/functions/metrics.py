"""The request, bidding, delivery and spend metrics of the bid log.

Event predicates:

* E   - effective:  iseffective = 1
* EB  - billable:   E and isbilling = 1
* BID - a bid:      EB and isbid = 1 and adorderid <> 0
* WIN - a win:      EB and iswin = 1

Metrics, each an aggregate over a group of events:

* raw / valid / ad requests: requestmode = 1 with processnode in 1..3, 2..3
  and = 3; stage 0 and stages above 3 add nothing to this funnel.
* bids counts BID or WIN events; wins counts WIN events that are not BID.  A
  winning bid therefore counts as a bid and not as a win - the long-standing
  rule of this report, kept so figures stay comparable over time.
* ad impressions / clicks: E with requestmode 2 or 3 / requestmode 3, so every
  click is also an impression; media impressions / clicks: the same under EB.
* ad spend / ad cost: sum of winprice / adpayment over all WIN events (BID or
  not), divided by 1000 once after summing.

All metrics are plain aggregate expressions, so any number of them run in one
hash aggregation with map-side partial aggregation (a hot key is combined
before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 1000.0


def effective() -> Column:
    return F.col("iseffective") == 1


def billable() -> Column:
    return effective() & (F.col("isbilling") == 1)


def is_bid() -> Column:
    return billable() & (F.col("isbid") == 1) & (F.col("adorderid") != 0)


def is_win() -> Column:
    return billable() & (F.col("iswin") == 1)


def _request_at(low: int, high: int) -> Column:
    return (F.col("requestmode") == 1) & F.col("processnode").between(low, high)


def request_funnel() -> list[Column]:
    return [
        F.count_if(_request_at(1, 3)).alias("raw_requests"),
        F.count_if(_request_at(2, 3)).alias("valid_requests"),
        F.count_if(_request_at(3, 3)).alias("ad_requests"),
    ]


def bidding() -> list[Column]:
    return [
        F.count_if(is_bid() | is_win()).alias("bids"),
        F.count_if(is_win() & ~is_bid()).alias("wins"),
    ]


def _delivery(pred: Column, prefix: str) -> list[Column]:
    return [
        F.count_if(pred & F.col("requestmode").isin(2, 3)).alias(f"{prefix}_impressions"),
        F.count_if(pred & (F.col("requestmode") == 3)).alias(f"{prefix}_clicks"),
    ]


def ad_delivery() -> list[Column]:
    return _delivery(effective(), "ad")


def media_delivery() -> list[Column]:
    return _delivery(billable(), "media")


def _won_total(column: str) -> Column:
    return F.sum(F.when(is_win(), F.col(column)).otherwise(F.lit(0.0)))


def spend() -> list[Column]:
    return [
        (_won_total("winprice") / MONEY_SCALE).alias("ad_spend"),
        (_won_total("adpayment") / MONEY_SCALE).alias("ad_cost"),
    ]


def mergeable_metrics() -> list[Column]:
    """The metrics as mergeable state: counts plus undivided money totals.

    Partial reports (per day, per batch, per city) add up exactly in this form;
    :func:`finish_metrics` turns state into report columns.
    """
    return (
        request_funnel() + bidding() + ad_delivery() + media_delivery()
        + [_won_total("winprice").alias("winprice_total"),
           _won_total("adpayment").alias("adpayment_total")]
    )


STATE_TOTALS = {"ad_spend": "winprice_total", "ad_cost": "adpayment_total"}


def merge_state() -> list[Column]:
    """Aggregates that add mergeable state rows together."""
    return [F.sum(c).alias(c) for c in COUNT_METRICS] + [
        F.sum(t).alias(t) for t in STATE_TOTALS.values()
    ]


def finish_metrics() -> list[Column]:
    """Report columns from mergeable state, in report order."""
    return [F.col(c) for c in COUNT_METRICS] + [
        (F.col(t) / MONEY_SCALE).alias(m) for m, t in STATE_TOTALS.items()
    ]


def all_metrics() -> list[Column]:
    """The eleven report metrics in report order."""
    return request_funnel() + bidding() + ad_delivery() + media_delivery() + spend()


COUNT_METRICS = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "ad_impressions", "ad_clicks", "media_impressions", "media_clicks",
]
SUM_METRICS = ["ad_spend", "ad_cost"]


def request_validity() -> list[Column]:
    """Raw and valid requests where every stage from 1 (or 2) upward counts."""
    request = F.col("requestmode") == 1
    return [
        F.count_if(request & (F.col("processnode") >= 1)).alias("allreq"),
        F.count_if(request & (F.col("processnode") >= 2)).alias("validreq"),
    ]


def request_flags() -> list[Column]:
    """Per-event 0/1 request flags (stages from 1, and from 2, upward)."""
    request = F.col("requestmode") == 1
    return [
        F.when(request & (F.col("processnode") >= 1), 1).otherwise(0).alias("allreq"),
        F.when(request & (F.col("processnode") >= 2), 1).otherwise(0).alias("validreq"),
    ]


# Equivalent SQL (DuckDB): the eleven metrics as first-match CASE rules over a
# relation with the log's columns, used to test the expressions above.
_BID = "iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0"
_WIN = "iseffective = 1 AND isbilling = 1 AND iswin = 1"
METRICS_SQL = f"""
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 1 THEN 1
                WHEN requestmode = 1 AND processnode = 2 THEN 1
                WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 2 THEN 1
                WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN {_BID} THEN 1 WHEN {_WIN} THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN {_BID} THEN 0 WHEN {_WIN} THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  CAST(sum(CASE WHEN iseffective = 1 AND requestmode = 2 THEN 1
                WHEN iseffective = 1 AND requestmode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_impressions,
  CAST(sum(CASE WHEN iseffective = 1 AND requestmode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_clicks,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND requestmode = 2 THEN 1
                WHEN iseffective = 1 AND isbilling = 1 AND requestmode = 3 THEN 1 ELSE 0 END) AS BIGINT)
       AS media_impressions,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND requestmode = 3 THEN 1 ELSE 0 END) AS BIGINT)
       AS media_clicks,
  sum(CASE WHEN {_WIN} THEN winprice ELSE 0.0 END) / 1000.0 AS ad_spend,
  sum(CASE WHEN {_WIN} THEN adpayment ELSE 0.0 END) / 1000.0 AS ad_cost
"""
