"""User keys and the four tag families of user profiles.

* user key: the first non-empty of imei, mac, idfa, androidid, openudid (in
  that order - androidid is preferred over openudid), else '未知' ("unknown").
* LC: 'LC' + ad-slot type code, with a '0' in front of codes below 10
  (1 -> LC01, 0 -> LC00, -1 -> LC0-1, 123 -> LC123).
* LN: 'LN' + ad-slot type name as stored.
* CN: 'CN' + platform provider (channel) id.
* client class: D00010001/2/3 for providers 1/2/3, D00010004 for any other.

All are built-in string expressions; the slot code is converted to text before
the prefix is chosen, so a numeric branch can never drop the leading zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlake.schema import UNKNOWN, USER_KEY_COLUMNS


def _non_empty(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(""))


def known_user() -> Column:
    """The event's user key, or NULL when it carries no device id."""
    return F.coalesce(*[_non_empty(c) for c in USER_KEY_COLUMNS])


def user_key() -> Column:
    """The event's user key, or '未知' when it carries no device id."""
    return F.coalesce(known_user(), F.lit(UNKNOWN))


def user_key_source() -> Column:
    """Which device-id column supplies the user key, or 'none'."""
    branches = F.when(_non_empty(USER_KEY_COLUMNS[0]).isNotNull(), F.lit(USER_KEY_COLUMNS[0]))
    for c in USER_KEY_COLUMNS[1:]:
        branches = branches.when(_non_empty(c).isNotNull(), F.lit(c))
    return branches.otherwise(F.lit("none"))


def adspace_type_tag(code: str = "adspacetype") -> Column:
    pad = F.when(F.col(code) < 10, F.lit("0")).otherwise(F.lit(""))
    return F.concat(F.lit("LC"), pad, F.col(code).cast("string"))


def adspace_name_tag(name: str = "adspacetypename") -> Column:
    return F.concat(F.lit("LN"), F.col(name))


def channel_tag(provider: str = "adplatformproviderid") -> Column:
    return F.concat(F.lit("CN"), F.col(provider).cast("string"))


def client_tag(source: str = "adplatformproviderid") -> Column:
    """The client class; it reads the provider id unless another column is named."""
    c = F.col(source)
    return (
        F.when(c == 1, F.lit("D00010001"))
        .when(c == 2, F.lit("D00010002"))
        .when(c == 3, F.lit("D00010003"))
        .otherwise(F.lit("D00010004"))
    )


def with_count(tag: Column, n: Column) -> Column:
    """A tag with its count, as 'TAG->n'."""
    return F.concat(tag, F.lit("->"), n.cast("string"))
