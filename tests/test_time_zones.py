"""Reporting-zone conversion checked row by row against Python's zoneinfo."""

import datetime as dt
import re
from zoneinfo import ZoneInfo

import pytest

from mentionlab.plans import core

EPOCH = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _expected_local(created_utc, zone):
    if created_utc is None or not EPOCH.match(created_utc):
        return None
    n = int(created_utc.strip())
    if not -62135596800 <= n <= 253402300799:
        return None
    utc = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)
    if zone == "UTC":
        return utc
    try:
        local = utc.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone))
    except OverflowError:
        return None
    return local.replace(tzinfo=None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_local_time_and_month(spark, sf001, zone):
    raw = {r["id"]: r["created_utc"] for r in
           spark.read.parquet(f"{sf001}/comments.parquet").select("id", "created_utc").collect()}
    local = core.to_local_time_job(spark, sf001, tz=zone).collect()
    months = {(r["id"], r["year"], r["month"]) for r in core.year_month_job(spark, sf001, tz=zone).collect()}
    for r in local:
        want = _expected_local(raw[r["id"]], zone)
        assert r["local_time"] == want, (raw[r["id"]], r["local_time"], want)
        if want is not None:
            assert (r["id"], want.year, want.month) in months


def test_invalid_zone_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        core.to_local_time_job(spark, sf001, tz="EDT")
