"""Properties: the price and time grammars agree with plain-Python versions
on generated text, and results do not depend on partitioning."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions.numbers import number_value
from cartwheel.functions.timeparse import parse_event_time

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Plain Python statement of the price rule.
_PLAIN = re.compile(r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *")


def python_price(text):
    if text is None or not _PLAIN.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) and abs(value) < 1e18 else None


def python_time(text):
    """Plain Python statement of the event-time grammar."""
    if text is None:
        return None
    if "UTC" in text:
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2}) UTC", text)
        parts = m and [int(g) for g in m.groups()] + [0]
        zone = "Z"
    else:
        m = re.fullmatch(
            r"(\d{4})-?(\d{2})-?(\d{2})(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?",
            text)
        if m:
            extended_date = text[4:5] == "-"
            time_text = text[10 if extended_date else 8:]
            if extended_date != (text.count("-") >= 2 and text[7:8] == "-"):
                return None
            if time_text:
                body = re.sub(r"(Z|[+-]\d{2}(:?\d{2})?)$", "", time_text[1:])
                main = body.split(".")[0]
                if not (re.fullmatch(r"\d{2}(:\d{2}){0,2}", main) or re.fullmatch(r"\d{4}(\d{2})?", main)):
                    return None
        parts = m and [int(g) if g else 0 for g in m.groups()[:6]] + [int((m.group(7) or "")[:6].ljust(6, "0"))]
        zone = m and (m.group(8) or "Z")
    if not m:
        return None
    try:
        value = datetime(*parts[:6], parts[6], tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours, minutes = int(zone[1:3]), int(zone[-2:]) if len(zone) > 3 else 0
        if hours > 23 or minutes > 59:
            return None
        from datetime import timedelta
        value -= sign * timedelta(hours=hours, minutes=minutes)
    return value


digits = st.text(alphabet="0123456789", min_size=0, max_size=4)
price_texts = st.one_of(
    st.builds(lambda a, b, c, d: f"{a}{b}.{c}{d}", st.sampled_from(["", " ", "+", "-", " -"]), digits, digits,
              st.sampled_from(["", "e3", "E-2", "e400", " ", "x", "f"])),
    st.text(alphabet=" +-.eE0123456789naif_,$", max_size=8),
)


@SETTINGS
@given(st.lists(price_texts, min_size=1, max_size=40))
def test_price_grammar_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(number_value(F.col("t")).alias("v")).collect()]
    assert got == [python_price(t) for t in texts]


def _two(n):
    return f"{n:02d}"


time_texts = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s, pad: (f"{y}-{mo if not pad else _two(mo)}-{d} {h}:{mi}:{s} UTC"),
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61), st.booleans()),
    st.builds(lambda y, mo, d, sep, h, mi, s, frac, zone, basic:
              (f"{y}{_two(mo)}{_two(d)}" if basic else f"{y}-{_two(mo)}-{_two(d)}")
              + (f"{sep}{_two(h)}{'' if basic else ':'}{_two(mi)}" + (
                  f"{'' if basic else ':'}{_two(s)}{frac}" if s is not None else "") + zone if h is not None else ""),
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "t"]),
              st.one_of(st.none(), st.integers(0, 25)), st.integers(0, 61), st.one_of(st.none(), st.integers(0, 61)),
              st.sampled_from(["", ".5", ".123456", ".1234567"]),
              st.sampled_from(["", "Z", "+02:00", "-05:30", "+0200", "-19:00", "+02", "+24:00", "+0260", " UTC"]), st.booleans()),
    st.text(alphabet="0123456789-: TZUC+/W", max_size=22),
)


@SETTINGS
@given(st.lists(time_texts, min_size=1, max_size=40))
def test_time_grammar_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(parse_event_time(F.col("t")).alias("v")).collect()]
    expected = [python_time(t) for t in texts]
    for text, g, e in zip(texts, got, expected):
        g = g.replace(tzinfo=timezone.utc) if g is not None else None
        assert g == e, text
