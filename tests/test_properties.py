"""Generated inputs checked against a plain-Python reading of the same rules."""

import re
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kerbside.functions import clock_seconds, parse_utc_time

DIGITS = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")


@st.composite
def time_texts(draw):
    year = draw(st.sampled_from(["2025", "2024", "1999", "0001"]))
    text = f"{year}-{draw(DIGITS)}-{draw(DIGITS)}"
    if draw(st.booleans()):
        text += draw(st.sampled_from([" ", "T", "  ", "/"])) + f"{draw(DIGITS)}:{draw(DIGITS)}"
        if draw(st.booleans()):
            text += f":{draw(DIGITS)}"
            if draw(st.booleans()):
                text += "." + draw(st.text(alphabet="0123456789", min_size=1, max_size=6))
    if draw(st.booleans()):
        text += draw(st.sampled_from(["Z", "z", "+01:00", " "]))
    return draw(st.sampled_from([text, text, text, "n/a", "", "03/02/2025 07:15:22", text[1:]]))


def python_utc_time(text):
    match = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?Z?", text or "")
    if not match:
        return None
    y, mo, d, h, mi, s, frac = match.groups()
    try:
        value = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                         int((frac or "0")[:6].ljust(6, "0")), tzinfo=timezone.utc)
    except ValueError:
        return None
    return value


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_texts(), min_size=200, max_size=200))
def test_time_text_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_utc_time("t").alias("ts")).collect()]
    for text, value in zip(texts, got):
        expected = python_utc_time(text)
        if expected is None:
            assert value is None, text
        else:
            assert value is not None and value.replace(tzinfo=timezone.utc) == expected, text


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(
    st.tuples(DIGITS, DIGITS, st.one_of(st.none(), DIGITS)).map(
        lambda p: f"{p[0]}:{p[1]}" + (f":{p[2]}" if p[2] is not None else "")),
    st.sampled_from(["", "-", "1:02:03", "00:00:00.5", "ab:cd"]), st.none()), min_size=200, max_size=200))
def test_clock_seconds_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(clock_seconds("t").alias("s")).collect()]
    for text, value in zip(texts, got):
        match = re.fullmatch(r"(\d{2}):(\d{2})(?::(\d{2}))?", text or "")
        expected = None
        if match:
            h, m, s = int(match.group(1)), int(match.group(2)), int(match.group(3) or 0)
            if h < 24 and m < 60 and s < 60:
                expected = 3600 * h + 60 * m + s
        assert value == expected, text
