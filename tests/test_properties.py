"""Property tests: month cleaning and outcome parsing agree with a plain statement of the rules."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.functions import month_parts
from starmart.plans.staging import parse_outcomes_frame


def expected_month(raw):
    if raw is None:
        return (None, None)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})", raw)
    if m and 1 <= int(m.group(2)) <= 12:
        return (int(m.group(1)), int(m.group(2)))
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", raw)
    if m:
        try:
            d = datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return (None, None)
        return (d.year, d.month)
    return (None, None)


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
month_text = st.one_of(
    st.none(),
    st.builds(lambda y, m: f"{y}-{m}", st.integers(1990, 2030), digits),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1990, 2030), digits, digits),
    st.text(alphabet="0123456789-/ nTBCa", max_size=12),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(month_text, min_size=1, max_size=40))
def test_month_parts_match_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m string")
    y, m = month_parts("m")
    got = [(r[0], r[1]) for r in df.select(y, m).collect()]
    assert got == [expected_month(v) for v in values]


def expected_parse(line):
    head = line.split(":", 1)[0]
    crime_id = head[17:81]
    piece = head[95:102]
    mm = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})", piece)
    year, month = (int(mm.group(1)), int(mm.group(2))) if mm and 1 <= int(mm.group(2)) <= 12 else (None, None)
    outcome = line.split(":", 1)[1].strip(" ") if ":" in line else None
    return (crime_id, year, month, outcome)


segment = st.text(alphabet="abcdef0123456789 :;,\t-xé", max_size=40)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.builds(lambda a, b, c, d: a + b + c + d, segment, segment, segment, segment), min_size=1,
                max_size=30))
def test_outcome_parsing_matches_rules(spark, lines):
    # Made-up outcome lines of random text for the test.
    df = spark.createDataFrame([(ln, 0, None) for ln in lines], "line string, source_id bigint, published_at timestamp")
    got = [tuple(r)[:4] for r in parse_outcomes_frame(df).collect()]
    assert got == [expected_parse(ln) for ln in lines if len(ln) > 0]
