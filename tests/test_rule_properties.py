"""Property checks: the column rules against plain-Python statements of the same rules.

Inputs are generated; each property is evaluated for the whole sample in one job.
"""

import datetime as dt
import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glowmart import functions as R

SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))


def run(spark, expr, values, types):
    cols = [f"c{i}" for i in range(len(types))]
    schema = ", ".join(["n int"] + [f"{c} {t}" for c, t in zip(cols, types)])
    df = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], schema)
    rows = df.select("n", expr(*[F.col(c) for c in cols]).alias("out")).orderBy("n").collect()
    return [r["out"] for r in rows]


def rupiah(n: int) -> str:
    return f"{n:,}".replace(",", ".")


def price_rule(text):
    if text is None:
        return None
    rest = re.sub(r"Rp\.\s?|[.]", "", text)
    m = re.fullmatch(r" *[+-]?[0-9]+ *", rest)
    if not m:
        return None
    v = int(rest.strip())
    return v if -(2**63) <= v < 2**63 else None


SHOP_TEXT = st.lists(
    st.sampled_from(["Rp.", "Rp. ", "Rp ", "rp. ", ".", " ", "-", "Price not available", "0", "7", "12", "500", "000"]),
    max_size=6,
).map("".join)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=30, max_size=30),
       st.lists(SHOP_TEXT, min_size=60, max_size=60))
def test_price_rule(spark, amounts, noise):
    texts = [f"Rp. {rupiah(n)}" for n in amounts] + [f"Rp.{rupiah(n)}" for n in amounts[:10]] + noise + [None]
    got = run(spark, R.price, [(t,) for t in texts], ["string"])
    assert got == [price_rule(t) for t in texts]


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**18), min_size=40, max_size=40),
       st.lists(st.text(alphabet="(0123456789.) x", max_size=12), min_size=40, max_size=40))
def test_review_count_rule(spark, counts, noise):
    texts = [f"({n})" for n in counts] + noise
    want = []
    for t in texts:
        m = re.search(r"\((\d+)\)", t)
        want.append(int(m.group(1)) if m and int(m.group(1)) < 2**63 else None)
    assert run(spark, R.review_count, [(t,) for t in texts], ["string"]) == want


@SETTINGS
@given(st.lists(st.text(min_size=0, max_size=40), min_size=50, max_size=50))
def test_surrogate_key_rule(spark, urls):
    want = [int(hashlib.md5(u.encode("utf-8")).hexdigest()[:15], 16) for u in urls]
    assert run(spark, R.surrogate_key, [(u,) for u in urls], ["string"]) == want


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def date_rule(text, as_of):
    if text is None:
        return None
    if "a day ago" in text:
        return as_of - dt.timedelta(days=1)
    m = re.search(r"(\d+) days ago", text)
    if m:
        n = int(m.group(1))
        return as_of - dt.timedelta(days=n) if n < (as_of - dt.date(1, 1, 1)).days else None
    if re.search(r"\d+ hours ago", text):
        return as_of
    m = re.fullmatch(r"(\d{1,2}) (" + "|".join(MONTHS) + r") (\d{4})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), MONTHS.index(m.group(2)) + 1, int(m.group(1)))
    except ValueError:
        return None


DATE_TEXT = st.one_of(
    st.builds(lambda d, mo, y: f"{d} {mo} {y}", st.integers(0, 35), st.sampled_from(MONTHS + ["Agu", "feb"]),
              st.integers(1990, 2030)),
    st.builds(lambda n: f"{n} days ago", st.integers(0, 5000)),
    st.builds(lambda n: f"{n} hours ago", st.integers(0, 48)),
    st.sampled_from(["a day ago", "an hour ago", "1 day ago", "", "yesterday"]),
)


@SETTINGS
@given(st.lists(DATE_TEXT, min_size=80, max_size=80), st.dates(dt.date(2024, 1, 1), dt.date(2025, 12, 31)))
def test_review_date_rule(spark, texts, as_of):
    got = run(spark, R.review_date, [(t, as_of) for t in texts], ["string", "date"])
    assert got == [date_rule(t, as_of) for t in texts]
