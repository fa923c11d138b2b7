"""Property checks against plain Python: generated keys and amounts, evaluated in one Spark job each."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.functions.dates import date_from_key
from starmart.functions.money import net_amount

KEYS = st.one_of(
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    st.integers(min_value=10000101, max_value=99991231),
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: int(d.strftime("%Y%m%d"))),
    st.none(),
)


def python_date(k):
    if k is None:
        return None
    text = str(k)
    if len(text) != 8 or not text.isdigit():
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(KEYS, min_size=1, max_size=300))
def test_date_keys_parse_like_python(spark, keys):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k int")
    got = {r["i"]: r["d"] for r in df.select("i", date_from_key("k").alias("d")).collect()}
    assert got == {i: python_date(k) for i, k in enumerate(keys)}


CENTS = st.integers(min_value=-10**8, max_value=10**8).map(lambda c: Decimal(c).scaleb(-2))
DISCOUNTS = st.integers(min_value=0, max_value=99).map(lambda c: Decimal(c).scaleb(-2))


def python_net(q, p, d):
    if q is None or p is None or d is None:
        return None
    exact = Decimal(q) * p * (1 - d)
    return exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.integers(min_value=-5, max_value=40), st.none()),
            st.one_of(CENTS, st.none()),
            st.one_of(DISCOUNTS, st.none()),
        ),
        min_size=1,
        max_size=300,
    )
)
def test_net_amount_is_exact_decimal_rounding(spark, rows):
    df = spark.createDataFrame(
        [(i, q, p, d) for i, (q, p, d) in enumerate(rows)],
        "i int, quantity int, unit_price decimal(12,2), discount decimal(4,2)",
    )
    got = {r["i"]: r["t"] for r in df.select("i", net_amount().alias("t")).collect()}
    assert got == {i: python_net(q, p, d) for i, (q, p, d) in enumerate(rows)}


LINES = st.lists(
    st.tuples(st.one_of(st.integers(min_value=1, max_value=8), st.none()), st.integers(min_value=20250101, max_value=20250103)),
    min_size=1,
    max_size=200,
)


VERSIONS = st.lists(
    st.tuples(st.integers(min_value=1, max_value=30), st.integers(min_value=0, max_value=5), st.integers(min_value=0, max_value=99)),
    min_size=1,
    max_size=200,
)


@settings(max_examples=5, deadline=None)
@given(VERSIONS, st.integers(min_value=1, max_value=9))
def test_current_lines_keep_each_lines_latest_landing(spark, versions, parts):
    from starmart.operators.current import current_lines, first_lines

    # Equal (sale_id, landed_at) rows must be copies, so the value is derived from both.
    rows = [(sid, dt.datetime(2025, 1, 1) + dt.timedelta(days=d), sid * 1000 + d) for sid, d, _ in versions]
    df = spark.createDataFrame(rows, "sale_id long, landed_at timestamp, v long").repartition(parts)
    latest, first = {}, {}
    for sid, ts, v in rows:
        if sid not in latest or ts > latest[sid][0]:
            latest[sid] = (ts, v)
        if sid not in first or ts < first[sid][0]:
            first[sid] = (ts, v)
    assert sorted((r["sale_id"], r["v"]) for r in current_lines(df).collect()) == sorted((s, x[1]) for s, x in latest.items())
    assert sorted((r["sale_id"], r["v"]) for r in first_lines(df).collect()) == sorted((s, x[1]) for s, x in first.items())
