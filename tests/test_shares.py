"""Share text equals exact decimal rounding, half away from zero, for any amounts."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfshare.functions.shares import share_text

cents = st.integers(min_value=-10**13, max_value=10**13)


def expected(b: Decimal, m: Decimal):
    if m == 0:
        return None
    v = int((b * 10000 / m).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return f"{'-' if v < 0 else ''}{abs(v) // 100}.{abs(v) % 100:02d}%"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40))
def test_share_text_matches_exact_rounding(spark, pairs):
    from decimal import localcontext
    rows = [(Decimal(b).scaleb(-2), Decimal(m).scaleb(-2)) for b, m in pairs]
    df = spark.createDataFrame(rows, "b decimal(38,2), m decimal(38,2)")
    got = [r[0] for r in df.select(share_text(df.b, df.m)).collect()]
    with localcontext() as ctx:
        ctx.prec = 80
        want = [expected(b, m) for b, m in rows]
    assert got == want


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("800.00")),
                                (Decimal("-1.00"), Decimal("800.00")),
                                (Decimal("5.00"), Decimal("0.00")),
                                (None, Decimal("3.00"))], "b decimal(38,2), m decimal(38,2)")
    got = [r[0] for r in df.select(share_text(df.b, df.m)).collect()]
    assert got == ["0.13%", "-0.13%", None, None]


def test_near_key_trims_any_surrounding_space(spark):
    from shelfshare.functions.taxonomy import SubCategoryMap
    m = SubCategoryMap((("Bars", "Bars"), ("Yogurt", "Yogurt")))
    # Made-up spellings: trailing space, no-break space, tab, other case, unrelated.
    df = spark.createDataFrame([("Yogurt ",), ("bars ",), ("\tBARS",), ("Soda",), (None,)], "s string")
    assert [r[0] for r in df.select(m.near_key(df.s)).collect()] == ["Yogurt", "Bars", "Bars", None, None]
