"""Display formats against a plain Python statement of the same rules."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from stridewise.functions.numeric import ascent_rate, metres_to_km, seconds_to_minutes


def half_up(x: float, places: int) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def py_measure(x, places, unit):
    if x is None:
        return None
    return f"{half_up(x, places):,.{places}f}".replace(",", " ") + unit


def py_duration(m):
    if m is None:
        return None
    whole = int(half_up(m, 0))
    if whole == 0:
        return None
    h, rest = divmod(whole, 60)
    return f"{h}h {rest:02d}min" if h > 0 else f"{rest}min"


def py_pace(p):
    if p is None or p <= 0:
        return "0:00 min/km"
    s = int(half_up(p * 60, 0))
    return f"{s // 60}:{s % 60:02d} min/km"


def test_conversions_round_half_up_on_decimals(spark):
    df = spark.createDataFrame([(1005.0, 3599, 50.0, 3000), (1004.9, 0, 10.0, 0), (-1005.0, 60, None, 60),
                                (None, None, 1.0, None)], "m double, s int, g double, t int")
    got = [tuple(r) for r in df.select(metres_to_km(F.col("m")), seconds_to_minutes(F.col("s")),
                                       ascent_rate(F.col("g"), F.col("t"))).collect()]
    assert got == [(1.01, 59.98, 60.0), (1.0, 0.0, 0.0), (-1.01, 1.0, None), (None, None, 0.0)]
