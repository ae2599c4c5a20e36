"""Calendar dimension for 2024-2027: solar terms, national holidays, lunar dates.

The dimension is generated in Spark (one row per day from ``sequence``), and lunar
months are computed from the new moons and the solar terms. Dates outside
2024-2027 are flagged ``supported = false`` and get no calendar facts, never a guess.
The dimension has exactly 1,461 rows, so joining it to a fact table is a broadcast.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import floor, radians, sin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 2024, 2027

# the 24 solar terms in calendar order, starting with the January term 小寒
SOLAR_TERM_NAMES = ["小寒", "大寒", "立春", "雨水", "驚蟄", "春分", "清明", "穀雨", "立夏",
                    "小滿", "芒種", "夏至", "小暑", "大暑", "立秋", "處暑", "白露", "秋分",
                    "寒露", "霜降", "立冬", "小雪", "大雪", "冬至"]
# day (MM-DD) of each solar term above, per year, as published by the weather bureau
SOLAR_TERM_DAYS = {
    2024: ["01-06", "01-20", "02-04", "02-19", "03-05", "03-20", "04-04", "04-19", "05-05",
           "05-20", "06-05", "06-21", "07-06", "07-22", "08-07", "08-22", "09-07", "09-22",
           "10-08", "10-23", "11-07", "11-22", "12-06", "12-21"],
    2025: ["01-05", "01-20", "02-03", "02-18", "03-05", "03-20", "04-04", "04-20", "05-05",
           "05-21", "06-05", "06-21", "07-07", "07-22", "08-07", "08-23", "09-07", "09-23",
           "10-08", "10-23", "11-07", "11-22", "12-07", "12-21"],
    2026: ["01-05", "01-20", "02-04", "02-18", "03-05", "03-20", "04-05", "04-20", "05-05",
           "05-21", "06-05", "06-21", "07-07", "07-23", "08-07", "08-23", "09-07", "09-23",
           "10-08", "10-23", "11-07", "11-22", "12-07", "12-21"],
    2027: ["01-05", "01-20", "02-04", "02-19", "03-06", "03-21", "04-05", "04-20", "05-06",
           "05-21", "06-06", "06-21", "07-07", "07-23", "08-08", "08-23", "09-08", "09-23",
           "10-08", "10-23", "11-07", "11-22", "12-07", "12-22"],
}
# national holidays (the named day of each), per year
HOLIDAYS = {
    2024: [("01-01", "中華民國開國紀念日"), ("02-10", "春節"), ("02-28", "和平紀念日"),
           ("04-04", "兒童節 / 清明節"), ("05-01", "勞動節"), ("06-10", "端午節"),
           ("09-17", "中秋節"), ("10-10", "國慶日")],
    2025: [("01-01", "中華民國開國紀念日"), ("01-29", "春節"), ("02-28", "和平紀念日"),
           ("04-04", "兒童節 / 清明節"), ("05-01", "勞動節"), ("05-31", "端午節"),
           ("10-06", "中秋節"), ("10-10", "國慶日")],
    2026: [("01-01", "中華民國開國紀念日"), ("02-17", "春節"), ("02-28", "和平紀念日"),
           ("04-04", "兒童節"), ("04-05", "清明節"), ("05-01", "勞動節"), ("06-19", "端午節"),
           ("09-25", "中秋節"), ("10-10", "國慶日")],
    2027: [("01-01", "中華民國開國紀念日"), ("02-06", "春節"), ("02-28", "和平紀念日"),
           ("04-04", "兒童節"), ("04-05", "清明節"), ("05-01", "勞動節"), ("06-09", "端午節"),
           ("09-15", "中秋節"), ("10-10", "國慶日")],
}


def new_moon(k: int) -> date:
    """Day, at UTC+8, of the k-th new moon after that of 6 January 2000.

    Mean new moon plus the larger periodic terms of the Sun's and the Moon's orbits
    (Meeus, Astronomical Algorithms), good to about two minutes.
    """
    t = k / 1236.85
    sun = radians(2.5534 + 29.10535670 * k)
    moon = radians(201.5643 + 385.81693528 * k + 0.0107582 * t * t)
    node = radians(160.7108 + 390.67050284 * k - 0.0016118 * t * t)
    e = 1 - 0.002516 * t
    julian = 2451550.09766 + 29.530588861 * k + 0.00015437 * t * t + (
        -0.40720 * sin(moon) + 0.17241 * e * sin(sun) + 0.01608 * sin(2 * moon) + 0.01039 * sin(2 * node)
        + 0.00739 * e * sin(moon - sun) - 0.00514 * e * sin(moon + sun) + 0.00208 * e * e * sin(2 * sun)
        - 0.00111 * sin(moon - 2 * node) - 0.00057 * sin(moon + 2 * node) + 0.00056 * e * sin(2 * moon + sun)
        - 0.00042 * sin(3 * moon) + 0.00042 * e * sin(sun + 2 * node) + 0.00038 * e * sin(sun - 2 * node)
        - 0.00024 * e * sin(2 * moon - sun))
    earth_rotation = 70 / 86400  # seconds by which uniform time is ahead of clocks
    return date(1970, 1, 1) + timedelta(days=floor(julian - earth_rotation + 8 / 24 - 2440587.5))


def lunar_months() -> list[tuple[date, date, int, int, bool]]:
    """``first day, last day, lunar year, month, leap`` of every month of the supported years.

    A month begins on the day of a new moon and is numbered by the major solar term (every
    second one) that it holds: 雨水 makes month 1. A month without one repeats the number
    before it as a leap month.
    """
    terms = {date.fromisoformat(f"{year}-{day}"): (i + 11) % 12 + 1
             for year, days in SOLAR_TERM_DAYS.items() for i, day in enumerate(days[1::2])}
    first, last = date(FIRST_YEAR, 1, 1), date(LAST_YEAR, 12, 31)
    k = int((FIRST_YEAR - 2000) * 12.3685) - 2
    moons = [new_moon(i) for i in range(k, k + 13 * (LAST_YEAR - FIRST_YEAR + 1) + 5)]
    months = [(a, b) for a, b in zip(moons, moons[1:]) if b > first and a <= last]
    numbers = [next((n for day, n in terms.items() if a <= day < b), None) for a, b in months]
    # the outer months may hold a term of a year that isn't listed
    numbers[0] = numbers[0] or (numbers[1] - 2) % 12 + 1
    numbers[-1] = numbers[-1] or numbers[-2] % 12 + 1
    out, year, month = [], FIRST_YEAR - 1, 0
    for (a, b), number in zip(months, numbers):
        month, leap = number or month, number is None
        year += month == 1 and not leap
        out.append((a, b - timedelta(days=1), year, month, leap))
    return out


def _lunar_days(spark: SparkSession) -> DataFrame:
    months = spark.createDataFrame(lunar_months(), "first date, last date, lunar_year int, lunar_month int, lunar_leap boolean")
    days = months.withColumn("date", F.explode(F.sequence("first", "last")))
    return days.select("date", "lunar_year", "lunar_month", (F.datediff("date", "first") + 1).alias("lunar_day"), "lunar_leap")


def calendar_dimension(spark: SparkSession) -> DataFrame:
    """One row per day of 2024-2027 with solar term, holiday and lunar date."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(f"{FIRST_YEAR}-01-01").cast("date"), F.lit(f"{LAST_YEAR}-12-31").cast("date")))
        .alias("date"))
    terms = spark.createDataFrame(
        [(f"{y}-{d}", SOLAR_TERM_NAMES[i]) for y, ds in SOLAR_TERM_DAYS.items()
         for i, d in enumerate(ds)], "d string, solar_term string") \
        .select(F.to_date("d").alias("date"), "solar_term")
    holidays = spark.createDataFrame(
        [(f"{y}-{d}", name) for y, hs in HOLIDAYS.items() for d, name in hs],
        "d string, holiday string").select(F.to_date("d").alias("date"), "holiday")
    return (days.join(terms, "date", "left").join(holidays, "date", "left")
            .join(_lunar_days(spark), "date", "left"))


def enrich_dates(df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Left-join a date column to the calendar; dates outside it are unsupported."""
    # the calendar has one row per day of four years (1,461 rows) by construction
    cal = F.broadcast(calendar.withColumnRenamed("date", "_cal_date"))
    j = df.join(cal, df[date_col] == F.col("_cal_date"), "left")
    return j.withColumn("supported", F.col("_cal_date").isNotNull()).drop("_cal_date")


def calendar_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Award dates with solar term, holiday and lunar date (2024-2027 supported)."""
    a = read_table(spark, root, "procurement_awards").select("award_id", "award_date")
    e = enrich_dates(a, "award_date", calendar_dimension(spark))
    return e.select("award_id", "award_date", "supported", "solar_term", "holiday",
                    "lunar_year", "lunar_month", "lunar_day", "lunar_leap",
                    F.coalesce(F.col("holiday").isNotNull(), F.lit(False)).alias("is_holiday"))
