"""Invented call histories with the service's patterns, for tests and demonstrations.

Real patient records stay private, so the service works on generated data.
Every value is a hash draw from (row id, seed, purpose), so the output depends
only on the parameters and never on partitioning or the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewscore import schemas

# Invented given and family names for generated patients.
GIVEN_NAMES = ("Ada", "Bram", "Cleo", "Dario", "Edda", "Finn", "Gaia", "Hugo", "Iris", "Jonah",
               "Kaia", "Lio", "Mira", "Nils", "Orla", "Pax", "Quill", "Rhea", "Sami", "Teo")
FAMILY_NAMES = ("Alder", "Brook", "Calloway", "Dunmore", "Ellery", "Fairley", "Garrow", "Hollis",
                "Inman", "Jessop", "Kerrow", "Lindqvist", "Marwood", "Norcott", "Oakes", "Penrose")

# Invented staff surnames for generated rosters.
STAFF_SURNAMES = ("Abbott", "Barlow", "Carver", "Dalton", "Easton", "Fenwick", "Gilmore", "Harlow",
                  "Ingram", "Jarvis", "Kendall", "Lowry", "Mercer", "Nash", "Oldham", "Prescott")
# First staff ID of generated rosters, and the IDs in their range for small ones.
FIRST_STAFF_ID = 19000
STAFF_IDS = 17_000
# Paramedic level shares in percent: primary care, advanced care.
LEVEL_SHARES = (("PCP", 76), ("ACP", 24))
# Home station weights for stations 1 to 6.
STATION_WEIGHTS = (2, 3, 3, 5, 4, 6)

# Acuity draw: a 0-100 draw shifted per station, then banded.
STATION_ACUITY_SHIFT = {1: -5, 2: -3, 4: -10, 6: 7}
# Crew size shares in percent: one, two, three medics.
CREW_SIZE_SHARES = (20, 70, 10)
# Problem codes after which half of the urgent calls bypass to a trauma centre.
BYPASS_CODES = (2.0, 66.0, 67.0)
MAX_AGE_DAYS = 110 * 365
# Groups in which a duty pool's members are numbered.
POOL_BUCKETS = 1024


def synthetic_staff(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """An invented roster of ``n`` staff with unique IDs and the service's mix.

    IDs are a seeded permutation of a range that widens with the roster, so they are unique
    without any shuffle; levels and home stations are weighted draws; platoons 1-4 rotate.
    """
    low, size = FIRST_STAFF_ID, max(STAFF_IDS, 2 * n)
    # A multiplier coprime with the range size makes id -> (a * id + b) mod size a bijection.
    a = next(m for m in range(7919 + seed % 1000, size) if _gcd(m, size) == 1)
    b = seed % size
    level_draw = _draw("level", seed, 100)
    level = F.when(level_draw < LEVEL_SHARES[0][1], F.lit(LEVEL_SHARES[0][0])).otherwise(F.lit(LEVEL_SHARES[1][0]))
    station_draw = _draw("station", seed, sum(STATION_WEIGHTS))
    cases = None
    bound = 0
    for number, weight in enumerate(STATION_WEIGHTS, start=1):
        bound += weight
        cases = (F.when(station_draw < bound, F.lit(number)) if cases is None
                 else cases.when(station_draw < bound, F.lit(number)))
    surname = F.element_at(F.array(*[F.lit(x) for x in STAFF_SURNAMES]),
                           (_draw("surname", seed, len(STAFF_SURNAMES)) + 1).cast("int"))
    given = F.element_at(F.array(*[F.lit(x) for x in GIVEN_NAMES]),
                         (_draw("first", seed, len(GIVEN_NAMES)) + 1).cast("int"))
    return spark.range(n).select(
        (F.lit(low) + F.pmod(F.col("id") * F.lit(a) + F.lit(b), F.lit(size))).cast("long").alias("moh_id"),
        surname.alias("last_name"), given.alias("first_name"), level.alias("level"),
        cases.cast("int").alias("station"),
        (F.pmod(F.col("id"), F.lit(4)) + 1).cast("int").alias("platoon"),
    )


def _gcd(x: int, y: int) -> int:
    while y:
        x, y = y, x % y
    return x


def _draw(tag: str, seed: int, modulus: int | Column) -> Column:
    modulus = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(tag)), modulus.cast("long"))


def _on_duty_pool(day_of_month: Column) -> Column:
    """0 when platoons 2 and 4 are on duty (floor(day / 4) even), else 1 (platoons 1 and 3)."""
    return F.pmod(F.floor(day_of_month / 4), F.lit(2)).cast("int")


def crew_pools(staff: DataFrame) -> DataFrame:
    """Staff with a platoon, numbered 0..m-1 within their duty pool.

    Members are numbered within buckets of the pool, and each bucket starts where the ones
    before it end, so no task orders a whole pool.
    """
    pool = F.when(F.pmod(F.col("platoon"), F.lit(2)) == 0, F.lit(0)).otherwise(F.lit(1))
    bucket = F.pmod(F.xxhash64("moh_id"), F.lit(POOL_BUCKETS)).cast("int")
    members = (staff.filter(F.col("platoon").isNotNull())
               .select("moh_id", "station", pool.alias("pool"), bucket.alias("bucket")))
    earlier = Window.partitionBy("pool").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = members.groupBy("pool", "bucket").count().select(
        "pool", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("pool", "bucket").orderBy("moh_id"))
    return (members.withColumn("place", place).join(starts, ["pool", "bucket"])
            .select("moh_id", "station", "pool", (F.col("start") + F.col("place") - 1).cast("long").alias("idx")))


def synthetic_calls(spark: SparkSession, staff: DataFrame, codes: DataFrame, n: int, seed: int,
                    start: dt.date, end: dt.date) -> DataFrame:
    """``n`` invented calls dated within [start, end], crewed by the platoon rotation.

    One to three distinct on-duty medics per call (20/70/10 %), the attending's
    station, a problem code drawn uniformly from the code list, acuity banded by
    a station-shifted draw, a trauma-centre bypass for half of the urgent injury
    calls, and a patient aged 0 to 110 at the call.
    """
    days = (end - start).days + 1
    pools = crew_pools(staff)
    sizes = pools.groupBy("pool").agg(F.count(F.lit(1)).alias("pool_size"))
    code_list = (codes.select("problem_code").distinct()
                 .withColumn("code_idx", (F.row_number().over(Window.orderBy("problem_code")) - 1)
                             .cast("long")))
    n_codes = code_list.agg(F.count(F.lit(1))).scalar()

    day = F.date_add(F.lit(start), _draw("day", seed, days).cast("int"))
    base = spark.range(n).select(
        "id",
        (day.cast("timestamp_ntz") + F.make_dt_interval(secs=_draw("second", seed, 86400))).alias("date_of_call"))
    size_draw = _draw("size", seed, 100)
    one, two, _ = CREW_SIZE_SHARES
    base = base.select(
        "*",
        _on_duty_pool(F.dayofmonth("date_of_call")).alias("pool"),
        F.when(size_draw < one, 1).when(size_draw < one + two, 2).otherwise(3).alias("_size"),
        _draw("code", seed, n_codes).alias("code_idx"),
    )
    # Both lookup tables are tiny (two pools; the fixed code list), so they are broadcast.
    calls = base.join(F.broadcast(sizes), "pool").join(F.broadcast(code_list), "code_idx")
    m = F.col("pool_size")
    size = F.least(F.col("_size"), m)
    i1 = _draw("seat1", seed, m)
    a = F.lit(1) + _draw("seat2", seed, F.greatest(m - 1, F.lit(1)))
    b = F.lit(1) + _draw("seat3", seed, F.greatest(m - 2, F.lit(1)))
    b = F.when(b >= a, b + 1).otherwise(b)
    calls = calls.select("*", size.alias("crew_size"), i1.alias("i1"), F.pmod(i1 + a, m).alias("i2"),
                         F.pmod(i1 + b, m).alias("i3"))
    for k in (1, 2, 3):
        seat = pools.select(F.col("pool").alias(f"_p{k}"), F.col("idx").alias(f"_i{k}"),
                            F.col("moh_id").alias(f"_m{k}"), F.col("station").alias(f"_s{k}"))
        cond = (calls["pool"] == seat[f"_p{k}"]) & (calls[f"i{k}"] == seat[f"_i{k}"])
        if k > 1:
            cond = cond & (calls["crew_size"] >= k)
        calls = calls.join(seat, cond, "inner" if k == 1 else "left")

    station = F.col("_s1")
    shift = F.lit(0)
    for st, delta in STATION_ACUITY_SHIFT.items():
        shift = F.when(station == st, F.lit(delta)).otherwise(shift)
    r = _draw("ctas", seed, 101) + shift
    coin = _draw("ctas-pick", seed, 2) == 0
    ctas = (F.when(r < 65, F.when(coin, 3).otherwise(4))
            .when(r < 85, F.when(coin, 1).otherwise(2))
            .otherwise(F.when(coin, 1).otherwise(5)))
    calls = calls.withColumn("ctas", ctas.cast("int"))
    bypass = (F.col("problem_code").isin(*BYPASS_CODES) & (F.col("ctas") <= 2)
              & (_draw("bypass", seed, 2) == 0))
    given = F.element_at(F.array(*[F.lit(x) for x in GIVEN_NAMES]),
                         (_draw("given", seed, len(GIVEN_NAMES)) + 1).cast("int"))
    family = F.element_at(F.array(*[F.lit(x) for x in FAMILY_NAMES]),
                          (_draw("family", seed, len(FAMILY_NAMES)) + 1).cast("int"))
    call_id = (F.date_format("date_of_call", "yyyyMMdd").cast("long") * F.lit(10_000_000_000)
               + F.col("id"))
    out = calls.select(
        call_id.alias("call_id"),
        F.concat(given, F.lit(", "), family).alias("patient"),
        "date_of_call",
        F.date_sub(F.to_date("date_of_call"), _draw("age", seed, MAX_AGE_DAYS + 1).cast("int"))
        .alias("date_of_birth"),
        "problem_code", "ctas", station.alias("station"),
        F.when(bypass, F.lit("Trauma Center")).otherwise(F.lit("Local")).alias("hospital_type"),
        F.col("_m1").alias("attending_paramedic_id"),
        F.col("_m2").alias("paramedic_2_id"),
        F.col("_m3").alias("paramedic_3_id"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CALLS.fields])
