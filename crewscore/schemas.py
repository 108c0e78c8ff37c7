"""Table schemas, CSV headers and column limits of the service's data model."""

from pyspark.sql import types as T

# Stored roster, one row per staff member.
STAFF = T.StructType([
    T.StructField("moh_id", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("station", T.IntegerType()),
    T.StructField("platoon", T.IntegerType()),
])

# Stored call history, one row per exported call record.
CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("patient", T.StringType()),
    T.StructField("date_of_call", T.TimestampNTZType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("problem_code", T.DoubleType()),
    T.StructField("ctas", T.IntegerType()),
    T.StructField("station", T.IntegerType()),
    T.StructField("hospital_type", T.StringType()),
    T.StructField("attending_paramedic_id", T.LongType()),
    T.StructField("paramedic_2_id", T.LongType()),
    T.StructField("paramedic_3_id", T.LongType()),
])

# Landed CSV drops, one row per physical line of a delivered file.
EXTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Rejected landed lines with every reason they failed.
QUARANTINE = T.StructType(EXTRACT_LINES.fields + [
    T.StructField("errors", T.ArrayType(T.StringType())),
])

# The monthly exposure score.
TRAUMA_SCORE = T.StructType([
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("call_month", T.DateType()),
    T.StructField("monthly_exposure_count", T.LongType()),
    T.StructField("service_wide_avg", T.DoubleType()),
    T.StructField("rank_in_category", T.LongType()),
])

# Header of the roster drop, in file order.
STAFF_HEADER = ("last_name", "first_name", "moh_id", "level", "station", "platoon")

# Header of the dispatch call drop, in file order (birth date before call time).
CALL_HEADER = ("call_id", "patient", "date_of_birth", "date_of_call", "problem_code", "ctas",
               "station", "hospital_type", "attending_paramedic_id", "paramedic_2_id",
               "paramedic_3_id")

# Required columns of each drop.
STAFF_REQUIRED = ("last_name", "first_name", "moh_id", "level")
CALL_REQUIRED = ("call_id", "date_of_call", "problem_code", "ctas", "attending_paramedic_id")

# Longest allowed text per column; trailing spaces do not count.
STAFF_MAX_LENGTH = {"last_name": 50, "first_name": 50, "level": 20}
CALL_MAX_LENGTH = {"patient": 80, "hospital_type": 16}

# The two paramedic levels.
LEVELS = ("PCP", "ACP")

# The three crew seats of a call, seat 1 first.
SEAT_COLUMNS = ("attending_paramedic_id", "paramedic_2_id", "paramedic_3_id")


def field_types(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}
