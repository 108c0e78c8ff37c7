"""A small invented service: six staff and eight calls that exercise every rule edge.

All people are made up for the tests.  Ages are taken on 2024-06-30.
"""

import datetime as dt

from crewscore import schemas

AS_OF = dt.date(2024, 6, 30)

STAFF_ROWS = [
    (19001, "Adams", "Ann", "PCP", 1, 1),
    (19002, "Baker", "Bo", "ACP", 2, 2),
    (19003, "Chen", "Cy", "PCP", 4, 3),
    (19004, "Chen", "Cy", "PCP", 6, 4),
    (19005, "Adams", "Di", "ACP", 6, 1),
    (19006, "Evans", "Ed", "PCP", 3, 2),
]


def _ts(text):
    return dt.datetime.fromisoformat(text)


def _d(text):
    return dt.date.fromisoformat(text) if text else None


# call_id, patient, date_of_call, date_of_birth, problem_code, ctas, station, hospital_type, seats
CALL_ROWS = [
    (1, "P, One", _ts("2024-06-05T08:00:00"), _d("2014-03-01"), 1.0, 1, 1, "Local", 19001, 19002, None),
    (2, "P, Two", _ts("2024-06-10T09:30:00.250000"), _d("1994-01-15"), 2.0, 1, 4, "Trauma Center",
     19003, 19004, 19001),
    (3, "P, Three", _ts("2024-05-20T10:00:00"), _d("2006-06-30"), 2.0, 2, 2, "Local", 19002, None, None),
    (4, "P, Four", _ts("2024-03-01T00:00:00"), _d("2006-07-01"), 2.0, 2, 1, "Local", 19001, 19005, None),
    (5, "P, Five", _ts("2024-02-29T23:59:59"), _d("1964-06-30"), 1.0, 1, 1, "Local", 19001, None, None),
    (6, None, _ts("2024-06-15T12:00:00"), None, 1.0, 1, 1, "Local", 19001, 19005, None),
    (7, "P, Seven", _ts("2024-04-02T13:00:00"), _d("1950-05-05"), 45.01, 4, 3, "Local", 19006, 19002, None),
    (8, "P, Eight", _ts("2024-06-20T14:00:00"), _d("1964-07-01"), 2.0, 3, None, None, 19002, 19002, None),
]

SCORE_ROWS = [
    ("Adams", "Ann", "Ped VSA", dt.date(2024, 3, 1), 1, 1.0, 1),
    ("Adams", "Ann", "Ped VSA", dt.date(2024, 6, 1), 1, 1.0, 1),
    ("Adams", "Di", "Ped VSA", dt.date(2024, 3, 1), 1, 1.0, 1),
    ("Baker", "Bo", "Ped VSA", dt.date(2024, 6, 1), 1, 1.0, 1),
    ("Adams", "Ann", "Trauma By-pass", dt.date(2024, 6, 1), 1, 1.0, 1),
    ("Chen", "Cy", "Trauma By-pass", dt.date(2024, 6, 1), 1, 1.0, 1),
    ("Adams", "Ann", "Traumatic VSA", dt.date(2024, 6, 1), 2, 1.3, 1),
    ("Adams", "Ann", "Traumatic VSA", dt.date(2024, 2, 1), 1, 1.3, 2),
    ("Adams", "Di", "Traumatic VSA", dt.date(2024, 6, 1), 1, 1.3, 2),
    ("Baker", "Bo", "Traumatic VSA", dt.date(2024, 6, 1), 1, 1.3, 2),
    ("Adams", "Ann", "Young Adult VSA", dt.date(2024, 6, 1), 1, 1.0, 1),
    ("Baker", "Bo", "Young Adult VSA", dt.date(2024, 6, 1), 1, 1.0, 1),
    ("Chen", "Cy", "Young Adult VSA", dt.date(2024, 6, 1), 1, 1.0, 1),
]


def staff(spark):
    return spark.createDataFrame(STAFF_ROWS, schemas.STAFF)


def calls(spark):
    return spark.createDataFrame(CALL_ROWS, schemas.CALLS)
