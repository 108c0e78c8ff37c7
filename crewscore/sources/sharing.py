"""A copy of the call history and roster for outside analysts, without anyone's identity.

IDs become codes that only the holder of the secret can compute, so exposures can still be counted
per medic, but trying every possible ID leads nowhere.  The same secret gives the same codes in
every copy, so that copies can be combined; another secret gives unrelated ones.
"""

from __future__ import annotations

import datetime as dt
import hmac
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewscore.plans.exposures import with_patient_age
from crewscore.schemas import SEAT_COLUMNS

#: 128 bits, so that no two of a service's IDs share a code.
CODE_BYTES = 16


def id_codes(secret: str, kind: str) -> Callable[[str], Column]:
    """A column function from an ID to its code, in bytes; a null ID has none.

    ``kind`` keeps a call and a medic with the same number apart.  The codes are made in Python
    because a built-in expression would show the secret in query plans and event logs.
    """
    key = secret.encode("utf-8", "surrogatepass")

    @F.arrow_udf("binary")
    def code(ids: pa.Array) -> pa.Array:
        distinct = ids.dictionary_encode()
        codes = [hmac.digest(key, f"{kind}:{own}".encode(), "sha256")[:CODE_BYTES]
                 for own in distinct.dictionary.to_pylist()]
        return pa.array(codes, pa.binary()).take(distinct.indices)

    return code


def _text(code: str | Column) -> Column:
    return F.lower(F.hex(code))


def _by_code(rows: DataFrame, code: str) -> DataFrame:
    """The rows in the order of their codes.

    In the stored order, which often follows the IDs, a row's place could give its ID away.
    """
    return rows.hint("rebalance", code).sortWithinPartitions(code)


def coded_calls(calls: DataFrame, secret: str, as_of: dt.date) -> DataFrame:
    """One row per stored call row, with codes for its IDs and the patient's age for the birth date.

    The medics' codes are longer than their IDs, so they are made once the rows are in order.
    """
    medic = id_codes(secret, "medic")
    kept = ("call_date", "patient_age", "problem_code", "ctas", "station", "hospital_type")
    rows = with_patient_age(calls, as_of).select(
        id_codes(secret, "call")("call_id").alias("call_code"), *kept, *SEAT_COLUMNS)
    return _by_code(rows, "call_code").select(
        _text("call_code").alias("call_code"), *kept,
        *[_text(medic(seat)).alias(f"medic_{number}") for number, seat in enumerate(SEAT_COLUMNS, 1)])


def coded_roster(staff: DataFrame, secret: str) -> DataFrame:
    """One row per roster row, with the same medic codes as the calls."""
    rows = staff.select(id_codes(secret, "medic")("moh_id").alias("medic"), "level", "station", "platoon")
    return _by_code(rows, "medic").withColumn("medic", _text("medic"))


def share_history(calls: DataFrame, staff: DataFrame, secret: str, as_of: dt.date, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes both tables as ``calls`` and ``roster`` into the new ``folder`` and returns them."""
    written = []
    for name, rows in (("calls", coded_calls(calls, secret, as_of)), ("roster", coded_roster(staff, secret))):
        path = f"{folder.rstrip('/')}/{name}"
        # Codes are random digits, which the default compression leaves as long as they are.
        rows.write.parquet(path, compression="zstd")
        written.append(calls.sparkSession.read.parquet(path))
    return written[0], written[1]
