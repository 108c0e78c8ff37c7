"""Rule sets that classify calls into exposure categories.

Every rule reads the columns ``patient_age``, ``problem_code``, ``hospital_type``
and ``ctas``.  Problem codes 1 and 2 mean vital signs absent (1 medical, 2 injury).
A null age fails every age test.  Rules overlap: a call lands in every category
whose rule it meets.

The deployed set keeps two quirks of the service's original definitions, because
they decide who is flagged: 'Traumatic VSA' tests code 1 (the medical code), and
ages 18 and 60 fall in neither age band.  ``corrected_rules`` fixes both.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from crewscore.operators.classify import Rule

# Category labels as the dashboards and stored tables spell them.
PED_VSA = "Ped VSA"
TRAUMATIC_VSA = "Traumatic VSA"
TRAUMA_BYPASS = "Trauma By-pass"
YOUNG_ADULT_VSA = "Young Adult VSA"
YOUNG_ADULT_MEDICAL_VSA = "Young Adult Medical VSA"
YOUNG_VSA = "Young VSA"
PED_CTAS_1 = "Ped CTAS 1"
PED_CTAS_2 = "Ped CTAS 2"

# Hospital type of a trauma-centre bypass, compared exactly.
TRAUMA_CENTER = "Trauma Center"

# Problem codes meaning vital signs absent: medical cause, injury cause.
VSA_CODES = (1.0, 2.0)



def _age():
    return F.col("patient_age")


def _code():
    return F.col("problem_code")


def _vsa():
    return _code().isin(*VSA_CODES)


def _child():
    return _age() < 18


def _adult_open():
    return (_age() > 18) & (_age() < 60)


def deployed_rules() -> list[Rule]:
    """The four categories the stored score is built from."""
    return [
        Rule(PED_VSA, _child() & _vsa()),
        Rule(TRAUMATIC_VSA, _code() == 1.0),
        Rule(TRAUMA_BYPASS, F.col("hospital_type") == TRAUMA_CENTER),
        Rule(YOUNG_ADULT_VSA, _adult_open() & _vsa()),
    ]


def medical_rules() -> list[Rule]:
    """The alternative definition: the young-adult rule counts medical arrests only."""
    return deployed_rules()[:3] + [Rule(YOUNG_ADULT_MEDICAL_VSA, _adult_open() & (_code() == 1.0))]


def corrected_rules() -> list[Rule]:
    """Injury arrests as traumatic and an inclusive 18-60 adult band.

    Pair it with the age at the call (``as_of=None`` in the exposure plans) for the fully
    corrected set.
    """
    return [
        Rule(PED_VSA, _child() & _vsa()),
        Rule(TRAUMATIC_VSA, _code() == 2.0),
        Rule(TRAUMA_BYPASS, F.col("hospital_type") == TRAUMA_CENTER),
        Rule(YOUNG_ADULT_VSA, (_age() >= 18) & (_age() <= 60) & _vsa()),
    ]


def pediatric_ctas_rules() -> list[Rule]:
    """Critically ill children, one category per triage level 1 and 2."""
    return [Rule(PED_CTAS_1, _child() & (F.col("ctas") == 1)),
            Rule(PED_CTAS_2, _child() & (F.col("ctas") == 2))]


def exploration_rules() -> list[Rule]:
    """The three categories of the all-time ranking.

    'Young VSA' is written as the exploration query wrote it: without parentheses
    around the age test, every code-2 call matches at any (or no) age.
    """
    return [
        Rule(PED_VSA, _child() & _vsa()),
        Rule(TRAUMATIC_VSA, _code() == 1.0),
        Rule(YOUNG_VSA, (_adult_open() & (_code() == 1.0)) | (_code() == 2.0)),
    ]


def acute_pediatric():
    """Acute pediatric call: a child patient at triage level 1 or 2."""
    return _child() & (F.col("ctas") < 3)
