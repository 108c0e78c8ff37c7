"""What the exposure reports return, worked out call by call in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import median

AS_OF = dt.date(2025, 1, 1)
PICKED = ("Varga", "Teodora")
SEATS = ("attending_paramedic_id", "paramedic_2_id", "paramedic_3_id")


def age(birth, on):
    return None if birth is None else on.year - birth.year - ((on.month, on.day) < (birth.month, birth.day))


def categories(call, years, kind="deployed"):
    """The categories a call falls into; an unknown age is in no age band."""
    years = 999 if years is None else years
    code, arrest = call["problem_code"], call["problem_code"] in (1.0, 2.0)
    child, adult = years < 18, 18 < years < 60
    if kind == "triage":
        return [f"Ped CTAS {level}" for level in (1, 2) if child and call["ctas"] == level]
    found = ["Ped VSA"] * (child and arrest)
    found += ["Traumatic VSA"] * (code == (2.0 if kind == "corrected" else 1.0))
    if kind == "exploration":
        return found + ["Young VSA"] * (code == 2.0 or (adult and code == 1.0))
    found += ["Trauma By-pass"] * (call["hospital_type"] == "Trauma Center")
    if kind == "medical":
        return found + ["Young Adult Medical VSA"] * (adult and code == 1.0)
    return found + ["Young Adult VSA"] * (arrest and (18 <= years <= 60 if kind == "corrected" else adult))


class Service:
    """One service's calls and roster, and every report over them as a list of tuples."""

    def __init__(self, calls, staff):
        self.calls = calls
        self.names = {person["moh_id"]: (person["last_name"], person["first_name"]) for person in staff}

    def exposed(self, kind="deployed", seats=3):
        """(medic, call, category) for each seat taken by someone on the roster."""
        for call in self.calls:
            day = call["date_of_call"].date()
            for category in categories(call, age(call["date_of_birth"], day if kind == "corrected" else AS_OF), kind):
                for seat in SEATS[:seats]:
                    if call[seat] in self.names:
                        yield call[seat], call, category

    def rows(self, kind="deployed", full_time=False):
        return [(medic, *self.names[medic], call["call_id"],
                 call["date_of_call"] if full_time else call["date_of_call"].date(), category)
                for medic, call, category in self.exposed(kind)]

    def distinct(self, key, kind="deployed", seats=3, value=lambda medic, call: call["call_id"]):
        found = defaultdict(set)
        for medic, call, category in self.exposed(kind, seats):
            found[key(medic, call, category)].add(value(medic, call))
        return {own: len(values) for own, values in found.items()}

    def monthly(self, by_id=False, kind="deployed"):
        return self.distinct(lambda medic, call, category: (
            (medic,) * by_id + self.names[medic], category, call["date_of_call"].date().replace(day=1)), kind)

    def score(self, by_id=False, kind="deployed"):
        counts = self.monthly(by_id, kind)
        return [(*person, category, month, count, *standing(counts, category, count, lambda key: key[1]))
                for (person, category, month), count in counts.items()]

    def window(self, by_id=False):
        """Totals over the latest exposure month and the three before it."""
        counts, totals = self.monthly(by_id), Counter()
        index = lambda month: month.year * 12 + month.month
        latest = max((index(month) for _, _, month in counts), default=0)
        for (person, category, month), count in counts.items():
            if index(month) >= latest - 3:
                totals[category, person] += count
        return totals

    def all_time(self):
        totals = Counter()
        for (person, category, _), count in self.monthly().items():
            totals[category, person] += count
        return totals

    def top(self):
        rows, window = [], self.window()
        for category in {category for category, _ in window}:
            own = sorted((-count, person) for (held, person), count in window.items() if held == category)
            rows += [(category, *person, -count) for count, person in own[:10]]
        return rows

    def medians(self):
        own = defaultdict(list)
        for (category, _), count in self.window().items():
            own[category].append(count)
        return [(category, float(median(counts)), "Service Median") for category, counts in own.items()]

    def service(self, average, by_id=False):
        sums, people = Counter(), defaultdict(set)
        for (category, person), count in self.window(by_id).items():
            sums[category] += count
            people[category].add(person[0])
        return [(category, "SERVICE", "AVERAGE" if average else "TOTAL",
                 count / len(people[category]) if average else count) for category, count in sums.items()]

    def beside_service(self, totals, group):
        """Each total with the mean, median and smallest mode of its group."""
        own = defaultdict(list)
        for key, count in totals.items():
            own[group(key)].append(count)
        stats = {key: (sum(counts) / len(counts), float(median(counts)),
                       min(count for count, times in Counter(counts).items() if times == max(Counter(counts).values())))
                 for key, counts in own.items()}
        return [(key[0], *self.names[key[0]], *key[1:], count, *stats[group(key)]) for key, count in totals.items()]

    def acute_counts(self, all_seats=False, arrests=False):
        found = defaultdict(set)
        for call in self.calls:
            years = age(call["date_of_birth"], AS_OF)
            acute = years is not None and years < 18 and call["ctas"] < 3
            if not arrests or call["problem_code"] in (1.0, 2.0):
                for number, seat in enumerate(SEATS[:2]):
                    if call[seat] in self.names and (acute or (number == 0 and not all_seats)):
                        found[call[seat]].add(call["call_id"])
        return list({(len(calls), *self.names[medic]) for medic, calls in found.items()})

    def aged(self):
        return [(call, age(call["date_of_birth"], AS_OF)) for call in self.calls]

    def acute_calls(self):
        columns = ("attending_paramedic_id", "paramedic_2_id")
        return [(call["call_id"], call["date_of_call"], call["ctas"], call["problem_code"], years,
                 *[call[seat] for seat in columns],
                 *[name for seat in columns for name in self.names.get(call[seat], (None, None))])
                for call, years in self.aged() if years is not None and years < 18 and call["ctas"] < 3]

    def streaks(self):
        months = defaultdict(set)
        for person, category, month in self.monthly():
            months[category, person].add(month.year * 12 + month.month)
        latest, rows = max((max(own) for own in months.values()), default=0), []
        for (category, person), own in months.items():
            length = next(back for back in range(len(own) + 1) if latest - back not in own)
            rows += [(category, *person, length)] * (length >= 3)
        return rows

    def latest(self):
        last = defaultdict(lambda: dt.date.min)
        for medic, call, category in self.exposed():
            last[medic, category] = max(last[medic, category], call["date_of_call"].date())
        totals = self.distinct(lambda medic, call, category: (medic, category))
        return [(medic, *self.names[medic], category, day, totals[medic, category], (AS_OF - day).days)
                for (medic, category), day in last.items()]

    def reports(self):
        """Every report's rows by its name."""
        window, medic = self.window(), lambda medic, call, category: (medic, category)
        picked = {category: count for (category, person), count in window.items() if person == PICKED}
        known = {category for _, category, _ in self.monthly()}
        top, total, average = self.top(), self.service(False), self.service(True)
        ranking = self.distinct(medic, "exploration", seats=2)
        all_time = self.all_time()
        distinct_top = {category: sorted({count for (held, _), count in all_time.items() if held == category},
                                         reverse=True)[:5] for category in known}

        def calls_and_staff(key):
            people = self.distinct(key, value=lambda medic, call: medic)
            return [(*own, calls, people[own]) for own, calls in self.distinct(key).items()]

        return {
            "patient_ages": lambda: [(*call.values(), years, call["date_of_call"].date()) for call, years in self.aged()],
            "call_categories": lambda: list({
                (call["call_id"], category, call["date_of_call"].date(), call["problem_code"], call["ctas"])
                for call, years in self.aged() for category in categories(call, years)}),
            "acute_pediatric_calls": self.acute_calls,
            "all_exposures": lambda: self.rows(), "monthly_exposures": lambda: self.rows(),
            "medical_exposures": lambda: self.rows("medical", True),
            "all_exposures_corrected": lambda: self.rows("corrected"),
            "pediatric_ctas_exposures": lambda: self.rows("triage"),
            "trauma_score": lambda: self.score(), "trauma_score_by_medic": lambda: self.score(True),
            "medical_trauma_score": lambda: self.score(kind="medical"),
            "staff_exposure_history": lambda: [row for row in self.score() if row[:2] == PICKED],
            "monthly_report": lambda: [(*row[:3], row[4], row[6], row[5]) for row in self.score()],
            "top_staff_by_category": lambda: [
                (*person, category, count, distinct_top[category].index(count) + 1)
                for (category, person), count in all_time.items() if count in distinct_top[category]],
            "staff_options": lambda: [(f"{last}, {first}",) for last, first in {key[0] for key in self.monthly()}],
            "category_options": lambda: [(category,) for category in known],
            "window_totals": lambda: [(category, *person, count) for (category, person), count in window.items()],
            "window_totals_by_medic": lambda: [
                (category, *person, count) for (category, person), count in self.window(True).items()],
            "exposure_alerts": lambda: [
                (category, *person, count) for (category, person), count in window.items() if count >= 3],
            "rolling_top": lambda: [(*row, f"{row[1]}, {row[2]}") for row in top],
            "rolling_for_staff": lambda: [(category, *PICKED, count) for category, count in picked.items()],
            "service_median": self.medians,
            "staff_vs_median": lambda: self.medians() + [
                (category, float(picked.get(category, 0)), ", ".join(PICKED)) for category in known],
            "service_total": lambda: total, "service_average": lambda: average,
            "service_average_by_medic": lambda: self.service(True, True),
            "rolling_with_service": lambda: top + total + average,
            "acute_pediatric_counts": self.acute_counts,
            "acute_pediatric_counts_all_seats": lambda: self.acute_counts(all_seats=True),
            "pediatric_vsa_counts": lambda: self.acute_counts(arrests=True),
            "category_ranking": lambda: [
                (*self.names[own], category, count, *standing(ranking, category, count, lambda key: key[1]))
                for (own, category), count in ranking.items()],
            "category_vs_service": lambda: self.beside_service(self.distinct(medic), lambda key: key[1]),
            "overall_vs_service": lambda: self.beside_service(
                self.distinct(lambda medic, call, category: (medic,)), lambda key: None),
            "service_monthly_totals": lambda: calls_and_staff(
                lambda medic, call, category: (category, call["date_of_call"].date().replace(day=1))),
            "station_exposures": lambda: calls_and_staff(lambda medic, call, category: (call["station"], category)),
            "last_exposure": self.latest, "exposure_streaks": self.streaks,
        }


def standing(counts, category, count, group):
    """The category's mean count, halves rounded away from zero, and the count's rank with gaps."""
    key = id(counts), category
    if key not in _STANDINGS:
        own = sorted((value for held, value in counts.items() if group(held) == category), reverse=True)
        mean = Fraction(sum(own), len(own))
        tenth = (Decimal(mean.numerator) / mean.denominator).quantize(Decimal("0.1"), ROUND_HALF_UP)
        ranks = {}
        for place, value in enumerate(own, 1):
            ranks.setdefault(value, place)
        _STANDINGS[key] = counts, float(tenth), ranks
    _, mean, ranks = _STANDINGS[key]
    return mean, ranks[count]


_STANDINGS: dict = {}
