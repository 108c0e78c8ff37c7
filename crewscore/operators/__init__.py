"""Relational building blocks: crew seats, rule classification, category standing, top-k."""

from crewscore.operators.classify import Rule, classify, matches_any
from crewscore.operators.crew import crew_assignments, explode_seats, roster_names, with_seat_names
from crewscore.operators.topk import top_distinct_values, top_rows

__all__ = ["Rule", "classify", "matches_any", "crew_assignments", "explode_seats", "roster_names",
           "with_seat_names", "top_distinct_values", "top_rows"]
