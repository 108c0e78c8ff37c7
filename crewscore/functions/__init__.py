"""Column expressions shared by the reports and loaders."""

from crewscore.functions.dates import as_date, completed_years, month_start
from crewscore.functions.names import full_name

__all__ = ["as_date", "completed_years", "month_start", "full_name"
           ]
